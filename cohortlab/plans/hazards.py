"""Hazard ratios of death after the index date, by a proportional hazards model.

Members are first counted by day of death or censoring, cohort, age and gender. Newton's method
then runs over these counts: each step sums them by day on the executors, and the driver gets one short
row for each day of follow-up, however many members there are.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import dates
from cohortlab.plans.clinical import survival_times
from cohortlab.plans.study import study_of
from cohortlab.session import ensure_checkpoint_dir

STEPS = 200


def newton(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], size: int, tolerance: float = 1e-10) -> np.ndarray:
    """Where a strictly concave function is largest; ``evaluate`` gives its value, gradient and matrix of second derivatives.

    A step that doesn't raise the value is halved.
    """
    at = np.zeros(size)
    value, gradient, curvature = evaluate(at)
    for _ in range(STEPS):
        step = np.linalg.solve(-curvature, gradient)
        while np.abs(step).max() > tolerance:
            found = evaluate(at + step)
            if np.isfinite(found[0]) and found[0] >= value:
                break
            step = step / 2
        else:
            return at
        at, (value, gradient, curvature) = at + step, found
    return at


def hazard_coefficients(counts: DataFrame, terms: list[str], penalty: float = 1.0) -> np.ndarray:
    """Coefficients of a proportional hazards model with Breslow's rule for ties and a ridge penalty.

    ``counts`` has the columns ``day``, ``n`` (members who leave on that day), ``deaths`` among
    them, and a number for each term. The penalty makes the result unique for any input.
    """
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    xs = [F.col(t).cast("double") for t in terms]
    died = counts.where("deaths > 0").groupBy("day").agg(F.sum("deaths").cast("double"), *[F.sum(F.col("deaths") * x) for x in xs])
    deaths = {r[0]: np.array(r[1:]) for r in died.collect()}  # one row for each day
    if not deaths:
        return np.zeros(len(terms))
    days = sorted(deaths)
    number, totals = np.array([deaths[d][0] for d in days]), np.sum([deaths[d][1:] for d in days], axis=0)

    products = [f"`{terms[i]}` * `{terms[j]}`" for i, j in pairs]
    sums = ", ".join(f"SUM(weight * {x})" for x in ["1", *[f"`{t}`" for t in terms], *products])
    row = ", ".join(f"CAST(`{t}` AS DOUBLE)" for t in terms)
    # As an array, the coefficients stay out of the generated code, which is then compiled once for all steps.
    risk_sets = f"""
        SELECT day, {sums} FROM (
          SELECT *, n * EXP(AGGREGATE(ZIP_WITH(ARRAY({row}), :beta, (x, b) -> x * b), 0D, (total, p) -> total + p)) AS weight FROM {{counts}}
        ) GROUP BY day"""

    def evaluate(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        by_day = counts.sparkSession.sql(risk_sets, args={"beta": F.lit(beta.tolist())}, counts=counts).collect()  # one row for each day
        by_day = np.array(sorted(map(tuple, by_day), reverse=True), dtype=float)
        still = np.cumsum(by_day[:, 1:], axis=0)[np.searchsorted(-by_day[:, 0], [-d for d in days], side="right") - 1]
        all_, mean = still[:, 0], still[:, 1 : 1 + len(terms)] / still[:, :1]
        value = totals @ beta - number @ np.log(all_) - penalty / 2 * beta @ beta
        gradient = totals - number @ mean - penalty * beta
        curvature = -penalty * np.eye(len(terms)) + np.einsum("d,di,dj->ij", number, mean, mean)
        for (i, j), second in zip(pairs, (number / all_) @ still[:, 1 + len(terms) :]):
            curvature[i, j] -= second
            if i != j:
                curvature[j, i] -= second
        return value, gradient, curvature

    return newton(evaluate, len(terms))


def mortality_hazard_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """How much each cohort, ten years of age and male gender raise the risk of death, each adjusted for the others.

    The residual cohort and women are the reference.
    """
    ensure_checkpoint_dir(spark)
    study = study_of(spark, folder)
    cohorts = [c.id for c in study.spec.cohorts]
    members = survival_times(spark, folder, study).where(F.col("gender").isin("F", "M") & F.col("birthdate").isNotNull())
    counts = (
        members.groupBy(
            "day",
            *[(F.col("cohort") == c).cast("int").alias(c) for c in cohorts],
            (dates.age_years(F.col("birthdate"), F.col("index_date")) / 10).alias("age"),
            (F.col("gender") == "M").cast("int").alias("male"),
        )
        .agg(F.count("*").alias("n"), F.count_if("dies").alias("deaths"))
        .checkpoint()
    )
    terms = [*cohorts, "age", "male"]
    ratios = np.exp(hazard_coefficients(counts, terms)).tolist()
    deaths = counts.agg(F.coalesce(F.sum("deaths"), F.lit(0))).first()[0]
    return spark.createDataFrame([(t, r, deaths) for t, r in zip(terms, ratios)], "term string, hazard_ratio double, deaths long")
