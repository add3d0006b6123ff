"""Which outcomes differ between cohorts of the same age and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions import dates, stats
from cohortlab.plans.clinical import _register
from cohortlab.plans.study import study_of

LEAST_EXPECTED = 5


def stratified_risks(members: DataFrame, cases: DataFrame, strata: list[str], reference: str, cohorts: list[str]) -> DataFrame:
    """One row for each of ``cohorts`` and code: its cases against those of the ``reference`` cohort, by the Mantel-Haenszel method.

    ``members`` has (patient, cohort) and the ``strata``, none of them null; ``cases`` has one row for each (patient,
    symptom_code). Strata without members on either side say nothing and are left out. Both tables are counted by
    stratum before they meet. ``q_value`` is the share of false findings among all with a p-value up to the row's own.
    """
    every = [reference, *cohorts]
    size = members.groupBy(*strata).agg(*[F.count_if(F.col("cohort") == c).alias(f"n_{c}") for c in every])
    counts = cases.join(members, "patient").groupBy(*strata, "symptom_code").agg(*[F.count_if(F.col("cohort") == c).alias(f"a_{c}") for c in every])
    tables = F.array(*[F.struct(F.lit(c).alias("cohort"), F.col(f"a_{c}").alias("a"), F.col(f"n_{c}").alias("n1")) for c in cohorts])
    cells = counts.join(size, strata).select("symptom_code", F.col(f"a_{reference}").alias("c"), F.col(f"n_{reference}").cast("double").alias("n0"), F.inline(tables))
    cells = cells.where("n0 > 0 AND n1 > 0 AND a + c > 0").withColumns({"m": F.col("a") + F.col("c"), "n": F.col("n0") + F.col("n1")})
    sums = cells.groupBy("cohort", "symptom_code").agg(
        F.sum("a").alias("subjects"),
        F.sum(F.expr("n1 * m / n")).alias("expected"),
        F.sum(F.expr("a * n0 / n")).alias("above"),
        F.sum(F.expr("c * n1 / n")).alias("below"),
        F.sum(F.expr("n1 * n0 * m * (n - m) / (n * n * (n - 1))")).alias("variance"),
    )
    enough = F.round("expected", 9) >= LEAST_EXPECTED  # the order of a sum may change its last digits
    statistic = F.when(enough & (F.col("variance") > 0), (F.col("subjects") - F.col("expected")) ** 2 / F.col("variance"))
    tested = sums.withColumn("p_value", stats.chi2_p_value(statistic, F.lit(1)))
    # These windows hold one short row for each cohort and code of the vocabulary.
    all_, upto, from_ = Window.partitionBy(F.lit(0)), Window.partitionBy(F.lit(0)).orderBy("p_value"), Window.partitionBy(F.lit(0)).orderBy(F.desc("p_value"))
    share = F.col("p_value") * F.count("p_value").over(all_) / F.count("p_value").over(upto)
    return tested.withColumn("share", share).select(
        "cohort",
        "symptom_code",
        "subjects",
        "expected",
        F.try_divide("above", "below").alias("risk_ratio"),
        "p_value",
        F.when(F.col("p_value").isNotNull(), F.min("share").over(from_)).alias("q_value"),
    )


def adjusted_outcome_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each outcome's risk in the trait cohorts relative to the residual one, among members of the same gender and ten-year band of age.

    The codes that define the cohorts are no outcomes here.
    """
    study = study_of(spark, folder).keep_members()
    age_band = dates.ten_year_band(dates.age_years(F.col("birthdate"), F.col("index_date")))
    members = study.members.join(_register(spark, folder), "patient").select("patient", "cohort", "gender", age_band.alias("age_band")).dropna()
    traits = [code for c in study.spec.cohorts for code in c.codes]
    cases = study.outcomes.where(~F.col("symptom_code").isin(traits)).select("patient", "symptom_code").distinct()
    return stratified_risks(members, cases, ["gender", "age_band"], study.spec.residual_id, [c.id for c in study.spec.cohorts])
