"""Approximate and sampled answers for previews at scale.

Sketches are Spark's mergeable aggregates: HyperLogLog++ for distinct counts,
the Greenwald-Khanna summary of ``percentile_approx`` for quantiles and the
frequent-items summary of ``approx_top_k``. Each is a partial aggregate with a
bounded state, so hot keys cost one small sketch per task.

Sampling is by a seeded hash of the subject id: a subject is in or out of the
sample on every run and every executor, without a shuffle or a driver-side
list of subjects.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.plans.clinical import _sizes
from cohortlab.plans.study import CohortStudy, study_of
from cohortlab.sources import tables
from cohortlab.spec import COVID_STUDY

# Relative standard deviation requested from HyperLogLog++ (1 %): 2^14 registers
# (about 13 KB of state per group and task), so a 5 % error is about six standard
# deviations. Finer settings quadruple the state per halving of the error.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Items tracked by the frequent-items summary of approx_top_k.
TOP_K_TRACKED = 10000


def approx_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct members per cohort and outcome, for all outcomes."""
    study = study_of(spark, folder).keep_members()
    counted = study.outcomes.groupBy("cohort", "symptom_code", "symptom_desc").agg(
        F.approx_count_distinct("patient", DISTINCT_RSD).cast("double").alias("approx_patients")
    )
    return counted.join(_sizes(study), on="cohort").select(
        "cohort", "symptom_code", "symptom_desc", "patients_in_cohort", "approx_patients"
    )


def approx_code_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct subjects per condition code over the whole record, hot codes included."""
    c = tables.read_table(spark, folder, "conditions", ["code", "patient"]).where(F.col("code").isNotNull())
    return c.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("patient", DISTINCT_RSD).cast("double").alias("approx_subjects"),
    )


def approx_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of days from index date to outcome onset per cohort."""
    study = study_of(spark, folder)
    days = study.outcomes.select("cohort", F.datediff("condition_start_date", "covid_start_date").alias("days"))
    q = F.percentile_approx("days", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return days.groupBy("cohort").agg(F.count(F.lit(1)).alias("outcome_rows"), q.alias("q")).select(
        "cohort",
        "outcome_rows",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])],
    )


def approx_top_outcomes(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Approximately the k most frequent outcomes (by outcome rows) per cohort.

    Each cohort keeps a bounded frequent-items summary of its (code,
    description) pairs; the pair travels as one JSON text item so a NULL
    description stays a value.
    """
    study = study_of(spark, folder)
    k = k or study.spec.top_k
    item = F.to_json(F.struct(F.col("symptom_code").alias("c"), F.col("symptom_desc").alias("d")))
    top = study.outcomes.select("cohort", item.alias("item")).groupBy("cohort").agg(
        F.expr(f"approx_top_k(item, {int(k)}, {TOP_K_TRACKED})").alias("top")
    )
    parsed = top.select("cohort", F.explode("top").alias("t")).select(
        "cohort", F.from_json(F.col("t.item"), "c BIGINT, d STRING").alias("p"), F.col("t.count").alias("n")
    )
    return parsed.select(
        "cohort",
        F.col("p.c").alias("symptom_code"),
        F.col("p.d").alias("symptom_desc"),
        F.col("n").cast("double").alias("approx_rows"),
    )


# ---------------------------------------------------------------------------
# Sampling
# ---------------------------------------------------------------------------

HASH_BUCKETS = 1 << 16
# Most groups whose cut-off rows (one per group) are broadcast to the sampled rows.
BROADCAST_GROUPS = 100_000


def subject_hash(subject: Column, seed: int) -> Column:
    """A seeded, uniformly spread non-negative 62-bit hash of a subject id."""
    return F.xxhash64(F.lit(seed), subject).bitwiseAND(F.lit((1 << 62) - 1))


def in_sample(subject: Column, fraction: float, seed: int) -> Column:
    """True for the seeded hash sample of about ``fraction`` of all subjects."""
    return F.pmod(F.xxhash64(F.lit(seed), subject), F.lit(1_000_000)) < F.lit(int(round(fraction * 1_000_000)))


def exact_sample_per_group(
    df: DataFrame, group: str, key: Column, quota: Column, max_groups: int | None = None
) -> DataFrame:
    """Rows with the ``quota`` smallest ``key`` values of each group, exactly.

    A group may be huge, so rows are never ranked within a whole group:
    keys are first counted in 65536 buckets per group (a small aggregate),
    which fixes the bucket holding each group's cut-off; only the rows of that
    one bucket are ranked, and every row of a lower bucket is taken. The
    cut-off table has one row per group; it is broadcast only when the caller
    bounds the number of groups, otherwise Spark picks the join by its size.
    """
    rows = df.withColumn("_key", key).withColumn("_bucket", F.shiftright(F.col("_key"), 46)).withColumn("_quota", quota)
    hist = rows.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.first("_quota").alias("_quota"))
    w = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_upto", F.sum("_n").over(w)).withColumn("_before", F.col("_upto") - F.col("_n"))
    cut = hist.where((F.col("_before") < F.col("_quota")) & (F.col("_upto") >= F.col("_quota"))).select(
        group, F.col("_bucket").alias("_cut"), (F.col("_quota") - F.col("_before")).alias("_need")
    )
    if max_groups is not None and max_groups <= BROADCAST_GROUPS:
        cut = F.broadcast(cut)
    tagged = rows.join(cut, on=group, how="inner")
    full = tagged.where(F.col("_bucket") < F.col("_cut"))
    edge = tagged.where(F.col("_bucket") == F.col("_cut"))
    rank = Window.partitionBy(group, "_bucket").orderBy("_key")
    edge = edge.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= F.col("_need")).drop("_r")
    return full.unionByName(edge).drop("_key", "_bucket", "_quota", "_cut", "_need")


def sample_members(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 20200301) -> DataFrame:
    """A seeded random sample of exactly ceil(fraction x size) members of each cohort.

    Members are ordered by a seeded hash of their id and the first
    ``ceil(fraction x size)`` of each cohort are taken: uniform without
    replacement, exact per cohort, and the same on every run with the same seed.
    """
    study = study_of(spark, folder)
    sized = study.members.join(_sizes(study).select("cohort", "patients_in_cohort"), on="cohort")
    quota = F.ceil(F.col("patients_in_cohort") * F.lit(fraction) - F.lit(1e-9)).cast("long")
    picked = exact_sample_per_group(
        sized, "cohort", subject_hash(F.col("patient"), seed), quota, max_groups=len(study.spec.cohort_ids)
    )
    return picked.select("patient", "cohort")


def sampled_cohort_report(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A fast preview of the cohort report from a seeded hash sample of subjects.

    The sample is drawn before anything is aggregated, so every step runs on
    about ``fraction`` of the events. Counts are those of the sample;
    ``estimated_patients_with_symptom`` scales them back by 1 / fraction.
    """
    events = tables.read_table(spark, folder, "conditions", ["patient", "start", "code", "description"])
    sampled = events.where(in_sample(F.col("patient"), fraction, seed))
    study = CohortStudy(sampled, COVID_STUDY)
    return study.top.select(
        "cohort",
        "cohort_name",
        "symptom_code",
        "symptom_desc",
        F.col("patients_in_cohort").alias("sampled_in_cohort"),
        F.col("patients_with_symptom").alias("sampled_with_symptom"),
        "percent_patients_with_symptom",
        (F.col("patients_with_symptom") / F.lit(fraction)).alias("estimated_patients_with_symptom"),
        F.lit(fraction).alias("sample_fraction"),
    )


def ceil_fraction(size: int, fraction: float) -> int:
    """Sample size for a group of ``size`` (ceil of fraction x size)."""
    return math.ceil(size * fraction - 1e-9)


__all__ = [
    "approx_code_subjects",
    "approx_days_quantiles",
    "approx_outcome_counts",
    "approx_top_outcomes",
    "exact_sample_per_group",
    "sample_members",
    "sampled_cohort_report",
]
