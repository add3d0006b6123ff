"""Member-by-outcome indicator matrix for export to analysis tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.study import study_of

# Share of members from which an outcome code is frequent and gets its own column.
FREQUENT_SHARE = 0.01


def frequent_outcome_codes(mc: DataFrame, members: int, share: float) -> list[int]:
    """Outcome codes that at least ``share`` of the members have, most frequent first.

    There are at most as many as a member's average number of codes divided by ``share``.
    """
    counted = mc.groupBy("symptom_code").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") >= share * members)
    return [r["symptom_code"] for r in counted.orderBy(F.desc("m"), "symptom_code").collect()]


def subject_outcome_matrix(spark: SparkSession, folder: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per member, one 0/1 column ``code_<code>`` per frequent outcome code.

    A code is frequent if at least ``share`` of the members have it. The pivot
    uses that explicit list, so the column set is fixed before the aggregate
    runs and the pivot is a single keyed aggregate per member.
    """
    study = study_of(spark, folder).keep_members()
    mc = study.member_outcome_codes()
    codes = frequent_outcome_codes(mc, study.members.count(), share)
    marks = (
        mc.where(F.col("symptom_code").isin(codes))
        .groupBy("patient")
        .pivot("symptom_code", codes)
        .agg(F.max(F.lit(1)))
    )
    out = study.members.select("patient", "cohort").join(marks, on="patient", how="left")
    return out.select(
        "patient",
        "cohort",
        *[F.coalesce(F.col(str(c)), F.lit(0)).cast("int").alias(f"code_{c}") for c in codes],
    )
