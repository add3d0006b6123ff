"""Which conditions tend to follow which others in the records of all subjects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir
from cohortlab.sources import tables


def subject_onsets(events: DataFrame) -> DataFrame:
    """Rows (patient, onsets): a subject's codes with their earliest start, in order of code.

    Repeats are gone before a subject's codes meet, so a list is no longer than the vocabulary.
    """
    known = events.where("patient IS NOT NULL AND code IS NOT NULL AND start IS NOT NULL")
    first = known.groupBy("patient", "code").agg(F.min("start").alias("day"))
    return first.groupBy("patient").agg(F.sort_array(F.collect_list(F.struct("code", "day"))).alias("onsets"))


def day_counts(subjects: DataFrame) -> DataFrame:
    """Rows (first_code, next_code, days, n): how many subjects have the two onsets that many days apart.

    Two codes of a subject meet once and are counted where they meet; only counts are shuffled.
    """
    one = subjects.select("onsets", F.posexplode("onsets").alias("at", "a"))
    two = one.select("a", F.explode(F.slice("onsets", F.col("at") + 2, F.size("onsets"))).alias("b"))
    met = two.groupBy(F.col("a.code").alias("a"), F.col("b.code").alias("b"), F.datediff("b.day", "a.day").alias("days")).agg(F.count("*").alias("n"))
    there = F.struct(F.col("a").alias("first_code"), F.col("b").alias("next_code"), F.col("days"), F.col("n"))
    back = F.struct(F.col("b").alias("first_code"), F.col("a").alias("next_code"), (-F.col("days")).alias("days"), F.col("n"))
    return met.select(F.inline(F.array(there, back)))


def trajectories(events: DataFrame) -> DataFrame:
    """One row for each ordered pair of codes that some subject has on different days, in that order.

    ``lift`` compares the subjects with the pair in that order with what two unrelated codes would give. The
    median of days comes from counts by day, so it is exact.
    """
    ensure_checkpoint_dir(events.sparkSession)
    subjects = subject_onsets(events).checkpoint()
    in_order = Window.partitionBy("first_code", "next_code").orderBy("days")
    later = F.when(F.col("days") > 0, F.col("n"))
    counts = day_counts(subjects).withColumns(
        {"upto": F.sum(later).over(in_order), "followers": F.sum(later).over(Window.partitionBy("first_code", "next_code"))}
    )
    pairs = counts.where("followers > 0").groupBy("first_code", "next_code").agg(
        F.first("followers").alias("followers"),
        F.coalesce(F.sum(F.when(F.col("days") == 0, F.col("n"))), F.lit(0)).alias("same_day"),
        F.coalesce(F.sum(F.when(F.col("days") < 0, F.col("n"))), F.lit(0)).alias("reversed"),
        F.min(F.when(2 * F.col("upto") >= F.col("followers"), F.col("days"))).alias("median_days"),
    )
    codes = subjects.select(F.explode("onsets.code").alias("code")).groupBy("code").agg(F.count("*").alias("subjects"))
    first, following = (codes.select(F.col("code").alias(f"{x}_code"), F.col("subjects").alias(f"{x}_subjects")) for x in ("first", "next"))
    by_chance = F.col("first_subjects").cast("double") * F.col("next_subjects")
    return pairs.join(first, "first_code").join(following, "next_code").select(
        "first_code", "next_code", "followers", "same_day", "reversed", "median_days",
        (F.col("followers").cast("double") * subjects.count() / by_chance).alias("lift"),
    )


def condition_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of conditions over the whole record of all subjects."""
    return trajectories(tables.read_table(spark, folder, "conditions", ["patient", "start", "code"]))


CONDITION_TRAJECTORIES_SQL = """
WITH onsets AS (
  SELECT patient, code, MIN(start) AS day FROM conditions WHERE patient IS NOT NULL AND code IS NOT NULL AND start IS NOT NULL GROUP BY ALL
), codes AS (SELECT code, COUNT(*) AS n FROM onsets GROUP BY code
), pairs AS (
  SELECT f.code AS first_code, s.code AS next_code, s.day - f.day AS days FROM onsets f JOIN onsets s ON f.patient = s.patient AND f.code <> s.code
)
SELECT first_code, next_code, COUNT(*) FILTER (days > 0) AS followers, COUNT(*) FILTER (days = 0), COUNT(*) FILTER (days < 0),
       QUANTILE_DISC(days, 0.5) FILTER (days > 0),
       COUNT(*) FILTER (days > 0) * (SELECT COUNT(DISTINCT patient) FROM onsets)::DOUBLE
         / ((SELECT n FROM codes WHERE code = first_code) * (SELECT n FROM codes WHERE code = next_code))
FROM pairs GROUP BY first_code, next_code HAVING followers > 0
"""
