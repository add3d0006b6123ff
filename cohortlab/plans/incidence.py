"""Incidence of the index event over calendar time, and repeat infections.

New cases come from each subject's index date (one row per subject), so the
counts per day or week are aggregates over subjects. The calendar of days or
weeks between the first and last case is generated with ``sequence`` and
left-joined, which fills quiet days with zero; running totals and moving
averages are windows over that calendar, whose length is bounded by the span
of dates, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions import dates
from cohortlab.operators.events import is_index
from cohortlab.operators.intervals import split_by_gap
from cohortlab.sources import tables
from cohortlab.spec import COVID_STUDY, StudySpec


def dated_index(spark: SparkSession, folder: str, spec: StudySpec = COVID_STUDY) -> DataFrame:
    """``patient, index_date`` for non-null subjects with a non-null index date."""
    c = tables.read_table(spark, folder, "conditions", ["patient", "start", "code"])
    return (
        c.where(F.col("patient").isNotNull() & F.col("start").isNotNull() & is_index(c, spec))
        .groupBy("patient")
        .agg(F.min("start").alias("index_date"))
    )


def _calendar(counts: DataFrame, key: str, step: str) -> DataFrame:
    span = counts.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).where(F.col("lo").isNotNull())
    cal = span.select(F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias(key))
    return cal.join(counts, on=key, how="left").withColumn("new_subjects", F.coalesce("new_subjects", F.lit(0)))


def weekly_index_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """New confirmed cases per ISO week (Monday start) with a running total; empty weeks included."""
    idx = dated_index(spark, folder)
    weekly = idx.groupBy(dates.week_start(F.col("index_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_subjects")
    )
    filled = _calendar(weekly, "week_start", "7 DAYS")
    w = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("cumulative_subjects", F.sum("new_subjects").over(w)).select(
        "week_start", "new_subjects", "cumulative_subjects"
    )


def rolling_index_average(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new confirmed cases with their trailing seven-day average (always divided by 7)."""
    idx = dated_index(spark, folder)
    daily = idx.groupBy(F.col("index_date").alias("day")).agg(F.count(F.lit(1)).alias("new_subjects"))
    filled = _calendar(daily, "day", "1 DAY")
    w = Window.orderBy("day").rowsBetween(-6, Window.currentRow)
    return filled.withColumn("avg_7d", F.sum("new_subjects").over(w) / F.lit(7.0)).select(
        "day", "new_subjects", "avg_7d"
    )


def reinfection_episodes(spark: SparkSession, folder: str, gap_days: int = 90, spec: StudySpec = COVID_STUDY) -> DataFrame:
    """Each subject's confirmed diagnoses split into infection episodes by a gap of more than 90 days."""
    c = tables.read_table(spark, folder, "conditions", ["patient", "start", "code"])
    days = (
        c.where(F.col("patient").isNotNull() & F.col("start").isNotNull() & is_index(c, spec))
        .select("patient", F.col("start").alias("day"))
        .distinct()
    )
    numbered = split_by_gap(days, ["patient"], "day", gap_days, "episode_no")
    return numbered.groupBy("patient", "episode_no").agg(
        F.min("day").alias("episode_start"),
        F.max("day").alias("episode_end"),
        F.count(F.lit(1)).alias("diagnosis_days"),
    )
