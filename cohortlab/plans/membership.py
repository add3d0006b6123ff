"""How each subject's study membership changed as its records arrived.

Membership only depends on when a few things became known: the first index event, the
first history event, the first event of each trait, and each earlier index date. All of
these are minimums over a subject's rows, so no step orders a subject's whole record. A window sees at most one
row for each day on which the subject has an index event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.operators.events import _code_type, code_in, is_history, is_index
from cohortlab.sources import tables
from cohortlab.spec import COVID_STUDY, StudySpec


def cohort_periods(events: DataFrame, spec: StudySpec, known: str) -> DataFrame:
    """Rows (patient, cohort, since, until): when a subject's traits put it into a cohort.

    A subject starts in the residual cohort unless a trait is known, moves to the cohort
    of its first trait and leaves the study with the second. ``until`` is null at the end.
    """
    code, kind = F.col(spec.code_col), _code_type(events, spec)

    def first(condition):
        return F.min(F.when(condition, F.col(known)))

    firsts = events.where(F.col(spec.subject_col).isNotNull()).groupBy(F.col(spec.subject_col).alias("patient")).agg(
        first(is_index(events, spec)).alias("indexed"),
        first(is_history(events, spec)).alias("history"),
        *[first(is_history(events, spec) & code_in(code, c.codes, kind)).alias(f"trait_{i}") for i, c in enumerate(spec.cohorts)],
    )
    traits = F.array(*[F.struct(F.col(f"trait_{i}").alias("at"), F.lit(c.id).alias("cohort")) for i, c in enumerate(spec.cohorts)])
    known_traits = F.array_sort(F.filter(traits, lambda t: t["at"].isNotNull()))
    begun = firsts.where("indexed IS NOT NULL AND history IS NOT NULL").select(
        "patient", F.greatest("indexed", "history").alias("begin"), F.get(known_traits, 0).alias("one"), F.get(known_traits, 1).alias("two")
    )
    without = F.struct(F.lit(spec.residual_id).alias("cohort"), F.col("begin").alias("since"), F.col("one.at").alias("until"))
    with_one = F.struct(F.col("one.cohort").alias("cohort"), F.greatest("begin", "one.at").alias("since"), F.col("two.at").alias("until"))
    periods = begun.select("patient", F.inline(F.array(without, with_one)))
    return periods.where("cohort IS NOT NULL AND (until IS NULL OR since < until)")


def index_date_periods(events: DataFrame, spec: StudySpec, known: str) -> DataFrame:
    """Rows (patient, index_date, since, until): each date that was a subject's earliest index date so far."""
    found = events.where(F.col(spec.subject_col).isNotNull() & is_index(events, spec))
    days = found.groupBy(F.col(spec.subject_col).alias("patient"), F.col(spec.date_col).alias("day")).agg(F.min(known).alias("since"))
    in_order = Window.partitionBy("patient").orderBy("since")
    earliest = (
        days.groupBy("patient", "since")
        .agg(F.min("day").alias("day"))
        .withColumn("index_date", F.min("day").over(in_order))
        .withColumns({"before": F.lag("index_date").over(in_order), "place": F.row_number().over(in_order)})
        .where((F.col("place") == 1) | ~F.col("index_date").eqNullSafe(F.col("before")))
    )
    return earliest.select("patient", "index_date", "since", F.lead("since").over(in_order).alias("until"))


def membership_periods(events: DataFrame, spec: StudySpec, known: str = "recorded") -> DataFrame:
    """One row for each longest period in which a subject was in one cohort with one index date.

    ``known`` is the column that says when a row entered the record. Rows known at the same time take effect together.
    """
    dates = index_date_periods(events, spec, known).withColumnsRenamed({"since": "dated", "until": "redated"})
    both = cohort_periods(events, spec, known).join(dates, "patient")
    return both.select(
        "patient",
        F.greatest("since", "dated").alias("valid_from"),
        F.least("until", "redated").alias("valid_to"),  # skips nulls: a period that never ends gives way
        "cohort",
        "index_date",
    ).where("valid_to IS NULL OR valid_from < valid_to")


def cohort_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every subject's past and present study memberships, by the time at which rows were recorded."""
    events = tables.read_table(spark, folder, "conditions", ["patient", "start", "code", "recorded"])
    return membership_periods(events, COVID_STUDY)


COHORT_HISTORY_SQL = """
WITH steps AS (  -- each subject's state after all rows recorded at one time
  SELECT DISTINCT patient, recorded,
         MIN(start) FILTER (WHERE code = 840539006) OVER w AS index_date,
         COALESCE(BOOL_OR(code = 840539006) OVER w, false) AND COALESCE(BOOL_OR(code NOT IN (840539006, 840544004)) OVER w, false) AS has_history,
         COALESCE(BOOL_OR(code IN (47200007, 72892002, 79586000)) OVER w, false)::INT AS a,
         COALESCE(BOOL_OR(code IN (195967001, 233678006)) OVER w, false)::INT AS b,
         COALESCE(BOOL_OR(code = 449868002) OVER w, false)::INT AS c
  FROM conditions WHERE patient IS NOT NULL
  WINDOW w AS (PARTITION BY patient ORDER BY recorded RANGE UNBOUNDED PRECEDING)
), states AS (
  SELECT patient, recorded, index_date,
         CASE WHEN NOT has_history OR a + b + c > 1 THEN NULL WHEN a = 1 THEN 'A' WHEN b = 1 THEN 'B' WHEN c = 1 THEN 'C' ELSE 'D' END AS cohort
  FROM steps
), changes AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR cohort IS DISTINCT FROM LAG(cohort) OVER w OR index_date IS DISTINCT FROM LAG(index_date) OVER w AS changed
  FROM states WINDOW w AS (PARTITION BY patient ORDER BY recorded)
), periods AS (
  SELECT patient, recorded AS valid_from, LEAD(recorded) OVER (PARTITION BY patient ORDER BY recorded) AS valid_to, cohort, index_date
  FROM changes WHERE changed
)
SELECT patient, valid_from, valid_to, cohort, index_date FROM periods WHERE cohort IS NOT NULL
"""
