"""Outcome operators: events on or after the index date, distinct-subject counts,
ranking and the per-cohort top k.

Counting happens before anything is joined to the cohort sizes, and ranking
happens after counting, so the only wide operations over event rows are the
member join and the distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.events import is_history
from cohortlab.operators.ranking import global_row_number
from cohortlab.spec import StudySpec

REPORT_COLUMNS = [
    "cohort",
    "cohort_name",
    "symptom_code",
    "symptom_desc",
    "patients_in_cohort",
    "patients_with_symptom",
    "percent_patients_with_symptom",
]


def dated_history(events: DataFrame, spec: StudySpec) -> DataFrame:
    """History rows with a non-null date, renamed to the outcome columns."""
    s, d, c, t = spec.subject_col, spec.date_col, spec.code_col, spec.desc_col
    return events.where(F.col(s).isNotNull() & F.col(d).isNotNull() & is_history(events, spec)).select(
        F.col(s).alias("patient"),
        F.col(c).alias("symptom_code"),
        F.col(t).alias("symptom_desc"),
        F.col(d).alias("condition_start_date"),
    )


def outcome_events(events: DataFrame, member_rows: DataFrame, spec: StudySpec) -> DataFrame:
    """Members' history rows starting on or after their index date, repeats kept.

    The index day counts and there is no upper bound. The date test travels
    into the sort-merge join condition; both sides are hash-partitioned by
    subject, and adaptive execution splits a subject with a huge record.
    """
    m = member_rows.where(F.col("index_date").isNotNull())
    return (
        dated_history(events, spec)
        .join(m, on="patient", how="inner")
        .where(F.col("condition_start_date") >= F.col("index_date"))
        .select(
            "patient",
            "cohort",
            "cohort_name",
            "symptom_code",
            "symptom_desc",
            "condition_start_date",
            F.col("index_date").alias("covid_start_date"),
        )
    )


def outcome_counts(outcomes: DataFrame, sizes: DataFrame, keys=("symptom_code", "symptom_desc")) -> DataFrame:
    """Distinct members per cohort and outcome key, with the cohort size.

    ``sizes`` has at most one row per cohort of the spec, a bound fixed by the
    spec, so it is broadcast; the count itself is a two-level distinct
    aggregate whose first level is keyed by subject and so spreads hot codes.
    """
    counted = outcomes.groupBy("cohort", *keys).agg(F.count_distinct("patient").alias("patients_with_symptom"))
    return counted.join(F.broadcast(sizes), on="cohort", how="inner").select(
        "cohort", "cohort_name", *keys, "patients_in_cohort", "patients_with_symptom"
    )


def ranking_order(count_col: str, desc_col: str, code_col: str) -> list[Column]:
    """Count descending, then description ascending with NULL first (binary order), then code."""
    return [F.desc(count_col), F.asc_nulls_first(desc_col), F.asc(code_col)]


def with_rank(
    df: DataFrame,
    partition: list[str],
    count_col: str,
    desc_col: str,
    code_col: str,
    name: str = "row_num",
) -> DataFrame:
    """Number rows within each partition by the study's ranking order."""
    w = Window.partitionBy(*partition).orderBy(*ranking_order(count_col, desc_col, code_col))
    return df.withColumn(name, F.row_number().over(w))


def top_k(
    df: DataFrame,
    partition: list[str],
    count_col: str,
    desc_col: str,
    code_col: str,
    k: int,
    name: str = "rank",
) -> DataFrame:
    """The first k rows of each partition by the ranking order.

    The rank is compared with a literal, which lets the optimizer insert a
    partial per-group limit before the shuffle: each task sends at most k
    rows per group however many distinct outcomes there are.
    """
    return with_rank(df, partition, count_col, desc_col, code_col, name).where(F.col(name) <= F.lit(k))


def fraction(num: str, den: str) -> Column:
    """Unrounded ``num / den`` as a double; NULL when the denominator is 0."""
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def rank_outcomes(counts: DataFrame, max_cohorts: int | None = None) -> DataFrame:
    """Every outcome row numbered within its cohort, with the outcome fraction.

    All rows are numbered (no per-group limit bounds the work), and a study
    has only a handful of cohorts, so the numbers come from a range-sorted
    spread over many tasks rather than one window task per cohort.
    """
    order = ranking_order("patients_with_symptom", "symptom_desc", "symptom_code")
    ranked = global_row_number(counts, ["cohort"], order, max_groups=max_cohorts)
    return ranked.select(
        *REPORT_COLUMNS[:-1],
        fraction("patients_with_symptom", "patients_in_cohort").alias("percent_patients_with_symptom"),
        "row_num",
    )


def top_outcomes(counts: DataFrame, k: int) -> DataFrame:
    """The report rows with their rank (1..k) within each cohort."""
    best = top_k(counts, ["cohort"], "patients_with_symptom", "symptom_desc", "symptom_code", k)
    return best.select(
        *REPORT_COLUMNS[:-1],
        fraction("patients_with_symptom", "patients_in_cohort").alias("percent_patients_with_symptom"),
        "rank",
    )
