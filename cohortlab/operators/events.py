"""Event-level operators: code tests, the index event and the history.

All functions take an event log (any DataFrame with the spec's subject, date,
code and description columns, matched in any case) and return lazy DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.spec import StudySpec


def code_in(code: Column, codes: Iterable, dtype=None) -> Column:
    """``code IN (codes)`` with literals cast to the code column's type.

    Casting keeps string-coded logs working under ANSI mode, where comparing
    a text code with an integer literal would raise instead of matching.
    """
    values = list(codes)
    if dtype is None:
        return code.isin(values)
    return code.isin([F.lit(v).cast(dtype) for v in values])


def _code_type(events: DataFrame, spec: StudySpec):
    return events.select(spec.code_col).schema.fields[0].dataType


def is_index(events: DataFrame, spec: StudySpec) -> Column:
    """True for events carrying an index code; NULL when the code is NULL."""
    return code_in(F.col(spec.code_col), spec.index_codes, _code_type(events, spec))


def is_history(events: DataFrame, spec: StudySpec) -> Column:
    """True for events that belong in the history: a non-null code that is not excluded."""
    code = F.col(spec.code_col)
    return code.isNotNull() & ~code_in(code, spec.history_excluded, _code_type(events, spec))


def normalize_events(events: DataFrame, spec: StudySpec) -> DataFrame:
    """Project an event log onto the four study columns, named as in the spec.

    Column names match in any case and other columns are dropped, so a wide
    extract only costs the four columns the study reads.
    """
    lookup = {c.lower(): c for c in events.columns}
    cols = []
    for name in (spec.subject_col, spec.date_col, spec.code_col, spec.desc_col):
        if name.lower() not in lookup:
            raise ValueError(f"event log has no column {name!r}; columns: {events.columns}")
        cols.append(F.col(lookup[name.lower()]).alias(name))
    return events.select(*cols)


def index_events(events: DataFrame, spec: StudySpec) -> DataFrame:
    """Each subject's first index event: ``patient, covid_start_date``.

    One row per subject value with an index-code event, NULL included as one
    value. The date is the earliest non-null one, NULL if all are NULL.
    The code filter reaches the scan; the grouped ``min`` is a partial
    aggregate, so a subject with many index events costs one row per task.
    """
    s, d = spec.subject_col, spec.date_col
    return (
        events.where(is_index(events, spec))
        .groupBy(F.col(s).alias("patient"))
        .agg(F.min(d).alias("covid_start_date"))
    )


def indexed_subjects(events: DataFrame, spec: StudySpec) -> DataFrame:
    """Distinct non-null subjects with an index event (one column)."""
    s = spec.subject_col
    return events.where(F.col(s).isNotNull() & is_index(events, spec)).select(s).distinct()


def event_history(events: DataFrame, spec: StudySpec) -> DataFrame:
    """All other events of indexed subjects at any date, repeats kept.

    Columns ``patient, symptom_code, symptom_desc, condition_start_date``.
    Subjects are restricted by a left semi join against the distinct indexed
    subjects, so the history never carries the index date along.
    """
    s, d, c, t = spec.subject_col, spec.date_col, spec.code_col, spec.desc_col
    hist = events.where(F.col(s).isNotNull() & is_history(events, spec))
    return hist.join(indexed_subjects(events, spec), on=s, how="left_semi").select(
        F.col(s).alias("patient"),
        F.col(c).alias("symptom_code"),
        F.col(t).alias("symptom_desc"),
        F.col(d).alias("condition_start_date"),
    )


def first_onset_per_code(events: DataFrame, spec: StudySpec) -> DataFrame:
    """Earliest non-null onset and row count of each (subject, code) pair."""
    s, d, c = spec.subject_col, spec.date_col, spec.code_col
    return (
        events.where(F.col(s).isNotNull() & F.col(c).isNotNull())
        .groupBy(F.col(s).alias("patient"), F.col(c).alias("code"))
        .agg(F.min(d).alias("first_start"), F.count(F.lit(1)).alias("rows"))
    )
