"""Subject-level operators: the per-subject profile, trait flags and exclusive cohorts.

The whole split into cohorts is one conditional aggregation per subject
(``subject_profile``). It is a hash aggregate with a map-side partial step, so
a subject with a huge record still sends one partial row per task to the
shuffle, and the result is hash-partitioned by subject, ready for the joins of
the outcome step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.events import _code_type, code_in, is_history, is_index
from cohortlab.spec import StudySpec


def flag_names(spec: StudySpec) -> list[str]:
    """Flag columns inside the study, named by position: names of cohorts may repeat or clash with other columns."""
    return [f"flag_{i}" for i in range(len(spec.cohorts))]


def named_flags(df: DataFrame, spec: StudySpec) -> DataFrame:
    """``df`` with its flag columns named for their cohorts, as results show them."""
    return df.withColumnsRenamed({f: c.name or f"flag_{c.id}" for f, c in zip(flag_names(spec), spec.cohorts)})


def profile_partials(events: DataFrame, spec: StudySpec) -> DataFrame:
    """Per non-null subject, the mergeable parts of its study status.

    Columns: ``patient, indexed, index_date, any_history, <one flag per
    cohort>``. Every column is an OR or a MIN over the subject's events, so
    partials of disjoint (or even overlapping) batches of events merge by
    ``profile_merges`` into the partials of their union: merging is
    associative, commutative and idempotent.
    """
    s, d, c = spec.subject_col, spec.date_col, spec.code_col
    dtype = _code_type(events, spec)
    idx = F.coalesce(is_index(events, spec), F.lit(False))
    hist = F.coalesce(is_history(events, spec), F.lit(False))
    aggs = [
        F.max(idx).alias("indexed"),
        F.min(F.when(idx, F.col(d))).alias("index_date"),
        F.max(hist).alias("any_history"),
    ]
    for name, cohort in zip(flag_names(spec), spec.cohorts):
        in_set = F.coalesce(code_in(F.col(c), cohort.codes, dtype), F.lit(False))
        aggs.append(F.max(hist & in_set).alias(name))
    return events.where(F.col(s).isNotNull()).groupBy(F.col(s).alias("patient")).agg(*aggs)


def profile_merges(spec: StudySpec) -> dict[str, Column]:
    """For each column of the partials, the aggregate that combines several rows of one subject."""
    ors = ["indexed", "any_history", *flag_names(spec)]
    return {"index_date": F.min("index_date")} | {name: F.max(name) for name in ors}


def finish_profile(partials: DataFrame, spec: StudySpec) -> DataFrame:
    """Study status from merged partials: history needs an index event, flags need history."""
    flags = flag_names(spec)
    prof = partials.withColumn("has_history", F.col("indexed") & F.col("any_history")).select(
        "patient",
        "indexed",
        "index_date",
        "has_history",
        *[(F.col("has_history") & F.col(f)).alias(f) for f in flags],
    )
    return prof.withColumn("cohort", F.when(F.col("has_history"), cohort_of_flags(spec)))


def subject_profile(events: DataFrame, spec: StudySpec) -> DataFrame:
    """One row per non-null subject with its study status.

    Columns: ``patient, indexed, index_date, has_history, <one flag per
    cohort>, cohort``. ``indexed``: some event has an index code.
    ``index_date``: earliest non-null date of those events. ``has_history``:
    indexed and some event has a non-null, non-excluded code. A flag is set
    when some history event, at any date, has a code of that cohort's set.
    ``cohort`` is NULL without history, the cohort's id for exactly one flag,
    the residual id for none and NULL for two or more.
    """
    return finish_profile(profile_partials(events, spec), spec)


def flag_count(spec: StudySpec) -> Column:
    return reduce(lambda a, b: a + b, [F.col(f).cast("int") for f in flag_names(spec)], F.lit(0))


def cohort_of_flags(spec: StudySpec) -> Column:
    """Cohort id from the flag columns: one flag gives its cohort, none the residual, several NULL."""
    n = flag_count(spec)
    expr = F.when(n == 0, F.lit(spec.residual_id))
    for flag, cohort in zip(flag_names(spec), spec.cohorts):
        expr = expr.when((n == 1) & F.col(flag), F.lit(cohort.id))
    return expr


def cohort_name_of(spec: StudySpec, cohort: Column) -> Column:
    """Display name of a cohort id; the residual cohort's name is NULL in the preset."""
    expr = None
    for cid, name in spec.cohort_names().items():
        cond = cohort == F.lit(cid)
        value = F.lit(name).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def subject_flags(profile: DataFrame, spec: StudySpec) -> DataFrame:
    """Subjects with history and whether each trait set ever occurs in it."""
    return named_flags(profile.where("has_history").select("patient", *flag_names(spec)), spec)


def cohort_labels(profile: DataFrame, spec: StudySpec) -> DataFrame:
    """Every subject with history labelled by cohort; overlaps get a NULL id and name 'exclude'."""
    return profile.where("has_history").select(
        "patient",
        F.col("cohort"),
        F.when(F.col("cohort").isNull(), F.lit(spec.overlap_name))
        .otherwise(cohort_name_of(spec, F.col("cohort")))
        .alias("cohort_name"),
    )


def members(profile: DataFrame, spec: StudySpec) -> DataFrame:
    """Cohort members: ``patient, cohort, cohort_name, index_date``.

    Subjects with history and at most one flag. Overlaps are removed by an
    explicit test on the cohort id, so the residual cohort (whose name is
    NULL) is never lost.
    """
    return profile.where(F.col("has_history") & F.col("cohort").isNotNull()).select(
        "patient", "cohort", cohort_name_of(spec, F.col("cohort")).alias("cohort_name"), "index_date"
    )


def cohort_sizes(member_rows: DataFrame) -> DataFrame:
    """Members per non-empty cohort: ``cohort, cohort_name, patients_in_cohort``.

    ``members`` holds one row per subject, so a plain count is the distinct
    count; the result has at most one row per cohort of the spec.
    """
    return member_rows.groupBy("cohort", "cohort_name").agg(F.count(F.lit(1)).alias("patients_in_cohort"))
