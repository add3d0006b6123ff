"""The cohort study as one lazy plan, and its step-by-step relations.

``CohortStudy`` builds every relation of the study from an event log and a
specification: the per-subject profile, members, cohort sizes, outcome rows,
outcome counts and the ranked report. Relations are lazy and share subplans,
so an action only runs what it needs; ``persist_profile`` keeps the
per-subject table for jobs that run several actions over it.

The query functions at the bottom take ``(spark, folder)``: they read the
tables of ``folder`` and return the relation named after them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.operators import cohorts as C
from cohortlab.operators import events as E
from cohortlab.operators import outcomes as O
from cohortlab.session import ensure_checkpoint_dir, output_path
from cohortlab.sources import files, tables
from cohortlab.spec import COVID_STUDY, StudySpec


class CohortStudy:
    """All relations of one cohort study over one event log."""

    def __init__(self, events: DataFrame, spec: StudySpec = COVID_STUDY):
        self.spec = spec
        self.events = E.normalize_events(events, spec)
        self._persisted: list[DataFrame] = []

    @cached_property
    def profile(self) -> DataFrame:
        return C.subject_profile(self.events, self.spec)

    def persist_profile(self) -> "CohortStudy":
        """Keep the per-subject profile for several actions; release with ``unpersist``."""
        self.__dict__["profile"] = self.profile.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(self.profile)
        return self

    def keep_members(self) -> "CohortStudy":
        """Compute the members now and keep them in the checkpoint folder, for plans that use them several times."""
        ensure_checkpoint_dir(self.events.sparkSession)
        self.__dict__["members"] = self.members.checkpoint()
        return self

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    @cached_property
    def index(self) -> DataFrame:
        return E.index_events(self.events, self.spec)

    @cached_property
    def history(self) -> DataFrame:
        return E.event_history(self.events, self.spec)

    @cached_property
    def flags(self) -> DataFrame:
        return C.subject_flags(self.profile, self.spec)

    @cached_property
    def labels(self) -> DataFrame:
        return C.cohort_labels(self.profile, self.spec)

    @cached_property
    def members(self) -> DataFrame:
        return C.members(self.profile, self.spec)

    @cached_property
    def sizes(self) -> DataFrame:
        return C.cohort_sizes(self.members)

    @cached_property
    def outcomes(self) -> DataFrame:
        return O.outcome_events(self.events, self.members, self.spec)

    @cached_property
    def counts(self) -> DataFrame:
        return O.outcome_counts(self.outcomes, self.sizes)

    @cached_property
    def ranked(self) -> DataFrame:
        return O.rank_outcomes(self.counts, len(self.spec.cohort_ids))

    @cached_property
    def top(self) -> DataFrame:
        return O.top_outcomes(self.counts, self.spec.top_k)

    @cached_property
    def report(self) -> DataFrame:
        """The report in output order: cohort, then rank."""
        return self.top.orderBy("cohort", "rank").select(*O.REPORT_COLUMNS)

    def member_outcome_codes(self) -> DataFrame:
        """Distinct (member, cohort, outcome code) triples, descriptions ignored."""
        return self.outcomes.select("patient", "cohort", "symptom_code").distinct()


def study_of(spark: SparkSession, folder: str, spec: StudySpec = COVID_STUDY) -> CohortStudy:
    cols = [spec.subject_col, spec.date_col, spec.code_col, spec.desc_col]
    return CohortStudy(tables.read_table(spark, folder, "conditions", cols), spec)


# ---------------------------------------------------------------------------
# Queries over a folder of tables
# ---------------------------------------------------------------------------


def cohort_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole study job: the ten most common outcomes on or after the first
    confirmed diagnosis in each of the four exclusive cohorts.

    Writes the report as one headed tab-separated file (ordered by cohort,
    then rank) to ``output``, replacing earlier output, and returns the rows.
    """
    return run_report(study_of(spark, folder), output or output_path(spark, "cohort_report"))


def run_report(study: CohortStudy, path: str) -> DataFrame:
    """Compute the report once, write it to ``path`` and return it.

    The per-subject profile feeds both the members and the cohort sizes, so
    it is persisted while the report is computed; the report itself (at most
    k rows per cohort) is checkpointed to the shared checkpoint folder, so
    the write and the returned frame read it instead of recomputing the study.
    """
    ensure_checkpoint_dir(study.events.sparkSession)
    study.persist_profile()
    try:
        report = study.report.checkpoint(eager=True)
    finally:
        study.unpersist()
    write_report(report, path)
    return report


def report_from_csv(spark: SparkSession, extract: str, output: str | None = None) -> DataFrame:
    """The whole study job over a headed CSV extract, plain or gzipped."""
    used = [f for f in files.CONDITION_EXTRACT_SCHEMA if f.name in ("PATIENT", "START", "CODE", "DESCRIPTION")]
    events = files.read_csv(spark, extract, StructType(used))
    return run_report(CohortStudy(events), output or output_path(spark, "cohort_report_from_csv"))


def write_report(report: DataFrame, path: str) -> None:
    files.write_tsv(report, path)


def index_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's first confirmed diagnosis date."""
    return study_of(spark, folder).index


def event_history(spark: SparkSession, folder: str) -> DataFrame:
    """All other conditions of indexed subjects, at any date, repeats kept."""
    return study_of(spark, folder).history


def study_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per subject: index status and date, history, trait flags and cohort."""
    study = study_of(spark, folder)
    return C.named_flags(study.profile, study.spec)


def subject_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject with history, whether each trait code set ever occurs in it."""
    return study_of(spark, folder).flags


def cohort_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every subject with history labelled by cohort, overlaps marked 'exclude'."""
    return study_of(spark, folder).labels


def assign_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort members with cohort id and name."""
    return study_of(spark, folder).members.select("patient", "cohort", "cohort_name")


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members of each non-empty cohort."""
    return study_of(spark, folder).sizes


def outcome_events(spark: SparkSession, folder: str) -> DataFrame:
    """Members' history rows on or after their index date, with cohort and index date."""
    return study_of(spark, folder).outcomes


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members per cohort and outcome, with the cohort size; no cut."""
    return study_of(spark, folder).keep_members().counts


def rank_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every outcome row of each cohort numbered by subject count."""
    return study_of(spark, folder).ranked


def top_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The report rows with their rank, as a relation for further use."""
    return study_of(spark, folder).keep_members().top


def first_onset_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest recorded onset of each condition code for each subject."""
    events = tables.read_table(spark, folder, "conditions", ["patient", "start", "code"])
    return E.first_onset_per_code(events, COVID_STUDY)


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects surviving each step of the study, from all subjects to each cohort.

    One pass over the profile counts every stage as a conditional count; the
    members with an outcome come from the outcome rows. Every stage appears,
    with zero where none.
    """
    study = study_of(spark, folder)
    spec = study.spec
    p = study.profile
    overlap = F.col("has_history") & (C.flag_count(spec) >= 2)
    stage_counts = [
        ("subjects", F.count(F.lit(1))),
        ("indexed", F.count_if(F.col("indexed"))),
        ("with_history", F.count_if(F.col("has_history"))),
        ("overlap_dropped", F.count_if(overlap)),
    ]
    for cid in spec.cohort_ids:
        stage_counts.append((f"cohort_{cid}", F.count_if(F.col("cohort") == F.lit(cid))))
    wide = p.agg(*[expr.alias(name) for name, expr in stage_counts])
    stack = "stack({n}, {pairs}) as (stage, subjects)".format(
        n=len(stage_counts), pairs=", ".join(f"'{name}', `{name}`" for name, _ in stage_counts)
    )
    long = wide.selectExpr(stack)
    with_outcome = study.outcomes.agg(F.count_distinct("patient").alias("subjects")).select(
        F.lit("with_outcome").alias("stage"), "subjects"
    )
    return long.unionByName(with_outcome)


def overlap_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """The indexed subjects the study drops: no history, or several trait flags."""
    study = study_of(spark, folder)
    dropped = study.profile.where(F.col("indexed") & F.col("cohort").isNull()).select(
        "patient",
        "index_date",
        F.when(F.col("has_history"), F.lit("several_traits")).otherwise(F.lit("no_history")).alias("reason"),
        *C.flag_names(study.spec),
    )
    return C.named_flags(dropped, study.spec)


def custom_cohort_report(
    spark: SparkSession,
    folder: str,
    spec: StudySpec = COVID_STUDY,
) -> DataFrame:
    """The cohort report for a caller's own study specification.

    Index codes, excluded codes, the named cohort code sets, the residual
    cohort and k all come from ``spec``; with the preset this equals
    ``cohort_report``.
    """
    return study_of(spark, folder, spec).report
