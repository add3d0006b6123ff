"""cohortlab: cohort studies over logs of dated, coded events, on Spark."""

from cohortlab.spec import COVID_STUDY, CohortDef, StudySpec

__all__ = ["COVID_STUDY", "CohortDef", "StudySpec"]
