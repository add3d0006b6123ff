"""Study specification: which codes index a subject, which are left out of the
history, which code sets define the exclusive cohorts, and how many outcomes a
report keeps per cohort.

A specification is plain immutable data. Every operator takes one, so the same
plan runs any cohort study over any coded event log; ``COVID_STUDY`` is the
preset for the COVID-19 cohort study.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CohortDef:
    """One trait cohort: an id, a display name and the codes that flag it."""

    id: str
    name: str | None
    codes: tuple[int, ...]


@dataclass(frozen=True)
class StudySpec:
    """Parameters of a cohort study over an event log.

    ``index_codes`` mark the index event; a subject's index date is the earliest
    non-null date of such events. ``excluded_codes`` (together with the index
    codes) never enter the history. A subject whose history holds codes of
    exactly one cohort's set joins that cohort, none joins ``residual_id``, and
    two or more join none. ``top_k`` outcomes are reported per cohort.
    Column names map the caller's event log onto the study's roles.
    """

    index_codes: tuple[int, ...]
    excluded_codes: tuple[int, ...]
    cohorts: tuple[CohortDef, ...]
    residual_id: str = "D"
    residual_name: str | None = None
    top_k: int = 10
    subject_col: str = "patient"
    date_col: str = "start"
    code_col: str = "code"
    desc_col: str = "description"
    overlap_name: str = field(default="exclude")

    def __post_init__(self) -> None:
        if not self.index_codes:
            raise ValueError("a study needs at least one index code")
        if self.top_k < 1:
            raise ValueError("top_k must be positive")
        ids = [c.id for c in self.cohorts] + [self.residual_id]
        if len(set(ids)) != len(ids):
            raise ValueError(f"cohort ids must be distinct: {ids}")
        for c in self.cohorts:
            if not c.codes:
                raise ValueError(f"cohort {c.id} has no codes")

    @property
    def history_excluded(self) -> tuple[int, ...]:
        """Codes kept out of the history: the index codes and the excluded ones."""
        seen: dict[int, None] = {}
        for c in (*self.index_codes, *self.excluded_codes):
            seen[c] = None
        return tuple(seen)

    @property
    def cohort_ids(self) -> tuple[str, ...]:
        return tuple(c.id for c in self.cohorts) + (self.residual_id,)

    def cohort_names(self) -> dict[str, str | None]:
        names = {c.id: c.name for c in self.cohorts}
        names[self.residual_id] = self.residual_name
        return names


# Study codes of the COVID-19 cohort study (SNOMED CT concept ids):
# 840539006 confirmed COVID-19 (the index event), 840544004 suspected COVID-19;
# pregnancy 47200007, 72892002, 79586000; asthma 195967001, 233678006;
# smoker 449868002.
CONFIRMED_COVID = 840539006
SUSPECTED_COVID = 840544004

COVID_STUDY = StudySpec(
    index_codes=(CONFIRMED_COVID,),
    excluded_codes=(CONFIRMED_COVID, SUSPECTED_COVID),
    cohorts=(
        CohortDef("A", "pregnancy", (47200007, 72892002, 79586000)),
        CohortDef("B", "asthma", (195967001, 233678006)),
        CohortDef("C", "smoker", (449868002,)),
    ),
    residual_id="D",
    residual_name=None,
    top_k=10,
)

# End of follow-up of the extract: deaths are recorded up to this day.
EXTRACT_END_DATE = "2021-04-30"
