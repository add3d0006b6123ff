"""Follow-up, age-band and medication-timing rules on small hand-built tables.

All subjects, dates and codes below are made up for the tests. Every member
is in the no-trait cohort; fever and cough are the outcomes.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortlab.plans import analysis

COVID, FEVER, COUGH = 840539006, 386661006, 49727002
D = dt.date
TS = dt.datetime

# subject, start, code, description
CONDITIONS = [
    ("m1", D(2020, 3, 1), COVID, "COVID-19"),
    ("m1", D(2020, 3, 2), COUGH, "Cough (finding)"),
    ("m1", D(2020, 3, 5), FEVER, "Fever (finding)"),
    ("m2", D(2020, 3, 1), COVID, "COVID-19"),
    ("m2", D(2020, 3, 5), FEVER, "Fever (finding)"),
    ("m2", D(2020, 3, 20), FEVER, "Fever (finding)"),
    ("m3", D(2020, 3, 1), COVID, "COVID-19"),
    ("m3", D(2020, 3, 4), FEVER, "Fever (finding)"),
    ("m4", D(2020, 4, 1), COVID, "COVID-19"),
    ("m4", D(2020, 4, 2), FEVER, "Fever (finding)"),
    ("m5", D(2020, 3, 1), COVID, "COVID-19"),
    ("m5", D(2021, 6, 1), FEVER, "Fever (finding)"),
    ("m6", D(2020, 3, 1), COVID, "COVID-19"),
    ("m6", D(2020, 3, 2), FEVER, "Fever (finding)"),
    ("x1", D(2020, 3, 5), FEVER, "Fever (finding)"),
    (None, D(2020, 3, 5), FEVER, "Fever (finding)"),
]

# id, birthdate, deathdate (m6 is missing from the register)
PATIENTS = [
    ("m1", D(1990, 3, 1), None),
    ("m2", D(1990, 3, 2), None),
    ("m3", D(1980, 1, 1), D(2020, 3, 10)),
    ("m4", D(1950, 6, 1), D(2020, 3, 15)),
    ("m5", D(2000, 1, 1), None),
    ("x1", D(1970, 1, 1), None),
]

# subject, start
MEDICATIONS = [
    ("m1", TS(2020, 3, 1, 9, 0)),  # before both onsets
    ("m1", TS(2020, 3, 12, 23, 30)),  # fever onset + 7 days: counts; cough onset + 10 days: does not
    ("m2", TS(2020, 3, 13, 0, 0)),  # fever onset + 8 days
    ("m2", TS(2020, 3, 21, 8, 0)),  # near the repeat, not the first onset
    ("m3", TS(2020, 3, 4, 8, 0)),  # on the onset day
    ("x1", TS(2020, 3, 6, 8, 0)),  # not a member
    (None, TS(2020, 3, 6, 8, 0)),
    ("m6", None),
]

EXTRACT_END = D(2021, 4, 30)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("follow-up-tables")
    pq.write_table(
        pa.table(
            {
                "start": pa.array([r[1] for r in CONDITIONS], pa.date32()),
                "stop": pa.array([None] * len(CONDITIONS), pa.date32()),
                "patient": pa.array([r[0] for r in CONDITIONS], pa.string()),
                "encounter": pa.array([None] * len(CONDITIONS), pa.string()),
                "code": pa.array([r[2] for r in CONDITIONS], pa.int64()),
                "description": pa.array([r[3] for r in CONDITIONS], pa.string()),
            }
        ),
        root / "conditions.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "id": pa.array([r[0] for r in PATIENTS], pa.string()),
                "birthdate": pa.array([r[1] for r in PATIENTS], pa.date32()),
                "deathdate": pa.array([r[2] for r in PATIENTS], pa.date32()),
                "gender": pa.array(["F"] * len(PATIENTS), pa.string()),
            }
        ),
        root / "patients.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "start": pa.array([r[1] for r in MEDICATIONS], pa.timestamp("us")),
                "patient": pa.array([r[0] for r in MEDICATIONS], pa.string()),
                "code": pa.array([1] * len(MEDICATIONS), pa.int64()),
            }
        ),
        root / "medications.parquet",
    )
    return str(root)


def test_medication_counts_only_starts_within_seven_days_of_first_onset(spark, folder):
    got = {
        r["symptom_code"]: (r["members_with_outcome"], r["members_starting_medication"], r["share"])
        for r in analysis.medication_after_outcome(spark, folder).collect()
    }
    assert got == {FEVER: (6, 2, pytest.approx(2 / 6)), COUGH: (1, 0, 0.0)}


def test_incidence_follow_up_ends_at_death_or_extract_end(spark, folder):
    full = (EXTRACT_END - D(2020, 3, 1)).days + 1
    member_days = 4 * full + 10 + 0  # m1, m2, m5, m6 to the end; m3 dies on day 10; m4 died before the index
    rows = {r["symptom_code"]: r for r in analysis.outcome_incidence_rate(spark, folder).collect()}
    assert set(rows) == {FEVER, COUGH}
    for r in rows.values():
        assert (r["members"], r["member_days"]) == (6, member_days)
    # m4's fever follows their death, m5's the extract end; neither is a case.
    assert rows[FEVER]["cases"] == 4
    assert rows[COUGH]["cases"] == 1
    assert rows[FEVER]["rate_per_1000_member_days"] == pytest.approx(4000 / member_days)


def test_age_band_uses_whole_years_at_the_index_date(spark, folder):
    got = sorted(
        (r["age_band"] if r["age_band"] is not None else -1, r["symptom_code"], r["patients_in_cohort"], r["patients_with_symptom"])
        for r in analysis.cohort_report_by_age_band(spark, folder).collect()
    )
    # m1 turns 30 on the index date, m2 a day later; m6 has no register row.
    assert got == sorted(
        [
            (20, FEVER, 2, 2),
            (30, FEVER, 1, 1),
            (30, COUGH, 1, 1),
            (40, FEVER, 1, 1),
            (60, FEVER, 1, 1),
            (-1, FEVER, 1, 1),
        ]
    )


def test_incidence_by_age_band_keeps_each_band_s_own_member_days(spark, folder):
    full = (EXTRACT_END - D(2020, 3, 1)).days + 1
    got = sorted(
        (r["age_band"] if r["age_band"] is not None else -1, r["symptom_code"], r["members"], r["member_days"], r["cases"])
        for r in analysis.outcome_incidence_by_age_band(spark, folder).collect()
    )
    # The 60s band (m4, who died before the index date) has no case: the fever began after death.
    assert got == sorted(
        [
            (20, FEVER, 2, 2 * full, 1),
            (30, FEVER, 1, full, 1),
            (30, COUGH, 1, full, 1),
            (40, FEVER, 1, 10, 1),
            (-1, FEVER, 1, full, 1),
        ]
    )
