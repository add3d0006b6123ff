"""Small hand-built event logs that pin down each rule of the study.

All subjects, dates and codes below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from cohortlab.plans.study import CohortStudy
from cohortlab.spec import COVID_STUDY, CohortDef, StudySpec

SCHEMA = T.StructType(
    [
        T.StructField("START", T.DateType()),
        T.StructField("PATIENT", T.StringType()),
        T.StructField("CODE", T.LongType()),
        T.StructField("DESCRIPTION", T.StringType()),
        T.StructField("EXTRA", T.StringType()),
    ]
)

# start, patient, code, description (an empty field is NULL)
EDGE_ROWS = """
2020-03-10,p01,840539006,COVID-19
2020-04-01,p01,840539006,COVID-19
2020-03-10,p01,840544004,Suspected COVID-19
2019-06-01,p01,72892002,Normal pregnancy
2020-03-09,p01,49727002,Cough (finding)
2020-03-10,p01,386661006,Fever (finding)
2020-03-20,p01,386661006,Fever (finding)
2020-03-05,p02,840539006,COVID-19
2020-04-15,p02,79586000,Tubal pregnancy
2020-04-16,p02,47200007,Non-low risk pregnancy
2020-03-06,p02,386661006,Fever (finding)
2020-03-01,p03,840539006,COVID-19
2005-01-01,p03,233678006,Childhood asthma
2020-03-02,p03,49727002,Cough (finding)
2020-03-01,p04,840539006,COVID-19
2010-01-01,p04,195967001,Asthma
2020-03-02,p05,840539006,COVID-19
2000-01-01,p05,449868002,Smokes tobacco daily
2020-03-02,p05,386661006,Fever (finding)
2020-03-02,p06,840539006,COVID-19
2010-01-01,p06,195967001,Asthma
2000-01-01,p06,449868002,Smokes tobacco daily
2020-03-03,p06,386661006,Fever (finding)
2020-03-03,p07,840539006,COVID-19
2020-03-03,p07,840544004,Suspected COVID-19
2020-03-03,p08,840544004,Suspected COVID-19
2020-03-04,p08,386661006,Fever (finding)
2020-03-03,p09,840539006,COVID-19
2020-03-04,p09,386661006,Fever (finding)
2023-01-01,p09,49727002,Cough (finding)
2020-03-04,p10,840539006,COVID-19
2020-03-05,p10,386661006,Fever
,p11,840539006,COVID-19
2020-03-05,p11,49727002,Cough (finding)
2020-03-04,p12,840539006,COVID-19
,p12,49727002,Cough (finding)
2020-03-04,p13,840539006,COVID-19
2020-03-05,p13,,Uncoded
2020-03-04,p14,840539006,COVID-19
2020-03-05,p14,84229001,
2020-03-04,,840539006,COVID-19
2020-03-05,,386661006,Fever (finding)
"""

EXPECTED_REPORT = [
    ("A", "pregnancy", 386661006, "Fever (finding)", 2, 2, 1.0),
    ("A", "pregnancy", 47200007, "Non-low risk pregnancy", 2, 1, 0.5),
    ("A", "pregnancy", 79586000, "Tubal pregnancy", 2, 1, 0.5),
    ("B", "asthma", 49727002, "Cough (finding)", 2, 1, 0.5),
    ("C", "smoker", 386661006, "Fever (finding)", 1, 1, 1.0),
    ("D", None, 84229001, None, 5, 1, 0.2),
    ("D", None, 49727002, "Cough (finding)", 5, 1, 0.2),
    ("D", None, 386661006, "Fever", 5, 1, 0.2),
    ("D", None, 386661006, "Fever (finding)", 5, 1, 0.2),
]


def _parse(text: str) -> list[tuple]:
    rows = []
    for line in text.strip().splitlines():
        start, patient, code, desc = line.split(",")
        rows.append(
            (
                dt.date.fromisoformat(start) if start else None,
                patient or None,
                int(code) if code else None,
                desc or None,
                "ignored",
            )
        )
    return rows


def _study(spark, rows, spec=COVID_STUDY):
    return CohortStudy(spark.createDataFrame(rows, SCHEMA), spec)


def test_edge_report(spark):
    report = [tuple(r) for r in _study(spark, _parse(EDGE_ROWS)).report.collect()]
    assert report == EXPECTED_REPORT


def test_edge_relation_sizes(spark):
    s = _study(spark, _parse(EDGE_ROWS))
    assert s.index.count() == 14
    assert s.history.count() == 21
    sizes = {r["cohort"]: r["patients_in_cohort"] for r in s.sizes.collect()}
    assert sizes == {"A": 2, "B": 2, "C": 1, "D": 5}


def test_edge_labels_and_overlaps(spark):
    s = _study(spark, _parse(EDGE_ROWS))
    labels = {r["patient"]: (r["cohort"], r["cohort_name"]) for r in s.labels.collect()}
    assert labels["p06"] == (None, "exclude")
    assert labels["p09"] == ("D", None)
    assert "p07" not in labels and "p13" not in labels and "p08" not in labels
    prof = {r["patient"]: r for r in s.profile.collect()}
    assert prof["p11"]["indexed"] and prof["p11"]["index_date"] is None and prof["p11"]["cohort"] == "D"
    assert not prof["p08"]["indexed"]
    assert prof["p07"]["indexed"] and not prof["p07"]["has_history"]


def test_repeats_and_order_change_nothing(spark):
    rows = _parse(EDGE_ROWS)
    twice = list(reversed(rows)) + rows
    report = [tuple(r) for r in _study(spark, twice).report.collect()]
    assert report == EXPECTED_REPORT


def _tie_rows(index_day: str | None, descs):
    rows = []
    if index_day:
        rows.append((dt.date.fromisoformat(index_day), "s1", 840539006, "COVID-19", None))
    for code, desc in zip(range(1, 13), descs):
        rows.append((dt.date(2020, 3, 2), "s1", code, desc, None))
    return rows


def test_ties_break_by_description(spark):
    descs = [f"d{13 - c:02d}" for c in range(1, 13)]
    report = _study(spark, _tie_rows("2020-03-01", descs)).report.collect()
    assert [r["symptom_code"] for r in report] == list(range(12, 2, -1))


def test_ties_break_by_code_last(spark):
    report = _study(spark, _tie_rows("2020-03-01", ["same"] * 12)).report.collect()
    assert [r["symptom_code"] for r in report] == list(range(1, 11))


def test_outcomes_before_index_leave_no_rows(spark):
    s = _study(spark, _tie_rows("2020-03-03", ["same"] * 12))
    assert s.report.count() == 0
    assert [tuple(r) for r in s.sizes.collect()] == [("D", None, 1)]


def test_no_index_event_no_rows(spark):
    assert _study(spark, _tie_rows(None, ["same"] * 12)).report.count() == 0


def test_custom_study_with_text_codes(spark):
    # Made-up event log with text codes and other column names.
    schema = "who string, day date, dx string, label string"
    rows = [
        ("u1", dt.date(2021, 1, 1), "IDX", "index"),
        ("u1", dt.date(2021, 1, 2), "T1", "trait one"),
        ("u1", dt.date(2021, 1, 3), "O1", "outcome"),
        ("u2", dt.date(2021, 1, 1), "IDX", "index"),
        ("u2", dt.date(2021, 1, 5), "O1", "outcome"),
        ("u2", dt.date(2021, 1, 6), "X", "excluded"),
        ("u3", dt.date(2021, 1, 1), "IDX", "index"),
        ("u3", dt.date(2021, 1, 1), "X", "excluded only"),
    ]
    spec = StudySpec(
        index_codes=("IDX",),
        excluded_codes=("X",),
        cohorts=(CohortDef("T", "trait", ("T1", "X")),),
        residual_id="R",
        top_k=1,
        subject_col="who",
        date_col="day",
        code_col="dx",
        desc_col="label",
    )
    s = CohortStudy(spark.createDataFrame(rows, schema), spec)
    report = [tuple(r) for r in s.report.collect()]
    assert report == [("R", None, "O1", "outcome", 1, 1, 1.0), ("T", "trait", "O1", "outcome", 1, 1, 1.0)]
