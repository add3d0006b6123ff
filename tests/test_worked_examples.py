"""Queries over a few rows made up for these tests, with results worked out by hand."""

from __future__ import annotations

import gzip
import os

import pytest

from cohortlab.plans import analysis, clinical, quality, study
from cohortlab.spec import CohortDef, StudySpec

COVID, ASTHMA, FEVER = 840539006, 195967001, 386661006
TYPES = {
    "conditions": "patient string, start date, stop date, code long, description string",
    "condition_codes": "code long, description string, semantic_tag string",
    "patients": "id string, birthdate date, deathdate date, gender string",
    "encounters": "id string, patient string, start timestamp_ntz, stop timestamp_ntz, encounterclass string, total_claim_cost double, payer_coverage double",
    "medications": "patient string, code long, start timestamp_ntz, stop timestamp_ntz, totalcost double, reasoncode long",
}


@pytest.fixture()
def tables(spark, scratch):
    """Writes tables given as rows of text and numbers; returns their folder."""

    def write(**rows):
        for name, values in rows.items():
            fields = [f.split() for f in TYPES[name].split(", ")]
            raw = spark.createDataFrame(values, ", ".join(f"{n} {t if t in ('long', 'double') else 'string'}" for n, t in fields))
            raw.selectExpr(*[f"CAST({n} AS {t}) AS {n}" for n, t in fields]).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def members(*patients, day="2021-03-31", trait=None):
    """Conditions that make each patient a member from ``day``."""
    return [(p, day, None, code, "") for p in patients for code in (COVID, trait or FEVER)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def encounter(id, patient, start, stop, kind="inpatient", cost=0.0, covered=0.0):
    return (id, patient, start, stop, kind, cost, covered)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_changes_join_no_courses_or_stays(spark, tables, zone):
    # New York skipped 02:00 to 03:00 on 14 March 2021.
    folder = tables(
        medications=[
            ("late", 1, "2021-03-10 00:00:00", None, 1.0, None),
            ("late", 1, "2021-03-17 00:30:00", None, 1.0, None),
            ("in time", 1, "2021-03-10 00:00:00", None, 1.0, None),
            ("in time", 1, "2021-03-17 00:00:00", None, 1.0, None),
        ],
        encounters=[
            encounter("a", "p", "2021-03-14 01:00:00", "2021-03-14 02:30:00"),
            encounter("b", "p", "2021-03-14 03:10:00", "2021-03-14 04:00:00"),
            encounter("c", "p", "2021-03-14 04:00:00", "2021-03-14 05:00:00", " ICU "),
        ],
    )
    courses = clinical.medication_courses(spark, folder).select("patient", "course_no", "prescriptions")
    assert rows(courses) == [("in time", 1, 2), ("late", 1, 1), ("late", 2, 1)]
    stays = clinical.hospital_stays(spark, folder).select("stay_no", "encounters", "had_icu")
    assert rows(stays) == [(1, 1, False), (2, 2, True)]


def test_census_counts_each_subject_once_a_day(spark, tables):
    folder = tables(
        encounters=[
            encounter("a", "p", "2021-03-01 10:00:00", "2021-03-03 09:00:00"),
            encounter("b", "p", "2021-03-02 10:00:00", "2021-03-02 12:00:00", "icu"),
            encounter("c", "q", "2021-03-03 23:00:00", "2021-03-03 23:30:00", " ICU"),
            encounter("d", None, "2021-03-05 10:00:00", "2021-03-05 11:00:00"),
            encounter("e", "q", "2021-03-09 10:00:00", "2021-03-08 10:00:00"),
            encounter("f", "q", "2021-03-09 10:00:00", "2021-03-09 11:00:00", "wellness"),
        ]
    )
    census = [(str(day), *counts) for day, *counts in rows(clinical.hospital_census(spark, folder))]
    assert census == [("2021-03-01", 1, 0), ("2021-03-02", 1, 1), ("2021-03-03", 2, 1), ("2021-03-04", 0, 0), ("2021-03-05", 0, 0)]


def test_readmission_within_thirty_days_to_the_second(spark, tables):
    folder = tables(
        conditions=members("p", "q", "r"),
        encounters=[
            encounter("a", "p", "2021-03-31 00:00:00", "2021-04-02 12:00:00"),
            encounter("b", "p", "2021-05-02 12:00:00", "2021-05-03 12:00:00"),
            encounter("c", "q", "2021-04-01 00:00:00", "2021-04-02 12:00:00"),
            encounter("d", "q", "2021-05-02 12:00:01", "2021-05-03 12:00:00"),
            encounter("e", "r", "2021-03-30 00:00:00", "2021-03-31 12:00:00"),
        ],
    )
    assert rows(clinical.readmissions(spark, folder)) == [("D", 3, 2, 1, 0.5)]


def test_costs_and_lengths_of_stay_at_their_last_days(spark, tables):
    folder = tables(
        conditions=members("p", "q") + members("r", trait=ASTHMA),
        encounters=[
            encounter("a", "p", "2021-04-30 23:00:00", "2021-04-30 23:30:00", cost=10.0, covered=4.0),
            encounter("a", "p", "2021-04-30 23:00:00", "2021-04-30 23:30:00", cost=10.0, covered=4.0),
            encounter("b", "p", "2021-05-01 00:00:00", "2021-05-01 12:00:00", cost=100.0),
            encounter("c", "q", "2021-04-14 12:00:00", "2021-04-16 00:00:00", cost=20.0),
            encounter("d", "q", "2021-04-15 00:00:00", "2021-04-16 00:00:00", "icu", cost=2.0),
        ],
    )
    costs = clinical.cohort_costs(spark, folder).drop("cohort_name")
    assert rows(costs) == [("B", 1, 0, 0.0, 0.0, 0.0), ("D", 2, 3, 32.0, 4.0, 16.0)]
    assert rows(clinical.length_of_stay(spark, folder)) == [("D", "inpatient", 1, 1, 1.5, 1.5, 1.5)]


def test_survival_is_censored_at_the_end_of_the_extract(spark, tables):
    deaths = {"early": "2021-04-10", "last day": "2021-04-30", "later": "2021-05-01", "before": "2021-03-30", "alive": None}
    folder = tables(conditions=members(*deaths), patients=[(p, None, d, None) for p, d in deaths.items()])
    curve = rows(clinical.survival_curve(spark, folder))
    assert [r[:4] for r in curve] == [("D", 10, 4, 1), ("D", 30, 3, 1)]
    assert [r[4] for r in curve] == pytest.approx([0.75, 0.5])


def test_a_reason_counts_from_the_day_it_starts(spark, tables):
    folder = tables(
        conditions=[("p", "2021-03-02", None, 7, ""), ("q", None, None, 7, "")],
        medications=[
            ("p", 1, "2021-03-02 00:00:00", None, 0.0, 7),
            ("p", 1, "2021-03-01 23:59:59", None, 0.0, 7),
            ("q", 1, "2021-03-02 00:00:00", None, 0.0, 7),
            ("q", 1, "2021-03-02 00:00:00", None, 0.0, 7),
            ("p", 1, "2021-03-02 00:00:00", None, 0.0, None),
        ],
    )
    assert rows(quality.medication_reason_check(spark, folder)) == [(1, 7, 4, 3, 0.75)]


def test_grand_totals_of_empty_tables(spark, tables):
    folder = tables(conditions=[], condition_codes=[])
    assert rows(analysis.flag_combinations(spark, folder)) == [(None, None, None, 0, 0)]
    assert rows(analysis.outcome_tag_rollup(spark, folder)) == [(None, None, 0, 0, 0)]


def test_cohort_names_may_repeat_or_equal_a_column(spark, tables):
    folder = tables(conditions=members("p", trait=7) + members("q", trait=8) + members("r", trait=9))
    cohorts = (CohortDef("A", "same", (7,)), CohortDef("B", "same", (8,)), CohortDef("C", "indexed", (9,)))
    report = study.custom_cohort_report(spark, folder, StudySpec((COVID,), (), cohorts, "D"))
    assert [(r[0], r[1], r[2], r[5]) for r in report.collect()] == [("A", "same", 7, 1), ("B", "same", 8, 1), ("C", "indexed", 9, 1)]


@pytest.mark.parametrize("opener, ending", [(open, "csv"), (gzip.open, "csv.gz")])
def test_report_from_extract_with_any_header(spark, scratch, opener, ending):
    path = os.path.join(scratch, f"extract.{ending}")
    lines = ["Code,PATIENT,extra,description,Start", f"{COVID},p,x,COVID-19,2021-03-01", f'{FEVER},p,,"Fever, ""high""",2021-03-01', "none,p,,odd,soon"]
    with opener(path, "wt", encoding="utf-8") as out:
        out.write("\n".join(lines))
    report = study.report_from_csv(spark, path, os.path.join(scratch, "report"))
    assert rows(report) == [("D", None, FEVER, 'Fever, "high"', 1, 1, 1.0)]


def test_members_are_derived_once(spark, data_dir):
    plan = study.outcome_counts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") <= 1
