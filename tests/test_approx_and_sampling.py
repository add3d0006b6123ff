"""Approximate answers obey their error laws; samples are exact in size and reproducible."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import approx, study


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_outcome_counts_within_tolerance(spark, folder):
    exact = {
        (r[0], r[2], r[3]): r[5]
        for r in study.outcome_counts(spark, folder).collect()
    }
    approx_rows = {(r[0], r[1], r[2]): r[4] for r in approx.approx_outcome_counts(spark, folder).collect()}
    assert set(exact) == set(approx_rows)
    errors = [abs(approx_rows[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_code_subjects_within_tolerance(spark, folder):
    c = spark.read.parquet(f"{folder}/conditions.parquet").where(F.col("code").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in c.groupBy("code").agg(F.count("*"), F.count_distinct("patient")).collect()}
    got = {r[0]: (r[1], r[2]) for r in approx.approx_code_subjects(spark, folder).collect()}
    assert set(got) == set(exact)
    for code, (rows, subjects) in exact.items():
        assert got[code][0] == rows
        assert abs(got[code][1] - subjects) <= 0.10 * max(subjects, 1)


def test_approx_quantiles_rank_law(spark, folder):
    out = study.study_of(spark, folder).outcomes
    days = out.select("cohort", F.datediff("condition_start_date", "covid_start_date").alias("d")).collect()
    by_cohort: dict[str, list[int]] = {}
    for r in days:
        by_cohort.setdefault(r["cohort"], []).append(r["d"])
    for r in approx.approx_days_quantiles(spark, folder).collect():
        values = sorted(by_cohort[r["cohort"]])
        n = len(values)
        assert r["outcome_rows"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"]), (0.9, r["q90"])):
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_approx_top_outcomes_laws(spark, folder):
    out = study.study_of(spark, folder).outcomes
    freq = {
        (r[0], r[1], r[2]): r[3]
        for r in out.groupBy("cohort", "symptom_code", "symptom_desc").count().collect()
    }
    got = approx.approx_top_outcomes(spark, folder).collect()
    for cohort in {k[0] for k in freq}:
        counts = sorted((v for k, v in freq.items() if k[0] == cohort), reverse=True)
        f10 = counts[min(9, len(counts) - 1)]
        mine = [r for r in got if r["cohort"] == cohort]
        assert len(mine) <= 10
        keys = {(r["cohort"], r["symptom_code"], r["symptom_desc"]) for r in mine}
        for r in mine:
            exact = freq[(r["cohort"], r["symptom_code"], r["symptom_desc"])]
            assert exact >= 0.95 * f10
            assert abs(r["approx_rows"] - exact) <= 0.05 * exact
        if len(mine) < 10:
            for k, v in freq.items():
                if k[0] == cohort and v > 1.05 * f10:
                    assert k in keys


def test_sample_members_exact_and_reproducible(spark, folder):
    members = {r["patient"]: r["cohort"] for r in study.assign_cohorts(spark, folder).collect()}
    sizes: dict[str, int] = {}
    for c in members.values():
        sizes[c] = sizes.get(c, 0) + 1
    first = approx.sample_members(spark, folder).collect()
    again = approx.sample_members(spark, folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    picked = [(r["patient"], r["cohort"]) for r in first]
    assert len({p for p, _ in picked}) == len(picked)
    assert all(members[p] == c for p, c in picked)
    for c, n in sizes.items():
        assert sum(1 for _, x in picked if x == c) == math.ceil(0.1 * n)
    other = approx.sample_members(spark, folder, seed=99).collect()
    assert sorted(map(tuple, other)) != sorted(map(tuple, first))


def test_exact_sample_handles_quota_edges(spark):
    # Made-up groups: an empty quota, a full quota and a partial one.
    rows = [("g0", i) for i in range(5)] + [("g1", i) for i in range(7)] + [("g2", i) for i in range(300)]
    df = spark.createDataFrame(rows, "grp string, id int")
    quota = F.when(F.col("grp") == "g0", 0).when(F.col("grp") == "g1", 7).otherwise(123)
    picked = approx.exact_sample_per_group(df, "grp", approx.subject_hash(F.col("id").cast("string"), 1), quota)
    counts = {r[0]: r[1] for r in picked.groupBy("grp").count().collect()}
    assert counts == {"g1": 7, "g2": 123}


def test_sampled_report_uses_only_sampled_subjects(spark, folder):
    rows = approx.sampled_cohort_report(spark, folder, fraction=0.5).collect()
    assert rows and all(0 < r["percent_patients_with_symptom"] <= 1 for r in rows)
    assert all(r["sampled_with_symptom"] <= r["sampled_in_cohort"] for r in rows)
