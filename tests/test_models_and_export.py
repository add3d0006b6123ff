"""Fitted models, the member matrix and exported relations."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from cohortlab.models import clusters, matrix, risk
from cohortlab.plans import clinical, export, study


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_admission_risk_is_calibrated_per_cohort(spark, folder, tmp_path):
    scored = risk.admission_risk_model(spark, folder, str(tmp_path / "model")).collect()
    assert os.path.exists(tmp_path / "model" / "metadata")
    hosp = {r["cohort"]: r for r in clinical.cohort_hospitalization(spark, folder).collect()}
    by_cohort: dict[str, list] = {}
    for r in scored:
        assert 0.0 <= r["risk"] <= 1.0
        by_cohort.setdefault(r["cohort"], []).append(r)
    for cohort, rows in by_cohort.items():
        mean_risk = sum(r["risk"] for r in rows) / len(rows)
        admitted = sum(r["admitted"] for r in rows) / len(rows)
        assert abs(mean_risk - admitted) <= 0.02
    dated = study.study_of(spark, folder).members.where("index_date IS NOT NULL").count()
    assert len(scored) == dated
    assert sum(r["admitted"] for r in scored) == sum(h["admitted"] for h in hosp.values())


def test_outcome_matrix_marks_member_outcomes(spark, folder):
    df = matrix.subject_outcome_matrix(spark, folder, share=0.001)
    code_cols = [c for c in df.columns if c.startswith("code_")]
    s = study.study_of(spark, folder)
    pairs = {(r[0], r[2]) for r in s.member_outcome_codes().collect()}
    frequent = {code for code, n in Counter(code for _, code in pairs).items() if n >= 0.001 * s.members.count()}
    assert {int(c[5:]) for c in code_cols} == frequent and len(frequent) > 20
    rows = df.collect()
    assert len(rows) == s.members.count()
    for r in rows:
        for c in code_cols:
            assert r[c] == int((r["patient"], int(c[5:])) in pairs)


def test_clusters_cover_members_with_outcomes(spark, folder):
    rows = clusters.outcome_clusters(spark, folder, k=4).collect()
    with_outcome = study.study_of(spark, folder).outcomes.select("patient").distinct().count()
    assert len(rows) == with_outcome
    assert {r["cluster"] for r in rows} <= set(range(4))


def test_export_counts_match_relations(spark, folder, tmp_path):
    out = str(tmp_path / "export")
    written = {r["relation"]: r["rows_written"] for r in export.cohort_export(spark, folder, out).collect()}
    s = study.study_of(spark, folder)
    assert written == {
        "index": s.index.count(),
        "history": s.history.count(),
        "members": s.members.count(),
        "sizes": s.sizes.count(),
        "report": s.report.count(),
    }
    again = {r["relation"]: r["rows_written"] for r in export.cohort_export(spark, folder, out).collect()}
    assert again == written
