"""Significance tests: statistics against plain SQL, p-values against closed forms."""

from __future__ import annotations

import math

import pytest

from cohortlab.functions import stats
from cohortlab.plans import analysis
from cohortlab.plans.sql.oracle import ANOVA_SUMS, CHI_SQUARE_STATISTIC
from cohortlab.testing import diff_rows, duckdb_rows


@pytest.mark.parametrize("x", [0.0, 0.3, 1.0, 2.5, 7.0, 30.0])
def test_chi_square_two_degrees_is_exponential(x):
    assert stats.chi2_upper_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-12, abs=1e-300)


@pytest.mark.parametrize("x", [0.1, 1.0, 3.841458820694124, 10.0])
def test_chi_square_one_degree_is_normal_tail(x):
    assert stats.chi2_upper_tail(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-10)


@pytest.mark.parametrize("f,d2", [(0.5, 10), (1.0, 30), (4.0, 20), (12.0, 611)])
def test_f_with_two_numerator_degrees_has_closed_form(f, d2):
    assert stats.f_upper_tail(f, 2, d2) == pytest.approx((1 + 2 * f / d2) ** (-d2 / 2), rel=1e-10)


def test_chi_square_statistics_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = analysis.outcome_chi_square(spark, folder).collect()
    assert all(r["p_value"] is None or 0.0 <= r["p_value"] <= 1.0 for r in got)
    want = duckdb_rows(folder, CHI_SQUARE_STATISTIC)
    mine = [(r["symptom_code"], r["subjects"], r["statistic"], r["df"]) for r in got]
    assert not diff_rows(mine, want), diff_rows(mine, want)
    for r in got:
        assert r["p_value"] == pytest.approx(stats.chi2_upper_tail(r["statistic"], r["df"]), rel=1e-12)


def test_anova_sums_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    (row,) = analysis.outcome_anova(spark, folder).collect()
    ((groups, subjects, between, within),) = duckdb_rows(folder, ANOVA_SUMS)
    assert (row["groups"], row["subjects"]) == (groups, subjects)
    assert row["between_ss"] == pytest.approx(between, rel=1e-9)
    assert row["within_ss"] == pytest.approx(within, rel=1e-9)
    assert row["df_between"] == groups - 1 and row["df_within"] == subjects - groups
    f = (between / (groups - 1)) / (within / (subjects - groups))
    assert row["f_statistic"] == pytest.approx(f, rel=1e-9)
    assert row["p_value"] == pytest.approx(stats.f_upper_tail(f, groups - 1, subjects - groups), rel=1e-12)
