"""Studies that follow single subjects: hazards, releases, nested records, and stored source records."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.stats import chi2_upper_tail
from cohortlab.plans import adjusted_risk, charts, hazards, release, repair, study, transitions
from cohortlab.sources import tables
from cohortlab.streaming import records
from cohortlab.testing import diff_rows


def partial_log_likelihood(beta, rows):
    """Breslow's penalised partial likelihood, member by member."""
    value = -beta @ beta / 2
    for day, dies, *x in rows:
        if dies:
            value += np.dot(x, beta) - np.log(sum(np.exp(np.dot(y, beta)) for later, _, *y in rows if later >= day))
    return value


def test_hazard_coefficients_maximise_the_partial_likelihood(spark):
    draw = np.random.default_rng(5)
    rows = [(int(d), bool(k), float(a), float(b)) for d, k, a, b in zip(draw.integers(0, 9, 40), draw.random(40) < 0.4, draw.random(40) * 5, draw.integers(0, 2, 40))]
    table = spark.createDataFrame(rows, "day int, dies boolean, a double, b double")
    counts = table.groupBy("day", "a", "b").agg(F.count("*").alias("n"), F.count_if("dies").alias("deaths"))
    found = hazards.hazard_coefficients(counts, ["a", "b"])
    best = partial_log_likelihood(found, rows)
    for step in ([1e-3, 0], [-1e-3, 0], [0, 1e-3], [0, -1e-3], [7e-4, 7e-4]):
        assert partial_log_likelihood(found + step, rows) < best


def test_hazards_of_extreme_or_missing_data(spark):
    columns = "day int, n long, deaths long, a double"
    without_deaths = spark.createDataFrame([(3, 5, 0, 1.0)], columns)
    assert hazards.hazard_coefficients(without_deaths, ["a"]).tolist() == [0.0]
    separated = spark.createDataFrame([(1, 900, 900, 100.0), (9, 900, 0, 0.0)], columns)  # a full Newton step overflows
    assert 0 < hazards.hazard_coefficients(separated, ["a"])[0] < 100


def test_hazard_ratios_have_one_row_for_each_term(spark, data_dir):
    rows = hazards.mortality_hazard_ratios(spark, f"{data_dir}/odd").collect()
    assert [r["term"] for r in rows] == ["A", "B", "C", "age", "male"]
    assert all(r["hazard_ratio"] > 0 for r in rows) and len({r["deaths"] for r in rows}) == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_release_hides_subjects_and_keeps_their_history(spark, data_dir, scratch, folder):
    folder = f"{data_dir}/{folder}"
    out = release.deidentified_extract(spark, folder, f"{scratch}/release", f"{scratch}/key")
    key = spark.read.parquet(f"{scratch}/key")
    groups = out.groupBy("cohort", "age_band", "gender").agg(F.count_distinct("subject").alias("n"))
    assert key.groupBy("cohort", "age_band", "gender").count().where("count < 5").isEmpty()
    assert not groups.isEmpty() and key.select("subject").distinct().count() == key.count()

    history = study.event_history(spark, folder).join(key, "patient")
    want = history.select("subject", F.col("symptom_code"), F.datediff("condition_start_date", "index_date"))
    assert not diff_rows(map(tuple, out.select("subject", "code", "onset_day").collect()), map(tuple, want.collect()))

    # A subject's pseudonym changes with the secret and only with it.
    again = [release.deidentified_extract(spark, folder, f"{scratch}/r{i}", f"{scratch}/k{i}", s) for i, s in enumerate([b"x", b"x", b"y"])]
    one, same, other = ({r["subject"] for r in df.select("subject").distinct().collect()} for df in again)
    assert one == same and not one & other


def test_groups_are_suppressed_below_five_members(spark):
    rows = spark.createDataFrame([("a", None)] * 5 + [("a", 1)] * 4 + [("b", 1)] * 6, "g string, h int")
    assert {(r["g"], r["h"], r["count"]) for r in release.without_small_groups(rows, ["g", "h"]).groupBy("g", "h").count().collect()} == {("a", None, 5), ("b", 1, 6)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_patient_records_hold_every_row_of_registered_patients(spark, data_dir, scratch, folder):
    folder = f"{data_dir}/{folder}"
    got = {r["id"]: r for r in charts.patient_records(spark, folder, scratch).collect()}
    patients = tables.patients(spark, folder).select("id", "birthdate", "deathdate", "gender").collect()
    assert not diff_rows([tuple(r[:4]) for r in got.values()], map(tuple, patients))
    first = lambda row: [(v is not None, v.encode() if isinstance(v, str) else v) for v in row]  # nulls first, text by code point
    for name, fields in charts.LISTS.items():
        rows = {p: [] for p in got}
        for patient, *row in tables.read_table(spark, folder, name, ["patient", *fields]).collect():
            if patient in rows:
                rows[patient].append(tuple(row))
        for p, want in rows.items():
            assert [tuple(r) for r in got[p][name]] == sorted(want, key=first)
    lines = [json.loads(line) for path in glob.glob(os.path.join(scratch, "part-*")) for line in open(path, encoding="utf-8")]
    assert {line["id"] for line in lines} == set(got) and all(line.keys() == {"id", "birthdate", "deathdate", "gender", *charts.LISTS} for line in lines)


def test_records_follow_versions_not_order_of_arrival(spark, scratch, monkeypatch):
    day, later = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    change = lambda batch, record, version, what, start=day: (batch, record, version, what, start, None, "p", None, 7, f"v{version}")
    columns = "batch_id long, record_id long, version long, change string, start date, stop date, patient string, encounter string, code long, description string"
    # Made-up changes: 1 is corrected by a late version, 2 withdrawn and not revived by an old version, 3 revived, 4 without a start.
    sent = [
        [change(1, 1, 2, "correct", later), change(1, 2, 1, "new"), change(1, 3, 1, "new"), change(1, 4, 1, "new")],
        [change(2, 1, 1, "new"), change(2, 2, 3, "WITHDRAW", None), change(2, 3, 2, "withdraw", None), change(2, 4, 2, "correct", None)],
        [change(3, 2, 2, "correct"), change(3, 3, 3, "correct", later)],
    ]
    want = [(1, 2, 1, later), (3, 3, 3, later), (4, 2, 2, None)]
    orders = {"reversed": [2, 1, 0], "sent twice": [0, 0, 1, 2]}
    for name, order in orders.items():
        arrived = []
        for i in order:
            arrived += sent[i]
            got = records.sync_records(spark.createDataFrame(arrived, columns), f"{scratch}/{name}", batches_per_merge=1)
        assert not diff_rows([tuple(r) for r in got.select("record_id", "version", "batch_id", "start").collect()], want)

    # A run that stops after its first batch leaves the rest to the next one.
    table, apply, done = spark.createDataFrame(sum(sent, []), columns), records.MergedTable.apply, []

    def stop_at_second(self, rows, applied):
        if done:
            raise KeyboardInterrupt
        done.append(applied)
        apply(self, rows, applied)

    with monkeypatch.context() as patch:
        patch.setattr(records.MergedTable, "apply", stop_at_second)
        with pytest.raises(KeyboardInterrupt):
            records.sync_records(table, f"{scratch}/stopped", batches_per_merge=1)
    got = records.sync_records(table, f"{scratch}/stopped", batches_per_merge=1)
    assert done == [["1:4"]] and not diff_rows([tuple(r) for r in got.select("record_id", "version", "batch_id", "start").collect()], want)
    assert records.sync_records(table.limit(0), f"{scratch}/none").count() == 0


def test_a_backlog_of_many_batches_writes_about_twice_the_table(spark, scratch, monkeypatch):
    columns = "batch_id long, record_id long, version long, change string, start date, stop date, patient string, encounter string, code long, description string"
    sent = [(batch, 2 * batch + i, 1, "new", None, None, "p", None, 7, "v1") for batch in range(16) for i in (0, 1)]
    apply, held = records.MergedTable.apply, []

    def count_rows(self, rows, applied):
        apply(self, rows, applied)
        held.append(self.read().count())

    monkeypatch.setattr(records.MergedTable, "apply", count_rows)
    got = records.sync_records(spark.createDataFrame(sent, columns), scratch, batches_per_merge=1)
    assert {r["record_id"] for r in got.collect()} == set(range(32)) and held[0] < 32 and sum(held) <= 2 * 32
    held.clear()
    more = [(16, 32, 1, "new", None, None, "p", None, 7, "v1"), (17, 0, 2, "withdraw", *[None] * 6)]
    got = records.sync_records(spark.createDataFrame(sent + more, columns), scratch, batches_per_merge=1)
    assert {r["record_id"] for r in got.collect()} == set(range(1, 33)) and held == [33]  # one rewrite for a few late batches


@pytest.mark.parametrize("rows, held, least", [([8, 1, 1, 5, 3, 2, 1], 0, 1), ([5] * 100, 0, 8), ([1, 100, 1], 7, 1), ([0, 0], 0, 1), ([], 3, 8)])
def test_merge_steps_cover_a_backlog_in_order(rows, held, least):
    steps = records.merge_steps(rows, held, least)
    assert [i for step in steps for i in step] == list(range(len(rows))) and all(len(step) >= least for step in steps[1:])
    sizes = [held + sum(rows[: step.stop]) for step in steps]
    assert all(after >= 2 * before for before, after in zip(sizes, sizes[1:]))


def test_adjusted_risks_equal_sums_over_strata(spark):
    draw = np.random.default_rng(3)
    members = [(f"p{i}", "DDDAB"[draw.integers(5)], "FM"[draw.integers(2)]) for i in range(300)] + [("q", "A", "X")]  # no one to compare "q" with
    cases = [(p, code) for p, c, _ in members for code in (1, 2, 3) if draw.random() < code / 10 + 0.3 * (c == "A")] + [("p0", 4)]
    got = adjusted_risk.stratified_risks(
        spark.createDataFrame(members, "patient string, cohort string, g string"), spark.createDataFrame(set(cases), "patient string, symptom_code long"), ["g"], "D", ["A", "B", "C"]
    ).collect()
    want = {}
    for cohort in "AB":
        for code in (1, 2, 3, 4):
            a_all = expected = above = below = variance = seen = 0
            for g in "FM":
                n1, n0 = (sum(c == x and h == g for _, c, h in members) for x in (cohort, "D"))
                a, c = (sum((p, code) in cases for p, y, h in members if y == x and h == g) for x in (cohort, "D"))
                m, n = a + c, n1 + n0
                a_all, seen, expected, above, below = a_all + a, seen + m, expected + n1 * m / n, above + a * n0 / n, below + c * n1 / n
                variance += n1 * n0 * m * (n - m) / (n * n * (n - 1))
            p = chi2_upper_tail((a_all - expected) ** 2 / variance, 1) if expected >= 5 else None
            if seen:
                want[cohort, code] = (a_all, expected, above / below if below else None, p)
    ps = [w[3] for w in want.values() if w[3] is not None]
    q = lambda own: None if own is None else min(p * len(ps) / sum(x <= p for x in ps) for p in ps if p >= own)
    assert len(ps) > 3 and not diff_rows(map(tuple, got), [(*k, *w, q(w[3])) for k, w in want.items()])


def test_adjusted_risks_leave_out_the_codes_of_the_cohorts(spark, data_dir):
    rows = adjusted_risk.adjusted_outcome_risk(spark, f"{data_dir}/sf0.01").collect()
    assert {r["cohort"] for r in rows} == {"A", "B", "C"} and not {r["symptom_code"] for r in rows} & {47200007, 195967001, 449868002}
    assert all(r["p_value"] <= r["q_value"] <= 1 for r in rows if r["p_value"] is not None)


def test_routes_enter_and_leave_every_setting(spark, data_dir):
    rows = transitions.care_transitions(spark, f"{data_dir}/sf0.01").collect()
    entered, left = ({}, {})
    for r in rows:
        entered[r["cohort"], r["to_setting"]] = entered.get((r["cohort"], r["to_setting"]), 0) + r["moves"]
        left[r["cohort"], r["from_setting"]] = left.get((r["cohort"], r["from_setting"]), 0) + r["moves"]
    for cohort, setting in entered.keys() - {(c, s) for c in "ABCD" for s in ("died", "end")}:
        assert entered[cohort, setting] == left[cohort, setting]
    for c in "ABCD":
        assert left[c, "diagnosis"] == entered.get((c, "died"), 0) + entered[c, "end"]


def test_a_second_repair_changes_nothing_and_a_study_reads_the_result(spark, data_dir, scratch):
    once = repair.condition_repair(spark, f"{data_dir}/odd", scratch)
    assert not once.where("size(repaired) > 0").isEmpty()
    visits, vocabulary = (tables.read_table(spark, f"{data_dir}/odd", name, cols) for name, cols in (("encounters", ["id", "patient", "start"]), ("condition_codes", ["code", "description"])))
    assert repair.repair(once.drop("repaired"), visits, vocabulary).where("size(repaired) > 0").isEmpty()
    assert study.CohortStudy(tables.read_table(spark, scratch, "conditions", ["patient", "start", "code", "description"])).members.count() > 0
