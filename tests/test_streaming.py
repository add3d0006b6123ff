"""Results kept current over arriving rows equal those of one batch over all rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortlab.plans.study import CohortStudy
from cohortlab.sources import tables
from cohortlab.streaming import jobs
from cohortlab.streaming.state import MergedTable
from cohortlab.testing import diff_rows


@pytest.fixture(scope="module")
def conditions(spark, data_dir):
    return tables.conditions(spark, f"{data_dir}/odd").cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _report(conditions):
    return CohortStudy(conditions).report


def _index_counts(conditions):
    used = conditions.where("code = 840539006 AND patient IS NOT NULL AND start IS NOT NULL")
    per_day = used.distinct().groupBy(F.col("start").alias("day")).agg(F.count_distinct("patient").alias("d"), F.count("*").alias("r"))
    first = used.groupBy("patient").agg(F.min("start").alias("day")).groupBy("day").agg(F.count("*").alias("n"))
    return per_day.join(first, "day", "left").select("day", "d", "r", F.coalesce("n", F.lit(0)))


def _records(conditions):
    return conditions.groupBy(*jobs.RECORD).agg(F.min("recorded"), F.max("recorded"), F.count("*"))


@pytest.mark.parametrize(
    "query, batch_form",
    [(jobs.cohort_report_stream, _report), (jobs.index_counts_stream, _index_counts), (jobs.condition_merge, _records)],
)
def test_results_follow_a_growing_table(spark, conditions, scratch, query, batch_form):
    table = os.path.join(scratch, "conditions.parquet")
    middle = conditions.select(F.percentile_approx("recorded", 0.5)).first()[0]  # in the middle of a day
    early = conditions.where(F.col("recorded") <= F.lit(middle))
    for rows in (early, conditions, conditions):
        rows.write.mode("overwrite").parquet(table)
        spark.catalog.refreshByPath(table)
        assert not diff_rows(_rows(query(spark, scratch)), _rows(batch_form(rows)))


def test_many_small_batches_leave_one_row_for_each_key(spark, conditions, scratch):
    landing = os.path.join(scratch, "landing")
    conditions.repartition(5).write.parquet(landing)
    got = jobs.records_from_arrivals(spark, landing, os.path.join(scratch, "records"), files_per_batch=1)
    assert not diff_rows(_rows(got), _rows(_records(conditions)))
    assert got.select(*jobs.RECORD).distinct().count() == got.count()
    report = jobs.report_from_arrivals(spark, landing, os.path.join(scratch, "report"), files_per_batch=1)
    assert _rows(report) == _rows(_report(conditions))


def sums(spark, folder):
    return MergedTable(spark, folder, ["k"], {"n": F.sum("n")}, buckets=4)


def test_a_stopped_batch_changes_nothing(spark, scratch, monkeypatch):
    table, rows = sums(spark, scratch), spark.createDataFrame([(1, 10), (2, 5), (None, 1)], "k int, n long")
    table.apply(rows, ["a"])
    with monkeypatch.context() as stop:
        stop.setattr("cohortlab.sources.files.write_table", lambda *_: 1 / 0)  # rows are written, the state is not
        with pytest.raises(ZeroDivisionError):
            table.apply(rows, ["a", "b"])
    assert sums(spark, scratch).state().applied == ["a"]
    assert not diff_rows(_rows(table.read()), _rows(rows))
    table.apply(rows.where("k = 1"), ["a", "b"])
    table.apply(rows.where("k = 1"), ["a", "b", "c"])
    assert not diff_rows(_rows(table.read()), [(1, 30), (2, 5), (None, 1)])
