"""Skew-safe operators give the same numbers as the plain per-key window forms.

Each case has one hot key holding about a third of the rows, so with several
range partitions that key crosses partition boundaries, and small Arrow
batches so a key also crosses batch boundaries inside one scan.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.intervals import island_numbers, split_by_gap
from cohortlab.operators.ranking import global_row_number


@pytest.fixture()
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, old)


def _window_islands(df, keys, start, end, gap_seconds, tiebreak, name):
    w = Window.partitionBy(*keys).orderBy(F.col(start), *tiebreak)
    reach = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    if gap_seconds:
        reach = reach + F.expr(f"INTERVAL {gap_seconds} SECONDS")
    opens = F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_o", opens).withColumn(name, F.sum("_o").over(upto).cast("int")).drop("_o")


def _intervals(spark, seed: int):
    rng = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(600):
        # A third of the rows belong to one subject; the rest spread over 40.
        who = "hot" if i % 3 == 0 else f"p{rng.randrange(40):02d}"
        code = rng.choice(["a", "b"])
        start = base + dt.timedelta(hours=rng.randrange(0, 24 * 400))
        stop = start + dt.timedelta(hours=rng.choice([0, 1, 5, 30, 200, 2000]))
        rows.append((i, who, code, start, stop))
    # Exact repeats and touching intervals.
    rows.append((1000, "hot", "a", base, base + dt.timedelta(hours=3)))
    rows.append((1001, "hot", "a", base, base + dt.timedelta(hours=3)))
    rows.append((1002, "hot", "a", base + dt.timedelta(hours=3), base + dt.timedelta(hours=4)))
    schema = "id int, who string, code string, start timestamp, stop timestamp"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("gap_seconds", [0, 7 * 86400])
@pytest.mark.parametrize("keys", [["who"], ["who", "code"]])
def test_islands_match_window(spark, small_batches, keys, gap_seconds):
    df = _intervals(spark, 7)
    tiebreak = [F.col("stop"), F.col("id")]
    got = island_numbers(df, keys, "start", "stop", gap_seconds, tiebreak, "n", partitions=6)
    want = _window_islands(df, keys, "start", "stop", gap_seconds, tiebreak, "n")
    got_rows = sorted(got.select("id", "n").collect())
    assert got_rows == sorted(want.select("id", "n").collect())
    assert got.count() == df.count()
    assert got.columns == [*df.columns, "n"]


def test_islands_with_more_partitions_than_keys(spark, small_batches):
    df = _intervals(spark, 11).where(F.col("who").isin("hot", "p01"))
    got = island_numbers(df, ["who"], "start", "stop", 0, [F.col("id")], "n", partitions=16)
    want = _window_islands(df, ["who"], "start", "stop", 0, [F.col("id")], "n")
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_split_by_gap_on_dates(spark, small_batches):
    rng = random.Random(3)
    rows = sorted(
        {("hot" if i % 3 == 0 else f"p{rng.randrange(9)}", dt.date(2020, 3, 1) + dt.timedelta(days=rng.randrange(700)))
         for i in range(500)}
    )
    df = spark.createDataFrame(rows, "who string, day date")
    got = split_by_gap(df, ["who"], "day", 90, "ep", partitions=5)
    w = Window.partitionBy("who").orderBy("day")
    prev = F.lag("day").over(w)
    opens = F.when(prev.isNull() | (F.datediff("day", prev) > 90), 1).otherwise(0)
    want = df.withColumn("_o", opens).withColumn(
        "ep", F.sum("_o").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    assert sorted(got.select("who", "day", "ep").collect()) == sorted(want.select("who", "day", "ep").collect())


def test_islands_keep_empty_input_empty(spark):
    df = spark.createDataFrame([], "who string, start timestamp, stop timestamp")
    assert island_numbers(df, ["who"], "start", "stop").count() == 0


def test_islands_reject_numbers(spark):
    df = spark.createDataFrame([("a", 1, 2)], "who string, start int, stop int")
    with pytest.raises(TypeError):
        island_numbers(df, ["who"], "start", "stop")


@pytest.mark.parametrize("max_groups", [None, 3])
def test_global_row_number_matches_window(spark, max_groups):
    rng = random.Random(5)
    rows = [
        ("big" if i % 3 else rng.choice(["x", None]), rng.randrange(20), f"d{rng.randrange(5)}", i) for i in range(900)
    ]
    df = spark.createDataFrame(rows, T.StructType.fromDDL("g string, cnt int, descr string, id int"))
    order = [F.desc("cnt"), F.asc_nulls_first("descr"), F.asc("id")]
    got = global_row_number(df, ["g"], order, "rn", partitions=7, max_groups=max_groups)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())
