"""Gaps-and-islands: merge each entity's overlapping or nearby intervals.

Rows of one key are ordered by start; a row opens a new island when its start
lies beyond the latest end seen so far in that key (plus an allowed gap).

A window partitioned by key would order all of one key's rows in one task, so
a subject holding a large share of the rows would hold up the whole job.
Instead the rows are range-partitioned on (key, start) and sorted inside each
partition; a large key then spans several partitions. Each partition is
scanned in order with vectorised numpy over Arrow batches (``mapInPandas``).
Only a key that crosses a partition boundary needs anything from earlier
partitions: the latest end seen there (the carry) and the number of islands
opened there (the offset). Range partitioning puts at most one key across
each boundary, so these come from a table of at most two rows per partition,
built by two summary scans and small enough to ship to every task with the
scan function. The sorted rows are checkpointed once so all scans see the
same partitions.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.dates import seconds_between
from cohortlab.session import ensure_checkpoint_dir

# Ship this module's scan code with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NONE = np.iinfo(np.int64).min
_MICROS_PER_DAY = 86_400_000_000


def _micros(df: DataFrame, name: str) -> Column:
    kind = df.schema[name].dataType
    if isinstance(kind, T.DateType):
        return F.unix_date(F.col(name)).cast("long") * F.lit(_MICROS_PER_DAY)
    if isinstance(kind, T.TimestampNTZType):
        return (seconds_between(F.col(name), F.expr("TIMESTAMP_NTZ'1970-01-01'")) * 1_000_000).cast("long")
    if isinstance(kind, T.TimestampType):
        return F.unix_micros(F.col(name))
    raise TypeError(f"{name} must be a date or timestamp, not {kind.simpleString()}")


def _norm(value):
    if value is None or (isinstance(value, float) and np.isnan(value)):
        return None
    return value.item() if isinstance(value, np.generic) else value


class _Scan:
    """State of one partition's scan, carried from one Arrow batch to the next."""

    def __init__(self, keys: list[str], gap: int, table: dict):
        self.keys, self.gap, self.table = keys, gap, table
        self.seen = False
        self.key = None
        self.reach = _NONE
        self.count = 0
        self.first = None  # [key, max end, opens] of the partition's first key
        self.last = None  # [key, max end, opens] of the key being scanned

    def step(self, pdf: pd.DataFrame) -> np.ndarray:
        m = len(pdf)
        s = pdf["_s"].to_numpy(dtype=np.int64)
        e = pdf["_e"].to_numpy(dtype=np.int64)
        part = int(pdf["_part"].iat[0])
        change = np.zeros(m, dtype=bool)
        for k in self.keys:
            col = pdf[k]
            prev = col.shift(1)
            change |= (~(col.eq(prev) | (col.isna() & prev.isna()))).to_numpy()
        head = tuple(_norm(pdf[k].iat[0]) for k in self.keys)
        continuing = self.seen and head == self.key
        change[0] = True
        seg = np.cumsum(change) - 1
        starts = np.flatnonzero(change)

        if continuing:
            init_reach, init_count = self.reach, self.count
        elif not self.seen:
            init_reach, init_count = self.table.get((head, part), (_NONE, 0))
        else:
            init_reach, init_count = _NONE, 0

        cm = pd.Series(e).groupby(seg).cummax().to_numpy(dtype=np.int64)
        reach = np.empty(m, dtype=np.int64)
        reach[1:] = cm[:-1]
        reach[starts] = _NONE
        end0 = starts[1] if len(starts) > 1 else m
        reach[:end0] = np.maximum(reach[:end0], init_reach)
        opens = reach == _NONE
        opens |= ~opens & (s > np.where(opens, 0, reach) + self.gap)
        cs = pd.Series(opens.astype(np.int64)).groupby(seg).cumsum().to_numpy(dtype=np.int64)
        island = cs.copy()
        island[:end0] += init_count

        b0 = end0 - 1
        if continuing:
            self.last[1] = max(self.last[1], int(cm[b0]))
            self.last[2] += int(cs[b0])
        else:
            self.last = [head, int(cm[b0]), int(cs[b0])]
            if self.first is None:
                self.first = self.last
        if len(starts) > 1:
            tail = tuple(_norm(pdf[k].iat[m - 1]) for k in self.keys)
            self.last = [tail, int(cm[-1]), int(cs[-1])]
        self.seen = True
        self.key = self.last[0]
        self.reach = int(max(cm[-1], init_reach)) if len(starts) == 1 else int(cm[-1])
        self.count = int(island[-1])
        self.part = part
        return island

    def summary(self) -> list[tuple]:
        rows = [self.first] if self.first is self.last else [self.first, self.last]
        return [(*r[0], self.part, r[1], r[2]) for r in rows]


def _summaries(keys: list[str], gap: int, table: dict):
    def run(batches):
        scan = _Scan(keys, gap, table)
        for pdf in batches:
            if len(pdf):
                scan.step(pdf)
        if scan.seen:
            yield pd.DataFrame(scan.summary(), columns=[*keys, "_part", "_max", "_opens"])

    return run


def _numbered(keys: list[str], gap: int, table: dict, name: str):
    def run(batches):
        scan = _Scan(keys, gap, table)
        for pdf in batches:
            if len(pdf):
                island = scan.step(pdf)
                out = pdf.drop(columns=["_s", "_e", "_part"])
                out[name] = island.astype(np.int32)
                yield out

    return run


def _boundary_table(rows, nkeys: int) -> dict:
    """{(key, part): (carry, offset)} for every key segment that has earlier partitions.

    ``rows`` are the per-partition summaries (at most two per partition).
    """
    by_key = defaultdict(list)
    for r in rows:
        by_key[tuple(_norm(v) for v in r[:nkeys])].append((r[nkeys], r[nkeys + 1], r[nkeys + 2]))
    table = {}
    for key, segs in by_key.items():
        if len(segs) < 2:
            continue
        segs.sort()
        carry, offset = _NONE, 0
        for part, seg_max, seg_opens in segs:
            if carry != _NONE:
                table[(key, part)] = (carry, offset)
            carry = max(carry, seg_max)
            offset += seg_opens
    return table


def island_numbers(
    df: DataFrame,
    keys: list[str],
    start: str,
    end: str,
    gap_seconds: int = 0,
    tiebreak: list[Column] | None = None,
    name: str = "island_no",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based island number of each row within its key.

    A row joins the current island when ``start <= max(end of earlier rows) +
    gap``; otherwise it starts a new one. ``start``/``end`` are non-null dates
    or timestamps with ``end >= start``; the gap is in seconds. Rows with equal
    starts are ordered by ``tiebreak``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    order = [*(F.col(k).asc_nulls_first() for k in keys), F.col(start), *(tiebreak or [])]
    placed = (
        df.withColumn("_s", _micros(df, start))
        .withColumn("_e", _micros(df, end))
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    gap = int(gap_seconds) * 1_000_000
    key_fields = [placed.schema[k] for k in keys]
    summary_schema = T.StructType(
        [*key_fields, T.StructField("_part", T.IntegerType()), T.StructField("_max", T.LongType()),
         T.StructField("_opens", T.LongType())]
    )
    scan_cols = placed.select(*keys, "_s", "_e", "_part")
    # Two rows at most per partition: the carries first, then the island counts under them.
    first = scan_cols.mapInPandas(_summaries(keys, gap, {}), summary_schema).collect()
    carries = _boundary_table(first, len(keys))
    second = scan_cols.mapInPandas(_summaries(keys, gap, carries), summary_schema).collect()
    table = _boundary_table(second, len(keys))
    out_schema = T.StructType([f for f in placed.schema.fields if f.name not in ("_s", "_e", "_part")]).add(
        name, T.IntegerType()
    )
    return placed.mapInPandas(_numbered(keys, gap, table, name), out_schema)


def split_by_gap(
    df: DataFrame, keys: list[str], point: str, gap_days: int, name: str = "episode_no", partitions: int | None = None
) -> DataFrame:
    """Number runs of points per key where consecutive points are at most ``gap_days`` apart.

    This is ``island_numbers`` with zero-length intervals: a point opens a new
    run when it lies more than the gap after the latest earlier point.
    """
    return island_numbers(df, keys, point, point, gap_days * 86400, None, name, partitions)
