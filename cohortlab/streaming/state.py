"""A merged table on shared storage that grows by batches.

The table has one row for each key, in buckets by the key's hash. Every bucket has two
places and is current in one of them. A batch is merged with the buckets that it touches,
and the result replaces what lies in their other places. Then a small state file, which
has two places as well, names the current places and the batches applied. A run that stops
before that file is complete has changed nothing that is read, so the next run can do the batch again.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlab.sources import files


@dataclass
class State:
    """What a state file says: its number, each bucket's current place, the applied batches and the row schema."""

    number: int = -1
    places: list[int] = field(default_factory=list)
    applied: list[str] = field(default_factory=list)
    schema: str = ""


class MergedTable:
    """A table under ``root`` whose rows of one ``key`` are merged by ``merges``.

    ``merges`` gives an aggregate for each other column, such as ``F.max("last")`` for
    ``last``; merging may happen in any order and in steps. A new table gets ``buckets``
    buckets, by default as many as the session has shuffle partitions, because one task
    rewrites a bucket. Only one run at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], merges: dict[str, Column], buckets: int | None = None):
        self.spark, self.root, self.key, self.merges = spark, root, key, merges
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.known: State | None = None

    def state(self) -> State:
        """The newest complete state; an empty one for a new table."""
        if self.known:
            return self.known
        paths = [f"{self.root}/state-{i}" for i in (0, 1)]
        complete = [p for p in paths if files.path_exists(self.spark, f"{p}/_SUCCESS")]
        found = [State(**self.spark.read.parquet(p).first().asDict()) for p in complete]
        self.known = max(found, key=lambda s: s.number, default=State(places=[0] * self.buckets))
        return self.known

    def combined(self, rows: DataFrame, *more: str) -> DataFrame:
        """``rows`` merged to one for each key (and value of the columns ``more``)."""
        keys = [*more, *self.key]
        if not self.merges:
            return rows.select(*keys).distinct()
        return rows.groupBy(*keys).agg(*[how.alias(name) for name, how in self.merges.items()])

    def apply(self, rows: DataFrame, applied: list[str]) -> None:
        """Merge ``rows`` in and remember ``applied``, the names of all batches that the table then holds.

        ``rows`` are read twice, first only their keys, and move between tasks once. If they are costly
        to compute or have many rows for a key, pass them ``combined`` and persisted.
        """
        state = self.state()
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(len(state.places))).cast("int")
        schema = self.combined(rows).schema
        rows = rows.select(*schema.names).withColumn("bucket", bucket)
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if touched:
            merged = rows
            if state.schema and files.path_exists(self.spark, f"{self.root}/rows"):
                merged = self._current(state).where(F.col("bucket").isin(touched)).unionByName(rows)
            other = F.lit(1) - F.get(F.lit(state.places), F.col("bucket"))
            merged = self.combined(merged.repartition("bucket"), "bucket").withColumn("place", other)
            writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
            writer.partitionBy("place", "bucket").parquet(f"{self.root}/rows")
        places = [1 - p if i in set(touched) else p for i, p in enumerate(state.places)]
        new = State(state.number + 1, places, applied, schema.json())
        types = "number long, places array<int>, applied array<string>, schema string"
        row = self.spark.createDataFrame([(new.number, new.places, new.applied, new.schema)], types)
        files.write_table(row.coalesce(1), f"{self.root}/state-{new.number % 2}")
        self.known = new

    def _current(self, state: State) -> DataFrame:
        schema = StructType.fromJson(json.loads(state.schema)).add("place", "integer").add("bucket", "integer")
        stored = self.spark.read.schema(schema).parquet(f"{self.root}/rows")
        return stored.where(F.get(F.lit(state.places), F.col("bucket")) == F.col("place")).drop("place")

    def read(self) -> DataFrame:
        """The table after the last batch applied; valid until two more batches are applied."""
        state = self.state()
        if files.path_exists(self.spark, f"{self.root}/rows"):
            return self._current(state).drop("bucket")
        return self.spark.createDataFrame([], StructType.fromJson(json.loads(state.schema)))
