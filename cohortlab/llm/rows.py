"""Small helpers for DataFrames that pass through an operator."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from types import SimpleNamespace
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

PARTS = 10_000


def hold(df: DataFrame, **more: Column) -> DataFrame:
    """All columns of ``df`` packed into one named ``row``, beside the columns given.

    Inside ``row`` no column of the caller can clash with an operator's own.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *[c.alias(n) for n, c in more.items()])


def release(held: DataFrame, **new: Column) -> DataFrame:
    """Undo ``hold`` and add columns; a new column replaces one of the same name in any case."""
    names = [f.name for f in held.schema["row"].dataType.fields if f.name.lower() not in {n.lower() for n in new}]
    return held.select(*[F.col("row").getField(n).alias(n) for n in names], *[c.alias(n) for n, c in new.items()])


def small_table(spark: SparkSession, rows: list[dict[str, Any]], fields: str) -> DataFrame:
    """A table of rows made by the driver; ``fields`` is a DDL schema."""
    values = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return spark.range(1).select(F.inline(values))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, spread: str, total: int) -> DataFrame:
    """``rows`` joined by ``key`` with ``groups``: one row for each key, with how many of the ``total`` rows have it in ``n``.

    A key that more than a 10,000th of the rows share is cut into parts by a hash of
    ``spread``, so no task gets all of its rows. There are fewer than 10,000 such keys,
    and they are broadcast.
    """
    sized = groups.withColumn("parts", F.ceil(F.col("n") * (PARTS / max(1, total))))
    frequent = sized.where("parts > 1").select(key, "parts")
    part = F.coalesce(F.pmod(F.xxhash64(spread), "parts"), F.lit(0))
    parted = rows.join(F.broadcast(frequent), key, "left").withColumn("part", part).drop("parts")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(1), "parts") - 1))
    return parted.join(sized.withColumn("part", every).drop("parts"), [key, "part"]).drop("part")


def settled(df: DataFrame, summary: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, Row]:
    """``df`` as a checkpoint that later joins know the true size of, and the first row of its ``summary``, which must read all of it.

    Spark estimates a join's size as a product and keeps that estimate through a plain
    checkpoint, so after some rounds of a loop it is a number of a million digits.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    found = summary(kept).first()
    done = kept.checkpoint()
    kept.unpersist()
    return done, found


def once_per_worker(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when a task first asked for ``name`` in this Python worker process.

    A worker keeps one such value at a time, because Spark goes on using it for other operators' tasks.
    """
    kept = sys.modules.setdefault("_cohortlab_kept", SimpleNamespace(values={}))
    if name not in kept.values:
        kept.values.clear()
        kept.values[name] = make()
    return kept.values[name]


def free_worker() -> None:
    """Drop what earlier tasks of other operators left in this Python worker process."""
    once_per_worker("nothing", lambda: None)
