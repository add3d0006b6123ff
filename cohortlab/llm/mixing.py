"""A training mix that takes each source to its target share.

The documents of a source are dealt by a hash into blocks. A source gives all of its
blocks as often as its target holds its size, and some blocks once more. How many of
each source's blocks go to each output shard is drawn down a tree: a node's counts are
split between its two halves by a multivariate hypergeometric draw, so that shards add
up exactly to what was asked for and each is a random sample of the mix. Shards then
take successive blocks of each source's random order and shuffle their rows.

Only counts by source and shard are planned on the driver; documents are met where
they lie, by a join on the small plan.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.rows import hold, release, small_table
from cohortlab.session import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
REPEATS = 3
SHARDS = 64
BLOCKS = 2048
BROADCAST_ROWS = 1_000_000


def source_targets(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, repeats: float = REPEATS) -> list[float]:
    """Words to take from each source: the sum of all sizes, shared by weight.

    ``weights`` repeat over the sources. No source gives more than ``repeats`` times
    its size; what it can't give is shared among the others by weight.
    """
    share = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(share[i] for i in open_)
        full = {i for i in open_ if unit * share[i] > repeats * sizes[i]}
        for i in full or open_:
            targets[i] = repeats * float(sizes[i]) if full else unit * share[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard (shards x sources), by recursive halving."""
    draw = np.random.default_rng(seed)

    def split(counts: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1:
            return [counts]
        left = draw.multivariate_hypergeometric(counts, int(counts.sum()) * (n // 2) // n, method="marginals")
        return split(left, n // 2) + split(counts - left, n - n // 2)

    return np.array(split(np.array(quotas, dtype=np.int64), shards))


def plan_mix(blocks: DataFrame, weights: Sequence[float], repeats: int, shards: int, seed: int) -> tuple[DataFrame, int]:
    """Which blocks go where: (source, source_size, target, block, shards), and the number of sources.

    ``blocks`` has (source, block, size). ``shards`` lists the shard of each copy.
    """
    spark = blocks.sparkSession
    totals = sorted(blocks.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    targets = source_targets([r[1] for r in totals], weights, repeats)
    sources = small_table(
        spark,
        [{"known": r[0], "number": i, "source_size": r[1], "target": t} for i, (r, t) in enumerate(zip(totals, targets))],
        "known string, number int, source_size long, target double",
    )
    at_random = F.xxhash64("block", "number", F.lit(seed))
    by_source = Window.partitionBy("number")
    so_far = by_source.orderBy("at_random", "block")
    planned = (
        blocks.join(sources, F.col("source").eqNullSafe(F.col("known")))
        .withColumn("at_random", at_random)
        .withColumn("whole", F.floor(F.try_divide("target", "source_size")))
        .fillna(0, ["whole"])
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("sum", F.sum("size").over(so_far))
        .withColumn("filled", F.coalesce(F.max(F.when(F.col("sum") <= F.col("wanted"), F.col("sum"))).over(by_source), F.lit(0)))
        # one more block may close what is left of the target, if that brings the sum nearer to it
        .withColumn("miss", F.when(F.col("sum") > F.col("wanted"), F.abs(F.col("wanted") - F.col("filled") - F.col("size"))))
        .withColumn("closes", F.row_number().over(by_source.orderBy(F.col("miss").asc_nulls_last(), "at_random", "block")) == 1)
        .withColumn("once_more", (F.col("sum") <= F.col("wanted")) | (F.col("closes") & (F.col("miss") < F.col("wanted") - F.col("filled"))))
        .withColumn("copies", (F.col("whole") + F.col("once_more").cast("long")).cast("int"))
        .select("source", "number", "source_size", "target", "block", "at_random", "copies")
        .checkpoint()
    )
    quotas = dict(planned.groupBy("number").agg(F.sum("copies")).collect())
    given = split_quotas([quotas[i] for i in range(len(totals))], shards, seed) if totals else np.zeros((0, 0), dtype=np.int64)
    upto = np.cumsum(given, axis=0)
    runs = small_table(
        spark,
        [
            {"number": i, "shard": s, "first": int(upto[s, i] - given[s, i]), "last": int(upto[s, i]) - 1}
            for s, i in zip(*(x.tolist() for x in np.nonzero(given)))
        ],
        "number int, shard int, first long, last long",
    ).select("number", "shard", F.explode(F.sequence("first", "last")).alias("place"))
    copies = planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    copies = copies.withColumn("place", F.row_number().over(by_source.orderBy("copy", "at_random", "block")).cast("long") - 1)
    dealt = copies.join(runs, ["number", "place"]).groupBy("number", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    plan = planned.join(dealt, ["number", "block"], "left").select("source", "source_size", "target", "block", "shards")
    return plan.withColumn("shards", F.coalesce("shards", F.array().cast("array<int>"))).checkpoint(), len(totals)


def mixed(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    repeats: int = REPEATS,
    shards: int = SHARDS,
    blocks: int = BLOCKS,
    seed: int = 1,
) -> DataFrame:
    """``docs`` as (row, size, source_size, target, shards), where ``shards`` has one entry for each copy taken.

    Sources follow each other by code point, null last, and take ``weights`` in turn.
    Documents without words cost nothing and come along with their block. Repeated rows
    of one id are taken together. The number of ``blocks`` of a source should exceed
    that of ``shards`` many times.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    block = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(blocks)).cast("int")
    held = hold(docs, source=F.col(source_col).cast("string"), block=block, size=size)
    plan, sources = plan_mix(held.groupBy("source", "block").agg(F.sum("size").alias("size")), weights, repeats, shards, seed)
    if sources * blocks <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    plan = plan.withColumnsRenamed({"source": "planned_source", "block": "planned_block"})
    met = F.col("source").eqNullSafe(F.col("planned_source")) & (F.col("block") == F.col("planned_block"))
    return held.join(plan, met).select("row", "size", "source_size", "target", "shards")


def mix_documents(docs: DataFrame, size: Column, shards: int = SHARDS, seed: int = 1, **options) -> DataFrame:
    """The mix itself: every copy of every document taken, with its ``shard``, each shard in random order."""
    taken = mixed(docs, size, shards=shards, seed=seed, **options).select("row", F.posexplode("shards").alias("copy", "shard"))
    at_random = F.xxhash64("row", "copy", F.lit(seed))
    dealt = taken.repartition(F.col("shard")).sortWithinPartitions("shard", at_random)
    return release(dealt, shard=F.col("shard"))


def word_count(text: str | Column = "text") -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each of the ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    words = docs.select("doc_id", "source", word_count().alias("words"))
    return mixed(words, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )
