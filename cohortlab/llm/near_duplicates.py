"""Near-duplicate documents by b-bit MinHash.

Texts with equal word sequences form a class, and one member stands for each
class. Every representative gets a MinHash sketch of its word shingles. Those that
share a band are compared by their sketches, of which only the low bits of each
minimum are kept: the share of equal ones, corrected for chance, estimates the
similarity. Estimates only gather documents into neighbourhoods; the links
themselves are confirmed on full shingle sets.

No step lists all pairs of a group. A group is searched from one document at a
time, each compared only with those not reached yet, and yields no more links
than it has members. Groups too large for one task are cut into blocks with some
members in common, which connect what is alike in different blocks. Only
documents that still stand apart then meet the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import minhash_sketch as minhash
from cohortlab.llm.components import components
from cohortlab.llm.rows import free_worker, join_groups
from cohortlab.llm.words import Texts, utf8
from cohortlab.session import ensure_checkpoint_dir

SKETCHES_PER_BLOCK = 4096
CHARACTERS_PER_BLOCK = 6_000_000
BRIDGES = 16  # one in so many members of a block is in all blocks of its group
SHINGLES_AT_ONCE = 250_000
LINK = "a long, b long"


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id, kept) for each document.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more; case of A-Z is ignored. ``component_id`` is
    the smallest id reachable over links, and that document is the one kept. A null
    text, or one without words, is linked with nothing and kept. Ids are whole
    numbers; repeated rows of one id share a result, and a row without an id is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = texts.mapInArrow(
        minhash.sketcher(words), "id long, sequence binary, n_shingles long, keys array<long>, sketch binary"
    ).checkpoint()
    first_id = F.min(F.when(F.col("n_shingles") > 0, F.col("id")))
    classes = sketched.groupBy("sequence").agg(first_id.alias("first_id"), F.count("*").alias("n")).checkpoint()
    chosen = sketched.join(classes.select(F.col("first_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    groups = components(neighbours(chosen, percent / 100))
    found = components(confirmed_links(texts, groups, words, percent)).withColumnsRenamed({"id": "first_id"})
    total = classes.agg(F.sum("n")).first()[0] or 0
    marked = join_groups(sketched.select("id", "sequence", "n_shingles"), classes.join(found, "first_id", "left"), "sequence", "id", total)
    component = F.coalesce("component", "first_id", "id")
    return marked.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"),
    )


def neighbours(sketches: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all documents which share a band and look similar enough.

    The estimate may fall short of ``similarity`` by five standard deviations.
    """
    chance = 1 / (1 << minhash.BITS)
    least = similarity - 5 * math.sqrt(similarity * (1 - similarity) / minhash.MINIMA) / (1 - chance)
    keyed = sketches.select(F.explode("keys").alias("key"), "id")
    members = F.sum(F.xxhash64("id").cast("decimal(38,0)"))
    buckets = keyed.groupBy("key").agg(F.count("*").alias("n"), members.alias("members")).where("n > 1").checkpoint()
    first = buckets.groupBy("n", "members").agg(F.min("key").alias("key"))  # of bands with the same members, one
    searched = buckets.join(first.select("key", F.lit(True).alias("first")), "key", "left").select("key", "n", "first")
    total, most = buckets.agg(F.sum("n"), F.max("n")).first()
    found = join_groups(keyed, searched, "key", "id", total or 0).where("first").select("key", "id", F.lit(1).alias("size"), F.col("n").alias("whole"))
    return linked(found.join(sketches.select("id", "sketch"), "id"), "key", "sketch", SKETCHES_PER_BLOCK, most or 0, link_sketches(least))


def confirmed_links(texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect documents of a group as far as their full shingle sets are similar."""
    sized = groups.join(texts.select("id", F.length("text").alias("size")), "id").dropDuplicates(["id"]).checkpoint()
    wholes = sized.groupBy("component").agg(F.sum("size").alias("whole"), F.count("*").alias("n")).checkpoint()
    total, most = wholes.agg(F.sum("n"), F.max("whole")).first()
    members = join_groups(sized, wholes, "component", "id", total or 0).withColumnRenamed("component", "key").drop("n")
    met = texts.join(members, "id").dropDuplicates(["id"])
    return linked(met, "key", "text", CHARACTERS_PER_BLOCK, most or 0, link_texts(words, percent))


def linked(members: DataFrame, key: str, data: str, size: int, most: int, search: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Links (a, b) that connect the ``members`` of each group as far as ``search`` links their ``data``.

    A member has its ``size`` and that of its ``whole`` group, which is ``most`` at most.
    Groups above ``size`` are cut into blocks. Each is searched together with the
    group's bridges; then members outside the group's largest component are compared
    with all others, block by block.
    """
    at_random, blocks = F.xxhash64("id"), F.greatest(F.lit(1), F.ceil(F.col("whole") / size))
    bridge = (blocks > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), blocks * BRIDGES) == 0)
    block = F.explode(F.when(bridge, numbers(blocks)).otherwise(F.array(F.pmod(at_random, blocks))))
    links = members.select(key, "id", data, block.alias("block")).groupBy(key, "block").applyInArrow(search, LINK).distinct()
    if most <= size:
        return links
    links = links.checkpoint()
    found = components(links).withColumnRenamed("component", "found")
    large = members.where(F.col("whole") > size).join(found, "id", "left").withColumn("found", F.coalesce("found", "id"))
    parts = large.groupBy(key, "found").agg(F.sum("size").alias("part_size"), F.count("*").alias("n"))
    main = F.max(F.struct("part_size", "found")).alias("main")
    open_ = parts.groupBy(key).agg(main, F.sum("part_size").alias("all_size"), F.sum("n").alias("n")).where("all_size > main.part_size").checkpoint()
    total = open_.agg(F.sum("n")).first()[0]
    if not total:
        return links
    apart, n_apart, n_main = F.col("found") != F.col("main.found"), F.col("n_apart"), F.col("n_main")
    met = (
        join_groups(large, open_, key, "id", total)
        .withColumn("n_apart", F.ceil((F.col("all_size") - F.col("main.part_size")) / size))
        .withColumn("n_main", F.ceil(F.col("main.part_size") / size))
        .withColumn("own", F.when(apart, F.pmod(at_random, n_apart)).otherwise(n_apart + F.pmod(at_random, n_main)))
        .withColumn("other", F.explode(F.when(apart, numbers(n_apart + n_main)).otherwise(numbers(n_apart))))
        .select(key, "id", data, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    return links.union(met.groupBy(key, "low", "high").applyInArrow(search, LINK)).distinct()


def numbers(n: Column) -> Column:
    """The array 0 to ``n`` - 1."""
    return F.sequence(F.lit(0).cast("long"), n - 1)


def reach(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (from, to) of a spanning forest over ``n`` items.

    ``near(i, rest)`` tells which of the items ``rest`` are linked with item ``i``.
    """
    rest, links = np.arange(1, n), []
    waiting = [0]
    while len(rest):
        i = waiting.pop()
        hit = near(i, rest)
        links += [(i, int(j)) for j in rest[hit]]
        waiting += rest[hit].tolist()
        rest = rest[~hit]
        if not waiting and len(rest):
            waiting, rest = [int(rest[0])], rest[1:]
    return links


def as_links(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids[ends[:, 0]], "b": ids[ends[:, 1]]})


def link_sketches(least: float) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        return as_links(ids, reach(len(ids), lambda i, rest: minhash.similarity(sketches[i], sketches[rest]) >= least))

    return run


def link_texts(words: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        free_worker()
        ids, sets = table.column("id").to_numpy(), []
        for chunk in table.column("text").chunks:
            data, ends = utf8(chunk)
            for i in range(len(chunk)):
                one = Texts(data[ends[i] : ends[i + 1]], ends[i : i + 2] - ends[i], lower=True)
                sets += minhash.shingle_sets(one, words)
        sizes = np.array([len(s) for s in sets])

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
            linked = np.zeros(len(rest), dtype=bool)
            fits = np.flatnonzero(100 * small >= percent * large)
            for some in np.array_split(fits, 1 + sizes[rest[fits]].sum() // SHINGLES_AT_ONCE):
                if len(some):
                    joined = np.concatenate([sets[j] for j in rest[some]])
                    at = np.minimum(np.searchsorted(sets[i], joined), sizes[i] - 1)
                    cuts = np.concatenate([[0], np.cumsum(sizes[rest[some]])[:-1]])
                    both = np.add.reduceat((sets[i][at] == joined).astype(np.int64), cuts)
                    linked[some] = 100 * both >= percent * (sizes[i] + sizes[rest[some]] - both)
            return linked

        return as_links(ids, reach(len(ids), near))

    return run


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of ``documents`` linked by three-word shingles at a similarity of 85 % or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=85)
