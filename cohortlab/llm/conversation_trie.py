"""Which conversations share their first turns: one row for each distinct beginning.

Conversations are sorted by their turns, so those with a common beginning are neighbours, and cut into
shards. Each shard becomes a double-array trie: from the node at slot s, turn t leads to slot BASE[s] + t, which is a
child of s if CHECK there says s. Turns are numbered densely within a shard. All totals of a node are sums over the
conversations through it, because each conversation knows how many turns its predecessor in the order shares; so only nodes on the edge of a
shard, which the next shard may share, are merged globally.

A long conversation is cut into bands, each sorted among the conversations that share all turns before it. No row
holds more than a band, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir

BAND = 512
CELLS = 1 << 20  # turns of a shard, counting short conversations as long as its longest
TRIES = 16  # gaps tried for a node's children before they go behind all others
NO_IDS = hashlib.sha256(b"").hexdigest()
PATH = ["band", "path", "goes_on", "conv_id"]
ROW_TOTALS = "conv_id long, band long, saved long, leaves long"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = (
    "a long, b long, parent_a long, parent_b long, depth long, shared boolean, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string, ends_from long"
)


class DoubleArray:
    """A trie over rows of numbers from 0 to ``tokens`` - 1; -1 ends a row. ``slots`` has each row's way through it."""

    def __init__(self, rows: np.ndarray, tokens: int):
        self.tokens, self.top, self.free = tokens, 1, 1
        self.base, self.check = np.zeros(1, dtype=np.int64), np.full(1, np.iinfo(np.int64).max)  # the root, nobody's child
        at = np.zeros(len(rows), dtype=np.int64)
        for column in rows.T:
            on = column >= 0
            if on.any():
                self.add(np.unique(at[on] * tokens + column[on]))
                at[on] = self.step(at[on], column[on])
        self.slots = np.full(rows.shape, -1, dtype=np.int64)
        at[:] = 0
        for d, column in enumerate(rows.T):
            on = column >= 0
            at[on] = self.slots[on, d] = self.step(at[on], column[on])

    def step(self, at: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The child of each node by a token; -1 where there is none."""
        to = self.base[at] + tokens
        return np.where(self.check[to] == at, to, -1)

    def add(self, edges: np.ndarray) -> None:
        """Find free slots for the children of all nodes in ``edges``, sorted numbers node * tokens + token."""
        nodes, children = np.divmod(edges, self.tokens)
        parents, first, counts = np.unique(nodes, return_index=True, return_counts=True)
        several = counts > 1
        for node, i, n in zip(parents[several], first[several], counts[several]):
            self.reserve(self.top + 2 * self.tokens)
            gaps = self.free + np.flatnonzero(self.check[self.free : self.free + 64 * TRIES] < 0)[:TRIES]
            places = np.append(gaps, self.top)[:, None] + children[i : i + n] - children[i]
            self.take(node, places[np.argmax((self.check[places] < 0).all(axis=1))], children[i : i + n])
        single = first[~several]
        self.reserve(self.top + len(single) + 2 * self.tokens)
        gaps = self.free + np.flatnonzero(self.check[self.free :] < 0)
        self.take(nodes[single], gaps[: len(single)], children[single])
        self.free = max(self.free, int(gaps[len(single)]) if not several.any() else self.free)

    def take(self, nodes: np.ndarray, slots: np.ndarray, children: np.ndarray) -> None:
        self.base[nodes], self.check[slots] = (slots - children)[0] if np.ndim(nodes) == 0 else slots - children, nodes
        self.top = max(self.top, int(slots.max(initial=0)) + 1)

    def reserve(self, size: int) -> None:
        more = max(0, 2 * size - len(self.check)) if size > len(self.check) else 0
        self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))


def dense(rows: np.ndarray, filled: np.ndarray, keys: np.ndarray) -> int:
    """Fill ``rows`` with numbers for the ``keys``, by first appearance from depth to depth; returns how many there are.

    Children of one node then have numbers close to each other and need little room in the trie.
    """
    values = np.zeros(rows.shape, dtype=np.int64)
    values[filled] = keys
    _, first, number = np.unique(values.T[filled.T], return_index=True, return_inverse=True)
    rows.T[filled.T] = np.argsort(np.argsort(first))[number]
    return len(first)


class Shard:
    """Neighbouring conversations as a matrix of dense turn ids, and how many turns each shares with those around it."""

    def __init__(self, batch: pa.RecordBatch, before: np.ndarray, after: np.ndarray):
        self.band, self.conv_id, self.more_saved, self.more_leaves = (
            batch.column(c).to_numpy() for c in ("band", "conv_id", "more_saved", "more_leaves")
        )
        self.goes_on = batch.column("goes_on").to_numpy(zero_copy_only=False)
        self.lengths = batch.column("path").value_lengths().to_numpy().astype(np.int64)
        path = batch.column("path").flatten()
        a, b, size = (path.field(i).to_numpy() for i in range(3))
        lengths = np.concatenate([[len(before)], self.lengths, [len(after)]])
        filled = np.arange(lengths.max()) < lengths[:, None]
        rows = np.full(filled.shape, -1, dtype=np.int64)
        self.tokens = dense(rows, filled, np.concatenate([before, a, after]).astype(np.int64))
        same = (rows[1:] == rows[:-1]) & filled[1:]
        shares = np.where(same.all(axis=1), rows.shape[1], np.argmin(same, axis=1))
        self.before, self.after = shares[:-1], shares[1:]  # turns shared with the conversation before and after
        self.rows, self.filled = rows[1:-1], filled[1:-1]
        self.a, self.b, sizes = (np.zeros(self.rows.shape, dtype=np.int64) for _ in range(3))
        self.a[self.filled], self.b[self.filled], sizes[self.filled] = a, b, size
        self.bytes = np.pad(np.cumsum(sizes, axis=1), ((0, 0), (1, 0)))
        # A conversation saves the turns that the one before has; the last one to end at a node shows if that is a leaf.
        self.saved = self.bytes[np.arange(len(self.lengths)), self.before]
        self.leaf = (~self.goes_on & (self.after < self.lengths)).astype(np.int64)


def row_totals(shard: Shard) -> list:
    return [shard.conv_id, shard.band, shard.saved, shard.leaf]


def node_totals(band: int) -> Callable[[Shard], list]:
    """One row for each node of a shard's trie; ``shared`` marks those that other shards or bands may have, too."""

    def run(shard: Shard) -> list:
        trie = DoubleArray(shard.rows, shard.tokens)
        row, at = np.nonzero(shard.filled)
        slot, n = trie.slots[row, at], trie.top
        above = np.where(at > 0, trie.slots[row, at - 1], -1)
        counted = (at > 0) | (shard.band[row] == 0)  # a later band starts with a node that the band before counts
        sums = np.zeros((4, n), dtype=np.int64)
        np.add.at(sums[0], slot, counted)
        np.add.at(sums[1], above[(at > 0) & (at >= shard.before[row])], 1)
        np.add.at(sums[2], slot, counted * (shard.leaf + shard.more_leaves)[row])
        np.add.at(sums[3], slot, counted * (np.maximum(0, shard.saved[row] - shard.bytes[row, at]) + shard.more_saved[row]))
        least = np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(least, slot[counted], shard.conv_id[row[counted]])
        shared = np.zeros(n + 1, dtype=bool)
        shared[slot[~counted | (at == band)]] = True
        shared[trie.slots[0, : shard.before[0]]] = shared[trie.slots[-1, : shard.after[-1]]] = True

        ends: dict[int, list[int]] = {}
        for end, conv in zip(trie.slots[np.arange(len(shard.lengths)), shard.lengths - 1][~shard.goes_on].tolist(), shard.conv_id[~shard.goes_on].tolist()):
            ends.setdefault(end, []).append(conv)
        nodes, first = np.unique(slot, return_index=True)
        texts = [",".join(map(str, ends.get(s, ()))) for s in nodes.tolist()]
        open_ = shared[nodes]
        row, at, above = row[first], at[first], above[first]
        a, b = (np.bitwise_xor.accumulate(x, axis=1) for x in (shard.a, shard.b))
        top, known = at == 0, (at > 0) & ~shared[above]
        return [
            a[row, at], b[row, at], pa.array(a[row, at - 1], mask=top), pa.array(b[row, at - 1], mask=top), shard.band[row] * band + at, open_,
            pa.array(least[nodes], mask=sums[0][nodes] == 0), pa.array(least[above], mask=~known), *sums[:, nodes],
            [None if o else hashlib.sha256(t.encode()).hexdigest() for t, o in zip(texts, open_)],
            [t if o and t else None for t, o in zip(texts, open_)],
            [ends[s][0] if s in ends else None for s in nodes.tolist()],
        ]

    return run


def as_batch(columns: list, fields: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
    named = [f.split() for f in fields.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, named)], names=[n for n, _ in named])


def numbered_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rows (conv_id, depth, x, y, size): turns by their order, from 1, as two hashes of role and text and the text's bytes.

    A null role or text is empty. A turn without a number comes first; equal numbers are in order of the hashes. Rows without
    a conversation take no part. The text itself goes no further.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    keyed = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"), F.octet_length(text).cast("long").alias("size"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "x", "y"))
    return keyed.select("conv_id", place.cast("long").alias("depth"), "x", "y", "size")


def paths(turns: DataFrame, band: int) -> DataFrame:
    """Rows (band, path, goes_on, conv_id): up to ``band`` turns, after one element for everything before them.

    Elements are structs (a, b, size); ``a`` and ``b`` hash a turn with its depth. XOR over a beginning names its node.
    """
    key = [F.when(F.col("depth") > 0, F.xxhash64("depth", *order)).otherwise(F.lit(0)).alias(n) for n, order in (("a", "xy"), ("b", "yx"))]
    keyed = turns.select("conv_id", F.greatest(F.lit(0), F.floor((F.col("depth") - 1) / band)).alias("band"), "depth", *key, "size")
    bands = keyed.groupBy("conv_id", "band").agg(
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "size"))).alias("turns"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    )
    order = Window.partitionBy("conv_id").orderBy("band")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = bands.select(
        "conv_id", "band", F.bit_xor("a").over(earlier).alias("a"), F.bit_xor("b").over(earlier).alias("b"), F.lead("band").over(order).isNotNull().alias("goes_on")
    )
    start = F.array(F.struct("before.a", "before.b", F.lit(0).cast("long").alias("size")))
    own = F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size")))
    path = F.when(F.col("band") == 0, own).otherwise(F.concat(start, own))
    return bands.drop("a", "b").join(before.select("conv_id", "band", "goes_on", F.struct("a", "b").alias("before")), ["conv_id", "band"]).select(
        "band", path.alias("path"), "goes_on", "conv_id"
    )


def by_shard(rows: DataFrame, work: Callable[[Shard], list], fields: str) -> DataFrame:
    """``rows`` of ``paths`` sorted over many tasks and handed to ``work`` shard by shard."""
    placed = rows.repartitionByRange(*PATH).sortWithinPartitions(*PATH).withColumn("part", F.spark_partition_id()).checkpoint()
    # Each partition's first and last path, two rows a partition, tell its neighbours what they share.
    keys = [how(F.struct(*PATH)).getField("path").getField("a") for how in (F.min, F.max)]
    edges = {part: (first, last) for part, first, last in placed.groupBy("part").agg(*keys).collect()}
    parts = sorted(edges)
    before, after = {q: edges[p][1] for p, q in zip(parts, parts[1:])}, {p: edges[q][0] for p, q in zip(parts, parts[1:])}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = max(1, CELLS // max(batch.column("path").value_lengths().to_pylist(), default=1))
            yield from (batch.slice(i, most) for i in range(0, len(batch), most))

    def path_at(batch: pa.RecordBatch, i: int) -> np.ndarray:
        return batch.slice(i, 1).column("path").flatten().field(0).to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = cut(batches)
        shard = next(shards, None)
        if shard is None:
            return
        part = shard.column("part")[0].as_py()
        last = np.array(before.get(part, []), dtype=np.int64)
        while shard is not None:
            following = next(shards, None)
            first = np.array(after.get(part, []), dtype=np.int64) if following is None else path_at(following, 0)
            yield as_batch(work(Shard(shard, last, first)), fields)
            last, shard = path_at(shard, len(shard) - 1), following

    return placed.mapInArrow(run, fields)


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (a, b, ends), sorted, to one hash for each node over all its texts; holds one text at a time."""
    node, text = None, hashlib.sha256()
    for batch in batches:
        for a, b, ends in zip(*(c.to_pylist() for c in batch.columns[:3])):
            if (a, b) != node:
                if node:
                    yield as_batch([[node[0]], [node[1]], [text.hexdigest()]], "a long, b long, ends_sha256 string")
                node, text = (a, b), hashlib.sha256(ends.encode())
            else:
                text.update(b"," + ends.encode())
    if node:
        yield as_batch([[node[0]], [node[1]], [text.hexdigest()]], "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, band: int = BAND) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has the columns of ``numbered_turns`` and, for each conversation, a row of depth 0, which also stands for those
    without turns; depths have no gaps or repeats. ``conv_id`` is the smallest conversation that begins so and ``n_convs`` counts them all.
    ``n_leaves`` and ``saved_tokens`` cover everything that follows the beginning; saved are the bytes of turns that
    another conversation has stored already. ``ends_sha256`` hashes the ids of the conversations that end there.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows, nothing = paths(turns, band), {"more_saved": F.lit(0).cast("long"), "more_leaves": F.lit(0).cast("long")}
    if (turns.agg(F.max("depth")).first()[0] or 0) > band:
        rows = rows.checkpoint()
        later = by_shard(rows.where("band > 0").withColumns(nothing), row_totals, ROW_TOTALS)
        onwards = Window.partitionBy("conv_id").orderBy(F.desc("band"))
        more = later.select("conv_id", (F.col("band") - 1).alias("band"), F.sum("saved").over(onwards).alias("more_saved"), F.sum("leaves").over(onwards).alias("more_leaves"))
        rows = rows.join(more, ["conv_id", "band"], "left").fillna(0, ["more_saved", "more_leaves"])
    else:
        rows = rows.withColumns(nothing)
    parts = by_shard(rows, node_totals(band), NODE).checkpoint()

    columns = ["parent_a", "parent_b", "depth", "conv_id", "parent_conv_id", *SUMS, "ends_sha256"]
    pieces = parts.where("shared AND ends IS NOT NULL").select("a", "b", "ends", "ends_from")
    ends = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "ends_from").mapInArrow(hash_ends, "a long, b long, ends_sha256 string")
    merged = parts.where("shared").groupBy("a", "b").agg(
        *[F.max(c).alias(c) for c in ("parent_a", "parent_b", "depth")], *[F.min(c).alias(c) for c in ("conv_id", "parent_conv_id")], *[F.sum(c).alias(c) for c in SUMS]
    )
    merged = merged.join(ends, ["a", "b"], "left").fillna(NO_IDS, ["ends_sha256"]).select("a", "b", *columns).checkpoint()
    nodes = parts.where("NOT shared").select(*columns).union(merged.select(*columns))
    parents = merged.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent"))
    below = nodes.where("parent_conv_id IS NULL AND depth > 0").join(parents, ["parent_a", "parent_b"]).withColumn("parent_conv_id", F.col("parent"))
    result = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    return nodes.where("parent_conv_id IS NOT NULL OR depth = 0").select(*result).union(below.select(*result))
