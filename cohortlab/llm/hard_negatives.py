"""Hard negatives for training embedding models: rows of other classes that look almost like a positive.

Every anchor is scored against every row by the inner product of whole-number vectors. A
residue number system makes fast float32 matrix products exact: components are taken modulo several small
primes, no product modulo a prime exceeds what float32 holds exactly, and Chinese remaindering puts the signed
scores together. Rows are packed in blocks, so that a task multiplies two matrices of fixed size at a time; it keeps the
best of each block, and a window over these picks the best of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir

ROWS_PER_BLOCK = 4096
ANCHORS_PER_BLOCK = 512
EXACT_FLOAT = 1 << 24  # float32 holds all whole numbers up to this one
LONGEST = 1 << 25  # scores of shorter vectors stay below 2**50, which leaves room to break ties in 64 bits
SLICE = 4096  # components multiplied at once
NOTHING = np.iinfo(np.int64).min


def primes_up_to(n: int) -> Iterator[int]:
    """Primes from ``n`` downwards."""
    for p in range(n, 1, -1):
        if all(p % d for d in range(2, int(p**0.5) + 1)):
            yield p


def residues(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, as float32 numbers of the least size."""
    return ((x + p // 2) % p - p // 2).astype(np.float32)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices, exactly."""
    most = np.prod([np.sqrt((x.astype(float) ** 2).sum(axis=1).max(initial=0)) for x in (a, b)])
    step = min(max(a.shape[1], 1), SLICE)
    total, modulus = np.zeros((len(a), len(b)), dtype=np.int64), 1
    for p in primes_up_to(int(2 * np.sqrt(EXACT_FLOAT / step))):
        if modulus > 2 * most + 2:
            break
        x, y = residues(a, p), residues(b, p)
        score = sum((x[:, i : i + step] @ y[:, i : i + step].T).astype(np.int64) for i in range(0, a.shape[1], step))
        total += modulus * ((score - total) % p * pow(modulus, -1, p) % p)
        modulus *= p
    return np.where(total > modulus // 2, total - modulus, total)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores in each row; of equal scores the first columns."""
    width = scores.shape[1]
    keys = np.where(allowed, scores * width + np.arange(width)[::-1], NOTHING)
    top = np.argpartition(keys, width - k, axis=1)[:, width - k :] if k < width else np.broadcast_to(np.arange(width), keys.shape)
    rows, at = np.nonzero(np.take_along_axis(keys, top, axis=1) != NOTHING)
    return rows, top[rows, at]


def packer(size: int, scale: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (vector, further whole numbers) to blocks of up to ``most`` rows, one binary value for each column."""

    def whole(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Scaled and rounded down, with zeros after the end of short vectors, and which rows can take part."""
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
        row, ends = np.repeat(np.arange(len(vectors)), lengths), np.cumsum(lengths)
        x = np.zeros((len(vectors), size))
        x[row, np.arange(len(values)) - np.repeat(ends - lengths, lengths)] = np.floor(scale * values)
        fit = np.isfinite(x).all(axis=1)
        fit[fit] = np.sqrt((x[fit] ** 2).sum(axis=1)) < LONGEST
        return x[fit].astype(np.int64), fit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, fit = whole(batch.column(0))
            columns = [x, *[c.to_numpy(zero_copy_only=False).astype(np.int64)[fit] for c in batch.columns[1:]]]
            for i in range(0, len(x), most):
                yield pa.RecordBatch.from_arrays([pa.array([c[i : i + most].tobytes()]) for c in columns], names=batch.schema.names)

    return run


def blocks(rows: DataFrame, size: int, scale: int, most: int, partitions: int) -> DataFrame:
    """``rows`` (vector, id, further whole numbers) in blocks, by id within each. Equal ids share a partition."""
    dealt = rows.repartition(partitions, "id").sortWithinPartitions("id")
    return dealt.mapInArrow(packer(size, scale, most), ", ".join(f"{c} binary" for c in rows.columns)).checkpoint()


def meet(anchors: DataFrame, rows: DataFrame, size: int, choose: Callable, fields: str) -> DataFrame:
    """What ``choose`` keeps of each block of anchors with each block of rows.

    A stated set of anchors meets all rows, so the work is their product; what a task holds at a time is two blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                a, b = ({n[2:]: np.frombuffer(v, dtype=np.int64) for n, v in pair.items() if n[:2] == side} for side in ("a_", "b_"))
                ids, first, again = np.unique(a["id"], return_index=True, return_inverse=True)
                scores = exact_scores(a["vector"].reshape(-1, size)[first], b["vector"].reshape(-1, size))[again]
                kept = choose(a, b, scores)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in kept], names=[f.split()[0] for f in fields.split(", ")])

    sides = [df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns]) for side, df in (("a", anchors), ("b", rows))]
    return sides[0].crossJoin(sides[1]).mapInArrow(run, fields)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    between: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component counts as ``floor(scale * x)``. An anchor's positives are its highest-scoring other rows of the same
    label; for each of them come the highest-scoring rows of other labels whose score lies ``between`` these
    percentages of the positive's. Equal scores are in order of id. Rows without id, label or vector, with a component that is
    missing or not finite, or with a scaled length of 2**25 or more take no part. Short vectors end in zeros. Of
    repeated rows of one id, the one with the lowest label and vector counts.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vector = F.col(vector_col)
    known = vectors.select(vector.alias("vector"), F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), is_anchor.alias("asks"))
    known = known.where("vector IS NOT NULL AND id IS NOT NULL AND label IS NOT NULL AND NOT EXISTS(vector, x -> x IS NULL OR isnan(x))")
    size = known.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = -(-parts // 100)

    def once(rows: DataFrame) -> DataFrame:
        """One row for each id."""
        return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("row.vector", "id", "row.label")

    def top(rows: DataFrame, group: list[str], score: str, id_: str, k: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), id_)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def same_label(a: dict, b: dict, scores: np.ndarray) -> tuple:
        i, j = best(scores, (a["label"][:, None] == b["label"]) & (a["id"][:, None] != b["id"]), positives)
        return a["id"][i], b["id"][j], scores[i, j]

    def other_label(a: dict, b: dict, scores: np.ndarray) -> tuple:
        of_positive = a["positive_score"][:, None]
        fits = (between[0] * of_positive <= 100 * scores) & (100 * scores <= between[1] * of_positive)
        i, j = best(scores, fits & (a["label"][:, None] != b["label"]), negatives)
        return a["id"][i], a["positive_id"][i], b["id"][j], a["positive_score"][i], scores[i, j]

    rows = blocks(once(known), size, scale, ROWS_PER_BLOCK, parts)
    anchors = once(known.where("asks"))
    near = meet(blocks(anchors, size, scale, ANCHORS_PER_BLOCK, few), rows, size, same_label, "id long, positive_id long, positive_score long")
    chosen = top(near, ["id"], "positive_score", "positive_id", positives).drop("rank").checkpoint()
    asked = blocks(anchors.join(chosen, "id").select("vector", "id", "label", "positive_id", "positive_score"), size, scale, ANCHORS_PER_BLOCK, few)
    fields = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = top(meet(asked, rows, size, other_label, fields), ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
