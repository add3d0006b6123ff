"""Shards cut from a Hilbert curve through document metadata.

Each metadata column becomes one axis of a grid, cut so that its cells hold about
as many rows each. A Hilbert curve visits every cell of the grid and always steps
to a neighbouring one, so rows that are close on the curve are alike in all
columns. Shards are equal runs of the curve: a reader that filters on any of the
columns skips most files by their minimum and maximum.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.rows import hold, release
from cohortlab.operators.ranking import global_row_number

SHARDS = 40
METADATA = ("source", "lang", "n_chars")


def curve_steps(axes: int) -> tuple[list[int], list[int]]:
    """The Hilbert curve as a state machine: (place, next state) by state and corner.

    A cube of 2**axes corners is entered at a corner and left along an axis; both
    make up the state. Index ``state * 2**axes + corner`` gives the corner's place on
    the way through the cube and the state in which the curve passes that corner.
    """
    size = 1 << axes

    def turn(x: int, by: int) -> int:
        by %= axes
        return ((x << by) | (x >> (axes - by))) & (size - 1)

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    def trailing_ones(i: int) -> int:
        return (i ^ (i + 1)).bit_length() - 1

    place_of = {gray(i): i for i in range(size)}
    places, states = [], []
    for entry in range(size):
        for axis in range(axes):
            for corner in range(size):
                i = place_of[turn(corner ^ entry, -(axis + 1))]
                enters = gray(2 * ((i - 1) // 2)) if i else 0
                along = trailing_ones(i - (i % 2 == 0)) % axes if i else 0
                places.append(i)
                states.append((entry ^ turn(enters, axis + 1)) * axes + (axis + along + 1) % axes)
    return places, states


def curve_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a grid cell with ``bits`` bits on each axis."""
    places, states = (F.lit(x) for x in curve_steps(len(cells)))
    index, state = F.lit(0).cast("long"), F.lit(0)
    for level in reversed(range(bits)):
        corner = sum(F.shiftright(c, level).bitwiseAND(1) * (1 << k) for k, c in enumerate(cells))
        at = state * (1 << len(cells)) + corner
        index, state = index * (1 << len(cells)) + F.get(places, at), F.get(states, at)
    return index


def grid_cells(df: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """For each column, the row's cell on an axis of at most ``2**bits`` cells of about equal row counts.

    Texts are ordered by the seven bytes after what all values have in common. Nulls
    are in the first cell.
    """
    texts = [c for c in columns if dict(df.dtypes)[c] == "string"]
    ends = df.agg(F.count("*"), *[f(F.col(f"`{c}`")) for c in texts for f in (F.min, F.max)]).first()[1:]
    numbers = []
    for c in columns:
        number = F.col(f"`{c}`")
        if c in texts:
            least, most = ends[2 * texts.index(c) :][:2]
            common = len(os.path.commonprefix([least or "", most or ""]).encode())
            part = F.hex(F.substring(number.cast("binary"), common + 1, 7))
            number = F.conv(F.rpad(part, 14, "0"), 16, 10)
        elif dict(df.dtypes)[c] == "date":
            number = F.unix_date(number)
        numbers.append(number.cast("double"))
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(n, shares, 10_000) for n in numbers]).first()
    return [cuts_below(n, sorted(set(at or []))) for n, at in zip(numbers, cuts)]


def cuts_below(number: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.lit(cuts), lambda cut: cut < number)) if cuts else F.lit(0)


def hilbert_shards(
    docs: DataFrame, columns: tuple[str, ...] = METADATA, shards: int = SHARDS, bits: int = 5, id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with ``curve``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Shards differ by one row at most, however many rows share a cell. Rows at the
    same place of the curve follow ``id_col``; nulls count as the lowest value.
    Repeated rows are placed one by one. Columns named like a result are replaced.
    """
    held = hold(docs, id=F.col(id_col), curve=curve_index(grid_cells(docs, list(columns), bits), bits))
    placed = global_row_number(held, [], [F.col("curve"), F.col("id")], "place", max_groups=1, number_type="long")
    n = max(1, placed.count())
    placed = placed.withColumn("shard", F.expr(f"(place - 1) * {shards} div {n}"))
    slot = F.expr(f"place - 1 - (shard * {n} + {shards - 1}) div {shards}")
    return release(placed, curve=F.col("curve"), shard=F.col("shard").cast("int"), slot=slot)


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``docs`` as Parquet, one folder per shard, rows along the curve."""
    hilbert_shards(docs, **options).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` in 40 shards of equal row counts, with the size and checksum of each text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", *METADATA, (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return hilbert_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
