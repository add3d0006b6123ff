"""Best-fit packing of tokenised documents into sequences of fixed size.

The packing is planned on the histogram of lengths. Best fit takes the longest pieces
first and puts each where the least room stays free; pieces of one length are
alike, so they are placed as counts, and the plan has a few runs for each length
however many documents there are. Each document then takes the place planned for its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.rows import once_per_worker, small_table
from cohortlab.operators.ranking import global_row_number
from cohortlab.session import ensure_checkpoint_dir

SEQUENCE = 2048
VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 800_000  # remembered by a worker process; others are encoded anew


class Run(NamedTuple):
    """``n`` pieces of one length from rank ``first``: ``each`` a sequence, from ``sequence`` and ``offset`` on."""

    length: int
    first: int
    n: int
    each: int
    sequence: int
    offset: int


def plan_packing(lengths: dict[int, int], size: int = SEQUENCE) -> list[Run]:
    """Best-fit-decreasing places for ``lengths`` (length: number of pieces)."""
    runs: list[Run] = []
    free: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences with that room
    rooms: list[int] = []
    opened = 0

    def leave(room: int, sequence: int, n: int) -> None:
        if room and n:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((sequence, n))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, n = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, sequence, n = size, opened, -(-left // (size // length))
                opened += n
            each = min(left, room // length)
            filled = min(n, left // each)
            runs.append(Run(length, rank, filled * each, each, sequence, size - room))
            leave(room - each * length, sequence, filled)
            leave(room, sequence + filled, n - filled)
            rank, left = rank + filled * each, left - filled * each
    return runs


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, encoded when first asked for."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Where white space only separates, texts can be encoded word by word.
        self.by_word = self.encode("a b\nc ") == self.encode("a") + self.encode("b") + self.encode("c")
        # Where it also ignores case and sets punctuation apart, fewer words need encoding.
        self.by_letters = self.encode("Ab, cD.") == b"".join(map(self.encode, ("ab", ",", "cd", ".")))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word[:-1] if word[-1:] in (".", ",") else word
        if self.by_letters and letters.isascii() and letters.isalpha() and not (letters is word and word.islower()):
            ids = self[letters.lower()] + (b"" if letters is word else self[word[-1]])
        else:
            ids = self.encode(word)
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if not self.by_word:
            return self.encode(text)
        return b"".join([self[word] for word in text.replace("\n", " ").split(" ")])


def piece_maker(vocabulary: str, size: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, text) to one row for each piece of at most ``size`` tokens."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = once_per_worker(f"words {zlib.crc32(vocabulary.encode())}", lambda: WordIds(vocabulary))
        for batch in batches:
            out: list[tuple] = []
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = words.text(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start : start + 4 * size]
                    out.append((key.as_py(), piece, start // 4, len(part) // 4, zlib.crc32(part), part))
            names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
            types = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 6, types)], names=names)

    return run


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, piece, start, length, ids_crc32, ids): documents as token ids, closed by ``end_id``.

    Only documents longer than ``size`` are cut. A null text is empty and gives the
    closing id alone. ``vocabulary`` is the content of a tokenizer file.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, ids binary"
    return texts.mapInArrow(piece_maker(vocabulary, size, end_id), schema)


def packed(pieces: DataFrame, size: int = SEQUENCE, order: Sequence[str | Column] = ("id", "piece")) -> DataFrame:
    """``pieces`` (id, piece, length, ...) with ``sequence_id`` and ``offset``, in nearly as few sequences as there can be.

    Equal pieces, such as those of repeated rows, get places of their own. Pieces of one
    length take their places in the given ``order``.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    lengths = dict(pieces.groupBy("length").count().collect())
    runs = small_table(
        pieces.sparkSession, [run._asdict() for run in plan_packing(lengths, size)], ", ".join(f"{c} long" for c in Run._fields)
    )
    plan = runs.groupBy("length").agg(F.sort_array(F.collect_list(F.struct(*Run._fields[1:]))).alias("runs"))
    ranked = global_row_number(pieces, ["length"], [F.col(c) if isinstance(c, str) else c for c in order], "rank", max_groups=size, number_type="long")
    ranked = ranked.withColumn("rank", F.col("rank") - 1).join(plan, "length")
    run = F.element_at(F.filter("runs", lambda r: r["first"] <= F.col("rank")), -1)
    in_run = F.col("rank") - F.col("run.first")
    return (
        ranked.withColumn("run", run)
        .withColumn("sequence_id", F.col("run.sequence") + F.floor(in_run / F.col("run.each")))
        .withColumn("offset", F.col("run.offset") + F.col("length") * (in_run % F.col("run.each")))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def sequences(placed: DataFrame) -> DataFrame:
    """Rows (sequence_id, ids): the packed sequences as little-endian 32-bit token ids. ``placed`` needs ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))


def read_vocabulary(name: str = VOCABULARY, folder: str | None = None) -> str:
    """A tokenizer file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` lies in sequences of 2,048 tokens, with a checksum of its token ids."""
    placed = packed(token_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_vocabulary()).drop("ids"))
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, piece, start, length, sequence_id, offset, ids): ``docs`` as token ids, placed in sequences of 2,048.

    ``sequences`` joins them. Places are found without the ids, which are moved only once. Pieces
    of one length are placed at random, so copies of a document seldom share a sequence.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, read_vocabulary()).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    placed = packed(pieces.select("key", "id", "piece", "start", "length"), order=[F.xxhash64("key"), "key"])
    return pieces.select("key", "ids").join(placed, "key").select(F.col("id").alias("doc_id"), "piece", "start", "length", "sequence_id", "offset", "ids")
