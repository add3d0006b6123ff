"""Chat turns as token ids with a loss mask.

Each turn is put together from segments: reserved ids mark where a turn and its text
begin and end, and role and text are encoded apart, so no text can produce a marker.
The lengths of the segments, summed up, say which ids are under the loss.

Written out as text, the markers read ``<turn>``, ``<text>`` and ``</turn>``. Where a
text holds such a string itself, a backslash after its first character keeps it from
being read as a marker; one that already has backslashes there gets one more, so
``unescape`` gives back every text exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.rows import once_per_worker

VOCABULARY = "byte_bpe_50k.json"
MARKERS = ("<turn>", "<text>", "</turn>")
TRAINED_ROLE = "assistant"
_CONTROL = r"(/?turn>|text>|\|endoftext\|>)"


def escape(text: str) -> str:
    return re.sub(rf"<(\\*){_CONTROL}", r"<\\\1\2", text)


def unescape(text: str) -> str:
    return re.sub(rf"<\\(\\*){_CONTROL}", r"<\1\2", text)


class Template:
    """Encodes and reads back turns. The three ids after the vocabulary's own are the markers."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        n = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.turn, self.text, self.end = n, n + 1, n + 2

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(escape(text), add_special_tokens=False).ids

    def decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def format(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a turn, and which of them are under the loss."""
        segments = [[self.turn], self.encode(role), [self.text], self.encode(text), [self.end]]
        begins = np.concatenate([[0], np.cumsum([len(s) for s in segments])])
        change = np.zeros(begins[-1] + 1, dtype=np.int64)
        if role == TRAINED_ROLE:
            change[begins[3]] += 1
            change[begins[4]] -= 1
        return np.concatenate(segments).astype(np.int32), np.cumsum(change[:-1]) > 0

    def read(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of a formatted turn."""
        at = int(np.flatnonzero(ids == self.text)[0])
        return unescape(self.decode(ids[1:at])), unescape(self.decode(ids[at + 1 : -1]))

    def written(self, ids: np.ndarray) -> str:
        """A formatted turn as text, markers included."""
        cuts = np.flatnonzero(ids >= self.turn)
        parts = [MARKERS[ids[a] - self.turn] + self.decode(ids[a + 1 : b]) for a, b in zip(cuts, [*cuts[1:], len(ids)])]
        return "".join(parts)


def template(vocabulary: str) -> Template:
    return once_per_worker(f"template {zlib.crc32(vocabulary.encode())}", lambda: Template(vocabulary))


def read_vocabulary(name: str = VOCABULARY, folder: str | None = None) -> str:
    """A tokenizer file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def format_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Rows (conv_id, turn, ids, loss) for ``turns`` (conv_id, turn, role, text).

    The ids of a conversation are those of its rows in order of ``turn``; rows without a
    number come last, and rows of one number follow by their ids. Null roles and
    texts are empty; repeated rows are kept. ``vocabulary`` is the content of a
    byte-level tokenizer file, so that every text can be read back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form = template(vocabulary)
        for batch in batches:
            done = [form.format(role.as_py() or "", text.as_py() or "") for role, text in zip(batch.column(2), batch.column(3))]
            ids, loss = pa.array([x[0] for x in done], pa.list_(pa.int32())), pa.array([x[1] for x in done], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids, loss], names=["conv_id", "turn", "ids", "loss"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(run, "conv_id long, turn long, ids array<int>, loss array<boolean>")


def digests(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """What each formatted conversation reads back as: one row of counts and checksums.

    Conversations stream through in order, so one of any length needs no more memory
    than its longest turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        form, current = template(vocabulary), None
        for batch in batches:
            done = []
            for conv, ids, loss in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if current is None or current.conv_id != conv:
                    done += [current.row()] if current else []
                    current = Digest(conv)
                current.add(form, ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False))
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()])

    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("ids")]
    in_order = formatted.repartition("conv_id").sortWithinPartitions(*order)
    return in_order.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


class Digest:
    """Counts and checksums of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, form: Template, ids: np.ndarray, loss: np.ndarray) -> None:
        role, text = form.read(ids)
        trained = unescape(form.decode(ids[loss]))
        self.n_turns += 1
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(trained.encode())
        self.loss_chars += len(trained)
        self.formatted_chars += len(form.written(ids))

    def row(self) -> dict[str, int | str | None]:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.n_turns,
            "turns_sha256": self.turns.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": self.formatted_chars,
        }


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all ``turns`` and read every conversation back from its ids."""
    vocabulary = read_vocabulary()
    return digests(format_turns(turns, vocabulary), vocabulary)
