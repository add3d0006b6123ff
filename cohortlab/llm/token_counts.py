"""Exact token counts of every prefix of a text, by dynamic programming.

Byte-pair encodings have a useful property: a token sequence is the encoding of its
text exactly if every two neighbours are the encoding of theirs. So the last token of a
prefix is the one token that ends there and fits the last token of the prefix before
it, and each prefix costs one token more than that shorter one. One pass over a text
counts the tokens of all its prefixes, and how much of it fits a budget can be read off
without encoding anything again.

No token spans the start of a word, so words are counted apart and remembered. New words are
counted in alphabetical order: each goes on from the prefix that it shares with the one before.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.rows import once_per_worker
from cohortlab.llm.words import slices, utf8

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
KNOWN_WORDS = 500_000  # remembered by a worker process before it starts anew
SPACE = "▁"
ENDING = 3  # characters by which tokens are looked up from their end
SHORT = tuple(range(ENDING - 1, 0, -1))


class PrefixCounts(dict):
    """For each word, the number of tokens of each of its prefixes, from the empty one on."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        p = SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i))]
        self.scores = {p.id_to_piece(i): p.get_score(i) for i in plain}
        lengths: dict[str, set[int]] = {}
        for piece in self.scores:
            lengths.setdefault(piece[-ENDING:], {*range(1, ENDING)}).add(len(piece))
        # Of tokens with the same last characters, the lengths, longest first; shorter ones can always occur.
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.fitting: dict[tuple[str, str], bool] = {}
        apart = "" if any("\n" in piece for piece in self.scores) else "\n"
        self.words = re.compile(f"{apart or '(?!)'}|{SPACE}+[^{SPACE}{apart}]*|[^{SPACE}{apart}]+").findall

    def merged(self, text: str) -> list[str]:
        """The encoding of a short text: of all neighbours that make a token, the best pair is joined first."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def fits(self, last: str, token: str) -> bool:
        """Whether the two tokens are the encoding of their text; with no ``last``, whether ``token`` is of its own."""
        self.fitting[last, token] = fits = self.merged(last + token) == ([last, token] if last else [token])
        return fits

    def count(self, word: str, counts: list[int], last: list[str]) -> None:
        """Go on from the prefix that ``counts`` and ``last``, the last token of each prefix, cover."""
        scores, fitting, lengths = self.scores, self.fitting, self.lengths
        for end in range(len(counts), len(word) + 1):
            for length in lengths.get(word[max(0, end - ENDING) : end], SHORT):
                start = end - length
                token = word[start:end] if start >= 0 else None
                known = token in scores
                if known or length == 1:
                    fits = fitting.get((last[start], token))
                    if fits or fits is None and self.fits(last[start], token):
                        counts.append(counts[start] + (1 if known else len(token.encode())))
                        last.append(token)
                        break

    def learn(self, words: set[str]) -> None:
        """Count new words in order, each from the prefix that it shares with the one before."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        before, counts, last = "", [0], [""]
        for word in sorted(words.difference(self)):
            same = len(commonprefix((before, word)))
            del counts[same + 1 :], last[same + 1 :]
            self.count(word, counts, last)
            before = word
            self[word] = bytes(counts) if counts[-1] < 256 else tuple(counts)

    def texts(self, texts: list[str], limit: int) -> list[tuple[int, int]]:
        """For each text its tokens, and the characters of its longest prefix of at most ``limit`` tokens."""
        if len(self.fitting) > KNOWN_WORDS:
            self.fitting.clear()
        words = [self.words(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self.learn(set().union(*words))
        return [self.total(text, w, limit) for text, w in zip(texts, words)]

    def total(self, text: str, words: list[str], limit: int) -> tuple[int, int]:
        counts = [self[word] for word in words]
        total = sum([c[-1] for c in counts])
        if total <= limit:
            return total, len(text)
        before = list(accumulate((c[-1] for c in counts), initial=0))
        i = max(i for i, n in enumerate(before[:-1]) if n <= limit)
        inside = max(k for k, n in enumerate(counts[i]) if before[i] + n <= limit)
        return total, max(0, sum(map(len, words[:i])) + inside - 1)


def counter(model: bytes, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = once_per_worker(f"prefixes {zlib.crc32(model)}", lambda: PrefixCounts(model))
        for batch in batches:
            _, ends = utf8(batch.column(1))
            parts = [batch.column(1).slice(i, j - i).to_pylist() for i, j in slices(ends)]  # of about a megabyte
            found = [x for part in parts for x in counts.texts([text or "" for text in part], limit)]
            numbers = [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *numbers], names=["id", "n_bytes", "n_tokens", "fit_chars"])

    return run


def token_counts(docs: DataFrame, model: bytes, limit: int = LIMIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens, fit_chars) for each document.

    ``model`` is the content of a sentencepiece byte-pair model with byte fallback that
    leaves characters as they are. ``fit_chars`` is the length of the longest prefix with
    at most ``limit`` tokens. A null text is empty. Repeated rows are counted each.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    counted = texts.mapInArrow(counter(model, limit), f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, fit_chars long")
    return counted.withColumnRenamed("id", id_col)


def read_model(name: str = MODEL, folder: str | None = None) -> bytes:
    """A model file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all ``documents`` and whether they exceed 4,096."""
    counted = token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_model())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"), "fit_chars")
