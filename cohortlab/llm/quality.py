"""Quality rules in a cascade that stops at the first rejection.

A document is kept if no rule rejects it, whatever their order, but the order decides
the cost: a rule only sees what the rules before it let through. Each rule's cost and
the share it rejects are measured on a sample, and the rules with the most
rejections per second go first.

Some measures of words and lines are returned for every document; two rules on them
come before the cascade.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.words import Texts, slices, utf8

SYMBOLS = b"#*$%&|<>"
WINDOW = 3
SAMPLE = 500
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """A named test of a text; true rejects it."""

    name: str
    rejects: Callable[[str], bool]


def share(pattern: str) -> Callable[[str], float]:
    """The share of a text's characters that match."""
    found = re.compile(pattern).findall
    return lambda text: len(found(text)) / max(1, len(text))


def top_word_share(text: str) -> float:
    words = text.split()
    return max(Counter(words).values(), default=0) / max(1, len(words))


def repeated_line_share(text: str) -> float:
    lines = [line for line in text.split("\n") if line.strip()]
    return 1 - len(set(lines)) / max(1, len(lines))


def upper_share(text: str) -> float:
    return sum(map(str.isupper, text)) / max(1, len(text))


def mean_word_length(text: str) -> float:
    words = text.split()
    return sum(map(len, words)) / max(1, len(words))


RULES = (
    Rule("symbols", lambda text: share("[#*$%&|<>{}\\\\]")(text) > 0.02),
    Rule("shouting", lambda text: upper_share(text) > 0.3),
    Rule("one word", lambda text: top_word_share(text) > 0.25),
    Rule("repeated lines", lambda text: repeated_line_share(text) > 0.4),
    Rule("word length", lambda text: not 2 <= mean_word_length(text) <= 15),
    Rule("few letters", lambda text: sum(map(str.isalpha, text)) < 0.5 * len(text)),
)


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of each text; see ``quality``."""
    n_docs = len(texts.ends) - 1
    in_word = np.zeros(len(texts.data) + 1, dtype=np.int8)
    in_word[texts.starts] += 1
    np.subtract.at(in_word, texts.stops, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)
    first_byte = (texts.data & 0xC0) != 0x80

    hashes, first = texts.windows(WINDOW)
    repeated = first[found_before(texts.doc[first], hashes, both=True)]
    covered = np.zeros(len(texts.starts), dtype=bool)
    for i in range(WINDOW):
        covered[repeated + i] = True

    line_end = np.zeros(len(texts.data) + 1, dtype=bool)
    line_end[:-1] = texts.data == 10
    line_end[texts.ends] = True
    stops = np.flatnonzero(line_end)
    starts = np.concatenate([[0], stops[:-1] + (texts.data[stops[:-1]] == 10)])
    starts = np.minimum(starts, stops)
    words_before = np.searchsorted(texts.starts, np.stack([starts, stops]))
    filled = words_before[1] > words_before[0]
    starts, stops = starts[filled], stops[filled]
    line_doc = np.searchsorted(texts.ends, starts, side="right") - 1
    again = found_before(line_doc, texts.hashes(starts, stops))

    return {
        "n_words": np.bincount(texts.doc, minlength=n_docs),
        "word_chars": texts.count(in_word & first_byte),
        "n_symbols": texts.count(np.isin(texts.data, list(SYMBOLS))),
        "n_dup_lines": np.bincount(line_doc[again], minlength=n_docs),
        "n_repeat_words": np.bincount(texts.doc[covered], minlength=n_docs),
    }


def found_before(doc: np.ndarray, hashes: np.ndarray, both: bool = False) -> np.ndarray:
    """Which items equal an earlier one of their text; with ``both``, also those that a later one equals."""
    order = np.lexsort((hashes, doc))
    same = (hashes[order][1:] == hashes[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    found = np.zeros(len(doc), dtype=bool)
    found[order[1:][same]] = True
    if both:
        found[order[:-1][same]] = True
    return found


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    """Which of the measured texts are too short or repeat too much to enter the cascade."""
    return (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


def trials(rules: Sequence[Rule]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to rows (rule, rejected, seconds): every rule tried on all whole texts that enter the cascade."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rejected, seconds = np.zeros(len(rules), dtype=np.int64), np.zeros(len(rules))
        for batch in batches:
            for text in batch.column(0):
                data, ends = utf8(pa.array([text.as_py()], pa.large_string()))
                if not base_failed(measure(Texts(data[: ends[1]], ends)))[0]:
                    for i, rule in enumerate(rules):
                        began = time.perf_counter()
                        rejected[i] += rule.rejects(text.as_py())
                        seconds[i] += time.perf_counter() - began
        columns = [pa.array([rule.name for rule in rules], pa.string()), pa.array(rejected), pa.array(seconds)]
        yield pa.RecordBatch.from_arrays(columns, names=["rule", "rejected", "seconds"])

    return run


def rank_rules(texts: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """``rules`` by rejections per second over the one column of sample ``texts``, most first."""
    tried = texts.mapInArrow(trials(rules), "rule string, rejected long, seconds double").groupBy("rule")
    worth = {r["rule"]: r["n"] / max(1e-9, r["s"]) for r in tried.agg(F.sum("rejected").alias("n"), F.sum("seconds").alias("s")).collect()}
    return sorted(rules, key=lambda rule: -worth.get(rule.name, 0.0))


def cascade(rules: Sequence[Rule]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, text) to (id, measures, base_failed, kept)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column(1))
            for first, last in slices(ends):
                found = measure(Texts(data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]))
                failed = base_failed(found)
                texts = batch.column(1).slice(first, last - first)
                kept = [not bad and not any(r.rejects(text.as_py()) for r in rules) for bad, text in zip(failed, texts)]
                columns = [pa.array(found[name].astype(np.int64)) for name in MEASURES]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *columns, pa.array(failed), pa.array(kept, pa.bool_())],
                    names=["id", *MEASURES, "base_failed", "kept"],
                )

    return run


def quality(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, measures, base_failed, kept) for each document.

    Measures: ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in any run of three words found twice or more in the text.
    ``base_failed``: fewer than 50 words, or more than half of them repeated.

    A null text is empty, so it fails. Repeated rows are judged each. The sample that
    orders the rules has up to 500 whole documents, chosen by a hash of their id; it
    affects the cost only, never a verdict.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chosen = texts.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    sample = texts.where("text is not null").join(F.broadcast(chosen), "id").dropDuplicates(["id"]).select("text")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {', '.join(f'{m} long' for m in MEASURES)}, base_failed boolean, kept boolean"
    return texts.mapInArrow(cascade(rank_rules(sample, rules)), schema).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for each of the ``documents``."""
    return quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
