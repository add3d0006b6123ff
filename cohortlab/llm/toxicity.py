"""Toxicity scored by a weighted grammar of clauses.

A text becomes a string of symbols, mostly one for each word: insult, threat, target, negation,
report or other, with clause ends between them. Transducers then rewrite it one after
another: an insult that is negated or reported turns into a milder symbol, one that
stands with a person addressed into a graver one. A threat needs a target in its clause.
Targets and reports may stand before or after the word they bear on, as languages and
sentences differ in their word order. What counts in the end are the
clauses that each kind of symbol is found in, not single words.

Which words and word beginnings insult, and what each kind of clause weighs, is learned
from labelled documents. The closed classes are given below; a caller can replace them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 4000
BEGINNINGS = range(4, 9)
LEAST_DOCS, LEAST_WEIGHT, GRAVE_WEIGHT = 3, 3.0, 5.0
TOXIC = 0.7

# Words of the closed classes, in English, German, French and Spanish.
CLOSED_CLASSES = {
    "threat": "kill hurt destroy beat töten verletzen schlagen tuer frapper détruire matar golpear destruir",
    "target": "you your du dich dein ihr euch tu toi ton vous votre tú te tus usted ustedes",
    "negation": "not never no isn't aren't nicht nie kein keine pas jamais aucun nunca jamás ningún",
    "report": "said says called claims wrote sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió",
}
SYMBOLS = {"threat": "t", "target": "y", "negation": "n", "report": "r"}
GRAVE, MILD, OTHER, END = "I", "i", "o", "."
KINDS = "AaIitqx"  # aimed, each grave and mild; plain, each grave and mild; threat with a target; reported; negated

_PUNCTUATION = ".,;:!?\"'()[]#*$%&|<>-"


def terms(word: str) -> list[str]:
    """A word and its beginnings, marked ``*``: compounds and inflections share these."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if n < len(word)]]


def clean(word: str) -> str:
    return word.strip(_PUNCTUATION)


class Grammar:
    """Finds the kinds of clauses in a text; ``insults`` has the weight of each insulting term."""

    def __init__(self, insults: dict[str, float], closed_classes: dict[str, str] = CLOSED_CLASSES):
        self.insults = insults
        self.closed = {w: SYMBOLS[c] for c, words in closed_classes.items() for w in words.split()}
        self.known: dict[str, str] = {}
        self.transducers: list[tuple[re.Pattern, Callable[[re.Match], str]]] = [
            (re.compile(r"(?<![^.])[^.r]*r[^.]*"), lambda m: re.sub("[Ii]", "q", m[0])),  # clauses with a report
            (re.compile(r"n[^.]{0,2}[Ii]"), lambda m: m[0][:-1] + "x"),
            (re.compile(r"y[^.]{0,4}[Ii]"), lambda m: m[0][:-1] + ("A" if m[0][-1] == "I" else "a")),
            (re.compile(r"[Ii](?=[^.]{0,4}y)"), lambda m: "A" if m[0] == "I" else "a"),
            (re.compile(r"(?<![^.])[^.yt]*t[^.y]*(?![^.])"), lambda m: m[0].replace("t", OTHER)),  # clauses without a target
        ]

    def symbol(self, word: str) -> str:
        bare = clean(word)
        symbol = self.closed.get(bare, "")
        if symbol in ("", SYMBOLS["threat"]):  # a threat can insult as well
            weight = max((self.insults.get(t, 0.0) for t in terms(bare)), default=0.0)
            symbol = (GRAVE if weight >= GRAVE_WEIGHT else MILD if weight else "") + symbol or OTHER
        symbol += END if word[-1] in ".;:!?" else ""
        if len(self.known) < 500_000:
            self.known[word] = symbol
        return symbol

    def features(self, text: str) -> list[float]:
        known = self.known
        symbols = "".join([known.get(w) or self.symbol(w) for w in text.lower().split()])
        for pattern, rewrite in self.transducers:
            symbols = pattern.sub(rewrite, symbols)
        counts = Counter(kind for clause in symbols.split(END) for kind in set(clause)) if re.search(f"[{KINDS}]", symbols) else {}
        return [math.log1p(counts.get(kind, 0)) for kind in KINDS] + [math.log1p(symbols.count(END))]


def fit(features: np.ndarray, labels: np.ndarray, shares: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the constant last. ``shares`` is how many documents each row stands for."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (shares * (labels - p)) - penalty @ weights
        step = np.linalg.solve((x * (shares * p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (toxic, text) to (term, toxic, clean): the number of texts with each term."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = {clean(w) for w in text.as_py().lower().split()}
            counts[toxic].update({t for w in words if w for t in terms(w)})
    found = list(counts[0].keys() | counts[1].keys())
    numbers = [pa.array([c[t] for t in found], pa.int64()) for c in (counts[1], counts[0])]
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *numbers], names=["term", "toxic", "clean"])


def insult_weights(sample: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Terms much more frequent in toxic texts, with the logarithm of how much."""
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    counted = sample.mapInArrow(term_counts, "term string, toxic long, clean long").groupBy("term")
    found = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("weight", odds)
    least = max(LEAST_DOCS, n_toxic // 200)
    return {r["term"]: r["weight"] for r in found.where((F.col("toxic") >= least) & (F.col("weight") >= LEAST_WEIGHT)).collect()}


def featured(insults: dict[str, float], closed_classes: dict[str, str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (key, text) to (key, features)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults, closed_classes)
        for batch in batches:
            found = [grammar.features(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["key", "features"])

    return run


def toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    closed_classes: dict[str, str] = CLOSED_CLASSES,
) -> DataFrame:
    """One row (id, score, predicted) for each document; ``score`` from 0 to 1 estimates the chance of label 1.

    ``labels`` has the id and the label, 0 or 1, of some documents. Up to 4,000 of each
    label for which ``learn`` holds are learned from, chosen by a hash of their id;
    rows without label or text are not. With one label only, every score is its share, 0
    or 1; with none, 0. A null text is scored like an empty one. Repeated rows are each
    scored, but an id is learned from once, by the first of its texts in code point order.
    ``closed_classes`` has the words for threats, targets, negations and reports.
    """
    known = labels.where(learn & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = [known.where(F.col("toxic") == v).distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for v in (0, 1)]
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    met = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id")  # 2 x SAMPLE ids at most
    sample = met.groupBy("id", "toxic").agg(F.min("text").alias("text")).select("toxic", "text").persist()
    all_ = dict(known.groupBy("toxic").count().collect())
    n = dict(sample.groupBy("toxic").count().collect())
    insults = insult_weights(sample, n[1], n[0]) if len(n) == 2 else {}
    score = F.lit(float(n.get(1, 0) > 0))
    rows = docs.select(id_col, text_col).mapInArrow(featured(insults, closed_classes), f"key {docs.schema[id_col].dataType.simpleString()}, features array<double>")
    if len(n) == 2:
        learned = sample.mapInArrow(featured(insults, closed_classes), "key int, features array<double>").collect()
        y = np.array([r["key"] for r in learned])
        shares = np.where(y == 1, all_[1] / n[1], all_[0] / n[0]) * len(y) / (all_[0] + all_[1])
        weights = fit(np.array([r["features"] for r in learned]), y, shares)
        total = sum((F.get("features", F.lit(i)) * float(w) for i, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
        score = 1 / (1 + F.exp(-total))
    sample.unpersist()
    return rows.select(F.col("key").alias(id_col), score.alias("score"), (score >= TOXIC).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, chosen by a checksum of their id, whose labels are not learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the ``labels`` that are not held out."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return toxicity(docs, labels, ~held_out()).select("doc_id", held_out().alias("held_out"), "score", "predicted")
