"""Language identification by compression.

Each language has a dictionary of words as they occur in sample texts. A text
compresses best with the dictionary of its own language, whose words and endings it
can refer to. The words are shuffled, so that a passage which many documents quote
can't be referred to as a whole. Every text is compressed whole, in blocks that each
start from the dictionary, so that a long text can't make up for a foreign dictionary
by referring to itself. Upper and lower case are the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.rows import free_worker, hold, release

UNKNOWN = "und"
SAMPLES, SAMPLE_CHARS = 256, 256
BLOCK = 4096
LEVEL = 6
LEAST_MARGIN = 0.002


def language_samples(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, bytes]:
    """For each language, shuffled words from the middle of some documents, which a hash of their id chooses."""
    rows = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    chance = F.xxhash64(F.col(id_col))
    in_order = Window.partitionBy("lang").orderBy("chance", "id")
    chosen = (
        rows.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), chance.alias("chance"))
        .withColumn("rank", F.row_number().over(in_order))
        .where(F.col("rank") <= SAMPLES)
    )
    middle = F.substring(F.col(text_col), F.greatest(F.lit(1), F.floor((F.length(text_col) - SAMPLE_CHARS) / 2)).cast("int"), F.lit(SAMPLE_CHARS))
    texts = rows.select(F.col(id_col).alias("id"), middle.alias("text"))
    found: dict[str, list[str]] = {}
    for row in chosen.join(texts, "id").select("lang", "rank", "text").distinct().sort("lang", "rank", "text").collect():
        found.setdefault(row["lang"], []).extend(row["text"].lower().split())
    for words in found.values():
        Random(0).shuffle(words)
    return {lang: " ".join(words).encode() for lang, words in found.items()}


def classifier(samples: dict[str, bytes], key: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (key, text) to (key, lang_pred, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        free_worker()
        form = zstandard.ZstdCompressionParameters.from_level(LEVEL, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False)
        compress = {}
        for lang, sample in samples.items():
            known = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            compress[lang] = zstandard.ZstdCompressor(dict_data=known, compression_params=form).compress

        def predict(text: str | None) -> tuple[str, float]:
            if not compress or not any(map(str.isalpha, text or "")):
                return UNKNOWN, 0.0
            data = text.lower().encode()
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
            sizes = sorted((sum([len(one(b)) for b in blocks]), lang) for lang, one in compress.items())
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        for batch in batches:
            found = [predict(text.as_py()) for text in batch.column(1)]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[key, "lang_pred", "score"])

    return run


def languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row (id, lang_pred, score, accepted) for each document.

    The languages and their dictionaries come from up to 256 documents each, of those for
    which ``learn`` holds and ``lang_col`` is known. A dictionary has to stay small, so it takes
    256 characters from the middle of each; predictions are made on whole texts. ``score`` is how much smaller the best
    language makes the text than the next one does; below 0.2 % it is too close to be
    accepted. A text without letters is ``und`` and not accepted, and so is every text
    where no language could be learned. Repeated rows are predicted each.
    """
    samples = language_samples(docs.where(learn), id_col, text_col, lang_col)
    return classified(docs.select(id_col, F.col(text_col).alias("text")), samples)


def in_known_language(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``languages`` accepts. Each is judged by its own text, whatever its id."""
    samples = language_samples(docs.where(learn), id_col, text_col, lang_col)
    return release(classified(hold(docs, text=F.col(text_col)), samples).where("accepted"))


def classified(texts: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``texts`` (any column, text) as that column with (lang_pred, score, accepted)."""
    key = texts.schema[0]
    schema = T.StructType([T.StructField(key.name, key.dataType)]).add("lang_pred", T.StringType()).add("score", T.DoubleType())
    found = texts.mapInArrow(classifier(samples, key.name), schema)
    accepted = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_MARGIN)
    return found.withColumn("accepted", accepted)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each of the ``documents``, learned from the three quarters that are not held out."""
    found = languages(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
