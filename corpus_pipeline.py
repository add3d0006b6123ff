"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as
Parquet and read again for the next stage. All but the last return the columns of
``documents``; the last returns the token ids of each piece of a document and its place
in the training sequences. Ids may be missing or repeated: the first stage numbers its rows, and the
stages that look for duplicates choose rows by that ``row_id``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.exact_duplicates import exact_duplicates
from cohortlab.llm.language import held_out, in_known_language
from cohortlab.llm.mixing import mix_documents, word_count
from cohortlab.llm.near_duplicates import near_duplicates
from cohortlab.llm.packing import pack_documents
from cohortlab.session import output_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is a close call; number the others."""
    return in_known_language(docs, ~held_out()).withColumn("row_id", F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    keyed = docs.withColumn("key", F.struct("doc_id", "row_id"))
    return chosen(docs, exact_duplicates(keyed, id_col="key").where("kept").select("key.row_id"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles, the one with the smallest id."""
    groups = near_duplicates(docs, id_col="row_id").join(docs.select("row_id", "doc_id"), "row_id").groupBy("component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    return chosen(docs, groups.agg(first.alias("first")).select("first.row_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its share of the mix; documents of wanted sources repeat up to three times."""
    named = docs.withColumn("row_id", F.coalesce("doc_id", "row_id"))  # rows without an id are drawn one by one, too
    return mix_documents(named, word_count(), id_col="row_id").select(docs.drop("row_id").columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and place it in sequences of 2,048 tokens."""
    return pack_documents(docs)


def chosen(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_id`` is in ``rows``."""
    return docs.join(rows, "row_id", "left_semi")


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is kept in a new folder of the session's shared storage."""
    folder = output_path(spark, f"corpus-{uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
