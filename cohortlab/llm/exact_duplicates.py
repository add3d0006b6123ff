"""Exact duplicates found by salted, stepwise grouping.

Equal texts are combined three times: within each task, then within salts of their
digest, then across salts. A text that a third of all rows share reaches a task only
once per salt, and its rows are spread over many tasks when they learn their group. Every step groups by the text itself beside its digest, so two texts
with one digest would stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.rows import join_groups
from cohortlab.session import ensure_checkpoint_dir

SALTS = 16


def exact_duplicates(docs: DataFrame, text: str | Column = "text", id_col: str = "doc_id", salts: int = SALTS) -> DataFrame:
    """One row (id, keep_id, group_size, kept, text_sha256) for each document.

    Documents are equal if ``text`` is; any column expression may normalise it. The
    one with the largest id is kept. A null text counts as empty. Repeated rows of one
    id all count in ``group_size`` and share a result; a row without an id is kept only
    if no document with an id equals it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    content = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), content.alias("content")).withColumn("digest", F.sha2("content", 256))
    salt = F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt")
    by_salt = rows.groupBy("digest", "content", salt).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    texts = by_salt.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    groups = (
        texts.groupBy("digest")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.count("*").alias("n_texts"))
        .checkpoint()
    )
    total, most = groups.agg(F.sum("group_size"), F.max("n_texts")).first()
    if (most or 0) <= 1:  # each digest stands for one text
        marked = join_groups(rows.drop("content"), groups.withColumn("n", F.col("group_size")), "digest", "id", total or 0)
    else:
        marked = rows.join(texts, ["digest", "content"])
    return marked.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )


def document_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``, compared as they are."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
