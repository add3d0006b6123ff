"""Symptom patterns: k-means clusters of members by their sets of outcome codes.

Each member becomes a sparse binary vector over the outcome-code vocabulary
(``CountVectorizer`` with binary counts); k-means with cosine distance groups
members whose outcome sets point the same way. Vectors are built from one
keyed aggregate per member, and both fitting and assignment are distributed.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.plans.study import study_of

DEFAULT_CLUSTERS = 8


def member_code_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per member with an outcome: ``patient, cohort, codes`` (distinct outcome codes as text)."""
    study = study_of(spark, folder)
    return (
        study.member_outcome_codes()
        .groupBy("patient", "cohort")
        .agg(F.array_sort(F.collect_list(F.col("symptom_code").cast("string"))).alias("codes"))
    )


def outcome_clusters(spark: SparkSession, folder: str, k: int = DEFAULT_CLUSTERS, seed: int = 11) -> DataFrame:
    """One row per member with an outcome: its cluster, number of outcome codes and codes."""
    sets = member_code_sets(spark, folder).persist()
    try:
        n_codes = sets.select(F.explode("codes")).distinct().count()
        vectorizer = CountVectorizer(vocabSize=max(1, n_codes), inputCol="codes", outputCol="features", binary=True, minDF=1.0).fit(sets)
        vectors = vectorizer.transform(sets)
        model = KMeans(k=k, seed=seed, distanceMeasure="cosine", featuresCol="features", maxIter=30).fit(vectors)
        assigned = model.transform(vectorizer.transform(member_code_sets(spark, folder)))
    finally:
        sets.unpersist()
    return assigned.select(
        "patient",
        "cohort",
        F.col("prediction").cast("int").alias("cluster"),
        F.size("codes").cast("int").alias("outcome_codes"),
        F.concat_ws(" ", "codes").alias("codes"),
    )
