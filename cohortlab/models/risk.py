"""Admission risk: a logistic regression of hospital admission within 14 days
of the index date on cohort, age at index and gender, fitted with Spark ML.

With an intercept, a one-hot cohort term and no regularisation, the fitted
model's mean predicted risk in each cohort equals that cohort's observed
admission rate (the score equations of the maximum-likelihood fit), so the
scores are calibrated per cohort by construction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import dates
from cohortlab.plans.clinical import _admissions, _register
from cohortlab.plans.study import study_of
from cohortlab.session import output_path


def admission_features(spark: SparkSession, folder: str) -> DataFrame:
    """Members with an index date: ``patient, cohort, admitted, age, age_missing, gender``."""
    study = study_of(spark, folder)
    m = study.members.where(F.col("index_date").isNotNull())
    reg = _register(spark, folder).select("patient", "birthdate", "gender")
    admitted = _admissions(spark, folder, study).select("patient", F.lit(True).alias("_adm"))
    rows = m.join(reg, on="patient", how="left").join(admitted, on="patient", how="left")
    age = dates.age_years(F.col("birthdate"), F.col("index_date")).cast("double")
    return rows.select(
        "patient",
        "cohort",
        F.coalesce("_adm", F.lit(False)).alias("admitted"),
        F.coalesce(age, F.lit(0.0)).alias("age"),
        F.when(age.isNull(), 1.0).otherwise(0.0).alias("age_missing"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
    )


def admission_pipeline() -> Pipeline:
    """Cohort and gender one-hot encoded, age numeric, unregularised logistic regression."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="cohort", outputCol="cohort_ix", stringOrderType="alphabetAsc", handleInvalid="keep"),
            StringIndexer(inputCol="gender", outputCol="gender_ix", stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=["cohort_ix", "gender_ix"], outputCols=["cohort_vec", "gender_vec"]),
            VectorAssembler(inputCols=["cohort_vec", "gender_vec", "age", "age_missing"], outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", regParam=0.0, maxIter=200, tol=1e-10, standardization=True
            ),
        ]
    )


def fit_admission_model(features: DataFrame) -> PipelineModel:
    return admission_pipeline().fit(features.withColumn("label", F.col("admitted").cast("double")))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features.withColumn("label", F.col("admitted").cast("double")))
    return scored.select("patient", "cohort", "admitted", vector_to_array("probability")[1].alias("risk"))


def admission_risk_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit the admission model on all members with an index date, save it, and score every one."""
    features = admission_features(spark, folder).persist()
    try:
        model = fit_admission_model(features)
        model.write().overwrite().save(output or output_path(spark, "models", "admission_risk"))
        path = output or output_path(spark, "models", "admission_risk")
        loaded = PipelineModel.load(path)
        scored = score(loaded, admission_features(spark, folder))
    finally:
        features.unpersist()
    return scored
