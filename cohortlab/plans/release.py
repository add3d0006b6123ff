"""A copy of the study's records that can be shared: no identifiers, dates, free text or subjects who stand out."""

from __future__ import annotations

import hashlib
import hmac
import secrets
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import dates
from cohortlab.operators.events import is_history
from cohortlab.plans.clinical import _register
from cohortlab.plans.study import study_of
from cohortlab.session import output_path
from cohortlab.sources import files, tables

# Tasks carry this module's function with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMALLEST_GROUP = 5
OLDEST_BAND = 90


def pseudonym(id_: Column, secret: bytes) -> Column:
    """A keyed hash of an id. The secret travels with the task, not in the query plan, which logs may show."""

    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest())

    return keyed(id_)


def without_small_groups(rows: DataFrame, groups: list[str], least: int = SMALLEST_GROUP) -> DataFrame:
    """The rows whose values in ``groups`` at least ``least`` rows share; null is a value."""
    shared = rows.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).count().where(F.col("count") >= least).drop("count")
    return rows.join(shared, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups], "left_semi")


def deidentified_extract(
    spark: SparkSession, folder: str, output: str | None = None, key_output: str | None = None, secret: bytes | None = None
) -> DataFrame:
    """History rows of cohort members under pseudonyms, with days relative to the index date.

    Members are released only with at least four others of the same cohort, age band and gender. The release
    goes to ``output``, the table from pseudonym to patient to ``key_output``, which must stay private. Pass the
    same ``secret`` to give a subject the same pseudonym in several releases; by default each release has its own.
    """
    output, key_output = output or output_path(spark, "deidentified", "release"), key_output or output_path(spark, "deidentified-key")
    study = study_of(spark, folder)
    age = dates.age_years(F.col("birthdate"), F.col("index_date"))
    members = (
        study.members.where("index_date IS NOT NULL")
        .join(_register(spark, folder), "patient")
        .select("patient", "cohort", F.least(dates.ten_year_band(age), F.lit(OLDEST_BAND)).alias("age_band"), "gender", "index_date")
    )
    released = without_small_groups(members, ["cohort", "age_band", "gender"])
    files.write_table(released.withColumn("subject", pseudonym(F.col("patient"), secret or secrets.token_bytes(32))), key_output)

    events = tables.read_table(spark, folder, "conditions", ["patient", "start", "stop", "code"])
    history = events.where(is_history(events, study.spec)).join(spark.read.parquet(key_output), "patient")
    columns = ["subject", "cohort", "age_band", "gender", "code", "onset_day", "end_day"]
    days = {"onset_day": F.datediff("start", "index_date"), "end_day": F.datediff("stop", "index_date")}
    # The join leaves rows in the order of patient ids, which would tell something about them.
    mixed = history.withColumns(days).select(*columns).repartitionByRange("subject", "onset_day").sortWithinPartitions(*columns)
    files.write_table(mixed, output)
    return spark.read.parquet(output)
