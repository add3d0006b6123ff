"""Fill gaps in condition rows with what their visit and the code vocabulary prove."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import output_path
from cohortlab.sources import tables

FIELDS = ("patient", "start", "code", "description")


def comparable(description: Column) -> Column:
    """A description without case and without leading, trailing and repeated spaces."""
    return F.lower(F.trim(F.regexp_replace(description, " +", " ")))


def repair(conditions: DataFrame, visits: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """All ``conditions`` with gaps filled where possible, and the names of the fields changed in ``repaired``.

    A missing patient, and a start that is missing or later than the record itself, come from the visit; a missing
    code or description comes from the other one, if the vocabulary leaves no choice. Rows without a gap pass
    through without a shuffle. ``visits`` has (id, patient, start), ``vocabulary`` (code, description).
    """
    recorded = F.to_date("recorded")
    bad_start = F.col("start").isNull() | (F.col("start") > recorded)
    gap = bad_start | F.col("patient").isNull() | F.col("code").isNull() | F.col("description").isNull()
    visits = visits.select(F.col("id").alias("encounter"), F.col("patient").alias("visit_patient"), F.to_date("start").alias("visit_start"))
    only = vocabulary.groupBy(comparable(F.col("description")).alias("text")).agg(F.min("code").alias("text_code"), F.max("code").alias("other"))
    only = only.where("text_code = other").drop("other")
    labels = vocabulary.select("code", F.col("description").alias("label"))
    new = {
        "patient": F.coalesce("patient", "visit_patient"),
        "start": F.when(bad_start & (F.col("visit_start") <= recorded), F.col("visit_start")).otherwise(F.col("start")),
        "code": F.coalesce("code", "text_code"),
        "description": F.coalesce("description", "label"),
    }
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(new[c]), c) for c in FIELDS]))
    filled = (
        conditions.where(gap)
        .join(visits, "encounter", "left")
        .withColumn("text", comparable(F.col("description")))
        .join(only, "text", "left")
        .join(labels, "code", "left")
        .select(*[new.get(c, F.col(c)).alias(c) for c in conditions.columns], changed.alias("repaired"))
    )
    return conditions.where(~gap).withColumn("repaired", F.array().cast("array<string>")).union(filled)


def condition_repair(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the repaired conditions as ``conditions.parquet`` in ``out``, a new shared folder unless given, where a study can read them."""
    columns = {
        "conditions": ["start", "stop", "patient", "encounter", "code", "description", "recorded"],
        "encounters": ["id", "patient", "start"],
        "condition_codes": ["code", "description"],
    }
    path = f"{out or output_path(spark, f'repaired-{uuid4().hex}')}/conditions.parquet"
    repair(*[tables.read_table(spark, folder, name, cols) for name, cols in columns.items()]).write.parquet(path)
    return spark.read.parquet(path)


CONDITION_REPAIR_SQL = r"""
WITH words AS (
  SELECT LOWER(TRIM(REGEXP_REPLACE(description, ' +', ' ', 'g'), ' ')) AS text, ANY_VALUE(code) AS code FROM condition_codes GROUP BY 1 HAVING COUNT(DISTINCT code) = 1
), found AS (
  SELECT c.*, COALESCE(c.patient, e.patient) AS new_patient, COALESCE(c.code, w.code) AS new_code, COALESCE(c.description, v.description) AS new_description,
         CASE WHEN COALESCE(c.start > c.recorded::DATE, true) AND e.start::DATE <= c.recorded::DATE THEN e.start::DATE ELSE c.start END AS new_start
  FROM conditions c LEFT JOIN encounters e ON c.encounter = e.id LEFT JOIN condition_codes v ON c.code = v.code
  LEFT JOIN words w ON LOWER(TRIM(REGEXP_REPLACE(c.description, ' +', ' ', 'g'), ' ')) = w.text
)
SELECT new_start, stop, new_patient, encounter, new_code, new_description, recorded,
       LIST_FILTER([CASE WHEN patient IS DISTINCT FROM new_patient THEN 'patient' END, CASE WHEN start IS DISTINCT FROM new_start THEN 'start' END,
                    CASE WHEN code IS DISTINCT FROM new_code THEN 'code' END, CASE WHEN description IS DISTINCT FROM new_description THEN 'description' END], lambda x: x IS NOT NULL)
FROM found
"""
