"""One nested record for each registered patient, for document stores and chart review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import output_path
from cohortlab.sources import tables

# The fields of each list, in the order by which the list is sorted.
LISTS = {
    "conditions": ["start", "stop", "encounter", "code", "description"],
    "encounters": ["start", "stop", "id", "encounterclass", "code", "description"],
    "observations": ["date", "encounter", "code", "value", "units"],
    "medications": ["start", "stop", "encounter", "code", "description"],
}
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def nested_records(patients: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """``patients`` with one sorted list of structs for each child table; its rows refer to ``id`` by ``patient``.

    Each table is grouped by patient once, and the joins reuse that partitioning. Repeated rows are kept, and a
    patient without rows has an empty list.
    """
    records = patients
    for name, child in children.items():
        fields = [c for c in child.columns if c != "patient"]
        key, row = F.col("patient").alias("id"), F.struct(*fields)
        lists = child.where("patient IS NOT NULL").groupBy(key).agg(F.sort_array(F.collect_list(row)).alias(name))
        records = records.join(lists, "id", "left").withColumn(name, F.coalesce(name, F.array().cast(lists.schema[name].dataType)))
    return records


def patient_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every registered patient with all conditions, encounters, observations and medications.

    The records are written to ``output`` as JSON text, one patient a line, and returned as read from there.
    """
    path = output or output_path(spark, "patient_records")
    patients = tables.read_table(spark, folder, "patients", ["id", "birthdate", "deathdate", "gender"])
    children = {}
    for name, fields in LISTS.items():
        table = tables.read_table(spark, folder, name)
        children[name] = table.select("patient", *fields)
    records = nested_records(patients, children)
    records.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return spark.read.schema(records.schema).options(**JSON_OPTIONS, mode="FAILFAST").json(path)
