"""Readers for the study's tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Readers return lazy DataFrames: selecting columns afterwards prunes the scan
and filters are pushed into it, so no reader reads more than a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "conditions",
    "patients",
    "encounters",
    "observations",
    "medications",
    "condition_codes",
    "condition_lines",
    "condition_deliveries",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one table of ``folder``; ``columns`` keeps only those columns."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def conditions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "conditions")


def patients(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patients")


def encounters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "encounters")


def observations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "observations")


def medications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "medications")


def condition_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "condition_codes")


def condition_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "condition_lines")


def condition_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "condition_deliveries")
