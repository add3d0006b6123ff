"""File sources and sinks: headed CSV extracts in, headed tab-separated reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stand-in for NULL while parsing: a control character that no text file holds.
NULL_MARKER = "\u0000"

# Typed schema of a delivered condition extract (header names match in any case).
CONDITION_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("START", T.DateType()),
        T.StructField("STOP", T.DateType()),
        T.StructField("PATIENT", T.StringType()),
        T.StructField("ENCOUNTER", T.StringType()),
        T.StructField("CODE", T.LongType()),
        T.StructField("DESCRIPTION", T.StringType()),
    ]
)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV files (gzip follows from the extension).

    With a schema, columns are found by their header name in any case and order, further
    columns are ignored and a value that doesn't fit its type is NULL; one pass over the
    data. Files read together share one header. Without a schema Spark infers types, which
    costs an extra pass. An empty field is NULL, a quoted one the empty string. Quoted
    fields keep their line breaks, for which each file is read by one task; only where all
    lines end in CRLF, a CRLF inside a field becomes LF.
    """
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.csv(path).select(*[F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def write_tsv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with one headed, tab-separated part file.

    Meant for reports: the frame is first brought to one partition with
    ``coalesce(1)``, which keeps the order of a preceding sort and leaves the
    stages before that sort fully parallel.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", "\t")
        .csv(path)
    )


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_tsv`` back with its schema.

    An empty field reads as NULL and a quoted empty field (``""``) as the
    empty string: the parser reports unquoted empty fields as ``nullValue``,
    so a marker that never occurs in text keeps the two apart.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", "\t")
        .option("escape", "\\")
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with ``df`` as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder."""
    fs, p = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p
