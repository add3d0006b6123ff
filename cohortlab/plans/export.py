"""Writing study relations and reports to files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.outcomes import REPORT_COLUMNS
from cohortlab.plans.study import study_of
from cohortlab.session import output_path
from cohortlab.sources import files

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("cohort", T.StringType()),
        T.StructField("cohort_name", T.StringType()),
        T.StructField("symptom_code", T.LongType()),
        T.StructField("symptom_desc", T.StringType()),
        T.StructField("patients_in_cohort", T.LongType()),
        T.StructField("patients_with_symptom", T.LongType()),
        T.StructField("percent_patients_with_symptom", T.DoubleType()),
    ]
)


def cohort_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write each study relation (index, history, members, sizes, report) to its own
    folder and return the number of rows written to each.

    The per-subject profile feeds members, sizes and the report, so it is
    persisted for the duration of the writes and released afterwards.
    """
    base = output or output_path(spark, "cohort_export")
    study = study_of(spark, folder).persist_profile()
    relations = {
        "index": study.index,
        "history": study.history,
        "members": study.members.select("patient", "cohort", "cohort_name"),
        "sizes": study.sizes,
        "report": study.report,
    }
    try:
        for name, df in relations.items():
            files.write_table(df, f"{base}/{name}")
    finally:
        study.unpersist()
    counts = [
        spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("relation"), "rows_written"
        )
        for name in relations
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def report_tsv_file(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cohort report as one headed tab-separated file and return the rows read back.

    The folder holds one part file and a success marker. NULL is an empty
    field, the empty string is written as two double quotes, values with a
    tab or quote are quoted with backslash-escaped inner quotes, and leading
    and trailing spaces are trimmed on write.
    """
    path = output or output_path(spark, "report_tsv")
    files.write_tsv(study_of(spark, folder).report, path)
    return files.read_tsv(spark, path, REPORT_SCHEMA).select(*REPORT_COLUMNS)
