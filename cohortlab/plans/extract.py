"""Jobs over raw delivered extract lines: ingest with quarantine, per-file
summaries, and the whole study run straight from the raw lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cohortlab.plans.study import CohortStudy, run_report
from cohortlab.session import output_path
from cohortlab.sources import extract, files, tables


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return extract.classify_lines(tables.condition_lines(spark, folder))


def ingest(spark: SparkSession, lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse extract lines; write accepted rows to ``output/rows`` and rejected ones to
    ``output/quarantine``; return both as read back from the written tables.

    The classified lines feed both writes, so they are kept (memory, spilling
    to disk; rebuilt from the lines if an executor is lost) and each line is
    parsed once, then released.
    """
    classified = extract.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files.write_table(extract.accepted_rows(classified), f"{output}/rows")
        files.write_table(extract.rejected_rows(classified), f"{output}/quarantine")
    finally:
        classified.unpersist()
    return spark.read.parquet(f"{output}/rows"), spark.read.parquet(f"{output}/quarantine")


def condition_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed condition rows parsed from the raw extract lines, keeping only valid lines.

    Writes the parsed rows as a table and the rejected lines to a quarantine.
    """
    rows, _ = ingest(spark, tables.condition_lines(spark, folder), output or output_path(spark, "condition_ingest"))
    return rows


def condition_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The extract lines the ingest rejects, each with the first rule it breaks."""
    path = output or output_path(spark, "condition_quarantine")
    files.write_table(extract.rejected_rows(_classified(spark, folder)), path)
    return spark.read.parquet(path)


def extract_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, header form, and accepted, rejected, blank and repeated lines."""
    return extract.file_summary(_classified(spark, folder))


def cohort_report_from_extract(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole study from raw lines: parse, quarantine bad lines, then report.

    The accepted rows are written first and the report is computed from that
    written table, so the parse runs once and the report's lineage starts
    at a stable, shared copy.
    """
    base = output or output_path(spark, "cohort_report_from_extract")
    rows, _ = ingest(spark, tables.condition_lines(spark, folder), base)
    return run_report(CohortStudy(rows), f"{base}/report")
