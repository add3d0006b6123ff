"""Results kept current while condition rows arrive.

Each job is a Structured Streaming query over a folder where condition files land. A
micro-batch is merged into the job's state, from which the result is written anew. Progress
lives in the stream's checkpoint, so a restart resumes with the first file not yet
processed. Nothing depends on the order of rows, so late ones count in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohorts as C
from cohortlab.operators import outcomes as O
from cohortlab.operators.events import is_index, normalize_events
from cohortlab.session import output_path
from cohortlab.sources import files, tables
from cohortlab.spec import COVID_STUDY, StudySpec
from cohortlab.streaming.arrivals import land_new_rows
from cohortlab.streaming.state import MergedTable

FILES_PER_BATCH = 100
RECORD = ["patient", "encounter", "start", "stop", "code", "description"]
ARRIVAL_ORDER = ["recorded", "patient", "start", "code"]


def process_arrivals(
    spark: SparkSession, landing: str, root: str, on_batch: Callable[[DataFrame, int], None], files_per_batch: int
) -> None:
    """Hand every file in ``landing`` that wasn't processed before to ``on_batch``, then stop."""
    schema = spark.read.parquet(landing).schema
    arriving = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    stream = arriving.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()


def apply_once(table: MergedTable, rows: DataFrame, batch: int) -> None:
    """Merge a micro-batch into ``table`` unless it was merged before a stop."""
    if str(batch) not in table.state().applied:
        new = table.combined(rows).persist()
        table.apply(new, [str(batch)])
        new.unpersist()


def report_from_arrivals(
    spark: SparkSession, landing: str, root: str, spec: StudySpec = COVID_STUDY, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The cohort report over all rows that arrived; ``<root>/report`` is replaced after each micro-batch.

    The state is one row per subject, and the latest onset of each of its outcomes: an
    outcome exists exactly if that onset isn't before the index date.
    """
    outcome = ["patient", "symptom_code", "symptom_desc"]
    subjects = MergedTable(spark, f"{root}/subjects", ["patient"], C.profile_merges(spec))
    onsets = MergedTable(spark, f"{root}/onsets", outcome, {"last_start": F.max("last_start")})

    def on_batch(rows: DataFrame, batch: int) -> None:
        events = normalize_events(rows, spec)
        apply_once(subjects, C.profile_partials(events, spec), batch)
        apply_once(onsets, O.dated_history(events, spec).withColumnRenamed("condition_start_date", "last_start"), batch)
        members = C.members(C.finish_profile(subjects.read(), spec), spec).persist()
        outcomes = onsets.read().join(members, "patient").where("last_start >= index_date")
        top = O.top_outcomes(O.outcome_counts(outcomes, C.cohort_sizes(members)), spec.top_k)
        report = top.orderBy("cohort", "rank").select(*O.REPORT_COLUMNS)
        files.write_table(report.coalesce(1), f"{root}/report")  # a few rows per cohort
        members.unpersist()

    process_arrivals(spark, landing, root, on_batch, files_per_batch)
    return spark.read.parquet(f"{root}/report")


def index_counts_from_arrivals(
    spark: SparkSession, landing: str, root: str, spec: StudySpec = COVID_STUDY, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Per start day: diagnosed subjects, distinct index rows and subjects diagnosed for the first time."""
    used = F.col("patient").isNotNull() & F.col("start").isNotNull()
    diagnoses = MergedTable(spark, f"{root}/diagnoses", spark.read.parquet(landing).columns, {})

    def on_batch(rows: DataFrame, batch: int) -> None:
        apply_once(diagnoses, rows.where(used & is_index(rows, spec)), batch)
        days = diagnoses.read().groupBy("patient", F.col("start").alias("day")).agg(F.count("*").alias("rows"))
        first = days.groupBy("patient").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_subjects"))
        counts = days.groupBy("day").agg(F.count("*").alias("diagnosed_subjects"), F.sum("rows").alias("rows"))
        result = counts.join(first, "day", "left").fillna(0, ["new_subjects"])
        files.write_table(result, f"{root}/counts")

    process_arrivals(spark, landing, root, on_batch, files_per_batch)
    return spark.read.parquet(f"{root}/counts")


def records_from_arrivals(spark: SparkSession, landing: str, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Distinct condition records with their first and last recording time and number of copies."""
    first, last, copies = F.min("first_recorded"), F.max("last_recorded"), F.sum("copies")
    records = MergedTable(spark, f"{root}/records", RECORD, {"first_recorded": first, "last_recorded": last, "copies": copies})

    def on_batch(rows: DataFrame, batch: int) -> None:
        recorded = F.col("recorded")
        apply_once(records, rows.select(*RECORD, recorded.alias("first_recorded"), recorded.alias("last_recorded"), F.lit(1).alias("copies")), batch)

    process_arrivals(spark, landing, root, on_batch, files_per_batch)
    return records.read()


def landed_conditions(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Land the rows that ``conditions`` gained since the last run; returns the landing folder and one for job state."""
    root = output_path(spark, "arrivals", hashlib.sha256(folder.encode()).hexdigest()[:16])
    land_new_rows(tables.conditions(spark, folder), f"{root}/landing", ARRIVAL_ORDER)
    return f"{root}/landing", root


def cohort_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort report kept current over the rows that ``conditions`` gains from run to run."""
    landing, root = landed_conditions(spark, folder)
    return report_from_arrivals(spark, landing, f"{root}/cohort-report")


def index_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of confirmed diagnoses kept current over the rows that ``conditions`` gains."""
    landing, root = landed_conditions(spark, folder)
    return index_counts_from_arrivals(spark, landing, f"{root}/index-counts")


def condition_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct records of ``conditions``, with the rows it gained since the last run merged in."""
    landing, root = landed_conditions(spark, folder)
    return records_from_arrivals(spark, landing, f"{root}/condition-merge")
