"""Current condition records of a source system that delivers changes in batches.

A change holds the record's whole content in one version. The highest version of a record
decides, so changes may arrive in any order and more than once.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions import text
from cohortlab.session import output_path
from cohortlab.sources import tables
from cohortlab.streaming.jobs import RECORD
from cohortlab.streaming.state import MergedTable

CONTENT = ["start", "stop", "patient", "encounter", "code", "description"]
BATCHES_PER_MERGE = 8


def by_version(changes: DataFrame) -> DataFrame:
    """Rows (record_id, latest), one for each change; the greatest ``latest`` of a record decides."""
    withdrawn = F.coalesce(text.lower_trim(F.col("change")) == "withdraw", F.lit(False)).alias("withdrawn")
    return changes.select("record_id", F.struct("version", "batch_id", withdrawn, *CONTENT).alias("latest"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Rows (record_id, latest): the change with the highest version of each record, withdrawals included."""
    return by_version(changes).groupBy("record_id").agg(F.max("latest").alias("latest"))


def in_force(latest: DataFrame) -> DataFrame:
    """The records that aren't withdrawn, with the content of their latest change."""
    return latest.where("NOT latest.withdrawn").select("record_id", "latest.version", "latest.batch_id", *[f"latest.{c}" for c in CONTENT])


def merge_steps(rows: list[int], held: int, least: int) -> list[range]:
    """Split a backlog of batches with these numbers of ``rows`` into steps for a table that holds ``held`` rows.

    A merge rewrites the table, so every step but the first at least doubles it: all steps together
    write at most about twice the final table, however many batches wait. A step has ``least``
    batches or more, except that the first may have fewer.
    """
    before = list(accumulate(rows, initial=held))
    steps, end = [], len(rows)
    while end:
        start = min(bisect_right(before, before[end] / 2) - 1, end - least)
        steps.append(range(max(start, 0), end))
        end = steps[-1].start
    return steps[::-1]


def sync_records(deliveries: DataFrame, root: str, batches_per_merge: int = BATCHES_PER_MERGE) -> DataFrame:
    """Merge the batches in ``deliveries`` that the table under ``root`` lacks; returns the records in force.

    A backlog is merged in steps of at least ``batches_per_merge`` batches that grow with the table, the
    lowest batch id first, and a run after a stop resumes with the first batch not yet stored. A batch
    counts as applied with its number of rows: if more of it arrive later, it is merged again, which changes
    nothing for rows seen before. Withdrawn records stay in the table so that older versions can't bring them back.
    """
    table = MergedTable(deliveries.sparkSession, root, ["record_id"], {"latest": F.max("latest")})
    state = table.state()
    applied = set(state.applied)
    sent = deliveries.groupBy("batch_id").count().orderBy("batch_id").collect()
    waiting = [r for r in sent if f"{r['batch_id']}:{r['count']}" not in applied]
    if state.number < 0 and not waiting:
        table.apply(by_version(deliveries), [])
    held = sum(int(name.split(":")[1]) for name in applied)
    for step in merge_steps([r["count"] for r in waiting], held, batches_per_merge):
        group = [waiting[i] for i in step]
        applied |= {f"{r['batch_id']}:{r['count']}" for r in group}
        table.apply(by_version(deliveries.where(F.col("batch_id").isin([r["batch_id"] for r in group]))), sorted(applied))
    return in_force(table.read())


def condition_record_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The condition records in force, from a stored table brought up to date with ``condition_deliveries``."""
    root = output_path(spark, "condition-records", hashlib.sha256(folder.encode()).hexdigest()[:16])
    return sync_records(tables.condition_deliveries(spark, folder), root)


def record_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Record contents that ``conditions`` and its source system hold a different number of times.

    Only subjects that the source has ever delivered are compared. Both sides are counted in one
    aggregate, so no join has to match nulls.
    """
    deliveries = tables.condition_deliveries(spark, folder)
    source = in_force(latest_changes(deliveries)).select(*RECORD, F.lit(1).alias("source"), F.lit(0).alias("stored"))
    stored = tables.conditions(spark, folder).select(*RECORD, F.lit(0).alias("source"), F.lit(1).alias("stored"))
    counted = source.union(stored).groupBy(*RECORD).agg(F.sum("source").alias("source_rows"), F.sum("stored").alias("stored_rows"))
    delivered = deliveries.where("patient IS NOT NULL").select("patient").distinct()
    return counted.where("source_rows <> stored_rows").join(delivered, "patient", "left_semi").select(*RECORD, "source_rows", "stored_rows")


CONDITION_RECORD_SYNC_SQL = """
SELECT record_id, version, batch_id, start, stop, patient, encounter, code, description FROM (
  SELECT DISTINCT * FROM condition_deliveries
  QUALIFY ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY version DESC, batch_id DESC) = 1
) WHERE LOWER(TRIM(change)) <> 'withdraw'
"""

RECORD_RECONCILIATION_SQL = f"""
WITH sides AS (
  SELECT patient, encounter, start, stop, code, description, 1 AS source, 0 AS stored FROM ({CONDITION_RECORD_SYNC_SQL})
  UNION ALL SELECT patient, encounter, start, stop, code, description, 0, 1 FROM conditions
)
SELECT patient, encounter, start, stop, code, description, SUM(source)::BIGINT AS source_rows, SUM(stored)::BIGINT AS stored_rows
FROM sides WHERE patient IN (SELECT patient FROM condition_deliveries)
GROUP BY ALL HAVING source_rows <> stored_rows
"""
