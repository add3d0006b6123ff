"""The rows that a growing table gained, as files for a stream to read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortlab.sources import files


def land_new_rows(table: DataFrame, landing: str, order: list[str]) -> None:
    """Append the rows of ``table`` that ``landing`` doesn't hold yet, in files ordered by ``order``.

    Rows are compared whole and by number of copies, so it doesn't matter how the table's
    own files changed, and a run stopped halfway lands the missing rows next time. Only one
    run at a time may write to ``landing``.
    """
    spark = table.sparkSession
    new = table
    if files.path_exists(spark, landing):
        new = table.exceptAll(spark.read.schema(table.schema).parquet(landing))
        if new.isEmpty():
            return
    new.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").parquet(landing)
