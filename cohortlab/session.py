"""Where jobs keep their files.

Jobs that write results, quarantines, models, streaming state or checkpoints put
them under one folder that the driver and every executor see. It is read from the
session: ``spark.cohortlab.outputDir`` if set, else ``spark.checkpoint.dir``, else
the warehouse folder, ``spark.sql.warehouse.dir``, which every session has.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEYS = ("spark.cohortlab.outputDir", "spark.checkpoint.dir", "spark.sql.warehouse.dir")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, state and checkpoints."""
    started_with = spark.sparkContext.getConf()
    found = (spark.conf.get(key, None) or started_with.get(key, None) for key in OUTPUT_DIR_KEYS)
    return next(path for path in found if path).rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``output_path(spark, "cohort_report")``."""
    return "/".join([shared_dir(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared folder unless it already has one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = output_path(spark, "checkpoints")
    sc.setCheckpointDir(path)
    return path
