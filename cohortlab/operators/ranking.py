"""Row numbers within groups that may be too large for one task.

``Window.partitionBy(g).orderBy(...)`` sorts each group inside a single task.
``global_row_number`` gives the same numbers from a range-partitioned sort
instead: the rows are sorted across many partitions (a large group spans
several), each row gets its position inside its partition, and a small table
of per-partition group counts (at most partitions x groups rows) turns
positions into numbers within the group. The sorted rows are checkpointed
once so every use sees the same partitioning.

Because the rows are range-partitioned on the group keys first, each
partition boundary splits at most one group, so the offsets table has at most
``groups + partitions - 1`` rows. When the caller knows a bound on the number
of groups, that bound proves the table small and it is broadcast; otherwise
the rows are joined to it by (group, partition), a key no larger than one
partition's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir

# Largest offsets table (rows of group keys, partition id and two longs) that is broadcast.
BROADCAST_ROWS = 1_000_000


def global_row_number(
    df: DataFrame,
    partition: list[str],
    order: list[Column],
    name: str = "row_num",
    partitions: int | None = None,
    max_groups: int | None = None,
    number_type: str = "int",
) -> DataFrame:
    """``df`` with ``name`` = 1-based position of each row within its ``partition`` group.

    ``order`` must be a total order within each group (add a unique key as
    the last term) for the numbers to be deterministic. ``number_type`` is
    ``long`` where a group may have more than two billion rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keys = [F.col(p).asc_nulls_first() for p in partition] + list(order)
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    group_key = [F.col(p) for p in partition]
    per_part = placed.groupBy(*partition, "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if max_groups is not None and max_groups + n <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    join_cond = [placed[p].eqNullSafe(offsets[p]) for p in partition] + [placed["_part"] == offsets["_part"]]
    numbered = placed.join(offsets, on=join_cond).select(
        placed["*"], (offsets["_offset"] + placed["_pos"] - offsets["_first"] + 1).cast(number_type).alias(name)
    )
    return numbered.drop("_part", "_pos")
