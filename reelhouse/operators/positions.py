"""Positions in a total order without funnelling the table through one task.

A window ``row_number()`` with no partition key moves every row into a single
task.  Here the rows are range-partitioned on the order keys and sorted
within each partition; ``monotonically_increasing_id`` then numbers each
partition's rows in order (it encodes the partition id in its upper bits).
A small table of per-(partition, group) counts, with one row per partition
and group, gives each partition's offset within its group.  A broadcast join
adds that offset back.

Range bounds come from sampling, and the sample depends on the order rows
arrive in, so the partitioned rows are checkpointed once (to the session's
checkpoint folder) before they are numbered and counted: both uses read the
same stored partitions, even if a task or an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root

# monotonically_increasing_id keeps the row number in its lower 33 bits.
ROW_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based ``name`` column: the row's rank within its group.

    ``order`` is the full sort order (with direction and null placement);
    it must be a total order within a group for positions to be unique.  The
    range partitioner uses the same sort order, so partition ids ascend with
    it.  The offsets table has one row per (partition, group); it is
    broadcast when there are no groups or the caller knows their number is
    small (``few_groups``), and shuffle-joined otherwise.
    """
    checkpoint_root(df.sparkSession)
    n = _partitions(df, partitions)
    keys = [F.col(g) for g in group_cols]
    ranged = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", ROW_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    )
    counts = ranged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", *group_cols, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    small = not group_cols or few_groups
    return (
        ranged.join(F.broadcast(offsets) if small else offsets, ["_pid", *group_cols])
        .withColumn(name, (F.col("_offset") + F.col("_idx") - F.col("_first") + 1).cast("bigint"))
        .drop("_pid", "_idx", "_mid", "_offset", "_first")
    )
