"""Dense 0-based numbering of rows in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id`` leaves gaps.  Here the rows are range
partitioned and sorted within partitions; the partition sizes (one row per
partition, so their number is bounded by the partition count) give each
partition its starting offset.  The sorted rows are checkpointed first so the
sizes and the rows come from the same materialized partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmtone.session import ensure_checkpoint_dir

_IN_PARTITION_MASK = (1 << 33) - 1


def _starts(placed: DataFrame, size: Column) -> DataFrame:
    """(_part, _start): the sum of ``size`` over all partitions before this one."""
    sizes = placed.groupBy("_part").agg(F.sum(size).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"))


def number_blocks(df: DataFrame, order_cols: list[str], size_col: str, start_col: str) -> DataFrame:
    """Add ``start_col``: the sum of ``size_col`` over all rows before this one in ascending ``order_cols``.

    Numbers the members of groups from one small row per group.  ``order_cols`` must identify rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("_before", F.coalesce(F.sum(size_col).over(before), F.lit(0)))
            .join(F.broadcast(_starts(placed, F.col(size_col))), "_part")
            .withColumn(start_col, (F.col("_start") + F.col("_before")).cast("bigint"))
            .drop("_part", "_before", "_start"))


def number_rows(df: DataFrame, order_cols: list[str], id_col: str) -> DataFrame:
    """Add ``id_col``: the row's 0-based rank in ascending ``order_cols``.

    ``order_cols`` must identify rows uniquely; then the numbering has no gaps
    or repeats and does not depend on how the input is partitioned.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = (df.repartitionByRange(*order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          .bitwiseAND(F.lit(_IN_PARTITION_MASK)))
              .checkpoint(eager=True))
    return (placed.join(F.broadcast(_starts(placed, F.lit(1))), "_part")
            .withColumn(id_col, (F.col("_start") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_start"))
