"""Top-k rankings that never sort a whole group in one task.

A window ``row_number() over (partition by g order by ...)`` sorts every row
of a group in a single task; one hot group (a class, an hour of a viral tag)
would then hold a large share of all rows.  ``top_k_per_group`` first keeps
the local top k inside salted sub-groups, so the final window only ranks at
most ``salt_buckets * k`` candidates per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_cols: list[str] | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break all ties).

    ``salt_cols`` (default: every column) spreads a group over
    ``salt_buckets`` sub-groups for the first, local selection.
    """
    salt_on = salt_cols or df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_on), F.lit(salt_buckets)))
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    candidates = (salted.withColumn("_local", F.row_number().over(local))
                  .filter(F.col("_local") <= k).drop("_local", "_salt"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final).cast("int"))
            .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k: a bounded ``TakeOrderedAndProject`` followed by numbering k rows."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
