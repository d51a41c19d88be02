"""Dense 0-based positions and running totals in a global sort order, computed in parallel.

``row_number()`` over an un-partitioned window would pull every row into a
single task.  Instead the rows are range-partitioned by the sort (each task
sorts one key range), numbered inside their partition, and shifted by the
row counts of all earlier partitions; only one count per partition travels
to the small offsets table.  The sorted rows are checkpointed first, so the
counts and the numbering see the same partitions even if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def with_sorted_index(df: DataFrame, sort_cols: list[Column | str], name: str = "id") -> DataFrame:
    """``df`` plus a column ``name`` holding each row's 0-based sort position.

    Ties in ``sort_cols`` get distinct, arbitrary positions, so sort by a
    key that is unique when positions must be reproducible.
    """
    ordered = (df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    part = F.shiftright("_mid", 33)
    counts = ordered.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not the data.
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), part == F.col("_p"))
            .withColumn(name, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
            .drop("_mid", "_p", "_off"))


def with_running_total(df: DataFrame, sort_cols: list[Column | str], value: str, name: str) -> DataFrame:
    """``df`` plus a column ``name``: the sum of ``value`` over this row and all rows before it.

    Each partition of the sorted rows adds up its own; the totals of earlier partitions
    are one row per partition.
    """
    ordered = (df.orderBy(*sort_cols).withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_p", F.shiftright("_mid", 33)).checkpoint(eager=True))
    before = Window.orderBy("_q").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy(F.col("_p").alias("_q")).agg(F.sum(value).alias("_s"))
               .select("_q", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off")))
    own = F.sum(value).over(Window.partitionBy("_p").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0))
    return (ordered.withColumn(name, own).join(F.broadcast(offsets), F.col("_p") == F.col("_q"))
            .withColumn(name, F.col(name) + F.col("_off")).drop("_mid", "_p", "_q", "_off"))
