"""Distributed global numbering and running totals.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task. ``with_global_rank`` numbers rows 1..n in a total order without
that: rows are range-partitioned on the order, each task numbers its own
sorted rows, and a tiny per-partition count table (one row per partition)
supplies each task's offset. ``with_total_before`` does the same for sums per key,
so that a key with very many rows is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.session import work_root

_LOCAL_BITS = 33


def with_global_rank(df: DataFrame, order_cols: list[str], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order_cols``.

    ``order_cols`` must be a total order (end with a unique key). The rank
    does not depend on how the range partitioner cuts the data.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # Written once: counts and rows must see the same partition boundaries.
    work_root(df.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running sum over this table is bounded by the partition count.
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    ranked = tagged.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long")).drop("_mid", "_part", "_local", "_offset")


def with_total_before(df: DataFrame, keys: list[str], order_cols: list[str], value: str, name: str = "before") -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows with equal ``keys`` that come earlier in ``order_cols``.

    ``keys`` and ``order_cols`` together must be a total order, and keys must
    not be null. Rows are cut into ranges of that order; a range's sums start
    from the totals of the ranges before it.
    """
    work_root(df.sparkSession)
    ranges = df.repartitionByRange(*keys, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("_part", *keys).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", *keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranges.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(starts, ["_part", *keys]).withColumn(name, F.col(name) + F.col("_start")).drop("_part", "_start")
