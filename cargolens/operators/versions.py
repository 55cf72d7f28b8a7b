"""Comparison of two versions of a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row: keys found only after (added), only before (removed), and in both with a difference in ``fields`` (changed).

    Nulls equal nulls. Keys must be unique on both sides.
    """
    old = before.select(key, F.struct(*fields).alias("_old"))
    new = after.select(key, F.struct(*[F.col(f).cast(before.schema[f].dataType).alias(f) for f in fields]).alias("_new"))
    gone, came = F.col("_new").isNull(), F.col("_old").isNull()
    return old.join(new, key, "full").agg(
        F.count_if(came).alias("rows_added"), F.count_if(gone).alias("rows_removed"),
        F.count_if(~came & ~gone & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("rows_changed"),
    )
