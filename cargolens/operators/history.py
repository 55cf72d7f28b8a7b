"""Versions of master data over time, and what happened while each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators.changes import NEW_SUPPLIER_DEFAULTS, SUPPLIER_FIELDS, applied_supplier_changes


def supplier_versions(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """``(supplier_id, version, fields, valid_from, valid_to)``: each state of a supplier's record that differs from the one before.

    Changes apply in (changed_ts, change_id) order by the rules of
    ``supplier_upsert``; of several at one time only the state after the last
    counts. The registry's state is valid since ever (``valid_from`` null) and
    the latest one until further notice (``valid_to`` null).
    """
    start = registry.select("supplier_id", *SUPPLIER_FIELDS, F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).cast("long").alias("change_id"), F.lit(True).alias("listed"))
    applied = applied_supplier_changes(registry, changes)
    steps = start.unionByName(applied.select("supplier_id", *SUPPLIER_FIELDS, F.col("changed_ts").cast("timestamp_ntz").alias("at"), "change_id", F.lit(False).alias("listed")))

    # Nulls come first, so a supplier's registry row is its first step.
    in_order = Window.partitionBy("supplier_id").orderBy("at", "change_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    listed = F.first("listed").over(so_far)

    def value(field: str):
        known = F.last(field, ignorenulls=True).over(so_far)
        default = NEW_SUPPLIER_DEFAULTS.get(field)
        return known if default is None else F.coalesce(known, F.when(~listed, F.lit(default)))

    later = F.lead("at").over(in_order)
    states = steps.select("supplier_id", "at", "change_id", F.struct(*[value(f).alias(f) for f in SUPPLIER_FIELDS]).alias("state"), later.eqNullSafe(F.col("at")).alias("passing"))
    # The last step has no later one, and only a registry row has no time itself.
    settled = states.where(~F.col("passing") | F.col("at").isNull())
    by_time = Window.partitionBy("supplier_id").orderBy("at")
    first = F.row_number().over(by_time) == 1
    changed = settled.withColumn("new", first | ~F.col("state").eqNullSafe(F.lag("state").over(by_time))).where("new")
    return changed.select(
        "supplier_id", F.row_number().over(by_time).alias("version"), "state.*", F.col("at").alias("valid_from"), F.lead("at").over(by_time).alias("valid_to"),
    )


def supplier_history(registry: DataFrame, changes: DataFrame, items: DataFrame) -> DataFrame:
    """``supplier_versions`` with the number of order lines placed while each was valid, how many came late, and their mean delay.

    Lines are summed per supplier and minute first. Sorted together with the
    versions, each sum then takes the latest version before it, so no line
    meets more than one version.
    """
    versions = supplier_versions(registry, changes)
    delay = F.col("delivery_delay")
    sums = items.groupBy("supplier_id", F.col("order_ts").cast("timestamp_ntz").alias("at")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.coalesce(delay > 0, F.lit(False))).alias("late"), F.sum(delay.cast("long")).alias("days"), F.count(delay).alias("delays"),
    )
    marks = versions.select("supplier_id", F.col("valid_from").alias("at"), "version")
    in_order = Window.partitionBy("supplier_id").orderBy("at", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = marks.unionByName(sums, allowMissingColumns=True).withColumn("valid", F.last("version", ignorenulls=True).over(in_order))
    per_version = placed.where("version is null and valid is not null").groupBy("supplier_id", F.col("valid").alias("version")).agg(*[F.sum(c).alias(c) for c in ("lines", "late", "days", "delays")])
    none = F.lit(0).cast("long")
    return versions.join(per_version, ["supplier_id", "version"], "left").select(
        "supplier_id", "version", *SUPPLIER_FIELDS, "valid_from", "valid_to",
        F.coalesce("lines", none).alias("total_lines"), F.coalesce("late", none).alias("delayed_lines"), F.try_divide("days", "delays").alias("avg_delay"),
    )
