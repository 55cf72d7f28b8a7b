"""Departures that carry order lines from warehouses to cities together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators.star_sql import STAR_CTES

# What lines must share to leave together.
LANE = ["warehouse_id", "order_country", "order_city", "shipping_mode"]


def _departures(days: Column) -> Column:
    """Departure days of a lane, from its ``(due, day)`` pairs in order of the due day.

    A day's lines that were ordered after the last departure need a new one,
    on their due day: later would miss it, and earlier could only take less.
    """
    def add(found: Column, d: Column) -> Column:
        waiting = F.coalesce(d["day"] > F.try_element_at(found, F.lit(-1)), F.lit(True))
        return F.when(waiting, F.concat(found, F.array(d["due"]))).otherwise(found)

    return F.aggregate(days, F.array().cast("array<date>"), add)


def shipment_consolidation(items: DataFrame, places: DataFrame) -> DataFrame:
    """Fewest departures per lane that send every order line between its order day and its due day.

    ``places`` has ``order_item_id``, ``order_city`` and ``order_country``.
    Cancelled lines and those without scheduled days stay out. Only a lane's
    calendar is looked at in one place: one pair of days for each day with
    orders. Lines are summed before they meet it.
    """
    day = F.to_date("order_ts")
    sent = items.where(~F.col("delivery_status").eqNullSafe("Shipping canceled") & F.col("days_scheduled").isNotNull())
    # Null parts of a lane equal each other within a struct.
    lines = sent.join(places, "order_item_id").select(
        F.struct(*LANE).alias("lane"), day.alias("day"), F.date_add(day, F.greatest("days_scheduled", F.lit(0))).alias("due"), "order_id", F.col("quantity").cast("long").alias("quantity"),
    )
    orders = lines.groupBy("lane", "day", "order_id").agg(F.min("due").alias("due"), F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    days = orders.groupBy("lane", "day").agg(F.min("due").alias("due"))
    calendars = days.groupBy("lane").agg(F.sort_array(F.collect_list(F.struct("due", "day"))).alias("days"))
    leaving = calendars.select("lane", F.explode(_departures(F.col("days"))).alias("day")).withColumn("departure_day", F.col("day"))

    # Read backwards, the last departure seen is the first one from a day on.
    backwards = Window.partitionBy("lane").orderBy(F.desc("day"), F.col("departure_day").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = leaving.unionByName(days.select("lane", "day"), allowMissingColumns=True)
    taken_by = marked.select("lane", "day", F.last("departure_day", ignorenulls=True).over(backwards).alias("departure"), "departure_day").where("departure_day is null").drop("departure_day")

    loads = orders.join(taken_by, ["lane", "day"]).groupBy("lane", "departure", "order_id").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    return loads.groupBy("lane", F.col("departure").alias("departure_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"), F.sum("units").alias("units"),
    ).select("lane.*", "departure_day", "orders", "lines", "units")


_SAME_LANE = " AND ".join(f"l.{c} IS NOT DISTINCT FROM d.{c}" for c in LANE)
_LANE = ", ".join(f"d.{c}" for c in LANE)
# Departures one after another: each on the earliest due day of the lines ordered after the one before.
SHIPMENT_CONSOLIDATION_SQL = STAR_CTES.replace("WITH", "WITH RECURSIVE", 1) + f""",
lines AS (
  SELECT i.*, r.order_city, r.order_country, CAST(i.order_ts AS DATE) AS day, CAST(i.order_ts AS DATE) + greatest(i.days_scheduled, 0) AS due
  FROM items i JOIN first_copy r ON r.order_item_id = i.order_item_id
  WHERE i.delivery_status IS DISTINCT FROM 'Shipping canceled' AND i.days_scheduled IS NOT NULL
),
departures AS (
  SELECT {_LANE}, min(due) AS departure_day, DATE '0001-01-01' AS earlier FROM lines d GROUP BY ALL
  UNION ALL
  SELECT {_LANE}, min(l.due), d.departure_day FROM departures d JOIN lines l ON {_SAME_LANE} AND l.day > d.departure_day GROUP BY {_LANE}, d.departure_day
)
SELECT {_LANE}, d.departure_day, count(DISTINCT l.order_id) AS orders, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units
FROM departures d JOIN lines l ON {_SAME_LANE} AND l.day > d.earlier AND l.day <= d.departure_day
GROUP BY {_LANE}, d.departure_day
"""
