"""Stock health, shortages, replenishment and warehouse utilisation.

Inventory has one row per product, so these are per-row expressions and
joins against the product and warehouse tables; counters are single-pass
conditional aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import count_when, half_up_ratio
from cargolens.functions.sequence import with_total_before
from cargolens.operators.star_sql import STAR_CTES


def stock_status() -> Column:
    stock, safety, reorder = F.col("stock_level"), F.col("safety_stock"), F.col("reorder_point")
    return F.when(stock <= safety, "CRITICAL").when(stock <= reorder, "WARNING").otherwise("OK")


STATUS_TEXT = {
    "CRITICAL": "CRITICAL (Below Safety Stock)",
    "WARNING": "WARNING (Below Reorder Point)",
    "OK": "OK",
}


def inventory_status_counts(inventory: DataFrame) -> DataFrame:
    counts = inventory.agg(
        count_when(F.col("stock_level") <= F.col("safety_stock")).alias("critical"),
        count_when((F.col("stock_level") > F.col("safety_stock")) & (F.col("stock_level") <= F.col("reorder_point"))).alias("warning"),
        count_when(F.col("stock_level") > F.col("reorder_point")).alias("ok"),
        count_when(F.col("stock_level") == 0).alias("out_of_stock"),
        count_when((F.col("stock_level") > 0) & (F.col("stock_level") < F.col("reorder_point"))).alias("low_stock"),
        count_when(F.col("stock_level") >= F.col("reorder_point")).alias("healthy"),
    )
    total = F.greatest(F.col("critical") + F.col("warning") + F.col("ok"), F.lit(1))
    return counts.select(
        "critical", "warning", "ok",
        half_up_ratio(F.col("ok") * 100, total, 0).cast("int").alias("health_pct"),
        "out_of_stock", "low_stock", "healthy",
    )


INVENTORY_STATUS_COUNTS_SQL = STAR_CTES + """
SELECT critical, warning, ok,
  CAST((ok * 200 + greatest(critical + warning + ok, 1)) // (2 * greatest(critical + warning + ok, 1)) AS INTEGER) AS health_pct,
  out_of_stock, low_stock, healthy
FROM (
  SELECT count(*) FILTER (WHERE stock_level <= safety_stock) AS critical,
    count(*) FILTER (WHERE stock_level > safety_stock AND stock_level <= reorder_point) AS warning,
    count(*) FILTER (WHERE stock_level > reorder_point) AS ok,
    count(*) FILTER (WHERE stock_level = 0) AS out_of_stock,
    count(*) FILTER (WHERE stock_level > 0 AND stock_level < reorder_point) AS low_stock,
    count(*) FILTER (WHERE stock_level >= reorder_point) AS healthy
  FROM inventory
)
"""


def _stocked(inventory: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Inventory rows whose product is known, with product and warehouse names."""
    return inventory.join(
        products.select("product_id", "product_name", "category_name", "product_price"), "product_id"
    ).join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id")


def inventory_status_report(inventory: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    rows = _stocked(inventory, products, warehouses)
    status = stock_status()
    text = F.when(status == "CRITICAL", STATUS_TEXT["CRITICAL"]).when(status == "WARNING", STATUS_TEXT["WARNING"]).otherwise(STATUS_TEXT["OK"])
    return rows.select(
        "inventory_id", "product_id", "product_name", "category_name", "warehouse_name", "stock_level", "reorder_point",
        "safety_stock", "lead_time_days", status.alias("status"), text.alias("status_text"),
        (F.col("reorder_point") + F.col("safety_stock") - F.col("stock_level")).alias("recommended_qty"),
    ).orderBy("stock_level", "inventory_id")


STOCKED_SQL = """
FROM inventory i JOIN products p ON p.product_id = i.product_id JOIN warehouses w ON w.warehouse_id = i.warehouse_id
"""

STATUS_SQL = "CASE WHEN i.stock_level <= i.safety_stock THEN 'CRITICAL' WHEN i.stock_level <= i.reorder_point THEN 'WARNING' ELSE 'OK' END"

INVENTORY_STATUS_REPORT_SQL = STAR_CTES + f"""
SELECT i.inventory_id, i.product_id, p.product_name, p.category_name, w.warehouse_name, i.stock_level, i.reorder_point,
  i.safety_stock, i.lead_time_days, {STATUS_SQL} AS status,
  CASE WHEN i.stock_level <= i.safety_stock THEN 'CRITICAL (Below Safety Stock)'
       WHEN i.stock_level <= i.reorder_point THEN 'WARNING (Below Reorder Point)' ELSE 'OK' END AS status_text,
  i.reorder_point + i.safety_stock - i.stock_level AS recommended_qty
{STOCKED_SQL}
ORDER BY i.stock_level, i.inventory_id
"""


def inventory_category_search(report: DataFrame, text: str = "") -> DataFrame:
    """Rows of the status report whose product name contains ``text``, ignoring case."""
    cond = F.lower(F.col("product_name")).contains(text.lower()) if text else F.lit(True)
    return report.filter(cond).select(
        "inventory_id", "product_id", "product_name", "category_name", "warehouse_name", "stock_level", "status"
    ).orderBy("stock_level", "inventory_id")


def inventory_categories(report: DataFrame, text: str = "") -> DataFrame:
    """Distinct categories among the matching rows (the category filter list)."""
    return inventory_category_search(report, text).select("category_name").distinct().orderBy(F.asc_nulls_last("category_name"))


def inventory_category_search_sql(text: str = "") -> str:
    cond = "TRUE" if not text else f"contains(lower(p.product_name), lower('{text}'))"
    return STAR_CTES + f"""
SELECT i.inventory_id, i.product_id, p.product_name, p.category_name, w.warehouse_name, i.stock_level, {STATUS_SQL} AS status
{STOCKED_SQL}
WHERE {cond}
ORDER BY i.stock_level, i.inventory_id
"""


def inventory_shortage(inventory: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    rows = _stocked(inventory, products, warehouses)
    status = stock_status()
    severity = F.when(status == "CRITICAL", 1).when(status == "WARNING", 2).otherwise(3)
    return rows.select(
        "inventory_id", "product_id", "product_name", F.col("product_price").cast("double").alias("product_price"),
        "warehouse_name", "stock_level", "reorder_point", "safety_stock", "lead_time_days",
        (F.col("reorder_point") - F.col("stock_level")).alias("deficit"), (F.col("reorder_point") + F.col("safety_stock") - F.col("stock_level")).alias("reorder_qty"), status.alias("status"),
        severity.alias("_severity"),
    ).orderBy("_severity", "stock_level", "inventory_id").drop("_severity")


INVENTORY_SHORTAGE_SQL = STAR_CTES + f"""
SELECT i.inventory_id, i.product_id, p.product_name, CAST(p.product_price AS DOUBLE) AS product_price, w.warehouse_name,
  i.stock_level, i.reorder_point, i.safety_stock, i.lead_time_days, i.reorder_point - i.stock_level AS deficit,
  i.reorder_point + i.safety_stock - i.stock_level AS reorder_qty, {STATUS_SQL} AS status
{STOCKED_SQL}
ORDER BY CASE WHEN i.stock_level <= i.safety_stock THEN 1 WHEN i.stock_level <= i.reorder_point THEN 2 ELSE 3 END,
  i.stock_level, i.inventory_id
"""


def replenishment_plan(inventory: DataFrame, products: DataFrame, warehouses: DataFrame, n: int | None = None) -> DataFrame:
    rows = _stocked(inventory.filter(F.col("stock_level") <= F.col("reorder_point")), products, warehouses)
    qty = F.col("reorder_point") + F.col("safety_stock") - F.col("stock_level")
    ratio = F.col("stock_level") / F.greatest(F.col("reorder_point"), F.lit(1))
    out = rows.select(
        "inventory_id", "product_id", "product_name", F.col("product_price").cast("double").alias("product_price"),
        "warehouse_name", "stock_level", "reorder_point", "safety_stock", "lead_time_days",
        qty.alias("reorder_qty"), ratio.alias("fill_ratio"),
        F.when(F.col("stock_level") <= F.col("safety_stock"), "CRITICAL").when(ratio <= 0.5, "HIGH").otherwise("MEDIUM").alias("urgency"),
        F.round(F.greatest(qty, F.lit(0)) * F.col("product_price"), 2).cast("double").alias("est_cost"),
    ).orderBy("fill_ratio", "inventory_id")
    return out.limit(n) if n is not None else out


def replenishment_plan_sql(n: int | None = None) -> str:
    limit = "" if n is None else f"LIMIT {n}"
    return STAR_CTES + f"""
SELECT i.inventory_id, i.product_id, p.product_name, CAST(p.product_price AS DOUBLE) AS product_price, w.warehouse_name,
  i.stock_level, i.reorder_point, i.safety_stock, i.lead_time_days,
  i.reorder_point + i.safety_stock - i.stock_level AS reorder_qty,
  i.stock_level / greatest(i.reorder_point, 1) AS fill_ratio,
  CASE WHEN i.stock_level <= i.safety_stock THEN 'CRITICAL'
       WHEN i.stock_level / greatest(i.reorder_point, 1) <= 0.5 THEN 'HIGH' ELSE 'MEDIUM' END AS urgency,
  CAST(greatest(i.reorder_point + i.safety_stock - i.stock_level, 0) * p.product_price AS DOUBLE) AS est_cost
{STOCKED_SQL}
WHERE i.stock_level <= i.reorder_point
ORDER BY fill_ratio, i.inventory_id {limit}
"""


def stock_stress_test(inventory: DataFrame, fact: DataFrame) -> DataFrame:
    """Each stock row against the largest demand that one lead time has seen.

    A day's demand enters the span on its own day and leaves it a lead time
    later, so a running sum of these steps is the demand within the lead time
    that ends on each day, however long that is per row.
    """
    daily = fact.groupBy("product_id", "warehouse_id", "date_id").agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))
    day = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    lead = F.greatest("lead_time_days", F.lit(1))
    sold = inventory.select("inventory_id", "product_id", "warehouse_id", lead.alias("lead")).join(daily, ["product_id", "warehouse_id"])
    steps = sold.select("inventory_id", F.explode(F.array(
        F.struct(day.alias("day"), F.col("quantity").alias("step"), F.col("quantity").alias("sold")),
        F.struct(F.date_add(day, F.col("lead")).alias("day"), (-F.col("quantity")).alias("step"), F.lit(None).cast("long").alias("sold")),
    )).alias("s")).groupBy("inventory_id", "s.day").agg(F.sum("s.step").alias("step"), F.sum("s.sold").alias("sold"))
    span = F.sum("step").over(Window.partitionBy("inventory_id").orderBy("day"))
    on_sale_days = steps.withColumn("span", span).where(F.col("sold").isNotNull())
    peaks = on_sale_days.groupBy("inventory_id").agg(F.sum("sold").alias("units_sold"), F.max("span").alias("peak_demand"), F.max_by("day", F.struct("span", -F.unix_date("day"))).alias("peak_end"))
    none = F.lit(0).cast("long")
    peak = F.coalesce("peak_demand", none)
    return inventory.join(peaks, "inventory_id", "left").select(
        "inventory_id", "product_id", "warehouse_id", "stock_level", F.coalesce("units_sold", none).alias("units_sold"),
        peak.alias("peak_demand"), "peak_end", F.greatest(peak - F.col("stock_level"), none).alias("shortfall"),
    )


def open_order_allocation(items: DataFrame, inventory: DataFrame, statuses: tuple[str, ...] = ("PENDING", "PROCESSING")) -> DataFrame:
    """What each open order line gets from today's stock, first come, first served, and what is backordered.

    Lines of a product and warehouse are served by order time, then line id,
    each from what earlier ones left, so a line can be served in part.
    Products without stock rows, or with a negative sum, have none.
    """
    pair = ["product_id", "warehouse_id"]
    waiting = items.where(F.col("order_status").isin(*statuses) & (F.col("quantity") > 0)).select("order_item_id", "order_id", *pair, "quantity", "order_ts")
    claimed = with_total_before(waiting, pair, ["order_ts", "order_item_id"], "quantity", "claimed")
    stock = inventory.groupBy(*pair).agg(F.sum("stock_level").alias("stock"))
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("claimed"), F.lit(0))
    served = claimed.join(stock, pair, "left").withColumn("allocated", F.least("quantity", left).cast("int"))
    return served.select("order_item_id", "order_id", *pair, "quantity", "allocated", (F.col("quantity") - F.col("allocated")).alias("backordered"))


OPEN_ORDER_ALLOCATION_SQL = STAR_CTES + """,
waiting AS (
  SELECT *, coalesce(sum(quantity) OVER (PARTITION BY product_id, warehouse_id ORDER BY order_ts, order_item_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS claimed
  FROM items WHERE order_status IN ('PENDING', 'PROCESSING') AND quantity > 0
),
stock AS (SELECT product_id, warehouse_id, sum(stock_level) AS stock FROM inventory GROUP BY ALL),
served AS (
  SELECT w.*, CAST(least(quantity, greatest(coalesce(stock, 0) - claimed, 0)) AS INTEGER) AS allocated
  FROM waiting w LEFT JOIN stock s ON s.product_id = w.product_id AND s.warehouse_id = w.warehouse_id
)
SELECT order_item_id, order_id, product_id, warehouse_id, quantity, allocated, quantity - allocated AS backordered FROM served
"""


def warehouse_utilization(warehouses: DataFrame, inventory: DataFrame) -> DataFrame:
    per_wh = inventory.groupBy("warehouse_id").agg(
        F.sum(F.col("stock_level").cast("long")).alias("total_stock"),
        F.count_distinct("product_id").cast("long").alias("distinct_products"),
    )
    return warehouses.join(per_wh, "warehouse_id", "left").select(
        "warehouse_id", F.col("warehouse_name").alias("name"), "city", "state", "country", "capacity", "manager",
        F.coalesce(F.col("total_stock"), F.lit(0).cast("long")).alias("total_stock"),
        F.coalesce(F.col("distinct_products"), F.lit(0).cast("long")).alias("distinct_products"),
    ).orderBy("warehouse_id")


WAREHOUSE_UTILIZATION_SQL = STAR_CTES + """
SELECT w.warehouse_id, w.warehouse_name AS name, w.city, w.state, w.country, w.capacity, w.manager,
  CAST(coalesce(sum(i.stock_level), 0) AS BIGINT) AS total_stock, count(DISTINCT i.product_id) AS distinct_products
FROM warehouses w LEFT JOIN inventory i ON i.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_id, w.warehouse_name, w.city, w.state, w.country, w.capacity, w.manager
ORDER BY w.warehouse_id
"""


def warehouse_inventory_nested(warehouses: DataFrame, inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Each warehouse with its stocked products as a list sorted by product id.

    The list size is bounded by the product catalogue held in one warehouse,
    not by order volume.
    """
    stocked = inventory.join(products.select("product_id", "product_name"), "product_id")
    item = F.struct("product_id", "product_name", "stock_level", "reorder_point", "safety_stock")
    lists = stocked.groupBy("warehouse_id").agg(F.sort_array(F.collect_list(item)).alias("inventory"))
    empty = F.array().cast("array<struct<product_id:bigint,product_name:string,stock_level:int,reorder_point:int,safety_stock:int>>")
    return warehouses.join(lists, "warehouse_id", "left").select(
        "warehouse_id", F.col("warehouse_name").alias("name"), "city", "capacity",
        F.coalesce(F.col("inventory"), empty).alias("inventory"),
    ).orderBy("warehouse_id")


def inventory_categories_sql(text: str = "") -> str:
    cond = "TRUE" if not text else f"contains(lower(p.product_name), lower('{text}'))"
    return STAR_CTES + f"""
SELECT DISTINCT p.category_name
{STOCKED_SQL}
WHERE {cond}
ORDER BY p.category_name
"""

# Every span is summed anew, by joining each day with sales to the days within the lead time before it.
STOCK_STRESS_TEST_SQL = STAR_CTES + """,
daily AS (
  SELECT i.inventory_id, greatest(i.lead_time_days, 1) AS lead, CAST(f.order_ts AS DATE) AS day, sum(f.quantity) AS quantity
  FROM inventory i JOIN items f ON f.product_id = i.product_id AND f.warehouse_id = i.warehouse_id GROUP BY ALL
),
spans AS (
  SELECT a.inventory_id, a.day, sum(b.quantity) AS span
  FROM daily a JOIN daily b ON b.inventory_id = a.inventory_id AND b.day <= a.day AND b.day > a.day - a.lead GROUP BY ALL
),
peaks AS (SELECT inventory_id, max(span) AS peak, arg_max(day, (span, -epoch(day))) AS peak_end FROM spans GROUP BY ALL)
SELECT i.inventory_id, i.product_id, i.warehouse_id, i.stock_level,
  CAST(coalesce((SELECT sum(quantity) FROM daily d WHERE d.inventory_id = i.inventory_id), 0) AS BIGINT) AS units_sold,
  CAST(coalesce(p.peak, 0) AS BIGINT) AS peak_demand, p.peak_end, CAST(greatest(coalesce(p.peak, 0) - i.stock_level, 0) AS BIGINT) AS shortfall
FROM inventory i LEFT JOIN peaks p ON p.inventory_id = i.inventory_id
"""
