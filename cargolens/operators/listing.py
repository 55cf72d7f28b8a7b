"""Listings and look-ups over the operational tables.

Top-n listings pick their n rows on the driving table first (a per-task
top-n, then one small merge) and only then join names, so the joins touch n
rows instead of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators.analytics import CURRENCY
from cargolens.operators.star_sql import STAR_CTES


def _money(c: str) -> Column:
    return F.col(c).cast("double").alias(c)


def order_listing(orders: DataFrame, customers: DataFrame, products: DataFrame, n: int | None = 100) -> DataFrame:
    """The newest ``n`` orders, or all of them."""
    top = orders if n is None else orders.orderBy(F.desc_nulls_last("order_date"), F.desc("order_id")).limit(n)
    rows = top.join(customers.select("customer_id", "fname", "lname"), "customer_id").join(
        products.select("product_id", "product_name"), "product_id"
    )
    return rows.select(
        "order_id", "customer_id", F.col("fname").alias("customer_fname"), F.col("lname").alias("customer_lname"),
        "product_id", "product_name", "quantity", _money("sales"), _money("profit"),
        F.date_format("order_date", "yyyy-MM-dd HH:mm:ss").alias("order_date"), "order_status", "payment_type",
        F.lit(CURRENCY).alias("currency"),
    ).orderBy(F.desc("order_date"), F.desc("order_id"))


def order_listing_sql(n: int = 100) -> str:
    return STAR_CTES + f"""
SELECT o.order_id, o.customer_id, c.fname AS customer_fname, c.lname AS customer_lname, o.product_id, p.product_name,
  o.quantity, CAST(o.sales AS DOUBLE) AS sales, CAST(o.profit AS DOUBLE) AS profit,
  strftime(o.order_date, '%Y-%m-%d %H:%M:%S') AS order_date, o.order_status, o.payment_type, 'INR' AS currency
FROM (SELECT * FROM orders ORDER BY order_date DESC NULLS LAST, order_id DESC LIMIT {n}) o
  JOIN customers c ON c.customer_id = o.customer_id JOIN products p ON p.product_id = o.product_id
ORDER BY o.order_date DESC, o.order_id DESC
"""



def order_detail_nested(orders: DataFrame, customers: DataFrame, products: DataFrame, shipments: DataFrame) -> DataFrame:
    ship = shipments.select(
        F.col("order_id").alias("s_order_id"),
        F.struct("shipping_date", "shipping_mode", "days_shipping_real", "days_shipment_scheduled", "delivery_status", "late_delivery_risk").alias("shipment"),
    )
    rows = (
        orders.join(customers.select("customer_id", "fname", "lname", "segment"), "customer_id")
        .join(products.select("product_id", "product_name", "category_name"), "product_id")
        .join(ship, F.col("order_id") == F.col("s_order_id"), "left")
    )
    return rows.select(
        "order_id", F.col("fname").alias("customer_fname"), F.col("lname").alias("customer_lname"),
        F.col("segment").alias("customer_segment"), "product_name", "category_name", "quantity", _money("sales"),
        _money("profit"), "order_date", "order_status", "payment_type", "shipment",
    )


ORDER_DETAIL_NESTED_SQL = STAR_CTES + """
SELECT o.order_id, c.fname AS customer_fname, c.lname AS customer_lname, c.segment AS customer_segment, p.product_name,
  p.category_name, o.quantity, CAST(o.sales AS DOUBLE) AS sales, CAST(o.profit AS DOUBLE) AS profit, o.order_date,
  o.order_status, o.payment_type,
  CASE WHEN s.order_id IS NOT NULL THEN struct_pack(shipping_date := s.shipping_date, shipping_mode := s.shipping_mode,
    days_shipping_real := s.days_shipping_real, days_shipment_scheduled := s.days_shipment_scheduled,
    delivery_status := s.delivery_status, late_delivery_risk := s.late_delivery_risk) END AS shipment
FROM orders o JOIN customers c ON c.customer_id = o.customer_id JOIN products p ON p.product_id = o.product_id
  LEFT JOIN shipments s ON s.order_id = o.order_id
"""


def shipment_listing(shipments: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, n: int = 100) -> DataFrame:
    top = shipments.orderBy(F.desc_nulls_last("shipping_date"), F.desc("order_id")).limit(n)
    rows = (
        top.join(orders.select("order_id", "customer_id", "product_id"), "order_id")
        .join(customers.select("customer_id", "fname", "lname"), "customer_id")
        .join(products.select("product_id", "product_name"), "product_id")
    )
    return rows.select(
        "order_id", F.col("fname").alias("customer_fname"), F.col("lname").alias("customer_lname"), "product_name",
        "shipping_date", "shipping_mode", "days_shipping_real", "days_shipment_scheduled", "delivery_status",
        "late_delivery_risk",
    ).orderBy(F.desc_nulls_last("shipping_date"), F.desc("order_id"))


def shipment_listing_sql(n: int = 100) -> str:
    return STAR_CTES + f"""
SELECT s.order_id, c.fname AS customer_fname, c.lname AS customer_lname, p.product_name, s.shipping_date, s.shipping_mode,
  s.days_shipping_real, s.days_shipment_scheduled, s.delivery_status, s.late_delivery_risk
FROM (SELECT * FROM shipments ORDER BY shipping_date DESC NULLS LAST, order_id DESC LIMIT {n}) s
  JOIN orders o ON o.order_id = s.order_id JOIN customers c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = o.product_id
ORDER BY s.shipping_date DESC NULLS LAST, s.order_id DESC
"""


def delayed_shipments_operational(shipments: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, n: int = 50) -> DataFrame:
    delay = F.col("days_shipping_real") - F.col("days_shipment_scheduled")
    late = shipments.filter(delay > 0).withColumn("delay_days", delay)
    top = late.orderBy(F.desc("delay_days"), F.asc("order_id")).limit(n)
    rows = (
        top.join(orders.select("order_id", "customer_id", "product_id"), "order_id")
        .join(customers.select("customer_id", "fname", "lname"), "customer_id")
        .join(products.select("product_id", "product_name"), "product_id")
    )
    return rows.select(
        "order_id", "fname", "lname", "product_name", "shipping_mode", "days_shipping_real", "days_shipment_scheduled",
        "delay_days", "delivery_status",
    ).orderBy(F.desc("delay_days"), "order_id")


def delayed_shipments_operational_sql(n: int = 50) -> str:
    return STAR_CTES + f"""
SELECT s.order_id, c.fname, c.lname, p.product_name, s.shipping_mode, s.days_shipping_real, s.days_shipment_scheduled,
  s.days_shipping_real - s.days_shipment_scheduled AS delay_days, s.delivery_status
FROM shipments s JOIN orders o ON o.order_id = s.order_id JOIN customers c ON c.customer_id = o.customer_id
  JOIN products p ON p.product_id = o.product_id
WHERE s.days_shipping_real > s.days_shipment_scheduled
ORDER BY delay_days DESC, s.order_id LIMIT {n}
"""


def loss_order_actions(orders: DataFrame, products: DataFrame, shipments: DataFrame, n: int = 50) -> DataFrame:
    top = orders.filter(F.col("profit") < 0).orderBy(F.asc("profit"), F.asc("order_id")).limit(n)
    rows = top.join(products.select("product_id", "product_name"), "product_id").join(
        shipments.select("order_id", "shipping_mode", "delivery_status"), "order_id"
    )
    floor = F.lit(0.01).cast("decimal(3,2)")
    ratio = F.abs(F.col("profit")) / F.greatest(F.coalesce(F.col("sales"), floor), floor)
    action = (
        F.when(ratio > 0.5, "discontinue")
        .when(F.col("delivery_status") == "Late delivery", "switch_carrier")
        .otherwise("adjust_pricing")
    )
    return rows.select(
        "order_id", "product_name", "quantity", _money("sales"), _money("profit"),
        (F.col("sales") - F.col("profit")).cast("double").alias("total_cost"), "shipping_mode", "delivery_status",
        ratio.cast("double").alias("loss_ratio"), action.alias("action"),
    ).orderBy("profit", "order_id")


def loss_order_actions_sql(n: int = 50) -> str:
    return STAR_CTES + f"""
SELECT o.order_id, p.product_name, o.quantity, CAST(o.sales AS DOUBLE) AS sales, CAST(o.profit AS DOUBLE) AS profit,
  CAST(o.sales - o.profit AS DOUBLE) AS total_cost, s.shipping_mode, s.delivery_status,
  abs(o.profit) / greatest(coalesce(o.sales, 0.01), 0.01) AS loss_ratio,
  CASE WHEN abs(o.profit) / greatest(coalesce(o.sales, 0.01), 0.01) > 0.5 THEN 'discontinue'
       WHEN s.delivery_status = 'Late delivery' THEN 'switch_carrier' ELSE 'adjust_pricing' END AS action
FROM orders o JOIN products p ON p.product_id = o.product_id JOIN shipments s ON s.order_id = o.order_id
WHERE o.profit < 0
ORDER BY o.profit, o.order_id LIMIT {n}
"""


def product_listing(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", "category_id", "category_name", "product_name", _money("product_price"), "product_status",
        "description", F.lit(CURRENCY).alias("currency"),
    ).orderBy("product_id")


PRODUCT_LISTING_SQL = STAR_CTES + """
SELECT product_id, category_id, category_name, product_name, CAST(product_price AS DOUBLE) AS product_price, product_status,
  description, 'INR' AS currency FROM products ORDER BY product_id
"""


def supplier_listing(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_id", F.col("supplier_name").alias("name"), "email", "phone", "rating", "status"
    ).orderBy("supplier_id")


SUPPLIER_LISTING_SQL = STAR_CTES + """
SELECT supplier_id, supplier_name AS name, email, phone, rating, status FROM suppliers ORDER BY supplier_id
"""


def supplier_search_page(suppliers: DataFrame, text: str = "", status: str | None = None, page: int = 1, size: int = 10) -> DataFrame:
    """One page of suppliers matching a case-insensitive text in name or email, optionally by status."""
    needle = (text or "").lower()
    match = F.lower(F.col("supplier_name")).contains(needle) | F.coalesce(F.lower(F.col("email")).contains(needle), F.lit(False))
    rows = suppliers.filter(match)
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    total = rows.agg(F.count(F.lit(1)).cast("long").alias("total_matches"))
    return (
        rows.crossJoin(F.broadcast(total))
        .select("supplier_id", F.col("supplier_name").alias("name"), "email", "phone", "rating", "status", "total_matches")
        .orderBy("supplier_id")
        .offset((max(page, 1) - 1) * size)
        .limit(size)
    )


def supplier_search_page_sql(text: str = "", status: str | None = None, page: int = 1, size: int = 10) -> str:
    cond = f"(contains(lower(supplier_name), lower('{text}')) OR coalesce(contains(lower(email), lower('{text}')), false))"
    if status is not None:
        cond += f" AND status = '{status}'"
    return STAR_CTES + f"""
SELECT supplier_id, supplier_name AS name, email, phone, rating, status, count(*) OVER () AS total_matches
FROM suppliers WHERE {cond}
ORDER BY supplier_id LIMIT {size} OFFSET {(max(page, 1) - 1) * size}
"""


def status_counters(suppliers: DataFrame, orders: DataFrame) -> DataFrame:
    """Counter tiles: suppliers per status with average rating, orders per status, each with an ALL row."""
    sup = suppliers.rollup("status").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.round(F.avg(F.col("rating").cast("decimal(10,4)")), 1).cast("double").alias("avg_rating"),
        F.grouping("status").alias("g"),
    )
    ords = orders.rollup("order_status").agg(F.count(F.lit(1)).cast("long").alias("n"), F.grouping("order_status").alias("g"))

    def label(c: str) -> Column:
        return F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col(c))

    return sup.select(F.lit("supplier").alias("entity"), label("status").alias("status"), "n", "avg_rating").unionByName(
        ords.select(F.lit("order").alias("entity"), label("order_status").alias("status"), "n", F.lit(None).cast("double").alias("avg_rating"))
    )


STATUS_COUNTERS_SQL = STAR_CTES + """
SELECT 'supplier' AS entity, status, count(*) AS n, CAST(round(avg(CAST(rating AS DECIMAL(10,4))), 1) AS DOUBLE) AS avg_rating
FROM suppliers GROUP BY status
UNION ALL
SELECT 'supplier', 'ALL', count(*), CAST(round(avg(CAST(rating AS DECIMAL(10,4))), 1) AS DOUBLE) FROM suppliers
UNION ALL
SELECT 'order', order_status, count(*), NULL FROM orders GROUP BY order_status
UNION ALL
SELECT 'order', 'ALL', count(*), NULL FROM orders
"""


# Figures about earnings, cost and partner scores, wherever a listing has them: for administrators only.
RESTRICTED = ("profit", "cost", "margin", "revenue", "total_sales", "score", "avg_delay", "on_time_rate", "unit_price", "safety_stock", "recommended_qty")
# Columns that readers of a role's view can rely on though its listing may lack them.
PROMISED_COLUMNS = {
    "supplier": ("currency", "on_time_rate", "reliability_score", "composite_score"),
    "product": ("currency", "cost", "margin"),
    "order": ("currency", "unit_price", "total_cost", "transportation_cost"),
}


def project_for_role(df: DataFrame, role: str, declared: tuple[str, ...] = ()) -> DataFrame:
    """The columns of a listing that ``role`` may see.

    Administrators see all, others none whose name holds a RESTRICTED word.
    Columns a caller declares and may see, but the listing lacks, are null.
    """
    def visible(name: str) -> bool:
        return role == "admin" or not any(word in name for word in RESTRICTED)

    missing = [F.lit(None).cast("string").alias(c) for c in declared if c not in df.columns and visible(c)]
    return df.select(*[F.col(c) for c in df.columns if visible(c)], *missing)


def recent_activity_feed(orders: DataFrame, run_log: DataFrame, inventory: DataFrame, products: DataFrame, n: int = 6) -> DataFrame:
    """Dashboard feed: latest orders, latest load runs and critical stock rows as short texts, newest first.

    Each source contributes a small top-n before the union, so nothing but a
    dozen rows ever meets.
    """
    status = F.col("order_status")
    order_kind = (
        F.when(status.isin("COMPLETE", "CLOSED"), "order_completed")
        .when(status == "CANCELED", "order_cancelled")
        .otherwise("order_placed")
    )
    latest_orders = orders.orderBy(F.desc_nulls_last("order_date"), F.desc("order_id")).limit(5).select(
        F.lit("order").alias("source"),
        order_kind.alias("activity_type"),
        F.format_string("Order #%d %s (%s)", F.col("order_id"), F.lower(status), F.date_format("order_date", "MMM dd, HH:mm")).alias("message"),
        F.col("order_date").alias("event_time"),
        F.lit(1).alias("source_rank"),
    )
    latest_runs = run_log.orderBy(F.desc("started_at"), F.desc("run_id")).limit(3).select(
        F.lit("load").alias("source"),
        F.concat(F.lit("load_"), F.lower(F.col("status"))).alias("activity_type"),
        F.format_string("Load run %s %s: %d lines loaded", F.col("run_id"), F.lower(F.col("status")), F.coalesce(F.col("lines_loaded"), F.lit(0))).alias("message"),
        F.coalesce(F.col("finished_at"), F.col("started_at")).alias("event_time"),
        F.lit(2).alias("source_rank"),
    )
    critical = (
        inventory.filter(F.col("stock_level") <= F.col("safety_stock"))
        .orderBy("stock_level", "inventory_id")
        .limit(3)
        .join(products.select("product_id", "product_name"), "product_id", "left")
        .select(
            F.lit("stock").alias("source"),
            F.lit("stock_alert").alias("activity_type"),
            F.format_string("Critical stock: %s has %d units left", F.coalesce(F.col("product_name"), F.col("product_id").cast("string")), F.col("stock_level")).alias("message"),
            F.lit(None).cast("timestamp_ntz").alias("event_time"),
            F.lit(3).alias("source_rank"),
        )
    )
    feed = latest_orders.unionByName(latest_runs).unionByName(critical)
    return feed.orderBy(F.desc_nulls_last("event_time"), "source_rank", "message").limit(n)
