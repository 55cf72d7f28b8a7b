"""Sales, delivery and risk analytics over the order fact.

Every operator aggregates the fact first (partial aggregation in each task,
so hot products or customers never gather in one task) and joins dimension
attributes to the small aggregated result where the grouping key allows it.
Dimensions whose size is bounded by construction (registries of suppliers
and warehouses, shipping combinations, calendar days) are broadcast; the
customer and product dimensions grow with the data and are left to the
optimizer's size-checked join choice.

Each operator has reference SQL (DuckDB dialect, over the views of
``star_sql.STAR_CTES``) stating the same result independently.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import count_when, decimal_pct, mean_half_up, money, money_sum, pct, half_up_ratio
from cargolens.operators.star_sql import STAR_CTES, mean_half_up as sql_mean, pct as sql_pct, half_up as sql_half_up

CURRENCY = "INR"


def delay_col() -> Column:
    return F.col("delivery_delay")


def bounded(df: DataFrame) -> DataFrame:
    """Broadcast a dimension whose row count is bounded by construction.

    Only for shipping combinations (modes x statuses x day counts) and
    calendar days.
    """
    return F.broadcast(df)


def _lines() -> Column:
    return F.count(F.lit(1)).cast("long")


def _risk_counts() -> list[Column]:
    return [
        count_when(F.col("risk_level") == "High").alias("high_lines"),
        count_when(F.col("risk_level") == "Medium").alias("medium_lines"),
        count_when(F.col("risk_level") == "Low").alias("low_lines"),
    ]


def _with_period(fact: DataFrame, dim_date: DataFrame, year: int | None, month: int | None) -> DataFrame:
    """Fact rows of an optional year and month, with calendar attributes.

    The filters hit the fact's year/month partition columns, so only the
    matching partitions are read.
    """
    if year is not None:
        fact = fact.filter(F.col("year") == year)
    if month is not None:
        fact = fact.filter(F.col("month") == month)
    dates = dim_date.select("date_id", F.col("year").alias("d_year"), F.col("month").alias("d_month"), "month_name", "quarter")
    return fact.join(bounded(dates), "date_id")


def _period_filter_sql(year, month) -> str:
    conds = ["TRUE"]
    if year is not None:
        conds.append(f"d.year = {int(year)}")
    if month is not None:
        conds.append(f"d.month = {int(month)}")
    return " AND ".join(conds)


# ---------------------------------------------------------------- supplier delay ranking


def supplier_delay_ranking(fact: DataFrame, dim_supplier: DataFrame, n: int = 10) -> DataFrame:
    per_supplier = fact.groupBy("supplier_id").agg(
        _lines().alias("total_lines"),
        mean_half_up(delay_col()).alias("avg_delay"),
        count_when(delay_col() > 0).alias("delayed_lines"),
    )
    return (
        per_supplier.join(dim_supplier, "supplier_id")
        .select(
            "supplier_id",
            "supplier_name",
            F.col("supplier_rating").cast("double").alias("supplier_rating"),
            "total_lines",
            "avg_delay",
            "delayed_lines",
            pct(F.col("delayed_lines"), F.col("total_lines")).alias("delay_rate_pct"),
        )
        .orderBy(F.desc_nulls_last("avg_delay"), F.asc("supplier_id"))
        .limit(n)
    )


def supplier_delay_ranking_sql(n: int = 10) -> str:
    return STAR_CTES + f"""
SELECT s.supplier_id, s.supplier_name, CAST(s.supplier_rating AS DOUBLE) AS supplier_rating,
  count(*) AS total_lines, {sql_mean('f.delivery_delay')} AS avg_delay,
  count(*) FILTER (WHERE f.delivery_delay > 0) AS delayed_lines,
  {sql_pct('count(*) FILTER (WHERE f.delivery_delay > 0)', 'count(*)')} AS delay_rate_pct
FROM fact f JOIN dim_supplier s ON s.supplier_id = f.supplier_id
GROUP BY s.supplier_id, s.supplier_name, s.supplier_rating
ORDER BY avg_delay DESC NULLS LAST, s.supplier_id LIMIT {n}
"""


# ---------------------------------------------------------------- monthly / yearly


def monthly_sales_trend(fact: DataFrame, dim_date: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    rows = _with_period(fact, dim_date, year, month)
    return rows.groupBy(F.col("d_year").alias("year"), F.col("d_month").alias("month"), "month_name", "quarter").agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        money_sum(F.col("sales")).alias("revenue"),
        money_sum(F.col("profit")).alias("profit"),
        decimal_pct(F.sum("profit"), F.sum("sales")).alias("margin_pct"),
        mean_half_up(delay_col()).alias("avg_delay"),
        count_when(delay_col() > 0).alias("delayed_lines"),
    )


def monthly_sales_trend_sql(year=None, month=None) -> str:
    return STAR_CTES + f"""
SELECT d.year, d.month, d.month_name, d.quarter, count(DISTINCT f.order_id) AS total_orders,
  CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales) AS DOUBLE) AS revenue,
  CAST(sum(f.profit) AS DOUBLE) AS profit, round(100 * sum(f.profit) / nullif(sum(f.sales), 0), 2) AS margin_pct,
  {sql_mean('f.delivery_delay')} AS avg_delay, count(*) FILTER (WHERE f.delivery_delay > 0) AS delayed_lines
FROM fact f JOIN dim_date d ON d.date_id = f.date_id
WHERE {_period_filter_sql(year, month)}
GROUP BY d.year, d.month, d.month_name, d.quarter
"""


def yearly_summary(fact: DataFrame, dim_date: DataFrame, year: int | None = None) -> DataFrame:
    rows = _with_period(fact, dim_date, year, None)
    return rows.groupBy(F.col("d_year").alias("year")).agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        money_sum(F.col("sales")).alias("revenue"),
        money_sum(F.col("profit")).alias("profit"),
        decimal_pct(F.sum("profit"), F.sum("sales")).alias("margin_pct"),
        mean_half_up(delay_col()).alias("avg_delay"),
        *_risk_counts(),
    )


RISK_COUNTS_SQL = (
    "count(*) FILTER (WHERE f.risk_level = 'High') AS high_lines, "
    "count(*) FILTER (WHERE f.risk_level = 'Medium') AS medium_lines, "
    "count(*) FILTER (WHERE f.risk_level = 'Low') AS low_lines"
)


def yearly_summary_sql(year=None) -> str:
    return STAR_CTES + f"""
SELECT d.year, count(DISTINCT f.order_id) AS total_orders, CAST(sum(f.quantity) AS BIGINT) AS units,
  CAST(sum(f.sales) AS DOUBLE) AS revenue, CAST(sum(f.profit) AS DOUBLE) AS profit,
  round(100 * sum(f.profit) / nullif(sum(f.sales), 0), 2) AS margin_pct,
  {sql_mean('f.delivery_delay')} AS avg_delay, {RISK_COUNTS_SQL}
FROM fact f JOIN dim_date d ON d.date_id = f.date_id
WHERE {_period_filter_sql(year, None)}
GROUP BY d.year
"""


def monthly_order_delays(fact: DataFrame, dim_date: DataFrame, n: int = 24) -> DataFrame:
    """The first ``n`` months with their orders, those with a delayed line and those with one in time.

    Lines are summed per order and month first, so each order counts once and
    no line is copied for the three counts.
    """
    period = [F.col("d_year").alias("year"), F.col("d_month").alias("month"), "month_name", "quarter"]
    orders = _with_period(fact, dim_date, None, None).groupBy(*period, "order_id").agg(
        F.max(delay_col() > 0).alias("late"), F.max(delay_col() <= 0).alias("in_time"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
    )
    known = F.col("order_id").isNotNull()
    return (
        orders.groupBy("year", "month", "month_name", "quarter")
        .agg(
            F.count("order_id").cast("long").alias("total_orders"),
            count_when(F.col("late") & known).alias("delayed_orders"),
            count_when(F.col("in_time") & known).alias("delivered_orders"),
            money_sum(F.col("sales")).alias("revenue"),
            money_sum(F.col("profit")).alias("profit"),
        )
        .orderBy("year", "month")
        .limit(n)
    )


def monthly_order_delays_sql(n: int = 24) -> str:
    return STAR_CTES + f"""
SELECT d.year, d.month, d.month_name, d.quarter, count(DISTINCT f.order_id) AS total_orders,
  count(DISTINCT CASE WHEN f.delivery_delay > 0 THEN f.order_id END) AS delayed_orders,
  count(DISTINCT CASE WHEN f.delivery_delay <= 0 THEN f.order_id END) AS delivered_orders,
  CAST(sum(f.sales) AS DOUBLE) AS revenue, CAST(sum(f.profit) AS DOUBLE) AS profit
FROM fact f JOIN dim_date d ON d.date_id = f.date_id
GROUP BY d.year, d.month, d.month_name, d.quarter
ORDER BY d.year, d.month LIMIT {n}
"""


def monthly_risk_distribution(fact: DataFrame, dim_date: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    rows = _with_period(fact, dim_date, year, month)
    return rows.groupBy("risk_level").agg(_lines().alias("line_count"), money_sum(F.col("sales")).alias("revenue"))


def monthly_risk_distribution_sql(year=None, month=None) -> str:
    return STAR_CTES + f"""
SELECT f.risk_level, count(*) AS line_count, CAST(sum(f.sales) AS DOUBLE) AS revenue
FROM fact f JOIN dim_date d ON d.date_id = f.date_id
WHERE {_period_filter_sql(year, month)}
GROUP BY f.risk_level
"""


# ---------------------------------------------------------------- segment / mode


def segment_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer segment: distinct orders, money, margin and average delay.

    Money is first summed per customer, so only a reduced table meets the
    customer dimension. Orders are counted once per segment, also when their
    lines name several of its customers.
    """
    d = delay_col()
    per_customer = fact.groupBy("customer_id").agg(
        F.sum("sales").alias("_sales"),
        F.sum("profit").alias("_profit"),
        F.sum(d).alias("_delay_sum"),
        F.count(d).alias("_delay_n"),
    )
    segments = dim_customer.select("customer_id", "customer_segment")
    rows = per_customer.join(segments, "customer_id")
    orders = fact.select("customer_id", "order_id").distinct().join(segments, "customer_id").select("customer_segment", "order_id").distinct()
    orders = orders.groupBy(F.col("customer_segment").alias("_segment")).agg(F.count("order_id").alias("total_orders"))
    seg = rows.groupBy("customer_segment").agg(
        F.sum("_sales").alias("_sales"),
        F.sum("_profit").alias("_profit"),
        F.sum("_delay_sum").alias("_delay_sum"),
        F.sum("_delay_n").alias("_delay_n"),
    )
    return seg.join(orders, F.col("customer_segment").eqNullSafe(F.col("_segment"))).select(
        "customer_segment", "total_orders",
        F.col("_sales").cast("double").alias("revenue"),
        F.col("_profit").cast("double").alias("profit"),
        decimal_pct(F.col("_profit"), F.col("_sales")).alias("margin_pct"),
        half_up_ratio(F.col("_delay_sum"), F.col("_delay_n"), 2).alias("avg_delay"),
    )


SEGMENT_REVENUE_SQL = STAR_CTES + f"""
SELECT c.customer_segment, count(DISTINCT f.order_id) AS total_orders,
  CAST(sum(f.sales) AS DOUBLE) AS revenue, CAST(sum(f.profit) AS DOUBLE) AS profit,
  round(100 * sum(f.profit) / nullif(sum(f.sales), 0), 2) AS margin_pct, {sql_mean('f.delivery_delay')} AS avg_delay
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id
GROUP BY c.customer_segment
"""


def _mode_stats(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Per shipping mode: line, delay, money and on-time measures shared by the mode reports."""
    rows = fact.join(bounded(dim_shipping.select("shipping_id", "shipping_mode")), "shipping_id")
    return rows.groupBy("shipping_mode").agg(
        _lines().alias("lines"),
        count_when(delay_col() > 0).alias("late"),
        count_when(delay_col() <= 0).alias("on_time"),
        mean_half_up(delay_col()).alias("avg_delay"),
        mean_half_up(F.when(delay_col() > 0, delay_col())).alias("avg_late_delay"),
        F.avg(delay_col()).alias("mean_delay"),
        F.sum("sales").alias("sales_sum"),
        F.sum("profit").alias("profit_sum"),
    )


MODE_FROM_SQL = "FROM fact f JOIN dim_shipping s ON s.shipping_id = f.shipping_id GROUP BY s.shipping_mode"


def delivery_by_mode(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    m = _mode_stats(fact, dim_shipping)
    return m.select(
        "shipping_mode",
        F.col("lines").alias("total_shipments"),
        F.col("late").alias("delayed_shipments"),
        pct(F.col("late"), F.col("lines")).alias("delay_rate_pct"),
        "avg_delay",
        F.col("sales_sum").cast("double").alias("revenue"),
        F.col("profit_sum").cast("double").alias("profit"),
    )


DELIVERY_BY_MODE_SQL = STAR_CTES + f"""
SELECT s.shipping_mode, count(*) AS total_shipments, count(*) FILTER (WHERE f.delivery_delay > 0) AS delayed_shipments,
  {sql_pct('count(*) FILTER (WHERE f.delivery_delay > 0)', 'count(*)')} AS delay_rate_pct,
  {sql_mean('f.delivery_delay')} AS avg_delay, CAST(sum(f.sales) AS DOUBLE) AS revenue, CAST(sum(f.profit) AS DOUBLE) AS profit
{MODE_FROM_SQL}
"""


def delay_summary_by_mode(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    m = _mode_stats(fact, dim_shipping)
    return m.select(
        "shipping_mode",
        F.col("lines").alias("total_lines"),
        F.col("late").alias("late_lines"),
        pct(F.col("late"), F.col("lines")).alias("late_rate_pct"),
        F.col("avg_late_delay"),
    ).orderBy(F.desc_nulls_last("late_rate_pct"), "shipping_mode")


DELAY_SUMMARY_BY_MODE_SQL = STAR_CTES + f"""
SELECT s.shipping_mode, count(*) AS total_lines, count(*) FILTER (WHERE f.delivery_delay > 0) AS late_lines,
  {sql_pct('count(*) FILTER (WHERE f.delivery_delay > 0)', 'count(*)')} AS late_rate_pct,
  {sql_mean('CASE WHEN f.delivery_delay > 0 THEN f.delivery_delay END')} AS avg_late_delay
{MODE_FROM_SQL}
ORDER BY late_rate_pct DESC, s.shipping_mode
"""


def late_by_mode_status(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    rows = fact.filter(delay_col() > 0).join(bounded(dim_shipping.select("shipping_id", "shipping_mode", "delivery_status")), "shipping_id")
    return rows.groupBy("shipping_mode", "delivery_status").agg(
        _lines().alias("line_count"),
        money_sum(F.col("sales")).alias("revenue_impacted"),
        mean_half_up(delay_col()).alias("avg_delay"),
    )


LATE_BY_MODE_STATUS_SQL = STAR_CTES + f"""
SELECT s.shipping_mode, s.delivery_status, count(*) AS line_count, CAST(sum(f.sales) AS DOUBLE) AS revenue_impacted,
  {sql_mean('f.delivery_delay')} AS avg_delay
FROM fact f JOIN dim_shipping s ON s.shipping_id = f.shipping_id
WHERE f.delivery_delay > 0
GROUP BY s.shipping_mode, s.delivery_status
"""


def delay_percentiles_approx(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Approximate delay percentiles per mode (bounded-memory sketch, values that occur in the data)."""
    rows = fact.filter(delay_col().isNotNull()).join(bounded(dim_shipping.select("shipping_id", "shipping_mode")), "shipping_id")
    q = F.percentile_approx(delay_col(), [0.5, 0.9, 0.95, 0.99], 10000)
    out = rows.groupBy("shipping_mode").agg(F.count(delay_col()).cast("long").alias("lines"), q.alias("q"))
    return out.select(
        "shipping_mode", "lines",
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p95", "p99"])],
    )


# ---------------------------------------------------------------- line listings


def high_risk_lines(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_shipping: DataFrame, dim_date: DataFrame) -> DataFrame:
    high = fact.filter(F.col("risk_level") == "High")
    rows = (
        high.join(dim_customer.select("customer_id", "customer_fname", "customer_lname", "customer_segment"), "customer_id")
        .join(dim_product.select("product_id", "product_name", "product_category_name"), "product_id")
        .join(bounded(dim_shipping.select("shipping_id", "shipping_mode")), "shipping_id")
        .join(bounded(dim_date.select("date_id", "full_date")), "date_id")
    )
    return rows.select(
        "fact_id", "order_id", "customer_fname", "customer_lname", "customer_segment", "product_name",
        "product_category_name", "shipping_mode",
        F.col("sales").cast("double").alias("sales"),
        F.col("profit").cast("double").alias("profit"),
        delay_col().alias("delay_days"),
        F.col("full_date").alias("order_date"),
    ).orderBy("profit", "fact_id")


HIGH_RISK_LINES_SQL = STAR_CTES + """
SELECT f.fact_id, f.order_id, c.customer_fname, c.customer_lname, c.customer_segment, p.product_name,
  p.product_category_name, s.shipping_mode, CAST(f.sales AS DOUBLE) AS sales, CAST(f.profit AS DOUBLE) AS profit,
  f.delivery_delay AS delay_days, d.full_date AS order_date
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id JOIN dim_product p ON p.product_id = f.product_id
  JOIN dim_shipping s ON s.shipping_id = f.shipping_id JOIN dim_date d ON d.date_id = f.date_id
WHERE f.risk_level = 'High'
ORDER BY f.profit, f.fact_id
"""


def _line_context(top: DataFrame, dim_customer, dim_product, dim_supplier, dim_warehouse, dim_shipping) -> DataFrame:
    """Attach names to a handful of already-selected fact lines."""
    return (
        top.join(dim_customer.select("customer_id", "customer_fname", "customer_lname"), "customer_id")
        .join(dim_product.select("product_id", "product_name"), "product_id")
        .join(dim_supplier.select("supplier_id", "supplier_name"), "supplier_id")
        .join(dim_warehouse.select("warehouse_id", "warehouse_name"), "warehouse_id")
        .join(bounded(dim_shipping.select("shipping_id", "shipping_mode")), "shipping_id")
        .withColumn("customer_name", F.concat(F.col("customer_fname"), F.lit(" "), F.col("customer_lname")))
    )


def late_deliveries_top(fact, dim_customer, dim_product, dim_supplier, dim_warehouse, dim_shipping, n: int = 20) -> DataFrame:
    """The n most delayed lines; the top-n is taken on the fact before any join."""
    top = fact.filter(delay_col() > 0).orderBy(F.desc("delivery_delay"), F.asc("fact_id")).limit(n)
    rows = _line_context(top, dim_customer, dim_product, dim_supplier, dim_warehouse, dim_shipping)
    return rows.select(
        "fact_id", "order_id", "customer_name", "product_name", "supplier_name", "warehouse_name", "shipping_mode",
        delay_col().alias("delay_days"), "risk_level", F.col("sales").cast("double").alias("sales"),
    ).orderBy(F.desc("delay_days"), "fact_id")


LINE_CONTEXT_SQL = """
FROM fact f JOIN dim_customer c ON c.customer_id = f.customer_id JOIN dim_product p ON p.product_id = f.product_id
  JOIN dim_supplier su ON su.supplier_id = f.supplier_id JOIN dim_warehouse w ON w.warehouse_id = f.warehouse_id
  JOIN dim_shipping s ON s.shipping_id = f.shipping_id
"""


def late_deliveries_top_sql(n: int = 20) -> str:
    return STAR_CTES + f"""
SELECT f.fact_id, f.order_id, c.customer_fname || ' ' || c.customer_lname AS customer_name, p.product_name,
  su.supplier_name, w.warehouse_name, s.shipping_mode, f.delivery_delay AS delay_days, f.risk_level,
  CAST(f.sales AS DOUBLE) AS sales
{LINE_CONTEXT_SQL}
WHERE f.delivery_delay > 0
ORDER BY f.delivery_delay DESC, f.fact_id LIMIT {n}
"""


def critical_late_shipments(fact, dim_customer, dim_product, dim_supplier, dim_warehouse, dim_shipping, n: int = 30) -> DataFrame:
    top = (
        fact.filter((F.col("risk_level") == "High") & (delay_col() > 0))
        .orderBy(F.desc("delivery_delay"), F.asc("profit"), F.asc("fact_id"))
        .limit(n)
    )
    rows = _line_context(top, dim_customer, dim_product, dim_supplier, dim_warehouse, dim_shipping)
    return rows.select(
        "fact_id", "order_id", "customer_name", "product_name", "supplier_name", "warehouse_name", "shipping_mode",
        delay_col().alias("delay_days"), F.col("sales").cast("double").alias("sales"), F.col("profit").cast("double").alias("profit"),
    ).orderBy(F.desc("delay_days"), "profit", "fact_id")


def critical_late_shipments_sql(n: int = 30) -> str:
    return STAR_CTES + f"""
SELECT f.fact_id, f.order_id, c.customer_fname || ' ' || c.customer_lname AS customer_name, p.product_name,
  su.supplier_name, w.warehouse_name, s.shipping_mode, f.delivery_delay AS delay_days,
  CAST(f.sales AS DOUBLE) AS sales, CAST(f.profit AS DOUBLE) AS profit
{LINE_CONTEXT_SQL}
WHERE f.risk_level = 'High' AND f.delivery_delay > 0
ORDER BY f.delivery_delay DESC, f.profit, f.fact_id LIMIT {n}
"""


# ---------------------------------------------------------------- products


def _product_stats(fact: DataFrame) -> DataFrame:
    return fact.groupBy("product_id").agg(
        _lines().alias("total_lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum("sales").alias("sales_sum"),
        F.sum("profit").alias("profit_sum"),
        count_when(F.col("risk_level") == "High").alias("high_lines"),
    )


def top_revenue_products(fact: DataFrame, dim_product: DataFrame, n: int = 20, year: int | None = None) -> DataFrame:
    if year is not None:
        fact = fact.filter(F.col("year") == year)
    stats = _product_stats(fact)
    top = stats.orderBy(F.desc_nulls_last("sales_sum"), F.asc("product_id")).limit(n)
    rows = top.join(dim_product.select("product_id", "product_name", "product_category_name", "product_price"), "product_id")
    return rows.select(
        "product_id", "product_name", "product_category_name",
        F.col("product_price").cast("double").alias("product_price"),
        "total_lines", "units",
        F.col("sales_sum").cast("double").alias("revenue"),
        F.col("profit_sum").cast("double").alias("profit"),
        decimal_pct(F.col("profit_sum"), F.col("sales_sum")).alias("margin_pct"),
        "high_lines",
        pct(F.col("high_lines"), F.col("total_lines")).alias("risk_rate_pct"),
    ).orderBy(F.desc_nulls_last("revenue"), "product_id")


def top_revenue_products_sql(n: int = 20, year=None) -> str:
    where = "TRUE" if year is None else f"d.year = {int(year)}"
    return STAR_CTES + f"""
SELECT p.product_id, p.product_name, p.product_category_name, CAST(p.product_price AS DOUBLE) AS product_price,
  count(*) AS total_lines, CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.sales) AS DOUBLE) AS revenue,
  CAST(sum(f.profit) AS DOUBLE) AS profit, round(100 * sum(f.profit) / nullif(sum(f.sales), 0), 2) AS margin_pct,
  count(*) FILTER (WHERE f.risk_level = 'High') AS high_lines,
  {sql_pct("count(*) FILTER (WHERE f.risk_level = 'High')", 'count(*)')} AS risk_rate_pct
FROM fact f JOIN dim_product p ON p.product_id = f.product_id JOIN dim_date d ON d.date_id = f.date_id
WHERE {where}
GROUP BY p.product_id, p.product_name, p.product_category_name, p.product_price
ORDER BY sum(f.sales) DESC NULLS LAST, p.product_id LIMIT {n}
"""


def high_risk_products(fact: DataFrame, dim_product: DataFrame, n: int = 20) -> DataFrame:
    stats = _product_stats(fact).withColumn("risk_rate_pct", pct(F.col("high_lines"), F.col("total_lines")))
    top = stats.filter(F.col("risk_rate_pct") > 0).orderBy(F.desc("risk_rate_pct"), F.desc("total_lines"), F.asc("product_id")).limit(n)
    rows = top.join(dim_product.select("product_id", "product_name", "product_category_name", "product_price"), "product_id")
    return rows.select(
        "product_id", "product_name", F.col("product_category_name").alias("category"),
        F.col("product_price").cast("double").alias("price"), "total_lines", "high_lines", "risk_rate_pct",
    ).orderBy(F.desc("risk_rate_pct"), F.desc("total_lines"), "product_id")


def high_risk_products_sql(n: int = 20) -> str:
    rate = sql_pct("count(*) FILTER (WHERE f.risk_level = 'High')", "count(*)")
    return STAR_CTES + f"""
SELECT * FROM (
  SELECT p.product_id, p.product_name, p.product_category_name AS category, CAST(p.product_price AS DOUBLE) AS price,
    count(*) AS total_lines, count(*) FILTER (WHERE f.risk_level = 'High') AS high_lines, {rate} AS risk_rate_pct
  FROM fact f JOIN dim_product p ON p.product_id = f.product_id
  GROUP BY p.product_id, p.product_name, p.product_category_name, p.product_price
) WHERE risk_rate_pct > 0
ORDER BY risk_rate_pct DESC, total_lines DESC, product_id LIMIT {n}
"""


def cost_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    per_product = fact.groupBy("product_id").agg(F.sum(F.col("sales") - F.col("profit")).alias("cost"))
    rows = per_product.join(dim_product.select("product_id", "product_category_name"), "product_id")
    return (
        rows.groupBy(F.col("product_category_name").alias("category"))
        .agg(F.sum("cost").cast("double").alias("total_cost"))
        .withColumn("currency", F.lit(CURRENCY))
        .orderBy(F.desc_nulls_last("total_cost"), "category")
    )


COST_BY_CATEGORY_SQL = STAR_CTES + """
SELECT p.product_category_name AS category, CAST(sum(f.sales - f.profit) AS DOUBLE) AS total_cost, 'INR' AS currency
FROM fact f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY p.product_category_name ORDER BY total_cost DESC NULLS LAST, category
"""


def cost_by_warehouse_city(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    per_wh = fact.groupBy("warehouse_id").agg(F.sum(F.col("sales") - F.col("profit")).alias("cost"))
    rows = per_wh.join(dim_warehouse.select("warehouse_id", "warehouse_city"), "warehouse_id")
    return (
        rows.groupBy(F.col("warehouse_city").alias("region"))
        .agg(F.sum("cost").cast("double").alias("total_cost"))
        .withColumn("currency", F.lit(CURRENCY))
        .orderBy(F.desc_nulls_last("total_cost"), "region")
    )


COST_BY_WAREHOUSE_CITY_SQL = STAR_CTES + """
SELECT w.warehouse_city AS region, CAST(sum(f.sales - f.profit) AS DOUBLE) AS total_cost, 'INR' AS currency
FROM fact f JOIN dim_warehouse w ON w.warehouse_id = f.warehouse_id
GROUP BY w.warehouse_city ORDER BY total_cost DESC NULLS LAST, region
"""


# ---------------------------------------------------------------- headline figures


def line_sums() -> list[Column]:
    """The headline figures that are plain sums and counts of fact lines, in a form that ``merged_sums`` can add up."""
    delay = delay_col()
    return [
        _lines().alias("total_lines"), F.sum(F.col("quantity").cast("long")).alias("units"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.sum(delay.cast("long")).alias("delay_days"), F.count(delay).alias("delays"), count_when(delay > 0).alias("delayed_lines"), *_risk_counts(),
    ]


def merged_sums() -> list[Column]:
    """Aggregates that add up rows of ``line_sums``; counts over no rows are 0."""
    counts = ("total_lines", "delays", "delayed_lines", "high_lines", "medium_lines", "low_lines")
    return [*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts], *[F.sum(c).alias(c) for c in ("units", "sales", "profit", "delay_days")]]


def headline_figures(row: DataFrame) -> DataFrame:
    """Headline figures from one row with all merged sums and distinct counts."""
    figures = {"revenue": money(F.col("sales")), "profit": money(F.col("profit")), "avg_delay": half_up_ratio(F.col("delay_days"), F.col("delays"), 2)}
    score = _risk_score(F.col("high_lines"), F.col("medium_lines"), F.col("total_orders"))
    return row.select(*[figures.get(c, F.col(c)).alias(c) for c in KPI_COLUMNS], score.alias("risk_score"))


def _risk_score(high: Column, medium: Column, orders: Column) -> Column:
    """(high + 0.5 * medium) / orders * 10, half up to one decimal (exact)."""
    return half_up_ratio((high * 2 + medium) * 10, orders * 2, 1)


KPI_COLUMNS = [
    "total_orders", "total_customers", "total_suppliers", "total_warehouses", "total_lines", "units", "revenue",
    "profit", "avg_delay", "delayed_lines", "high_lines", "medium_lines", "low_lines",
]


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Headline figures.

    Orders and customers are counted by scans of their own column, where one
    aggregate for all figures would copy each line once per id. Suppliers and
    warehouses come from the sums per pair of them, bounded by the registries.
    """
    partners = fact.groupBy("supplier_id", "warehouse_id").agg(*line_sums())
    listed = [F.size(F.collect_set(f"{name}_id")).cast("long").alias(f"total_{name}s") for name in ("supplier", "warehouse")]
    ids = [fact.select(f"{name}_id").distinct().agg(F.count(f"{name}_id").cast("long").alias(f"total_{name}s")) for name in ("order", "customer")]
    return headline_figures(reduce(DataFrame.crossJoin, ids, partners.agg(*merged_sums(), *listed)))


# Sketches with 2^14 registers: a standard error below 1 %, 16 KB each.
SKETCH_BITS = 14


def month_summaries(fact: DataFrame) -> DataFrame:
    """One row per ``part`` of the fact: its sums, sketches of its orders and customers, and its suppliers and warehouses.

    Rows of any parts can be merged. Lists of suppliers and warehouses are
    bounded by their registries.
    """
    return fact.groupBy("part").agg(
        *line_sums(),
        F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        F.collect_set("supplier_id").alias("suppliers"), F.collect_set("warehouse_id").alias("warehouses"),
    )


def kpi_summary_approx(summaries: DataFrame) -> DataFrame:
    """Headline figures merged from ``month_summaries``; orders and customers are estimates, all else is exact."""
    estimates = [F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("long").alias(f"total_{c}") for c in ("orders", "customers")]
    listed = [F.size(F.array_distinct(F.flatten(F.collect_set(c)))).cast("long").alias(f"total_{c}") for c in ("suppliers", "warehouses")]
    return headline_figures(summaries.agg(*merged_sums(), *estimates, *listed)).drop("delayed_lines")


KPI_SUMMARY_SQL = STAR_CTES + f"""
SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
  count(DISTINCT supplier_id) AS total_suppliers, count(DISTINCT warehouse_id) AS total_warehouses,
  count(*) AS total_lines, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales) AS DOUBLE) AS revenue,
  CAST(sum(profit) AS DOUBLE) AS profit, {sql_mean('delivery_delay')} AS avg_delay,
  count(*) FILTER (WHERE delivery_delay > 0) AS delayed_lines,
  count(*) FILTER (WHERE risk_level = 'High') AS high_lines, count(*) FILTER (WHERE risk_level = 'Medium') AS medium_lines,
  count(*) FILTER (WHERE risk_level = 'Low') AS low_lines,
  {sql_half_up("(2 * count(*) FILTER (WHERE risk_level = 'High') + count(*) FILTER (WHERE risk_level = 'Medium')) * 10", '2 * count(DISTINCT order_id)', 1)} AS risk_score
FROM fact
"""


def risk_distribution(fact: DataFrame) -> DataFrame:
    per_level = fact.groupBy("risk_level").agg(
        _lines().alias("total_lines"),
        money_sum(F.col("sales")).alias("revenue"),
        money_sum(F.col("profit")).alias("profit"),
        mean_half_up(delay_col()).alias("avg_delay"),
    )
    # At most three rows: the total over them is a window on a bounded set.
    total = F.sum("total_lines").over(Window.partitionBy())
    rank = F.when(F.col("risk_level") == "High", 1).when(F.col("risk_level") == "Medium", 2).otherwise(3)
    return per_level.select(
        "risk_level",
        rank.alias("rank_order"),
        "total_lines", "revenue", "profit", "avg_delay",
        pct(F.col("total_lines"), total).alias("pct_of_total"),
        half_up_ratio(F.col("total_lines") * 100, total, 0).cast("int").alias("whole_pct"),
    ).orderBy("rank_order")


RISK_DISTRIBUTION_SQL = STAR_CTES + f"""
SELECT risk_level, CASE risk_level WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END AS rank_order,
  count(*) AS total_lines, CAST(sum(sales) AS DOUBLE) AS revenue, CAST(sum(profit) AS DOUBLE) AS profit,
  {sql_mean('delivery_delay')} AS avg_delay,
  {sql_pct('count(*)', '(SELECT count(*) FROM fact)')} AS pct_of_total,
  CAST({sql_pct('count(*)', '(SELECT count(*) FROM fact)', 0)} AS INTEGER) AS whole_pct
FROM fact GROUP BY risk_level ORDER BY rank_order
"""


def overall_risk_summary(fact: DataFrame, inventory: DataFrame) -> DataFrame:
    totals = fact.agg(
        _lines().alias("total_records"),
        count_when(F.col("risk_level") == "High").alias("high_risk"),
        count_when(F.col("risk_level") == "Medium").alias("medium_risk"),
        count_when(F.col("risk_level") == "Low").alias("low_risk"),
        mean_half_up(delay_col()).alias("avg_delivery_delay"),
        count_when(delay_col() > 0).alias("total_delayed"),
    )
    critical = inventory.agg(count_when(F.col("stock_level") <= F.col("safety_stock")).alias("inventory_critical_items"))
    return totals.crossJoin(critical)


OVERALL_RISK_SUMMARY_SQL = STAR_CTES + f"""
SELECT count(*) AS total_records, count(*) FILTER (WHERE risk_level = 'High') AS high_risk,
  count(*) FILTER (WHERE risk_level = 'Medium') AS medium_risk, count(*) FILTER (WHERE risk_level = 'Low') AS low_risk,
  {sql_mean('delivery_delay')} AS avg_delivery_delay, count(*) FILTER (WHERE delivery_delay > 0) AS total_delayed,
  (SELECT count(*) FROM inventory WHERE stock_level <= safety_stock) AS inventory_critical_items
FROM fact
"""


def report_summary_stats(fact: DataFrame) -> DataFrame:
    """Summary block of the printed report: distinct orders, items, money, average delay and risk counts."""
    return fact.agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.sum(F.col("quantity").cast("long")).alias("total_items"),
        money_sum(F.col("sales")).alias("revenue"),
        money_sum(F.col("profit")).alias("profit"),
        mean_half_up(delay_col()).alias("avg_delay"),
        *[c for c in _risk_counts()],
    ).withColumnRenamed("high_lines", "high_risk_count").withColumnRenamed("medium_lines", "med_risk_count").withColumnRenamed(
        "low_lines", "low_risk_count"
    )


REPORT_SUMMARY_STATS_SQL = STAR_CTES + f"""
SELECT count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_items,
  CAST(sum(sales) AS DOUBLE) AS revenue, CAST(sum(profit) AS DOUBLE) AS profit, {sql_mean('delivery_delay')} AS avg_delay,
  count(*) FILTER (WHERE risk_level = 'High') AS high_risk_count, count(*) FILTER (WHERE risk_level = 'Medium') AS med_risk_count,
  count(*) FILTER (WHERE risk_level = 'Low') AS low_risk_count
FROM fact
"""
