"""Supplier, warehouse and shipping-mode scorecards, scores, tiers and recommendations.

Every scorecard aggregates the fact per partner first, then left-joins the
small aggregate to the partner list so partners without lines still appear.
Scores and labels are column expressions in the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import count_when, decimal_pct, mean_half_up, pct
from cargolens.operators.analytics import CURRENCY, MODE_FROM_SQL, delay_col, _mode_stats
from cargolens.operators.star_sql import STAR_CTES, mean_half_up as sql_mean, pct as sql_pct


def partner_stats(fact: DataFrame, key: str) -> DataFrame:
    """Per supplier or warehouse: the line, delay, risk and money measures all scorecards use."""
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).cast("long").alias("total_lines"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.sum("sales").alias("sales_sum"),
        F.sum("profit").alias("profit_sum"),
        mean_half_up(delay_col()).alias("avg_delay"),
        F.avg(delay_col()).alias("mean_delay"),
        count_when(delay_col() > 0).alias("delayed_lines"),
        count_when(delay_col() <= 0).alias("on_time_lines"),
        count_when(F.col("risk_level") == "High").alias("high_lines"),
        count_when(F.col("risk_level") == "Medium").alias("medium_lines"),
        count_when(F.col("risk_level") == "Low").alias("low_lines"),
    )


def _partners(partners: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Partner list left-joined to its line measures; counts are 0 for partners without lines."""
    stats = partner_stats(fact, key)
    joined = partners.join(stats, key, "left")
    for c in ["total_lines", "units", "delayed_lines", "on_time_lines", "high_lines", "medium_lines", "low_lines"]:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("long")))
    return joined


PARTNER_SQL = """
  count(f.fact_id) AS total_lines, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
  sum(f.sales) AS sales_sum, sum(f.profit) AS profit_sum, avg(f.delivery_delay) AS mean_delay,
  count(f.fact_id) FILTER (WHERE f.delivery_delay > 0) AS delayed_lines,
  count(f.fact_id) FILTER (WHERE f.delivery_delay <= 0) AS on_time_lines,
  count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines,
  count(f.fact_id) FILTER (WHERE f.risk_level = 'Medium') AS medium_lines,
  count(f.fact_id) FILTER (WHERE f.risk_level = 'Low') AS low_lines,
"""


def _rating(col: str = "supplier_rating") -> Column:
    return F.col(col).cast("double")


def _high_share() -> Column:
    return F.when(F.col("total_lines") > 0, F.col("high_lines") / F.col("total_lines")).otherwise(F.lit(0.0))


# ---------------------------------------------------------------- suppliers


def supplier_composite_score(fact: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    s = _partners(dim_supplier, fact, "supplier_id")
    score = (
        _rating() / 5 * 0.5
        - F.coalesce(F.col("mean_delay"), F.lit(0.0)) / 10 * 0.3
        - _high_share() * 0.2
    )
    return s.select(
        "supplier_id", "supplier_name", _rating().alias("supplier_rating"), "supplier_status", "total_lines",
        F.col("sales_sum").cast("double").alias("revenue"), F.col("profit_sum").cast("double").alias("profit"),
        "avg_delay", "high_lines", F.round(score, 4).alias("composite_score"),
    ).orderBy(F.desc_nulls_last("composite_score"), "supplier_id")


SUPPLIER_COMPOSITE_SCORE_SQL = STAR_CTES + f"""
SELECT supplier_id, supplier_name, supplier_rating, supplier_status, total_lines, revenue, profit, avg_delay, high_lines,
  round(supplier_rating / 5 * 0.5 - coalesce(mean_delay, 0) / 10 * 0.3
        - (CASE WHEN total_lines > 0 THEN high_lines / total_lines ELSE 0 END) * 0.2, 4) AS composite_score
FROM (
  SELECT s.supplier_id, s.supplier_name, CAST(s.supplier_rating AS DOUBLE) AS supplier_rating, s.supplier_status,
    count(f.fact_id) AS total_lines, CAST(sum(f.sales) AS DOUBLE) AS revenue, CAST(sum(f.profit) AS DOUBLE) AS profit,
    {sql_mean('f.delivery_delay')} AS avg_delay, avg(f.delivery_delay) AS mean_delay,
    count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines
  FROM dim_supplier s LEFT JOIN fact f ON f.supplier_id = s.supplier_id
  GROUP BY s.supplier_id, s.supplier_name, s.supplier_rating, s.supplier_status
)
ORDER BY composite_score DESC NULLS LAST, supplier_id
"""


def supplier_ranking_weighted(fact: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    s = _partners(dim_supplier, fact, "supplier_id")
    score = (
        F.coalesce(_rating(), F.lit(0.0)) / 5 * 50
        - F.coalesce(F.col("avg_delay"), F.lit(0.0)) / 10 * 30
        - _high_share() * 20
    )
    return s.select(
        "supplier_id", "supplier_name", _rating().alias("supplier_rating"), "supplier_status", "total_lines",
        F.col("sales_sum").cast("double").alias("revenue"), "avg_delay", "high_lines",
        F.round(score, 4).alias("composite_score"),
    ).orderBy(F.desc_nulls_last("composite_score"), "supplier_id")


SUPPLIER_RANKING_WEIGHTED_SQL = STAR_CTES + f"""
SELECT supplier_id, supplier_name, supplier_rating, supplier_status, total_lines, revenue, avg_delay, high_lines,
  round(coalesce(supplier_rating, 0) / 5 * 50 - coalesce(avg_delay, 0) / 10 * 30
        - (CASE WHEN total_lines > 0 THEN high_lines / total_lines ELSE 0 END) * 20, 4) AS composite_score
FROM (
  SELECT s.supplier_id, s.supplier_name, CAST(s.supplier_rating AS DOUBLE) AS supplier_rating, s.supplier_status,
    count(f.fact_id) AS total_lines, CAST(sum(f.sales) AS DOUBLE) AS revenue,
    {sql_mean('f.delivery_delay')} AS avg_delay, count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines
  FROM dim_supplier s LEFT JOIN fact f ON f.supplier_id = s.supplier_id
  GROUP BY s.supplier_id, s.supplier_name, s.supplier_rating, s.supplier_status
)
ORDER BY composite_score DESC NULLS LAST, supplier_id
"""


def supplier_rating_top(fact: DataFrame, dim_supplier: DataFrame, n: int = 10) -> DataFrame:
    s = _partners(dim_supplier, fact, "supplier_id")
    on_time = F.when(F.col("total_lines") > 0, (F.col("total_lines") - F.col("high_lines")) * 100.0 / F.col("total_lines")).otherwise(F.lit(100.0))
    return s.select(
        "supplier_id", "supplier_name", _rating().alias("supplier_rating"), "supplier_status", "total_lines",
        F.col("sales_sum").cast("double").alias("revenue"), "avg_delay", "high_lines",
        on_time.alias("on_time_pct"),
        F.coalesce(_rating() * 20, F.lit(0.0)).alias("quality"),
        F.when(F.col("supplier_status") == "Active", 90).otherwise(60).alias("cost_score"),
    ).orderBy(F.desc_nulls_last("supplier_rating"), F.asc_nulls_last("avg_delay"), "supplier_id").limit(n)


def supplier_rating_top_sql(n: int = 10) -> str:
    return STAR_CTES + f"""
SELECT s.supplier_id, s.supplier_name, CAST(s.supplier_rating AS DOUBLE) AS supplier_rating, s.supplier_status,
  count(f.fact_id) AS total_lines, CAST(sum(f.sales) AS DOUBLE) AS revenue, {sql_mean('f.delivery_delay')} AS avg_delay,
  count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines,
  CASE WHEN count(f.fact_id) > 0 THEN (count(f.fact_id) - count(f.fact_id) FILTER (WHERE f.risk_level = 'High')) * 100.0 / count(f.fact_id) ELSE 100.0 END AS on_time_pct,
  coalesce(CAST(s.supplier_rating AS DOUBLE) * 20, 0.0) AS quality,
  CASE WHEN s.supplier_status = 'Active' THEN 90 ELSE 60 END AS cost_score
FROM dim_supplier s LEFT JOIN fact f ON f.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.supplier_name, s.supplier_rating, s.supplier_status
ORDER BY supplier_rating DESC NULLS LAST, avg_delay ASC NULLS LAST, s.supplier_id LIMIT {n}
"""


def supplier_performance(fact: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    s = _partners(dim_supplier, fact, "supplier_id")
    return s.select(
        "supplier_id", F.col("supplier_name").alias("name"), _rating().alias("rating"), F.col("supplier_status").alias("status"),
        "total_lines", F.col("sales_sum").cast("double").alias("total_sales"), F.col("profit_sum").cast("double").alias("total_profit"),
        "avg_delay", "delayed_lines", "high_lines", "low_lines", F.lit(CURRENCY).alias("currency"),
    ).orderBy(F.asc_nulls_last("avg_delay"), "supplier_id")


SUPPLIER_PERFORMANCE_SQL = STAR_CTES + f"""
SELECT s.supplier_id, s.supplier_name AS name, CAST(s.supplier_rating AS DOUBLE) AS rating, s.supplier_status AS status,
  count(f.fact_id) AS total_lines, CAST(sum(f.sales) AS DOUBLE) AS total_sales, CAST(sum(f.profit) AS DOUBLE) AS total_profit,
  {sql_mean('f.delivery_delay')} AS avg_delay, count(f.fact_id) FILTER (WHERE f.delivery_delay > 0) AS delayed_lines,
  count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines, count(f.fact_id) FILTER (WHERE f.risk_level = 'Low') AS low_lines,
  'INR' AS currency
FROM dim_supplier s LEFT JOIN fact f ON f.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.supplier_name, s.supplier_rating, s.supplier_status
ORDER BY avg_delay ASC NULLS LAST, s.supplier_id
"""


def risk_category(score: Column) -> Column:
    return F.when(score >= 50, "High Risk").when(score >= 25, "Medium Risk").otherwise("Low Risk")


def supplier_risk_score(fact: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    s = _partners(dim_supplier, fact, "supplier_id")
    t = F.greatest(F.col("total_lines"), F.lit(1))
    rating = F.coalesce(_rating(), F.lit(5.0))
    score = F.round(
        F.col("delayed_lines") / t * 40 + F.col("high_lines") / t * 40 + F.greatest(F.lit(0.0), (5 - rating) / 5) * 20, 2
    )
    return s.select(
        "supplier_id", "supplier_name", _rating().alias("rating"), F.col("supplier_status").alias("status"),
        "total_lines", "avg_delay", "delayed_lines", "high_lines", "medium_lines",
        F.col("sales_sum").cast("double").alias("total_sales"),
        score.alias("risk_score"),
    ).withColumn("risk_category", risk_category(F.col("risk_score"))).orderBy(F.desc_nulls_last("avg_delay"), "supplier_id")


def _category_sql(col: str) -> str:
    return f"CASE WHEN {col} >= 50 THEN 'High Risk' WHEN {col} >= 25 THEN 'Medium Risk' ELSE 'Low Risk' END"


SUPPLIER_RISK_SCORE_SQL = STAR_CTES + f"""
SELECT *, {_category_sql('risk_score')} AS risk_category FROM (
  SELECT supplier_id, supplier_name, rating, status, total_lines, avg_delay, delayed_lines, high_lines, medium_lines, total_sales,
    round(delayed_lines / greatest(total_lines, 1) * 40 + high_lines / greatest(total_lines, 1) * 40
          + greatest(0.0, (5 - coalesce(rating, 5.0)) / 5) * 20, 2) AS risk_score
  FROM (
    SELECT s.supplier_id, s.supplier_name, CAST(s.supplier_rating AS DOUBLE) AS rating, s.supplier_status AS status,
      count(f.fact_id) AS total_lines, {sql_mean('f.delivery_delay')} AS avg_delay,
      count(f.fact_id) FILTER (WHERE f.delivery_delay > 0) AS delayed_lines,
      count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines,
      count(f.fact_id) FILTER (WHERE f.risk_level = 'Medium') AS medium_lines,
      CAST(sum(f.sales) AS DOUBLE) AS total_sales
    FROM dim_supplier s LEFT JOIN fact f ON f.supplier_id = s.supplier_id
    GROUP BY s.supplier_id, s.supplier_name, s.supplier_rating, s.supplier_status
  )
)
ORDER BY avg_delay DESC NULLS LAST, supplier_id
"""


def supplier_tiering(fact: DataFrame, suppliers: DataFrame) -> DataFrame:
    s = _partners(suppliers, fact, "supplier_id")
    avg_delay = F.coalesce(F.col("avg_delay"), F.lit(0.0))
    r = F.coalesce(F.col("rating"), F.lit(0.0))
    h = F.col("high_lines") / F.greatest(F.col("total_lines"), F.lit(1))
    preferred = (r >= 4.0) & (avg_delay <= 1.0) & (h <= 0.1)
    approved = (r >= 3.5) & (avg_delay <= 2.0)
    return s.select(
        "supplier_id", F.col("supplier_name").alias("name"), "rating", "status", avg_delay.alias("avg_delay"),
        "total_lines", "high_lines",
        F.when(preferred, "Preferred").when(approved, "Approved").otherwise("Risk Factor").alias("tier"),
        F.when(preferred, 1).when(approved, 2).otherwise(3).alias("priority"),
    ).orderBy("priority", F.desc_nulls_last("rating"), "avg_delay", "supplier_id")


SUPPLIER_TIERING_SQL = STAR_CTES + f"""
SELECT supplier_id, name, rating, status, avg_delay, total_lines, high_lines,
  CASE WHEN coalesce(rating, 0) >= 4.0 AND avg_delay <= 1.0 AND high_lines / greatest(total_lines, 1) <= 0.1 THEN 'Preferred'
       WHEN coalesce(rating, 0) >= 3.5 AND avg_delay <= 2.0 THEN 'Approved' ELSE 'Risk Factor' END AS tier,
  CASE WHEN coalesce(rating, 0) >= 4.0 AND avg_delay <= 1.0 AND high_lines / greatest(total_lines, 1) <= 0.1 THEN 1
       WHEN coalesce(rating, 0) >= 3.5 AND avg_delay <= 2.0 THEN 2 ELSE 3 END AS priority
FROM (
  SELECT s.supplier_id, s.supplier_name AS name, s.rating, s.status,
    coalesce({sql_mean('f.delivery_delay')}, 0.0) AS avg_delay, count(f.fact_id) AS total_lines,
    count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines
  FROM suppliers s LEFT JOIN fact f ON f.supplier_id = s.supplier_id
  GROUP BY s.supplier_id, s.supplier_name, s.rating, s.status
)
ORDER BY priority, rating DESC NULLS LAST, avg_delay, supplier_id
"""


# ---------------------------------------------------------------- warehouses


def warehouse_performance(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    w = _partners(dim_warehouse, fact, "warehouse_id")
    return w.select(
        "warehouse_id", "warehouse_name", "warehouse_city", "warehouse_state", "warehouse_capacity", "total_lines",
        "units", F.coalesce(F.col("sales_sum").cast("double"), F.lit(0.0)).alias("revenue"), "avg_delay", "delayed_lines",
        pct(F.col("delayed_lines"), F.col("total_lines")).alias("delay_rate_pct"),
        "high_lines", "medium_lines", "low_lines",
    )


WAREHOUSE_PERFORMANCE_SQL = STAR_CTES + f"""
SELECT w.warehouse_id, w.warehouse_name, w.warehouse_city, w.warehouse_state, w.warehouse_capacity,
  count(f.fact_id) AS total_lines, CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS units,
  coalesce(CAST(sum(f.sales) AS DOUBLE), 0.0) AS revenue, {sql_mean('f.delivery_delay')} AS avg_delay,
  count(f.fact_id) FILTER (WHERE f.delivery_delay > 0) AS delayed_lines,
  {sql_pct('count(f.fact_id) FILTER (WHERE f.delivery_delay > 0)', 'count(f.fact_id)')} AS delay_rate_pct,
  count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines,
  count(f.fact_id) FILTER (WHERE f.risk_level = 'Medium') AS medium_lines,
  count(f.fact_id) FILTER (WHERE f.risk_level = 'Low') AS low_lines
FROM dim_warehouse w LEFT JOIN fact f ON f.warehouse_id = w.warehouse_id
GROUP BY w.warehouse_id, w.warehouse_name, w.warehouse_city, w.warehouse_state, w.warehouse_capacity
"""


def warehouse_tiering(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    w = _partners(dim_warehouse, fact, "warehouse_id")
    on_time = pct(F.col("on_time_lines"), F.col("total_lines"))
    o = F.coalesce(F.col("on_time_pct"), F.lit(0.0))
    d = F.coalesce(F.col("avg_delay"), F.lit(0.0))
    return (
        w.select(
            "warehouse_id", F.col("warehouse_name").alias("name"), F.col("warehouse_city").alias("city"),
            F.col("warehouse_state").alias("state"), F.col("warehouse_capacity").alias("capacity"), "total_lines",
            F.col("sales_sum").cast("double").alias("total_revenue"), "avg_delay", "delayed_lines", on_time.alias("on_time_pct"),
        )
        .withColumn("tier", F.when((o >= 70) & (d <= 1.0), "Preferred").when(o >= 50, "Approved").otherwise("Needs Improvement"))
        .orderBy(F.desc(o), "warehouse_id")
    )


WAREHOUSE_TIERING_SQL = STAR_CTES + f"""
SELECT *, CASE WHEN coalesce(on_time_pct, 0) >= 70 AND coalesce(avg_delay, 0) <= 1.0 THEN 'Preferred'
               WHEN coalesce(on_time_pct, 0) >= 50 THEN 'Approved' ELSE 'Needs Improvement' END AS tier
FROM (
  SELECT w.warehouse_id, w.warehouse_name AS name, w.warehouse_city AS city, w.warehouse_state AS state,
    w.warehouse_capacity AS capacity, count(f.fact_id) AS total_lines, CAST(sum(f.sales) AS DOUBLE) AS total_revenue,
    {sql_mean('f.delivery_delay')} AS avg_delay, count(f.fact_id) FILTER (WHERE f.delivery_delay > 0) AS delayed_lines,
    {sql_pct('count(f.fact_id) FILTER (WHERE f.delivery_delay <= 0)', 'count(f.fact_id)')} AS on_time_pct
  FROM dim_warehouse w LEFT JOIN fact f ON f.warehouse_id = w.warehouse_id
  GROUP BY w.warehouse_id, w.warehouse_name, w.warehouse_city, w.warehouse_state, w.warehouse_capacity
)
ORDER BY coalesce(on_time_pct, 0) DESC, warehouse_id
"""


def warehouse_risk_score(fact: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    w = _partners(dim_warehouse, fact, "warehouse_id")
    t = F.greatest(F.col("total_lines"), F.lit(1))
    score = F.round(F.col("delayed_lines") / t * 50 + F.col("high_lines") / t * 50, 2)
    return (
        w.select(
            "warehouse_id", "warehouse_name", "warehouse_city", "warehouse_capacity", "total_lines", "avg_delay",
            "delayed_lines", "high_lines", "medium_lines", "low_lines",
            F.col("sales_sum").cast("double").alias("total_revenue"), score.alias("risk_score"),
        )
        .withColumn("risk_category", risk_category(F.col("risk_score")))
        .orderBy(F.desc("risk_score"), "warehouse_id")
    )


WAREHOUSE_RISK_SCORE_SQL = STAR_CTES + f"""
SELECT *, {_category_sql('risk_score')} AS risk_category FROM (
  SELECT w.warehouse_id, w.warehouse_name, w.warehouse_city, w.warehouse_capacity, count(f.fact_id) AS total_lines,
    {sql_mean('f.delivery_delay')} AS avg_delay, count(f.fact_id) FILTER (WHERE f.delivery_delay > 0) AS delayed_lines,
    count(f.fact_id) FILTER (WHERE f.risk_level = 'High') AS high_lines,
    count(f.fact_id) FILTER (WHERE f.risk_level = 'Medium') AS medium_lines,
    count(f.fact_id) FILTER (WHERE f.risk_level = 'Low') AS low_lines, CAST(sum(f.sales) AS DOUBLE) AS total_revenue,
    round(count(f.fact_id) FILTER (WHERE f.delivery_delay > 0) / greatest(count(f.fact_id), 1) * 50
          + count(f.fact_id) FILTER (WHERE f.risk_level = 'High') / greatest(count(f.fact_id), 1) * 50, 2) AS risk_score
  FROM dim_warehouse w LEFT JOIN fact f ON f.warehouse_id = w.warehouse_id
  GROUP BY w.warehouse_id, w.warehouse_name, w.warehouse_city, w.warehouse_capacity
)
ORDER BY risk_score DESC, warehouse_id
"""


# ---------------------------------------------------------------- shipping modes


def shipping_mode_tiering(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    m = _mode_stats(fact, dim_shipping)
    on_time = pct(F.col("on_time"), F.col("lines"))
    return (
        m.select(
            "shipping_mode", F.col("lines").alias("total_shipments"), F.col("late").alias("delayed"), "avg_delay",
            on_time.alias("on_time_pct"), F.col("sales_sum").cast("double").alias("total_revenue"),
        )
        .withColumn("tier", F.when(F.col("on_time_pct") >= 70, "Recommended").when(F.col("on_time_pct") >= 50, "Acceptable").otherwise("Not Recommended"))
        .withColumn("priority", F.when(F.col("on_time_pct") >= 70, 1).when(F.col("on_time_pct") >= 50, 2).otherwise(3))
        .orderBy(F.desc_nulls_last("on_time_pct"), "shipping_mode")
    )


SHIPPING_MODE_TIERING_SQL = STAR_CTES + f"""
SELECT *, CASE WHEN on_time_pct >= 70 THEN 'Recommended' WHEN on_time_pct >= 50 THEN 'Acceptable' ELSE 'Not Recommended' END AS tier,
  CASE WHEN on_time_pct >= 70 THEN 1 WHEN on_time_pct >= 50 THEN 2 ELSE 3 END AS priority
FROM (
  SELECT s.shipping_mode, count(*) AS total_shipments, count(*) FILTER (WHERE f.delivery_delay > 0) AS delayed,
    {sql_mean('f.delivery_delay')} AS avg_delay,
    {sql_pct('count(*) FILTER (WHERE f.delivery_delay <= 0)', 'count(*)')} AS on_time_pct,
    CAST(sum(f.sales) AS DOUBLE) AS total_revenue
  {MODE_FROM_SQL}
)
ORDER BY on_time_pct DESC NULLS LAST, shipping_mode
"""


def delivery_mode_suggestions(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    m = _mode_stats(fact, dim_shipping)
    on_time = pct(F.col("on_time"), F.col("lines"))
    out = m.select(
        "shipping_mode", F.col("lines").alias("total_lines"), "avg_delay", F.col("late").alias("late_count"),
        on_time.alias("on_time_pct"),
    ).withColumn("needs_new_carrier", F.coalesce(F.col("on_time_pct") < 50, F.lit(False)))
    issue = F.format_string("Only %.2f%% on-time rate with avg %.2f day delay", F.col("on_time_pct"), F.col("avg_delay"))
    return out.withColumn("issue", F.when(F.col("needs_new_carrier"), issue)).orderBy(F.desc_nulls_last("on_time_pct"), "shipping_mode")


DELIVERY_MODE_SUGGESTIONS_SQL = STAR_CTES + f"""
SELECT *, on_time_pct < 50 AS needs_new_carrier,
  CASE WHEN on_time_pct < 50 THEN printf('Only %.2f%% on-time rate with avg %.2f day delay', on_time_pct, avg_delay) END AS issue
FROM (
  SELECT s.shipping_mode, count(*) AS total_lines, {sql_mean('f.delivery_delay')} AS avg_delay,
    count(*) FILTER (WHERE f.delivery_delay > 0) AS late_count,
    {sql_pct('count(*) FILTER (WHERE f.delivery_delay <= 0)', 'count(*)')} AS on_time_pct
  {MODE_FROM_SQL}
)
ORDER BY on_time_pct DESC NULLS LAST, shipping_mode
"""


def transport_mode_recommendation(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    m = _mode_stats(fact, dim_shipping).select(
        "shipping_mode", F.col("lines").alias("total"), "avg_delay",
        decimal_pct(F.col("profit_sum"), F.col("sales_sum")).alias("margin_pct"), F.col("late").alias("delayed_count"),
    )
    # One row per shipping mode: ranking the handful of modes needs no partitioning.
    best = Window.orderBy(F.coalesce(F.col("avg_delay"), F.lit(99.0)), F.desc(F.coalesce(F.col("margin_pct"), F.lit(0.0))), "shipping_mode")
    return m.select(
        "*",
        (F.row_number().over(best) == 1).alias("is_primary"),
        F.coalesce((F.col("avg_delay") > 2) & (F.col("delayed_count") > 100), F.lit(False)).alias("reduce_usage"),
    )


TRANSPORT_MODE_RECOMMENDATION_SQL = STAR_CTES + f"""
SELECT *, row_number() OVER (ORDER BY coalesce(avg_delay, 99), coalesce(margin_pct, 0) DESC, shipping_mode) = 1 AS is_primary,
  coalesce(avg_delay > 2 AND delayed_count > 100, false) AS reduce_usage
FROM (
  SELECT s.shipping_mode, count(*) AS total, {sql_mean('f.delivery_delay')} AS avg_delay,
    round(100 * sum(f.profit) / nullif(sum(f.sales), 0), 2) AS margin_pct,
    count(*) FILTER (WHERE f.delivery_delay > 0) AS delayed_count
  {MODE_FROM_SQL}
)
"""
