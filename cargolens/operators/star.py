"""Operational tables and the star schema, built from cleaned order items.

"First" always means the line with the lowest ``order_item_id``: an explicit
total order, so results never depend on file splits or task scheduling.
Surrogate keys are content hashes where no particular values are required, so
no global numbering (a single-task window) is ever needed and the same row
gets the same key in every run and in change jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Defaults applied to counted stock rows with missing settings.
INVENTORY_DEFAULTS = {"reorder_point": 50, "safety_stock": 10, "lead_time_days": 5}

# What customers, products and orders take from their first line, and what orders sum up.
CUSTOMER_FIELDS = [
    "customer_fname", "customer_lname", "customer_segment", "customer_city", "customer_state", "customer_country", "customer_zipcode",
]
PRODUCT_FIELDS = ["category_id", "category_name", "product_name", "product_price", "product_status", "product_description"]
ORDER_FIELDS = [
    "customer_id", "product_id", "order_ts", "order_status", "payment_type",
    "shipping_ts", "shipping_mode", "days_real", "days_scheduled", "delivery_status", "late_delivery_risk",
]
ORDER_SUMS = ["quantity", "sales", "profit"]


def first_per_key(items: DataFrame, key: str, order_col: str = "order_item_id") -> DataFrame:
    """The row with the lowest ``order_col`` per ``key``.

    ``row_number() == 1`` is planned with a per-task group limit ahead of the
    shuffle, so a hot key (one customer placing 2 % of orders) ships one row
    per task instead of all its lines.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).asc())
    return items.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# ---------------------------------------------------------------- operational


def customer_state(items: DataFrame) -> DataFrame:
    """The first line of each customer, as far as the customers table needs it."""
    return first_per_key(items, "customer_id").select("customer_id", "order_item_id", *CUSTOMER_FIELDS)


def product_state(items: DataFrame) -> DataFrame:
    """The first line of each product, as far as the products table needs it."""
    return first_per_key(items, "product_id").select("product_id", "order_item_id", *PRODUCT_FIELDS)


def order_state(items: DataFrame) -> DataFrame:
    """Per order its first line's fields and the sums over its lines.

    Sums are a hash aggregation and first lines a group-limited window, both
    by order, so the join adds no shuffle.
    """
    first = first_per_key(items, "order_id").select("order_id", "order_item_id", *ORDER_FIELDS)
    sums = items.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit")
    )
    return first.join(sums, "order_id")


def merge_state(stored: DataFrame, added: DataFrame, key: str) -> DataFrame:
    """``stored`` with the state of further lines: the lower line id gives the fields, sums add up.

    The result does not depend on how lines were divided or on their order,
    so it equals the state of all lines together.
    """
    sums = [c for c in ORDER_SUMS if c in stored.columns]
    fields = [c for c in stored.columns if c != key and c not in sums]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*fields).alias(f"{name}_first"), *[F.col(c).alias(f"{name}_{c}") for c in sums])

    old, new = F.col("old_first"), F.col("new_first")
    first = F.when(old.isNull() | (new["order_item_id"] < old["order_item_id"]), new).otherwise(old)
    both = side(stored, "old").join(side(added, "new"), key, "full").withColumn("first", first)
    total = {c: F.coalesce(F.col(f"old_{c}") + F.col(f"new_{c}"), F.col(f"old_{c}"), F.col(f"new_{c}")) for c in sums}
    return both.select(*[F.col(c) if c == key else (total[c].cast(stored.schema[c].dataType) if c in sums else F.col(f"first.{c}")).alias(c) for c in stored.columns])


def customers_table(state: DataFrame) -> DataFrame:
    return state.select(
        "customer_id",
        F.col("customer_fname").alias("fname"),
        F.col("customer_lname").alias("lname"),
        F.col("customer_segment").alias("segment"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.col("customer_country").alias("country"),
        F.col("customer_zipcode").alias("zipcode"),
    )


def products_table(state: DataFrame) -> DataFrame:
    return state.select(
        "product_id",
        "category_id",
        "category_name",
        "product_name",
        "product_price",
        "product_status",
        F.col("product_description").alias("description"),
    )


def orders_rollup(state: DataFrame) -> DataFrame:
    """One row per order: summed quantity and money, other fields from its first line."""
    return state.select(
        "order_id", "customer_id", "product_id", "quantity", "sales", "profit",
        F.col("order_ts").alias("order_date"), "order_status", "payment_type",
    )


def shipments_table(state: DataFrame) -> DataFrame:
    """One shipment per order from its first line; the order id doubles as shipment id."""
    return state.select(
        F.col("order_id").alias("shipment_id"),
        "order_id",
        F.col("shipping_ts").alias("shipping_date"),
        "shipping_mode",
        F.col("days_real").alias("days_shipping_real"),
        F.col("days_scheduled").alias("days_shipment_scheduled"),
        "delivery_status",
        "late_delivery_risk",
    )


def inventory_table(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(
        "inventory_id",
        "product_id",
        "warehouse_id",
        "stock_level",
        F.coalesce("reorder_point", F.lit(INVENTORY_DEFAULTS["reorder_point"])).alias("reorder_point"),
        F.coalesce("safety_stock", F.lit(INVENTORY_DEFAULTS["safety_stock"])).alias("safety_stock"),
        F.coalesce("lead_time_days", F.lit(INVENTORY_DEFAULTS["lead_time_days"])).alias("lead_time_days"),
    )


def suppliers_table(registry: DataFrame) -> DataFrame:
    return registry.select("supplier_id", "supplier_name", "email", "phone", "rating", "status")


def warehouses_table(registry: DataFrame) -> DataFrame:
    return registry.select("warehouse_id", "warehouse_name", "city", "state", "country", "capacity", "manager")


# ---------------------------------------------------------------- dimensions


def dim_customer(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        F.col("fname").alias("customer_fname"),
        F.col("lname").alias("customer_lname"),
        F.col("segment").alias("customer_segment"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        F.col("country").alias("customer_country"),
        F.col("zipcode").alias("customer_zipcode"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        F.col("category_id").alias("product_category_id"),
        F.col("category_name").alias("product_category_name"),
        "product_name",
        "product_price",
        "product_status",
    )


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_id",
        "supplier_name",
        F.col("rating").cast("decimal(3,2)").alias("supplier_rating"),
        F.col("status").alias("supplier_status"),
    )


def dim_warehouse(warehouses: DataFrame) -> DataFrame:
    return warehouses.select(
        "warehouse_id",
        "warehouse_name",
        F.col("city").alias("warehouse_city"),
        F.col("state").alias("warehouse_state"),
        F.col("capacity").alias("warehouse_capacity"),
    )


def shipping_key(mode: Column, status: Column, real: Column, scheduled: Column) -> Column:
    """Surrogate key of a (mode, status, real days, scheduled days) combination.

    A 64-bit content hash: equal combinations (nulls included) get equal keys
    in every run, so facts and change jobs derive the key without a lookup.
    """
    return F.xxhash64(
        F.coalesce(mode, F.lit("\u0000")), mode.isNull(),
        F.coalesce(status, F.lit("\u0000")), status.isNull(),
        F.coalesce(real, F.lit(0)), real.isNull(),
        F.coalesce(scheduled, F.lit(0)), scheduled.isNull(),
    )


def dim_shipping(items: DataFrame) -> DataFrame:
    combos = items.select(
        "shipping_mode",
        "delivery_status",
        F.col("days_real").alias("shipping_date_real_days"),
        F.col("days_scheduled").alias("shipping_date_scheduled_days"),
    ).distinct()
    return combos.select(
        shipping_key(
            F.col("shipping_mode"), F.col("delivery_status"),
            F.col("shipping_date_real_days"), F.col("shipping_date_scheduled_days"),
        ).alias("shipping_id"),
        "shipping_mode",
        "delivery_status",
        "shipping_date_real_days",
        "shipping_date_scheduled_days",
    )


def date_id(ts: Column) -> Column:
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def dim_date_from_dates(dates: DataFrame) -> DataFrame:
    """Calendar attributes for a one-column frame of distinct ``full_date`` values."""
    d = F.col("full_date")
    return dates.select(
        date_id(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_of_week"),
    )


def dim_date(items: DataFrame) -> DataFrame:
    dates = items.select(F.to_date("order_ts").alias("full_date")).filter(F.col("full_date").isNotNull()).distinct()
    return dim_date_from_dates(dates)


FACT_COLUMNS = [
    "fact_id", "order_id", "customer_id", "product_id", "supplier_id", "warehouse_id", "date_id",
    "shipping_id", "quantity", "sales", "profit", "delivery_delay", "risk_level",
]


def fact_order(items: DataFrame) -> DataFrame:
    """Fact at order-line grain, plus ``year`` and ``month`` for partitioning.

    Every key is derived from the line itself (the shipping key is a content
    hash), so building the fact needs no join and no shuffle.
    """
    return items.select(
        F.col("order_item_id").alias("fact_id"),
        "order_id",
        "customer_id",
        "product_id",
        "supplier_id",
        "warehouse_id",
        date_id(F.col("order_ts")).alias("date_id"),
        shipping_key(F.col("shipping_mode"), F.col("delivery_status"), F.col("days_real"), F.col("days_scheduled")).alias("shipping_id"),
        "quantity",
        "sales",
        "profit",
        "delivery_delay",
        "risk_level",
        F.year("order_ts").alias("year"),
        F.month("order_ts").alias("month"),
    )
