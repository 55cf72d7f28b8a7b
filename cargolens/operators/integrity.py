"""Data-quality rules over the built tables, one row per rule.

Every table is read once and marks its keys for each rule they take part in:
as a key that the table holds, or as one that it refers to. One grouping by
rule and key then shows the keys that are referred to but not held, and those
held more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key of every built table.
TABLE_KEYS = {
    "customers": "customer_id", "products": "product_id", "suppliers": "supplier_id", "warehouses": "warehouse_id",
    "orders": "order_id", "shipments": "shipment_id", "inventory": "inventory_id", "dim_customer": "customer_id",
    "dim_product": "product_id", "dim_supplier": "supplier_id", "dim_warehouse": "warehouse_id", "dim_date": "date_id",
    "dim_shipping": "shipping_id", "fact_order": "fact_id",
}
# Rule that no reference may be an orphan: table, its column, and the table whose key the column holds.
REFERENCES = {
    **{f"fact_{name}_orphans": ("fact_order", f"{name}_id", f"dim_{name}") for name in ("customer", "product", "supplier", "warehouse", "date", "shipping")},
    "orders_customer_orphans": ("orders", "customer_id", "customers"),
    "orders_product_orphans": ("orders", "product_id", "products"),
    "shipments_order_orphans": ("shipments", "order_id", "orders"),
    "inventory_product_orphans": ("inventory", "product_id", "products"),
    "inventory_warehouse_orphans": ("inventory", "warehouse_id", "warehouses"),
}
# Rule that no value may stand twice: table and column.
UNIQUE = {"shipments_duplicate_order": ("shipments", "order_id"), **{f"{name}_duplicate_key": (name, key) for name, key in TABLE_KEYS.items()}}
REQUIRED = "orders_null_required"


def _mark(rule: str, key: Column, held: int, referred: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), key.cast("long").alias("key"), F.lit(held).cast("long").alias("held"), referred.cast("long").alias("referred"))


def _marks(name: str) -> list[Column]:
    """The marks that one row of a table sets."""
    none = F.lit(0)
    marks = [_mark(rule, F.col(column), 0, F.col(column).isNotNull()) for rule, (child, column, _) in REFERENCES.items() if child == name]
    marks += [_mark(rule, F.col(TABLE_KEYS[name]), 1, none) for rule, (_, _, parent) in REFERENCES.items() if parent == name]
    marks += [_mark(rule, F.col(column), 1, none) for rule, (table, column) in UNIQUE.items() if table == name]
    if name == "orders":
        missing = reduce(Column.__or__, [F.col(c).isNull() for c in ("customer_id", "product_id", "sales", "profit")])
        marks.append(_mark(REQUIRED, F.lit(None), 0, missing))
    return marks


def star_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """``(rule, violations, passed)`` for every rule: orphan rows, values that stand more than once, and rows with required nulls."""
    spark = tables["fact_order"].sparkSession
    # Each rule has a row even where its tables are empty.
    rules = spark.range(1).select(F.explode(F.array(*[_mark(rule, F.lit(None), 0, F.lit(0)) for rule in [*REFERENCES, *UNIQUE, REQUIRED]])).alias("mark"))
    marks = [tables[name].select(F.explode(F.array(*_marks(name))).alias("mark")) for name in TABLE_KEYS]
    keys = reduce(DataFrame.unionByName, marks, rules).groupBy("mark.rule", "mark.key").agg(F.sum("mark.held").alias("held"), F.sum("mark.referred").alias("referred"))
    repeated, orphans = F.count_if(F.col("held") > 1), F.sum(F.when(F.col("held") == 0, F.col("referred")).otherwise(0))
    violations = F.when(F.col("rule").isin(list(UNIQUE)), repeated).otherwise(orphans).cast("long")
    return keys.groupBy("rule").agg(violations.alias("violations")).withColumn("passed", F.col("violations") == 0)
