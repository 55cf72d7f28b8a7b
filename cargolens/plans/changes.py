"""Change jobs: apply a change feed to a loaded extract and publish the new table versions.

Each feed has a step ``apply_...(star, feed, folder)`` that publishes a version
derived from ``star`` in ``folder`` and returns it with the step's result
table. A job reads the extract's published warehouse, applies its feed and
publishes in ``target`` (by default a private folder, so the shared warehouse
other jobs read stays as loaded). The daily run applies all feeds one after
another and publishes them as one version. Rejected changes are written next
to the tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import changes as C
from cargolens.operators.star import dim_product as to_dim_product
from cargolens.operators.star import dim_supplier as to_dim_supplier
from cargolens.operators.star import dim_warehouse as to_dim_warehouse
from cargolens.operators.versions import table_changes
from cargolens.plans.warehouse import Star, in_months, logged_run, month_folders, months_of, open_star, publish_version
from cargolens.session import work_root
from cargolens.sources.tables import has_table, read_table


def _target(spark: SparkSession, job: str, target: str | None) -> str:
    return target or f"{work_root(spark)}/cargolens/changes/{job}/{uuid.uuid4().hex}"


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` computed once, for all tables that need it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_order_tables(star: Star, accepted: DataFrame) -> tuple[dict, dict]:
    """Table replacements and appends implied by a batch of accepted new orders."""
    rows = C.new_order_rows(accepted)
    stock = C.stock_after_orders(star.inventory, accepted)
    inventory = star.inventory.join(stock.select("inventory_id", "stock_after"), "inventory_id").select(
        "inventory_id", "product_id", "warehouse_id", F.col("stock_after").cast("int").alias("stock_level"),
        "reorder_point", "safety_stock", "lead_time_days",
    )
    replaced = {
        "inventory": inventory,
        "dim_date": C.add_missing(star.dim_date, rows["dim_date"], "date_id"),
        "dim_shipping": C.add_missing(star.dim_shipping, rows["dim_shipping"], "shipping_id"),
    }
    appended = {"orders": rows["orders"], "shipments": rows["shipments"], "fact_order": rows["fact_order"]}
    return replaced, appended


def apply_order_requests(star: Star, requests: DataFrame, folder: str) -> tuple[Star, DataFrame]:
    """Accepted requests join orders, shipments and the fact, and take their quantities from stock."""
    # Validate once: accepted orders and rejects both come from the written verdicts.
    judged = _written(C.validate_new_orders(requests, star.orders, star.customers, star.products), f"{folder}/judged")
    accepted = _written(C.assign_order_ids(judged, star.orders), f"{folder}/accepted")
    replaced, appended = new_order_tables(star, accepted)
    appended["new_order_rejects"] = judged.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    return publish_version(star.spark, star, folder, replaced, appended, tag="new-orders"), accepted.select(*C.NEW_ORDER_COLUMNS)


def apply_new_orders(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Accepted new orders with assigned ids and defaults; the new table versions are published."""
    return apply_order_requests(open_star(spark, source_dir), read_table(spark, source_dir, "order_requests"), _target(spark, "new_orders", target))[1]


def new_order_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """New-order requests that cannot be applied, with the first failed rule."""
    star = open_star(spark, source_dir)
    requests = read_table(spark, source_dir, "order_requests")
    return C.apply_new_orders(requests, star.orders, star.customers, star.products).rejected


def stock_after_new_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    star = open_star(spark, source_dir)
    requests = read_table(spark, source_dir, "order_requests")
    accepted = C.apply_new_orders(requests, star.orders, star.customers, star.products).accepted
    return C.stock_after_orders(star.inventory, accepted)


def publish_shipment_updates(star: Star, applied: DataFrame, folder: str, replaced: dict | None = None, appended: dict | None = None, tag: str = "shipment-updates") -> Star:
    """A version with the applied updates (one per order); months of the fact without an updated order keep their files."""
    months = months_of(star.fact(), applied)
    tables = {
        "shipments": C.shipments_after_updates(star.shipments, applied),
        "dim_shipping": C.add_missing(star.dim_shipping, C.shipping_rows_after_updates(applied, star.shipments), "shipping_id"),
    }
    fact = C.fact_after_updates(in_months(star.fact(), months), applied, star.shipments)
    return publish_version(star.spark, star, folder, {**tables, **(replaced or {})}, appended, tag=tag, fact_months=(fact, months))


def apply_carrier_updates(star: Star, updates: DataFrame, folder: str) -> tuple[Star, DataFrame]:
    """Each shipment takes its winning update; delay, status, shipping key and risk follow."""
    result = C.apply_shipment_updates(updates, star.shipments, star.orders)
    applied = _written(result.applied, f"{folder}/applied")
    return publish_shipment_updates(star, applied, folder, appended={"shipment_update_rejects": result.rejected}), applied


def apply_shipment_updates(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Winning carrier update per shipment with re-derived delay, status and risk; tables republished."""
    return apply_carrier_updates(open_star(spark, source_dir), read_table(spark, source_dir, "shipment_updates"), _target(spark, "shipment_updates", target))[1]


def apply_status_changes(star: Star, changes: DataFrame, folder: str) -> tuple[Star, DataFrame]:
    """Orders take their last status or go, with their shipments; fact lines stay."""
    outcome = _written(C.apply_order_changes(changes, star.orders, star.shipments), f"{folder}/outcome")
    replaced = {"orders": C.orders_after_changes(star.orders, outcome), "shipments": C.shipments_after_changes(star.shipments, outcome)}
    rejects = {"order_change_rejects": C.order_change_rejects(changes, star.orders)}
    return publish_version(star.spark, star, folder, replaced, rejects, tag="order-changes"), outcome


def apply_order_changes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Status changes and deletions per order; orders and shipments republished without deleted orders."""
    return apply_status_changes(open_star(spark, source_dir), read_table(spark, source_dir, "order_changes"), _target(spark, "order_changes", target))[1]


def apply_supplier_changes(star: Star, changes: DataFrame, folder: str) -> tuple[Star, DataFrame]:
    result = _written(C.supplier_upsert(star.suppliers, changes), f"{folder}/result")
    suppliers = result.drop("is_new")
    rejects = {"supplier_change_rejects": C.supplier_change_rejects(star.suppliers, changes)}
    return publish_version(star.spark, star, folder, {"suppliers": suppliers, "dim_supplier": to_dim_supplier(suppliers)}, rejects, tag="suppliers"), result


def supplier_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Suppliers after folding in the supplier change feed; mirrored into the supplier dimension."""
    return apply_supplier_changes(open_star(spark, source_dir), read_table(spark, source_dir, "supplier_changes"), _target(spark, "supplier_upsert", target))[1]


def apply_warehouse_changes(star: Star, changes: DataFrame, folder: str) -> tuple[Star, DataFrame]:
    result = C.warehouse_upsert(star.warehouses, changes)
    written = _written(result.warehouses, f"{folder}/result")
    warehouses = written.drop("is_new")
    replaced = {"warehouses": warehouses, "dim_warehouse": to_dim_warehouse(warehouses)}
    return publish_version(star.spark, star, folder, replaced, {"warehouse_change_rejects": result.rejected}, tag="warehouses"), written


def warehouse_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Warehouses after folding in the warehouse change feed; mirrored into the warehouse dimension."""
    return apply_warehouse_changes(open_star(spark, source_dir), read_table(spark, source_dir, "warehouse_changes"), _target(spark, "warehouse_upsert", target))[1]


def apply_inventory_changes(star: Star, changes: DataFrame, folder: str) -> tuple[Star, DataFrame]:
    result = C.inventory_upsert(star.inventory, changes, star.products)
    inventory = _written(result.inventory, f"{folder}/result")
    return publish_version(star.spark, star, folder, {"inventory": inventory.drop("created")}, {"inventory_change_rejects": result.rejected}, tag="inventory"), inventory


def inventory_upsert(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Inventory after folding in the inventory change feed; rejected changes kept with reasons."""
    return apply_inventory_changes(open_star(spark, source_dir), read_table(spark, source_dir, "inventory_changes"), _target(spark, "inventory_upsert", target))[1]


def delete_dimension_rows(spark: SparkSession, source_dir: str, target: str | None = None,
                          supplier_ids: list[int] | None = None, product_ids: list[int] | None = None,
                          warehouse_ids: list[int] | None = None) -> DataFrame:
    """Delete suppliers, products or warehouses from operational and star tables (products also from inventory).

    Without explicit ids it removes what the delete feed names; an extract
    without that feed loses the suppliers whose latest change marks them
    'Inactive' in the supplier change feed. Returns the row count per
    table before and after.
    """
    star = open_star(spark, source_dir)
    given = {"supplier_id": supplier_ids, "product_id": product_ids, "warehouse_id": warehouse_ids}
    explicit = any(ids is not None for ids in given.values())
    if not explicit and has_table(spark, source_dir, "dimension_deletes"):
        requests = read_table(spark, source_dir, "dimension_deletes")
        keys = {key: requests.select(key).where(F.col(key).isNotNull()) for key in given}
    else:
        keys = {key: spark.createDataFrame([(int(i),) for i in (ids or [])], f"{key} bigint") for key, ids in given.items()}
        if not explicit:
            latest = C.supplier_upsert(read_table(spark, source_dir, "supplier_registry"), read_table(spark, source_dir, "supplier_changes"))
            keys["supplier_id"] = latest.filter(F.col("status") == "Inactive").select("supplier_id")
    sup_keys, prod_keys, wh_keys = keys.values()
    replaced = {
        "suppliers": C.delete_rows(star.suppliers, sup_keys, "supplier_id"),
        "dim_supplier": C.delete_rows(star.dim_supplier, sup_keys, "supplier_id"),
        "products": C.delete_rows(star.products, prod_keys, "product_id"),
        "dim_product": C.delete_rows(star.dim_product, prod_keys, "product_id"),
        "inventory": C.delete_rows(C.delete_rows(star.inventory, prod_keys, "product_id"), wh_keys, "warehouse_id"),
        "warehouses": C.delete_rows(star.warehouses, wh_keys, "warehouse_id"),
        "dim_warehouse": C.delete_rows(star.dim_warehouse, wh_keys, "warehouse_id"),
    }
    out = _target(spark, "delete_dimension_rows", target)
    new = publish_version(spark, star, out, replaced, tag="deletes")
    rows = []
    for name in replaced:
        before = star.table(name).agg(F.count(F.lit(1)).alias("rows_before"))
        after = new.table(name).agg(F.count(F.lit(1)).alias("rows_after"))
        rows.append(before.crossJoin(after).select(F.lit(name).alias("table_name"), "rows_before", "rows_after"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def apply_product_changes(star: Star, feed: DataFrame, folder: str) -> tuple[Star, DataFrame]:
    """The product change feed folded in; invalid changes are kept with reasons."""
    judged = _written(C.judge_product_changes(feed, star.products), f"{folder}/judged")
    rejects = judged.filter(F.col("reason").isNotNull()).select("change_id", "product_id", "reason")
    return _products_changed(star, judged.filter(F.col("reason").isNull()), folder, {"product_change_rejects": rejects})


def _products_changed(star: Star, changes: DataFrame, folder: str, rejects: dict) -> tuple[Star, DataFrame]:
    products, inventory = C.product_upsert(star.products, changes, star.inventory)
    products = _written(products, f"{folder}/products")
    replaced = {"products": products, "dim_product": to_dim_product(products), "inventory": inventory}
    return publish_version(star.spark, star, folder, replaced, rejects, tag="products"), products


def product_upsert(spark: SparkSession, source_dir: str, changes: DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Create or partially update products in both models; created products get a default inventory row.

    ``changes`` holds product_id (null creates), product fields (null keeps)
    and ``seq`` (change order); by default it is the extract's product change
    feed, whose invalid changes are kept with reasons. In an extract without
    that feed each product moves to the price of its most recent order line.
    Returns the resulting products table.
    """
    star = open_star(spark, source_dir)
    out = _target(spark, "product_upsert", target)
    if changes is None and has_table(spark, source_dir, "product_changes"):
        return apply_product_changes(star, read_table(spark, source_dir, "product_changes"), out)[1]
    if changes is None:
        changes = C.latest_price_changes(star.items(), star.products)
    return _products_changed(star, changes, out, {})[1]


# Feeds of the daily run, in the order they apply.
DAILY_FEEDS = {
    "supplier_changes": apply_supplier_changes,
    "warehouse_changes": apply_warehouse_changes,
    "product_changes": apply_product_changes,
    "inventory_changes": apply_inventory_changes,
    "order_requests": apply_order_requests,
    "shipment_updates": apply_carrier_updates,
    "order_changes": apply_status_changes,
}
# Tables the daily run reports on, with their keys.
REPORTED_TABLES = {
    "customers": "customer_id", "products": "product_id", "suppliers": "supplier_id", "warehouses": "warehouse_id",
    "orders": "order_id", "shipments": "order_id", "inventory": "inventory_id", "fact_order": "fact_id",
}


def compare_stars(before: Star, after: Star) -> DataFrame:
    """Per table: rows before, added, removed, changed and after.

    Folders that both versions share hold equal rows and are not read. Of the
    fact, only delay and risk level count as changes.
    """
    parts = []
    for name, key in REPORTED_TABLES.items():
        old, new = (([f for f, _ in month_folders(s)] if name == "fact_order" else s.paths(name)) for s in (before, after))
        own, fresh = ([f for f in folders if f not in other] for folders, other in ((old, new), (new, old)))
        empty = before.table(name).limit(0)
        fields = ["delivery_delay", "risk_level"] if name == "fact_order" else [c for c in empty.columns if c != key]
        counts = table_changes(before.read(own) if own else empty, after.read(fresh) if fresh else empty, key, fields)
        sizes = [s.table(name).agg(F.count(F.lit(1)).alias(c)) for s, c in ((before, "rows_before"), (after, "rows_after"))]
        parts.append(counts.crossJoin(sizes[0]).crossJoin(sizes[1]).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_added", "rows_removed", "rows_changed", "rows_after"
        ))
    return reduce(DataFrame.unionByName, parts)


def daily_change_run(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Apply every change feed of the extract to its loaded tables and report what each table gained, lost and changed.

    Every feed sees the tables as the one before left them. The result is
    published in ``target`` as one version, so readers never see some feeds
    applied and others not, and a failed run changes nothing for them.
    """
    base, out = open_star(spark, source_dir), _target(spark, "daily", target)

    def work(run_id: str) -> tuple[Star, dict]:
        star = base
        for feed, step in DAILY_FEEDS.items():
            star, _ = step(star, read_table(spark, source_dir, feed), f"{out}/steps/{run_id}/{feed}")
        return publish_version(spark, star, out, tag="daily"), {}

    return compare_stars(base, logged_run(spark, out, work))
