"""Change jobs against their reference SQL, plus the laws they must keep."""

from pyspark.sql import functions as F

from cargolens.operators import changes as C
from cargolens.plans import changes as J
from cargolens.plans.warehouse import current_star
from tests.conftest import assert_same_rows


def test_new_orders_match_reference(spark, sf001, duck_sf001, tmp_path):
    accepted = J.apply_new_orders(spark, sf001, target=str(tmp_path / "wh"))
    assert_same_rows(accepted, duck_sf001, C.APPLY_NEW_ORDERS_SQL)
    assert_same_rows(J.new_order_rejects(spark, sf001), duck_sf001, C.NEW_ORDER_REJECTS_SQL)
    assert_same_rows(J.stock_after_new_orders(spark, sf001), duck_sf001, C.STOCK_AFTER_NEW_ORDERS_SQL)
    star = current_star(spark, str(tmp_path / "wh"))
    orders = star.orders
    assert orders.count() == orders.select("order_id").distinct().count()
    fact = star.fact()
    assert fact.join(star.dim_shipping, "shipping_id", "left_anti").count() == 0
    assert fact.join(star.dim_date, "date_id", "left_anti").count() == 0


def test_every_request_is_accepted_or_rejected(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/order_requests.parquet").select("request_id").distinct()
    star_requests = requests.count()
    rej = J.new_order_rejects(spark, sf001).count()
    from cargolens.plans.warehouse import open_star

    s = open_star(spark, sf001)
    acc = C.apply_new_orders(spark.read.parquet(f"{sf001}/order_requests.parquet"), s.orders, s.customers, s.products).accepted.count()
    assert acc + rej == star_requests


def test_shipment_updates_match_reference(spark, sf001, duck_sf001, tmp_path):
    applied = J.apply_shipment_updates(spark, sf001, target=str(tmp_path / "wh"))
    assert_same_rows(applied, duck_sf001, C.APPLY_SHIPMENT_UPDATES_SQL)
    star = current_star(spark, str(tmp_path / "wh"))
    fact = star.fact()
    assert fact.join(star.dim_shipping, "shipping_id", "left_anti").count() == 0
    changed = fact.join(applied.select("order_id", F.col("delivery_delay").alias("applied_delay"), F.col("risk_level").alias("applied_risk")), "order_id")
    assert changed.count() > 0
    assert changed.filter((F.col("delivery_delay") != F.col("applied_delay")) | (F.col("risk_level") != F.col("applied_risk"))).count() == 0


def test_order_changes_match_reference(spark, sf001, duck_sf001, tmp_path):
    outcome = J.apply_order_changes(spark, sf001, target=str(tmp_path / "wh"))
    assert_same_rows(outcome, duck_sf001, C.APPLY_ORDER_CHANGES_SQL)
    star = current_star(spark, str(tmp_path / "wh"))
    deleted = outcome.filter("deleted").select("order_id")
    assert star.orders.join(deleted, "order_id").count() == 0
    assert star.shipments.join(deleted, "order_id").count() == 0


def test_supplier_upsert_matches_reference(spark, sf001, duck_sf001, tmp_path):
    assert_same_rows(J.supplier_upsert(spark, sf001, target=str(tmp_path / "wh")), duck_sf001, C.SUPPLIER_UPSERT_SQL)


def test_inventory_upsert_matches_reference(spark, sf001, duck_sf001, tmp_path):
    result = J.inventory_upsert(spark, sf001, target=str(tmp_path / "wh"))
    assert_same_rows(result, duck_sf001, C.INVENTORY_UPSERT_SQL, ignore=("inventory_id",))
    assert result.count() == result.select("product_id", "warehouse_id").distinct().count()
    assert result.count() == result.select("inventory_id").distinct().count()


def test_supplier_upsert_sequential_rules(spark):
    registry = spark.createDataFrame(
        [(1, "Acme", "a@x.example", "1", 4.0, "Active")],
        "supplier_id bigint, supplier_name string, email string, phone string, rating double, status string",
    )
    # Made-up change feed: a rating change, a nameless change for an unknown id, then its creation and a later update.
    changes = spark.createDataFrame(
        [
            (1, 1, None, None, None, 3.0, None, "2024-01-01 00:00:00"),
            (2, 9, None, None, None, 2.0, None, "2024-01-02 00:00:00"),
            (3, 9, "Newco", None, None, None, None, "2024-01-03 00:00:00"),
            (4, 9, None, None, "555", None, "Review", "2024-01-04 00:00:00"),
        ],
        "change_id bigint, supplier_id bigint, supplier_name string, email string, phone string, rating double, status string, changed_ts string",
    ).withColumn("changed_ts", F.to_timestamp_ntz("changed_ts"))
    out = {r.supplier_id: r for r in C.supplier_upsert(registry, changes).collect()}
    assert out[1].rating == 3.0 and out[1].email == "a@x.example" and not out[1].is_new
    assert out[9].is_new and out[9].rating == 5.0 and out[9].phone == "555" and out[9].status == "Review" and out[9].email == ""


def test_product_upsert_reprices_and_creates(spark, sf001, tmp_path):
    from cargolens.plans.warehouse import open_star

    star = open_star(spark, sf001)
    changes = C.latest_price_changes(star.items(), star.products)
    n_changed = changes.count()
    products = J.product_upsert(spark, sf001, changes, target=str(tmp_path / "wh"))
    assert products.count() == star.products.count()
    before = star.products.select("product_id", F.col("product_price").alias("old"))
    moved = products.join(before, "product_id").filter(F.col("product_price") != F.col("old")).count()
    assert moved == n_changed
    # Made-up create: one new product without an id.
    create = spark.createDataFrame(
        [(None, 1, "Tools", "Test Widget", None, "0", None, 1)],
        "product_id bigint, category_id int, category_name string, product_name string, product_price decimal(12,2), "
        "product_status string, description string, seq bigint",
    )
    created, inventory = C.product_upsert(star.products, create, star.inventory)
    new_id = created.agg(F.max("product_id")).first()[0]
    assert new_id > star.products.agg(F.max("product_id")).first()[0]
    assert inventory.filter(F.col("product_id") == new_id).count() == 1


def test_report_bundle_and_integrity(spark, sf001, tmp_path):
    from cargolens.plans import etl, reporting

    counts = {r.dataset: r.row_count for r in reporting.report_bundle_export(spark, sf001, path=str(tmp_path / "rep")).collect()}
    assert counts["summary"] == 1 and counts["top_delayed_suppliers"] == 5 and counts["urgent_reorders"] == 5
    assert counts["high_risk_lines"] == reporting.high_risk_lines(spark, sf001).count()
    rules = {r.rule: r for r in etl.star_integrity_check(spark, sf001).collect()}
    for name, r in rules.items():
        if name.startswith("fact_") or name.endswith("_duplicate_key"):
            assert r.passed, name
