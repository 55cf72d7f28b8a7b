from cargolens.operators import star_sql
from cargolens.plans import etl
from tests.conftest import assert_same_rows


def test_clean_order_items_matches_reference(spark, sf001, duck_sf001):
    assert_same_rows(etl.clean_order_items(spark, sf001), duck_sf001, star_sql.CLEAN_ORDER_ITEMS_SQL)


def test_quarantine_matches_reference(spark, sf001, duck_sf001):
    assert_same_rows(etl.quarantine_order_items(spark, sf001), duck_sf001, star_sql.QUARANTINE_ORDER_ITEMS_SQL)


def test_operational_tables_match_reference(spark, sf001, duck_sf001):
    for job, sql in [
        (etl.customers_table, star_sql.CUSTOMERS_TABLE_SQL),
        (etl.dim_customer, star_sql.DIM_CUSTOMER_SQL),
        (etl.products_table, star_sql.PRODUCTS_TABLE_SQL),
        (etl.dim_product, star_sql.DIM_PRODUCT_SQL),
        (etl.orders_rollup, star_sql.ORDERS_ROLLUP_SQL),
        (etl.shipments_table, star_sql.SHIPMENTS_TABLE_SQL),
        (etl.inventory_load, star_sql.INVENTORY_LOAD_SQL),
        (etl.dim_supplier, star_sql.DIM_SUPPLIER_SQL),
        (etl.dim_warehouse, star_sql.DIM_WAREHOUSE_SQL),
        (etl.dim_date, star_sql.DIM_DATE_SQL),
    ]:
        assert_same_rows(job(spark, sf001), duck_sf001, sql)


def test_load_counts_add_up(spark, sf001):
    row = etl.etl_run_log(spark, sf001).first()
    assert row.status == "SUCCESS"
    assert row.lines_read == row.duplicates_removed + row.lines_rejected + row.lines_loaded
    assert row.lines_loaded == etl.clean_order_items(spark, sf001).count()
    assert row.lines_rejected == etl.quarantine_order_items(spark, sf001).count()


def test_fact_keys_resolve(spark, sf001):
    fact = etl.fact_order(spark, sf001)
    ship = etl.dim_shipping(spark, sf001)
    assert ship.count() == ship.select("shipping_id").distinct().count()
    assert fact.join(ship, "shipping_id", "left_anti").count() == 0
    assert fact.join(etl.dim_date(spark, sf001), "date_id", "left_anti").count() == 0


def test_compact_rupees(spark):
    from cargolens.functions.formatting import compact_rupees

    df = spark.createDataFrame([(12345678.0,), (345000.0,), (1234567.0,), (99999.0,), (950.0,), (-1234.0,)], "a double")
    out = [r.t for r in df.select(compact_rupees(df.a).alias("t")).collect()]
    assert out == ["₹1.23 Cr", "₹3.45 L", "₹12.35 L", "₹99,999", "₹950", "₹-1,234"]
