"""The tables with nulls, repeated rows and repeated keys give the reference results too."""

from cargolens.operators import changes as C
from cargolens.operators import listing as L
from cargolens.operators import star_sql
from cargolens.plans import changes, etl, reporting
from tests.conftest import assert_same_rows


def test_cleaning_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(etl.clean_order_items(spark, odd_dir), duck_odd, star_sql.CLEAN_ORDER_ITEMS_SQL)
    assert_same_rows(etl.quarantine_order_items(spark, odd_dir), duck_odd, star_sql.QUARANTINE_ORDER_ITEMS_SQL)
    assert_same_rows(etl.orders_rollup(spark, odd_dir), duck_odd, star_sql.ORDERS_ROLLUP_SQL)
    assert_same_rows(etl.customers_table(spark, odd_dir), duck_odd, star_sql.CUSTOMERS_TABLE_SQL)


def test_listings_and_changes_on_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(reporting.status_counters(spark, odd_dir), duck_odd, L.STATUS_COUNTERS_SQL)
    assert_same_rows(reporting.order_detail_nested(spark, odd_dir), duck_odd, L.ORDER_DETAIL_NESTED_SQL)
    assert_same_rows(changes.new_order_rejects(spark, odd_dir), duck_odd, C.NEW_ORDER_REJECTS_SQL)
