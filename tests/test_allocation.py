"""Stock given to open order lines: against reference SQL, and with one product on most lines."""

from pyspark.sql import functions as F

from cargolens.functions.sequence import with_total_before
from cargolens.operators.inventory import OPEN_ORDER_ALLOCATION_SQL, open_order_allocation
from cargolens.plans import reporting as R
from cargolens.plans.warehouse import open_star
from tests.conftest import assert_same_rows


def test_extracts_equal_reference_sql(spark, sf001, duck_sf001, odd_dir, duck_odd):
    assert_same_rows(R.open_order_allocation(spark, sf001), duck_sf001, OPEN_ORDER_ALLOCATION_SQL)
    assert_same_rows(R.open_order_allocation(spark, odd_dir), duck_odd, OPEN_ORDER_ALLOCATION_SQL)


def test_units_given_are_the_smaller_of_stock_and_demand(spark, sf001):
    star = open_star(spark, sf001)
    every = tuple(r[0] for r in star.items().select("order_status").distinct().collect() if r[0])
    stock = {(r.product_id, r.warehouse_id): r.s for r in star.inventory.groupBy("product_id", "warehouse_id").agg(F.sum("stock_level").alias("s")).collect()}
    sums = R.open_order_allocation(spark, sf001, every).groupBy("product_id", "warehouse_id").agg(F.sum("quantity").alias("q"), F.sum("allocated").alias("a"), F.max("backordered").alias("b"))
    rows = sums.collect()
    assert rows and all(r.a == min(r.q, max(0, stock.get((r.product_id, r.warehouse_id), 0))) for r in rows)
    assert any(r.b > 0 for r in rows) and any(r.a > 0 for r in rows)


def test_lines_are_served_in_order_and_in_part(spark):
    lines = [(1, 7, "PENDING", 4, 2), (2, 7, "PROCESSING", 3, 1), (3, 7, "PENDING", 2, 2), (4, 7, "COMPLETE", 9, 0), (5, 8, "PENDING", 1, 0), (6, 9, "PENDING", 0, 0), (7, 9, "PENDING", 2, 0)]
    items = spark.createDataFrame([(i, i, p, 1, s, q, t) for i, p, s, q, t in lines], "order_item_id long, order_id long, product_id long, warehouse_id long, order_status string, quantity int, order_ts int")
    stock = spark.createDataFrame([(7, 1, 6), (7, 1, 2), (7, 2, 50), (9, 1, -3)], "product_id long, warehouse_id long, stock_level int")
    got = {r.order_item_id: (r.allocated, r.backordered) for r in open_order_allocation(items, stock).collect()}
    assert got == {2: (3, 0), 1: (4, 0), 3: (1, 1), 5: (0, 1), 7: (0, 2)}
    assert open_order_allocation(items.limit(0), stock).count() == 0


def test_totals_of_a_key_on_most_rows_are_spread_over_ranges(spark):
    rows = spark.range(50_000).select((F.col("id") % 10 < 2).cast("int").alias("key"), F.xxhash64("id").alias("at"), "id", (F.col("id") % 7).alias("n"))
    got = with_total_before(rows, ["key"], ["at", "id"], "n").collect()
    assert len(got) == 50_000
    total = {0: 0, 1: 0}
    for r in sorted(got, key=lambda r: (r.key, r["at"], r.id)):
        assert r.before == total[r.key]
        total[r.key] += r.n
