"""Peak demand within the lead time against sums over every span."""

from cargolens.operators.inventory import STOCK_STRESS_TEST_SQL
from cargolens.operators.inventory import stock_stress_test as stress
from cargolens.plans import reporting as R
from tests.conftest import assert_same_rows


def test_extracts_equal_reference_sql(spark, sf001, duck_sf001, odd_dir, duck_odd):
    assert_same_rows(R.stock_stress_test(spark, sf001), duck_sf001, STOCK_STRESS_TEST_SQL)
    assert_same_rows(R.stock_stress_test(spark, odd_dir), duck_odd, STOCK_STRESS_TEST_SQL)


def test_gaps_ties_and_items_without_sales(spark):
    stock = spark.createDataFrame([(1, 10, 1, 4, 3), (2, 20, 1, 5, 1), (3, 30, 1, 0, 0), (4, 40, 1, 7, 2)], "inventory_id long, product_id long, warehouse_id long, stock_level int, lead_time_days int")
    sales = [(10, 20240228, 2), (10, 20240301, 3), (10, 20240302, 1), (10, 20240310, 5), (20, 20240101, 5), (20, 20240102, 5), (30, 20240101, 1), (30, 20240101, 1)]
    fact = spark.createDataFrame([(p, 1, d, q) for p, d, q in sales], "product_id long, warehouse_id long, date_id int, quantity int")
    got = {r.inventory_id: (r.units_sold, r.peak_demand, str(r.peak_end), r.shortfall) for r in stress(stock, fact).collect()}
    assert got == {1: (11, 5, "2024-03-01", 1), 2: (10, 5, "2024-01-01", 0), 3: (2, 2, "2024-01-01", 2), 4: (0, 0, "None", 0)}
