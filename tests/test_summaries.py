"""Headline figures from stored month summaries, integrity rules on broken tables, and views that lack columns."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.operators.analytics import kpi_summary, kpi_summary_approx
from cargolens.operators.integrity import REFERENCES, TABLE_KEYS, UNIQUE, star_integrity_check
from cargolens.plans import etl
from cargolens.plans import reporting as R
from cargolens.plans.warehouse import open_star


def test_estimates_are_close_and_other_figures_equal(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        exact, near = R.kpi_summary(spark, folder).first().asDict(), R.kpi_summary_approx(spark, folder).first().asDict()
        for name, value in near.items():
            if name in ("total_orders", "total_customers"):
                assert abs(value - exact[name]) <= 0.05 * exact[name]
            elif name != "risk_score":
                assert value == exact[name], name
        assert near == R.kpi_summary_approx(spark, folder).first().asDict()


def test_no_fact_row_is_copied_for_distinct_counts(spark, sf001):
    for job in (R.kpi_summary, R.monthly_order_delays):
        assert "Expand" not in job(spark, sf001)._jdf.queryExecution().executedPlan().toString()


def one_rule_at_a_time(tables):
    found = {}
    for rule, (child, column, parent) in REFERENCES.items():
        keys = {r[0] for r in tables[parent].select(TABLE_KEYS[parent]).collect()}
        found[rule] = sum(r[0] is not None and r[0] not in keys for r in tables[child].select(column).collect())
    for rule, (name, column) in UNIQUE.items():
        found[rule] = tables[name].groupBy(column).count().where("count > 1").count()
    return found


def test_integrity_rules_find_what_single_checks_find(spark, odd_dir):
    star = open_star(spark, odd_dir)
    tables = {name: star.table(name) for name in TABLE_KEYS}
    fact = tables["fact_order"]
    lost = fact.withColumn("customer_id", F.when(F.col("fact_id") % 3 == 0, -1).when(F.col("fact_id") % 3 == 1, F.col("customer_id")).cast("long"))
    broken = tables | {"fact_order": reduce(DataFrame.unionByName, [lost, lost, fact.limit(5)]), "dim_product": tables["dim_product"].limit(2), "products": tables["products"].limit(0)}
    got = {r.rule: r.violations for r in star_integrity_check(broken).collect()}
    assert got.pop("orders_null_required") == tables["orders"].where("customer_id is null or product_id is null or sales is null or profit is null").count()
    assert got == one_rule_at_a_time(broken) and got["fact_customer_orphans"] > 0 and got["fact_order_duplicate_key"] > 0
    assert all(r.passed == (r.violations == 0) for r in star_integrity_check(tables).collect())


def test_role_views_have_their_promised_columns(spark, sf001):
    public, admin = (R.role_column_projection(spark, sf001, "supplier", role) for role in ("public", "admin"))
    assert "currency" in public.columns and "on_time_rate" not in public.columns
    assert {"currency", "on_time_rate", "total_sales"} <= set(admin.columns)
    assert admin.where("composite_score is not null").count() == 0 < admin.count()


def test_table_counts_and_clearing(spark, sf001):
    counts = {r.table_name: r.row_count for r in etl.warehouse_table_counts(spark, sf001).collect()}
    star = open_star(spark, sf001)
    assert counts == {name: star.table(name).count() for name in counts} and len(counts) == 7
    assert {r.row_count for r in etl.clear_warehouse(spark, sf001).collect()} == {0}
    assert star.fact().count() == counts["fact_order"]


def test_public_figures_name_no_money(spark, sf001):
    row = R.public_dashboard_stats(spark, sf001).first().asDict()
    exact = R.kpi_summary(spark, sf001).first().asDict() | R.inventory_status_counts(spark, sf001).first().asDict()
    assert row == {name: exact[name] for name in row} and not {"revenue", "profit", "risk_score"} & set(row)


def test_delay_percentiles_are_near_exact_ones(spark, sf001):
    star = open_star(spark, sf001)
    delays = {}
    for mode, delay in star.fact().join(star.dim_shipping, "shipping_id").where("delivery_delay is not null").select("shipping_mode", "delivery_delay").collect():
        delays.setdefault(mode, []).append(delay)
    for row in R.delay_percentiles_approx(spark, sf001).collect():
        values = sorted(delays[row.shipping_mode])
        for share, name in ((0.5, "p50"), (0.9, "p90"), (0.95, "p95"), (0.99, "p99")):
            around = [values[min(len(values) - 1, max(0, int(len(values) * s)))] for s in (share - 0.01, share + 0.01)]
            assert around[0] <= row[name] <= around[1]


def test_nested_stock_lists_equal_the_inventory(spark, sf001):
    star = open_star(spark, sf001)
    known = {r.product_id for r in star.products.collect()}
    expected = sorted((r.warehouse_id, r.product_id, r.stock_level) for r in star.inventory.collect() if r.product_id in known)
    rows = R.warehouse_inventory_nested(spark, sf001).collect()
    assert sorted((r.warehouse_id, i.product_id, i.stock_level) for r in rows for i in r.inventory) == expected
    assert len(rows) == star.warehouses.count()


def test_activity_feed_is_newest_first(spark, sf001):
    rows = R.recent_activity_feed(spark, sf001, 20).collect()
    assert {r.activity_type.split("_")[0] for r in rows} >= {"order", "load", "stock"}
    times = [r.event_time for r in rows if r.event_time]
    assert times == sorted(times, reverse=True)
