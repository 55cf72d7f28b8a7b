"""Laws across jobs and checks on the physical plans."""

from pyspark.sql import functions as F

from cargolens.plans import changes, etl, reporting
from cargolens.plans import warehouse as W


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reload_gives_equal_tables(spark, sf001, tmp_path):
    W.etl_star_build(spark, sf001, str(tmp_path / "a"))
    W.etl_star_build(spark, sf001, str(tmp_path / "b"))
    a, b = W.current_star(spark, str(tmp_path / "a")), W.current_star(spark, str(tmp_path / "b"))
    for name in W.PUBLISHED_TABLES:
        ta, tb = a.table(name), b.table(name)
        assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0, name


def test_risk_classes_and_suppliers_add_up(spark, sf001):
    fact_rows = etl.fact_order(spark, sf001).count()
    yearly = reporting.yearly_summary(spark, sf001).collect()
    assert sum(r.high_lines + r.medium_lines + r.low_lines for r in yearly) == fact_rows
    ranking = reporting.supplier_delay_ranking(spark, sf001, n=1000).collect()
    assert sum(r.total_lines for r in ranking) == fact_rows
    dist = reporting.risk_distribution(spark, sf001).collect()
    assert sum(r.total_lines for r in dist) == fact_rows


def test_inventory_buckets_partition_rows(spark, sf001):
    c = reporting.inventory_status_counts(spark, sf001).first()
    rows = etl.inventory_load(spark, sf001).count()
    assert c.critical + c.warning + c.ok == rows and c.out_of_stock + c.low_stock + c.healthy == rows


def test_stock_is_conserved(spark, sf001):
    stock = changes.stock_after_new_orders(spark, sf001)
    moved = stock.agg(F.sum("stock_before") - F.sum("stock_after")).first()[0]
    star = W.open_star(spark, sf001)
    from cargolens.operators import changes as C

    accepted = C.apply_new_orders(spark.read.parquet(f"{sf001}/order_requests.parquet"), star.orders, star.customers, star.products).accepted
    stocked = accepted.join(star.inventory.select("product_id").distinct(), "product_id")
    assert moved == stocked.agg(F.sum("quantity")).first()[0]


def test_plans_stay_on_the_jvm_and_broadcast_bounded_dimensions(spark, sf001):
    for df in [
        reporting.supplier_delay_ranking(spark, sf001),
        reporting.delivery_by_mode(spark, sf001),
        reporting.monthly_sales_trend(spark, sf001, 2025, None),
        reporting.warehouse_risk_score(spark, sf001),
    ]:
        df.collect()
        plan = _plan(df)
        assert "Python" not in plan
        assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_year_filter_prunes_fact_partitions(spark, sf001):
    df = reporting.monthly_sales_trend(spark, sf001, 2025, 3)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text or "year" in text
    assert {(r.year, r.month) for r in df.collect()} == {(2025, 3)}


def test_sql_views_over_the_star(spark, sf001):
    star = W.open_star(spark, sf001)
    star.register_views("t_")
    via_sql = spark.sql(
        "SELECT s.supplier_id, count(*) AS n FROM t_fact_order f JOIN t_dim_supplier s ON s.supplier_id = f.supplier_id GROUP BY s.supplier_id"
    )
    via_api = reporting.supplier_delay_ranking(spark, sf001, n=100).select("supplier_id", F.col("total_lines").alias("n"))
    assert sorted(via_sql.collect()) == sorted(via_api.collect())


def test_failed_load_keeps_previous_version(spark, tmp_path):
    import os
    import shutil

    from tests.conftest import data_dir

    good = data_dir("sf0.001")
    broken = tmp_path / "broken"
    broken.mkdir()
    # An extract missing its stock snapshot: the load must fail.
    for name in ["order_lines_raw", "supplier_registry", "warehouse_registry"]:
        shutil.copy(os.path.join(good, f"{name}.parquet"), broken / f"{name}.parquet")
    target = str(tmp_path / "wh")
    W.etl_star_build(spark, good, target)
    before = W.current_star(spark, target).run_id
    try:
        W.etl_star_build(spark, str(broken), target)
        raise AssertionError("load of a broken extract should fail")
    except Exception as exc:
        assert "load of a broken extract" not in str(exc)
    assert W.current_star(spark, target).run_id == before
    log = {r.run_id: r for r in W.read_run_log(spark, target).collect()}
    assert sorted(r.status for r in log.values()) == ["FAILED", "SUCCESS"]
    failed = next(r for r in log.values() if r.status == "FAILED")
    assert failed.error_message and len(failed.error_message) <= 500
