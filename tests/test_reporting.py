"""Each analytical job equals its reference SQL run in DuckDB over the same inputs."""

import pytest

from cargolens.operators import analytics as A
from cargolens.operators import inventory as I
from cargolens.operators import listing as L
from cargolens.operators import scoring as S
from cargolens.plans import reporting as R
from tests.conftest import assert_same_rows

CASES = [
    ("supplier_delay_ranking", lambda s, d: R.supplier_delay_ranking(s, d), A.supplier_delay_ranking_sql(), True),
    ("supplier_delay_ranking_5", lambda s, d: R.supplier_delay_ranking(s, d, n=5), A.supplier_delay_ranking_sql(5), True),
    ("monthly_sales_trend", R.monthly_sales_trend, A.monthly_sales_trend_sql(), False),
    ("monthly_sales_trend_2025_3", lambda s, d: R.monthly_sales_trend(s, d, 2025, 3), A.monthly_sales_trend_sql(2025, 3), False),
    ("yearly_summary", R.yearly_summary, A.yearly_summary_sql(), False),
    ("yearly_summary_2024", lambda s, d: R.yearly_summary(s, d, 2024), A.yearly_summary_sql(2024), False),
    ("monthly_order_delays", R.monthly_order_delays, A.monthly_order_delays_sql(), True),
    ("monthly_risk_distribution", R.monthly_risk_distribution, A.monthly_risk_distribution_sql(), False),
    ("monthly_risk_distribution_2026_1", lambda s, d: R.monthly_risk_distribution(s, d, 2026, 1), A.monthly_risk_distribution_sql(2026, 1), False),
    ("segment_revenue", R.segment_revenue, A.SEGMENT_REVENUE_SQL, False),
    ("delivery_by_mode", R.delivery_by_mode, A.DELIVERY_BY_MODE_SQL, False),
    ("delay_summary_by_mode", R.delay_summary_by_mode, A.DELAY_SUMMARY_BY_MODE_SQL, True),
    ("late_by_mode_status", R.late_by_mode_status, A.LATE_BY_MODE_STATUS_SQL, False),
    ("high_risk_lines", R.high_risk_lines, A.HIGH_RISK_LINES_SQL, True),
    ("late_deliveries_top", R.late_deliveries_top, A.late_deliveries_top_sql(), True),
    ("critical_late_shipments", R.critical_late_shipments, A.critical_late_shipments_sql(), True),
    ("top_revenue_products", R.top_revenue_products, A.top_revenue_products_sql(), True),
    ("top_revenue_products_2025", lambda s, d: R.top_revenue_products(s, d, 20, 2025), A.top_revenue_products_sql(20, 2025), True),
    ("high_risk_products", R.high_risk_products, A.high_risk_products_sql(), True),
    ("cost_by_category", R.cost_by_category, A.COST_BY_CATEGORY_SQL, True),
    ("cost_by_warehouse_city", R.cost_by_warehouse_city, A.COST_BY_WAREHOUSE_CITY_SQL, True),
    ("kpi_summary", R.kpi_summary, A.KPI_SUMMARY_SQL, False),
    ("risk_distribution", R.risk_distribution, A.RISK_DISTRIBUTION_SQL, True),
    ("overall_risk_summary", R.overall_risk_summary, A.OVERALL_RISK_SUMMARY_SQL, False),
    ("supplier_composite_score", R.supplier_composite_score, S.SUPPLIER_COMPOSITE_SCORE_SQL, True),
    ("supplier_ranking_weighted", R.supplier_ranking_weighted, S.SUPPLIER_RANKING_WEIGHTED_SQL, True),
    ("supplier_rating_top", R.supplier_rating_top, S.supplier_rating_top_sql(), True),
    ("supplier_performance", R.supplier_performance, S.SUPPLIER_PERFORMANCE_SQL, True),
    ("supplier_risk_score", R.supplier_risk_score, S.SUPPLIER_RISK_SCORE_SQL, True),
    ("supplier_tiering", R.supplier_tiering, S.SUPPLIER_TIERING_SQL, True),
    ("warehouse_performance", R.warehouse_performance, S.WAREHOUSE_PERFORMANCE_SQL, False),
    ("warehouse_tiering", R.warehouse_tiering, S.WAREHOUSE_TIERING_SQL, True),
    ("warehouse_risk_score", R.warehouse_risk_score, S.WAREHOUSE_RISK_SCORE_SQL, True),
    ("shipping_mode_tiering", R.shipping_mode_tiering, S.SHIPPING_MODE_TIERING_SQL, True),
    ("delivery_mode_suggestions", R.delivery_mode_suggestions, S.DELIVERY_MODE_SUGGESTIONS_SQL, True),
    ("transport_mode_recommendation", R.transport_mode_recommendation, S.TRANSPORT_MODE_RECOMMENDATION_SQL, False),
    ("inventory_status_counts", R.inventory_status_counts, I.INVENTORY_STATUS_COUNTS_SQL, False),
    ("inventory_status_report", R.inventory_status_report, I.INVENTORY_STATUS_REPORT_SQL, True),
    ("inventory_category_search", lambda s, d: R.inventory_category_search(s, d, "PANEL"), I.inventory_category_search_sql("panel"), True),
    ("inventory_shortage", R.inventory_shortage, I.INVENTORY_SHORTAGE_SQL, True),
    ("replenishment_plan", R.replenishment_plan, I.replenishment_plan_sql(), True),
    ("replenishment_plan_5", lambda s, d: R.replenishment_plan(s, d, 5), I.replenishment_plan_sql(5), True),
    ("warehouse_utilization", R.warehouse_utilization, I.WAREHOUSE_UTILIZATION_SQL, True),
    ("order_listing", R.order_listing, L.order_listing_sql(), True),
    ("order_detail_nested", R.order_detail_nested, L.ORDER_DETAIL_NESTED_SQL, False),
    ("shipment_listing", R.shipment_listing, L.shipment_listing_sql(), True),
    ("delayed_shipments_operational", R.delayed_shipments_operational, L.delayed_shipments_operational_sql(), True),
    ("loss_order_actions", R.loss_order_actions, L.loss_order_actions_sql(), True),
    ("product_listing", R.product_listing, L.PRODUCT_LISTING_SQL, True),
    ("supplier_listing", R.supplier_listing, L.SUPPLIER_LISTING_SQL, True),
    ("supplier_search_page", lambda s, d: R.supplier_search_page(s, d, "EXAMPLE", None, 1, 2), L.supplier_search_page_sql("example", None, 1, 2), True),
    ("supplier_search_page_2", lambda s, d: R.supplier_search_page(s, d, "", "Active", 2, 2), L.supplier_search_page_sql("", "Active", 2, 2), True),
    ("status_counters", R.status_counters, L.STATUS_COUNTERS_SQL, False),
    ("report_summary_stats", R.report_summary_stats, A.REPORT_SUMMARY_STATS_SQL, False),
    ("inventory_categories", lambda s, d: R.inventory_categories(s, d, "Lite"), I.inventory_categories_sql("lite"), True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, duck_sf001, name, job, sql, ordered):
    assert_same_rows(job(spark, sf001), duck_sf001, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, duck_odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), duck_odd, sql, ordered=ordered)
