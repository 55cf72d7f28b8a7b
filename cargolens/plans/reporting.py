"""Analytical jobs over a loaded extract: ``job(spark, source_dir, **params)``.

Each job opens the extract's published warehouse (loading it once if needed)
and returns the lazy result of one operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cargolens.operators import analytics as A
from cargolens.operators import departures as D
from cargolens.operators import history as H
from cargolens.operators import inventory as I
from cargolens.operators import listing as L
from cargolens.operators import scoring as S
from cargolens.operators.cleaning import first_copies
from cargolens.plans.summaries import fact_summaries
from cargolens.plans.warehouse import Star, open_star, read_run_log
from cargolens.session import work_root
from cargolens.sources.tables import read_raw_order_lines, read_table


def _star(spark: SparkSession, source_dir: str) -> Star:
    return open_star(spark, source_dir)


# ---------------------------------------------------------------- fact analytics


def supplier_delay_ranking(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    s = _star(spark, source_dir)
    return A.supplier_delay_ranking(s.fact(), s.dim_supplier, n)


def monthly_sales_trend(spark: SparkSession, source_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    s = _star(spark, source_dir)
    return A.monthly_sales_trend(s.fact(), s.dim_date, year, month)


def yearly_summary(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    s = _star(spark, source_dir)
    return A.yearly_summary(s.fact(), s.dim_date, year)


def monthly_order_delays(spark: SparkSession, source_dir: str, n: int = 24) -> DataFrame:
    s = _star(spark, source_dir)
    return A.monthly_order_delays(s.fact(), s.dim_date, n)


def monthly_risk_distribution(spark: SparkSession, source_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    s = _star(spark, source_dir)
    return A.monthly_risk_distribution(s.fact(), s.dim_date, year, month)


def segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.segment_revenue(s.fact(), s.dim_customer)


def delivery_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.delivery_by_mode(s.fact(), s.dim_shipping)


def delay_summary_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.delay_summary_by_mode(s.fact(), s.dim_shipping)


def late_by_mode_status(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.late_by_mode_status(s.fact(), s.dim_shipping)


def delay_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.delay_percentiles_approx(s.fact(), s.dim_shipping)


def high_risk_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.high_risk_lines(s.fact(), s.dim_customer, s.dim_product, s.dim_shipping, s.dim_date)


def late_deliveries_top(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    s = _star(spark, source_dir)
    return A.late_deliveries_top(s.fact(), s.dim_customer, s.dim_product, s.dim_supplier, s.dim_warehouse, s.dim_shipping, n)


def critical_late_shipments(spark: SparkSession, source_dir: str, n: int = 30) -> DataFrame:
    s = _star(spark, source_dir)
    return A.critical_late_shipments(s.fact(), s.dim_customer, s.dim_product, s.dim_supplier, s.dim_warehouse, s.dim_shipping, n)


def top_revenue_products(spark: SparkSession, source_dir: str, n: int = 20, year: int | None = None) -> DataFrame:
    s = _star(spark, source_dir)
    return A.top_revenue_products(s.fact(), s.dim_product, n, year)


def high_risk_products(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    s = _star(spark, source_dir)
    return A.high_risk_products(s.fact(), s.dim_product, n)


def cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.cost_by_category(s.fact(), s.dim_product)


def cost_by_warehouse_city(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.cost_by_warehouse_city(s.fact(), s.dim_warehouse)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.kpi_summary(_star(spark, source_dir).fact())


def kpi_summary_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures from stored summaries of the fact's months; orders and customers are estimated."""
    return A.kpi_summary_approx(fact_summaries(_star(spark, source_dir)))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.risk_distribution(_star(spark, source_dir).fact())


def overall_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return A.overall_risk_summary(s.fact(), s.inventory)


def public_dashboard_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline counts for the public role: no revenue, profit, cost, margin or score."""
    s = _star(spark, source_dir)
    kpi = A.kpi_summary(s.fact()).select(
        "total_orders", "total_customers", "total_suppliers", "total_warehouses", "units", "avg_delay",
        "delayed_lines", "high_lines", "medium_lines", "low_lines",
    )
    return kpi.crossJoin(I.inventory_status_counts(s.inventory).select("critical", "warning", "ok"))


# ---------------------------------------------------------------- scorecards


def supplier_composite_score(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.supplier_composite_score(s.fact(), s.dim_supplier)


def supplier_ranking_weighted(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.supplier_ranking_weighted(s.fact(), s.dim_supplier)


def supplier_rating_top(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    s = _star(spark, source_dir)
    return S.supplier_rating_top(s.fact(), s.dim_supplier, n)


def supplier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.supplier_performance(s.fact(), s.dim_supplier)


def supplier_risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.supplier_risk_score(s.fact(), s.dim_supplier)


def supplier_tiering(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.supplier_tiering(s.fact(), s.suppliers)


def supplier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each supplier's record, with the deliveries of its order lines in that time."""
    s = _star(spark, source_dir)
    return H.supplier_history(s.suppliers, read_table(spark, source_dir, "supplier_changes"), s.items())


def warehouse_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.warehouse_performance(s.fact(), s.dim_warehouse)


def warehouse_tiering(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.warehouse_tiering(s.fact(), s.dim_warehouse)


def warehouse_risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.warehouse_risk_score(s.fact(), s.dim_warehouse)


def shipping_mode_tiering(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.shipping_mode_tiering(s.fact(), s.dim_shipping)


def delivery_mode_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.delivery_mode_suggestions(s.fact(), s.dim_shipping)


def transport_mode_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return S.transport_mode_recommendation(s.fact(), s.dim_shipping)


# ---------------------------------------------------------------- inventory


def inventory_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.inventory_status_counts(_star(spark, source_dir).inventory)


def inventory_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return I.inventory_status_report(s.inventory, s.products, s.warehouses)


def inventory_category_search(spark: SparkSession, source_dir: str, text: str = "") -> DataFrame:
    s = _star(spark, source_dir)
    return I.inventory_category_search(I.inventory_status_report(s.inventory, s.products, s.warehouses), text)


def inventory_shortage(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return I.inventory_shortage(s.inventory, s.products, s.warehouses)


def replenishment_plan(spark: SparkSession, source_dir: str, n: int | None = None) -> DataFrame:
    s = _star(spark, source_dir)
    return I.replenishment_plan(s.inventory, s.products, s.warehouses, n)


def stock_stress_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether today's stock would have survived each item's busiest lead time on record."""
    s = _star(spark, source_dir)
    return I.stock_stress_test(s.inventory, s.fact())


def open_order_allocation(spark: SparkSession, source_dir: str, statuses: tuple[str, ...] = ("PENDING", "PROCESSING")) -> DataFrame:
    """Open order lines served from today's stock, first come, first served."""
    s = _star(spark, source_dir)
    return I.open_order_allocation(s.items(), s.inventory, statuses)


def shipment_consolidation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest departures from each warehouse to each city that send every order line within its scheduled days."""
    raw = read_raw_order_lines(spark, source_dir).where("order_id is not null and customer_id is not null and product_card_id is not null")
    places = first_copies(raw).select("order_item_id", "order_city", "order_country")
    return D.shipment_consolidation(_star(spark, source_dir).items(), places)


def warehouse_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return I.warehouse_utilization(s.warehouses, s.inventory)


def warehouse_inventory_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return I.warehouse_inventory_nested(s.warehouses, s.inventory, s.products)


# ---------------------------------------------------------------- listings


def order_listing(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    s = _star(spark, source_dir)
    return L.order_listing(s.orders, s.customers, s.products, n)


def order_detail_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return L.order_detail_nested(s.orders, s.customers, s.products, s.shipments)


def shipment_listing(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    s = _star(spark, source_dir)
    return L.shipment_listing(s.shipments, s.orders, s.customers, s.products, n)


def delayed_shipments_operational(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    s = _star(spark, source_dir)
    return L.delayed_shipments_operational(s.shipments, s.orders, s.customers, s.products, n)


def loss_order_actions(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    s = _star(spark, source_dir)
    return L.loss_order_actions(s.orders, s.products, s.shipments, n)


def product_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.product_listing(_star(spark, source_dir).products)


def supplier_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.supplier_listing(_star(spark, source_dir).suppliers)


def supplier_search_page(spark: SparkSession, source_dir: str, text: str = "", status: str | None = None, page: int = 1, size: int = 10) -> DataFrame:
    return L.supplier_search_page(_star(spark, source_dir).suppliers, text, status, page, size)


def status_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _star(spark, source_dir)
    return L.status_counters(s.suppliers, s.orders)


def role_column_projection(spark: SparkSession, source_dir: str, entity: str = "supplier", role: str = "public") -> DataFrame:
    """A role's view of an entity listing: suppliers with scorecard, products, orders or inventory."""
    s = _star(spark, source_dir)
    if entity == "supplier":
        perf = S.supplier_performance(s.fact(), s.dim_supplier).select("supplier_id", "total_sales", "total_profit", "avg_delay")
        base = L.supplier_listing(s.suppliers).join(perf, "supplier_id", "left").withColumnRenamed("avg_delay", "avg_delay_days")
    elif entity == "product":
        base = L.product_listing(s.products)
    elif entity == "order":
        base = L.order_listing(s.orders, s.customers, s.products, None)
    else:
        base = I.inventory_status_report(s.inventory, s.products, s.warehouses)
    return L.project_for_role(base, role, L.PROMISED_COLUMNS.get(entity, ()))


def recent_activity_feed(spark: SparkSession, source_dir: str, n: int = 6) -> DataFrame:
    s = _star(spark, source_dir)
    log = read_run_log(spark, s.target)
    return L.recent_activity_feed(s.orders, log, s.inventory, s.products, n)


def report_datasets(spark: SparkSession, source_dir: str, year: int | None = None, month: int | None = None) -> dict[str, DataFrame]:
    """The report datasets, each exactly the rows of its query."""
    s = _star(spark, source_dir)
    fact = s.fact()
    return {
        "summary": A.kpi_summary(fact),
        "supplier_performance": S.supplier_performance(fact, s.dim_supplier),
        "reorder_alerts": I.replenishment_plan(s.inventory, s.products, s.warehouses),
        "high_risk_lines": A.high_risk_lines(fact, s.dim_customer, s.dim_product, s.dim_shipping, s.dim_date),
        "monthly": A.monthly_sales_trend(fact, s.dim_date, year, month),
        "monthly_risk": A.monthly_risk_distribution(fact, s.dim_date, year, month),
        "yearly": A.yearly_summary(fact, s.dim_date, year),
        "top_products": A.top_revenue_products(fact, s.dim_product, 20, year),
        "top_delayed_suppliers": A.supplier_delay_ranking(fact, s.dim_supplier, 5),
        "urgent_reorders": I.replenishment_plan(s.inventory, s.products, s.warehouses, 5),
    }


def report_bundle_export(spark: SparkSession, source_dir: str, year: int | None = None, month: int | None = None,
                         path: str | None = None) -> DataFrame:
    """Write the report datasets as one folder each (re-running replaces them); returns rows written per dataset."""
    from cargolens.sources.reports import write_report

    s = _star(spark, source_dir)
    out = path or f"{s.target}/reports/{year or 'all'}-{month or 'all'}"
    return write_report(report_datasets(spark, source_dir, year, month), out)


def import_report_sections(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Import the orders, suppliers and products of all report files as one folder each; returns rows written per section."""
    from cargolens.sources.reports import report_sections, write_report

    out = path or f"{work_root(spark)}/cargolens/report_imports/{uuid.uuid4().hex}"
    return write_report(report_sections(read_table(spark, source_dir, "report_export_lines")), out).withColumnRenamed("dataset", "section")


def report_summary_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics block of the printed report."""
    return A.report_summary_stats(_star(spark, source_dir).fact())


def inventory_categories(spark: SparkSession, source_dir: str, text: str = "") -> DataFrame:
    """Categories present among the inventory rows matching a product-name search (the filter list)."""
    s = _star(spark, source_dir)
    return I.inventory_categories(I.inventory_status_report(s.inventory, s.products, s.warehouses), text)
