"""Load jobs and read access to the tables a load publishes.

Each job takes ``(spark, source_dir)``. Jobs that only read a published table
open the extract's warehouse (loading it once when it was never built) and
read the table from there; ``etl_star_build`` always runs a fresh full load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators.cleaning import CLEAN_ITEM_COLUMNS
from cargolens.operators.star import FACT_COLUMNS
from cargolens.plans import warehouse
from cargolens.session import work_root


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, de-duplicated, typed order lines: the input of every star table."""
    return warehouse.open_star(spark, source_dir).items().select(*CLEAN_ITEM_COLUMNS)


def quarantine_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected raw lines with the first failed rule and the raw values as JSON."""
    return warehouse.open_star(spark, source_dir).order_line_rejects


def _published(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return warehouse.open_star(spark, source_dir).table(name)

    job.__name__ = name
    job.__doc__ = f"The published ``{name}`` table of the extract's warehouse."
    return job


customers_table = _published("customers")
products_table = _published("products")
orders_rollup = _published("orders")
shipments_table = _published("shipments")
inventory_load = _published("inventory")
suppliers_table = _published("suppliers")
warehouses_table = _published("warehouses")
dim_customer = _published("dim_customer")
dim_product = _published("dim_product")
dim_supplier = _published("dim_supplier")
dim_warehouse = _published("dim_warehouse")
dim_shipping = _published("dim_shipping")
dim_date = _published("dim_date")


def fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact at line grain (the written table also carries year and month partitions)."""
    return warehouse.open_star(spark, source_dir).fact().select(*FACT_COLUMNS)


def etl_star_build(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Full refresh into ``target`` (default: the extract's shared warehouse folder)."""
    target = target or warehouse.warehouse_folder(spark, source_dir)
    return warehouse.etl_star_build(spark, source_dir, target)


def etl_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest run of the extract's warehouse, as its log row."""
    star = warehouse.open_star(spark, source_dir)
    log = warehouse.read_run_log(spark, star.target)
    return log.filter(F.col("run_id") == star.run_id).drop("logged_at_ms")


def warehouse_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count with a display label for each of the seven star tables."""
    star = warehouse.open_star(spark, source_dir)
    labels = {
        "dim_customer": "Customers", "dim_product": "Products", "dim_supplier": "Suppliers",
        "dim_warehouse": "Warehouses", "dim_shipping": "Shipping Modes", "dim_date": "Dates",
        "fact_order": "Order Facts",
    }
    parts = [
        star.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(labels[name]).alias("label"), "row_count"
        )
        for name in warehouse.STAR_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def clear_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the extract into a private warehouse folder, then empty its star tables.

    Works on its own folder so the shared warehouse other jobs read stays whole.
    """
    import uuid

    target = f"{work_root(spark)}/cargolens/cleared/{uuid.uuid4().hex}"
    warehouse.etl_star_build(spark, source_dir, target)
    return warehouse.clear_warehouse(spark, warehouse.current_star(spark, target))


def star_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan, duplicate-key and required-null rules over the extract's published tables."""
    from cargolens.operators.integrity import TABLE_KEYS, star_integrity_check as check

    star = warehouse.open_star(spark, source_dir)
    return check({name: star.table(name) for name in TABLE_KEYS})
