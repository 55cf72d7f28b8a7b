"""Input tables: declared schemas and readers.

Inputs are parquet tables named after the table (``<folder>/<name>.parquet``,
a file or a folder of files). Every reader applies a declared schema, so a
drifting source fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cargolens.session import HadoopFS


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

# Raw order lines exactly as landed from the source extract: text stays text.
ORDER_LINES_RAW = _schema(
    ("order_item_id", L), ("order_id", L), ("customer_id", L),
    ("customer_fname", S), ("customer_lname", S), ("customer_segment", S),
    ("customer_city", S), ("customer_state", S), ("customer_country", S), ("customer_zipcode", S),
    ("product_card_id", L), ("category_id", I), ("category_name", S), ("department_name", S),
    ("product_name", S), ("product_price", D), ("product_status", I), ("product_description", S),
    ("order_date", S), ("order_status", S), ("payment_type", S),
    ("market", S), ("order_region", S), ("order_city", S), ("order_country", S),
    ("latitude", D), ("longitude", D),
    ("shipping_date", S), ("shipping_mode", S), ("days_shipping_real", I), ("days_shipment_scheduled", I),
    ("delivery_status", S), ("late_delivery_risk", I),
    ("quantity", S), ("discount_rate", D), ("sales", S), ("benefit_per_order", S),
)

SHIPMENT_UPDATES = _schema(
    ("update_id", L), ("order_id", L), ("days_shipping_real", I), ("delivery_status", S),
    ("event_ts", TS), ("received_ts", TS),
)

ORDER_REQUESTS = _schema(
    ("request_id", L), ("order_id", L), ("customer_id", L), ("product_id", L), ("quantity", I),
    ("sales", D), ("profit", D), ("order_date", TS), ("order_status", S), ("payment_type", S),
    ("shipping_mode", S), ("days_shipment_scheduled", I), ("requested_ts", TS),
)

ORDER_CHANGES = _schema(
    ("change_id", L), ("order_id", L), ("change_type", S), ("new_status", S), ("changed_ts", TS),
)

INVENTORY_SNAPSHOT = _schema(
    ("inventory_id", L), ("product_id", L), ("warehouse_id", L), ("stock_level", I),
    ("reorder_point", I), ("safety_stock", I), ("lead_time_days", I), ("counted_ts", TS),
)

INVENTORY_CHANGES = _schema(
    ("change_id", L), ("inventory_id", L), ("product_id", L), ("warehouse_id", L), ("stock_level", I),
    ("reorder_point", I), ("safety_stock", I), ("lead_time_days", I), ("changed_ts", TS),
)

SUPPLIER_REGISTRY = _schema(
    ("supplier_id", L), ("supplier_name", S), ("email", S), ("phone", S), ("rating", D), ("status", S),
)

WAREHOUSE_REGISTRY = _schema(
    ("warehouse_id", L), ("warehouse_name", S), ("city", S), ("state", S), ("country", S),
    ("capacity", I), ("manager", S),
)

SUPPLIER_CHANGES = _schema(
    ("change_id", L), ("supplier_id", L), ("supplier_name", S), ("email", S), ("phone", S),
    ("rating", D), ("status", S), ("changed_ts", TS),
)

WAREHOUSE_CHANGES = _schema(
    ("change_id", L), ("warehouse_id", L), ("warehouse_name", S), ("city", S), ("state", S), ("country", S),
    ("capacity", I), ("manager", S), ("changed_ts", TS),
)

PRODUCT_CHANGES = _schema(
    ("change_id", L), ("product_id", L), ("category_id", I), ("category_name", S), ("product_name", S),
    ("product_price", D), ("product_status", S), ("description", S), ("changed_ts", TS),
)

DIMENSION_DELETES = _schema(
    ("delete_id", L), ("supplier_id", L), ("product_id", L), ("warehouse_id", L), ("requested_ts", TS),
)

REPORT_EXPORT_LINES = _schema(("line_id", L), ("file_id", L), ("line", S))

SCORE_REQUESTS = _schema(
    ("request_id", L), ("days_shipment_scheduled", I), ("shipping_mode", S), ("customer_segment", S),
    ("category_name", S), ("product_price", D), ("sales", D), ("discount_rate", D),
)

SCHEMAS: dict[str, StructType] = {
    "order_lines_raw": ORDER_LINES_RAW,
    "shipment_updates": SHIPMENT_UPDATES,
    "order_requests": ORDER_REQUESTS,
    "order_changes": ORDER_CHANGES,
    "inventory_snapshot": INVENTORY_SNAPSHOT,
    "inventory_changes": INVENTORY_CHANGES,
    "supplier_registry": SUPPLIER_REGISTRY,
    "warehouse_registry": WAREHOUSE_REGISTRY,
    "supplier_changes": SUPPLIER_CHANGES,
    "warehouse_changes": WAREHOUSE_CHANGES,
    "product_changes": PRODUCT_CHANGES,
    "dimension_deletes": DIMENSION_DELETES,
    "report_export_lines": REPORT_EXPORT_LINES,
    "score_requests": SCORE_REQUESTS,
}

RAW_COLUMNS = [f.name for f in ORDER_LINES_RAW.fields]


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, source_dir: str, name: str) -> bool:
    path = table_path(source_dir, name)
    return HadoopFS(spark, path).exists(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_raw_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines of an extract plus their position in it."""
    return read_order_lines_at(spark, table_path(source_dir, "order_lines_raw"))


def read_order_lines_at(spark: SparkSession, path: str) -> DataFrame:
    """Raw order lines of one parquet file or folder, plus their position.

    ``src_file`` and ``src_row`` (file path and row index within the file)
    give the file order that decides which copy of a re-sent line is first.
    They come from the parquet reader's metadata, so they do not depend on
    how the scan is split into tasks.
    """
    df = spark.read.schema(ORDER_LINES_RAW).parquet(path)
    return df.select(
        *RAW_COLUMNS,
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )
