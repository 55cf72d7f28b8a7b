"""Validation, de-duplication and typing of raw order lines.

A raw line that lacks one of its keys goes to the rejects table. Of the keyed
lines sharing an ``order_item_id`` only the first in file order is considered
(later copies, exact or conflicting, are re-sends). That first copy is then
validated; a failing line goes to the rejects table with the first failed
rule, the rest become the cleaned order items every table of the star is
built from. One pass over the raw lines gives all of this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import risk_level
from cargolens.functions.parsing import amount_invalid, parse_amount, parse_int_text, parse_wallclock, wallclock_invalid
from cargolens.sources.tables import RAW_COLUMNS

KEY_COLUMNS = ("order_id", "customer_id", "product_card_id")

# Defaults for missing text on cleaned lines.
TEXT_DEFAULTS = {
    "customer_zipcode": "00000",
    "customer_lname": "",
    "product_description": "No description available",
}

# Partner assignment rule: supplier and warehouse follow from the product id.
SUPPLIER_COUNT = 5
WAREHOUSE_COUNT = 3

# More rows than a file holds: a file's number times this, plus the row, orders all lines.
FILE_ROWS = 1 << 33

# Columns of the cleaned order items as published.
CLEAN_ITEM_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "product_id", "order_ts", "shipping_ts", "quantity",
    "sales", "profit", "discount_rate", "days_real", "days_scheduled", "delivery_delay", "risk_level",
    "supplier_id", "warehouse_id", "shipping_mode", "delivery_status", "late_delivery_risk",
    "order_status", "payment_type", "customer_segment", "customer_lname", "customer_zipcode",
    "category_name", "product_description",
]

# Extra attributes the customer and product tables need.
ITEM_EXTRA_COLUMNS = [
    "customer_fname", "customer_city", "customer_state", "customer_country",
    "category_id", "product_name", "product_price", "product_status",
]

ITEM_COLUMNS = CLEAN_ITEM_COLUMNS + ITEM_EXTRA_COLUMNS


def has_keys() -> Column:
    return F.col("order_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_card_id").isNotNull()


def raw_line_json() -> Column:
    """All raw values of a line as a JSON object keyed by column name (nulls kept)."""
    return F.to_json(F.struct(*[F.col(c) for c in RAW_COLUMNS]), {"ignoreNullFields": "false"})


def in_file_order(raw: DataFrame) -> DataFrame:
    """Raw lines with ``_at``, a number that rises in file order: files by path, lines by row."""
    files = raw.select("src_file").distinct()  # a row per file
    files = files.select("src_file", F.row_number().over(Window.orderBy("src_file")).alias("_file"))
    return raw.join(F.broadcast(files), "src_file").withColumn("_at", F.col("_file") * F.lit(FILE_ROWS) + F.col("src_row"))


def repeated_lines(raw: DataFrame) -> DataFrame:
    """One row per keyed line that has several copies, with the place of the first one.

    Only ids and places are shuffled, after a partial aggregation: a line
    re-sent so often that its copies are a third of the extract is one row
    per task.
    """
    keyed = in_file_order(raw).where(has_keys())
    copies = keyed.groupBy("order_item_id").agg(F.min("_at").alias("first_at"), F.count(F.lit(1)).alias("copies"))
    return copies.where("copies > 1").select("order_item_id", "first_at")


def first_copies(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The first copy of each keyed line in file order, and every line that lacks a key.

    Whole lines are only compared with the ``repeated`` ones (by default found
    here). When those are few enough to broadcast, no whole line is sorted or
    shuffled.
    """
    repeated = repeated_lines(raw) if repeated is None else repeated
    # One plain number as join key keeps the table of repeated lines small; a missing id counts as an id of its own.
    repeated = repeated.select(F.coalesce("order_item_id", F.lit(0)).alias("_line"), F.col("order_item_id").isNull().alias("_no_id"), "first_at")
    same = (F.coalesce("order_item_id", F.lit(0)) == F.col("_line")) & F.when(F.col("order_item_id").isNull(), F.col("_no_id")).otherwise(~F.col("_no_id"))
    return in_file_order(raw).join(repeated, same & has_keys() & (F.col("_at") > F.col("first_at")), "left_anti").select(*raw.columns)


def rejection_reason() -> Column:
    """First failed validation rule of a line, null when the line is valid."""
    return (
        F.when(~has_keys(), "missing_key")
        .when(parse_wallclock(F.col("order_date")).isNull(), "bad_order_date")
        .when(wallclock_invalid(F.col("shipping_date")), "bad_shipping_date")
        .when(parse_int_text(F.col("quantity")).isNull(), "bad_quantity")
        .when(amount_invalid(F.col("sales")) | amount_invalid(F.col("benefit_per_order")), "bad_amount")
    )


def validate_lines(firsts: DataFrame) -> DataFrame:
    """Typed first copies with ``reason`` (null when valid) and ``raw_line`` for rejects."""
    days_real = F.col("days_shipping_real")
    days_scheduled = F.col("days_shipment_scheduled")
    delay = days_real - days_scheduled
    profit = parse_amount(F.col("benefit_per_order"))
    product_id = F.col("product_card_id")
    reason = rejection_reason()
    return firsts.select(
        "order_item_id",
        "order_id",
        "customer_id",
        product_id.alias("product_id"),
        parse_wallclock(F.col("order_date")).alias("order_ts"),
        parse_wallclock(F.col("shipping_date")).alias("shipping_ts"),
        parse_int_text(F.col("quantity")).alias("quantity"),
        parse_amount(F.col("sales")).alias("sales"),
        profit.alias("profit"),
        "discount_rate",
        days_real.alias("days_real"),
        days_scheduled.alias("days_scheduled"),
        delay.alias("delivery_delay"),
        risk_level(delay, profit).alias("risk_level"),
        (F.pmod(product_id, F.lit(SUPPLIER_COUNT)) + 1).alias("supplier_id"),
        (F.pmod(product_id, F.lit(WAREHOUSE_COUNT)) + 1).alias("warehouse_id"),
        "shipping_mode",
        "delivery_status",
        "late_delivery_risk",
        "order_status",
        "payment_type",
        "customer_segment",
        F.coalesce("customer_lname", F.lit(TEXT_DEFAULTS["customer_lname"])).alias("customer_lname"),
        F.coalesce("customer_zipcode", F.lit(TEXT_DEFAULTS["customer_zipcode"])).alias("customer_zipcode"),
        "category_name",
        F.coalesce("product_description", F.lit(TEXT_DEFAULTS["product_description"])).alias("product_description"),
        "customer_fname",
        "customer_city",
        "customer_state",
        "customer_country",
        "category_id",
        "product_name",
        F.col("product_price").cast("decimal(12,2)").alias("product_price"),
        F.col("product_status").cast("string").alias("product_status"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), raw_line_json()).alias("raw_line"),
    )


def cleaned_items(validated: DataFrame) -> DataFrame:
    """Valid first copies: the cleaned order items (internal superset of columns)."""
    return validated.filter(F.col("reason").isNull()).select(*ITEM_COLUMNS)


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """Rejected raw lines with the first failed rule and the raw values as JSON."""
    return validated.filter(F.col("reason").isNotNull()).select("order_item_id", "reason", "raw_line")


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Cleaned order items straight from raw lines (published columns only)."""
    return cleaned_items(validate_lines(first_copies(raw))).select(*CLEAN_ITEM_COLUMNS)


def quarantine_order_items(raw: DataFrame) -> DataFrame:
    return quarantined_lines(validate_lines(first_copies(raw)))


def load_counts(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """One row of load counts: lines read, re-sent copies removed, rejected and loaded.

    Counting all raw lines needs no column, so it reads file footers only.
    """
    judged = validated.agg(F.count(F.lit(1)).alias("judged"), F.count("reason").alias("rejected"))
    return raw.agg(F.count(F.lit(1)).alias("lines_read")).crossJoin(judged).select(
        F.col("lines_read").cast("long"),
        (F.col("lines_read") - F.col("judged")).cast("long").alias("duplicates_removed"),
        F.col("rejected").cast("long").alias("lines_rejected"),
        (F.col("judged") - F.col("rejected")).cast("long").alias("lines_loaded"),
    )
