"""Report output: write report datasets as one folder each, and import sectioned report exports."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def write_report(datasets: dict[str, DataFrame], path: str, fmt: str = "parquet") -> DataFrame:
    """Write each dataset as its own folder and return (dataset, row_count) rows.

    Every export goes to a fresh folder ``<path>/runs/<stamp>/<dataset>`` and
    is then marked current under ``<path>/_versions``, so re-running replaces
    what readers see without deleting earlier output. Counts are read back
    from the written folders, so they are what a reader of the report finds.
    """
    from cargolens.session import publish_marker

    spark = next(iter(datasets.values())).sparkSession
    run = f"{path.rstrip('/')}/runs/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    counts = []
    for name, df in datasets.items():
        target = f"{run}/{name}"
        writer = df.write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", True).csv(target)
            written = spark.read.option("header", True).csv(target)
        else:
            writer.parquet(target)
            written = spark.read.parquet(target)
        counts.append(written.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("dataset"), "row_count"))
    publish_marker(spark, path.rstrip("/"), run)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Columns of each section in file order, with the type of its numbers.
SECTION_COLUMNS = {
    "orders": {"order_id": "", "supplier": "", "product": "", "quantity": "bigint", "status": "", "value": "double"},
    "suppliers": {"supplier_id": "", "name": "", "country": "", "category": "", "on_time_pct": "bigint", "quality_pct": "bigint", "risk": ""},
    "products": {"product_id": "", "name": "", "category": "", "stock_level": "bigint", "reorder_point": "bigint", "unit_price": "double", "status": ""},
}
SECTION_MARKS = {"orders": "=== ORDER SUMMARY ===", "suppliers": "=== SUPPLIER SUMMARY ===", "products": "=== INVENTORY SUMMARY ==="}
# First cell of each section's header line, in lower case.
SECTION_HEADERS = {"orders": "order id", "suppliers": "supplier id", "products": "product id"}
# What a number cell starts with; text after it is left out.
LEADING_NUMBER = {"bigint": r"^\s*([+-]?\d+)", "double": r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))"}
# A file is read in blocks of so many line ids.
BLOCK_LINES = 1 << 16


def csv_cells(line: Column) -> Column:
    """Cells of a comma-separated line; quoted ones can hold commas and doubled quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("[^"]*+(?:""[^"]*+)*+"?[^,]*|[^,]*)'), F.lit(1))
    return F.transform(raw, lambda c: F.when(c.startswith('"'), F.replace(F.regexp_replace(c, r'^"|"\s*$', ""), F.lit('""'), F.lit('"'))).otherwise(c))


def _first_match(cases: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(match, F.lit(section)) for section, match in cases.items()])


def report_sections(lines: DataFrame) -> dict[str, DataFrame]:
    """Orders, suppliers and products of the report files in ``lines(file_id, line_id, line)``.

    A row belongs to the section of the latest mark above it in its file or,
    where there is none, of the latest header line. Left out are blank rows,
    rows with fewer cells than the section has columns and, under a mark, rows
    without an id. Numbers that do not parse become 0.

    Each block of a file is read by itself; the section open at its start
    comes from a table with one row per block, so a long file is no single task.
    """
    first = F.trim(F.col("cells")[0])
    cells = csv_cells(F.regexp_replace("line", "^\ufeff", ""))
    rows = lines.select("file_id", "line_id", F.floor(F.col("line_id") / BLOCK_LINES).alias("block"), cells.alias("cells"))
    mark = _first_match({section: first.contains(text) for section, text in SECTION_MARKS.items()})
    header = _first_match({section: F.lower(first) == text for section, text in SECTION_HEADERS.items()})
    rows = rows.withColumn("mark", mark).withColumn("header", header)

    def latest(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("line_id"))).alias(name)

    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file_id", "block").agg(latest("mark"), latest("header"))
    blocks = blocks.select("file_id", "block", *[F.last(c, ignorenulls=True).over(earlier).alias(f"{c}_before") for c in ("mark", "header")])
    above = Window.partitionBy("file_id", "block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.join(blocks, ["file_id", "block"]).select(
        "file_id", "line_id", "cells",
        (F.col("mark").isNull() & F.col("header").isNull() & ~first.contains("=== ")).alias("is_row"),
        F.coalesce(F.last("mark", ignorenulls=True).over(above), "mark_before").alias("marked"),
        F.coalesce(F.last("header", ignorenulls=True).over(above), "header_before").alias("headed"),
    )
    filled = F.when(F.col("marked").isNotNull(), first != "").otherwise(F.exists("cells", lambda c: F.trim(c) != ""))
    rows = rows.filter(F.col("is_row") & filled).withColumn("section", F.coalesce("marked", "headed"))
    out = {}
    for section, columns in SECTION_COLUMNS.items():
        values = []
        for at, (name, kind) in enumerate(columns.items()):
            cell = F.col("cells")[at]
            if kind:
                cell = F.coalesce(F.regexp_extract(cell, LEADING_NUMBER[kind], 1).try_cast(kind), F.lit(0).cast(kind))
            values.append(cell.alias(name))
        out[section] = rows.filter((F.col("section") == section) & (F.size("cells") >= len(columns))).select("file_id", "line_id", *values)
    return out
