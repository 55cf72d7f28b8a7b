"""First copies of re-sent lines: which ones stay, and what it costs to find them."""

from pyspark.sql import functions as F

from cargolens.operators import cleaning
from cargolens.sources.tables import ORDER_LINES_RAW


def lines(spark, rows):
    """Raw lines from (file, row, line id, order id, market); the other keys are set."""
    keyed = {"customer_id": F.lit(1), "product_card_id": F.lit(1)}
    df = spark.createDataFrame(rows, "src_file string, src_row long, order_item_id long, order_id long, market string")
    columns = [F.col(f.name) if f.name in df.columns else keyed.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ORDER_LINES_RAW.fields]
    return df.select(*columns, "src_file", "src_row")


ROWS = [
    ("b", 0, 7, 1, "later file"), ("a", 5, 7, 1, "first"), ("a", 9, 7, 1, "later row"),
    ("a", 0, None, 1, "first without id"), ("b", 1, None, 1, "second without id"), ("b", 2, 0, 1, "id 0"),
    ("a", 1, 8, None, "no key"), ("a", 2, 8, None, "no key"), ("a", 3, 8, 1, "after lines without key"), ("b", 7, 8, 1, "copy"),
]
KEPT = ["after lines without key", "first", "first without id", "id 0", "no key", "no key"]


def test_first_copy_in_file_order_stays(spark):
    raw = lines(spark, ROWS)
    assert sorted(r.market for r in cleaning.first_copies(raw).collect()) == KEPT
    assert cleaning.first_copies(raw).columns == raw.columns


def test_whole_lines_are_neither_sorted_nor_shuffled(spark, tmp_path):
    lines(spark, ROWS).write.parquet(str(tmp_path / "raw"))
    raw = spark.read.parquet(str(tmp_path / "raw"))
    cleaning.repeated_lines(raw).write.parquet(str(tmp_path / "repeated"))
    firsts = cleaning.first_copies(raw, F.broadcast(spark.read.parquet(str(tmp_path / "repeated"))))
    plan = firsts._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti, BuildRight" in plan
    assert not [step for step in plan.splitlines() if "order_item_id" in step and any(name in step for name in ("Sort", "Exchange", "Window"))]
    assert sorted(r.market for r in firsts.collect()) == KEPT
