"""CSV extracts: exact values, columns by name, bad lines set aside, and the same star as from parquet."""

import csv

import pytest

from cargolens.plans import warehouse as W
from cargolens.sources.csv_lines import load_csv_order_lines
from cargolens.sources.tables import ORDER_LINES_RAW, RAW_COLUMNS, read_raw_order_lines


def write_file(path, columns, rows):
    """Null as nothing, empty text as a pair of quotes, everything else quoted."""
    def cell(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    path.write_text("\n".join([",".join(columns), *[",".join(cell(r[c]) for c in columns) for r in rows]]) + "\n", encoding="utf-8", newline="")


def test_star_equals_the_one_from_parquet(spark, odd_dir, tmp_path):
    rows = read_raw_order_lines(spark, odd_dir).orderBy("src_file", "src_row").collect()
    folder = tmp_path / "csv"
    folder.mkdir()
    half = len(rows) // 2
    write_file(folder / "a.csv", RAW_COLUMNS, rows[:half])
    write_file(folder / "b.csv", RAW_COLUMNS[::-1], rows[half:])
    lines = load_csv_order_lines(spark, str(folder), str(tmp_path / "typed")).lines.select(*RAW_COLUMNS)
    raw = read_raw_order_lines(spark, odd_dir).select(*RAW_COLUMNS)
    assert lines.exceptAll(raw).count() == 0 and raw.exceptAll(lines).count() == 0
    built, full = W.load_csv_extract(spark, str(folder), odd_dir, str(tmp_path / "wh")), W.open_star(spark, odd_dir)
    for name in ("customers", "products", "orders", "shipments", "fact_order", "order_line_rejects"):
        a, b = (s.table(name).select(sorted(s.table(name).columns)) for s in (built, full))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    assert built.table("order_line_csv_rejects").count() == 0


def test_odd_texts_and_bad_lines(spark, tmp_path, tmp_path_factory):
    texts = [None, "", " ", ' a, "b"\r\nc\n', '"', "\\", '\\"', "#x", "Ünï 😀", "null", "\r", ",", "'", "a\tb "]
    rows = [dict.fromkeys(RAW_COLUMNS) | {"order_item_id": i, "product_name": t, "product_price": 0.1 + i} for i, t in enumerate(texts)]
    write_file(tmp_path / "1.csv", ["product_name", "order_item_id", "unknown", "product_price"], [r | {"unknown": "?"} for r in rows])
    # Deliberately corrupted lines, made up for the test.
    (tmp_path / "2.csv").write_text('order_item_id,product_price,product_name\n77,1.5,fine\nseven,1,text\n8,2\n9,3,x,too many\n')
    found = load_csv_order_lines(spark, str(tmp_path), str(tmp_path_factory.mktemp("typed") / "lines"))
    got = {r.order_item_id: (r.product_name, r.product_price) for r in found.lines.collect()}
    assert got == {i: (t, 0.1 + i) for i, t in enumerate(texts)} | {77: ("fine", 1.5)}
    assert sorted(r.line for r in found.bad_lines.collect()) == ["8,2", "9,3,x,too many", "seven,1,text"]
    assert found.lines.select(*RAW_COLUMNS).schema == ORDER_LINES_RAW


def test_files_without_known_columns_are_refused(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_csv_order_lines(spark, str(tmp_path), str(tmp_path / "typed"))
    with open(tmp_path / "x.csv", "w", newline="") as file:
        csv.writer(file).writerows([["a", "b"], [1, 2]])
    with pytest.raises(ValueError):
        load_csv_order_lines(spark, str(tmp_path), str(tmp_path / "typed"))
