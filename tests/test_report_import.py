"""Imported report files against reading them line by line."""

import csv

import pytest

from cargolens.plans import reporting
from cargolens.sources import reports


def line_by_line(lines):
    found, marked, headed, file = {name: {} for name in reports.SECTION_COLUMNS}, None, None, None
    for r in sorted(lines, key=lambda r: (r["file_id"], r["line_id"])):
        if r["file_id"] != file:
            marked, headed, file = None, None, r["file_id"]
        cells = next(csv.reader([r["line"].removeprefix("\ufeff")])) or [""]
        first = cells[0].strip()
        mark = [s for s, text in reports.SECTION_MARKS.items() if text in first]
        header = [s for s, text in reports.SECTION_HEADERS.items() if text == first.lower()]
        if mark or header:
            marked, headed = (mark or [marked])[0], (header or [headed])[0]
        elif (first or not marked and any(c.strip() for c in cells)) and (section := marked or headed) and len(cells) >= len(reports.SECTION_COLUMNS[section]):
            found[section][r["line_id"]] = cells
    return found


@pytest.mark.parametrize("block", [7, reports.BLOCK_LINES])
def test_all_files_are_imported(spark, sf001, monkeypatch, tmp_path, block):
    monkeypatch.setattr(reports, "BLOCK_LINES", block)
    lines = spark.read.parquet(f"{sf001}/report_export_lines.parquet")
    expected = line_by_line(lines.collect())
    for section, frame in reports.report_sections(lines).items():
        rows = {r["line_id"]: r for r in frame.collect()}
        assert rows.keys() == expected[section].keys()
        for name, kind in reports.SECTION_COLUMNS[section].items():
            at = list(reports.SECTION_COLUMNS[section]).index(name)
            if not kind:
                assert {i: r[name] for i, r in rows.items()} == {i: cells[at] for i, cells in expected[section].items()}
    counts = {r["section"]: r["row_count"] for r in reporting.import_report_sections(spark, sf001, str(tmp_path / "out")).collect()}
    assert counts == {section: len(rows) for section, rows in expected.items()}
    print(counts)


def test_numbers_and_quotes(spark):
    lines = ["Order ID,Supplier,Product,Qty,Status,Value", '"1","A ""B"", C","",12 pcs,,"3.5 EUR"', ',x,"",n/a,"",', "2,short", ",,,,,"]
    frame = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "file_id long, line_id long, line string")
    rows = [tuple(r)[2:] for r in reports.report_sections(frame)["orders"].orderBy("line_id").collect()]
    assert rows == [("1", 'A "B", C', "", 12, "", 3.5), ("", "x", "", 0, "", 0.0)]
