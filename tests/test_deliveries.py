"""Deliveries loaded one after another against one full load of the same lines."""

import glob

import pytest
from pyspark.sql import functions as F

from cargolens.plans import warehouse as W
from cargolens.sources.tables import RAW_COLUMNS, read_raw_order_lines


def land(spark, source_dir, folder, k):
    """The extract cut in file order into ``k`` parquet folders of one file each."""
    raw = read_raw_order_lines(spark, source_dir)
    total = raw.count()
    for i in range(k):
        part = raw.where((F.floor(F.col("src_row") * k / total) == i)).coalesce(1).sortWithinPartitions("src_row")
        part.select(*RAW_COLUMNS).write.parquet(f"{folder}/{i}")
    return [f"{folder}/{i}" for i in range(k)]


def rows(df):
    return df.select(sorted(df.columns))


@pytest.mark.parametrize("k", [1, 4])
def test_deliveries_equal_a_full_load(spark, odd_dir, k, tmp_path):
    source = odd_dir
    full = W.open_star(spark, source)
    target, files = str(tmp_path / "warehouse"), set()
    for i, path in enumerate(land(spark, source, str(tmp_path / "landed"), k)):
        star = W.load_delivery(spark, path, target, None if i else source)
        now = {f for folder in star.paths("fact_order") for f in glob.glob(f"{folder.removeprefix('file:')}/year=*/month=*/*.parquet")}
        assert files < now  # earlier files of the fact stay as they are
        files = now
        assert W.load_delivery(spark, path, target).run_id == star.run_id  # a repeated delivery changes nothing
    for name in W.PUBLISHED_TABLES:
        got, expected = rows(star.table(name)), rows(full.table(name))
        assert got.columns == expected.columns
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0, name
    log = W.read_run_log(spark, target).where("status = 'SUCCESS'")
    total = W.read_run_log(spark, full.target).where(F.col("run_id") == full.run_id).first()
    assert log.count() == k
    assert log.agg(F.sum("lines_read"), F.sum("lines_loaded"), F.sum("lines_rejected"), F.sum("duplicates_removed")).first() == (
        total.lines_read, total.lines_loaded, total.lines_rejected, total.duplicates_removed,
    )


def test_failed_delivery_leaves_the_version_before(spark, odd_dir, tmp_path):
    paths = land(spark, odd_dir, str(tmp_path / "landed"), 2)
    target = str(tmp_path / "warehouse")
    before = W.load_delivery(spark, paths[0], target, odd_dir)
    (tmp_path / "broken.parquet").write_text("not a parquet file")
    with pytest.raises(Exception):
        W.load_delivery(spark, str(tmp_path / "broken.parquet"), target)
    assert W.current_star(spark, target).run_id == before.run_id
    assert [r.status for r in W.read_run_log(spark, target).orderBy("started_at").collect()] == ["SUCCESS", "FAILED"]
