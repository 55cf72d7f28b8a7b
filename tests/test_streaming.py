"""Streaming jobs equal their batch counterparts, however the stream is cut and after a stop and resume."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cargolens.operators import changes as C
from cargolens.plans import changes as J
from cargolens.plans.warehouse import current_star, open_star
from cargolens.streaming import changes as S
from tests.conftest import assert_same_rows


def land(spark, src, order_col, folder, parts, first, last):
    """Some of ``parts`` files of a feed in arrival order, written one after another."""
    # A small test feed: numbering it in one window is fine here.
    rows = spark.read.parquet(src).withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(first, last + 1):
        rows.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/part{b:03d}")


def stopped_and_resumed(spark, job, source, feed, order_col, tmp_path, parts, stop):
    """The job's result when it stops after ``stop`` files and resumes on the same checkpoint."""
    landing, target, checkpoint = (str(tmp_path / name) for name in ("landing", "warehouse", "checkpoint"))
    for first, last in ((1, stop), (stop + 1, parts)):
        land(spark, f"{source}/{feed}.parquet", order_col, landing, parts, first, last)
        out = job(spark, source, f"{landing}/part*", target, checkpoint, max_files=1)
    # Nothing new has landed: another start changes nothing.
    again = job(spark, source, f"{landing}/part*", target, checkpoint, max_files=1)
    assert again.exceptAll(out).count() == 0 and again.count() == out.count()
    return again, target


def test_shipment_stream_matches_batch(spark, sf001, tmp_path):
    out, target = stopped_and_resumed(spark, S.stream_shipment_updates, sf001, "shipment_updates", "received_ts", tmp_path, 3, 1)
    batch = J.apply_shipment_updates(spark, sf001, str(tmp_path / "batch"))
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
    streamed, whole = current_star(spark, target), current_star(spark, str(tmp_path / "batch"))
    for name in ("shipments", "fact_order"):
        a, b = (s.table(name).select(sorted(s.table(name).columns)) for s in (streamed, whole))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    base = open_star(spark, sf001)
    expected = C.apply_shipment_updates(spark.read.parquet(f"{sf001}/shipment_updates.parquet"), base.shipments, base.orders).rejected
    got = sorted(tuple(r) for r in streamed.table("shipment_update_rejects").select("update_id", "order_id", "reason").collect())
    assert len(got) == len({g[0] for g in got})
    assert got == sorted(tuple(r) for r in expected.select("update_id", "order_id", "reason").collect())


def test_order_stream_matches_batch(spark, sf001, tmp_path):
    out, target = stopped_and_resumed(spark, S.stream_new_orders, sf001, "order_requests", "requested_ts", tmp_path, 4, 3)
    batch = J.apply_new_orders(spark, sf001)
    fields = [c for c in C.NEW_ORDER_COLUMNS if c != "order_id"]
    assert out.select(fields).exceptAll(batch.select(fields)).count() == 0 and batch.count() == out.count()
    assert out.count() == out.select("order_id").distinct().count()
    rejects, expected = current_star(spark, target).table("new_order_rejects"), J.new_order_rejects(spark, sf001)
    assert rejects.exceptAll(expected).count() == 0 and expected.exceptAll(rejects).count() == 0


def test_an_assigned_id_is_never_taken_from_a_later_proposal(spark, sf001, tmp_path):
    """A request without an id in one batch, then one that proposes the next free id."""
    base = open_star(spark, sf001)
    customer, product = base.customers.first().customer_id, base.products.first().product_id
    free = base.orders.agg(F.max("order_id")).first()[0] + 1
    for i, proposed in enumerate((None, free)):
        row = (i, proposed, customer, product, None, 5.0, 1.0, None, None, None, None, None)
        df = spark.createDataFrame([row], S.ORDER_REQUESTS[:-1]).withColumn("requested_ts", F.expr(f"timestamp_ntz '2027-01-0{i + 1}'"))
        df.coalesce(1).write.parquet(str(tmp_path / f"in/part{i}"))
    out = S.stream_new_orders(spark, sf001, str(tmp_path / "in/part*"), str(tmp_path / "wh"), str(tmp_path / "ckpt"), max_files=1)
    ids = {r.request_id: r.order_id for r in out.collect()}
    assert ids[1] == free and ids[0] > free


@pytest.mark.parametrize("parts,stop", [(7, 3)])
def test_daily_delays_stream(spark, sf001, duck_sf001, tmp_path, parts, stop):
    out, target = stopped_and_resumed(spark, S.stream_daily_delays, sf001, "shipment_updates", "received_ts", tmp_path, parts, stop)
    assert_same_rows(out, duck_sf001, C.DAILY_DELAYS_SQL)
    assert_same_rows(S.daily_delays_stream_job(spark, sf001), duck_sf001, C.DAILY_DELAYS_SQL)
    assert_same_rows(S.current_delays(spark, target), duck_sf001, C.DAILY_DELAYS_SQL)
