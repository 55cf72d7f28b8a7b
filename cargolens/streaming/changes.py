"""Change feeds as Structured Streaming jobs.

A file stream (declared schema, progress in a checkpoint) feeds
``foreachBatch``; each micro-batch folds its rows into the job's state table
and publishes new table versions with one pointer swap, so a micro-batch
commits all of its table changes or none. Re-running a micro-batch after a
restart is harmless: the fold is idempotent (copies of an update or a
request already in the state change nothing).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import changes as C
from cargolens.plans.changes import new_order_tables, publish_shipment_updates
from cargolens.plans.warehouse import Star, current_star, open_star, publish_version
from cargolens.session import current_marker, publish_marker
from cargolens.sources.tables import ORDER_REQUESTS, SHIPMENT_UPDATES

UPDATE_STATE = "_state/shipment_updates"
REJECT_STATE = "shipment_update_rejects"
APPLIED_STATE = "_state/applied"
REQUEST_STATE = "_state/order_requests"


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, fold, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(fold)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest(spark: SparkSession, source_dir: str, target: str) -> Star:
    """The job's latest published version, or the loaded extract's warehouse before the first batch."""
    return current_star(spark, target) or open_star(spark, source_dir)


def stream_shipment_updates(
    spark: SparkSession, source_dir: str, updates_path: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Apply carrier updates arriving as parquet files under ``updates_path``; returns the applied updates.

    The state keeps one row per order: its winning update so far. Each
    micro-batch is folded into it by event time, so a late-arriving older
    update never overrides a newer one and a re-delivered copy changes
    nothing; rejected updates are kept once per update id. Only orders whose
    winner changed are touched, and only their months of the fact rewritten.
    """
    base = open_star(spark, source_dir)

    def fold(batch: DataFrame, batch_id: int) -> None:
        latest = _latest(spark, source_dir, target)
        manifest = latest.manifest or {}
        folder = f"{target}/_batches/{batch_id}-{uuid.uuid4().hex}"
        known = latest.table(UPDATE_STATE) if UPDATE_STATE in manifest else batch.limit(0)
        touched = known.join(batch.select("order_id").distinct(), "order_id", "left_semi").select(*batch.columns)
        result = C.apply_shipment_updates(touched.unionByName(batch), base.shipments, base.orders)
        result.applied.write.parquet(f"{folder}/applied")
        applied = spark.read.parquet(f"{folder}/applied")
        rejects = result.rejected
        results = applied
        if APPLIED_STATE in manifest:
            rejects = latest.table(REJECT_STATE).unionByName(rejects)
            applied = applied.join(latest.table(APPLIED_STATE).select("applied_update_id"), "applied_update_id", "left_anti").select(*applied.columns)
            results = latest.table(APPLIED_STATE).join(applied.select("order_id"), "order_id", "left_anti").unionByName(applied)
        replaced = {
            UPDATE_STATE: C.winning_updates(known.unionByName(batch), base.shipments),
            REJECT_STATE: rejects.dropDuplicates(["update_id"]),
            APPLIED_STATE: results,
        }
        publish_shipment_updates(latest, applied, target, replaced, tag=f"updates-batch{batch_id}")

    _run(_read_stream(spark, updates_path, SHIPMENT_UPDATES, max_files), fold, checkpoint)
    return current_star(spark, target).table(APPLIED_STATE)


def stream_new_orders(
    spark: SparkSession, source_dir: str, requests_path: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Validate and apply order requests arriving as parquet files; returns all accepted requests.

    Each micro-batch sees the orders added by earlier ones. Requests without
    an id get one from a reserved range above all others, which no later
    request proposes, so what is accepted does not depend on how the stream
    is cut. Requests already decided (accepted or rejected) in an earlier
    batch are skipped, so re-sent copies apply once across batches and restarts.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        latest = _latest(spark, source_dir, target)
        manifest = latest.manifest or {}
        fresh = batch.dropDuplicates(["request_id"])
        if REQUEST_STATE in manifest:
            fresh = fresh.join(latest.table(REQUEST_STATE).select("request_id"), "request_id", "left_anti")
        folder = f"{target}/_batches/{batch_id}-{uuid.uuid4().hex}"
        C.validate_new_orders(fresh, latest.orders, latest.customers, latest.products).write.parquet(f"{folder}/judged")
        judged = spark.read.parquet(f"{folder}/judged")
        C.assign_order_ids(judged, latest.orders, C.RESERVED_ORDER_IDS).write.parquet(f"{folder}/accepted")
        accepted = spark.read.parquet(f"{folder}/accepted")
        rejected = judged.where("reason is not null").select("request_id", "reason")
        replaced, appended = new_order_tables(latest, accepted)
        appended.update({REQUEST_STATE: judged.select("request_id", "reason"), "_state/accepted": accepted, "new_order_rejects": rejected})
        publish_version(spark, latest, target, replaced, appended, tag=f"orders-batch{batch_id}")

    _run(_read_stream(spark, requests_path, ORDER_REQUESTS, max_files), fold, checkpoint)
    return current_star(spark, target).table("_state/accepted").select(*C.NEW_ORDER_COLUMNS)


def stream_daily_delays(
    spark: SparkSession, source_dir: str, updates_path: str, target: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Count late deliveries per event day and shipping mode while carrier updates arrive; returns the counts.

    Update ids and running sums are the stream's own state, kept in the
    checkpoint: a copy counts once whenever it arrives, and a stop loses and
    repeats nothing. There is no watermark, because an update counts for its
    day however late it is. Every micro-batch publishes all counts (days times
    modes), readable with ``current_delays`` while the stream runs.
    """
    shipments = open_star(spark, source_dir).shipments

    def publish(counts: DataFrame, batch_id: int) -> None:
        version = f"counts/{batch_id}-{uuid.uuid4().hex}"
        counts.write.parquet(f"{target}/{version}")
        publish_marker(spark, target, version)

    once = _read_stream(spark, updates_path, SHIPMENT_UPDATES, max_files).dropDuplicates(["update_id"])
    _run(C.daily_delays(once, shipments), publish, checkpoint, "complete")
    return current_delays(spark, target)


def current_delays(spark: SparkSession, target: str) -> DataFrame:
    """The latest counts that ``stream_daily_delays`` published in ``target``."""
    return spark.read.parquet(f"{target}/{current_marker(spark, target)}")


def _job_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    from cargolens.session import work_root

    root = f"{work_root(spark)}/cargolens/streams/{job}/{uuid.uuid4().hex}"
    return f"{root}/warehouse", f"{root}/checkpoint"


def shipment_updates_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extract's shipment update feed through a fresh job folder and return the applied updates."""
    target, checkpoint = _job_folders(spark, "shipment_updates")
    return stream_shipment_updates(spark, source_dir, f"{source_dir.rstrip('/')}/shipment_updates*.parquet", target, checkpoint)


def new_orders_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extract's order requests through a fresh job folder and return the accepted requests."""
    target, checkpoint = _job_folders(spark, "new_orders")
    return stream_new_orders(spark, source_dir, f"{source_dir.rstrip('/')}/order_requests*.parquet", target, checkpoint)


def daily_delays_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extract's shipment update feed through a fresh job folder and return the counts per day and mode."""
    target, checkpoint = _job_folders(spark, "daily_delays")
    return stream_daily_delays(spark, source_dir, f"{source_dir.rstrip('/')}/shipment_updates*.parquet", target, checkpoint)
