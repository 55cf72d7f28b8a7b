"""Change application: new orders, shipment updates, order changes and master-data upserts.

Every change set is applied as a batch of DataFrame operations that returns
the result rows and the new versions of the touched tables; the same
functions are the body of the streaming jobs' micro-batches. Sequential
"apply in order" rules are expressed set-wise: the last non-null value per
field in change order (``max_by``) or the first qualifying change per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.measures import risk_level
from cargolens.functions.sequence import with_global_rank
from cargolens.operators.cleaning import SUPPLIER_COUNT, WAREHOUSE_COUNT
from cargolens.operators.star import date_id, dim_date_from_dates, shipping_key
from cargolens.operators.star_sql import STAR_CTES

# Defaults of a new order request.
ORDER_DEFAULTS = {
    "quantity": 1,
    "order_status": "PENDING",
    "payment_type": "DEBIT",
    "shipping_mode": "Standard Class",
    "days_shipment_scheduled": 4,
}
# Base for assigned order ids when no order exists yet.
ORDER_ID_BASE = 200000
# Ids from here on are only ever assigned by the order stream, so an id that a
# later request proposes is still free.
RESERVED_ORDER_IDS = 1 << 48
# Known delivery statuses, written canonically.
DELIVERY_STATUSES = ["Late delivery", "Shipping on time", "Advance shipping", "Shipping canceled"]
# Defaults of a supplier created by a change.
NEW_SUPPLIER_DEFAULTS = {"email": "", "phone": "", "rating": 5.0, "status": "Active"}
# Defaults of an inventory row created by a change.
NEW_INVENTORY_DEFAULTS = {"stock_level": 0, "reorder_point": 50, "safety_stock": 10, "lead_time_days": 5}

NEW_ORDER_COLUMNS = [
    "request_id", "order_id", "customer_id", "product_id", "quantity", "sales", "profit", "order_date",
    "order_status", "payment_type", "shipping_mode", "days_shipment_scheduled",
]


def _pos(*cols: str) -> Column:
    return F.struct(*[F.col(c) for c in cols])


# ---------------------------------------------------------------- new orders


@dataclass
class NewOrderResult:
    accepted: DataFrame
    rejected: DataFrame


def validate_new_orders(requests: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct requests with ``reason`` (null when accepted), in processing order terms.

    Rules in order: missing_field, duplicate_order_id (id exists, or an
    earlier accepted request proposed it), unknown_customer, unknown_product.
    Among requests proposing the same new id, the earliest one that passes
    every other rule is accepted and the later ones are duplicates.
    """
    reqs = requests.dropDuplicates(["request_id"])
    known_c = customers.select("customer_id", F.lit(True).alias("_known_c"))
    known_p = products.select("product_id", F.lit(True).alias("_known_p"))
    existing = orders.select(F.col("order_id"), F.lit(True).alias("_exists"))
    r = (
        reqs.join(known_c, "customer_id", "left")
        .join(known_p, "product_id", "left")
        .join(existing, "order_id", "left")
    )
    missing = F.col("customer_id").isNull() | F.col("product_id").isNull() | F.col("sales").isNull() | F.col("profit").isNull()
    known = F.coalesce(F.col("_known_c"), F.lit(False)) & F.coalesce(F.col("_known_p"), F.lit(False))
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    order = _pos("requested_ts", "request_id")
    # Only requests that propose an id compete for it; id-less requests (most
    # of them) never enter the per-id window, so the null key cannot pile up
    # in one task.
    # The first eligible request per proposed id is a partial aggregation
    # joined back, so an id proposed by very many requests never lands in
    # one task as a whole group.
    eligible = F.when(~missing & ~exists & known, order)
    proposing = r.filter(F.col("order_id").isNotNull())
    firsts = proposing.groupBy("order_id").agg(F.min(eligible).alias("_first_ok"))
    proposing = proposing.join(firsts, "order_id", "left")
    idless = r.filter(F.col("order_id").isNull()).withColumn("_first_ok", F.lit(None).cast(firsts.schema["_first_ok"].dataType))
    r = proposing.unionByName(idless)
    first_ok = F.col("_first_ok")
    later_dup = F.col("order_id").isNotNull() & first_ok.isNotNull() & (order > first_ok)
    reason = (
        F.when(missing, "missing_field")
        .when(F.col("order_id").isNotNull() & (exists | later_dup), "duplicate_order_id")
        .when(~F.coalesce(F.col("_known_c"), F.lit(False)), "unknown_customer")
        .when(~F.coalesce(F.col("_known_p"), F.lit(False)), "unknown_product")
    )
    return r.withColumn("reason", reason).drop("_known_c", "_known_p", "_exists", "_first_ok")


def assign_order_ids(judged: DataFrame, orders: DataFrame, above: int | None = None) -> DataFrame:
    """Accepted requests with defaults and final order ids.

    Id-less requests get M + rank in (requested_ts, request_id) order, where M
    is the largest existing or accepted proposed id, and ``above`` at least.
    The rank is computed without gathering the requests in one task.
    """
    ok = judged.filter(F.col("reason").isNull())
    proposed_max = ok.agg(F.max("order_id").alias("m"))
    existing_max = orders.agg(F.max("order_id").alias("m"))
    largest = F.coalesce(F.max("m"), F.lit(ORDER_ID_BASE))
    base = proposed_max.unionByName(existing_max).agg((largest if above is None else F.greatest(largest, F.lit(above))).alias("_base"))
    with_id = ok.filter(F.col("order_id").isNotNull()).withColumn("_rank", F.lit(None).cast("long"))
    without = with_global_rank(ok.filter(F.col("order_id").isNull()), ["requested_ts", "request_id"], "_rank")
    both = with_id.unionByName(without).crossJoin(F.broadcast(base))
    return both.select(
        "request_id",
        F.coalesce(F.col("order_id"), F.col("_base") + F.col("_rank")).cast("long").alias("order_id"),
        "customer_id",
        "product_id",
        F.coalesce("quantity", F.lit(ORDER_DEFAULTS["quantity"])).cast("int").alias("quantity"),
        "sales",
        "profit",
        F.coalesce("order_date", "requested_ts").alias("order_date"),
        F.coalesce("order_status", F.lit(ORDER_DEFAULTS["order_status"])).alias("order_status"),
        F.coalesce("payment_type", F.lit(ORDER_DEFAULTS["payment_type"])).alias("payment_type"),
        F.coalesce("shipping_mode", F.lit(ORDER_DEFAULTS["shipping_mode"])).alias("shipping_mode"),
        F.coalesce("days_shipment_scheduled", F.lit(ORDER_DEFAULTS["days_shipment_scheduled"])).cast("int").alias("days_shipment_scheduled"),
    )


def apply_new_orders(requests: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> NewOrderResult:
    judged = validate_new_orders(requests, orders, customers, products)
    rejected = judged.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    return NewOrderResult(assign_order_ids(judged, orders), rejected)


def new_order_rows(accepted: DataFrame) -> dict[str, DataFrame]:
    """Rows the accepted orders add to orders, shipments and the fact."""
    order_rows = accepted.select(
        "order_id", "customer_id", "product_id", F.col("quantity").cast("long").alias("quantity"),
        F.col("sales").cast("decimal(22,2)").alias("sales"), F.col("profit").cast("decimal(22,2)").alias("profit"),
        "order_date", "order_status", "payment_type",
    )
    ship_date = F.timestamp_add("DAY", F.col("days_shipment_scheduled"), F.col("order_date"))
    shipment_rows = accepted.select(
        F.col("order_id").alias("shipment_id"), "order_id", ship_date.alias("shipping_date"), "shipping_mode",
        F.lit(None).cast("int").alias("days_shipping_real"), "days_shipment_scheduled",
        F.lit("Shipping on time").alias("delivery_status"), F.lit(0).alias("late_delivery_risk"),
    )
    status = F.lit("Shipping on time")
    fact_rows = accepted.select(
        # New lines get negative ids derived from the order id, so they never meet extract line ids.
        (-F.col("order_id")).alias("fact_id"),
        "order_id", "customer_id", "product_id",
        (F.pmod(F.col("product_id"), F.lit(SUPPLIER_COUNT)) + 1).alias("supplier_id"),
        (F.pmod(F.col("product_id"), F.lit(WAREHOUSE_COUNT)) + 1).alias("warehouse_id"),
        date_id(F.col("order_date")).alias("date_id"),
        shipping_key(F.col("shipping_mode"), status, F.lit(0), F.col("days_shipment_scheduled")).alias("shipping_id"),
        "quantity",
        F.col("sales").cast("decimal(12,2)").alias("sales"),
        F.col("profit").cast("decimal(12,2)").alias("profit"),
        F.lit(0).alias("delivery_delay"),
        F.lit("Low").alias("risk_level"),
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
    )
    shipping_rows = accepted.select(
        shipping_key(F.col("shipping_mode"), status, F.lit(0), F.col("days_shipment_scheduled")).alias("shipping_id"),
        "shipping_mode", status.alias("delivery_status"), F.lit(0).alias("shipping_date_real_days"),
        F.col("days_shipment_scheduled").alias("shipping_date_scheduled_days"),
    ).distinct()
    date_rows = dim_date_from_dates(accepted.select(F.to_date("order_date").alias("full_date")).distinct())
    return {"orders": order_rows, "shipments": shipment_rows, "fact_order": fact_rows, "dim_shipping": shipping_rows, "dim_date": date_rows}


def add_missing(existing: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Existing rows plus candidate rows whose key is not present yet."""
    return existing.unionByName(candidates.join(existing.select(key), key, "left_anti"))


def stock_after_orders(inventory: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stock per inventory row after subtracting the accepted orders' quantities of its product."""
    ordered = accepted.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("ordered_qty"))
    joined = inventory.join(ordered, "product_id", "left")
    qty = F.coalesce(F.col("ordered_qty"), F.lit(0).cast("long"))
    return joined.select(
        "inventory_id", "product_id", F.col("stock_level").alias("stock_before"), qty.alias("ordered_qty"),
        (F.col("stock_level").cast("long") - qty).alias("stock_after"),
    )


# ---------------------------------------------------------------- shipment updates


def canonical_status(text: Column, late: Column) -> Column:
    """A status text trimmed and matched ignoring case; unknown or null falls back on lateness."""
    cleaned = F.lower(F.trim(text))
    out = F.when(late, "Late delivery").otherwise("Shipping on time")
    for status in reversed(DELIVERY_STATUSES):
        out = F.when(cleaned == status.lower(), status).otherwise(out)
    return out


@dataclass
class ShipmentUpdateResult:
    applied: DataFrame
    rejected: DataFrame


def judge_shipment_updates(updates: DataFrame, shipments: DataFrame) -> DataFrame:
    """Distinct updates with the scheduled days of their shipment and a rejection ``reason`` (null = valid)."""
    distinct = updates.dropDuplicates(["update_id"])
    ship = shipments.select("order_id", "days_shipment_scheduled", F.lit(True).alias("_has_ship"))
    return distinct.join(ship, "order_id", "left").withColumn(
        "reason",
        F.when(F.col("days_shipping_real").isNull(), "missing_days").when(F.col("_has_ship").isNull(), "unknown_order"),
    ).drop("_has_ship")


def winning_updates(updates: DataFrame, shipments: DataFrame) -> DataFrame:
    """The valid update per order with the latest event time (ties: highest update id), as update rows.

    Picking the latest is associative, so a stream can keep only these rows
    as its state and fold each micro-batch into them.
    """
    valid = judge_shipment_updates(updates, shipments).filter(F.col("reason").isNull())
    cols = [c for c in updates.columns if c != "order_id"]
    best = valid.groupBy("order_id").agg(F.max_by(F.struct(*cols), F.struct("event_ts", "update_id")).alias("u"))
    return best.select("order_id", *[F.col(f"u.{c}").alias(c) for c in cols]).select(*updates.columns)


def apply_shipment_updates(updates: DataFrame, shipments: DataFrame, orders: DataFrame) -> ShipmentUpdateResult:
    """Winning update per order (latest event, then highest update id) with re-derived delay and risk."""
    judged = judge_shipment_updates(updates, shipments)
    valid = judged.filter(F.col("reason").isNull())
    latest = valid.groupBy("order_id").agg(
        F.max_by(F.struct("update_id", "days_shipping_real", "delivery_status", "days_shipment_scheduled"), F.struct("event_ts", "update_id")).alias("u")
    ).select("order_id", "u.*")
    profit = orders.select("order_id", F.coalesce(F.col("profit"), F.lit(0)).alias("_profit"))
    rows = latest.join(profit, "order_id", "left")
    late = F.col("days_shipping_real") > F.col("days_shipment_scheduled")
    delay = F.col("days_shipping_real") - F.col("days_shipment_scheduled")
    applied = rows.select(
        "order_id",
        F.col("update_id").alias("applied_update_id"),
        "days_shipping_real",
        "days_shipment_scheduled",
        F.when(late, 1).otherwise(0).alias("late_delivery_risk"),
        canonical_status(F.col("delivery_status"), late).alias("delivery_status"),
        delay.alias("delivery_delay"),
        risk_level(delay, F.coalesce(F.col("_profit"), F.lit(0))).alias("risk_level"),
    )
    rejected = judged.filter(F.col("reason").isNotNull()).select("update_id", "order_id", "reason")
    return ShipmentUpdateResult(applied, rejected)


def daily_delays(updates: DataFrame, shipments: DataFrame) -> DataFrame:
    """Updates, late ones and their mean delay per day of the event and shipping mode.

    Updates without days or without a shipment do not count; an order's
    several updates all do. ``updates`` must hold each update once. Works on
    tables and on streams: the state per group is four numbers.
    """
    delay = F.col("days_shipping_real") - F.col("days_shipment_scheduled")
    valid = updates.where("days_shipping_real is not null").select("order_id", "event_ts", "days_shipping_real")
    counted = valid.join(shipments.select("order_id", "shipping_mode", "days_shipment_scheduled"), "order_id")
    return counted.groupBy(F.to_date("event_ts").alias("event_day"), "shipping_mode").agg(
        F.count(F.lit(1)).alias("updates"), F.count_if(delay > 0).alias("late_updates"), F.avg(delay).alias("avg_delay")
    )


def shipments_after_updates(shipments: DataFrame, applied: DataFrame) -> DataFrame:
    upd = applied.select(
        "order_id", F.col("days_shipping_real").alias("_real"), F.col("delivery_status").alias("_status"),
        F.col("late_delivery_risk").alias("_late"),
    )
    j = shipments.join(upd, "order_id", "left")
    hit = F.col("_status").isNotNull()
    return j.select(
        "shipment_id", "order_id", "shipping_date", "shipping_mode",
        F.when(hit, F.col("_real")).otherwise(F.col("days_shipping_real")).alias("days_shipping_real"),
        "days_shipment_scheduled",
        F.when(hit, F.col("_status")).otherwise(F.col("delivery_status")).alias("delivery_status"),
        F.when(hit, F.col("_late")).otherwise(F.col("late_delivery_risk")).alias("late_delivery_risk"),
    )


def fact_after_updates(fact: DataFrame, applied: DataFrame, shipments: DataFrame) -> DataFrame:
    """Fact lines of updated orders get the shipment's new delay, risk and shipping key."""
    upd = applied.join(shipments.select("order_id", "shipping_mode"), "order_id").select(
        "order_id",
        F.col("delivery_delay").alias("_delay"),
        F.col("risk_level").alias("_risk"),
        shipping_key(F.col("shipping_mode"), F.col("delivery_status"), F.col("days_shipping_real"), F.col("days_shipment_scheduled")).alias("_ship"),
    )
    j = fact.join(upd, "order_id", "left")
    hit = F.col("_risk").isNotNull()
    cols = []
    for c in fact.columns:
        if c == "delivery_delay":
            cols.append(F.when(hit, F.col("_delay")).otherwise(F.col(c)).alias(c))
        elif c == "risk_level":
            cols.append(F.when(hit, F.col("_risk")).otherwise(F.col(c)).alias(c))
        elif c == "shipping_id":
            cols.append(F.when(hit, F.col("_ship")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def shipping_rows_after_updates(applied: DataFrame, shipments: DataFrame) -> DataFrame:
    return applied.join(shipments.select("order_id", "shipping_mode"), "order_id").select(
        shipping_key(F.col("shipping_mode"), F.col("delivery_status"), F.col("days_shipping_real"), F.col("days_shipment_scheduled")).alias("shipping_id"),
        "shipping_mode", "delivery_status", F.col("days_shipping_real").alias("shipping_date_real_days"),
        F.col("days_shipment_scheduled").alias("shipping_date_scheduled_days"),
    ).distinct()


# ---------------------------------------------------------------- order changes


def apply_order_changes(changes: DataFrame, orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per changed order: deleted flag, final status and whether its shipment goes."""
    order = _pos("changed_ts", "change_id")
    per_order = changes.groupBy("order_id").agg(
        F.max(F.col("change_type") == "delete").alias("deleted"),
        F.max_by("new_status", F.when((F.col("change_type") == "status") & F.col("new_status").isNotNull(), order)).alias("_status"),
    )
    current = orders.select("order_id", "order_status")
    has_ship = shipments.select("order_id", F.lit(True).alias("_ship"))
    j = per_order.join(current, "order_id").join(has_ship, "order_id", "left")
    return j.select(
        "order_id",
        "deleted",
        F.when(F.col("deleted"), F.lit(None).cast("string")).otherwise(F.coalesce("_status", "order_status")).alias("final_status"),
        (F.col("deleted") & F.coalesce(F.col("_ship"), F.lit(False))).alias("shipment_removed"),
    )


def order_change_rejects(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Changes without effect: of an order that does not exist, or to no status."""
    known = orders.select("order_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), "unknown_order").when((F.col("change_type") == "status") & F.col("new_status").isNull(), "missing_status")
    judged = changes.join(known, "order_id", "left").select("change_id", "order_id", reason.alias("reason"))
    return judged.where(F.col("reason").isNotNull())


def orders_after_changes(orders: DataFrame, outcome: DataFrame) -> DataFrame:
    o = outcome.select("order_id", "deleted", F.col("final_status").alias("_final"))
    j = orders.join(o, "order_id", "left").filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    return j.select(*[F.coalesce("_final", "order_status").alias(c) if c == "order_status" else F.col(c) for c in orders.columns])


def shipments_after_changes(shipments: DataFrame, outcome: DataFrame) -> DataFrame:
    return shipments.join(outcome.filter("deleted").select("order_id"), "order_id", "left_anti")


# ---------------------------------------------------------------- master data upserts


SUPPLIER_FIELDS = ["supplier_name", "email", "phone", "rating", "status"]


def _placed_supplier_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes with their place in order and whether their supplier exists by then, created by its first named change at the latest."""
    known = registry.select("supplier_id", F.lit(True).alias("_known"))
    c = changes.join(known, "supplier_id", "left").withColumn("_pos", _pos("changed_ts", "change_id"))
    created = c.groupBy("supplier_id").agg(F.min(F.when(F.col("supplier_name").isNotNull(), F.col("_pos"))).alias("_created_at"))
    applies = F.col("_known").isNotNull() | F.coalesce(F.col("_pos") >= F.col("_created_at"), F.lit(False))
    return c.join(created, "supplier_id").withColumn("_applies", applies)


def supplier_change_rejects(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes of suppliers that did not exist yet and that they could not create."""
    placed = _placed_supplier_changes(registry, changes)
    return placed.where(~F.col("_applies")).select("change_id", "supplier_id", F.lit("unknown_supplier").alias("reason"))


def applied_supplier_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that take effect: those of a supplier that exists by then, or that create it."""
    return _placed_supplier_changes(registry, changes).where("_applies").select(*changes.columns)


def supplier_upsert(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Suppliers after applying changes in (changed_ts, change_id) order; ``is_new`` marks created ones."""
    c = _placed_supplier_changes(registry, changes).where("_applies")
    latest = c.groupBy("supplier_id").agg(
        F.max("_known").alias("_known"),
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("_pos"))).alias(f"_new_{f}") for f in SUPPLIER_FIELDS],
    )
    base = registry.select("supplier_id", *SUPPLIER_FIELDS, F.lit(True).alias("_in_registry"))
    j = base.join(latest.drop("_known"), "supplier_id", "full")
    in_registry = F.col("_in_registry").isNotNull()
    is_new = ~in_registry & F.col("_new_supplier_name").isNotNull()
    defaults = {"supplier_name": None, **NEW_SUPPLIER_DEFAULTS}
    cols = [F.col("supplier_id")]
    for f in SUPPLIER_FIELDS:
        fallback = F.col(f) if defaults[f] is None else F.when(in_registry, F.col(f)).otherwise(F.lit(defaults[f]))
        cols.append(F.coalesce(F.col(f"_new_{f}"), fallback).alias(f))
    return j.filter(in_registry | is_new).select(*cols, is_new.alias("is_new"))


WAREHOUSE_FIELDS = ["warehouse_name", "city", "state", "country", "capacity", "manager"]
# Defaults of a warehouse created by a change.
NEW_WAREHOUSE_DEFAULTS = {"warehouse_name": None, "city": "", "state": "", "country": "", "capacity": 0, "manager": ""}


@dataclass
class WarehouseUpsertResult:
    warehouses: DataFrame
    rejected: DataFrame


def warehouse_upsert(registry: DataFrame, changes: DataFrame) -> WarehouseUpsertResult:
    """Warehouses after applying changes in (changed_ts, change_id) order; ``is_new`` marks created ones.

    The first change of an unknown warehouse that carries a name creates it,
    under the name without surrounding white space. Changes before that one
    are rejected; later ones update the new warehouse like any other.
    """
    known = registry.select("warehouse_id", F.lit(True).alias("_known"))
    c = changes.join(known, "warehouse_id", "left").withColumn("_pos", _pos("changed_ts", "change_id"))
    name = F.regexp_replace("warehouse_name", r"^\s+|\s+$", "")
    creating = F.when(F.col("_known").isNull() & (name != ""), F.col("_pos"))
    created = c.groupBy("warehouse_id").agg(F.min(creating).alias("_created_at"))
    c = c.join(created, "warehouse_id").withColumn(
        "_applies", F.col("_known").isNotNull() | F.coalesce(F.col("_pos") >= F.col("_created_at"), F.lit(False))
    )
    applied = c.filter("_applies").withColumn(
        "warehouse_name", F.when(F.col("_pos") == F.col("_created_at"), name).otherwise(F.col("warehouse_name"))
    )
    latest = applied.groupBy("warehouse_id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("_pos"))).alias(f"_new_{f}") for f in WAREHOUSE_FIELDS]
    )
    joined = registry.select("warehouse_id", *WAREHOUSE_FIELDS, F.lit(True).alias("_known")).join(latest, "warehouse_id", "full")
    is_new = F.col("_known").isNull()
    warehouses = joined.select(
        "warehouse_id",
        *[F.coalesce(f"_new_{f}", f, F.when(is_new, F.lit(NEW_WAREHOUSE_DEFAULTS[f]))).alias(f) for f in WAREHOUSE_FIELDS],
        is_new.alias("is_new"),
    )
    rejected = c.filter("not _applies").select("change_id", "warehouse_id", F.lit("unknown_warehouse").alias("reason"))
    return WarehouseUpsertResult(warehouses, rejected)


INVENTORY_FIELDS = ["stock_level", "reorder_point", "safety_stock", "lead_time_days"]


@dataclass
class InventoryUpsertResult:
    inventory: DataFrame
    rejected: DataFrame


def inventory_upsert(inventory: DataFrame, changes: DataFrame, products: DataFrame) -> InventoryUpsertResult:
    """Inventory after partial updates by id and validated creates, in change order."""
    order = _pos("changed_ts", "change_id")
    c = changes.withColumn("_pos", order)
    updates = c.filter(F.col("inventory_id").isNotNull())
    ids = inventory.select("inventory_id", F.lit(True).alias("_exists"))
    updates = updates.join(ids, "inventory_id", "left")
    bad_updates = updates.filter(F.col("_exists").isNull()).select("change_id", F.lit("unknown_inventory_id").alias("reason"))
    good = updates.filter(F.col("_exists").isNotNull())
    latest = good.groupBy("inventory_id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("_pos"))).alias(f"_new_{f}") for f in INVENTORY_FIELDS]
    )
    updated = inventory.join(latest, "inventory_id", "left").select(
        "inventory_id", "product_id", "warehouse_id",
        *[F.coalesce(F.col(f"_new_{f}"), F.col(f)).alias(f) for f in INVENTORY_FIELDS],
        F.lit(False).alias("created"),
    )

    creates = c.filter(F.col("inventory_id").isNull())
    known_p = products.select("product_id", F.lit(True).alias("_known_p"))
    slots = inventory.select("product_id", "warehouse_id", F.lit(True).alias("_taken"))
    creates = creates.join(known_p, "product_id", "left").join(slots, ["product_id", "warehouse_id"], "left")
    eligible = F.when(F.col("_known_p").isNotNull() & F.col("_taken").isNull(), F.col("_pos"))
    firsts = creates.groupBy("product_id", "warehouse_id").agg(F.min(eligible).alias("_first"))
    creates = creates.join(firsts, ["product_id", "warehouse_id"]).withColumn(
        "reason",
        F.when(F.col("_known_p").isNull(), "unknown_product")
        .when(F.col("_taken").isNotNull() | (F.col("_pos") > F.col("_first")), "duplicate_product_warehouse"),
    )
    bad_creates = creates.filter(F.col("reason").isNotNull()).select("change_id", "reason")
    made = creates.filter(F.col("reason").isNull())
    base_id = inventory.agg(F.coalesce(F.max("inventory_id"), F.lit(0)).alias("_base"))
    first_change = made.agg(F.min("change_id").alias("_c0"))
    new_rows = made.crossJoin(F.broadcast(base_id)).crossJoin(F.broadcast(first_change)).select(
        # Unique new ids above every existing one: the change ids are unique.
        (F.col("_base") + 1 + F.col("change_id") - F.col("_c0")).alias("inventory_id"),
        "product_id", "warehouse_id",
        *[F.coalesce(F.col(f), F.lit(NEW_INVENTORY_DEFAULTS[f])).alias(f) for f in INVENTORY_FIELDS],
        F.lit(True).alias("created"),
    )
    return InventoryUpsertResult(updated.unionByName(new_rows), bad_updates.unionByName(bad_creates))


PRODUCT_FIELDS = ["category_id", "category_name", "product_name", "product_price", "product_status", "description"]
# Defaults of a product created by a change.
NEW_PRODUCT_DEFAULTS = {"category_id": 1, "category_name": "General", "product_status": "0", "description": ""}


def judge_product_changes(feed: DataFrame, products: DataFrame) -> DataFrame:
    """The product change feed in the products' types, with ``seq`` and a rejection ``reason`` (null = valid).

    A create needs a name and a price, an update an existing product.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    lacking = (F.coalesce("product_name", F.lit("")) == "") | F.col("product_price").isNull()
    reason = F.when(F.col("product_id").isNull(), F.when(lacking, "missing_field")).when(F.col("_known").isNull(), "unknown_product")
    return feed.join(known, "product_id", "left").select(
        "change_id", "product_id", *[F.col(f).cast(products.schema[f].dataType).alias(f) for f in PRODUCT_FIELDS],
        _pos("changed_ts", "change_id").alias("seq"), reason.alias("reason"),
    )


def product_upsert(products: DataFrame, changes: DataFrame, inventory: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Products after partial updates and creates; created products get a default inventory row.

    ``changes`` has product_id (null = create with next id), the product
    fields (null = keep), and a change order column ``seq``.
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    upd = changes.filter(F.col("product_id").isNotNull()).join(known, "product_id")
    latest = upd.groupBy("product_id").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_new_{f}") for f in PRODUCT_FIELDS]
    )
    updated = products.join(latest, "product_id", "left").select(
        "product_id", *[F.coalesce(F.col(f"_new_{f}"), F.col(f)).alias(f) for f in PRODUCT_FIELDS]
    )
    creates = changes.filter(F.col("product_id").isNull() & F.col("product_name").isNotNull())
    base = products.agg(F.coalesce(F.max("product_id"), F.lit(1000)).alias("_base"))
    created = with_global_rank(creates, ["seq"], "_rank").crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("_rank")).alias("product_id"),
        *[F.coalesce(f, F.lit(NEW_PRODUCT_DEFAULTS.get(f)).cast(products.schema[f].dataType)).alias(f) for f in PRODUCT_FIELDS],
    )
    inv_base = inventory.agg(F.coalesce(F.max("inventory_id"), F.lit(0)).alias("_ibase"))
    new_inventory = created.crossJoin(F.broadcast(inv_base)).select(
        (F.col("_ibase") + F.col("product_id") - F.lit(0)).alias("inventory_id"), "product_id",
        F.lit(1).cast("long").alias("warehouse_id"), F.lit(100).alias("stock_level"), F.lit(50).alias("reorder_point"),
        F.lit(10).alias("safety_stock"), F.lit(5).alias("lead_time_days"),
    )
    return updated.unionByName(created), inventory.unionByName(new_inventory)


def delete_rows(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``table`` without the rows whose ``key`` is listed in ``keys``."""
    return table.join(keys.select(key).distinct(), key, "left_anti")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_JUDGED_REQUESTS_SQL = """,
reqs AS (SELECT DISTINCT * FROM order_requests),
r AS (
  SELECT q.*, c.customer_id IS NOT NULL AS known_c, p.product_id IS NOT NULL AS known_p,
    o.order_id IS NOT NULL AS exists_, (q.customer_id IS NULL OR q.product_id IS NULL OR q.sales IS NULL OR q.profit IS NULL) AS missing,
    row_number() OVER (ORDER BY q.requested_ts, q.request_id) AS pos
  FROM reqs q LEFT JOIN customers c ON c.customer_id = q.customer_id LEFT JOIN products p ON p.product_id = q.product_id
    LEFT JOIN orders o ON o.order_id = q.order_id
),
g AS (
  SELECT *, min(CASE WHEN NOT missing AND NOT exists_ AND known_c AND known_p THEN pos END) OVER (PARTITION BY order_id) AS first_ok
  FROM r
),
req_judged AS (
  SELECT *, CASE WHEN missing THEN 'missing_field'
    WHEN order_id IS NOT NULL AND (exists_ OR (first_ok IS NOT NULL AND pos > first_ok)) THEN 'duplicate_order_id'
    WHEN NOT known_c THEN 'unknown_customer' WHEN NOT known_p THEN 'unknown_product' END AS reason
  FROM g
),
accepted AS (
  SELECT j.*, coalesce(j.order_id, b.m + row_number() OVER (PARTITION BY j.order_id IS NULL ORDER BY j.requested_ts, j.request_id)) AS final_id
  FROM req_judged j, (SELECT coalesce(max(m), 200000) AS m FROM (
      SELECT max(order_id) AS m FROM orders UNION ALL SELECT max(order_id) FROM req_judged WHERE reason IS NULL)) b
  WHERE j.reason IS NULL
)
"""

APPLY_NEW_ORDERS_SQL = STAR_CTES + _JUDGED_REQUESTS_SQL + """
SELECT request_id, final_id AS order_id, customer_id, product_id, CAST(coalesce(quantity, 1) AS INTEGER) AS quantity, sales, profit,
  coalesce(order_date, requested_ts) AS order_date, coalesce(order_status, 'PENDING') AS order_status,
  coalesce(payment_type, 'DEBIT') AS payment_type, coalesce(shipping_mode, 'Standard Class') AS shipping_mode,
  CAST(coalesce(days_shipment_scheduled, 4) AS INTEGER) AS days_shipment_scheduled
FROM accepted
"""

NEW_ORDER_REJECTS_SQL = STAR_CTES + _JUDGED_REQUESTS_SQL + """
SELECT request_id, reason FROM req_judged WHERE reason IS NOT NULL
"""

STOCK_AFTER_NEW_ORDERS_SQL = STAR_CTES + _JUDGED_REQUESTS_SQL + """
SELECT i.inventory_id, i.product_id, i.stock_level AS stock_before, CAST(coalesce(q.qty, 0) AS BIGINT) AS ordered_qty,
  CAST(i.stock_level - coalesce(q.qty, 0) AS BIGINT) AS stock_after
FROM inventory i LEFT JOIN (SELECT product_id, sum(coalesce(quantity, 1)) AS qty FROM accepted GROUP BY product_id) q
  ON q.product_id = i.product_id
"""

APPLY_SHIPMENT_UPDATES_SQL = STAR_CTES + """,
u AS (SELECT DISTINCT * FROM shipment_updates),
v AS (
  SELECT u.*, s.days_shipment_scheduled FROM u JOIN shipments s ON s.order_id = u.order_id
  WHERE u.days_shipping_real IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u.order_id ORDER BY u.event_ts DESC, u.update_id DESC) = 1
),
w AS (
  SELECT v.*, v.days_shipping_real - v.days_shipment_scheduled AS delay, coalesce(o.profit, 0) AS profit
  FROM v LEFT JOIN orders o ON o.order_id = v.order_id
)
SELECT order_id, update_id AS applied_update_id, days_shipping_real, days_shipment_scheduled,
  CASE WHEN days_shipping_real > days_shipment_scheduled THEN 1 ELSE 0 END AS late_delivery_risk,
  CASE lower(trim(delivery_status))
    WHEN 'late delivery' THEN 'Late delivery' WHEN 'shipping on time' THEN 'Shipping on time'
    WHEN 'advance shipping' THEN 'Advance shipping' WHEN 'shipping canceled' THEN 'Shipping canceled'
    ELSE CASE WHEN days_shipping_real > days_shipment_scheduled THEN 'Late delivery' ELSE 'Shipping on time' END END AS delivery_status,
  delay AS delivery_delay,
  CASE WHEN coalesce(delay > 0, false) AND coalesce(profit < 0, false) THEN 'High'
       WHEN coalesce(delay > 0, false) OR coalesce(profit < 0, false) THEN 'Medium' ELSE 'Low' END AS risk_level
FROM w
"""

DAILY_DELAYS_SQL = STAR_CTES + """,
u AS (SELECT DISTINCT * FROM shipment_updates WHERE days_shipping_real IS NOT NULL)
SELECT CAST(u.event_ts AS DATE) AS event_day, s.shipping_mode, count(*) AS updates,
  count(*) FILTER (WHERE u.days_shipping_real > s.days_shipment_scheduled) AS late_updates,
  avg(u.days_shipping_real - s.days_shipment_scheduled) AS avg_delay
FROM u JOIN shipments s ON s.order_id = u.order_id GROUP BY ALL
"""

APPLY_ORDER_CHANGES_SQL = STAR_CTES + """,
last_status AS (
  SELECT order_id, new_status FROM order_changes
  WHERE change_type = 'status' AND new_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_ts DESC, change_id DESC) = 1
),
per_order AS (
  SELECT order_id, bool_or(change_type = 'delete') AS deleted FROM order_changes GROUP BY order_id
)
SELECT p.order_id, p.deleted,
  CASE WHEN p.deleted THEN NULL ELSE coalesce(l.new_status, o.order_status) END AS final_status,
  p.deleted AND s.order_id IS NOT NULL AS shipment_removed
FROM per_order p JOIN orders o ON o.order_id = p.order_id LEFT JOIN last_status l ON l.order_id = p.order_id
  LEFT JOIN shipments s ON s.order_id = p.order_id
"""

SUPPLIER_UPSERT_SQL = """
WITH c AS (
  SELECT ch.*, row_number() OVER (ORDER BY changed_ts, change_id) AS pos, r.supplier_id IS NOT NULL AS known
  FROM supplier_changes ch LEFT JOIN supplier_registry r ON r.supplier_id = ch.supplier_id
),
c2 AS (
  SELECT *, min(CASE WHEN supplier_name IS NOT NULL THEN pos END) OVER (PARTITION BY supplier_id) AS created_at FROM c
),
applicable AS (SELECT * FROM c2 WHERE known OR (created_at IS NOT NULL AND pos >= created_at)),
latest AS (
  SELECT supplier_id, bool_or(known) AS known,
    arg_max(supplier_name, pos) FILTER (WHERE supplier_name IS NOT NULL) AS n_name,
    arg_max(email, pos) FILTER (WHERE email IS NOT NULL) AS n_email,
    arg_max(phone, pos) FILTER (WHERE phone IS NOT NULL) AS n_phone,
    arg_max(rating, pos) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS n_rating,
    arg_max(status, pos) FILTER (WHERE status IS NOT NULL) AS n_status
  FROM applicable GROUP BY supplier_id
)
SELECT r.supplier_id, coalesce(l.n_name, r.supplier_name) AS supplier_name, coalesce(l.n_email, r.email) AS email,
  coalesce(l.n_phone, r.phone) AS phone, coalesce(l.n_rating, r.rating) AS rating, coalesce(l.n_status, r.status) AS status,
  false AS is_new
FROM supplier_registry r LEFT JOIN latest l ON l.supplier_id = r.supplier_id
UNION ALL
SELECT supplier_id, n_name, coalesce(n_email, ''), coalesce(n_phone, ''), coalesce(n_rating, 5.0), coalesce(n_status, 'Active'), true
FROM latest WHERE NOT known AND n_name IS NOT NULL
"""

INVENTORY_UPSERT_SQL = STAR_CTES + """,
c AS (SELECT *, row_number() OVER (ORDER BY changed_ts, change_id) AS pos FROM inventory_changes),
upd AS (
  SELECT c.inventory_id,
    arg_max(c.stock_level, pos) FILTER (WHERE c.stock_level IS NOT NULL) AS n_stock,
    arg_max(c.reorder_point, pos) FILTER (WHERE c.reorder_point IS NOT NULL) AS n_reorder,
    arg_max(c.safety_stock, pos) FILTER (WHERE c.safety_stock IS NOT NULL) AS n_safety,
    arg_max(c.lead_time_days, pos) FILTER (WHERE c.lead_time_days IS NOT NULL) AS n_lead
  FROM c JOIN inventory i ON i.inventory_id = c.inventory_id GROUP BY c.inventory_id
),
creates AS (
  SELECT c.*, p.product_id IS NOT NULL AS known_p, i.inventory_id IS NOT NULL AS taken
  FROM c LEFT JOIN products p ON p.product_id = c.product_id
    LEFT JOIN inventory i ON i.product_id = c.product_id AND i.warehouse_id = c.warehouse_id
  WHERE c.inventory_id IS NULL
),
made AS (
  SELECT * FROM creates WHERE known_p AND NOT taken
  QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY pos) = 1
)
SELECT i.inventory_id, i.product_id, i.warehouse_id, coalesce(u.n_stock, i.stock_level) AS stock_level,
  coalesce(u.n_reorder, i.reorder_point) AS reorder_point, coalesce(u.n_safety, i.safety_stock) AS safety_stock,
  coalesce(u.n_lead, i.lead_time_days) AS lead_time_days, false AS created
FROM inventory i LEFT JOIN upd u ON u.inventory_id = i.inventory_id
UNION ALL
SELECT NULL, product_id, warehouse_id, coalesce(stock_level, 0), coalesce(reorder_point, 50), coalesce(safety_stock, 10),
  coalesce(lead_time_days, 5), true
FROM made
"""


def latest_price_changes(items: DataFrame, products: DataFrame) -> DataFrame:
    """Product changes that move each product to the price of its most recent order line.

    Products keep the price of their first line; lines can carry a newer
    price. One partial update (price only) per product whose latest line
    price differs, ordered by that line's order time.
    """
    latest = items.groupBy("product_id").agg(
        F.max_by(F.struct("product_price", "order_ts"), F.struct("order_ts", "order_item_id")).alias("l")
    )
    joined = latest.join(products.select("product_id", F.col("product_price").alias("_current")), "product_id")
    changed = joined.filter(F.col("l.product_price") != F.col("_current"))
    return changed.select(
        "product_id",
        F.lit(None).cast("int").alias("category_id"),
        F.lit(None).cast("string").alias("category_name"),
        F.lit(None).cast("string").alias("product_name"),
        F.col("l.product_price").alias("product_price"),
        F.lit(None).cast("string").alias("product_status"),
        F.lit(None).cast("string").alias("description"),
        F.unix_micros(F.col("l.order_ts").cast("timestamp")).alias("seq"),
    )
