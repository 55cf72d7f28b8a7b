"""The daily run against applying every change one by one, in plain Python."""

from decimal import ROUND_HALF_UP, Decimal

import pytest

from cargolens.plans import changes as J
from cargolens.plans import warehouse as W
from cargolens.sources.tables import read_table

STATUSES = {s.lower(): s for s in ("Late delivery", "Shipping on time", "Advance shipping", "Shipping canceled")}


def keyed(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def in_order(df, *order):
    unique = {r[0]: r.asDict() for r in df.collect()}  # the first column is the change's id; copies are equal
    return sorted(unique.values(), key=lambda r: [r[c] for c in order])


def given(change, fields):
    return {f: change[f] for f in fields if change[f] is not None}


def replay(t, feed):
    """All feeds applied to the tables ``t``, one change after another."""
    for c in feed("supplier_changes", "changed_ts", "change_id"):
        if c["supplier_id"] in t["suppliers"] or c["supplier_name"] is not None:
            row = t["suppliers"].setdefault(c["supplier_id"], {"supplier_id": c["supplier_id"], "email": "", "phone": "", "rating": 5.0, "status": "Active"})
            row.update(given(c, ["supplier_name", "email", "phone", "rating", "status"]))
    for c in feed("warehouse_changes", "changed_ts", "change_id"):
        if c["warehouse_id"] not in t["warehouses"]:
            if not (c["warehouse_name"] or "").strip():
                continue
            c["warehouse_name"] = c["warehouse_name"].strip()
            t["warehouses"][c["warehouse_id"]] = {"city": "", "state": "", "country": "", "capacity": 0, "manager": "", "warehouse_id": c["warehouse_id"]}
        t["warehouses"][c["warehouse_id"]].update(given(c, ["warehouse_name", "city", "state", "country", "capacity", "manager"]))
    known, slots = set(t["products"]), {(i["product_id"], i["warehouse_id"]) for i in t["inventory"].values()}
    for c in feed("product_changes", "changed_ts", "change_id"):
        if c["product_price"] is not None:
            c["product_price"] = Decimal(repr(c["product_price"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if c["product_id"] in known:
            t["products"][c["product_id"]].update(given(c, ["category_id", "category_name", "product_name", "product_price", "product_status", "description"]))
        elif c["product_id"] is None and c["product_name"] and c["product_price"] is not None:
            new = max(t["products"]) + 1
            t["products"][new] = {"created": True}
            t["inventory"][f"stock of {new}"] = {"product_id": new, "warehouse_id": 1, "stock_level": 100}
            slots.add((new, 1))
    stocked = set(t["inventory"])
    for c in feed("inventory_changes", "changed_ts", "change_id"):
        if c["inventory_id"] is not None:
            if c["inventory_id"] in stocked:
                t["inventory"][c["inventory_id"]].update(given(c, ["stock_level", "reorder_point", "safety_stock", "lead_time_days"]))
        elif c["product_id"] in t["products"] and (c["product_id"], c["warehouse_id"]) not in slots:
            slots.add((c["product_id"], c["warehouse_id"]))
            t["inventory"][f"change {c['change_id']}"] = {"product_id": c["product_id"], "warehouse_id": c["warehouse_id"], "stock_level": c["stock_level"] or 0}
    accepted, waiting = [], []
    for r in feed("order_requests", "requested_ts", "request_id"):
        complete = None not in (r["customer_id"], r["product_id"], r["sales"], r["profit"])
        if complete and r["order_id"] not in t["orders"] and r["customer_id"] in t["customers"] and r["product_id"] in t["products"]:
            (waiting if r["order_id"] is None else accepted).append(r)
            if r["order_id"] is not None:
                t["orders"][r["order_id"]] = r
    for r in waiting:
        r["order_id"] = max(t["orders"]) + 1
        t["orders"][r["order_id"]] = r
    for r in accepted + waiting:
        scheduled = 4 if r["days_shipment_scheduled"] is None else r["days_shipment_scheduled"]
        t["shipments"][r["order_id"]] = {"days_shipping_real": None, "days_shipment_scheduled": scheduled, "delivery_status": "Shipping on time", "late_delivery_risk": 0}
        t["fact_order"][-r["order_id"]] = {"order_id": r["order_id"], "delivery_delay": 0, "risk_level": "Low"}
        for row in t["inventory"].values():
            if row["product_id"] == r["product_id"]:
                row["stock_level"] -= 1 if r["quantity"] is None else r["quantity"]
    moved = {}
    for u in feed("shipment_updates", "event_ts", "update_id"):
        s = t["shipments"].get(u["order_id"])
        if s and u["days_shipping_real"] is not None:
            scheduled = s["days_shipment_scheduled"]
            delay = None if scheduled is None else u["days_shipping_real"] - scheduled
            late = (delay or 0) > 0
            status = STATUSES.get((u["delivery_status"] or "").strip(" ").lower(), "Late delivery" if late else "Shipping on time")
            s.update(days_shipping_real=u["days_shipping_real"], delivery_status=status, late_delivery_risk=int(late))
            bad = late + ((t["orders"][u["order_id"]]["profit"] or 0) < 0)
            moved[u["order_id"]] = {"delivery_delay": delay, "risk_level": ["Low", "Medium", "High"][bad]}
    for line in t["fact_order"].values():
        line.update(moved.get(line["order_id"], {}))
    deleted = set()
    for c in feed("order_changes", "changed_ts", "change_id"):
        if c["change_type"] == "delete":
            deleted.add(c["order_id"])
        elif c["new_status"] is not None and c["order_id"] in t["orders"]:
            t["orders"][c["order_id"]]["order_status"] = c["new_status"]
    for order in deleted:
        t["orders"].pop(order, None)
        t["shipments"].pop(order, None)


@pytest.mark.parametrize("source", ["odd_dir", "sf001"])
def test_counts_equal_a_replay(spark, source, tmp_path, request):
    source = request.getfixturevalue(source)
    base = W.open_star(spark, source)
    before, after = ({n: keyed(base.table(n), key) for n, key in J.REPORTED_TABLES.items()} for _ in range(2))
    replay(after, lambda name, *order: in_order(read_table(spark, source, name), *order))
    expected = set()
    for name, old in before.items():
        new, fields = after[name], ["delivery_delay", "risk_level"] if name == "fact_order" else None
        changed = sum(any(old[k][f] != new[k][f] for f in fields or old[k]) for k in old.keys() & new.keys())
        expected.add((name, len(old), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed, len(new)))
    target = str(tmp_path / "daily")
    assert {tuple(r) for r in J.daily_change_run(spark, source, target).collect()} == expected
    assert [r.status for r in W.read_run_log(spark, target).collect()] == ["SUCCESS"]
    final = W.current_star(spark, target)
    for feed in ("supplier", "warehouse", "product", "inventory", "order"):
        assert final.table(f"{feed}_change_rejects").where("reason is null").count() == 0
    assert final.table("shipment_update_rejects").count() and final.table("new_order_rejects").count()


def test_a_failed_run_publishes_nothing(spark, odd_dir, tmp_path, monkeypatch):
    def broken(star, feed, folder):
        raise RuntimeError("made to fail")

    monkeypatch.setitem(J.DAILY_FEEDS, "inventory_changes", broken)
    with pytest.raises(RuntimeError):
        J.daily_change_run(spark, odd_dir, str(tmp_path))
    assert W.current_star(spark, str(tmp_path)) is None
    assert [r.status for r in W.read_run_log(spark, str(tmp_path)).collect()] == ["FAILED"]


def test_untouched_months_keep_their_files(spark, sf001, tmp_path):
    base = W.open_star(spark, sf001)
    order = base.fact().where("year = 2025 and month = 3").select("order_id").first().order_id
    updates = read_table(spark, sf001, "shipment_updates").limit(1).selectExpr(
        "update_id", f"{order}L as order_id", "9 as days_shipping_real", "delivery_status", "event_ts", "received_ts"
    )
    changed, _ = J.apply_carrier_updates(base, updates, str(tmp_path))
    months = set(W.months_of(base.fact(), updates))
    old, new = dict(W.month_folders(base)), dict(W.month_folders(changed))
    assert {f for f, m in old.items() if m not in months} == {f for f in new if f in old}
    assert changed.fact().count() == base.fact().count()
    assert {r.delivery_delay for r in changed.fact().where(f"order_id = {order}").collect()} != {r.delivery_delay for r in base.fact().where(f"order_id = {order}").collect()}
