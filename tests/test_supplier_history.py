"""Supplier versions against replaying the changes one by one."""

from datetime import datetime

from cargolens.operators.changes import NEW_SUPPLIER_DEFAULTS, SUPPLIER_FIELDS, supplier_upsert
from cargolens.operators.history import supplier_history
from cargolens.plans import reporting as R
from cargolens.plans.warehouse import open_star
from cargolens.sources.tables import SUPPLIER_CHANGES


def replayed(registry, changes, items):
    """``{(supplier, version): (fields, from, to, lines, late, mean delay)}``."""
    versions = {r["supplier_id"]: [(None, {f: r[f] for f in SUPPLIER_FIELDS})] for r in registry}
    current = {supplier: dict(v[0][1]) for supplier, v in versions.items()}
    changes = sorted(changes, key=lambda c: (c["changed_ts"], c["change_id"]))
    for i, c in enumerate(changes):
        supplier = c["supplier_id"]
        if supplier not in current:
            if c["supplier_name"] is None:
                continue
            current[supplier], versions[supplier] = {"supplier_name": None, **NEW_SUPPLIER_DEFAULTS}, []
        current[supplier].update({f: c[f] for f in SUPPLIER_FIELDS if c[f] is not None})
        if any(o["supplier_id"] == supplier and o["changed_ts"] == c["changed_ts"] for o in changes[i + 1 :]):
            continue
        if not versions[supplier] or versions[supplier][-1][1] != current[supplier]:
            versions[supplier].append((c["changed_ts"], dict(current[supplier])))
    out = {}
    for supplier, steps in versions.items():
        for n, (start, fields) in enumerate(steps):
            end = steps[n + 1][0] if n + 1 < len(steps) else None
            delays = [i["delivery_delay"] for i in items if i["supplier_id"] == supplier and (start is None or i["order_ts"] >= start) and (end is None or i["order_ts"] < end)]
            known = [d for d in delays if d is not None]
            mean = round(sum(known) / len(known), 9) if known else None
            out[supplier, n + 1] = (tuple(fields.values()), start, end, len(delays), sum(d > 0 for d in known), mean)
    return out


def found(history):
    return {
        (r.supplier_id, r.version): (tuple(r[f] for f in SUPPLIER_FIELDS), r.valid_from, r.valid_to, r.total_lines, r.delayed_lines, None if r.avg_delay is None else round(r.avg_delay, 9))
        for r in history.collect()
    }


def test_extracts_equal_a_replay(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        star = open_star(spark, folder)
        changes = spark.read.parquet(f"{folder}/supplier_changes.parquet")
        items = star.items().select("supplier_id", "order_ts", "delivery_delay").collect()
        assert found(R.supplier_history(spark, folder)) == replayed(star.suppliers.collect(), changes.collect(), items)
        latest = R.supplier_history(spark, folder).where("valid_to is null").select("supplier_id", *SUPPLIER_FIELDS)
        after = supplier_upsert(star.suppliers, changes).select("supplier_id", *SUPPLIER_FIELDS)
        assert sorted(map(str, latest.collect())) == sorted(map(str, after.collect()))


def test_ties_reverted_changes_and_created_suppliers(spark):
    def change(n, supplier, minute, **given):
        return (n, supplier, *[given.get(f) for f in SUPPLIER_FIELDS], datetime(2025, 1, 1, 0, minute))

    names = [f.name for f in SUPPLIER_CHANGES.fields]
    assert names == ["change_id", "supplier_id", *SUPPLIER_FIELDS, "changed_ts"]
    registry = spark.createDataFrame([(1, "A", None, None, 4.0, "Active"), (2, "B", "b@b.example", None, None, None)], "supplier_id long, supplier_name string, email string, phone string, rating double, status string")
    changes = spark.createDataFrame([
        change(1, 1, 5, rating=1.0), change(2, 1, 5, rating=4.0), change(3, 1, 6, status="Active"), change(4, 1, 7, phone="1"), change(5, 1, 9, phone="2"),
        change(6, 3, 1, email="early"), change(7, 3, 3, supplier_name="C"), change(8, 3, 4, email="late"),
    ], SUPPLIER_CHANGES)
    items = spark.createDataFrame(
        [(s, datetime(2025, 1, 1, 0, m), d) for s, m, d in [(1, 0, 2), (1, 6, None), (1, 7, 3), (1, 8, 0), (1, 9, -1), (3, 2, 5), (3, 3, 1), (4, 1, 1)]],
        "supplier_id long, order_ts timestamp_ntz, delivery_delay int",
    )
    got = found(supplier_history(registry, changes, items))
    assert got == replayed(registry.collect(), changes.collect(), items.collect())
    assert sorted(got) == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 2)]
