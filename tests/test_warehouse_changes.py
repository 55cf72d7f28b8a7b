"""Warehouse changes against applying them one by one."""

from cargolens.operators.changes import NEW_WAREHOUSE_DEFAULTS, WAREHOUSE_FIELDS
from cargolens.plans import changes as J
from cargolens.plans.warehouse import current_star
from cargolens.sources.tables import WAREHOUSE_CHANGES, WAREHOUSE_REGISTRY
from cargolens.operators import changes as C


def one_by_one(registry, changes):
    table = {r["warehouse_id"]: {f: r[f] for f in WAREHOUSE_FIELDS} | {"is_new": False} for r in registry}
    rejected = set()
    for c in sorted(changes, key=lambda c: (c["changed_ts"], c["change_id"])):
        given = {f: c[f] for f in WAREHOUSE_FIELDS if c[f] is not None}
        if c["warehouse_id"] not in table:
            if not (c["warehouse_name"] or "").strip():
                rejected.add(c["change_id"])
                continue
            table[c["warehouse_id"]] = NEW_WAREHOUSE_DEFAULTS | {"is_new": True}
            given["warehouse_name"] = c["warehouse_name"].strip()
        table[c["warehouse_id"]].update(given)
    return table, rejected


def as_table(rows):
    return {r["warehouse_id"]: {f: r[f] for f in [*WAREHOUSE_FIELDS, "is_new"]} for r in rows}


def test_feed_is_applied_and_mirrored(spark, sf001, tmp_path):
    registry = spark.read.parquet(f"{sf001}/warehouse_registry.parquet").collect()
    feed = spark.read.parquet(f"{sf001}/warehouse_changes.parquet").collect()
    table, rejected = one_by_one(registry, feed)
    assert as_table(J.warehouse_upsert(spark, sf001, target=str(tmp_path / "wh")).collect()) == table
    star = current_star(spark, str(tmp_path / "wh"))
    assert {r["warehouse_id"]: r["warehouse_capacity"] for r in star.dim_warehouse.collect()} == {k: v["capacity"] for k, v in table.items()}
    assert {r["change_id"] for r in star.table("warehouse_change_rejects").collect()} == rejected


def test_blank_names_create_nothing(spark):
    from datetime import datetime

    def change(n, warehouse, name, city=None):
        return (n, warehouse, name, city, None, None, None, None, datetime(2025, 1, 1, 0, n))

    registry = spark.createDataFrame([(1, "Old", "A", "B", "C", 5, "M")], WAREHOUSE_REGISTRY)
    feed = spark.createDataFrame(
        [change(1, 7, None, "early"), change(2, 7, " \t", "blank"), change(3, 7, " New\n"), change(4, 7, None, "late"), change(5, 7, " Renamed "), change(6, 1, ""), change(7, 8, None)],
        WAREHOUSE_CHANGES,
    )
    result = C.warehouse_upsert(registry, feed)
    table, rejected = one_by_one(registry.collect(), feed.collect())
    assert as_table(result.warehouses.collect()) == table
    assert {r["change_id"] for r in result.rejected.collect()} == rejected == {1, 2, 7}
