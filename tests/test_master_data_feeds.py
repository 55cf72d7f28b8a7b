"""Product changes and deletions of master data against applying the feeds one by one."""

from cargolens.operators.changes import NEW_PRODUCT_DEFAULTS, PRODUCT_FIELDS
from cargolens.plans import changes as J
from cargolens.plans.warehouse import current_star, open_star


def as_table(rows):
    return {r["product_id"]: {f: float(r[f]) if f == "product_price" and r[f] is not None else r[f] for f in PRODUCT_FIELDS} for r in rows}


def test_product_feed_is_applied_and_mirrored(spark, sf001, tmp_path):
    before = open_star(spark, sf001)
    table, rejected = as_table(before.products.collect()), set()
    feed = spark.read.parquet(f"{sf001}/product_changes.parquet").collect()
    known, free = set(table), max(table) + 1
    for c in sorted(feed, key=lambda c: (c["changed_ts"], c["change_id"])):
        given = {f: c[f] for f in PRODUCT_FIELDS if c[f] is not None}
        if c["product_id"] in known:
            table[c["product_id"]].update(given)
        elif c["product_id"] is None and c["product_name"] and c["product_price"] is not None:
            table[free] = NEW_PRODUCT_DEFAULTS | given
            free += 1
        else:
            rejected.add(c["change_id"])
    created = set(table) - known
    assert created and rejected
    assert as_table(J.product_upsert(spark, sf001, target=str(tmp_path / "wh")).collect()) == table
    star = current_star(spark, str(tmp_path / "wh"))
    assert {r["product_id"] for r in star.dim_product.collect()} == set(table)
    assert {r["change_id"] for r in star.table("product_change_rejects").collect()} == rejected
    stock = [r for r in star.inventory.collect() if r["product_id"] in created]
    assert sorted((r["product_id"], r["warehouse_id"], r["stock_level"]) for r in stock) == [(p, 1, 100) for p in sorted(created)]


def test_delete_feed_reaches_every_table(spark, sf001, tmp_path):
    feed = spark.read.parquet(f"{sf001}/dimension_deletes.parquet").collect()
    gone = {key: {r[key] for r in feed} for key in ("supplier_id", "product_id", "warehouse_id")}
    before = open_star(spark, sf001)
    J.delete_dimension_rows(spark, sf001, target=str(tmp_path / "wh"))
    star = current_star(spark, str(tmp_path / "wh"))
    keys = {"suppliers": ["supplier_id"], "dim_supplier": ["supplier_id"], "products": ["product_id"], "dim_product": ["product_id"],
            "warehouses": ["warehouse_id"], "dim_warehouse": ["warehouse_id"], "inventory": ["product_id", "warehouse_id"]}
    for name, columns in keys.items():
        old = [tuple(r[c] for c in columns) for r in before.table(name).collect()]
        left = sorted(row for row in old if not any(v in gone[c] for v, c in zip(row, columns)))
        assert len(left) < len(old), name
        assert sorted(tuple(r[c] for c in columns) for r in star.table(name).collect()) == left
