"""The load job: raw extract to operational tables and star, written as one atomic version.

Layout of a warehouse folder::

    <target>/runs/<run_id>/<table>/   one parquet folder per table
    <target>/_versions/<time>-<tag>   markers; the newest names the published run
    <target>/_run_log/                append-only run log (parquet)

A run writes every table into its own run folder and publishes it by adding
a newer version marker (an atomic file rename), so readers see either the
old or the new version of all tables, never a mix, and nothing a previous
run wrote is removed. Re-running on the same input
gives equal tables.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cargolens.operators import cleaning, star
from cargolens.session import HadoopFS, current_marker, publish_marker, work_root
from cargolens.sources.csv_lines import load_csv_order_lines
from cargolens.sources.tables import read_order_lines_at, read_raw_order_lines, read_table, table_path

# Inputs of a full load.
LOAD_INPUTS = ("order_lines_raw", "inventory_snapshot", "supplier_registry", "warehouse_registry")

# Tables a load publishes, in write order.
PUBLISHED_TABLES = (
    "customers", "products", "suppliers", "warehouses", "orders", "shipments", "inventory",
    "dim_customer", "dim_product", "dim_supplier", "dim_warehouse", "dim_shipping", "dim_date",
    "fact_order", "order_line_rejects",
)
STAR_TABLES = ("dim_customer", "dim_product", "dim_supplier", "dim_warehouse", "dim_shipping", "dim_date", "fact_order")

RUN_LOG_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("status", StringType()),
    StructField("lines_read", LongType()),
    StructField("duplicates_removed", LongType()),
    StructField("lines_rejected", LongType()),
    StructField("lines_loaded", LongType()),
    StructField("started_at", TimestampNTZType()),
    StructField("finished_at", TimestampNTZType()),
    StructField("error_message", StringType()),
    StructField("logged_at_ms", LongType()),
])


@dataclass
class Star:
    """Read access to one published warehouse version.

    A version written by a change job lists its tables in a manifest: a
    table is one or more parquet folders, so unchanged tables are shared
    with the version it was derived from and appended rows are one more
    folder instead of a rewrite.
    """

    spark: SparkSession
    target: str
    run_id: str
    manifest: dict | None = None

    @property
    def root(self) -> str:
        return f"{self.target}/runs/{self.run_id}"

    def paths(self, name: str) -> list[str]:
        if self.manifest and name in self.manifest:
            return list(self.manifest[name])
        return [f"{self.root}/{name}"]

    def table(self, name: str) -> DataFrame:
        """All folders of a table as one DataFrame.

        A folder may be one partition of an earlier version's table; those of
        one table folder are read together, with their partition values.
        """
        return self.read(self.paths(name))

    def read(self, folders: list[str]) -> DataFrame:
        by_table: dict[str, list[str]] = {}
        for folder in folders:
            by_table.setdefault(folder.split("/year=")[0], []).append(folder)
        tables = [self.spark.read.option("basePath", base).parquet(*parts) for base, parts in by_table.items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

    def items(self) -> DataFrame:
        """Cleaned order items (internal superset of the published columns).

        Their folders hold the rejected lines too, with a reason; those of
        older versions have neither.
        """
        lines = self.table("_stage/order_items")
        return cleaning.cleaned_items(lines) if "reason" in lines.columns else lines

    def fact(self) -> DataFrame:
        return self.table("fact_order")

    def __getattr__(self, name: str) -> DataFrame:
        if name in PUBLISHED_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def register_views(self, prefix: str = "") -> list[str]:
        """Register every published table as a temporary view (``<prefix><table>``) for ``spark.sql``."""
        names = []
        for name in PUBLISHED_TABLES:
            self.table(name).createOrReplaceTempView(f"{prefix}{name}")
            names.append(f"{prefix}{name}")
        return names


def _now() -> datetime:
    return datetime.now().replace(tzinfo=None)


def _append_log(spark: SparkSession, target: str, row: dict) -> None:
    values = [row.get(f.name) for f in RUN_LOG_SCHEMA.fields]
    values[-1] = int(time.time() * 1000)
    spark.createDataFrame([tuple(values)], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{target}/_run_log")


def read_run_log(spark: SparkSession, target: str) -> DataFrame:
    """Latest state of every run in a warehouse's log (RUNNING until it ends)."""
    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{target}/_run_log")
    latest = log.groupBy("run_id").agg(F.max_by(F.struct(*[c for c in log.columns if c != "run_id"]), "logged_at_ms").alias("s"))
    return latest.select("run_id", "s.*")


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _write_fact(df: DataFrame, path: str) -> None:
    """Fact partitioned by order year and month.

    Range partitioning on (date_id, fact_id) gives evenly sized tasks that
    each write a contiguous run of days, so a busy month is split over many
    tasks instead of landing in one. Without rows there are no partitions;
    one file without rows then keeps the schema.
    """
    (
        df.repartitionByRange("date_id", "fact_id")
        .sortWithinPartitions("year", "month", "date_id")
        .write.mode("errorifexists")
        .partitionBy("year", "month")
        .parquet(path)
    )
    if not any(name.startswith("year=") for name in HadoopFS(df.sparkSession, path).names(path)):
        df.sparkSession.createDataFrame([], df.schema).write.mode("append").parquet(path)


def _parallel(jobs: dict) -> dict:
    """Run independent Spark actions as concurrent jobs (one driver thread each)."""
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(jobs)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def seen_lines(base: Star) -> DataFrame:
    """Ids of the keyed lines a version has judged, whether loaded or rejected."""
    rejected = base.order_line_rejects.where(F.col("reason") != "missing_key")
    return base.items().select("order_item_id").unionByName(rejected.select("order_item_id"))


def known_lines(raw: DataFrame, base: Star) -> DataFrame:
    """Keyed lines of a delivery that an earlier one brought, as repeated lines whose first copy lies before all of ``raw``.

    Line ids mostly rise from delivery to delivery, so the range of the new
    ids lets the scan of the known ones skip most of its row groups. Lines
    without keys are always new.
    """
    low, high = raw.agg(F.min("order_item_id"), F.max("order_item_id")).first()
    known = seen_lines(base).where(F.col("order_item_id").between(low, high))
    lines = raw.where(cleaning.has_keys()).select("order_item_id").distinct()
    return lines.join(known, "order_item_id", "left_semi").withColumn("first_at", F.lit(-1).cast("long"))


def registry_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Tables that come from the supplier and warehouse registries and the stock snapshot."""
    suppliers = star.suppliers_table(read_table(spark, source_dir, "supplier_registry"))
    warehouses = star.warehouses_table(read_table(spark, source_dir, "warehouse_registry"))
    return {
        "suppliers": suppliers,
        "warehouses": warehouses,
        "inventory": star.inventory_table(read_table(spark, source_dir, "inventory_snapshot")),
        "dim_supplier": star.dim_supplier(suppliers),
        "dim_warehouse": star.dim_warehouse(warehouses),
    }


# So many ids of repeated lines, some 64 bytes each, are sent to every executor; more are joined by a shuffle.
BROADCAST_LINES = 4_000_000

# Tables that only grow: a delivery adds a folder to them.
GROWING_TABLES = ("_stage/order_items", "order_line_rejects", "fact_order")


def build_tables(spark: SparkSession, raw: DataFrame, registries: dict[str, DataFrame], root: str, base: Star | None = None) -> dict[str, list[str]]:
    """Write the tables that ``raw`` lines lead to into ``root``; returns every table's folders.

    With a ``base`` version the lines are a further delivery: its growing
    tables get a folder each, its per-key state is merged with that of the new
    lines, and no earlier raw line is read. The judged first copies are
    written once and serve as the order items too. Independent tables are
    written as concurrent jobs, in waves: ids of repeated lines; judged first
    copies; rejects, counts and registry tables; state, calendar, shipping and
    fact; the tables that are projections of the state.
    """

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}")

    def write(tables: dict[str, DataFrame]) -> None:
        _parallel({name: (lambda n=name, df=df: _write_any(n, df, f"{root}/{n}")) for name, df in tables.items()})

    repeated = cleaning.repeated_lines(raw)
    write({"_stage/repeated_lines": repeated if base is None else repeated.unionByName(known_lines(raw, base))})
    repeated = read("_stage/repeated_lines")
    if repeated.count() <= BROADCAST_LINES:
        repeated = F.broadcast(repeated)
    write({"_stage/order_items": cleaning.validate_lines(cleaning.first_copies(raw, repeated))})
    validated = read("_stage/order_items")
    write({
        "_stage/load_counts": cleaning.load_counts(raw, validated),
        "order_line_rejects": cleaning.quarantined_lines(validated),
        **registries,
    })

    items = cleaning.cleaned_items(validated)
    state = {"_state/customers": star.customer_state(items), "_state/products": star.product_state(items), "_state/orders": star.order_state(items)}
    found = {"dim_shipping": star.dim_shipping(items), "dim_date": star.dim_date(items)}
    if base is not None:
        keys = {"_state/customers": "customer_id", "_state/products": "product_id", "_state/orders": "order_id"}
        state = {name: star.merge_state(base.table(name), df, keys[name]) for name, df in state.items()}
        found = {name: base.table(name).unionByName(df).dropDuplicates([df.columns[0]]) for name, df in found.items()}
    write({**state, **found, "fact_order": star.fact_order(items)})

    customers, products, orders = (read(name) for name in state)
    write({
        "customers": star.customers_table(customers), "dim_customer": star.dim_customer(star.customers_table(customers)),
        "products": star.products_table(products), "dim_product": star.dim_product(star.products_table(products)),
        "orders": star.orders_rollup(orders), "shipments": star.shipments_table(orders),
    })
    written = [*registries, *state, *found, *GROWING_TABLES, "customers", "dim_customer", "products", "dim_product", "orders", "shipments"]
    folders = {name: base.paths(name) for name in ALL_TABLES} if base is not None else {}
    for name in written:
        earlier = folders.get(name, []) if name in GROWING_TABLES else []
        folders[name] = [*earlier, f"{root}/{name}"]
    return folders


def logged_run(spark: SparkSession, target: str, work: Callable[[str], tuple[Star, dict]]) -> Star:
    """Run ``work(run_id)``, which publishes a version and returns it with its counts, under a row of the run log."""
    run_id = f"{_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    log = {"run_id": run_id, "status": "RUNNING", "started_at": _now()}
    _append_log(spark, target, log)
    try:
        star_, counts = work(run_id)
    except Exception as exc:
        _append_log(spark, target, {**log, "status": "FAILED", "finished_at": _now(), "error_message": str(exc)[:500]})
        raise
    _append_log(spark, target, {**log, **counts, "status": "SUCCESS", "finished_at": _now()})
    return star_


def _load(spark: SparkSession, target: str, inputs: Callable[[], tuple[DataFrame, dict[str, DataFrame]]], base: Star | None = None, delivery: str | None = None) -> Star:
    """One logged run of ``build_tables``, published as a whole or not at all.

    ``inputs`` gives the raw lines and the registry tables; it is called
    within the run, so that an unreadable input is logged as a failure too.
    """

    def work(run_id: str) -> tuple[Star, dict]:
        raw, registries = inputs()
        root = f"{target}/runs/{run_id}"
        manifest = build_tables(spark, raw, registries, root, base)
        if delivery is not None:
            manifest[DELIVERIES] = [*((base.manifest or {}).get(DELIVERIES, []) if base else []), delivery]
        counts = spark.read.parquet(f"{root}/_stage/load_counts").first().asDict()
        HadoopFS(spark, target).write_new(f"{root}/_manifest.json", json.dumps(manifest))
        publish_marker(spark, target, run_id)
        return Star(spark, target, run_id, manifest), counts

    return logged_run(spark, target, work)


def etl_star_build(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Full refresh of a warehouse folder from the extract in ``source_dir``.

    Appends a RUNNING log row, writes every table into a new run folder,
    publishes it atomically and closes the log row as SUCCESS (or FAILED with
    the first 500 characters of the error, leaving the previous version
    published). Returns one row per written table with its row count.
    """
    built = _load(spark, target, lambda: (read_raw_order_lines(spark, source_dir), registry_tables(spark, source_dir)))
    counts = _parallel({name: (lambda n=name: built.table(n).count()) for name in PUBLISHED_TABLES})
    return spark.createDataFrame([(name, int(counts[name])) for name in PUBLISHED_TABLES], "table_name string, row_count bigint")


def load_csv_extract(spark: SparkSession, csv_dir: str, registries_dir: str, target: str) -> Star:
    """Full load from CSV files of order lines; lines that do not fit the schema are set aside in ``order_line_csv_rejects``."""
    found = load_csv_order_lines(spark, csv_dir, f"{target}/csv/{uuid.uuid4().hex}")
    built = _load(spark, target, lambda: (found.lines, registry_tables(spark, registries_dir)))
    return publish_version(spark, built, target, appended={"order_line_csv_rejects": found.bad_lines}, tag="csv")


def load_delivery(spark: SparkSession, lines_path: str, target: str, registries_dir: str | None = None) -> Star:
    """Add a delivery of order lines to the warehouse in ``target`` and publish the result.

    ``lines_path`` is a parquet file or folder of raw lines. After any number
    of deliveries the tables equal a full load of all their lines, in
    delivery order; only the new lines are read, and the fact's existing files
    stay. The first delivery needs ``registries_dir``, the folder of the
    registries and the stock snapshot; a later one may name it to refresh
    their tables. A delivery that is already part of the published version
    changes nothing, so a failed run can simply be repeated.
    """
    base = current_star(spark, target)
    if base is not None and lines_path in (base.manifest or {}).get(DELIVERIES, []):
        return base
    if base is None and registries_dir is None:
        raise ValueError("the first delivery needs the folder of the registries")

    def inputs() -> tuple[DataFrame, dict[str, DataFrame]]:
        return read_order_lines_at(spark, lines_path), registry_tables(spark, registries_dir) if registries_dir else {}

    return _load(spark, target, inputs, base, lines_path)


def current_star(spark: SparkSession, target: str) -> Star | None:
    fs = HadoopFS(spark, target)
    run_id = current_marker(spark, target)
    if not run_id:
        return None
    manifest = fs.read_text(f"{target}/runs/{run_id}/_manifest.json")
    return Star(spark, target, run_id, json.loads(manifest) if manifest else None)


STATE_TABLES = ("_state/customers", "_state/products", "_state/orders")
ALL_TABLES = PUBLISHED_TABLES + ("_stage/order_items",) + STATE_TABLES
# Manifest entry that lists the deliveries a version holds.
DELIVERIES = "_deliveries"


def publish_version(
    spark: SparkSession,
    base: Star,
    target: str,
    replaced: dict[str, DataFrame] | None = None,
    appended: dict[str, DataFrame] | None = None,
    tag: str = "change",
    fact_months: tuple[DataFrame, list[int]] | None = None,
) -> Star:
    """Publish a new version in ``target`` derived from ``base``.

    Replaced tables are written whole, appended rows go to one extra folder
    of their table, all other tables are shared with ``base`` through the
    manifest. ``fact_months`` has the fact's new rows for the listed months
    (year * 100 + month); the other months keep their files. The version
    becomes visible in one pointer swap, so a failure before the swap leaves
    the previous version published.
    """
    run_id = f"{_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}-{tag}"
    root = f"{target}/runs/{run_id}"
    manifest = {name: base.paths(name) for name in ALL_TABLES}
    manifest.update({name: list(paths) for name, paths in (base.manifest or {}).items()})
    writes = {**(replaced or {}), **(appended or {})}
    if fact_months and fact_months[1]:
        rows, months = fact_months
        manifest["fact_order"] = [folder for folder, month in month_folders(base) if month not in months]
        writes["fact_order"], appended = rows, {**(appended or {}), "fact_order": rows}
    _parallel({name: (lambda n=name, df=df: _write_any(n, df, f"{root}/{n}")) for name, df in writes.items()})
    for name in replaced or {}:
        manifest[name] = [f"{root}/{name}"]
    for name in appended or {}:
        manifest[name] = manifest.get(name, []) + [f"{root}/{name}"]
    fs = HadoopFS(spark, target)
    fs.write_new(f"{root}/_manifest.json", json.dumps(manifest))
    publish_marker(spark, target, run_id)
    return Star(spark, target, run_id, manifest)


def month_folders(star_: Star) -> list[tuple[str, int]]:
    """Every month's folders of a version's fact, with the month as year * 100 + month."""
    out = []
    for folder in star_.paths("fact_order"):
        fs = HadoopFS(star_.spark, folder)
        years = [folder] if "/year=" in folder else [f"{folder}/{y}" for y in fs.names(folder) if y.startswith("year=")]
        for year in years:
            months = [year] if "/month=" in year else [f"{year}/{m}" for m in fs.names(year) if m.startswith("month=")]
            out += [(path, int(path.split("/year=")[1].split("/")[0]) * 100 + int(path.split("/month=")[1])) for path in months]
    return out


def months_of(fact: DataFrame, orders: DataFrame) -> list[int]:
    """Months (year * 100 + month) in which the given orders have fact lines: one value per month of the calendar."""
    hit = fact.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    return [m for (m,) in hit.select((F.col("year") * 100 + F.col("month")).alias("m")).distinct().collect()]


def in_months(fact: DataFrame, months: list[int]) -> DataFrame:
    """The fact's rows of some months; other partitions are not read."""
    return fact.where((F.col("year") * 100 + F.col("month")).isin(months))


def _write_any(name: str, df: DataFrame, path: str) -> None:
    if name == "fact_order":
        _write_fact(df, path)
    else:
        _write(df, path)


def source_fingerprint(spark: SparkSession, source_dir: str, names=LOAD_INPUTS) -> str:
    """Hash of the input tables' paths, sizes and modification times."""
    fs = HadoopFS(spark, source_dir)
    parts = []
    for name in names:
        path = table_path(source_dir, name)
        size, mtime = fs.status(path)
        parts.append(f"{path}:{size}:{mtime}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def warehouse_folder(spark: SparkSession, source_dir: str) -> str:
    """The shared warehouse folder of an extract, under the session's work folder."""
    return f"{work_root(spark)}/cargolens/warehouse/{source_fingerprint(spark, source_dir)}"


def open_star(spark: SparkSession, source_dir: str) -> Star:
    """The published star of an extract, loading it first when it was never built.

    The folder is keyed by the inputs' fingerprint, so a changed extract gets
    a fresh load while repeated questions over the same extract reuse it.
    """
    target = warehouse_folder(spark, source_dir)
    existing = current_star(spark, target)
    if existing is not None:
        return existing
    etl_star_build(spark, source_dir, target)
    return current_star(spark, target)


def clear_warehouse(spark: SparkSession, star_: Star) -> DataFrame:
    """Publish a new version whose seven star tables are empty (same schemas).

    The other tables are shared with the version before, which stays
    readable under its own run folder.
    """
    empty = {name: star_.table(name).limit(0) for name in STAR_TABLES}
    cleared = publish_version(spark, star_, star_.target, empty, tag="cleared")
    return spark.createDataFrame(
        [(name, cleared.table(name).count()) for name in STAR_TABLES], "table_name string, row_count bigint"
    )
