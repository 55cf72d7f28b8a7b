"""Intermediate tables in the cluster's shared folder, and links folded into components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.session import work_root

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables written by one run, below a fresh folder of ``spark.checkpoint.dir``.

    A written table cuts the lineage: an executor lost later costs at most the
    current stage. Only folders this object created can be dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        self._made.add(name)
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back. Its shuffle files are deleted at once: the table stands in for them."""
        path, conf = self.path(name), self.spark.conf
        before = conf.get(RELEASE_SHUFFLES, "false")
        conf.set(RELEASE_SHUFFLES, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            conf.set(RELEASE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._made:
                self._made.remove(name)
                target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)


def components(scratch: Scratch, links: DataFrame, name: str) -> DataFrame:
    """Connected components of ``links(a, b)`` as ``(node, component)``, the smallest node naming each.

    Alternates the small-star and large-star steps: every step re-hangs edges
    on a smaller neighbour, so long chains halve and the edge count never
    grows. Ends when a full round leaves the edges as they were. Nodes without
    a link to another node are absent.
    """
    both = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, seen, step = scratch.save(both, f"{name}-0"), None, 0
    while True:
        count = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if count == seen or not count[0]:
            break
        seen, step = count, step + 1
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        star = low.union(edges.join(low, "u").where("v <> m").select("v", "m")).distinct().toDF("u", "v")
        ends = star.union(star.select("v", "u"))
        low = ends.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        hung = ends.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = scratch.save(hung.distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    pairs = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return pairs.union(edges.select("v", "v")).distinct()


#: Rows of two numbers that may be broadcast: some 100 MB in memory.
BROADCAST_ROWS = 2_000_000


def bounded_side(ids: DataFrame) -> DataFrame:
    """A join side of ids, broadcast when it is counted to be small, so that texts on the other side stay in place."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


#: Names a row where ids may be null or repeated.
ROW = "row_key"


def with_row_keys(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """``docs`` with a number in ``ROW`` that no two rows share and that stays the same each time they are read.

    It is made of the file and the place there. Rows that do not come
    straight from files are saved first.
    """
    if docs._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        docs = scratch.save(docs, "rows")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    number = F.row_number().over(Window.orderBy("_file")).cast("long")  # one row per file
    files = scratch.save(placed.select("_file").distinct().withColumn("_number", number), "files")
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, (F.shiftleft("_number", 40) + F.col("_at")).alias(ROW))


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is in ``kept``, without the key."""
    return docs.join(bounded_side(kept.select(ROW)), ROW, "left_semi").drop(ROW)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Rows of ``counts`` with the largest ``n``, ``limit`` at most: all from some level of ``n`` on, so nothing is sorted."""
    level = F.floor(F.log2("n") * 16)
    left, lowest = limit, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # some hundred levels
        if row["count"] > left:
            break
        left, lowest = left - row["count"], row["level"]
    return counts.where(F.lit(False)) if lowest is None else counts.where(level >= lowest)
