"""Web pages to WARC archives and back, with verified record boundaries.

Archives are written and read with Spark's own text source, so they can be in
any store and one large file is read by many tasks. A reader in the middle of
a file only knows places that look like the start of a record; a page may
contain the same characters. Each task therefore gives, for every such
candidate, where its successor would begin, and follows these links to the
end of its part. Pointer jumping from the start of each file over the parts'
ends keeps just the candidates that a reader from the start would have met.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.scratch import Scratch, bounded_side

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: five bytes give eight digits."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, revisit_from: int = 0, captured: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as one WARC record each.

    Of equal payloads of at least ``revisit_from`` bytes the one with the
    smallest id is stored; the others are revisit records that name it and
    keep only the HTTP header. A null page is an empty payload. Line breaks in
    an address are escaped, a null address is left out. Rows that repeat a
    page are records of their own; equal ids never refer to each other.
    """
    scratch = Scratch(pages.sparkSession, "warc-copies")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", "[\r\n]+", "%0A").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    copies = pages.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Only payloads with copies are looked up, so pages mostly stay where they are read.
    pages = pages.join(bounded_side(scratch.save(copies.where("n > 1").drop("n"), "copies")), "digest", "left")
    again = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(BREAK))
    header = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
        line("WARC-Profile", F.when(again, F.lit(IDENTICAL))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))).cast("string")),
    )
    record = F.concat(header, F.lit("\r\n"), http, F.when(again, "").otherwise(F.col("html")))
    pages.select(record.alias("value")).write.option("lineSep", BREAK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archive cut at every MAGIC: file, part of the file, order and text of each piece."""
    raw = spark.read.option("lineSep", MAGIC).text(path)
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("nr"), F.col("value"))


def _parsed(text: Column) -> list[Column]:
    """Header fields of a piece, and its payload's digest where the piece holds all of it."""
    header = F.substring_index(text, BREAK, 1)
    both = F.substring_index(text, BREAK, 2)
    length = F.regexp_extract(header, "(?:^|\r\n)Content-Length: ([0-9]{1,15})(?:\r\n|$)", 1)
    end = F.octet_length(header) + 4 + F.when(length != "", length).cast("long")
    kept = (end - F.octet_length(both) - 4).cast("int")
    return [
        (F.octet_length(text) + len(MAGIC)).cast("long").alias("size"),
        (end + len(BREAK) + len(MAGIC)).alias("reach"),
        F.regexp_extract(header, "WARC-Type: ([a-z]+)", 1).alias("record_type"),
        F.regexp_extract(header, "WARC-Record-ID: <urn:page:(-?[0-9]+)>", 1).alias("page_id"),
        F.regexp_extract(header, "WARC-Refers-To: <urn:page:(-?[0-9]+)>", 1).alias("refers_to"),
        F.regexp_extract(header, "WARC-Target-URI: ([^\r]*)", 1).alias("url"),
        F.regexp_extract(header, "WARC-Payload-Digest: sha1:([A-Z2-7]+)", 1).alias("stated_digest"),
        F.regexp_extract(both, "\r\n\r\nHTTP(?s:.*)\r\nContent-Length: ([0-9]+)", 1).alias("payload_bytes"),
        F.when(F.octet_length(text) >= end, F.when(kept > 0, base32_sha1(F.substring(text.cast("binary"), (F.octet_length(both) + 5).cast("int"), kept))).otherwise(base32_sha1(F.lit("").cast("binary")))).alias("digest"),
    ]


def _follow(rows: pa.Table) -> pa.Table:
    """For every candidate of a part: where the chain from it leaves the part (-1: it breaks)."""
    rows = rows.sort_by([("at", "descending")])
    leaves: dict[int, int] = {}
    end = rows["part_end"][0].as_py()
    for at, successor in zip(rows["at"].to_pylist(), rows["successor"].to_pylist()):
        leaves[at] = successor if successor >= end else leaves.get(successor, -1)
    return rows.select(["file", "part", "at"]).append_column("leaves", pa.array(list(leaves.values()), pa.int64()))


def _walk(entries: pa.Table, rows: pa.Table) -> pa.Table:
    """Candidates met from a part's entry on."""
    successor = dict(zip(rows["at"].to_pylist(), rows["successor"].to_pylist()))
    met = []
    for at in entries["at"].to_pylist():
        while at in successor:
            met.append(at)
            at = successor[at]
    file = entries["file"][0].as_py() if entries.num_rows else None
    return pa.table([pa.array([file] * len(met), pa.string()), pa.array(met, pa.int64())], ["file", "at"])


def read_archive(spark: SparkSession, path: str, scratch: Scratch | None = None) -> DataFrame:
    """``(page_id, url, record_type, payload_bytes, payload_digest, refers_to)`` of every record.

    The digest is computed from the payload that was read; a revisit record
    has none and keeps the digest its header states. An archive without
    records gives no rows.
    """
    scratch = scratch or Scratch(spark, "warc")
    pieces = _pieces(spark, path)
    found = scratch.save(pieces.select("file", "part", "nr", *_parsed(F.col("value"))), "candidates")
    # Pieces tile a file, so their sizes give every candidate's offset.
    parts = found.groupBy("file", "part").agg(F.sum("size").alias("length"))
    parts = parts.withColumn("part_end", F.sum("length").over(Window.partitionBy("file").orderBy("part")))
    inside = Window.partitionBy("file", "part").orderBy("nr")
    begin = F.sum("size").over(inside) - F.col("size") + F.col("part_end") - F.col("length") - len(MAGIC)
    found = found.join(parts, ["file", "part"]).withColumn("at", begin)
    found = found.where("at >= 0").withColumn("successor", F.coalesce(F.col("at") + F.col("reach"), F.lit(-1)))
    found = scratch.save(found.withColumn("part_end", F.col("part_end") - len(MAGIC)), "placed")

    links = found.select("file", "part", "at", "successor", "part_end")
    jumps = scratch.save(links.groupBy("file", "part").applyInArrow(_follow, "file string, part long, at long, leaves long"), "jumps")
    jumps = jumps.where("leaves >= 0").select("file", "at", "leaves")
    entries, step = scratch.save(jumps.select("file", F.lit(0).cast("long").alias("at")).distinct(), "entries-0"), 0
    known = entries.count()
    while True:
        step += 1
        onward = entries.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at"))
        entries = scratch.save(entries.union(onward).distinct(), f"entries-{step}")
        if (now := entries.count()) == known:
            break
        known = now
        further = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("beyond"))
        jumps = scratch.save(jumps.join(further, ["file", "leaves"]).select("file", "at", F.col("beyond").alias("leaves")), f"jumps-{step}")
    entries = scratch.save(entries.join(found.select("file", "at", "part"), ["file", "at"]), "entries")
    real = entries.groupBy("file", "part").cogroup(links.groupBy("file", "part")).applyInArrow(_walk, "file string, at long")
    records = scratch.save(found.join(real, ["file", "at"]), "records")

    # Payloads that hold MAGIC themselves are in several pieces.
    # A piece belongs to the last record that begins at or before it.
    begun = Window.partitionBy("file", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    starts = records.select("file", "at", F.struct("at", "successor", F.col("digest").isNull().alias("split")).alias("own"))
    pieces_of = found.select("file", "part", "nr", "at").join(starts, ["file", "at"], "left").withColumn("own", F.max("own").over(begun))
    carried = pieces_of.groupBy("file", "part").agg(F.max("own").alias("last"))
    carried = carried.withColumn("carried", F.max("last").over(Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
    pieces_of = pieces_of.join(carried.select("file", "part", "carried"), ["file", "part"]).withColumn("own", F.coalesce("own", "carried"))
    places = pieces_of.where("own.split and at < own.successor").select("file", "part", "nr", "at", F.col("own.at").alias("record"))
    whole = pieces.join(bounded_side(scratch.save(places, "places")), ["file", "part", "nr"]).groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("texts"))
    whole = whole.select("file", F.col("record").alias("at"), F.array_join("texts.value", MAGIC).alias("value"))
    whole = whole.select("file", "at", *_parsed(F.col("value"))).select("file", "at", F.col("digest").alias("joined_digest"))
    out = records.join(whole, ["file", "at"], "left")
    revisit = F.col("record_type") == "revisit"

    def text(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name))

    return out.select(
        text("page_id").cast("long").alias("page_id"), text("url").alias("url"), "record_type", text("payload_bytes").cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.coalesce("digest", "joined_digest")).alias("payload_digest"), text("refers_to").cast("long").alias("refers_to"),
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to archives and read back from them."""
    scratch = Scratch(spark, "warc")
    path = scratch.path("archive")
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    return read_archive(spark, path, scratch)
