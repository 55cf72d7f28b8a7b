"""Document fingerprints by locally consistent parsing.

A text is cut into phrases at places that only its nearest characters decide,
every phrase gets a name from its content, and the sequence of names is cut
again, level by level. Cuts come from deterministic coin tossing: a symbol's
label is the lowest bit in which it differs from its predecessor, joined with
that bit's value; two tosses leave few labels, and their local maxima begin
phrases. Equal substrings thus get equal names inside, wherever they begin;
an edit changes only names near it. The fingerprint keeps, for each of a
number of hash functions, the smallest value among the names of longer
phrases, so the share of equal values estimates the share of common phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.scratch import Scratch
from cargolens.llm.words import mix, power_tables

LEVELS = 4
VALUES = 48
_ODD = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
FLUSH_CHARACTERS = 500_000


def _label(symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Twice the lowest bit in which two symbols differ, plus that bit's value (equal symbols: as if in bit 0)."""
    differs = symbol ^ before
    low = differs & (~differs + differs.dtype.type(1)) | (differs == 0)
    bit = ((low.astype(np.float64).view(np.int64) >> 52) - 1023).astype(symbol.dtype)
    return (bit + bit + ((symbol >> bit) & symbol.dtype.type(1))).astype(np.uint8)


#: The second toss, for all pairs of a label and its predecessor.
_SECOND = _label(*np.meshgrid(np.arange(128, dtype=np.uint64), np.arange(128, dtype=np.uint64), indexing="ij")) + np.uint8(1)


def _parse(symbol: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next level: phrases begin at local maxima of the labels (a repeated symbol stays one phrase) and at each text's start."""
    n = len(symbol)
    first = np.ones(n, bool)
    first[1:] = text[1:] != text[:-1]
    before = np.empty_like(symbol)
    before[1:] = symbol[:-1]
    before[first] = 0
    once = _label(symbol, before)
    earlier = np.zeros(n, np.uint8)
    earlier[1:] = once[:-1]
    earlier[first] = 0
    label = _SECOND[once, earlier]
    right = np.zeros(n, np.uint8)
    right[:-1] = np.where(first[1:], 0, label[1:])
    begins = first
    begins[1:] |= (label[1:] > label[:-1]) & (label[1:] >= right[1:])
    start = np.flatnonzero(begins)
    up, down = power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((symbol + symbol.dtype.type(1)) * up[:n], out=total[1:])
    return mix((total[np.append(start[1:], n)] - total[start]) * down[start]), text[start]


def fingerprint(texts: list[str], levels: int = LEVELS) -> np.ndarray:
    """A row of VALUES 32-bit numbers for each text; all ones for an empty one."""
    sizes = np.array([len(t) for t in texts], np.int64)
    symbol = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    text = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    out = np.full((len(texts), VALUES), 0xFFFFFFFF, np.uint32)
    for _ in range(levels):
        if len(symbol):
            symbol, text = _parse(symbol, text)
    if len(symbol):
        start = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        for k, odd in enumerate(_ODD):
            out[text[start], k] = np.minimum.reduceat((symbol * odd) >> np.uint64(32), start)
    return out


def likeness(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Share of equal values, row by row: about the share of common phrases."""
    return (x == y).mean(1)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows.astype(">u4")], pa.binary())


FIELDS = "id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double, follows string, edge int"


def _compared(ids: list, texts: list[str], following: str) -> pa.RecordBatch:
    """Results for consecutive documents and the text after the last."""
    after = [*texts[1:], following]
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, after)]
    own, other = fingerprint([*texts, following]), fingerprint(edited)
    columns = [
        pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array([sha256(t.encode()).digest() for t in edited], pa.binary()), _packed(own[:-1]), _packed(other),
        pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:])), pa.nulls(len(ids), pa.string()), pa.array([0] * len(ids), pa.int32()),
    ]
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in FIELDS.split(", ")])


def _edge(i: int | None, text: str, kind: int) -> pa.RecordBatch:
    row = dict.fromkeys([f.split()[0] for f in FIELDS.split(", ")]) | {"id": i, "follows": text, "edge": kind}
    empty = _compared([], [], "")
    return pa.RecordBatch.from_pylist([row], empty.schema)


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of a sorted partition; its first text (edge 1) and last (edge 2) go out for the neighbours."""
    ids, texts, held, started = [], [], 0, False
    for batch in batches:
        for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
            text = text.as_py()
            if not started:
                started = True
                yield _edge(i, text, 1)
            if held > FLUSH_CHARACTERS:
                yield _compared(ids, texts, text)
                ids, texts, held = [], [], 0
            ids.append(i)
            texts.append(text)
            held += len(text)
    if len(ids) > 1:
        yield _compared(ids[:-1], texts[:-1], texts[-1])
    if ids:
        yield _edge(ids[-1], texts[-1], 2)


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, text, after in zip(batch.column("id").to_pylist(), batch.column("follows").to_pylist(), batch.column("after").to_pylist()):
            yield _compared([i], [text], after)


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, whose last quarter comes from the next document.

    Documents are taken by ascending id (null ids first, ties by a hash of the text), the
    first following the last. Null texts are empty; two empty texts are alike.
    ``near_edited`` and ``near_next`` are likenesses from 0 to 1 to the edited
    text and to the next document. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "fingerprints")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Ranges are found from a sample of the keys, so a hash stands for the text.
    order = ["id", "tie"]
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    found = scratch.save(rows.mapInArrow(_in_order, FIELDS), "found")
    # One first and one last text for each partition.
    order = Window.orderBy(F.col("id").asc_nulls_first(), F.xxhash64("follows"), "edge")
    edges = found.where("edge > 0").select("id", "follows", "edge")
    start = edges.where("edge = 1").orderBy(F.col("id").asc_nulls_first(), F.xxhash64("follows")).limit(1).select(F.col("follows").alias("start"))
    last = edges.withColumn("after", F.lead("follows").over(order)).where("edge = 2").crossJoin(F.broadcast(start))
    last = last.select("id", "follows", F.coalesce("after", "start").alias("after")).mapInArrow(_at_edges, FIELDS)
    out = found.where("edge = 0").union(last)
    written = [F.lower(F.hex(c)).alias(c) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    return out.select(F.col("id").alias(id_col), "n_chars", *written, "near_edited", "near_next")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited texts and neighbours."""
    return compare_with_edits(spark.read.parquet(f"{source_dir}/documents.parquet"))
