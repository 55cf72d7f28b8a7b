"""Packing documents into fixed-length training sequences by non-negative least squares.

A document longer than a sequence fills whole sequences; what remains of it,
like every shorter document, is a piece. Only the histogram of piece lengths
(one number per length) is planned centrally:

1. Shallow combinations of two or three lengths that fill a sequence exactly
   are listed.
2. Non-negative least squares finds how often to use each, so that their
   lengths add up to the histogram. Counts are rounded down.
3. What is left is packed greedily, the longest pieces first, again as
   combinations with a repeat count.

Every piece has a rank among the pieces of its length, and a combination
claims a range of ranks; so each task looks up its pieces' places by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.scratch import Scratch
from cargolens.llm.tokens import encoding, vocabulary_text

END_OF_DOCUMENT = 1


def combinations(counts: np.ndarray, size: int, partners: int = 12) -> np.ndarray:
    """Rows of three lengths (0: unused) that add up to ``size``: all pairs, and triples with frequent partners."""
    low = np.arange(1, size // 2 + 1)
    pairs = np.stack([low, size - low, np.zeros_like(low)], 1)
    spread = np.unique(np.linspace(1, size - 2, partners).astype(int))
    common = np.union1d(np.argsort(-counts[1 : size - 1], kind="stable")[:partners] + 1, spread)
    a, b = np.meshgrid(np.arange(1, size), common)
    triples = np.sort(np.stack([a.ravel(), b.ravel(), size - a.ravel() - b.ravel()], 1), 1)[:, ::-1]
    return np.concatenate([pairs, np.unique(triples[triples[:, 2] > 0], axis=0)])


def solve_repeats(lengths: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Repeat counts x >= 0 that bring the combinations' lengths closest to ``counts`` (accelerated projected gradient)."""

    def used(x):
        return np.bincount(lengths.ravel(), np.repeat(x, lengths.shape[1]), len(counts))

    target = counts.astype(float)
    target[0] = 0
    bound = np.bincount(lengths.ravel(), minlength=len(counts))
    bound[0] = 0
    rate = 1 / (lengths.shape[1] * max(1, bound.max()))
    x = y = np.zeros(len(lengths))
    for k in range(steps):
        miss = used(y) - target
        miss[0] = 0
        after = np.maximum(0, y - rate * miss[lengths].sum(1))
        y = after + k / (k + 3) * (after - x)
        x = after
    return x


def plan(counts: np.ndarray, size: int) -> tuple[list[tuple[list[int], int]], np.ndarray]:
    """Combinations with repeat counts that use up ``counts`` (index: length), and how many pieces they leave (none)."""
    left, out = counts.astype(np.int64).copy(), []
    if left[size]:
        out.append(([size], int(left[size])))
        left[size] = 0
    lengths = combinations(left, size)
    repeats = np.floor(solve_repeats(lengths, left)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if repeats[i] < 1:
            break
        row = [int(v) for v in lengths[i] if v]
        times = min(int(repeats[i]), *(int(left[v]) // row.count(v) for v in row))
        if times > 0:
            out.append((row, times))
            for v in row:
                left[v] -= times
    while left.any():
        row, room, taken = [], size, left.copy()
        while room and taken[: room + 1].any():
            v = int(np.flatnonzero(taken[: room + 1])[-1])
            row.append(v)
            taken[v] -= 1
            room -= v
        times = min(int(left[v]) // row.count(v) for v in row)
        out.append((row, times))
        for v in row:
            left[v] -= times
    return out, left


def _places(combos: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """(length, first rank, first sequence, offset) of every slot of every combination, by length and rank."""
    taken, rows, sequence = {}, [], 0
    for row, times in combos:
        offset = 0
        for v in row:
            rows.append((v, taken.get(v, 0), sequence, offset))
            taken[v] = taken.get(v, 0) + times
            offset += v
        sequence += times
    rows.sort()
    return tuple(np.array(column, np.int64) for column in zip(*rows)) if rows else (np.empty(0, np.int64),) * 4


def _cut(vocabulary, size: int):
    schema = pa.schema([(c, pa.int64()) for c in ("id", "start", "length", "ids_crc32", "doc_tokens", "chunk", "rank")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(vocabulary.value).encode, allowed_special="all")
        for number, batch in enumerate(batches):
            rows, seen = [], np.zeros(size + 1, np.int64)
            chunk = (batch.column("task")[0].as_py() << 32 | number) if batch.num_rows else 0
            for i, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "")
                ids.append(END_OF_DOCUMENT)
                ids = np.array(ids, "<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((i, start, len(piece), crc32(piece), len(ids), chunk, int(seen[len(piece)])))
                    seen[len(piece)] += 1
            columns = zip(*rows) if rows else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return run


def _place(places):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, offset = places.value
        for batch in batches:
            own, of = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.empty(len(own), np.int64)
            for v in np.unique(own):
                low, high = np.searchsorted(length, [v, v + 1])
                mine = own == v
                at[mine] = low + np.searchsorted(rank[low:high], of[mine], "right") - 1
            columns = [batch.column(c) for c in ("id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence[at] + of - rank[at]), pa.array(offset[at])], [*PLACED])

    return run


PLACED = {"id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, vocabulary_path: str | None = None) -> DataFrame:
    """One row per piece: its document, token range, checksum, sequence and offset there.

    Each document's tokens end with an end mark, so null and empty texts give
    one piece of one token. Rows are packed one by one: repeated rows give
    repeated pieces, and a null id stays null. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "packing")
    vocabulary = spark.sparkContext.broadcast(vocabulary_text(vocabulary_path))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.spark_partition_id().cast("long").alias("task"))
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, chunk long, rank long"
    pieces = scratch.save(rows.mapInArrow(_cut(vocabulary, size), schema), "pieces")

    by_chunk = pieces.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("chunk")) - F.col("n")
    by_chunk = scratch.save(by_chunk.select("length", "chunk", "n", before.alias("before")), "chunks")
    counts = np.zeros(size + 1, np.int64)
    for length, n in by_chunk.groupBy("length").agg(F.sum("n")).collect():  # one row per length
        counts[length] = n
    combos, _ = plan(counts, size)
    places = spark.sparkContext.broadcast(_places(combos))
    ranked = pieces.join(by_chunk.drop("n"), ["length", "chunk"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.select("id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInArrow(_place(places), ", ".join(f"{k} {v}" for k, v in PLACED.items())).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"))
