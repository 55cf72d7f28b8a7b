"""Training-order token shards: every sequence at a shuffled place that a key determines.

Documents become token ids, joined with end marks and cut into sequences of
one length. A keyed Feistel permutation over the sequence numbers gives each
its slot in the training order: no random numbers, no sort by a random key,
and any slot can be computed again from the key alone. Slots are dealt to
shard files by range. All records of a shard have the same length, so a
trainer reads them in order and resumes at any slot with one seek.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.packing import END_OF_DOCUMENT
from cargolens.llm.scratch import Scratch
from cargolens.llm.tokens import encoding, vocabulary_text
from cargolens.llm.words import mix

ROUNDS = 6
#: So many sequences are handed on at once.
FLUSH_SEQUENCES = 512


def permute(number: np.ndarray, total: int, key: int) -> np.ndarray:
    """Places of ``number`` (each below ``total``) under the permutation of 0..total-1 that ``key`` names.

    A balanced Feistel network permutes the next power of four; results
    beyond ``total`` are permuted again until they fall inside.
    """
    half = np.uint64(max(1, ((max(total, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = number.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> half, out[outside] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[outside] = left << half | right
        outside = out >= np.uint64(total)
    return out.astype(np.int64)


def _sequences(vocabulary, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, done = partial(encoding(vocabulary.value).encode, allowed_special="all"), 0, 0
        kept, held = [], 0  # ids of whole texts as small arrays, and how many they are
        for batch in batches:
            task = batch.column("task")[0].as_py() if batch.num_rows else task
            for text in batch.column("text"):
                kept.append(np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], "<u2"))
                held += len(kept[-1])
                if held >= size * FLUSH_SEQUENCES:
                    flat, whole = np.concatenate(kept), held // size
                    yield _rows(task, done, flat[: whole * size].reshape(whole, size), size)
                    kept, held, done = [flat[whole * size :].copy()], held % size, done + whole
        if held:
            flat, whole = np.concatenate(kept), held // size
            if whole:
                yield _rows(task, done, flat[: whole * size].reshape(whole, size), size)
            if held % size:
                last = np.zeros((1, size), "<u2")
                last[0, : held % size] = flat[whole * size :]
                yield _rows(task, done + whole, last, held % size)

    return run


def _rows(task: int, done: int, flat: np.ndarray, filled: int) -> pa.RecordBatch:
    n = len(flat)
    columns = [pa.array(np.full(n, task)), pa.array(np.arange(done, done + n)), pa.array(np.full(n, filled)), pa.array([row.tobytes() for row in flat], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["task", "local", "filled", "tokens"])


def _slots(total: int, key: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = pa.array(permute(batch.column("number").to_numpy(), total, key))
            yield pa.RecordBatch.from_arrays([slot, batch.column("tokens")], ["slot", "tokens"])

    return run


def write_shards(docs: DataFrame, path: str, key: int, text_col: str = "text", size: int = 1024, shard_sequences: int = 8192, vocabulary_path: str | None = None) -> int:
    """Write the token shards below ``path``; returns the number of sequences.

    Shard ``shard=k`` is one file with the slots from ``k * shard_sequences``
    on; a record is ``size`` little-endian 16-bit ids and one line feed. Only
    the last sequence of a task's documents is filled up with zeros. Null and
    empty texts give an end mark, repeated rows their tokens each time; an
    empty table gives no shard.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "training-order")
    vocabulary = spark.sparkContext.broadcast(vocabulary_text(vocabulary_path))
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.spark_partition_id().cast("long").alias("task"))
    cut = scratch.save(rows.mapInArrow(_sequences(vocabulary, size), "task long, local long, filled long, tokens binary"), "sequences")
    per_task = cut.groupBy("task").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(Window.orderBy("task")) - F.col("n"))
    per_task = scratch.save(per_task, "tasks")
    total = per_task.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    if total:
        numbered = cut.join(per_task, "task").select((F.col("before") + F.col("local")).alias("number"), "tokens")
        placed = numbered.mapInArrow(_slots(total, key), "slot long, tokens binary").withColumn("shard", F.floor(F.col("slot") / shard_sequences))
        placed = placed.repartition(-(-total // shard_sequences), "shard").sortWithinPartitions("shard", "slot")
        placed.select("shard", F.col("tokens").cast("string").alias("value")).write.partitionBy("shard").text(path)
    scratch.drop("sequences", "tasks")
    return total


def _records(size: int, shard_sequences: int, first_slot: int):
    stride = 2 * size + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                data = memoryview(content.as_buffer())
                base = shard * shard_sequences
                at = range(max(0, first_slot - base) * stride, len(data), stride)
                tokens = [data[i : i + 2 * size].tobytes() for i in at]
                columns = [pa.array([base + i // stride for i in at], pa.int64()), pa.array([shard] * len(at), pa.int64()), pa.array(at, pa.int64()), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["slot", "shard", "byte_offset", "tokens"])

    return run


def read_shards(spark: SparkSession, path: str, size: int = 1024, shard_sequences: int = 8192, first_slot: int = 0) -> DataFrame:
    """``(slot, shard, byte_offset, tokens)`` from ``first_slot`` on; earlier shards are not opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    files = files.where(F.col("shard") >= first_slot // shard_sequences).select(F.col("shard").cast("long").alias("shard"), "content")
    return files.mapInArrow(_records(size, shard_sequences, first_slot), "slot long, shard long, byte_offset long, tokens binary")


def shard_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shards of all documents, written and read again: place and checksum of every sequence."""
    scratch = Scratch(spark, "token-shards")
    path = scratch.path("shards")
    if not write_shards(spark.read.parquet(f"{source_dir}/documents.parquet"), path, key=2024):
        return spark.createDataFrame([], "slot long, shard long, byte_offset long, tokens_crc32 long")
    return read_shards(spark, path).select("slot", "shard", "byte_offset", F.crc32("tokens").alias("tokens_crc32"))
