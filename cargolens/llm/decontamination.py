"""Benchmark passages in training text, found with a positional inverted index.

Documents are indexed in segments, one for each slice of a task's rows. A
segment stores, for every term of the benchmark, the ascending positions at
which it occurs. A phrase is found by intersecting its terms' lists, each
moved back by the term's place in the phrase, from the corpus-wide rarest
term to the most frequent; most candidates end with the first lists. With
some slack the same lists give proximity matches.

The benchmark is taken in blocks of bounded size, so what tasks are told does
not grow with it. Document text is read once for each block and is never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import words as W
from cargolens.llm.scratch import Scratch

#: ASCII letters and digits, and every byte of other characters.
WORD = W.byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
BLOCK_CHARACTERS = 16_000_000
SEGMENT = "segment long, ids array<long>, words binary, terms binary, counts binary, positions binary"


def phrases(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(item row, term codes) of every run of ``length`` words; a shorter text is one phrase, filled up with zeros."""
    words = W.scan(texts, WORD)
    last = np.maximum(words.first[1:] - length, words.first[:-1])
    starts = np.flatnonzero(np.arange(len(words.code)) <= last[words.row])
    at = starts[:, None] + np.arange(length)
    inside = at < words.first[1:][words.row[starts]][:, None]
    codes = np.where(inside, np.append(words.code, np.uint64(0))[np.minimum(at, len(words.code))], np.uint64(0))
    return words.row[starts], codes


def _segments(terms, gap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, number = terms.value, 0
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.scan(part.column("text"), WORD)
                term = np.minimum(np.searchsorted(wanted, words.code), len(wanted) - 1) if len(wanted) else np.zeros(len(words.code), np.int64)
                known = np.flatnonzero(wanted[term] == words.code) if len(wanted) else np.empty(0, np.int64)
                place = (known + gap * words.row[known]).astype(np.int32)  # no phrase reaches the next text
                order = np.argsort(term[known], kind="stable")
                kinds, counts = np.unique(term[known], return_counts=True)
                arrays = (np.diff(words.first).astype(np.int32), kinds.astype(np.int32), counts.astype(np.int32), place[order])
                segment = part.column("task")[0].as_py() << 32 | number
                number += 1
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
                yield pa.RecordBatch.from_arrays([pa.array([segment]), ids, *(pa.array([a.tobytes()], pa.binary()) for a in arrays)], ["segment", "ids", "words", "terms", "counts", "positions"])

    return run


def build_index(docs: DataFrame, terms: np.ndarray, gap: int) -> DataFrame:
    """Segments of ``docs(id, text)`` with the positions of ``terms`` (sorted codes)."""
    known = docs.sparkSession.sparkContext.broadcast(terms)
    return docs.withColumn("task", F.spark_partition_id().cast("long")).mapInArrow(_segments(known, gap), SEGMENT)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for terms, counts in zip(batch.column("terms"), batch.column("counts")):
            pair = [pa.array(np.frombuffer(v.as_buffer(), np.int32).astype(np.int64)) for v in (terms, counts)]
            yield pa.RecordBatch.from_arrays(pair, ["term", "n"])


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, ids, words in zip(batch.column("segment").to_pylist(), batch.column("ids"), batch.column("words")):
            n = np.frombuffer(words.as_buffer(), np.int32).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), segment)), pa.array(np.arange(len(n))), ids.values, pa.array(n)], ["segment", "row", "id", "n_words"])


def _matches(queries, gap: int, slack: int):
    """Rows ``(segment, row, item, at, length)``: where in a text a phrase of an item begins, and its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, term, place, first = queries.value  # phrases by anchor; term and place by rarity
        length = (term >= 0).sum(1)
        for batch in batches:
            columns = {c: batch.column(c) for c in batch.schema.names}
            for i, segment in enumerate(columns["segment"].to_pylist()):
                kinds, counts, positions, words = (np.frombuffer(columns[c][i].as_buffer(), np.int32).astype(np.int64) for c in ("terms", "counts", "positions", "words"))
                keys = np.repeat(kinds, counts) << 32 | positions  # ascending
                low, high = first[np.repeat(kinds, counts)], first[np.repeat(kinds, counts) + 1]
                phrase = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange((high - low).sum())
                begin = np.repeat(positions, high - low) - place[phrase, 0]
                for k in range(1, term.shape[1]):
                    goal = term[phrase, k] << 32 | np.maximum(begin + place[phrase, k], 0)
                    near = keys[np.minimum(np.searchsorted(keys, goal - slack), len(keys) - 1)] if len(keys) else goal
                    hit = (term[phrase, k] < 0) | (near >= goal - slack) & (near <= goal + slack)
                    phrase, begin = phrase[hit], begin[hit]
                base = np.concatenate([[0], np.cumsum(words)]) + gap * np.arange(len(words) + 1)
                row = np.searchsorted(base, begin, "right") - 1
                arrays = (np.full(len(phrase), segment), row, item[phrase], begin - base[row], length[phrase])
                yield pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)) for a in arrays], ["segment", "row", "item", "at", "length"])

    return run


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", words: int = 10, slack: int = 0) -> DataFrame:
    """``(id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every row of ``docs``.

    A document word is hit when it lies in an occurrence of ``words``
    consecutive words of an item; a shorter item must occur whole. With
    ``slack`` above 0, words may be displaced by so many places. Texts without
    words, null or not, hit nothing and are hit by nothing. Each row counts by
    itself, so repeated rows and null ids are kept as they are. Other columns
    are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    gap = words + slack
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    items = items.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks, found, index = max(1, -(-size // BLOCK_CHARACTERS)), [], None
    for block in range(blocks):
        stated = items.where(F.pmod(F.hash("item", "text"), F.lit(blocks)) == block).toArrow().to_pandas()
        item, codes = phrases(pa.array(stated["text"], pa.string()), words)
        terms = np.unique(codes[codes != 0])
        index = scratch.save(build_index(docs, terms, gap), f"index-{block}")
        seen = np.zeros(len(terms) + 1, np.int64)
        totals = index.select("terms", "counts").mapInArrow(_term_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow().to_pandas()
        seen[totals["term"].to_numpy(np.int64)] = totals["n"].to_numpy(np.int64)
        term = np.where(codes != 0, np.searchsorted(terms, codes), -1).astype(np.int64).reshape(-1, words)
        place = np.argsort(np.where(term >= 0, seen[term], np.iinfo(np.int64).max), axis=1, kind="stable")
        term = np.take_along_axis(term, place, 1)
        order = np.argsort(term[:, 0], kind="stable")
        item, term, place = item[order], term[order], place[order]
        first = np.searchsorted(term[:, 0], np.arange(len(terms) + 1))
        queries = spark.sparkContext.broadcast((item, term, place, first))
        matches = index.mapInArrow(_matches(queries, gap, slack), "segment long, row long, item long, at long, length long")
        names = spark.createDataFrame([(i, str(v)) for i, v in enumerate(stated["item"])], "item long, name string")
        found.append(scratch.save(matches.join(names, "item").select("segment", "row", "name", "at", "length"), f"found-{block}"))
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    words_hit = F.explode(F.sequence(F.greatest("at", F.lit(0)), F.col("at") + F.col("length") - 1)).alias("word")
    n_hit = hits.select("segment", "row", words_hit).distinct().groupBy("segment", "row").agg(F.count("*").alias("n_hit"))
    of_row = hits.groupBy("segment", "row").agg(F.array_sort(F.collect_set("name")).alias("names")).join(n_hit, ["segment", "row"])
    rows = index.select("segment", "ids", "words").mapInArrow(_document_rows, "segment long, row long, id long, n_words long")
    out = rows.join(of_row, ["segment", "row"], "left").withColumn("names", F.coalesce("names", F.array().cast("array<string>")))
    return out.select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size("names").cast("long").alias("n_items"),
        F.sha2(F.array_join("names", ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_passages(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
