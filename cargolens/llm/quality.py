"""Text quality as perplexity under a modified Kneser-Ney bigram model of trusted text.

The model has every word that trusted text holds twice or more, and every pair
of such words. All counts stay distributed. A text's log probability is a sum:
each word as if unseen, what is gained where the word is known, and what is
gained where its pair with the word before is. So words and pairs are looked up
alike, by a 64-bit hash; the most frequent ones are told to every task, and only
the others are joined. For that, hashes and gains move in arrays, one for each
bucket of hashes. Much text is counted one share of the buckets after another
and scored one part of the documents after another, so disks hold the moved rows
of one share and one part at a time.

An unseen word counts by its shape and as one of as many words as are known, so
neither shouting and symbol noise nor invented words read like real text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import words as W
from cargolens.llm.scratch import ROW, Scratch, bounded_side, keep_rows, most_frequent, with_row_keys

WORD = W.byte_set((0x20, 0x20), (0x09, 0x0D))
#: How many words and pairs every task is told; the others are joined.
FREQUENT_WORDS, FREQUENT_PAIRS = 60_000, 500_000
#: How many words are broadcast to work out the gains of pairs; the others are joined.
#: The driver holds each broadcast several times over while it is made: 17 MB for so many words.
LISTED_WORDS = 200_000
#: Shares of the model and parts of the documents that are handled one after another where texts have more than LARGE bytes.
SHARES, PARTS, LARGE = 2, 6, 64 << 20
#: Bytes of text for each bucket of codes, which one task holds in memory. There are 64 buckets at least.
BUCKET_BYTES = 32 << 20
#: Shapes of words: plain, in capitals, with symbols, far too long.
PLAIN, CAPITALS, SYMBOLS, LONG = range(4)
#: Stands before the first word of a text.
START = np.uint64(0x5354415254)
UPPER = np.isin(np.arange(256), np.arange(65, 91))
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@\\^_`{|}~[]", np.uint8))
#: Words of typical text that are added to each document, so that a few odd words condemn no short text.
PRIOR_WORDS = 30


def _pairs(texts: pa.Array) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """All words, the code of the one before each, and their shapes."""
    words = W.scan(texts, WORD, W.EXACT_CODE)
    of_kind = [np.append(0, np.cumsum(kind[words.data])) for kind in (UPPER, SYMBOL)]
    upper, symbols = (total[words.end] - total[words.start] for total in of_kind)
    shape = np.select([words.end - words.start > 60, symbols > 0, upper > 1], [LONG, SYMBOLS, CAPITALS], PLAIN)
    before = np.append(START, words.code[:-1])[: len(words.code)]
    before[words.first[:-1][np.diff(words.first) > 0]] = START
    return words, before, shape


def _pair_code(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return W.mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


class Split(NamedTuple):
    """How codes fall into 2**bits buckets, these into shares, and documents into parts."""

    bits: int
    shares: int
    parts: int

    def bucket(self, code: np.ndarray) -> np.ndarray:
        return code >> np.uint64(64 - self.bits)

    def lists(self, code: np.ndarray, value: np.ndarray) -> list[pa.Array]:
        """All buckets, and for each its codes and their values."""
        order = np.argsort(code, kind="stable")
        code, value = code[order], value[order]
        edges = pa.array(np.searchsorted(self.bucket(code), np.arange((1 << self.bits) + 1, dtype=np.uint64)), pa.int32())
        return [pa.array(np.arange(1 << self.bits), pa.int32()), *(pa.ListArray.from_arrays(edges, pa.array(c)) for c in (code.view(np.int64), value))]


def split_for(docs: DataFrame) -> Split:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return Split(max(6, (size // BUCKET_BYTES).bit_length()), *((SHARES, PARTS) if size > LARGE else (1, 1)))


def _pair_counts(split: Split, share: int):
    """Counts of the pairs whose code is in ``share``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words, before, shape = _pairs(part.column("text"))
                code = _pair_code(before, words.code)
                mine = np.flatnonzero(split.bucket(code) % np.uint64(split.shares) == share)
                _, first, n = np.unique(code[mine], return_index=True, return_counts=True)
                first = mine[first]
                columns = [c[first].view(np.int64) for c in (before, words.code)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(shape[first].astype(np.int64)), pa.array(n)], ["before", "word", "shape", "n"])

    return run


def _codes(rows: pa.Table) -> np.ndarray:
    """Codes of pairs, and of single words where ``before`` is null."""
    before, word = (rows[c].fill_null(0).to_numpy().view(np.uint64) for c in ("before", "word"))
    return np.where(rows["before"].is_null().to_numpy(), word, _pair_code(before, word))


GAINS = "bucket int, codes array<long>, gains array<double>"


def _gain_lists(split: Split):
    """Gains by bucket, in one row for each bucket and half a million gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            return pa.RecordBatch.from_arrays(split.lists(_codes(rows), rows["gain"].to_numpy()), ["bucket", "codes", "gains"])

        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= 500_000:
                yield packed()
                held, n = [], 0
        if n:
            yield packed()

    return run


def _look_up(asked: pa.Table, told: pa.Table) -> pa.Table:
    """What the codes of one bucket add to each text."""
    code, gain, want, row = (pc.list_flatten(c).to_numpy() for c in (told["codes"], told["gains"], asked["codes"], asked["rows"]))
    order = np.argsort(code)
    at = np.searchsorted(code, want, sorter=order)
    hit = np.flatnonzero(at < len(code))
    hit = hit[code[order[at[hit]]] == want[hit]]
    text = np.repeat(asked["text"].to_numpy(), pc.list_value_length(asked["codes"]).to_numpy()) + row
    texts, number = np.unique(text[hit], return_inverse=True)
    return pa.table({"text": pa.array(texts, pa.int64()), "gain": pa.array(np.bincount(number, gain[order[at[hit]]], len(texts)), pa.float64())})


#: Size limit of the table of known codes: 32 MB. A fuller table lets more unknown codes through to the look-up, which drops them.
MOST_BITS = 28


def _known_codes(scratch: Scratch, gains: DataFrame, split: Split) -> np.ndarray:
    """A bit for each start of a code that a model's word or pair has, 4 bits a code or more, MOST_BITS in all."""
    n = gains.agg(F.sum(F.size("codes"))).first()[0] or 0
    bits = max(split.bits + 3, min(MOST_BITS, (4 * n).bit_length()))
    span = 1 << (bits - split.bits)

    def of_bucket(told: pa.Table) -> pa.Table:
        known = np.zeros(span, bool)
        known[pc.list_flatten(told["codes"]).to_numpy().view(np.uint64) >> np.uint64(64 - bits) & np.uint64(span - 1)] = True
        return pa.table({"bucket": told["bucket"][:1], "known": pa.array([np.packbits(known, bitorder="little").tobytes()])})

    table = np.zeros((1 << bits) >> 3, np.uint8)
    found = gains.select("bucket", "codes").groupBy("bucket").applyInArrow(of_bucket, "bucket int, known binary")
    for bucket, known in scratch.save(found, "known").toLocalIterator():
        table[bucket * span >> 3 : (bucket + 1) * span >> 3] = np.frombuffer(known, np.uint8)
    scratch.drop("known")
    return table


class Frequent(NamedTuple):
    """What every task is told: log probabilities of unseen words by shape, sorted codes with their gains, and which codes may be known at all."""

    unseen: np.ndarray
    words: np.ndarray
    word_gains: np.ndarray
    pairs: np.ndarray
    pair_gains: np.ndarray
    known: np.ndarray


def _sorted_gains(gains: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = gains.toArrow()
    code = np.append(_codes(rows), np.uint64(2**64 - 1))
    order = np.argsort(code, kind="stable")
    return code[order], np.append(rows["gain"].to_numpy(), 0.0)[order]


def learn(scratch: Scratch, texts: DataFrame, split: Split) -> tuple[Frequent, list[DataFrame]]:
    """The frequent part of the model, and for each share the gains of all its words and pairs, as GAINS."""
    counts = []
    for share in range(split.shares):
        counted = texts.mapInArrow(_pair_counts(split, share), "before long, word long, shape long, n long")
        counts.append(scratch.save(counted.groupBy("before", "word", "shape").agg(F.sum("n").alias("n")), f"pairs-{share}"))
    pairs = reduce(DataFrame.union, counts)
    kinds = dict(pairs.where("n <= 4").groupBy("n").count().collect())
    n = [kinds.get(i, 0) + 1 for i in range(1, 5)]
    share = n[0] / (n[0] + 2 * n[1])
    #: What is taken from counts of 1, 2 and more, for pairs not seen.
    taken = [min(i - 0.05, max(0.05, i - (i + 1) * share * n[i] / n[i - 1])) for i in (1, 2, 3)]
    discount = F.when(F.col("n") == 1, taken[0]).when(F.col("n") == 2, taken[1]).otherwise(taken[2])

    words = scratch.save(pairs.groupBy(F.col("word").alias("code"), "shape").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")), "words")
    known, total_kinds, total = words.agg(F.count_if(F.col("n") > 1), F.sum("kinds"), F.sum("n")).first()
    once = dict(words.where("n = 1").groupBy("shape").count().collect())
    unseen = np.array([np.log((once.get(shape, 0) + 0.5) / ((total or 0) + 2) / (known + 1)) for shape in range(4)])

    contexts = pairs.groupBy(F.col("before").alias("code")).agg(F.sum("n").alias("followed"), F.sum(discount).alias("held"))
    start = F.col("code") == int(START)
    stats = words.where("n > 1").join(contexts, "code", "full").where(F.col("n").isNotNull() | start)
    lower = (F.col("kinds") - 0.5) / F.lit(float(total_kinds or 1))
    # The end of a text counts as a word that never followed, so every word has a follower.
    gain = F.log(lower) + F.coalesce(F.log(F.col("held") / F.col("followed")), F.lit(0.0)) - F.element_at(F.array(*map(F.lit, unseen.tolist())), (F.col("shape") + 1).cast("int"))
    stats = scratch.save(stats.select("code", F.when(start, 1 << 60).otherwise(F.col("n")).alias("n"), lower.alias("lower"), "held", gain.alias("gain")), "stats")
    all_listed = stats.count() <= LISTED_WORDS
    listed = stats if all_listed else scratch.save(most_frequent(stats, LISTED_WORDS), "listed")

    def look_up(rows: DataFrame, key: str, value: str) -> DataFrame:
        """``rows`` with ``value`` of the known word in ``key``; only rows of rare words are moved."""
        told = F.broadcast(listed.select(F.col("code").alias(key), value))
        if all_listed:
            return rows.join(told, key)
        return rows.join(told, key).unionByName(rows.join(told, key, "left_anti").join(stats.select(F.col("code").alias(key), value), key))

    def with_gain(rows: DataFrame) -> DataFrame:
        found = look_up(look_up(rows.select("before", "word", "n"), "before", "held"), "word", "lower")
        return found.select("before", "word", F.log1p((F.col("n") - discount) / (F.col("held") * F.col("lower"))).alias("gain"))

    def of_words(rows: DataFrame) -> DataFrame:
        return rows.where("gain is not null").select(F.lit(None).cast("long").alias("before"), F.col("code").alias("word"), "gain")

    often = _sorted_gains(of_words(most_frequent(stats, FREQUENT_WORDS)))
    often_paired = _sorted_gains(with_gain(most_frequent(pairs.where("n > 1"), FREQUENT_PAIRS)))
    word_gains = scratch.save(of_words(stats).mapInArrow(_gain_lists(split), GAINS), "word-gains")
    gains = []
    for share, part in enumerate(counts):
        pair_gains = scratch.save(with_gain(part).mapInArrow(_gain_lists(split), GAINS), f"pair-gains-{share}")
        gains.append(pair_gains.union(word_gains.where(F.col("bucket") % split.shares == share)))
        scratch.drop(f"pairs-{share}")
    scratch.drop("words")
    return Frequent(unseen, *often, *often_paired, _known_codes(scratch, reduce(DataFrame.union, gains), split)), gains


ASKED = "array<struct<bucket: int, codes: array<long>, rows: array<int>>>"


def _frequent_part(model, split: Split):
    """Per text its words and what frequent words and pairs add to its log probability.

    The codes of others are to be looked up, except those the model surely
    lacks. They stand by bucket in the first row of some texts in a row, with
    the distance of each code's text from it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Frequent = model.value
        shift = np.uint64(65 - (8 * len(m.known)).bit_length())
        number = 0
        for batch in batches:
            for part in W.slices(batch, "text"):
                words, before, shape = _pairs(part.column("text"))
                chance, codes, rows = m.unseen[shape], [], []
                for code, listed, gains in ((words.code, m.words, m.word_gains), (_pair_code(before, words.code), m.pairs, m.pair_gains)):
                    at = np.searchsorted(listed, code)
                    told = listed[at] == code
                    chance = chance + np.where(told, gains[at], 0)
                    slot = code >> shift
                    rare = ~told & ((m.known[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1) > 0)
                    codes.append(code[rare])
                    rows.append(words.row[rare])
                total = np.bincount(words.row, chance, part.num_rows)
                lists = pa.StructArray.from_arrays(split.lists(np.concatenate(codes), np.concatenate(rows).astype(np.int32)), ["bucket", "codes", "rows"])
                asked = pa.ListArray.from_arrays(pa.array(np.append(0, np.full(part.num_rows, len(lists))), pa.int32()), lists)
                text = (part.column("task")[0].as_py() << 40) + number + np.arange(part.num_rows)
                number += part.num_rows
                columns = [part.column("id"), part.column("lang"), pa.array(text), pa.array(np.diff(words.first)), pa.array(total), asked]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang", "text", "n_words", "log_chance", "asked"])

    return run


def _scored(scratch: Scratch, docs: DataFrame, model, gains: list[DataFrame], split: Split, part: int) -> DataFrame:
    """``(id, lang, n_words, log_chance)`` of one part of ``docs``."""
    mine = docs.where(F.pmod(F.xxhash64("id"), F.lit(split.parts)) == part).withColumn("task", F.spark_partition_id().cast("long"))
    schema = f"id long, lang string, text long, n_words long, log_chance double, asked {ASKED}"
    begun = scratch.save(mine.mapInArrow(_frequent_part(model, split), schema), f"begun-{part}")
    asked = begun.select("text", F.inline("asked")).where(F.size("codes") > 0)
    added = []
    for share, told in enumerate(gains):
        pairs = asked.where(F.col("bucket") % split.shares == share).groupBy("bucket").cogroup(told.groupBy("bucket"))
        found = pairs.applyInArrow(_look_up, "text long, gain double").groupBy("text").agg(F.sum("gain").alias("gain"))
        added.append(scratch.save(found, f"added-{part}-{share}"))
    gain = reduce(DataFrame.union, added).groupBy("text").agg(F.sum("gain").alias("gain"))
    rows = begun.drop("asked").join(gain, "text", "left").withColumn("log_chance", F.col("log_chance") + F.coalesce("gain", F.lit(0.0)))
    rows = scratch.save(rows.select("id", "lang", "n_words", "log_chance"), f"rows-{part}")
    scratch.drop(f"begun-{part}", *(f"added-{part}-{share}" for share in range(split.shares)))
    return rows


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", quantile: float = 0.995, margin: float = 1.1) -> DataFrame:
    """``(id, lang, n_words, perplexity, threshold, keep)`` for every row of ``docs``.

    ``trusted`` holds ids of documents to learn from. A fifth of them is left
    out of the counts; a language's threshold is ``margin`` times the
    ``quantile`` of their perplexities, or that over all languages where fewer
    than 50 are of the language. Null and blank texts are not kept. With
    nothing trusted every other text is kept. Repeated rows are judged alike;
    other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "quality")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    trusted = trusted.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
    test = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    learned = docs.join(bounded_side(trusted.where(~test)), "id", "left_semi").select("text")

    split = split_for(docs)
    frequent, gains = learn(scratch, learned, split)
    shared = spark.sparkContext.broadcast(frequent)
    rows = reduce(DataFrame.union, [_scored(scratch, docs, shared, gains, split, part) for part in range(split.parts)])
    scratch.drop("word-gains", *(f"pair-gains-{share}" for share in range(split.shares)))

    tested = rows.join(bounded_side(trusted.where(test)), "id", "left_semi").where("n_words > 0")
    typical = tested.agg(F.sum("log_chance") / F.sum("n_words")).first()[0] or 0.0
    perplexity = F.exp(-(F.col("log_chance") + PRIOR_WORDS * typical) / (F.col("n_words") + PRIOR_WORDS))
    limit = F.percentile_approx(perplexity, quantile, 10_000) * margin
    overall = tested.agg(limit).first()[0]
    by_language = tested.groupBy("lang").agg(F.count("*").alias("n"), limit.alias("own")).where("n >= 50 and lang is not null").select("lang", "own")
    out = rows.withColumn("perplexity", perplexity).join(by_language, "lang", "left").withColumn("threshold", F.coalesce("own", F.lit(overall).cast("double")))
    kept = (F.col("n_words") > 0) & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return out.select(F.col("id").alias(id_col), "lang", "n_words", "perplexity", "threshold", kept.alias("keep"))


def trusted_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents labelled as good text."""
    return spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document and whether it passes its language's threshold."""
    return judge(spark.read.parquet(f"{source_dir}/documents.parquet"), trusted_ids(spark, source_dir))


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass their language's threshold, each row judged by its own text."""
    docs = with_row_keys(Scratch(docs.sparkSession, "good-text"), docs)
    trusted_rows = docs.join(bounded_side(trusted.select("doc_id").distinct()), "doc_id", "left_semi")
    return keep_rows(docs, judge(docs, trusted_rows, ROW).where("keep"))
