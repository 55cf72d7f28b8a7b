"""Language of a text by word-first backoff.

A known word votes with its log frequency in each language. A word that
training did not see falls back to its character n-grams: the longest length
of which any is known decides, then shorter ones. Counts are gathered with
Spark; the model keeps a bounded number of words and n-grams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.scratch import ROW, Scratch, keep_rows, with_row_keys

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST_GRAM = 5
#: Unseen words whose votes a task remembers at a time.
REMEMBERED = 300_000


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of the word between ``<`` and ``>``; they never equal a word."""
    edged = f"<{word}>"
    return [f"{length}{edged[i : i + length]}" for i in range(len(edged) - length + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, Counter] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            by_language.setdefault(language, Counter()).update(LETTERS.findall((text.as_py() or "").lower()))
        for language, words in by_language.items():
            # Each distinct word counts once for its n-grams: unseen words resemble the many rare ones.
            total = words + Counter(gram for word in words for length in range(1, LONGEST_GRAM + 1) for gram in grams(word, length))
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(total)), pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["lang", "term", "n"])


class Model:
    """Log frequencies by language; ``votes`` has a row for each known term."""

    def __init__(self, languages: list[str], terms: dict[str, int], votes: np.ndarray):
        self.languages, self.votes = languages, votes
        self.words = {t: i for t, i in terms.items() if not t[0].isdigit()}
        #: Known n-grams by length.
        self.grams: list[dict[str, int]] = [{} for _ in range(LONGEST_GRAM + 1)]
        for term, i in terms.items():
            if term[0].isdigit():
                self.grams[int(term[0])][term[1:]] = i

    def backoff(self, words: list[str]) -> np.ndarray:
        """Votes of unseen words: the mean over their longest known n-grams."""
        known, counts = [], np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            edged = f"<{word}>"
            for length in range(min(LONGEST_GRAM, len(edged)), 0, -1):
                find = self.grams[length].get
                found = [at for k in range(len(edged) - length + 1) if (at := find(edged[k : k + length])) is not None]
                if found:
                    known.extend(found)
                    counts[i] = len(found)
                    break
        out = np.zeros((len(words), len(self.languages)), np.float32)
        some = counts > 0
        if known:
            out[some] = np.add.reduceat(self.votes[known], (np.cumsum(counts) - counts)[some]) / counts[some, None]
        return out


def fit(docs: DataFrame, per_language: int = 400, terms_per_language: int = 100_000) -> Model:
    """Learn from ``docs(id, text, lang)`` with a language.

    About ``per_language`` documents of each language, picked by a hash of the
    id, are read, all of a rarer one, and each language keeps its
    ``terms_per_language`` most frequent terms. So how much is known of a
    language does not depend on how frequent others are.
    """
    docs = docs.where("lang is not null and text is not null")
    shares = docs.groupBy("lang").agg(F.least(F.lit(1.0), per_language / F.count("*")).alias("share"))
    sample = docs.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    counts = sample.select("lang", "text").mapInArrow(_count, "lang string, term string, n long").groupBy("term", "lang").agg(F.sum("n").alias("n"))
    counts = Scratch(docs.sparkSession, "languages").save(counts.where("n > 1"), "counts")
    # The frequency from which on a language's terms fit, from the number of its terms of each frequency.
    more_frequent = F.sum("terms").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    fitting = counts.groupBy("lang", "n").agg(F.count("*").alias("terms")).withColumn("upto", more_frequent).where(F.col("upto") <= terms_per_language)
    least = fitting.groupBy("lang").agg(F.min("n").alias("least"))
    counts = counts.join(F.broadcast(least), "lang").where("n >= least").select("term", "lang", "n").toArrow().to_pandas()
    languages = sorted(counts["lang"].unique())
    terms = {t: i for i, t in enumerate(counts["term"].unique())}
    seen = np.full((len(terms), len(languages)), 0.5)
    seen[counts["term"].map(terms), counts["lang"].map({v: i for i, v in enumerate(languages)})] = counts["n"]
    is_gram = np.array([t[0].isdigit() for t in terms], bool)
    votes = np.empty_like(seen, np.float32)
    for kind in (is_gram, ~is_gram):
        votes[kind] = np.log(seen[kind] / seen[kind].sum(0))
    return Model(languages, terms, votes - votes.max(1, keepdims=True) if len(terms) else votes)


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: Model = model.value
        votes = np.concatenate([m.votes, np.zeros((REMEMBERED, len(m.languages)), np.float32)])
        row_of, known = dict(m.words), len(m.votes)
        free = known
        for batch in batches:
            languages, scores = [], []
            for text in batch.column("text"):
                words = LETTERS.findall((text.as_py() or "").lower())
                if not m.languages or not any(c.isalpha() for word in words for c in word):
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(m.languages))
                for at in range(0, len(words), REMEMBERED):
                    some = words[at : at + REMEMBERED]
                    new = {w for w in some if w not in row_of}
                    if free + len(new) > len(votes):
                        row_of, free = dict(m.words), known
                        new = {w for w in some if w not in row_of}
                    if new:
                        row_of.update(zip(new, range(free, free + len(new))))
                        votes[free : free + len(new)] = m.backoff(list(new))
                        free += len(new)
                    total += votes[[row_of[w] for w in some]].sum(0, dtype=np.float64)
                chance = np.exp((total - total.max()) / len(words) ** 0.5)
                best = int(chance.argmax())
                languages.append(m.languages[best])
                scores.append(float(chance[best] / chance.sum()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], [*(c for c in batch.schema.names if c != "text"), "lang_pred", "score"])

    return run


def held_out(id_col: str = "doc_id"):
    """A quarter of all documents, by a checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang_pred, score)`` for every row.

    ``score`` is the share of the best language among all, its evidence damped
    for length. A null text or one without a letter is ``und`` with score 0,
    as is every text when nothing was learned. Ids may repeat or be null.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_predict(known), "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def learn_from(docs: DataFrame) -> Model:
    """The model of the documents that are not held out."""
    return fit(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return identify(docs, learn_from(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose language is told with a score of at least ``least``."""
    docs = with_row_keys(Scratch(docs.sparkSession, "language"), docs)
    found = identify(docs, learn_from(docs), ROW).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least))
    return keep_rows(docs, found)
