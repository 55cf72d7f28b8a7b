"""Toxicity by gradient-boosted trees over dense text features, with isotonic calibration.

The lexicon is induced from labelled text: words and word beginnings that
toxic documents use far more often than others, after undoing simple
obfuscation. A document's features are how densely such terms occur, how
strong they are, how near second-person words stand, and its rates of
capitals, punctuation and obfuscated spellings. Trees are fitted on one part
of the labelled rows and calibrated on another.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.language_id import held_out
from cargolens.llm.scratch import Scratch, bounded_side, most_frequent

WORDS = re.compile(r"[^\W_]+(?:[*@$!_.-]+[^\W_]+)*")
DISGUISE = str.maketrans("013457@$!", "oleastasi", "*_.-")
STEMS = (4, 5, 6)
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
NEAR = 5
FEATURES = ("hits", "density", "strongest", "strength", "near_person", "capitals", "shouted", "exclaimed", "punctuation", "disguised", "length")
REMEMBERED = 500_000


def plain(word: str) -> str:
    """The word without disguise: look-alike digits and signs read as letters, joints dropped."""
    return word if word.isalpha() else word.translate(DISGUISE) if any(c.isalpha() for c in word) else ""


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of toxic and of other documents with each word and each beginning."""
    for batch in batches:
        seen = Counter(), Counter()
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = {plain(w) for w in WORDS.findall(text.as_py().lower())}
            seen[toxic].update({w for w in words if w} | {f"{w[:n]}*" for w in words for n in STEMS if len(w) > n})
        terms = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([kind[t] for t in terms], pa.int64()) for kind in seen)], ["term", "clean", "toxic"])


def induce_lexicon(labelled: DataFrame, surprise: float = 16.0, limit: int = 50_000) -> dict[str, float]:
    """Terms whose documents are toxic far beyond the usual share, with their log odds."""
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return {}
    n = F.col("clean") + F.col("toxic")
    rate = F.col("toxic") / n
    gain = 2 * (F.col("toxic") * F.log(rate / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0))
    terms = labelled.select("text", "toxic").mapInArrow(_terms, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    terms = terms.where("toxic > 0").where((rate > max(0.5, 2 * share) if share < 0.4 else rate > 0.9) & (gain >= surprise))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - float(np.log(share / (1 - share)))
    terms = Scratch(labelled.sparkSession, "lexicon").save(terms.select("term", odds.alias("odds"), gain.alias("n")), "terms")
    return {row["term"]: row["odds"] for row in most_frequent(terms, limit).collect()}


def _features(lexicon, carried: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = lexicon.value
        strength: dict[str, float] = {}
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                words = WORDS.findall(text.lower())
                if len(strength) > REMEMBERED:
                    strength.clear()
                for word in set(words).difference(strength):
                    bare = plain(word)
                    strength[word] = max(terms.get(bare, 0.0), *(terms.get(f"{bare[:n]}*", 0.0) for n in STEMS))
                hits = [i for i, word in enumerate(words) if strength[word]]
                found = [strength[words[i]] for i in hits]
                near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
                n, size = max(1, len(words)), max(1, len(text))
                upper = sum(map(str.isupper, text)) if not text.islower() else 0
                joined = sum(not w.isalnum() or not (w.isalpha() or w.isdigit()) for w in set(words))
                rows.append((
                    len(hits), 100 * len(hits) / n, max(found, default=0.0), sum(found), near / max(1, len(hits)), upper / size,
                    sum(map(str.isupper, text.split())) / n, (text.count("!") + text.count("?")) / n, sum(map(text.count, ",.;:")) / n, joined / n, float(np.log1p(len(words))),
                ))
            flat = pa.array(np.array(rows, np.float64).ravel())
            first = pa.array(np.arange(0, len(FEATURES) * len(rows) + 1, len(FEATURES)), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.ListArray.from_arrays(first, flat)], [*carried, "features"])

    return run


def score(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_documents: int = 20_000, least: float = 0.3) -> DataFrame:
    """``(id, score, predicted)`` for every row of ``docs``.

    At most about ``max_documents`` labelled documents, picked by a hash of
    their id, are learned from; rows of ``labels`` without a label or document
    are passed over. Null texts count as empty. With fewer than five documents
    of either label every score is the share of toxic ones (0 without labels).
    Repeated rows score alike; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "toxicity")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    labels = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)").dropDuplicates(["id"])
    share = max_documents / max(1, labels.count())
    labels = labels.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30)))
    labelled = scratch.save(docs.join(bounded_side(labels), "id"), "labelled")
    counts = dict(labelled.groupBy("toxic").count().collect())
    if min(counts.get(0, 0), counts.get(1, 0)) < 5:
        constant = counts.get(1, 0) / max(1, sum(counts.values()))
        out = docs.select("id", F.lit(float(constant)).alias("score"))
    else:
        lexicon = spark.sparkContext.broadcast(induce_lexicon(labelled))
        known = labelled.mapInArrow(_features(lexicon, ["id", "toxic"]), "id long, toxic int, features array<double>")
        known = scratch.save(known.select("id", F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features")).coalesce(4), "known")
        calibrating = F.pmod(F.hash("id"), F.lit(3)) == 0
        trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, maxBins=64, seed=7, cacheNodeIds=False).fit(known.where(~calibrating))
        raw = vector_to_array("probability")[1].alias("raw")
        isotonic = IsotonicRegression(featuresCol="raw").fit(trees.transform(known.where(calibrating)).select("label", raw))
        rows = docs.mapInArrow(_features(lexicon, ["id"]), "id long, features array<double>").select("id", array_to_vector("features").alias("features"))
        out = isotonic.transform(trees.transform(rows).select("id", raw)).select("id", (0.98 * F.col("prediction") + 0.02 * F.col("raw")).alias("score"))
    return out.select(F.col("id").alias(id_col), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out())
    found = score(spark.read.parquet(f"{source_dir}/documents.parquet"), labels)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
