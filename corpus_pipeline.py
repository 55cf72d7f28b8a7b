"""From raw documents to packed training sequences.

Each stage reads what the one before kept and is written as a table of its
own, so a run that loses executors repeats one stage at most and every
stage's result can be looked at. Stages judge row by row: a document without
an id stays like any other, and rows that share an id are decided each by its
own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolens.llm.decontamination import find_passages
from cargolens.llm.jaccard_join import keep_one_per_class
from cargolens.llm.language_id import keep_identified
from cargolens.llm.packing import pack
from cargolens.llm.quality import keep_good, trusted_ids
from cargolens.llm.scratch import ROW, Scratch, keep_rows, with_row_keys


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language is recognised."""
    return keep_identified(docs)


def good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    return keep_good(docs, trusted_ids(spark, source_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    docs = with_row_keys(Scratch(spark, "without-benchmark"), docs)
    found = find_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), ROW)
    return keep_rows(docs, found.where("not contaminated"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all token pieces in training sequences."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_text),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, source_dir), f"stage-{number}")
    return docs
