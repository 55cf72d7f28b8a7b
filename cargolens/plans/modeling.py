"""Risk-model jobs: training set, split, weights, training with stored model and metrics, scoring.

A fitted model is stored per extract and seed under the shared work folder
(model, metrics, confusion matrix and importances); jobs that need the
model load it, training it first when it is missing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import ml
from cargolens.plans.warehouse import source_fingerprint
from cargolens.session import HadoopFS, current_marker, publish_marker, work_root
from cargolens.sources.tables import read_raw_order_lines, read_table


def risk_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return ml.risk_training_set(read_raw_order_lines(spark, source_dir)).drop("src_file", "src_row")


def _split(spark: SparkSession, source_dir: str, seed: int) -> DataFrame:
    return ml.stratified_split(ml.risk_training_set(read_raw_order_lines(spark, source_dir)), seed)


def stratified_split(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return ml.split_counts(_split(spark, source_dir, seed))


def class_weights(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return ml.class_weights(_split(spark, source_dir, seed).filter(F.col("split") == "train"))


def model_folder(spark: SparkSession, source_dir: str, seed: int = 42) -> str:
    fp = source_fingerprint(spark, source_dir, ("order_lines_raw",))
    return f"{work_root(spark)}/cargolens/models/{fp}-seed{seed}"


def train(spark: SparkSession, source_dir: str, seed: int = 42) -> str:
    """Fit the tree on the training split, store model and metrics; returns the model folder.

    Each training run writes a fresh folder and then marks it current.
    """
    base = model_folder(spark, source_dir, seed)
    folder = f"{base}/{uuid.uuid4().hex}"
    split_path = f"{folder}/split"
    _split(spark, source_dir, seed).write.mode("errorifexists").parquet(split_path)
    split = spark.read.parquet(split_path)
    model = ml.fit_tree(split, seed)
    model.write().save(f"{folder}/model")
    test = split.filter(F.col("split") == "test")
    cm = ml.confusion_matrix(ml.predictions(model, test))
    cm.write.mode("errorifexists").parquet(f"{folder}/confusion_matrix")
    cm = spark.read.parquet(f"{folder}/confusion_matrix")
    ml.classification_report(cm).write.mode("errorifexists").parquet(f"{folder}/metrics")
    spark.createDataFrame(ml.feature_importance(model), "feature string, importance double").write.mode("errorifexists").parquet(
        f"{folder}/importances"
    )
    _write_metrics_document(spark, folder)
    publish_marker(spark, base, folder)
    return folder


def _write_metrics_document(spark: SparkSession, folder: str) -> None:
    """One JSON document with the report, confusion matrix and importances (a few dozen values)."""
    doc = {
        "report": [r.asDict() for r in spark.read.parquet(f"{folder}/metrics").collect()],
        "confusion_matrix": [r.asDict() for r in spark.read.parquet(f"{folder}/confusion_matrix").collect()],
        "feature_importances": [r.asDict() for r in spark.read.parquet(f"{folder}/importances").collect()],
    }
    HadoopFS(spark, folder).write_new(f"{folder}/model_metrics.json", json.dumps(doc, indent=2))


def _trained(spark: SparkSession, source_dir: str, seed: int) -> str:
    return current_marker(spark, model_folder(spark, source_dir, seed)) or train(spark, source_dir, seed)


def train_risk_classifier(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Per-label precision, recall, F1 and support of the stored model on the held-out split."""
    return spark.read.parquet(f"{_trained(spark, source_dir, seed)}/metrics")


def risk_confusion_matrix(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return spark.read.parquet(f"{_trained(spark, source_dir, seed)}/confusion_matrix")


def risk_feature_importance(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    imp = spark.read.parquet(f"{_trained(spark, source_dir, seed)}/importances")
    return imp.select("feature", F.round("importance", 4).alias("importance")).orderBy(F.desc("importance"), "feature")


def load_model(spark: SparkSession, source_dir: str, seed: int = 42) -> PipelineModel:
    return PipelineModel.load(f"{_trained(spark, source_dir, seed)}/model")


def score_risk_requests(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Batch-score the shipment scoring requests with the stored model."""
    return ml.score_requests(load_model(spark, source_dir, seed), read_table(spark, source_dir, "score_requests"))
