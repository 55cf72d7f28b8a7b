"""Risk classifier: features, reproducible stratified split, class weights, MLlib tree and its evaluation.

Training runs on MLlib (distributed tree induction); evaluation metrics are
aggregates over (label, prediction) counts, so nothing is collected to the
driver but the fitted model itself.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import RISK_LABELS_ALPHABETICAL, risk_level
from cargolens.functions.parsing import PLAIN_NUMBER
from cargolens.operators.cleaning import has_keys

CATEGORICAL = ["shipping_mode", "customer_segment", "category_name"]
FEATURES = ["days_shipment_scheduled", "shipping_mode", "customer_segment", "category_name", "product_price", "sales", "discount_rate"]

# Null defaults of the training features.
TRAIN_DEFAULTS = {
    "days_shipment_scheduled": 0, "shipping_mode": "Standard Class", "customer_segment": "Consumer",
    "category_name": "Cleats", "product_price": 0.0, "sales": 0.0, "discount_rate": 0.0,
}
# Null defaults of a scoring request.
SCORE_DEFAULTS = {
    "days_shipment_scheduled": 4, "shipping_mode": "Standard Class", "customer_segment": "Consumer",
    "category_name": "Cleats", "product_price": 100.0, "sales": 100.0, "discount_rate": 0.0,
}
TEST_SHARE = 0.2
# Hash buckets used to find each label's test cut-off without sorting a label in one task.
SPLIT_BUCKET_BITS = 20


def _number(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_NUMBER), trimmed.try_cast("double"))


def risk_training_set(raw: DataFrame) -> DataFrame:
    """Every keyed raw line (repeats kept) with seven defaulted features and the rule label.

    ``src_file``/``src_row`` identify the line's position for the split.
    """
    delay = F.coalesce(F.col("days_shipping_real"), F.lit(0)) - F.coalesce(F.col("days_shipment_scheduled"), F.lit(0))
    profit = _number(F.col("benefit_per_order"))
    d = TRAIN_DEFAULTS
    return raw.filter(has_keys()).select(
        "order_item_id",
        F.coalesce("days_shipment_scheduled", F.lit(d["days_shipment_scheduled"])).alias("days_shipment_scheduled"),
        F.coalesce("shipping_mode", F.lit(d["shipping_mode"])).alias("shipping_mode"),
        F.coalesce("customer_segment", F.lit(d["customer_segment"])).alias("customer_segment"),
        F.coalesce("category_name", F.lit(d["category_name"])).alias("category_name"),
        F.coalesce("product_price", F.lit(d["product_price"])).alias("product_price"),
        F.coalesce(_number(F.col("sales")), F.lit(d["sales"])).alias("sales"),
        F.coalesce("discount_rate", F.lit(d["discount_rate"])).alias("discount_rate"),
        risk_level(delay, profit).alias("label"),
        "src_file",
        "src_row",
    )


def stratified_split(training: DataFrame, seed: int = 42) -> DataFrame:
    """Mark exactly round(0.2 * c) rows of each label (c rows) as 'test', the rest 'train'.

    Each row gets a seeded hash of its position; a label's test rows are its
    k smallest hashes. The k-th smallest is found from per-bucket counts (a
    table of labels x 2^20 buckets), so only the rows of one boundary bucket
    per label are ever sorted together, and the split is the same for any
    partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col("src_file"), F.col("src_row"))
    keyed = training.withColumn("_h", h).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), 64 - SPLIT_BUCKET_BITS)
    )
    per_bucket = keyed.groupBy("label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_label = Window.partitionBy("label")
    running = Window.partitionBy("label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.select(
        "label", "_bucket", "_n",
        F.sum("_n").over(running).alias("_upto"),
        F.sum("_n").over(by_label).alias("_c"),
    )
    k = F.floor(F.col("_c") * TEST_SHARE + 0.5)
    cut = cum.withColumn("_k", k).filter((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_n") < F.col("_k")))
    cut = cut.select("label", F.col("_bucket").alias("_cut_bucket"), (F.col("_k") - (F.col("_upto") - F.col("_n"))).alias("_need"))
    j = keyed.join(F.broadcast(cut), "label", "left")
    boundary = j.filter(F.col("_bucket") == F.col("_cut_bucket"))
    rest = j.filter(~(F.col("_bucket") == F.col("_cut_bucket")) | F.col("_cut_bucket").isNull())
    in_bucket = Window.partitionBy("label", "_bucket").orderBy("_h", "src_file", "src_row")
    boundary = boundary.withColumn("split", F.when(F.row_number().over(in_bucket) <= F.col("_need"), "test").otherwise("train"))
    rest = rest.withColumn(
        "split", F.when(F.col("_cut_bucket").isNotNull() & (F.col("_bucket") < F.col("_cut_bucket")), "test").otherwise("train")
    )
    return boundary.unionByName(rest).drop("_h", "_bucket", "_cut_bucket", "_need")


def split_counts(split: DataFrame) -> DataFrame:
    return split.groupBy("label", "split").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (k * n_c) over the training rows."""
    per = train.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("train_rows"))
    # At most one row per label: the totals over them are bounded windows.
    all_rows = Window.partitionBy()
    return per.select(
        "label", "train_rows",
        (F.sum("train_rows").over(all_rows) / (F.count(F.lit(1)).over(all_rows) * F.col("train_rows"))).alias("weight"),
    )


def risk_pipeline(weights: list[float], categories: int, seed: int = 42) -> Pipeline:
    """Label and category indexing (alphabetical), feature assembly and a depth-8 weighted tree.

    ``weights`` are the class weights by alphabetical label. They shape the
    tree; as thresholds they are divided out again when a level is chosen, so
    predictions follow how often each level really occurs. ``categories`` is
    the largest number of distinct values of a categorical feature.
    """
    label = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc", handleInvalid="error")
    cats = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="alphabetAsc", handleInvalid="keep")
        for c in CATEGORICAL
    ]
    assembler = VectorAssembler(
        inputCols=["days_shipment_scheduled", "shipping_mode_idx", "customer_segment_idx", "category_name_idx",
                   "product_price", "sales", "discount_rate"],
        outputCol="features",
    )
    tree = DecisionTreeClassifier(
        labelCol="label_idx", featuresCol="features", weightCol="weight", maxDepth=8, minInstancesPerNode=5,
        maxBins=max(64, categories + 1), seed=seed,
    )
    return Pipeline(stages=[label, *cats, assembler, tree.setThresholds(weights)])


def fit_tree(split: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the pipeline on the training rows of ``split``."""
    train = split.filter(F.col("split") == "train")
    weights = [r["weight"] for r in class_weights(train).orderBy("label").collect()]  # one row per label
    categories = max(train.agg(*[F.count_distinct(c) for c in CATEGORICAL]).first())
    return risk_pipeline(weights, categories, seed).fit(weighted_train(split))


def weighted_train(split: DataFrame) -> DataFrame:
    train = split.filter(F.col("split") == "train")
    return train.join(F.broadcast(class_weights(train).select("label", "weight")), "label")


def predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the predicted label name and per-label probability map, free of the class weights."""
    labels = model.stages[0].labels
    out = model.transform(rows)
    weights = F.array(*[F.lit(float(w)) for w in model.stages[-1].getThresholds()])
    plain = F.zip_with(vector_to_array(F.col("probability")), weights, lambda p, w: p / w)
    total = F.aggregate(plain, F.lit(0.0), lambda a, p: a + p)
    names = F.array(*[F.lit(x) for x in labels])
    return out.withColumn("predicted_level", names[F.col("prediction").cast("int")]).withColumn(
        "probabilities", F.map_from_arrays(names, F.transform(plain, lambda p: p / total))
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts per (actual, predicted) over the three labels, zero cells included."""
    counts = scored.groupBy(F.col("label").alias("actual"), F.col("predicted_level").alias("predicted")).agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    spark = scored.sparkSession
    grid = spark.createDataFrame(
        [(a, p) for a in RISK_LABELS_ALPHABETICAL for p in RISK_LABELS_ALPHABETICAL], "actual string, predicted string"
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count")
    ).orderBy("actual", "predicted")


def classification_report(cm: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, plus accuracy and weighted averages (4 decimals)."""
    tp = cm.filter(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("label"), F.col("row_count").alias("tp"))
    support = cm.groupBy(F.col("actual").alias("label")).agg(F.sum("row_count").alias("support"))
    predicted = cm.groupBy(F.col("predicted").alias("label")).agg(F.sum("row_count").alias("pred"))
    per = tp.join(support, "label").join(predicted, "label")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select("label", "tp", "support", precision.alias("p"), recall.alias("r"))
    per = per.withColumn("f", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0))
    totals = per.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.sum(F.col("p") * F.col("support")).alias("wp"), F.sum(F.col("r") * F.col("support")).alias("wr"),
        F.sum(F.col("f") * F.col("support")).alias("wf"),
    )

    def r4(c: Column) -> Column:
        return F.round(c, 4)

    labels = per.select("label", r4(F.col("p")).alias("precision"), r4(F.col("r")).alias("recall"), r4(F.col("f")).alias("f1"), F.col("support").cast("long").alias("support"))
    acc = F.coalesce(F.try_divide(F.col("correct"), F.col("n")), F.lit(0.0))
    accuracy = totals.select(F.lit("accuracy").alias("label"), r4(acc).alias("precision"), r4(acc).alias("recall"), r4(acc).alias("f1"), F.col("n").cast("long").alias("support"))
    weighted = totals.select(
        F.lit("weighted avg").alias("label"),
        r4(F.coalesce(F.try_divide(F.col("wp"), F.col("n")), F.lit(0.0))).alias("precision"),
        r4(F.coalesce(F.try_divide(F.col("wr"), F.col("n")), F.lit(0.0))).alias("recall"),
        r4(F.coalesce(F.try_divide(F.col("wf"), F.col("n")), F.lit(0.0))).alias("f1"),
        F.col("n").cast("long").alias("support"),
    )
    return labels.unionByName(accuracy).unionByName(weighted)


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, importance) pairs of the fitted tree, in assembler order (seven values)."""
    values = model.stages[-1].featureImportances.toArray()
    return [(name, float(v)) for name, v in zip(FEATURES, values)]


def prepare_requests(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Score requests with defaults; categories unseen in training become the first known one."""
    d = SCORE_DEFAULTS
    out = requests.select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(d[c])).alias(c) for c in FEATURES],
    )
    for stage in model.stages[1:1 + len(CATEGORICAL)]:
        col = stage.getInputCol()
        known = sorted(stage.labels)
        out = out.withColumn(col, F.when(F.col(col).isin(known), F.col(col)).otherwise(F.lit(known[0])))
    return out.withColumn("label", F.lit(RISK_LABELS_ALPHABETICAL[0]))


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    scored = predictions(model, prepare_requests(requests, model))
    return scored.select("request_id", "predicted_level", "probabilities")
