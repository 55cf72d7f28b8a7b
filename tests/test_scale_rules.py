"""Rules that only show on large, skewed or unusual inputs."""

import pytest
from pyspark.sql import functions as F

from cargolens.functions.sequence import with_global_rank
from cargolens.operators import analytics, listing, ml, sampling


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_global_rank_is_dense_for_many_wide_rows(spark, coalesce):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("ts"), "id", F.sha2(F.col("id").cast("string"), 512).alias("wide"))
        got = with_global_rank(rows, ["ts", "id"]).agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert tuple(got) == (200_000, 200_000, 1, 200_000)


def test_order_with_two_customers_of_a_segment_counts_once(spark):
    fact = spark.createDataFrame([(1, 10, 5.0, 1.0, 0), (1, 11, 5.0, 1.0, 2), (2, 11, 1.0, 0.5, 1)], "order_id long, customer_id long, sales double, profit double, delivery_delay int")
    fact = fact.withColumn("sales", F.col("sales").cast("decimal(12,2)")).withColumn("profit", F.col("profit").cast("decimal(12,2)"))
    customers = spark.createDataFrame([(10, "Consumer"), (11, "Consumer")], "customer_id long, customer_segment string")
    assert [r["total_orders"] for r in analytics.segment_revenue(fact, customers).collect()] == [2]


def test_poisson_cdf_with_large_demand(spark):
    row = spark.range(1).select(
        sampling.poisson_cdf(F.lit(1000.0), F.lit(1200)).alias("far_above"), sampling.poisson_cdf(F.lit(1000.0), F.lit(1000)).alias("middle"),
        sampling.poisson_cdf(F.lit(2.0), F.lit(1)).alias("small"),
    ).first()
    assert row["far_above"] == pytest.approx(1.0, abs=1e-6)
    assert row["middle"] == pytest.approx(0.508, abs=1e-3)
    assert row["small"] == pytest.approx(0.40600585, abs=1e-8)


def test_transport_delay_keeps_lines_without_mode(spark):
    fact = spark.createDataFrame([(1, 2), (1, 0), (2, 1)], "shipping_id long, delivery_delay int")
    shipping = spark.createDataFrame([(1, "First Class"), (2, None)], "shipping_id long, shipping_mode string")
    rows = sampling.transport_delay_mc(spark, fact, shipping, n=50, reps=2).collect()
    assert {r["shipping_mode"] for r in rows} == {"First Class", None}


def test_percentile_interpolates_between_ranks(spark):
    draws = spark.range(1, 12).select(F.col("id").alias("trial"), (F.col("id") * 10.0).alias("draw"))
    assert sampling.exact_percentile(draws, 11, 0.95).first()[0] == pytest.approx(105.0)


def test_public_role_sees_no_restricted_column(spark):
    rows = spark.createDataFrame([(1, "a", 2.0, 3.0)], "supplier_id long, name string, total_profit double, composite_score double")
    assert listing.project_for_role(rows, "public", ("phone", "unit_cost")).columns == ["supplier_id", "name", "phone"]
    assert listing.project_for_role(rows, "admin").columns == rows.columns


def test_tree_with_many_categories_and_accuracy_floor(spark):
    n = 3000
    rows = spark.range(n).select(
        F.lit("train").alias("split"), F.when(F.col("id") % 10 < 6, "Medium").when(F.col("id") % 10 < 8, "High").otherwise("Low").alias("label"),
        F.lit(4).alias("days_shipment_scheduled"), F.lit("Standard Class").alias("shipping_mode"), F.lit("Consumer").alias("customer_segment"),
        F.concat(F.lit("c"), F.pmod(F.hash("id"), F.lit(200))).alias("category_name"), F.rand(1).alias("product_price"), F.rand(2).alias("sales"), F.rand(3).alias("discount_rate"),
    )
    model = ml.fit_tree(rows.cache())
    scored = ml.predictions(model, rows)
    assert scored.filter("label = predicted_level").count() / n >= 0.8 * 0.6
    best = F.aggregate(F.map_values("probabilities"), F.lit(0.0), lambda a, p: F.greatest(a, p))
    assert scored.filter(F.col("probabilities")[F.col("predicted_level")] < best - 1e-9).count() == 0
