"""Simulation jobs: run an estimate over a loaded extract and append it to the results table.

Every run appends one row per scenario (scenario, run time, trial count,
headline figure and the full result as JSON) to ``_simulation_results`` in
the extract's warehouse folder; ``simulation_results_latest`` reads the most
recent row of each scenario back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators import sampling as M
from cargolens.plans.warehouse import Star, open_star

SCENARIOS = ("delivery_delay", "inventory_stockout", "supplier_failure", "transport_delay")


def _results_path(star: Star) -> str:
    return f"{star.target}/_simulation_results"


def _append(spark: SparkSession, star: Star, scenario: str, result: DataFrame, n: int, headline) -> DataFrame:
    """Write the result, append its summary row to the results table, return the written result."""
    run_ts = datetime.now().replace(tzinfo=None)
    stamp = run_ts.strftime("%Y%m%dT%H%M%S%f")
    path = f"{_results_path(star)}/_runs/{scenario}/{stamp}"
    result.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    summary = written.agg(
        F.lit(scenario).alias("scenario"),
        F.lit(run_ts).cast("timestamp_ntz").alias("run_ts"),
        F.lit(n).cast("long").alias("num_simulations"),
        headline.cast("double").alias("headline"),
        F.to_json(F.collect_list(F.struct(*written.columns))).alias("result_json"),
    )
    summary.coalesce(1).write.mode("append").parquet(f"{_results_path(star)}/latest_log")
    return written


def delay_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.delay_moments(open_star(spark, source_dir).fact())


def delay_probability_mc(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    star = open_star(spark, source_dir)
    result = M.delay_probability_mc(spark, star.fact(), n, seed)
    return _append(spark, star, "delivery_delay", result, n, F.max("delay_probability"))


def simulation_histogram(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    return M.simulation_histogram(spark, open_star(spark, source_dir).fact(), n, seed)


def stockout_probability_mc(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    star = open_star(spark, source_dir)
    result = M.stockout_probability_mc(star.inventory, n, seed)
    return _append(spark, star, "inventory_stockout", result, n, F.max("stockout_probability"))


def supplier_failure_mc(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    star = open_star(spark, source_dir)
    result = M.supplier_failure_mc(star.fact(), star.dim_supplier, n, seed)
    return _append(spark, star, "supplier_failure", result, n, F.max("p_any_failure"))


def transport_delay_mc(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    star = open_star(spark, source_dir)
    result = M.transport_delay_mc(spark, star.fact(), star.dim_shipping, n, 200, seed)
    return _append(spark, star, "transport_delay", result, n, F.max("simulated_delay_probability"))


def risk_scenario_histograms(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Sixty-bin histograms of the draws behind the stock-out, supplier-failure and transport-delay estimates."""
    star = open_star(spark, source_dir)
    return M.histograms(M.scenario_draws(spark, star.fact(), star.inventory, star.dim_supplier, star.dim_shipping, n, seed=seed))


def simulation_results_latest(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Latest stored result per scenario; runs the four simulations first when none is stored yet."""
    star = open_star(spark, source_dir)
    path = f"{_results_path(star)}/latest_log"
    try:
        stored = spark.read.parquet(path).select("scenario").distinct().count()
    except Exception:
        stored = 0
    if stored < len(SCENARIOS):
        delay_probability_mc(spark, source_dir, n, seed)
        stockout_probability_mc(spark, source_dir, n, seed)
        supplier_failure_mc(spark, source_dir, n, seed)
        transport_delay_mc(spark, source_dir, n, seed)
    return M.latest_results(spark.read.parquet(path))
