"""Risk estimation by sampling: delay, stock-out, supplier failure and transport delay.

Random draws are a pure function of (seed, stream, trial, entity): a 64-bit
hash mapped to [0, 1). The same seed and input give the same draws for any
partitioning, on any cluster, after any task retry. Trials of an entity are
generated inside the task that holds it (``explode(sequence(1, n))``) and
summed right away by partial aggregation, so trial rows stream through
whole-stage code generation and are never shuffled or stored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.functions.measures import count_when, half_up_ratio, round_half_up
from cargolens.functions.sequence import with_global_rank

TWO_53 = float(2**53)
# Fallbacks of the delay distribution when the data gives none (or zero).
FALLBACK_MU = 1.5
FALLBACK_SIGMA = 2.0
MIN_SIGMA = 0.1


def uniform(seed: int, stream: str, *keys: Column) -> Column:
    """Deterministic uniform draw in [0, 1) from the seed, a stream name and keys."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_53)


def normal(seed: int, stream: str, *keys: Column) -> Column:
    """Standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = F.lit(1.0) - uniform(seed, stream + ":a", *keys)
    u2 = uniform(seed, stream + ":b", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def trials(n: int) -> Column:
    """One row per trial 1..n of the current row (streamed, never shuffled)."""
    return F.explode(F.sequence(F.lit(1), F.lit(n)))


# ---------------------------------------------------------------- delay


def delay_moments(fact: DataFrame) -> DataFrame:
    d = F.col("delivery_delay")
    m = fact.agg(half_up_ratio(F.sum(d), F.count(d), 4).alias("mean_delay"), F.stddev_samp(d).alias("_std"))
    std = round_half_up(F.col("_std"), 4)
    mu = F.when(F.col("mean_delay").isNull() | (F.col("mean_delay") == 0), F.lit(FALLBACK_MU)).otherwise(F.col("mean_delay"))
    sigma = F.greatest(
        F.when(std.isNull() | (std == 0), F.lit(FALLBACK_SIGMA)).otherwise(std), F.lit(MIN_SIGMA)
    )
    return m.select("mean_delay", std.alias("std_delay"), mu.alias("mu_used"), sigma.alias("sigma_used"))


def delay_draws(spark: SparkSession, moments: DataFrame, n: int, seed: int) -> DataFrame:
    """n draws of Normal(mu_used, sigma_used): columns trial, draw."""
    trials = spark.range(1, n + 1).withColumnRenamed("id", "trial")
    params = F.broadcast(moments.select("mu_used", "sigma_used"))
    return trials.crossJoin(params).select(
        "trial", (F.col("mu_used") + F.col("sigma_used") * normal(seed, "delay", F.col("trial"))).alias("draw")
    )


def exact_percentile(draws: DataFrame, n: int, share: float) -> DataFrame:
    """Percentile of ``n`` draws with linear interpolation, from the ranks of the draws; one row."""
    place = share * (n - 1)
    low = math.floor(place)
    near = with_global_rank(draws.select("draw", "trial"), ["draw", "trial"]).filter(F.col("rank").isin(low + 1, min(low + 2, n)))
    return near.agg((F.min("draw") + (F.max("draw") - F.min("draw")) * F.lit(place - low)).alias("_p95"))


def delay_probability_mc(spark: SparkSession, fact: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    moments = delay_moments(fact)
    draws = delay_draws(spark, moments, n, seed)
    stats = draws.agg(
        F.avg((F.col("draw") > 0).cast("double")).alias("_p"),
        F.avg("draw").alias("_avg"),
    ).crossJoin(exact_percentile(draws, n, 0.95))
    return stats.crossJoin(F.broadcast(moments.select("mu_used", "sigma_used"))).select(
        F.lit(n).cast("long").alias("num_simulations"),
        "mu_used",
        "sigma_used",
        round_half_up(F.col("_p"), 4).alias("delay_probability"),
        round_half_up(F.col("_p") * 100, 2).alias("delay_probability_pct"),
        round_half_up(F.col("_avg"), 4).alias("avg_simulated_delay"),
        round_half_up(F.col("_p95"), 4).alias("p95_delay"),
    )


def simulation_histogram(spark: SparkSession, fact: DataFrame, n: int = 10000, seed: int = 42, bins: int = 60) -> DataFrame:
    """Equal-width histogram of the delay draws; the largest draw falls in the last bin."""
    draws = delay_draws(spark, delay_moments(fact), n, seed)
    rng = draws.agg(F.min("draw").alias("lo"), F.max("draw").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = draws.crossJoin(F.broadcast(rng)).select(
        F.least(
            F.when(width > 0, F.floor((F.col("draw") - F.col("lo")) / width)).otherwise(F.lit(0)).cast("int"),
            F.lit(bins - 1),
        ).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).cast("long").alias("draw_count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    lo_edge = F.col("lo") + F.col("bin") * width
    hi_edge = F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width)
    return all_bins.join(counts, "bin", "left").select(
        "bin", lo_edge.alias("bin_lo"), hi_edge.alias("bin_hi"), F.coalesce("draw_count", F.lit(0).cast("long")).alias("draw_count")
    ).orderBy("bin")


# ---------------------------------------------------------------- stock-out


def poisson_cdf(lam: Column, k: Column) -> Column:
    """P(Poisson(lam) <= k) by summing the terms 0..k, kept as logarithms so that none underflows early."""
    start = F.struct((-lam).alias("log_term"), F.exp(-lam).alias("total"))
    steps = F.sequence(F.lit(1), F.greatest(k, F.lit(1)))
    acc = F.aggregate(
        steps, start,
        lambda s, j: F.struct(
            (s["log_term"] + F.log(lam / j)).alias("log_term"),
            F.when(j <= k, s["total"] + F.exp(s["log_term"] + F.log(lam / j))).otherwise(s["total"]).alias("total"),
        ),
    )
    return F.when(k < 0, F.lit(0.0)).otherwise(F.least(acc["total"], F.lit(1.0)))


def stockout_probability_mc(inventory: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """Share of item-trials whose lead-time demand exceeds stock.

    Demand exceeds stock exactly when the trial's uniform draw lies above
    the Poisson CDF at the stock level, so each trial needs one draw and
    one comparison; the CDF is computed once per item.
    """
    daily = F.greatest(F.col("reorder_point") / 30.0, F.lit(1.0))
    lam = daily * F.greatest(F.col("lead_time_days"), F.lit(1))
    items = inventory.select(
        "inventory_id", "stock_level", "lead_time_days", daily.alias("daily"), poisson_cdf(lam, F.col("stock_level")).alias("cdf")
    )
    # Spread items over all tasks: each carries n trials of work.
    items = items.repartition("inventory_id")
    per_trial = items.select("inventory_id", "cdf", trials(n).alias("j")).select(
        (uniform(seed, "stockout", F.col("inventory_id"), F.col("j")) > F.col("cdf")).cast("long").alias("out")
    )
    outs = per_trial.agg(F.sum("out").alias("_outs"))
    stats = items.agg(
        F.count(F.lit(1)).alias("_items"),
        F.avg("daily").alias("_daily"),
        half_up_ratio(F.sum("lead_time_days"), F.count("lead_time_days"), 2).alias("avg_lead_time"),
        half_up_ratio(F.sum("stock_level"), F.count("stock_level"), 2).alias("avg_stock"),
    )
    agg = outs.crossJoin(stats)
    share = F.col("_outs") / (F.col("_items") * F.lit(n))
    return agg.select(
        F.lit(n).cast("long").alias("num_simulations"),
        round_half_up(share, 4).alias("stockout_probability"),
        round_half_up(share * 100, 2).alias("stockout_pct"),
        round_half_up(F.col("_daily"), 4).alias("avg_daily_demand"),
        "avg_lead_time",
        "avg_stock",
    )


# ---------------------------------------------------------------- supplier failure


def supplier_failure_rates(fact: DataFrame, dim_supplier: DataFrame, n: int, seed: int) -> DataFrame:
    """Per supplier with order lines: its late share ``p``, and ``s``, the late share of ``n`` simulated deliveries."""
    per = fact.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("_lines"), count_when(F.col("delivery_delay") > 0).alias("_late")
    )
    per = per.join(dim_supplier.select("supplier_id", "supplier_name"), "supplier_id")
    p = F.col("_late") / F.greatest(F.col("_lines"), F.lit(1))
    rated = per.select("supplier_id", "supplier_name", p.alias("p")).repartition("supplier_id")
    draws = rated.select("supplier_id", "p", trials(n).alias("j")).select(
        "supplier_id", (uniform(seed, "supplier", F.col("supplier_id"), F.col("j")) < F.col("p")).cast("long").alias("hit")
    )
    hits = draws.groupBy("supplier_id").agg((F.sum("hit") / F.lit(float(n))).alias("s"))
    return rated.join(hits, "supplier_id")


def failing_suppliers(rates: DataFrame, n: int, seed: int) -> DataFrame:
    """``(run, failing)``: how many suppliers fail in each of ``n`` runs. Each task draws for its own suppliers and sends one count per run."""
    draws = rates.select("supplier_id", "s", trials(n).alias("run")).withColumn("run", F.col("run").cast("long"))
    fails = (uniform(seed, "any", F.col("run"), F.col("supplier_id")) < F.col("s")).cast("long")
    return draws.groupBy("run").agg(F.sum(fails).alias("failing"))


def supplier_failure_mc(fact: DataFrame, dim_supplier: DataFrame, n: int = 10000, seed: int = 42) -> DataFrame:
    """Per supplier: simulated failure rate; over runs: chance that any supplier fails."""
    sims = supplier_failure_rates(fact, dim_supplier, n, seed)
    run_stats = failing_suppliers(sims, n, seed).agg(
        F.avg((F.col("failing") > 0).cast("double")).alias("p_any"), F.avg("failing").alias("avg_k")
    )
    s_rounded = round_half_up(F.col("s"), 4)
    return sims.crossJoin(F.broadcast(run_stats)).select(
        "supplier_id", "supplier_name",
        round_half_up(F.col("p"), 4).alias("historical_delay_rate"),
        s_rounded.alias("simulated_failure_probability"),
        F.when(F.col("s") >= 0.5, "High").when(F.col("s") >= 0.25, "Medium").otherwise("Low").alias("risk_category"),
        round_half_up(F.col("p_any"), 4).alias("p_any_failure"),
        round_half_up(F.col("avg_k"), 4).alias("avg_failing"),
    ).orderBy("supplier_id")


# ---------------------------------------------------------------- transport delay


def mode_delay_rates(fact: DataFrame, dim_shipping: DataFrame) -> DataFrame:
    """Per shipping mode: its late share ``p`` and average delay."""
    rows = fact.join(F.broadcast(dim_shipping.select("shipping_id", "shipping_mode")), "shipping_id")
    per = rows.groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("_lines"),
        count_when(F.col("delivery_delay") > 0).alias("_late"),
        half_up_ratio(F.sum("delivery_delay"), F.count("delivery_delay"), 2).alias("historical_avg_delay"),
    )
    p = F.col("_late") / F.greatest(F.col("_lines"), F.lit(1))
    return per.select("shipping_mode", "historical_avg_delay", p.alias("p"))


def late_deliveries(modes: DataFrame, n: int, reps: int, seed: int) -> DataFrame:
    """One row per mode, batch ``rep`` and trial, with ``late`` 1 or 0; to be summed where it is made."""
    # One row per (mode, batch), spread over all tasks; each streams its n trials.
    batches = modes.select("shipping_mode", "p", F.explode(F.sequence(F.lit(1), F.lit(reps))).alias("rep")).repartition("shipping_mode", "rep")
    return batches.select("shipping_mode", "p", "rep", trials(n).alias("j")).select(
        "shipping_mode", "rep",
        (uniform(seed, "transport", F.col("shipping_mode"), F.col("rep"), F.col("j")) < F.col("p")).cast("long").alias("late"),
    )


def transport_delay_mc(spark: SparkSession, fact: DataFrame, dim_shipping: DataFrame, n: int = 10000, reps: int = 200, seed: int = 42) -> DataFrame:
    """Per mode: mean over ``reps`` batches of the late share in a Binomial(n, p) batch."""
    modes = mode_delay_rates(fact, dim_shipping)
    draws = late_deliveries(modes, n, reps, seed)
    # Mean over batches of late/n equals all late draws over reps * n.
    sim = draws.groupBy(F.col("shipping_mode").alias("_mode")).agg((F.sum("late") / F.lit(float(n) * reps)).alias("sim"))
    out = modes.join(sim, F.col("shipping_mode").eqNullSafe(F.col("_mode")))
    return out.select(
        "shipping_mode",
        round_half_up(F.col("p"), 4).alias("historical_delay_rate"),
        "historical_avg_delay",
        round_half_up(F.col("sim"), 4).alias("simulated_delay_probability"),
        round_half_up(F.col("sim") * 100, 2).alias("simulated_pct"),
        F.when(F.col("p") > 0.6, "Avoid").when(F.col("p") > 0.4, "Buffer").otherwise("Recommended").alias("recommendation"),
    ).orderBy("shipping_mode")


# ---------------------------------------------------------------- histograms


def poisson_draws(spark: SparkSession, mean: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` draws of a Poisson distribution whose mean is in the one row of ``mean``; none where it is null.

    A uniform number becomes the count of values whose cumulative probability
    it reaches. That table ends twelve standard deviations above the mean.
    """
    lam = F.col("mean")
    values = mean.where(lam.isNotNull()).select(lam, F.explode(F.sequence(F.lit(0), F.ceil(lam + 12 * F.sqrt(lam) + 30).cast("int"))).alias("k"))
    table = values.agg(F.collect_list(poisson_cdf(lam, F.col("k"))).alias("cdf"))
    draws = spark.range(1, n + 1).crossJoin(F.broadcast(table.where(F.size("cdf") > 0)))
    u = uniform(seed, "demand", F.col("id"))
    return draws.select(u.alias("u"), "cdf").select(F.size(F.filter("cdf", lambda c: c <= F.col("u"))).cast("double").alias("draw"))


def scenario_draws(spark: SparkSession, fact: DataFrame, inventory: DataFrame, dim_supplier: DataFrame, dim_shipping: DataFrame,
                   n: int = 10000, reps: int = 200, seed: int = 42) -> DataFrame:
    """``(scenario, draw)``: demand in a mean lead time, failing suppliers per run, and the late share of each mode's batches."""
    daily = F.avg(F.greatest(F.col("reorder_point") / 30.0, F.lit(1.0)))
    demand = poisson_draws(spark, inventory.agg((daily * F.avg("lead_time_days")).alias("mean")), n, seed)
    failing = failing_suppliers(supplier_failure_rates(fact, dim_supplier, n, seed), n, seed)
    late = late_deliveries(mode_delay_rates(fact, dim_shipping), n, reps, seed).groupBy("shipping_mode", "rep").agg((F.sum("late") / F.lit(float(n))).alias("draw"))
    return (
        demand.select(F.lit("inventory_stockout").alias("scenario"), "draw")
        .unionByName(failing.select(F.lit("supplier_failure").alias("scenario"), F.col("failing").cast("double").alias("draw")))
        .unionByName(late.select(F.lit("transport_delay").alias("scenario"), "draw"))
    )


def histograms(draws: DataFrame, bins: int = 60) -> DataFrame:
    """Equal-width histogram of each scenario's draws, from the smallest to the largest.

    A draw on an inner edge counts in the upper bin, the largest in the last.
    Where all draws are equal the bins span one unit around them.
    """
    same = F.when(F.col("least") == F.col("most"), 0.5).otherwise(0.0)
    spans = draws.groupBy("scenario").agg(F.min("draw").alias("least"), F.max("draw").alias("most"))
    spans = spans.select("scenario", (F.col("least") - same).alias("lo"), (F.col("most") + same).alias("hi"))
    place = F.floor((F.col("draw") - F.col("lo")) * bins / (F.col("hi") - F.col("lo")))
    counts = draws.join(F.broadcast(spans), "scenario").groupBy("scenario", F.least(place, F.lit(bins - 1)).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("draw_count"))

    def edge(i):
        return F.when(i == bins, F.col("hi")).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * i / bins)

    every = spans.select("scenario", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return every.join(counts, ["scenario", "bin"], "left").select(
        "scenario", "bin", edge(F.col("bin")).alias("bin_lo"), edge(F.col("bin") + 1).alias("bin_hi"), F.coalesce("draw_count", F.lit(0).cast("long")).alias("draw_count"),
    ).orderBy("scenario", "bin")


# ---------------------------------------------------------------- results table


def latest_results(results: DataFrame) -> DataFrame:
    """Most recent stored result per scenario."""
    w = Window.partitionBy("scenario").orderBy(F.desc("run_ts"))
    return (
        results.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("scenario", "run_ts", "num_simulations", "headline")
    )
