"""Histograms of simulated risks against the distributions they are drawn from."""

import math

from pyspark.sql import functions as F

from cargolens.operators.sampling import histograms
from cargolens.plans import simulation
from cargolens.plans.warehouse import open_star


def below(counts):
    """Running share of the draws, bin by bin."""
    total, seen = sum(counts), 0
    for count in counts:
        seen += count
        yield seen / total


def test_histograms_follow_their_distributions(spark, sf001):
    star = open_star(spark, sf001)
    rows = simulation.risk_scenario_histograms(spark, sf001)
    by_scenario = {}
    for r in rows.collect():
        by_scenario.setdefault(r.scenario, []).append(r)
    assert {k: len(v) for k, v in by_scenario.items()} == {"inventory_stockout": 60, "supplier_failure": 60, "transport_delay": 60}
    modes = star.dim_shipping.select("shipping_mode").distinct().count()
    assert [sum(r.draw_count for r in by_scenario[s]) for s in sorted(by_scenario)] == [10000, 10000, 200 * modes]

    a, b = star.inventory.agg(F.avg(F.greatest(F.col("reorder_point") / 30, F.lit(1.0))), F.avg("lead_time_days")).first()
    lam = a * b
    demand = [math.exp(k * math.log(lam) - lam - math.lgamma(k + 1)) for k in range(int(lam + 20 * math.sqrt(lam) + 50))]
    rates = [r.historical_delay_rate for r in simulation.supplier_failure_mc(spark, sf001).collect()]
    failing = [1.0]
    for p in rates:
        failing = [(failing[k] if k < len(failing) else 0) * (1 - p) + (failing[k - 1] * p if k else 0) for k in range(len(failing) + 1)]
    for scenario, chances in (("inventory_stockout", demand), ("supplier_failure", failing)):
        bins = by_scenario[scenario]
        for r, share in zip(bins[:-1], below([r.draw_count for r in bins])):
            assert abs(share - sum(p for k, p in enumerate(chances) if k < r.bin_hi - 1e-9)) <= 3 / math.sqrt(10000)
    assert sorted(map(str, rows.collect())) == sorted(map(str, simulation.risk_scenario_histograms(spark, sf001).collect()))


def test_edges_and_equal_draws(spark):
    draws = [("a", float(x)) for x in range(61)] + [("b", 2.0)] * 3
    rows = histograms(spark.createDataFrame(draws, "scenario string, draw double")).collect()
    a, b = ([r for r in rows if r.scenario == s] for s in "ab")
    assert [r.draw_count for r in a] == [1] * 59 + [2] and (a[0].bin_lo, a[59].bin_hi) == (0.0, 60.0)
    assert {r.bin: r.draw_count for r in b if r.draw_count} == {30: 3} and (b[0].bin_lo, b[59].bin_hi) == (1.5, 2.5)
    assert histograms(spark.createDataFrame([], "scenario string, draw double")).count() == 0
