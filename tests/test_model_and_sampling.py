"""Risk model and sampling jobs: split exactness, metric laws and closed-form bounds."""

import math

from pyspark.sql import functions as F

from cargolens.operators import ml, sampling
from cargolens.plans import modeling, simulation
from cargolens.plans.warehouse import open_star
from cargolens.sources.tables import read_raw_order_lines


def _phi(x):
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def test_split_is_exact_per_label_and_reproducible(spark, sf001):
    training = ml.risk_training_set(read_raw_order_lines(spark, sf001))
    counts = {r.label: r.c for r in training.groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    split = {(r.label, r.split): r.row_count for r in modeling.stratified_split(spark, sf001).collect()}
    for label, c in counts.items():
        assert split[(label, "test")] == math.floor(0.2 * c + 0.5)
        assert split[(label, "test")] + split[(label, "train")] == c
    a = ml.stratified_split(training, 7).filter("split = 'test'").select("src_row")
    b = ml.stratified_split(training.repartition(5), 7).filter("split = 'test'").select("src_row")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_class_weights_balance(spark, sf001):
    rows = modeling.class_weights(spark, sf001).collect()
    n = sum(r.train_rows for r in rows)
    assert abs(sum(r.train_rows * r.weight for r in rows) - n) < 1e-6


def test_classifier_metrics_laws(spark, sf001):
    report = {r.label: r for r in modeling.train_risk_classifier(spark, sf001).collect()}
    for r in report.values():
        assert 0 <= r.precision <= 1 and 0 <= r.recall <= 1 and 0 <= r.f1 <= 1
    assert abs(report["weighted avg"].recall - report["accuracy"].precision) < 1e-4
    cm = modeling.risk_confusion_matrix(spark, sf001).collect()
    assert len(cm) == 9
    diag = sum(r.row_count for r in cm if r.actual == r.predicted)
    assert abs(diag / sum(r.row_count for r in cm) - report["accuracy"].precision) < 1e-4
    imp = modeling.risk_feature_importance(spark, sf001).collect()
    assert len(imp) == 7 and abs(sum(r.importance for r in imp) - 1) < 1e-3


def test_scoring_probabilities(spark, sf001):
    rows = modeling.score_risk_requests(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/score_requests.parquet").count()
    for r in rows:
        p = r.probabilities
        assert set(p) == {"High", "Low", "Medium"} and abs(sum(p.values()) - 1) < 1e-9
        assert p[r.predicted_level] == max(p.values())


def test_delay_simulation_within_bounds(spark, sf001):
    row = simulation.delay_probability_mc(spark, sf001).first()
    mu, sigma, n = row.mu_used, row.sigma_used, row.num_simulations
    p = _phi(mu / sigma)
    assert abs(row.delay_probability - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1e-4
    assert abs(row.avg_simulated_delay - mu) <= 4 * sigma / math.sqrt(n) + 1e-4
    assert abs(row.p95_delay - (mu + 1.6449 * sigma)) <= 10 * sigma / math.sqrt(n)
    hist = simulation.simulation_histogram(spark, sf001).collect()
    assert len(hist) == 60 and sum(r.draw_count for r in hist) == n


def test_stockout_simulation_within_bounds(spark, sf001):
    inv = open_star(spark, sf001).inventory
    row = simulation.stockout_probability_mc(spark, sf001).first()
    lam = F.greatest(F.col("reorder_point") / 30.0, F.lit(1.0)) * F.greatest(F.col("lead_time_days"), F.lit(1))
    q = inv.select((1 - sampling.poisson_cdf(lam, F.col("stock_level"))).alias("q")).agg(F.avg("q"), F.count(F.lit(1))).first()
    assert abs(row.stockout_probability - q[0]) <= 2 / math.sqrt(q[1] * row.num_simulations) + 1e-4


def test_supplier_and_transport_simulations_within_bounds(spark, sf001):
    rows = simulation.supplier_failure_mc(spark, sf001).collect()
    n = 10000
    for r in rows:
        p = r.historical_delay_rate
        assert abs(r.simulated_failure_probability - p) <= 4 * math.sqrt(p * (1 - p) / n) + 2e-4
    s = [r.simulated_failure_probability for r in rows]
    big_p = 1 - math.prod(1 - x for x in s)
    assert abs(rows[0].p_any_failure - big_p) <= 4 * math.sqrt(big_p * (1 - big_p) / n) + 2e-4
    for r in simulation.transport_delay_mc(spark, sf001).collect():
        p = r.historical_delay_rate
        assert abs(r.simulated_delay_probability - p) <= 4 * math.sqrt(p * (1 - p) / (200 * n)) + 2e-4
    latest = {r.scenario for r in simulation.simulation_results_latest(spark, sf001).collect()}
    assert latest == set(simulation.SCENARIOS)


def test_metrics_document_is_stored(spark, sf001):
    import json

    from cargolens.session import HadoopFS, current_marker

    modeling.train_risk_classifier(spark, sf001).collect()
    folder = current_marker(spark, modeling.model_folder(spark, sf001, 42))
    doc = json.loads(HadoopFS(spark, folder).read_text(f"{folder}/model_metrics.json"))
    assert len(doc["confusion_matrix"]) == 9 and len(doc["feature_importances"]) == 7
