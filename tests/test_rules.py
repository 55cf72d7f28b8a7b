"""Rule edges on small frames built here (odd values included)."""

from pyspark.sql import functions as F

from cargolens.functions.measures import half_up_ratio, risk_level
from cargolens.operators import cleaning, inventory, scoring
from cargolens.sources.tables import ORDER_LINES_RAW


def _raw(spark, rows):
    """Raw lines from partial dicts (unset columns null), with file positions in list order."""
    cols = [f.name for f in ORDER_LINES_RAW.fields]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    df = spark.createDataFrame(data, ORDER_LINES_RAW)
    return df.withColumn("src_file", F.lit("f")).withColumn("src_row", F.monotonically_increasing_id())


GOOD = {
    "order_id": 1, "customer_id": 10, "product_card_id": 100, "order_date": "01/31/2025 10:00",
    "shipping_date": "02/03/2025 10:00", "quantity": " 4", "sales": "100.50", "benefit_per_order": "-5.25",
    "days_shipping_real": 5, "days_shipment_scheduled": 4,
}


def test_validation_reasons_and_first_copy(spark):
    # Made-up raw lines: a valid line, a conflicting re-send, and one line per failure rule.
    rows = [
        {**GOOD, "order_item_id": 1},
        {**GOOD, "order_item_id": 1, "benefit_per_order": "9.99"},
        {**GOOD, "order_item_id": 2, "customer_id": None},
        {**GOOD, "order_item_id": 3, "order_date": "02/30/2025 08:15"},
        {**GOOD, "order_item_id": 4, "shipping_date": "N/A"},
        {**GOOD, "order_item_id": 5, "shipping_date": None},
        {**GOOD, "order_item_id": 6, "quantity": "x"},
        {**GOOD, "order_item_id": 7, "sales": "1,234.50"},
        {**GOOD, "order_item_id": 8, "benefit_per_order": "n/a"},
        {**GOOD, "order_item_id": 9, "sales": None, "benefit_per_order": None},
    ]
    raw = _raw(spark, rows)
    validated = cleaning.validate_lines(cleaning.first_copies(raw))
    reasons = {r.order_item_id: r.reason for r in cleaning.quarantined_lines(validated).collect()}
    assert reasons == {2: "missing_key", 3: "bad_order_date", 4: "bad_shipping_date", 6: "bad_quantity", 7: "bad_amount", 8: "bad_amount"}
    items = {r.order_item_id: r for r in cleaning.cleaned_items(validated).collect()}
    assert set(items) == {1, 5, 9}
    assert float(items[1].profit) == -5.25 and items[1].quantity == 4 and items[1].risk_level == "High"
    assert items[5].shipping_ts is None and items[9].sales is None and items[9].risk_level == "Medium"
    assert items[1].customer_zipcode == "00000" and items[1].customer_lname == ""
    counts = cleaning.load_counts(raw, validated).first()
    assert (counts.lines_read, counts.duplicates_removed, counts.lines_rejected, counts.lines_loaded) == (10, 1, 6, 3)


def test_risk_level_grid(spark):
    delays = [-1, 0, 1, None]
    profits = [-0.01, 0.0, 0.01, None]
    rows = [(d, p) for d in delays for p in profits]
    df = spark.createDataFrame(rows, "d int, p double").select("d", "p", risk_level(F.col("d"), F.col("p")).alias("r"))
    for r in df.collect():
        late = r.d is not None and r.d > 0
        loss = r.p is not None and r.p < 0
        assert r.r == ("High" if late and loss else "Medium" if late or loss else "Low")


def test_half_up_ratio_ties(spark):
    df = spark.createDataFrame([(21, 200), (-21, 200), (1, 3), (2, 3), (5, 0)], "n long, d long")
    out = [r.x for r in df.select(half_up_ratio(F.col("n"), F.col("d"), 2).alias("x")).collect()]
    assert out == [0.11, -0.11, 0.33, 0.67, None]


def test_stock_thresholds(spark):
    # stock = safety, safety + 1, reorder, reorder + 1, 0
    inv = spark.createDataFrame(
        [(1, 1, 1, 10, 50, 10, 5), (2, 2, 1, 11, 50, 10, 5), (3, 3, 1, 50, 50, 10, 5), (4, 4, 1, 51, 50, 10, 5), (5, 5, 1, 0, 50, 10, 5)],
        "inventory_id bigint, product_id bigint, warehouse_id bigint, stock_level int, reorder_point int, safety_stock int, lead_time_days int",
    )
    c = inventory.inventory_status_counts(inv).first()
    assert (c.critical, c.warning, c.ok, c.out_of_stock, c.low_stock, c.healthy, c.health_pct) == (2, 2, 1, 1, 2, 2, 20)


def test_scores_at_cutoffs(spark):
    df = spark.createDataFrame([(25.0,), (24.99,), (50.0,), (49.99,)], "s double")
    out = [r.c for r in df.select(scoring.risk_category(F.col("s")).alias("c")).collect()]
    assert out == ["Medium Risk", "Low Risk", "High Risk", "Medium Risk"]


def test_supplier_without_lines_and_null_rating(spark):
    fact = spark.createDataFrame(
        [(1, 1, 1, 2, "High", 10.0, -1.0, 1)],
        "fact_id bigint, order_id bigint, supplier_id bigint, delivery_delay int, risk_level string, sales double, profit double, quantity int",
    ).withColumn("sales", F.col("sales").cast("decimal(12,2)")).withColumn("profit", F.col("profit").cast("decimal(12,2)"))
    dim = spark.createDataFrame([(1, "A", 4.0, "Active"), (2, "B", None, "Review")], "supplier_id bigint, supplier_name string, supplier_rating double, supplier_status string")
    dim = dim.withColumn("supplier_rating", F.col("supplier_rating").cast("decimal(3,2)"))
    risk = {r.supplier_id: r for r in scoring.supplier_risk_score(fact, dim).collect()}
    assert risk[2].total_lines == 0 and risk[2].risk_score == 0.0 and risk[2].risk_category == "Low Risk"
    assert risk[1].risk_score == round(40 + 40 + 20 * 0.2, 2)
    ranking = {r.supplier_id: r for r in scoring.supplier_ranking_weighted(fact, dim).collect()}
    assert ranking[2].composite_score == 0.0
    composite = {r.supplier_id: r for r in scoring.supplier_composite_score(fact, dim).collect()}
    assert composite[2].composite_score is None


def test_global_rank_matches_window_for_any_partitioning(spark):
    from pyspark.sql import Window

    from cargolens.functions.sequence import with_global_rank

    # Made-up rows with repeated timestamps; the id breaks ties.
    df = spark.createDataFrame([((i * 7919) % 101, i) for i in range(1, 2001)], "ts long, id long")
    expected = {r.id: r.rank for r in df.select("id", F.row_number().over(Window.orderBy("ts", "id")).alias("rank")).collect()}
    for parts in (1, 3, 17):
        got = {r.id: r.rank for r in with_global_rank(df.repartition(parts), ["ts", "id"]).collect()}
        assert got == expected


def test_sampling_draws_do_not_depend_on_partitioning(spark):
    from cargolens.operators.sampling import uniform

    base = spark.range(1, 5001)
    a = {r.id: r.u for r in base.select("id", uniform(7, "s", F.col("id")).alias("u")).collect()}
    b = {r.id: r.u for r in base.repartition(13).select("id", uniform(7, "s", F.col("id")).alias("u")).collect()}
    assert a == b and all(0.0 <= v < 1.0 for v in a.values())
    mean = sum(a.values()) / len(a)
    assert abs(mean - 0.5) < 4 * (1 / 12) ** 0.5 / len(a) ** 0.5
