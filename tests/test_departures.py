"""Consolidated departures against reference SQL, and against every possible plan on small lanes."""

from datetime import date, datetime, timedelta
from itertools import combinations
from random import Random

from cargolens.operators.departures import SHIPMENT_CONSOLIDATION_SQL, shipment_consolidation
from cargolens.plans import reporting as R
from tests.conftest import assert_same_rows


def test_extracts_equal_reference_sql(spark, sf001, duck_sf001, odd_dir, duck_odd):
    assert_same_rows(R.shipment_consolidation(spark, odd_dir), duck_odd, SHIPMENT_CONSOLIDATION_SQL)
    assert_same_rows(R.shipment_consolidation(spark, sf001), duck_sf001, SHIPMENT_CONSOLIDATION_SQL)


def fewest(lines):
    """The smallest number of days that meets every (first, last) span."""
    days = sorted({last for _, last in lines})
    return next(n for n in range(len(days) + 1) if any(all(any(a <= d <= b for d in plan) for a, b in lines) for plan in combinations(days, n)))


def test_no_plan_has_fewer_departures(spark):
    random = Random(5)
    start = datetime(2025, 2, 25, 13, 30)
    rows, spans = [], {}
    for city in ["A", "B", "C", "D", None]:
        for _ in range(12):
            first, wait = random.randrange(20), random.choice([-2, 0, 1, 2, 4, 6])
            rows.append((len(rows), len(rows) // 2, start + timedelta(days=first), wait, 1, "First", None, 3, city))
            spans.setdefault(city, []).append((first, first + max(wait, 0)))
    rows += [(900, 900, start, None, 1, "First", None, 3, "A"), (901, 901, start, 1, 1, "First", "Shipping canceled", 3, "A")]
    table = spark.createDataFrame(rows, "order_item_id long, order_id long, order_ts timestamp_ntz, days_scheduled int, warehouse_id long, shipping_mode string, delivery_status string, quantity int, order_city string")
    places = table.selectExpr("order_item_id", "order_city", "cast(null as string) as order_country")
    got = {}
    for r in shipment_consolidation(table.drop("order_city"), places).collect():
        got.setdefault(r.order_city, []).append(r)
        assert r.units == 3 * r.lines and r.orders <= r.lines
    for city, lines in spans.items():
        days = [(r.departure_day - date(2025, 2, 25)).days for r in got[city]]
        assert len(days) == fewest(lines) and sum(r.lines for r in got[city]) == len(lines)
        assert all(any(a <= d <= b for d in days) for a, b in lines)
    assert shipment_consolidation(table.drop("order_city").limit(0), places).count() == 0
