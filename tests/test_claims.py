"""Claims in commentaries; all sentences are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from mercata.plans import claims as C

MAY = dt.date(2018, 5, 1)
COMMENTARY = "commentary_id long, order_month date, headline string, summary string, key_observations array<string>, watchout string"
# May against April: revenue 110 (+10 %), orders 90 (-10 %), customers 80 (0), freight 20 (-50 %), merchandise 95 (+0.5 %)
VALUES = {
    "delivered_revenue": (100.0, 110.0), "order_count": (100, 90), "unique_customers": (80, 80),
    "delivered_freight_value": (40.0, 20.0), "delivered_merchandise_value": (94.53, 95.0),
    "delivered_average_order_value": (2.0, 2.5), "delivered_order_count": (50, 60),
}


@pytest.fixture(scope="module")
def kpis(spark):
    months = [dt.date(2018, 4, 1), MAY, dt.date(2018, 7, 1)]
    rows = [(month, *[values[min(i, 1)] for values in VALUES.values()], None, None, None, None) for i, month in enumerate(months)]
    kinds = ", ".join(f"{name} {'long' if isinstance(values[0], int) else 'double'}" for name, values in VALUES.items())
    return C.kpis_by_month(spark.createDataFrame(
        rows, f"order_month date, {kinds}, previous_month_revenue double, revenue_growth_pct double, "
              "previous_month_order_count long, order_growth_pct double"))


FALSE = {
    "Revenue fell.": {"delivered_revenue"},
    "Orders rose sharply, by 3%": {"order_count"},
    "The orders of 90 rose": {"order_count"},
    "Revenue did not rise": {"delivered_revenue"},
    "Revenue hasn’t grown": {"delivered_revenue"},
    "Revenue rose 10% while freight rose": {"delivered_freight_value"},
    "Revenue rose by 50 % and freight fell by 50 %": {"delivered_revenue"},
    "Revenue and orders fell": {"delivered_revenue"},
    "Revenue, orders and customers rose": {"order_count", "unique_customers"},
    "Orders held steady": {"order_count"},
    "Merchandise value has not remained stable": {"delivered_merchandise_value"},
    "Customers changed": {"unique_customers"},
    "Revenue was below the previous month": {"delivered_revenue"},
    "Freight exceeded merchandise value": {"delivered_freight_value"},
    "Revenue was above R$ 1,000": {"delivered_revenue"},
    "Revenue was not above 100": {"delivered_revenue"},
    "Delivered orders fell": {"delivered_order_count"},
    "Revenue fell compared with the prior period": {"delivered_revenue"},
}
TRUE = [
    "Revenue rose.", "Revenue rose 10.0% to R$ 110", "Orders did not rise", "Freight fell by 50%", "Orders never rose", "Customers held steady",
    "Merchandise value held steady", "Revenue rose while orders fell", "Basket size was higher", "Revenue exceeded freight",
    "Revenue was above 0.1k and below 1 million", "Customers were unchanged", "Revenue changed",
]
UNDECIDED = [
    "Revenue fell in the north", "In the north, revenue fell", "Revenue fell compared with May 2017", "Late deliveries rose", "Returns fell",
    "Revenue growth fell", "Revenue", "", "Profit fell while costs rose", "Revenue fell versus 2016",
]


def _found(spark, kpis, texts, month=MAY):
    rows = [(i, month, text, "", None, None) for i, text in enumerate(texts)]
    found = C.contradicted_claims(C.commentary_claims(spark.createDataFrame(rows, COMMENTARY)), kpis).collect()
    return {text: {r.metric for r in found if r.commentary_id == i} for i, text in enumerate(texts)}


def test_false_claims_are_found(spark, kpis):
    assert _found(spark, kpis, list(FALSE)) == FALSE


def test_true_and_undecided_claims_are_left_alone(spark, kpis):
    assert not {text: found for text, found in _found(spark, kpis, TRUE + UNDECIDED).items() if found}
    # April has no month before it, July none directly before it, and June no KPIs
    for month in (4, 6, 7):
        assert not any(_found(spark, kpis, ["Revenue fell", "Orders rose"], dt.date(2018, month, 1)).values())


def test_every_text_field_is_read(spark, kpis):
    rows = [(1, MAY, "Revenue fell", "A fine month.\n\nOrders\nrose; customers fell", [None, "Good", "FREIGHT ROSE"], "Revenue was below 100")]
    found = C.contradicted_claims(C.commentary_claims(spark.createDataFrame(rows, COMMENTARY)), kpis).collect()
    assert sorted((r.field, r.metric, r.relation) for r in found) == [
        ("headline", "delivered_revenue", "down"), ("observation_3", "delivered_freight_value", "up"),
        ("summary", "order_count", "up"), ("summary", "unique_customers", "down"), ("watchout", "delivered_revenue", "below")]


def test_job_judges_the_given_commentaries(spark, sf_dir):
    rows = C.run_commentary_claim_check(spark, sf_dir).collect()
    rises = [r for r in rows if r.relation == "up" and not r.negated and r.claim[-1].isalpha()]
    assert rises and all(r.value <= r.compared_with for r in rises)
