"""Rolling customer counts against exact counts over the same windows."""

from __future__ import annotations

import pytest

from mercata.plans import rolling

EXACT = """
WITH orders AS (
    SELECT CAST(order_purchase_timestamp AS DATE) AS day, customer_state AS state, customer_unique_id AS person
    FROM shop_orders JOIN buyer_accounts USING (customer_id) WHERE customer_unique_id IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS as_of FROM orders
), windows AS (SELECT as_of, size FROM days, (VALUES (7), (28), (90)) AS sizes(size))
SELECT as_of, size, GROUPING(state) = 1 AS all_states, state, count(*) AS orders, count(DISTINCT person) AS persons
FROM windows JOIN orders ON day <= as_of AND day > as_of - CAST(size AS INTEGER)
GROUP BY GROUPING SETS ((as_of, size), (as_of, size, state))
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_window_is_close_to_its_exact_count(spark, data_root, duck, odd_duck, out_dir, folder):
    found = {tuple(r)[:4]: tuple(r)[4:] for r in rolling.run_active_customers_rolling(spark, f"{data_root}/{folder}", out_dir).collect()}
    rows = (odd_duck if folder == "odd" else duck).execute(EXACT).fetchall()
    expected = {(day, size, everywhere, state): (orders, persons) for day, size, everywhere, state, orders, persons in rows}
    assert found.keys() == expected.keys()
    for key, (orders, persons) in expected.items():
        assert found[key][0] == orders and abs(found[key][1] - persons) <= max(10, 0.05 * persons)


def test_large_counts_stay_close(spark):
    """Made-up orders: each day has 40,000 persons, half of them new."""
    facts = spark.range(0, 100 * 40_000).selectExpr(
        "date_add(DATE'2018-01-01', int(id div 40000)) AS order_purchase_date", "IF(id % 3 = 0, 'SP', NULL) AS customer_state",
        "string(id % 40000 + 20000 * (id div 40000)) AS customer_unique_id")
    rows = rolling.active_customers_rolling(rolling.daily_customers(facts)).where("all_states").collect()
    for r in rows:
        days = min(r.window_days, (r.as_of - min(x.as_of for x in rows)).days + 1)
        assert r.orders == 40_000 * days and abs(r.approx_customers / (20_000 * (days + 1)) - 1) < 0.04
    assert len(rows) == 300
    assert rolling.active_customers_rolling(rolling.daily_customers(facts.limit(0))).isEmpty()
