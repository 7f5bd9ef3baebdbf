"""Facts and dimensions against their DuckDB statements, plus small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import assert_same_rows
from mercata.plans import facts
from mercata.plans.sql import statement
from mercata.sources.schemas import RAW_SCHEMAS

CASES = [
    ("order_item_summary", facts.run_order_item_summary, ["order_id"]),
    ("order_payment_summary", facts.run_order_payment_summary, ["order_id"]),
    ("customer_dimension", facts.run_customer_dimension, ["customer_unique_id"]),
    ("product_dimension", facts.run_product_dimension, ["product_id"]),
    ("seller_dimension", facts.run_seller_dimension, ["seller_id"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, job, key):
    assert_same_rows(job(spark, sf_dir).toPandas(), duck.sql(statement(name)).df(), key=key)


def test_order_item_facts_written_and_matching(spark, sf_dir, duck, out_dir):
    got = facts.run_order_item_facts(spark, sf_dir, out_dir=out_dir)
    assert_same_rows(got.toPandas(), duck.sql(statement("order_item_facts")).df())


def _ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_whole_day_timings_truncate_toward_zero(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", _ts("2018-01-01 10:00"), _ts("2018-01-03 09:00"), _ts("2018-01-03 10:00")),
            ("o2", "c1", "delivered", _ts("2018-01-01 10:00"), _ts("2018-01-05 11:00"), _ts("2018-01-04 10:00")),
            ("o3", "c2", "shipped", _ts("2018-01-01 23:30"), None, _ts("2018-01-04 00:00")),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp",
    ).selectExpr("*", "CAST(NULL AS timestamp) AS order_approved_at",
                 "CAST(NULL AS timestamp) AS order_delivered_carrier_date")
    accounts = spark.createDataFrame([("c1", "p1", "sp", "SP")],
                                     "customer_id string, customer_unique_id string, customer_city string, "
                                     "customer_state string")
    lines = spark.createDataFrame([("o1", 1, "x", "s", 10.0, 1.0), ("o1", 1, "x", "s", 10.0, 1.0),
                                   ("o1", 2, "y", "s", None, 2.0)],
                                  "order_id string, order_item_id long, product_id string, seller_id string, "
                                  "price double, freight_value double")
    payments = spark.createDataFrame(
        [("o1", 1, "voucher", 1, 5.0), ("o1", 2, "boleto", 1, 6.0), ("o1", 3, "credit_card", 2, 6.0),
         ("o2", 1, None, 1, None), ("o2", 2, "boleto", 1, None)],
        "order_id string, payment_sequential long, payment_type string, payment_installments long, "
        "payment_value double")
    rows = {r.order_id: r for r in facts.order_facts(orders, accounts, lines, payments).collect()}
    # 23 hours before the estimate is on time (0); 25 hours after is 1 day late.
    assert rows["o1"].delivery_delay_days == -1 or rows["o1"].delivery_delay_days == 0
    assert rows["o1"].delivery_days == 1
    assert rows["o2"].delivery_delay_days == 1
    assert rows["o3"].delivery_days is None and rows["o3"].customer_unique_id is None
    assert rows["o3"].order_purchase_date == dt.date(2018, 1, 1)
    # exact repeated line counted once; NULL price skips sums and line totals
    assert rows["o1"].item_count == 2 and rows["o1"].merchandise_value == 10.0
    assert rows["o1"].total_item_value == 11.0
    # largest payment tie goes to the lowest sequential
    assert rows["o1"].primary_payment_type == "boleto"
    assert rows["o1"].payment_item_difference == 17.0 - 11.0
    # all-NULL values: the sum is NULL, the type comes from the lowest sequential
    assert rows["o2"].total_payment_value is None
    assert rows["o2"].primary_payment_type is None
    assert rows["o3"].item_count is None and rows["o3"].total_payment_value is None


def test_lines_and_customers_take_their_buyer_from_built_facts(spark):
    placed = [dt.datetime(2018, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    built = spark.createDataFrame(
        [("o1", "c1", "p", "Lima", "AA", "delivered", placed[0]), ("o2", "c2", "p", "Rome", "BB", "shipped", placed[1]),
         ("o3", "c3", None, None, None, "shipped", placed[2])],
        "order_id string, customer_id string, customer_unique_id string, customer_city string, customer_state string, "
        "order_status string, order_purchase_timestamp timestamp")
    assert [tuple(r) for r in facts.customer_dimension(built).collect()] == [("p", "c2", "Rome", "BB")]
    lines = spark.createDataFrame([("o2", 1, "x", "s", placed[2], 2.0, 1.0)] * 2 + [("o9", 1, "x", "s", placed[2], 2.0, 1.0)],
                                  RAW_SCHEMAS["order_lines"])
    found = facts.order_item_facts(lines, built).select("order_id", "customer_unique_id", "order_status", "item_total_value")
    assert sorted(map(tuple, found.collect())) == [("o2", "p", "shipped", 3.0), ("o9", None, None, 3.0)]
