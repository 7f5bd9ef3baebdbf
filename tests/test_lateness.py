"""Late-delivery risk: better than a constant on later orders, and blind to what comes after the purchase."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mercata.plans import lateness as L
from mercata.plans.facts import with_timings
from mercata.sources.raw import RawTables


def test_scores_beat_the_late_share_of_earlier_orders(spark, data_root):
    raw = RawTables(spark, f"{data_root}/sf0.1")
    facts = with_timings(raw.shop_orders).where("order_status = 'delivered' AND delivery_delay_days IS NOT NULL").select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", (F.col("delivery_delay_days") > 0).cast("double").alias("late"))
    before = facts.where((F.col("order_purchase_timestamp") < F.lit(L.DEFAULT_FROM)) & (F.col("order_delivered_customer_date") < F.lit(L.DEFAULT_FROM)))
    share = before.agg(F.avg("late")).first()[0]
    scores = L.run_late_delivery_risk(spark, raw.base_dir)
    n, error, constant = scores.join(facts, "order_id").agg(
        F.count(F.lit(1)), F.avg((F.col("late") - F.col("late_probability")) ** 2), F.avg((F.col("late") - share) ** 2)).first()
    assert n > 1000 and error < 0.9 * constant


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_later_events_have_no_influence(spark, data_root, folder):
    raw = RawTables(spark, f"{data_root}/{folder}")
    new = F.col("order_purchase_timestamp") >= F.lit(L.DEFAULT_FROM)
    later = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_status"]
    orders = raw.shop_orders.withColumns({
        c: F.when(~new & ~(F.col("order_delivered_customer_date") >= F.lit(L.DEFAULT_FROM)), F.col(c)) for c in later})
    changed = raw.replace(shop_orders=orders)

    def scores(tables):
        found = L.late_delivery_risk(L.known_at_purchase(tables), L.known_outcomes(tables.shop_orders, L.DEFAULT_FROM), L.DEFAULT_FROM)
        return {r.order_id: r.late_probability for r in found.collect()}

    found = scores(raw)
    assert found.keys() == {r.order_id for r in raw.shop_orders.where(new).collect()}
    assert all(0 <= p <= 1 for p in found.values()) and scores(changed) == pytest.approx(found, abs=1e-6)
    assert set(scores(raw.replace(shop_orders=raw.shop_orders.where(new))).values()) == {0.5}


def test_orders_are_scored_in_a_session_that_has_observed_a_table(spark):
    seen = Observation("rows-before-scoring")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}
    since = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc)
    number = F.col("id")
    features = spark.range(400).select(
        number.cast("string").alias("order_id"), F.lit(since - dt.timedelta(days=1)).alias("order_purchase_timestamp"),
        *[(number % (i + 2)).cast("double").alias(name) for i, name in enumerate(L.FEATURES)])
    outcomes = spark.range(400).select(number.cast("string").alias("order_id"), (number % 4 == 0).cast("double").alias("late"))
    placed = features.withColumn("order_purchase_timestamp", F.lit(since))
    found = {int(r.order_id): r.late_probability for r in L.late_delivery_risk(features.unionByName(placed), outcomes, since).collect()}
    assert len(found) == 400
    assert min(p for n, p in found.items() if n % 4 == 0) > max(p for n, p in found.items() if n % 4 == 3)
