"""How likely a newly placed order is to arrive late.

A logistic regression learns from earlier orders what makes deliveries late, from what is
known when an order is placed: the days promised, the season, its lines, their weight and
whether a seller is in the buyer's state.  An outcome counts as known only if the order was due
``FOLLOW_UP_DAYS`` before the learning ends: of more recent orders the quick deliveries are
known already and the late ones are not, so they would look better than they are.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.dates import utc_date, whole_days_between
from mercata.plans.facts import distinct_by_order
from mercata.session import cut_lineage
from mercata.sources.raw import RawTables

DEFAULT_FROM = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc)
FOLLOW_UP_DAYS = 30
FEATURES = ["promised_days", "promised_days_squared", "season_sin", "season_cos", "lines", "sellers", "weight", "is_near", "is_known"]


def known_at_purchase(raw: RawTables) -> DataFrame:
    """One row per order with the features of the model; status and later dates have no part in them."""
    sellers = raw.merchants.select("seller_id", "seller_state")
    lines = distinct_by_order(raw.order_lines).join(raw.catalog_products.select("product_id", "product_weight_g"), "product_id", "left").join(
        sellers, "seller_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.size(F.collect_set("seller_id")).alias("sellers"),
        F.sum("product_weight_g").alias("grams"), F.collect_set("seller_state").alias("from_states"))
    orders = raw.shop_orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date").join(
        raw.buyer_accounts.select("customer_id", "customer_state"), "customer_id", "left").join(lines, "order_id", "left")
    promised = F.datediff(utc_date("order_estimated_delivery_date"), utc_date("order_purchase_timestamp")) / 10
    season = 2 * math.pi * F.dayofyear(utc_date("order_purchase_timestamp")) / 366
    near = F.array_contains("from_states", F.col("customer_state"))
    features = {
        "promised_days": promised, "promised_days_squared": promised * promised, "season_sin": F.sin(season), "season_cos": F.cos(season),
        "lines": F.col("lines"), "sellers": F.col("sellers"), "weight": F.log1p(F.greatest(F.col("grams"), F.lit(0.0))),
        "is_near": near.cast("double"), "is_known": F.col("lines").isNotNull().cast("double")}
    return orders.select("order_id", "order_purchase_timestamp", *[
        F.coalesce(value.cast("double"), F.lit(0.0)).alias(name) for name, value in features.items()])


def known_outcomes(orders: DataFrame, until: dt.datetime, follow_up_days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Orders (order_id, late) delivered before ``until`` and due some time before it."""
    due = F.col("order_estimated_delivery_date") < F.lit(until - dt.timedelta(days=follow_up_days))
    delivered = F.col("order_delivered_customer_date") < F.lit(until)
    late = whole_days_between("order_estimated_delivery_date", "order_delivered_customer_date") > 0
    return orders.where(due & delivered & (F.col("order_purchase_timestamp") < F.lit(until))).select(
        "order_id", late.cast("double").alias("late"))


def late_delivery_risk(features: DataFrame, outcomes: DataFrame, since: dt.datetime) -> DataFrame:
    """``late_probability`` of each order placed from ``since`` on.

    Without any known outcome it is one half, and where all are alike it is their share.
    """
    scored = features.where(F.col("order_purchase_timestamp") >= F.lit(since))
    known, share = outcomes.agg(F.count(F.lit(1)), F.avg("late")).first()
    if not known or share in (0, 1):
        return scored.select("order_id", F.lit(float(share) if known else 0.5).alias("late_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = cut_lineage(vectors.transform(features.join(outcomes, "order_id")).select("features", "late"))
    model = LogisticRegression(labelCol="late", regParam=1e-4).fit(examples)
    # Scored by its weights: the model holds on to the session, which can't always be sent to tasks.
    weights = model.coefficients.toArray().tolist()
    score = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights, strict=True)), F.lit(model.intercept))
    return scored.select("order_id", (1 / (1 + F.exp(-score))).alias("late_probability"))


def run_late_delivery_risk(spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_FROM) -> DataFrame:
    """Learn from the orders and deliveries before ``since`` and score all orders placed from then on."""
    raw = RawTables(spark, base_dir)
    return late_delivery_risk(known_at_purchase(raw), known_outcomes(raw.shop_orders, since), since)
