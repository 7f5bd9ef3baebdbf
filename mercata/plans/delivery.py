"""Delivery and revenue measures over the order facts (dashboard pages).

All measures of a page are computed in one aggregate pass with conditional
aggregates; every grouping here (state, month, status label, delivery-day value)
is low-cardinality, so partial aggregation collapses each input partition to a
few rows before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.dates import month_start, parse_date
from mercata.functions.numeric import safe_div
from mercata.operators.topn import top_n
from mercata.plans.facts import build_order_header, build_order_timings, build_orders_with_payments
from mercata.sources.raw import RawTables


def _delivered():
    return F.col("order_status") == "delivered"


def _late():
    return _delivered() & (F.col("delivery_delay_days") > 0)


def _delivery_measures():
    return [
        F.avg(F.when(_delivered(), F.col("delivery_days"))).alias("avg_delivery_days"),
        safe_div(
            F.count_if(_late()),
            F.count_if(_delivered() & F.col("delivery_delay_days").isNotNull()),
        ).alias("late_delivery_rate"),
    ]


def delivery_by_state(facts: DataFrame) -> DataFrame:
    """Per customer state (NULL state is its own row): delivery and revenue measures."""
    measures = facts.groupBy("customer_state").agg(
        *_delivery_measures(),
        F.sum(F.when(_delivered(), F.col("total_payment_value"))).alias("delivered_revenue"),
        F.count_if(_delivered()).alias("delivered_orders"),
        F.avg(F.when(_late(), F.col("delivery_delay_days"))).alias("avg_late_delay_days"),
        F.countDistinct("customer_unique_id").alias("distinct_customers"),
    )
    return measures.select(
        "customer_state", "avg_delivery_days", "late_delivery_rate", "delivered_revenue",
        "delivered_orders",
        safe_div("delivered_revenue", "delivered_orders").alias("delivered_aov"),
        "avg_late_delay_days", "distinct_customers",
    )


def delivery_by_month(facts: DataFrame, lo=dt.date(2017, 1, 1), hi=dt.date(2018, 9, 1)) -> DataFrame:
    """Per purchase month with lo <= purchase date < hi."""
    lo, hi = parse_date(lo), parse_date(hi)
    rows = facts.where((F.col("order_purchase_date") >= F.lit(lo)) & (F.col("order_purchase_date") < F.lit(hi)))
    return rows.groupBy(month_start("order_purchase_date").alias("order_month")).agg(
        *_delivery_measures(),
        F.count_if(_delivered()).alias("delivered_orders"),
        F.avg(F.when(_late(), F.col("delivery_delay_days"))).alias("avg_late_delay_days"),
    )


def delivery_status(facts: DataFrame) -> F.Column:
    """'Not Delivered' (NULL status included), 'Unknown', 'Late' or 'On Time'."""
    return (
        F.when(~F.col("order_status").eqNullSafe("delivered"), F.lit("Not Delivered"))
        .when(F.col("delivery_delay_days").isNull(), F.lit("Unknown"))
        .when(F.col("delivery_delay_days") > 0, F.lit("Late"))
        .otherwise(F.lit("On Time"))
    )


def delivery_status_summary(facts: DataFrame) -> DataFrame:
    return facts.groupBy(delivery_status(facts).alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("order_count")
    )


def delivery_day_histogram(facts: DataFrame, below: int = 40) -> DataFrame:
    """Orders per whole delivery-day value (any status, negatives kept) below ``below``."""
    return (
        facts.where(F.col("delivery_days").isNotNull() & (F.col("delivery_days") < below))
        .groupBy("delivery_days")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )


def delivery_days_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    groups are summarised on the mappers; with ``accuracy`` 10 000 the rank
    error is at most 0.01 % of the group.
    """
    rows = facts.where(_delivered() & F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    ).select(
        "customer_state", "orders",
        F.col("q")[0].cast("long").alias("p50_days"),
        F.col("q")[1].cast("long").alias("p90_days"),
    )


def monthly_unique_customers_approx(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per (purchase month, state) with HyperLogLog++.

    Sketches merge map-side, so the cost is one small sketch per group and
    partition instead of a shuffle of every (group, person) pair.
    """
    return facts.groupBy(
        month_start("order_purchase_date").alias("order_month"), "customer_state"
    ).agg(F.approx_count_distinct("customer_unique_id", rsd).alias("approx_customers"))


# --- jobs over a raw folder ----------------------------------------------------------------


def run_delivery_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_by_state(build_orders_with_payments(RawTables(spark, base_dir)))


def run_delivery_by_month(spark: SparkSession, base_dir: str, lo=dt.date(2017, 1, 1),
                          hi=dt.date(2018, 9, 1)) -> DataFrame:
    return delivery_by_month(build_order_timings(RawTables(spark, base_dir)), lo, hi)


def run_top_states_by_late_rate(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return top_n(run_delivery_by_state(spark, base_dir), "customer_state", "late_delivery_rate", n)


def run_top_states_by_revenue(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return top_n(run_delivery_by_state(spark, base_dir), "customer_state", "delivered_revenue", n)


def run_top_states_by_orders(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return top_n(run_delivery_by_state(spark, base_dir), "customer_state", "delivered_orders", n)


def run_top_states_by_delivery_days(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return top_n(run_delivery_by_state(spark, base_dir), "customer_state", "avg_delivery_days", n)


def run_delivery_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_status_summary(build_order_timings(RawTables(spark, base_dir)))


def run_delivery_day_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_day_histogram(build_order_timings(RawTables(spark, base_dir)))


def run_delivery_days_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_days_quantiles(build_order_header(RawTables(spark, base_dir)))


def run_monthly_unique_customers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_unique_customers_approx(build_order_header(RawTables(spark, base_dir)))
