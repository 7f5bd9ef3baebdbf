"""Purchase calendar dimension and the delivered-revenue drill roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators.calendar import calendar, drill_rollup
from mercata.plans.facts import build_order_timings, with_payment_summary
from mercata.sources.raw import RawTables


def purchase_calendar(facts: DataFrame) -> DataFrame:
    """Calendar days of the whole years spanned by the orders' UTC purchase dates."""
    return calendar(facts.select("order_purchase_date"), "order_purchase_date")


def revenue_calendar_rollup(facts: DataFrame) -> DataFrame:
    """Delivered revenue and orders by purchase date, with year, quarter, month and total subtotals.

    Orders are summed per day first, so the roll-up copies days, not orders.
    """
    days = facts.where(F.col("order_status") == "delivered").groupBy("order_purchase_date").agg(
        F.sum("total_payment_value").alias("delivered_revenue"),
        F.count(F.lit(1)).alias("delivered_orders"),
    )
    return drill_rollup(
        days, "order_purchase_date",
        F.sum("delivered_revenue").alias("delivered_revenue"),
        F.sum("delivered_orders").alias("delivered_orders"),
    )


def run_purchase_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return purchase_calendar(build_order_timings(RawTables(spark, base_dir)))


def run_revenue_calendar_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return revenue_calendar_rollup(with_payment_summary(build_order_timings(raw), raw.order_payments))
