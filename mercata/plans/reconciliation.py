"""Where orders, payments, sellers and exchange rates disagree or must be brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.dates import month_start
from mercata.functions.numeric import round_half_away, safe_div
from mercata.plans.facts import (
    order_item_summary,
    order_payment_summary,
    with_payment_summary,
    with_summaries,
    with_timings,
)
from mercata.plans.fx import rates_to_append, valid_fetches
from mercata.sources.raw import RawTables


def payment_reconciliation(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and outcome of comparing payments with line totals.

    ``orders`` carries the purchase date and the line and payment summaries.
    """
    difference = round_half_away("payment_item_difference", 2)
    outcome = (
        F.when(F.col("total_payment_value").isNull(), F.lit("no payment"))
        .when(F.col("total_item_value").isNull(), F.lit("no item total"))
        .when(difference == 0, F.lit("matched"))
        .when(difference > 0, F.lit("overpaid"))
        .otherwise(F.lit("underpaid"))
    )
    return (
        orders.groupBy(month_start("order_purchase_date").alias("order_month"), outcome.alias("outcome"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_payment_value").alias("payment_value"),
            F.sum("total_item_value").alias("item_value"),
            F.sum("payment_item_difference").alias("difference"),
        )
        .withColumn("difference", round_half_away("difference", 2))
    )


def seller_fulfilment(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Late handovers to the carrier and late deliveries per seller, over delivered orders.

    ``orders`` carries the delivery timings.  A handover is late when it came after the
    shipping limit of any of the seller's lines in the order; a missing date is never late.
    """
    delivered = orders.where(F.col("order_status") == "delivered").select(
        "order_id", "order_delivered_carrier_date", "delivery_delay_days")
    limits = lines.repartition("order_id").groupBy("order_id", "seller_id").agg(
        F.min("shipping_limit_date").alias("first_limit"))
    late_handover = F.col("order_delivered_carrier_date") > F.col("first_limit")
    late_delivery = F.col("delivery_delay_days") > 0
    return (
        limits.join(delivered, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(late_handover).alias("late_handover_orders"),
            safe_div(F.count_if(late_handover), F.count("order_delivered_carrier_date")).alias("late_handover_rate"),
            F.count_if(late_delivery).alias("late_delivery_orders"),
            F.count_if(late_handover & late_delivery).alias("late_both_orders"),
        )
    )


def euro_rates(rates: DataFrame) -> DataFrame:
    """Usable rates from euros to reais, one per date."""
    rate = F.col("rate")
    usable = F.col("rate_date").isNotNull() & (rate > 0) & (rate < float("inf"))
    pair = (F.col("base_currency") == "EUR") & (F.col("target_currency") == "BRL")
    return rates.where(pair & usable).select("rate_date", "rate")


def monthly_revenue_in_euro(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Delivered revenue per purchase month, in reais and at the latest rate known on each purchase date.

    Orders are summed per day before a rate is looked up, so the window that carries
    rates forward holds one row per calendar day, however many orders there are.
    """
    days = orders.where(F.col("order_status") == "delivered").groupBy("order_purchase_date").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("total_payment_value").alias("revenue"),
        F.count("total_payment_value").alias("paid_orders"),
    )
    timeline = days.join(rates, F.col("order_purchase_date") == F.col("rate_date"), "full_outer")
    by_day = Window.orderBy(F.coalesce("order_purchase_date", "rate_date"))
    in_force = timeline.withColumn("rate", F.last("rate", ignorenulls=True).over(by_day))
    return (
        in_force.where(F.col("delivered_orders").isNotNull())
        .groupBy(month_start("order_purchase_date").alias("order_month"))
        .agg(
            F.sum("delivered_orders").alias("delivered_orders"),
            F.sum("revenue").alias("delivered_revenue"),
            F.sum(F.col("revenue") / F.col("rate")).alias("delivered_revenue_eur"),
            F.sum(F.when(F.col("rate").isNull(), F.col("paid_orders")).otherwise(0)).alias("unconverted_orders"),
        )
    )


def run_payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How payments compare with line totals per purchase month."""
    raw = RawTables(spark, base_dir)
    return payment_reconciliation(with_summaries(
        with_timings(raw.shop_orders), order_item_summary(raw.order_lines), order_payment_summary(raw.order_payments)))


def run_seller_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late handovers and late deliveries per seller."""
    raw = RawTables(spark, base_dir)
    return seller_fulfilment(with_timings(raw.shop_orders), raw.order_lines)


def run_monthly_revenue_in_euro(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly delivered revenue converted with the landed exchange rates."""
    raw = RawTables(spark, base_dir)
    rates = euro_rates(rates_to_append(valid_fetches(raw.fx_landing), None))
    return monthly_revenue_in_euro(with_payment_summary(with_timings(raw.shop_orders), raw.order_payments), rates)
