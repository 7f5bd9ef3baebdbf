"""Per-person lifetime metrics and the customer-type summary.

A person is a ``customer_unique_id`` (one person may hold several per-order
accounts).  Aggregates run with map-side partial aggregation, so even a person
holding a large share of all orders is reduced on the mappers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.numeric import safe_div
from mercata.plans.facts import build_order_facts
from mercata.sources.raw import RawTables

REPEAT = "Repeat Customer"
ONE_TIME = "One-time Customer"


def customer_type(order_count) -> F.Column:
    """'Repeat Customer' for more than one order, else 'One-time Customer'."""
    count = F.col(order_count) if isinstance(order_count, str) else order_count
    return F.when(count > 1, F.lit(REPEAT)).otherwise(F.lit(ONE_TIME))


def customer_metrics(facts: DataFrame) -> DataFrame:
    """One row per person over all order statuses."""
    delivered = F.col("order_status") == "delivered"
    return (
        facts.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.min("order_purchase_date").alias("first_order_date"),
            F.max("order_purchase_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(delivered).alias("delivered_order_count"),
            F.count_if(F.col("total_payment_value").isNull()).alias("orders_missing_payment"),
            F.sum("total_payment_value").alias("total_spend"),
            F.avg("total_payment_value").alias("average_order_value"),
            F.sum("merchandise_value").alias("total_merchandise_value"),
            F.sum("freight_value").alias("total_freight_value"),
        )
        .withColumn("customer_type", customer_type("order_count"))
    )


def customer_type_summary(metrics: DataFrame) -> DataFrame:
    """Persons per customer type, with the overall repeat rate on every row.

    The window spans the (at most two) aggregated rows only.
    """
    per_type = metrics.groupBy("customer_type").agg(F.count(F.lit(1)).alias("customers"))
    everyone = Window.partitionBy()
    repeaters = F.sum(F.when(F.col("customer_type") == REPEAT, F.col("customers")).otherwise(0)).over(everyone)
    return per_type.withColumn(
        "repeat_customer_rate", safe_div(repeaters, F.sum("customers").over(everyone))
    )


def customer_address_history(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each person's addresses as periods from one order to the next order with another address.

    Of orders placed at the same moment the one with the greatest id counts.  Orders
    that repeat the address of the one before are dropped within each month first, so
    a person with very many orders is spread over tasks and few rows meet at the end.
    """
    address = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    placed = (
        orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("valid_from"))
        .join(accounts.select("customer_id", "customer_unique_id", *address), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .withColumn("month", F.date_trunc("month", "valid_from"))
        .repartition("customer_unique_id", "month")
        .groupBy("customer_unique_id", "month", "valid_from")
        .agg(F.max(F.struct("order_id", F.struct(*address).alias("address"))).alias("last"))
        .select("customer_unique_id", "month", "valid_from", "last.address")
    )

    def changes(rows: DataFrame, *key: str) -> DataFrame:
        before = F.lag("address").over(Window.partitionBy(*key).orderBy("valid_from"))
        return rows.withColumn("before", before).where(~F.col("address").eqNullSafe(F.col("before"))).drop("before")

    periods = changes(changes(placed, "customer_unique_id", "month"), "customer_unique_id")
    following = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("valid_from"))
    return periods.select("customer_unique_id", "valid_from", following.alias("valid_to"), "address.*")


def run_customer_address_history(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return customer_address_history(raw.shop_orders, raw.buyer_accounts)


def run_customer_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_metrics(build_order_facts(RawTables(spark, base_dir)))


def run_customer_type_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_type_summary(run_customer_metrics(spark, base_dir))
