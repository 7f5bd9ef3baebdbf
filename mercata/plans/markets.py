"""Demand against supply per city, and how the revenue of each month became known."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercata.functions.dates import month_start, parse_month_end, utc_date
from mercata.plans.cohorts import DEFAULT_CUTOFF
from mercata.plans.facts import build_orders_with_payments
from mercata.sources.raw import RawTables


@F.pandas_udf(StringType())
def _plain_name(names: pd.Series) -> pd.Series:
    def plain(name: str | None) -> str | None:
        if name is None:
            return None
        letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
        return " ".join(letters.lower().split())
    return names.map(plain, na_action="ignore")


def with_city(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``city``: the name in lower case, without accents or superfluous white space.

    Each spelling is put in order once, however many rows have it.
    """
    spellings = rows.select(F.col(column).alias("spelling")).distinct().withColumn("city", _plain_name("spelling"))
    return rows.join(spellings, F.col(column).eqNullSafe(F.col("spelling")), "left").drop("spelling")


def city_market(orders: DataFrame, lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Customers, delivered orders, revenue, sellers and locally served orders of each city.

    ``orders`` are order facts; those that aren't delivered or have no buyer account don't count.
    An order is served locally if a seller of one of its lines is in the buyer's city.
    """
    delivered = with_city(orders.where("order_status = 'delivered' AND customer_state IS NOT NULL").select(
        "order_id", "customer_unique_id", "total_payment_value", F.col("customer_state").alias("state"), "customer_city"), "customer_city")
    placed = with_city(sellers.select("seller_id", F.col("seller_state").alias("state"), "seller_city"), "seller_city")
    local = lines.select("order_id", "seller_id").distinct().join(placed, "seller_id").select(
        "order_id", "state", "city", F.lit(True).alias("is_local")).distinct()
    demand = delivered.join(local, ["order_id", "state", "city"], "left").groupBy("state", "city").agg(
        F.countDistinct("customer_unique_id").alias("customers"), F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("total_payment_value").alias("delivered_revenue"), F.count("is_local").alias("local_orders"))
    supply = placed.groupBy("state", "city").agg(F.count(F.lit(1)).alias("sellers"))

    def count(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0)).alias(name)

    return demand.join(supply, ["state", "city"], "full_outer").select(
        "state", "city", count("customers"), count("delivered_orders"), "delivered_revenue", count("sellers"), count("local_orders"))


def revenue_as_known(orders: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Delivered orders and revenue of each purchase month as they stood at every later month end up to ``cutoff``.

    An order counts from its delivery on.  ``order_share`` relates the orders to all that are
    delivered by now, so it shows how complete a month was when it was so young.
    """
    cutoff = parse_month_end(cutoff)
    month = month_start("order_purchase_date")
    delivered = orders.where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL").select(
        month.alias("order_month"), F.greatest(month, month_start(utc_date("order_delivered_customer_date"))).alias("known"),
        "total_payment_value").where(F.col("order_month") <= F.lit(cutoff))
    added = delivered.groupBy("order_month", "known").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_payment_value").alias("revenue"))
    # from here on there is one row per pair of months
    grid = added.groupBy("order_month").agg(F.sum("orders").alias("all_orders")).withColumn("known", F.explode(F.sequence(
        "order_month", F.lit(cutoff.replace(day=1)), F.expr("INTERVAL 1 MONTH"))))
    so_far = Window.partitionBy("order_month").orderBy("known")
    return grid.join(added, ["order_month", "known"], "left").select(
        "order_month", F.last_day("known").alias("known_at"),
        F.coalesce(F.sum("orders").over(so_far), F.lit(0)).alias("delivered_orders"),
        F.sum("revenue").over(so_far).alias("delivered_revenue"), "all_orders").withColumn(
        "order_share", F.col("delivered_orders") / F.col("all_orders")).drop("all_orders")


def run_city_market(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return city_market(build_orders_with_payments(raw), raw.order_lines, raw.merchants)


def run_revenue_as_known(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    parse_month_end(cutoff)
    return revenue_as_known(build_orders_with_payments(RawTables(spark, base_dir)), cutoff)
