"""Active customers over rolling windows, answered from stored daily summaries.

A distinct count of the last 90 days can't be added up from daily counts, and counting it
anew for every day reads each order 90 times.  So one summary per purchase date and state is
stored: the number of orders and a sketch of the persons (HyperLogLog).  Sketches merge, and
a person who is in several counts once, so windows are put together from shorter windows that
may even overlap: 28 days from four weeks, 90 days from three times 28 and one more week.
The orders themselves are never read again, and a new day adds its own summaries only.

With the default precision, sketches are off by about 0.6 % (standard error), small counts
by less; one takes 32 KB at most.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.plans.facts import build_order_header
from mercata.session import cut_lineage
from mercata.sources.raw import RawTables
from mercata.sources.tables import output_root, write_table

SUMMARIES = "daily_customers"
#: Binary logarithm of the number of registers of a sketch.
PRECISION = 15

_KEY = ("as_of", "all_states", "customer_state")


def daily_customers(facts: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Orders and a sketch of their persons for each purchase date and state; orders without a person are left out."""
    known = facts.where("customer_unique_id is not null and order_purchase_date is not null")
    return known.groupBy("order_purchase_date", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("customer_unique_id", precision).alias("persons"))


def _merged(summaries: DataFrame, days_ago: Iterable[int]) -> DataFrame:
    """For every day, the summaries of the days so many days before it as one."""
    moved = summaries.withColumn("ago", F.explode(F.array(*map(F.lit, days_ago)))).withColumn("as_of", F.date_add("as_of", F.col("ago")))
    return moved.groupBy(*_KEY).agg(F.sum("orders").alias("orders"), F.hll_union_agg("persons").alias("persons"))


def active_customers_rolling(daily: DataFrame) -> DataFrame:
    """Orders and estimated distinct persons of the 7, 28 and 90 days up to each day, by state and over all states.

    One row for each day up to the latest purchase date whose window has an order; a NULL
    state is a state of its own, and ``all_states`` marks the rows over all of them.
    """
    by_state = daily.select(F.col("order_purchase_date").alias("as_of"), F.lit(False).alias("all_states"), "customer_state", "orders", "persons")
    total = by_state.groupBy("as_of").agg(F.sum("orders").alias("orders"), F.hll_union_agg("persons").alias("persons")).select(
        "as_of", F.lit(True).alias("all_states"), F.lit(None).cast("string").alias("customer_state"), "orders", "persons")
    days = by_state.unionByName(total)
    week = cut_lineage(_merged(days, range(7)))
    four_weeks = cut_lineage(_merged(week, range(0, 28, 7)))
    # days 83 to 89 make the 90 full; day 83 is in both parts, so its orders are taken off once
    twice = days.select(F.date_add("as_of", 83).alias("as_of"), "all_states", "customer_state", (-F.col("orders")).alias("orders"),
                        F.lit(None).cast("binary").alias("persons"))
    parts = [four_weeks.withColumn("as_of", F.date_add("as_of", shift)) for shift in (0, 28, 56)]
    parts += [week.withColumn("as_of", F.date_add("as_of", 83)), twice]
    ninety = parts[0]
    for part in parts[1:]:
        ninety = ninety.unionByName(part)
    last = daily.agg(F.max("order_purchase_date").alias("last"))
    windows = week.withColumn("window_days", F.lit(7).cast("long")).unionByName(
        four_weeks.withColumn("window_days", F.lit(28).cast("long"))).unionByName(
        _merged(ninety, [0]).withColumn("window_days", F.lit(90).cast("long")))
    return windows.join(F.broadcast(last), F.col("as_of") <= F.col("last")).select(
        "as_of", "window_days", "all_states", "customer_state", "orders", F.hll_sketch_estimate("persons").alias("approx_customers"))


def run_active_customers_rolling(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the daily summaries of all orders and answer every window from them."""
    daily = daily_customers(build_order_header(RawTables(spark, base_dir)))
    return active_customers_rolling(write_table(daily, output_root(spark, out_dir), SUMMARIES))
