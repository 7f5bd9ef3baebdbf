"""Customer activity, cohorts, retention and repeat behaviour, and the measures read from them.

Cohorts are assigned over the *full* history and only then cut at the cutoff,
so a late cutoff never reassigns a person to a later cohort.  "Delivered" is the
order's status today, not at the cutoff.

Scale notes:
* Qualifying orders are first reduced to one row per (person, month) with
  map-side partial aggregation, so after that step no person holds more rows
  than there are months, whatever their order volume.
* The cohort month is attached with a window partitioned by person over those
  bounded rows; retained counts and repeat behaviour are plain aggregates after
  it, with no join back.
* The retention grid (cohorts x months) has at most months^2 rows and is built
  from the per-cohort sizes with ``sequence`` + ``explode``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.dates import (
    followup_complete,
    month_diff,
    month_start,
    parse_date,
    parse_month_end,
)
from mercata.functions.numeric import safe_div
from mercata.functions.text import has_text
from mercata.plans.facts import build_order_header
from mercata.sources.raw import RawTables
from mercata.sources.tables import output_root, write_table

DEFAULT_CUTOFF = dt.date(2018, 8, 31)
MATRIX_AGES = 24

SINGLE = "Single-purchase"
SAME_MONTH = "Same-month repeat only"
CROSS_MONTH = "Cross-month repeat"
SEGMENTS = (SINGLE, SAME_MONTH, CROSS_MONTH)


def qualifying_orders(facts: DataFrame) -> DataFrame:
    """Delivered orders (status exactly 'delivered') of a non-blank person with a purchase date."""
    return facts.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_date").isNotNull()
        & has_text("customer_unique_id")
    )


def customer_monthly_activity(facts: DataFrame) -> DataFrame:
    """Distinct delivered orders per (person, purchase month).

    Order facts hold one row per order (order ids are unique), so a row count is
    the distinct order count and needs no distinct-aggregate expansion.
    """
    return (
        qualifying_orders(facts)
        .withColumn("activity_month", month_start("order_purchase_date"))
        .groupBy("customer_unique_id", "activity_month")
        .agg(F.count(F.lit(1)).alias("delivered_order_count"))
    )


def with_cohort(activity: DataFrame) -> DataFrame:
    """Attach each person's cohort month (earliest activity month over full history)."""
    person = Window.partitionBy("customer_unique_id")
    return activity.withColumn("cohort_month", F.min("activity_month").over(person))


def customer_cohorts(activity: DataFrame) -> DataFrame:
    """One row per person: cohort month, lifetime delivered orders and active months.

    Activity has one row per (person, month), so its row count per person is the
    number of distinct active months.
    """
    return activity.groupBy("customer_unique_id").agg(
        F.min("activity_month").alias("cohort_month"),
        F.sum("delivered_order_count").cast("long").alias("total_delivered_orders"),
        F.count(F.lit(1)).alias("active_month_count"),
    )


def retained_customers(activity: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Active persons by cohort month and activity month, both up to the cutoff."""
    cutoff = parse_month_end(cutoff)
    tagged = with_cohort(activity).where(F.col("cohort_month") <= F.lit(cutoff))
    return (
        tagged.where(F.col("activity_month") <= F.lit(cutoff))
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("retained_customers"))
    )


def retention_grid(retained: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Dense cohort x month grid to the cutoff from the counts of ``retained_customers``.

    Every member is active in their cohort month, so a cohort's size is its
    retained count at age 0: sizes and retained counts come from one
    aggregation of the activity (one scan, one shuffle), not two.
    """
    cutoff_month = parse_month_end(cutoff).replace(day=1)
    # The size is spread over the cohort's (few, aggregated) rows by a window, so
    # the age-0 filter stays above the aggregation and both uses share its exchange.
    at_start = F.when(F.col("activity_month") == F.col("cohort_month"), F.col("retained_customers"))
    sizes = (
        retained.withColumn("cohort_size", F.max(at_start).over(Window.partitionBy("cohort_month")))
        .where(F.col("activity_month") == F.col("cohort_month"))
        .select("cohort_month", "cohort_size")
    )
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(
            F.col("cohort_month"), F.lit(cutoff_month), F.expr("INTERVAL 1 MONTH")
        )).alias("activity_month"),
    )
    return (
        grid.join(retained, ["cohort_month", "activity_month"], "left")
        .select(
            "cohort_month",
            "activity_month",
            month_diff("activity_month", "cohort_month").alias("months_since_first_purchase"),
            "cohort_size",
            F.coalesce(F.col("retained_customers"), F.lit(0)).alias("retained_customers"),
        )
        .withColumn("retention_rate", safe_div("retained_customers", "cohort_size"))
    )


def cohort_retention(activity: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Dense cohort x month grid to the cutoff with size, retained persons and rate.

    Refuses a cutoff that is not a month end before anything is planned.
    """
    return retention_grid(retained_customers(activity, cutoff), cutoff)


def repeat_behavior(activity: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Per-person repeat purchase behaviour through the cutoff.

    ``has_returned_within_3_months`` is NULL (unknown), never false, while the
    three-month follow-up is incomplete.
    """
    cutoff = parse_month_end(cutoff)
    tagged = (
        with_cohort(activity)
        .where(F.col("cohort_month") <= F.lit(cutoff))
        .where(F.col("activity_month") <= F.lit(cutoff))
        .withColumn("age", month_diff("activity_month", "cohort_month"))
    )
    per_person = tagged.groupBy("customer_unique_id").agg(
        F.min("cohort_month").alias("cohort_month"),
        F.sum("delivered_order_count").cast("long").alias("total_delivered_orders_through_cutoff"),
        F.count(F.lit(1)).alias("active_month_count_through_cutoff"),
        F.max(F.col("age").between(1, 3)).alias("any_return_1_to_3"),
        F.min(F.when(F.col("age") > 0, F.col("age"))).alias("first_return_month_age"),
    )
    orders = F.col("total_delivered_orders_through_cutoff")
    months = F.col("active_month_count_through_cutoff")
    complete = followup_complete("cohort_month", 3, cutoff)
    return per_person.select(
        "customer_unique_id",
        "cohort_month",
        "total_delivered_orders_through_cutoff",
        "active_month_count_through_cutoff",
        (orders >= 2).alias("is_repeat_purchaser"),
        (months >= 2).alias("has_returned_later_month"),
        F.when(complete, F.col("any_return_1_to_3")).alias("has_returned_within_3_months"),
        "first_return_month_age",
        complete.alias("has_complete_3_month_followup"),
        F.when(months >= 2, F.lit(CROSS_MONTH))
        .when(orders >= 2, F.lit(SAME_MONTH))
        .otherwise(F.lit(SINGLE))
        .alias("customer_segment"),
    )


# --- measures over the marts (dashboard readings) ------------------------------------------


def retention_matrix(retention: DataFrame, ages: int = MATRIX_AGES) -> DataFrame:
    """One row per cohort, one ``age_k`` column per month of age; NULL where unobservable."""
    age = F.col("months_since_first_purchase")
    cells = [
        F.max(F.when(age == k, F.col("retention_rate"))).alias(f"age_{k}") for k in range(ages)
    ]
    return retention.groupBy("cohort_month").agg(F.max("cohort_size").alias("cohort_size"), *cells)


def retention_band(rate, age) -> F.Column:
    """Display band of a retention cell; the first matching rule wins."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    age = F.col(age) if isinstance(age, str) else age
    return (
        F.when(rate.isNull(), F.lit(None).cast("string"))
        .when(age == 0, F.lit("baseline"))
        .when(rate >= 0.02, F.lit("strong"))
        .when(rate >= 0.01, F.lit("medium"))
        .when(rate >= 0.005, F.lit("low"))
        .when(rate > 0, F.lit("minimal"))
        .otherwise(F.lit("none"))
    )


def retention_bands(retention: DataFrame) -> DataFrame:
    return retention.select(
        "cohort_month", "activity_month", "retention_rate",
        retention_band("retention_rate", "months_since_first_purchase").alias("band"),
    )


def cohort_summary_measures(retention: DataFrame, lo=dt.date(2017, 1, 1), hi=dt.date(2018, 6, 1)) -> DataFrame:
    """Total cohort customers and weighted M1-M3 retention over cohorts in [lo, hi).

    Only cohorts observed at age k enter the age-k ratio.  Each cohort's size is
    counted once (at age 0, which every cohort has).
    """
    lo, hi = parse_date(lo), parse_date(hi)
    rows = retention.where((F.col("cohort_month") >= F.lit(lo)) & (F.col("cohort_month") < F.lit(hi)))
    age = F.col("months_since_first_purchase")

    def weighted(k):
        return safe_div(
            F.sum(F.when(age == k, F.col("retained_customers"))),
            F.sum(F.when(age == k, F.col("cohort_size"))),
        ).alias(f"retention_m{k}")

    return rows.agg(
        F.coalesce(F.sum(F.when(age == 0, F.col("cohort_size"))), F.lit(0)).cast("long")
        .alias("cohort_customers"),
        weighted(1), weighted(2), weighted(3),
    )


def cohort_size_selection(retention: DataFrame, cohorts=None, ages=None) -> DataFrame:
    """Single-value readings for a selection of cohorts and ages.

    ``cohort_size`` only when exactly one cohort is selected, ``cohort_retention``
    only when exactly one age is; ``cohort_customers`` sums each cohort's size once.
    """
    rows = retention
    if cohorts is not None:
        rows = rows.where(F.col("cohort_month").isin([parse_date(c) for c in cohorts]))
    if ages is not None:
        rows = rows.where(F.col("months_since_first_purchase").isin([int(a) for a in ages]))
    per_cohort = rows.groupBy("cohort_month").agg(
        F.max("cohort_size").alias("size"),
        F.sum("retained_customers").alias("retained"),
        F.sum("cohort_size").alias("size_sum"),
        F.min("months_since_first_purchase").alias("min_age"),
        F.max("months_since_first_purchase").alias("max_age"),
    )
    one_age = F.min("min_age") == F.max("max_age")
    return per_cohort.agg(
        F.when(F.count(F.lit(1)) == 1, F.max("size")).alias("cohort_size"),
        F.when(one_age, safe_div(F.sum("retained"), F.sum("size_sum"))).alias("cohort_retention"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("cohort_customers"),
    )


def _selected(behavior: DataFrame, cohort_months) -> DataFrame:
    if cohort_months is None:
        return behavior
    return behavior.join(
        behavior.sparkSession.createDataFrame([(parse_date(m),) for m in cohort_months], "cohort_month date"),
        "cohort_month",
        "left_semi",
    )


def segment_counts(behavior: DataFrame, cohort_months=None) -> DataFrame:
    """Persons per segment (all three segments always present) and share of all."""
    rows = _selected(behavior, cohort_months)
    counts = rows.agg(*[
        F.count_if(F.col("customer_segment") == s).alias(f"n{i}") for i, s in enumerate(SEGMENTS)
    ])
    total = sum((F.col(f"n{i}") for i in range(len(SEGMENTS))), F.lit(0))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(s).alias("customer_segment"), F.col(f"n{i}").alias("customers"))
        for i, s in enumerate(SEGMENTS)
    ])).alias("seg")
    return counts.select(stacked, total.alias("total")).select(
        "seg.customer_segment", "seg.customers", safe_div("seg.customers", "total").alias("share"),
    )


def three_month_return(behavior: DataFrame, cohort_months=None) -> DataFrame:
    """Three-month return per cohort plus an all-cohorts row (cohort_month NULL)."""
    rows = _selected(behavior, cohort_months)
    result = rows.rollup("cohort_month").agg(
        F.count_if(F.col("has_complete_3_month_followup")).alias("complete_followup_customers"),
        F.count_if(F.col("has_returned_within_3_months")).alias("returners"),
    )
    return result.select(
        "cohort_month", "complete_followup_customers", "returners",
        safe_div("returners", "complete_followup_customers").alias("return_rate"),
    )


# --- jobs over a raw folder ----------------------------------------------------------------


def build_activity(raw: RawTables) -> DataFrame:
    return customer_monthly_activity(build_order_header(raw))


def run_customer_monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_activity(RawTables(spark, base_dir))


def run_customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohorts(build_activity(RawTables(spark, base_dir)))


def run_cohort_retention(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF,
                         out_dir: str | None = None) -> DataFrame:
    """Build the retention grid, write it as a new published version and return it."""
    retention = cohort_retention(build_activity(RawTables(spark, base_dir)), cutoff)
    return write_table(retention, output_root(spark, out_dir), "cohort_retention")


def run_repeat_behavior(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF,
                        out_dir: str | None = None) -> DataFrame:
    """Build the repeat-behaviour table, write it as a new published version and return it."""
    behavior = repeat_behavior(build_activity(RawTables(spark, base_dir)), cutoff)
    return write_table(behavior, output_root(spark, out_dir), "repeat_behavior")


def _retention(spark, base_dir, cutoff=DEFAULT_CUTOFF):
    return cohort_retention(build_activity(RawTables(spark, base_dir)), cutoff)


def _behavior(spark, base_dir, cutoff=DEFAULT_CUTOFF):
    return repeat_behavior(build_activity(RawTables(spark, base_dir)), cutoff)


def run_retention_matrix(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    retention = _retention(spark, base_dir, cutoff)
    if parse_date(cutoff) <= DEFAULT_CUTOFF:
        return retention_matrix(retention)
    oldest = retention.agg(F.max("months_since_first_purchase")).first()[0] or 0
    return retention_matrix(retention, max(MATRIX_AGES, oldest + 1))


def run_retention_bands(spark: SparkSession, base_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return retention_bands(_retention(spark, base_dir, cutoff))


def run_cohort_summary_measures(spark: SparkSession, base_dir: str, lo=dt.date(2017, 1, 1),
                                hi=dt.date(2018, 6, 1)) -> DataFrame:
    return cohort_summary_measures(_retention(spark, base_dir), lo, hi)


def run_cohort_size_selection(spark: SparkSession, base_dir: str, cohorts=None, ages=None) -> DataFrame:
    return cohort_size_selection(_retention(spark, base_dir), cohorts, ages)


def run_segment_counts(spark: SparkSession, base_dir: str, cohort_months=None) -> DataFrame:
    return segment_counts(_behavior(spark, base_dir), cohort_months)


def run_three_month_return(spark: SparkSession, base_dir: str, cohort_months=None) -> DataFrame:
    return three_month_return(_behavior(spark, base_dir), cohort_months)
