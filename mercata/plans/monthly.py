"""Monthly revenue metrics, the reporting window, headline totals and the KPI payload.

The monthly aggregate reduces the order facts to one row per purchase month
with partial aggregation; only then does the previous-month LAG run, over a
single unpartitioned window whose input is one row per month (a few hundred
rows at most), never over fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.dates import first_of_month, month_start, parse_date
from mercata.functions.numeric import growth_pct, round_half_away, safe_div
from mercata.plans.facts import build_order_facts, build_orders_with_payments
from mercata.sources.raw import RawTables
from mercata.sources.tables import output_root, write_table

REPORTING_FROM = dt.date(2017, 1, 1)
REPORTING_TO = dt.date(2018, 8, 1)

MONTHLY_COLUMNS = [
    "order_month", "order_count", "delivered_order_count", "unique_customers", "delivered_revenue",
    "delivered_average_order_value", "delivered_merchandise_value", "delivered_freight_value",
    "previous_order_month", "previous_month_revenue", "previous_month_order_count",
    "revenue_growth_pct", "order_growth_pct",
]


def monthly_base(facts: DataFrame) -> DataFrame:
    """One row per purchase month: order counts, persons and delivered money."""
    delivered = F.col("order_status") == "delivered"

    def when_delivered(c):
        return F.when(delivered, F.col(c))

    return (
        facts.withColumn("order_month", month_start("order_purchase_date"))
        .groupBy("order_month")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_if(delivered).alias("delivered_order_count"),
            F.countDistinct("customer_unique_id").alias("unique_customers"),
            F.sum(when_delivered("total_payment_value")).alias("delivered_revenue"),
            F.avg(when_delivered("total_payment_value")).alias("delivered_average_order_value"),
            F.sum(when_delivered("merchandise_value")).alias("delivered_merchandise_value"),
            F.sum(when_delivered("freight_value")).alias("delivered_freight_value"),
        )
    )


def with_previous_month(monthly: DataFrame) -> DataFrame:
    """Add the previous row's month, revenue and orders, and month-over-month growth."""
    by_month = Window.orderBy("order_month")
    return (
        monthly.withColumn("previous_order_month", F.lag("order_month").over(by_month))
        .withColumn("previous_month_revenue", F.lag("delivered_revenue").over(by_month))
        .withColumn("previous_month_order_count", F.lag("order_count").over(by_month))
        .withColumn("revenue_growth_pct", growth_pct(
            "delivered_revenue", "previous_month_revenue", "order_month", "previous_order_month"))
        .withColumn("order_growth_pct", growth_pct(
            "order_count", "previous_month_order_count", "order_month", "previous_order_month"))
        .select(*MONTHLY_COLUMNS)
    )


def monthly_revenue_metrics(facts: DataFrame) -> DataFrame:
    return with_previous_month(monthly_base(facts))


def monthly_revenue_reporting(facts: DataFrame, lo=REPORTING_FROM, hi=REPORTING_TO) -> DataFrame:
    """Months in [lo, hi]; previous values are recomputed inside the window, so the
    first month has none.  The filter must come before the LAG."""
    return reporting_window(monthly_base(facts), lo, hi)


def reporting_window(months: DataFrame, lo=REPORTING_FROM, hi=REPORTING_TO) -> DataFrame:
    """The rows of ``monthly_revenue_reporting`` from those of ``monthly_base`` or ``monthly_revenue_metrics``."""
    lo, hi = parse_date(lo), parse_date(hi)
    return with_previous_month(months.where(F.col("order_month").between(F.lit(lo), F.lit(hi))))


def reporting_totals(facts: DataFrame, lo=REPORTING_FROM, hi=REPORTING_TO) -> DataFrame:
    """One row: delivered revenue and orders over the window, their ratio, and distinct persons.

    The sums over the window's months equal one aggregate over the window's
    orders, so a single pass computes all four values.
    """
    lo, hi = parse_date(lo), parse_date(hi)
    delivered = F.col("order_status") == "delivered"
    in_window = month_start("order_purchase_date").between(F.lit(lo), F.lit(hi))
    totals = facts.where(in_window).agg(
        F.sum(F.when(delivered, F.col("total_payment_value"))).alias("total_delivered_revenue"),
        F.count_if(delivered).alias("total_delivered_orders"),
        F.countDistinct("customer_unique_id").alias("distinct_customers"),
    )
    return totals.select(
        "total_delivered_revenue",
        "total_delivered_orders",
        safe_div("total_delivered_revenue", "total_delivered_orders").alias("delivered_aov"),
        "distinct_customers",
    )


KPI_ROUNDED = [
    "delivered_revenue", "delivered_average_order_value", "previous_month_revenue",
    "revenue_growth_pct", "order_growth_pct", "delivered_merchandise_value", "delivered_freight_value",
]
KPI_COLUMNS = [
    "order_month", "order_count", "delivered_order_count", "unique_customers", "delivered_revenue",
    "delivered_average_order_value", "previous_month_revenue", "revenue_growth_pct",
    "previous_month_order_count", "order_growth_pct", "delivered_merchandise_value",
    "delivered_freight_value",
]


def kpi_rows(reporting: DataFrame) -> DataFrame:
    """Every reporting month as a KPI row: ISO month text and money rounded to 2 places."""
    out = reporting.withColumn("order_month", F.date_format("order_month", "yyyy-MM-dd"))
    for c in KPI_ROUNDED:
        out = out.withColumn(c, round_half_away(c, 2))
    return out.select(*KPI_COLUMNS)


def kpi_payload(reporting: DataFrame, month=None) -> DataFrame:
    """The KPI row of ``month`` (any date in it) or of the latest month.

    Raises ``LookupError`` when there is no such row.  To know that, the row (one
    at most) is computed here, once, and returned as it is.
    """
    if month is not None:
        target = first_of_month(parse_date(month))
        picked = reporting.where(F.col("order_month") == F.lit(target))
    else:
        picked = reporting.orderBy(F.col("order_month").desc()).limit(1)
    kpis = kpi_rows(picked)
    row = kpis.first()
    if row is None:
        raise LookupError(f"no KPI row for month {month!r}")
    return reporting.sparkSession.createDataFrame([row], kpis.schema)


def run_monthly_revenue_metrics(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the monthly revenue table, write it as a new published version and return it."""
    metrics = monthly_revenue_metrics(build_order_facts(RawTables(spark, base_dir)))
    return write_table(metrics, output_root(spark, out_dir), "monthly_revenue_metrics")


def run_monthly_revenue_reporting(spark: SparkSession, base_dir: str, lo=REPORTING_FROM,
                                  hi=REPORTING_TO) -> DataFrame:
    return monthly_revenue_reporting(build_order_facts(RawTables(spark, base_dir)), lo, hi)


def run_reporting_totals(spark: SparkSession, base_dir: str, lo=REPORTING_FROM, hi=REPORTING_TO) -> DataFrame:
    return reporting_totals(build_orders_with_payments(RawTables(spark, base_dir)), lo, hi)


def run_kpi_payload(spark: SparkSession, base_dir: str, month=None) -> DataFrame:
    return kpi_payload(run_monthly_revenue_reporting(spark, base_dir), month)
