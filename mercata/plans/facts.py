"""Order and order-line facts, and the customer, product and seller dimensions.

Physical plan notes (100 TB scale):
* Exact repeats are removed and per-order aggregates computed with map-side
  partial aggregation before every shuffle, so a hot order, product or group of
  copied rows is reduced on the mappers instead of landing whole in one task.
* Both summaries are reduced to order grain *before* joining, so payments are
  never multiplied by lines.
* Dimension lookups are plain equi-joins: AQE turns them into broadcast joins
  when the measured side is small and splits skewed partitions otherwise; no
  side is force-broadcast without a size bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.dates import utc_date, whole_days_between
from mercata.sources.raw import RawTables
from mercata.sources.schemas import ORDER_FACTS_SCHEMA
from mercata.sources.tables import output_root, write_table

ORDER_FACT_COLUMNS = ORDER_FACTS_SCHEMA.fieldNames()

ITEM_FACT_COLUMNS = [
    "order_id", "order_item_id", "product_id", "seller_id", "customer_unique_id", "order_status",
    "order_purchase_timestamp", "shipping_limit_date", "price", "freight_value", "item_total_value",
]


def distinct_by_order(rows: DataFrame) -> DataFrame:
    """Drop exact repeated rows, partitioned by order so that summaries need no further shuffle."""
    return rows.repartition("order_id").dropDuplicates()


def order_item_summary(order_lines: DataFrame) -> DataFrame:
    """One row per order present in the lines: counts and money totals of its distinct lines."""
    lines = distinct_by_order(order_lines)
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.size(F.collect_set("product_id")).cast("long").alias("distinct_product_count"),
        F.size(F.collect_set("seller_id")).cast("long").alias("distinct_seller_count"),
        F.sum("price").alias("merchandise_value"),
        F.sum("freight_value").alias("freight_value"),
        F.sum(F.col("price") + F.col("freight_value")).alias("total_item_value"),
    )


def order_payment_summary(order_payments: DataFrame) -> DataFrame:
    """One row per order present in the payments: totals and the primary payment type.

    The primary type is that of the largest payment; ties go to the lowest
    ``payment_sequential`` and a NULL value ranks below every number (struct
    ordering puts NULL first).
    """
    payments = distinct_by_order(order_payments)
    largest = F.max(F.struct(
        F.col("payment_value"),
        (-F.col("payment_sequential")).alias("neg_sequential"),
        F.col("payment_type"),
    ))
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.count(F.lit(1)).alias("payment_record_count"),
        F.max("payment_installments").alias("max_payment_installments"),
        F.size(F.collect_set("payment_type")).cast("long").alias("payment_type_count"),
        largest["payment_type"].alias("primary_payment_type"),
    )


def with_timings(orders: DataFrame) -> DataFrame:
    """Orders with their UTC purchase date and delivery timings, for jobs that need no buyer."""
    return (
        orders.withColumn("order_purchase_date", utc_date("order_purchase_timestamp"))
        .withColumn("delivery_days",
                    whole_days_between("order_purchase_timestamp", "order_delivered_customer_date"))
        .withColumn("delivery_delay_days",
                    whole_days_between("order_estimated_delivery_date", "order_delivered_customer_date"))
    )


def order_header(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders with their buyer and the derived purchase date and delivery timings.

    This is the part of the order fact table that needs neither lines nor
    payments; jobs that only read these columns start here so that the line and
    payment inputs are never scanned.
    """
    buyer = accounts.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return with_timings(orders.join(buyer, "customer_id", "left"))


def with_payment_summary(header: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the per-order payment columns (NULL for orders without payments)."""
    return header.join(order_payment_summary(payments), "order_id", "left")


def with_summaries(orders: DataFrame, item_summary: DataFrame, payment_summary: DataFrame) -> DataFrame:
    """Add the per-order line and payment columns and their difference (NULL where an order has none)."""
    return (
        orders.join(item_summary, "order_id", "left")
        .join(payment_summary, "order_id", "left")
        .withColumn("payment_item_difference", F.col("total_payment_value") - F.col("total_item_value"))
    )


def order_facts(orders: DataFrame, accounts: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """The order fact table: one row per order with buyer, timings, line and payment summaries."""
    facts = with_summaries(order_header(orders, accounts), order_item_summary(lines), order_payment_summary(payments))
    return facts.select(*ORDER_FACT_COLUMNS)


def order_item_facts(lines: DataFrame, header: DataFrame) -> DataFrame:
    """The order-line fact table: distinct lines with their order's buyer, status and purchase time.

    ``header`` is the ``order_header`` or a table with its columns, such as the order facts.
    """
    facts = (
        distinct_by_order(lines)
        .join(header.select("order_id", "customer_unique_id", "order_status", "order_purchase_timestamp"), "order_id", "left")
        .withColumn("item_total_value", F.col("price") + F.col("freight_value"))
    )
    return facts.select(*ITEM_FACT_COLUMNS)


def customer_dimension(header: DataFrame) -> DataFrame:
    """One row per person with the account, city and state of their most recent order.

    ``header`` is the ``order_header`` or a table with its columns, such as the order facts.

    Latest = greatest purchase timestamp, ties to the greatest ``order_id``.  A
    ``max`` over a struct is a plain aggregate with map-side partial results, so
    a person with a huge number of orders is reduced on every mapper instead of
    being sorted inside one window task.
    """
    latest = F.max(F.struct(
        "order_purchase_timestamp", "order_id", "customer_id", "customer_city", "customer_state"
    )).alias("latest")
    return header.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(latest).select(
        "customer_unique_id",
        F.col("latest.customer_id").alias("latest_customer_id"),
        F.col("latest.customer_city").alias("customer_city"),
        F.col("latest.customer_state").alias("customer_state"),
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """Products with the source misspellings of two columns corrected; values untouched."""
    return products.withColumnsRenamed({
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length",
    }).select(
        "product_id", "product_category_name", "product_name_length", "product_description_length",
        "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
        "product_width_cm",
    )


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """Sellers as received: id, zip prefix (string), city as written, state."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


# --- builders over a raw folder -------------------------------------------------------------


def build_order_facts(raw: RawTables) -> DataFrame:
    return order_facts(raw.shop_orders, raw.buyer_accounts, raw.order_lines, raw.order_payments)


def build_order_timings(raw: RawTables) -> DataFrame:
    return with_timings(raw.shop_orders)


def build_order_header(raw: RawTables) -> DataFrame:
    return order_header(raw.shop_orders, raw.buyer_accounts)


def build_orders_with_payments(raw: RawTables) -> DataFrame:
    return with_payment_summary(build_order_header(raw), raw.order_payments)


def build_order_item_facts(raw: RawTables) -> DataFrame:
    return order_item_facts(raw.order_lines, build_order_header(raw))


def run_order_item_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-order line summary over the raw lines."""
    return order_item_summary(RawTables(spark, base_dir).order_lines)


def run_order_payment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-order payment summary over the raw payments."""
    return order_payment_summary(RawTables(spark, base_dir).order_payments)


def run_order_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the order fact table, write it as a new published version and return it."""
    facts = build_order_facts(RawTables(spark, base_dir))
    return write_table(facts, output_root(spark, out_dir), "order_facts")


def run_order_item_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the order-line fact table, write it as a new published version and return it."""
    facts = build_order_item_facts(RawTables(spark, base_dir))
    return write_table(facts, output_root(spark, out_dir), "order_item_facts")


def run_customer_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_dimension(build_order_header(RawTables(spark, base_dir)))


def run_product_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_dimension(RawTables(spark, base_dir).catalog_products)


def run_seller_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_dimension(RawTables(spark, base_dir).merchants)
