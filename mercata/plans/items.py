"""Delivered order-line measures per product category and per seller state.

Lines are joined to the (small) product or seller dimension and then aggregated
per group.  The seller join is where skew lives: one seller may own a large
share of all lines.  The join is a plain equi-join, so AQE broadcasts the
dimension when its measured size is small and otherwise splits the hot seller's
partition (skew join); the distinct counts afterwards run as partial
aggregates on (group, value) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.numeric import safe_div
from mercata.operators.topn import top_n
from mercata.plans.facts import build_order_item_facts, distinct_by_order, product_dimension, seller_dimension
from mercata.sources.raw import RawTables

MEASURE_COLUMNS = [
    "merchandise_value", "freight_value", "item_total_value", "item_rows", "distinct_orders",
    "distinct_customers", "distinct_products", "distinct_sellers", "avg_item_price", "freight_share",
]


def delivered_lines(item_facts: DataFrame) -> DataFrame:
    return item_facts.where(F.col("order_status") == "delivered")


def item_measures(lines: DataFrame, by: str) -> DataFrame:
    """Money sums, row and distinct counts, average price and freight share per ``by``."""
    measures = lines.groupBy(by).agg(
        F.sum("price").alias("merchandise_value"),
        F.sum("freight_value").alias("freight_value"),
        F.sum("item_total_value").alias("item_total_value"),
        F.count(F.lit(1)).alias("item_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("customer_unique_id").alias("distinct_customers"),
        F.countDistinct("product_id").alias("distinct_products"),
        F.countDistinct("seller_id").alias("distinct_sellers"),
    )
    return measures.select(
        by, "merchandise_value", "freight_value", "item_total_value", "item_rows", "distinct_orders",
        "distinct_customers", "distinct_products", "distinct_sellers",
        safe_div("merchandise_value", "item_rows").alias("avg_item_price"),
        safe_div("freight_value", "item_total_value").alias("freight_share"),
    )


def lines_with_category(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    categories = product_dimension(products).select("product_id", "product_category_name")
    return delivered_lines(item_facts).join(categories, "product_id", "left")


def lines_with_seller_state(item_facts: DataFrame, sellers: DataFrame) -> DataFrame:
    states = seller_dimension(sellers).select("seller_id", "seller_state")
    return delivered_lines(item_facts).join(states, "seller_id", "left")


def category_item_measures(item_facts: DataFrame, products: DataFrame) -> DataFrame:
    return item_measures(lines_with_category(item_facts, products), "product_category_name")


def seller_state_item_measures(item_facts: DataFrame, sellers: DataFrame) -> DataFrame:
    return item_measures(lines_with_seller_state(item_facts, sellers), "seller_state")


def lines_of_delivered_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of delivered orders, for jobs that need no column of the order or its buyer."""
    delivered = orders.where(F.col("order_status") == "delivered").select("order_id")
    return lines.join(delivered, "order_id", "left_semi")


def category_merchandise(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Merchandise value of the distinct delivered lines per product category."""
    categories = product_dimension(products).select("product_id", "product_category_name")
    return (
        lines_of_delivered_orders(distinct_by_order(lines), orders)
        .join(categories, "product_id", "left")
        .groupBy("product_category_name")
        .agg(F.sum("price").alias("merchandise_value"))
    )


def active_filter_members(lines: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Categories and seller states with at least one delivered line, for selection lists.

    The lines are read once and reduced to distinct (product, seller) pairs before
    either name is looked up.
    """
    pairs = lines_of_delivered_orders(lines, orders).select("product_id", "seller_id").distinct()
    named = (
        pairs.join(product_dimension(products).select("product_id", "product_category_name"), "product_id", "left")
        .join(seller_dimension(sellers).select("seller_id", "seller_state"), "seller_id", "left")
        .select("product_category_name", "seller_state")
        .distinct()
    )
    members = F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("product_category_name").alias("member")),
        F.struct(F.lit("seller_state").alias("dimension"), F.col("seller_state").alias("member")),
    ))
    return named.select(members.alias("m")).select("m.*").where(F.col("member").isNotNull()).distinct()


# --- jobs over a raw folder ----------------------------------------------------------------


def run_category_item_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return category_item_measures(build_order_item_facts(raw), raw.catalog_products)


def run_seller_state_item_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return seller_state_item_measures(build_order_item_facts(raw), raw.merchants)


def run_top_categories_by_merchandise(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    raw = RawTables(spark, base_dir)
    totals = category_merchandise(raw.order_lines, raw.shop_orders, raw.catalog_products)
    return top_n(totals, "product_category_name", "merchandise_value", n)


def run_active_filter_members(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    return active_filter_members(raw.order_lines, raw.shop_orders, raw.catalog_products, raw.merchants)
