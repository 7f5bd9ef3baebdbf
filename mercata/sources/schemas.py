"""Declared schemas of the raw tables the jobs receive.

Names and types are part of the interface: a raw file whose columns or types
differ is refused before anything is written.  Zip prefixes are strings so that
leading zeros survive; the product columns keep their source spelling
(``..._lenght``) and are renamed only in the product dimension.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()

RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", T), ("order_approved_at", T),
        ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T),
    ),
    "buyer_accounts": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", T), ("price", D), ("freight_value", D),
    ),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ),
    "catalog_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "merchants": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S),
    ),
    "fx_landing": _schema(("ingested_at", T), ("source", S), ("payload", S)),
    "exposures": _schema(("experiment_id", S), ("user_id", S), ("variant", S), ("converted", D)),
    "exposed_users": _schema(("user_id", S), ("platform", S), ("country", S)),
    "arm_plans": _schema(("experiment_id", S), ("variant", S), ("expected_share", D)),
    "experiment_economics": _schema(
        ("experiment_id", S), ("exposed_users", L), ("value_per_conversion", D),
        ("implementation_cost", D), ("ongoing_costs", D), ("currency", S),
    ),
    "guardrail_readings": _schema(
        ("experiment_id", S), ("guardrail_metric", S), ("direction", S), ("control_value", D),
        ("treatment_value", D), ("max_tolerable_deterioration", D), ("unit", S),
        ("metric_definition", S), ("data_availability", S),
    ),
    "commentaries": _schema(
        ("commentary_id", L), ("order_month", DateType()), ("generated_at", T),
        ("headline", S), ("summary", S), ("key_observations", ArrayType(S)), ("watchout", S),
    ),
}

# The six marketplace tables the warehouse is built from.
MARKETPLACE_TABLES = (
    "shop_orders", "buyer_accounts", "order_lines", "order_payments", "catalog_products", "merchants",
)

# Schema of the daily FX rate table (all columns required).
FX_RATES_SCHEMA = StructType([
    StructField("rate_date", DateType(), False),
    StructField("base_currency", S, False),
    StructField("target_currency", S, False),
    StructField("rate", D, False),
    StructField("ingested_at", T, False),
    StructField("source", S, False),
])

#: The order fact table: an order with its buyer, delivery timings, and line and payment summaries.
ORDER_FACTS_SCHEMA = _schema(
    ("order_id", S), ("customer_id", S), ("customer_unique_id", S), ("customer_city", S), ("customer_state", S),
    ("order_status", S), ("order_purchase_timestamp", T), ("order_approved_at", T), ("order_delivered_carrier_date", T),
    ("order_delivered_customer_date", T), ("order_estimated_delivery_date", T), ("order_purchase_date", DateType()),
    ("delivery_days", L), ("delivery_delay_days", L), ("item_count", L), ("distinct_product_count", L),
    ("distinct_seller_count", L), ("merchandise_value", D), ("freight_value", D), ("total_item_value", D),
    ("total_payment_value", D), ("payment_record_count", L), ("max_payment_installments", L),
    ("payment_type_count", L), ("primary_payment_type", S), ("payment_item_difference", D),
)
