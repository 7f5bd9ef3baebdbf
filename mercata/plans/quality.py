"""Data-quality checks on the raw tables and the marts, stacked into one report.

Every check is an aggregate that counts offending rows, so a check costs one
scan (column-pruned) plus at most one shuffle, and a clean table still gives a
row with zero violations:

* not-null and accepted-value checks of one table run in a single pass
  (``count_if`` per column) and are unpivoted with ``stack``;
* uniqueness and reference checks of tables that share a key count the rows of
  each table per key value together, so each table's keys are shuffled once; the
  counts are partial on the mappers, so a product on a third of all lines becomes
  one row per mapper;
* mart checks recompute what the marts promise from an independent path
  (order-level dates instead of the monthly activity table) and compare the two
  null-safely with a full outer join on the person or cohort.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.dates import followup_complete, month_diff, month_start, parse_month_end
from mercata.plans import cohorts
from mercata.plans.experiments import ExperimentInputs, quarantine_rows
from mercata.plans.facts import build_order_header
from mercata.session import cut_lineage
from mercata.sources.raw import RawTables

REPORT_COLUMNS = ["check", "table_name", "column_name", "violations", "passed"]

# Columns that must never be NULL, per raw table.
NOT_NULL = {
    "shop_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp"],
    "buyer_accounts": ["customer_id", "customer_unique_id"],
    "order_lines": ["order_id", "order_item_id", "product_id", "seller_id"],
    "order_payments": ["order_id"],
}

# Primary keys of the raw tables: (table, key column).
UNIQUE = [
    ("shop_orders", "order_id"),
    ("buyer_accounts", "customer_id"),
    ("catalog_products", "product_id"),
    ("merchants", "seller_id"),
]

# References: (child table, column, parent table with the same column).
RELATIONSHIPS = [
    ("shop_orders", "customer_id", "buyer_accounts"),
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "product_id", "catalog_products"),
    ("order_lines", "seller_id", "merchants"),
    ("order_payments", "order_id", "shop_orders"),
]

# The order statuses the marketplace uses, compared exactly (case and spaces count).
ORDER_STATUSES = [
    "approved", "canceled", "created", "delivered", "invoiced", "processing", "shipped", "unavailable",
]
ACCEPTED_VALUES = {("shop_orders", "order_status"): ORDER_STATUSES}


def _report_row(check: str, table: str, column: str, violations: Column) -> list[Column]:
    return [F.lit(check).alias("check"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), violations.cast("long").alias("violations")]


def _with_passed(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.col("violations") == 0).select(*REPORT_COLUMNS)


def _stack(df: DataFrame, rows: list[tuple[str, str, str, str]]) -> DataFrame:
    """Unpivot one aggregated row into (check, table_name, column_name, violations) rows.

    ``rows`` holds (check, table, column, name of the aggregate column).
    """
    args = ", ".join(f"'{c}', '{t}', '{col}', `{agg}`" for c, t, col, agg in rows)
    return df.selectExpr(f"stack({len(rows)}, {args}) AS (check, table_name, column_name, violations)")


def single_pass_checks(df: DataFrame, table: str, not_null: list[str],
                       accepted: dict[str, list[str]] | None = None, positive: list[str] = (),
                       integer: list[str] = ()) -> DataFrame:
    """Violations of all checks that look at single values of one table, in one scan.

    A NULL offends only the not-null check.
    """
    accepted = accepted or {}
    aggs, rows = [], []
    for i, c in enumerate(not_null):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nn{i}"))
        rows.append(("not_null", table, c, f"nn{i}"))
    for i, (c, values) in enumerate(accepted.items()):
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"av{i}"))
        rows.append(("accepted_values", table, c, f"av{i}"))
    for i, c in enumerate(positive):
        aggs.append(F.count_if(F.col(c) <= 0).alias(f"po{i}"))
        rows.append(("positive", table, c, f"po{i}"))
    for i, c in enumerate(integer):
        aggs.append(F.count_if(F.col(c) != F.floor(c)).alias(f"in{i}"))
        rows.append(("integer", table, c, f"in{i}"))
    return _stack(df.agg(*aggs), rows)


def key_checks(tables: Mapping[str, DataFrame], column: str, unique: list[str], references: list[tuple[str, str]]) -> DataFrame:
    """Checks of tables that share a key, from one count of the rows that each has per key value.

    A table in ``unique`` offends by all rows whose value occurs more than once in it.  Of
    ``references`` (child, parent), the child offends by the rows whose value the parent lacks.
    NULL keys are not counted.  ``column`` may name several columns, joined by ', ', that form the key.
    """
    key = column.split(", ")
    names = list(dict.fromkeys([*unique, *(table for pair in references for table in pair)]))
    keys = reduce(DataFrame.unionByName, (
        tables[name].select(*key, F.lit(i).alias("held_by")).dropna(subset=key) for i, name in enumerate(names)))
    counts = keys.groupBy(*key).agg(*[F.count_if(F.col("held_by") == i).alias(f"n{i}") for i in range(len(names))])
    rows_in = {name: F.col(f"n{i}") for i, name in enumerate(names)}
    checks = [("unique", name, F.when(rows_in[name] > 1, rows_in[name])) for name in unique]
    checks += [("relationships", child, F.when(rows_in[parent] == 0, rows_in[child])) for child, parent in references]
    violations = [F.coalesce(F.sum(offending), F.lit(0)).alias(f"v{i}") for i, (_, _, offending) in enumerate(checks)]
    return _stack(counts.agg(*violations), [(check, name, column, f"v{i}") for i, (check, name, _) in enumerate(checks)])


def all_key_checks(tables: Mapping[str, DataFrame] | RawTables, unique: list[tuple[str, str]],
                   references: list[tuple[str, str, str]]) -> list[DataFrame]:
    """``key_checks`` for each key column among (table, column) and (child, column, parent)."""
    columns = dict.fromkeys(column for _, column, *_ in [*unique, *references])
    return [key_checks(tables, column, [table for table, c in unique if c == column],
                       [(child, parent) for child, c, parent in references if c == column]) for column in columns]


def unique_check(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose key value, of one column or several, occurs more than once (NULL keys are not counted)."""
    return key_checks({table: df}, column, [table], [])


def raw_table_checks(raw: RawTables) -> DataFrame:
    """Key, not-null, reference and accepted-value violations of the raw tables, one row per check."""
    parts = []
    for table, columns in NOT_NULL.items():
        accepted = {c: v for (t, c), v in ACCEPTED_VALUES.items() if t == table}
        parts.append(single_pass_checks(raw[table], table, columns, accepted))
    parts += all_key_checks(raw, UNIQUE, RELATIONSHIPS)
    return _with_passed(reduce(DataFrame.unionByName, parts))


# --- mart checks -------------------------------------------------------------------------------


def cohort_grid_check(retention: DataFrame, person_cohorts: DataFrame,
                      cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Cohorts whose grid is incomplete to the cutoff or whose size differs from their members.

    A cohort that starts after the cutoff is expected to be absent from the
    grid, so both its expected values are NULL and its absence is no violation.
    """
    cutoff = parse_month_end(cutoff)
    cutoff_month = cutoff.replace(day=1)
    grid = retention.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("actual_months"),
        F.when(F.min("cohort_size") == F.max("cohort_size"), F.min("cohort_size")).alias("actual_size"),
    )
    members = person_cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("members"))
    in_window = F.col("cohort_month") <= F.lit(cutoff_month)
    expected = members.select(
        "cohort_month",
        F.when(in_window, month_diff(F.lit(cutoff_month), F.col("cohort_month")) + 1).alias("expected_months"),
        F.when(in_window, F.col("members")).alias("expected_size"),
    )
    both = expected.join(grid, "cohort_month", "full_outer")
    ok = (
        F.col("expected_months").eqNullSafe(F.col("actual_months"))
        & F.col("expected_size").eqNullSafe(F.col("actual_size"))
    )
    return both.where(~ok).select(
        "cohort_month",
        F.col("expected_months").cast("long").alias("expected_months"),
        F.col("actual_months").cast("long").alias("actual_months"),
        F.col("expected_size").cast("long").alias("expected_size"),
        F.col("actual_size").cast("long").alias("actual_size"),
    )


RECONCILED_FIELDS = [
    "cohort_month",
    "total_delivered_orders_through_cutoff",
    "active_month_count_through_cutoff",
    "has_returned_within_3_months",
]


def recomputed_repeat_behavior(header: DataFrame, cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Repeat behaviour recomputed from order-level rows, without the monthly activity table.

    Each person's distinct purchase months are collected as a set (bounded by
    the number of calendar months, whatever the order volume) so the return
    test needs no second pass or join.
    """
    cutoff = parse_month_end(cutoff)
    orders = (
        cohorts.qualifying_orders(header)
        .where(F.col("order_purchase_date") <= F.lit(cutoff))
        .withColumn("m", month_start("order_purchase_date"))
    )
    per_person = orders.groupBy("customer_unique_id").agg(
        F.min("m").alias("cohort_month"),
        F.count(F.lit(1)).alias("total_delivered_orders_through_cutoff"),
        F.collect_set("m").alias("months"),
    )
    returned = F.exists(
        "months", lambda m: month_diff(m, F.col("cohort_month")).between(1, 3)
    )
    return per_person.select(
        "customer_unique_id",
        "cohort_month",
        "total_delivered_orders_through_cutoff",
        F.size("months").cast("long").alias("active_month_count_through_cutoff"),
        F.when(followup_complete("cohort_month", 3, cutoff), returned).alias("has_returned_within_3_months"),
    )


def repeat_behavior_reconciliation(behavior: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Persons whose mart values differ from the recomputation, naming the first differing field."""
    mart = behavior.select("customer_unique_id", *[F.col(c).alias(f"m_{c}") for c in RECONCILED_FIELDS],
                           F.lit(True).alias("in_mart"))
    again = recomputed.select("customer_unique_id", *[F.col(c).alias(f"r_{c}") for c in RECONCILED_FIELDS],
                              F.lit(True).alias("in_recomputed"))
    both = mart.join(again, "customer_unique_id", "full_outer")
    mismatch = F.when(F.col("in_mart").isNull() | F.col("in_recomputed").isNull(), F.lit("missing"))
    for c in RECONCILED_FIELDS:
        mismatch = mismatch.when(~F.col(f"m_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c))
    return both.select("customer_unique_id", mismatch.alias("mismatch")).where(F.col("mismatch").isNotNull())


MART_INVARIANTS = [
    "rate_in_range", "age_zero_full", "age_consistent", "grain_unique",
    "segment_consistent", "three_month_null_logic", "months_le_orders",
]


def mart_invariant_checks(retention: DataFrame, behavior: DataFrame,
                          cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Offending rows per invariant of the retention grid and the repeat-behaviour mart."""
    cutoff = parse_month_end(cutoff)
    rate, age = F.col("retention_rate"), F.col("months_since_first_purchase")
    grid = retention.agg(
        F.count_if(rate.isNotNull() & ~rate.between(0, 1)).alias("rate_in_range"),
        F.count_if((age == 0) & ~rate.eqNullSafe(F.lit(1.0))).alias("age_zero_full"),
        F.count_if(~age.eqNullSafe(month_diff("activity_month", "cohort_month"))).alias("age_consistent"),
    )
    grain = (
        retention.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("grain_unique"))
    )
    orders = F.col("total_delivered_orders_through_cutoff")
    months = F.col("active_month_count_through_cutoff")
    expected_segment = (
        F.when(months >= 2, F.lit(cohorts.CROSS_MONTH))
        .when(orders >= 2, F.lit(cohorts.SAME_MONTH))
        .otherwise(F.lit(cohorts.SINGLE))
    )
    segment_ok = (
        F.col("customer_segment").eqNullSafe(expected_segment)
        & F.col("is_repeat_purchaser").eqNullSafe(orders >= 2)
        & F.col("has_returned_later_month").eqNullSafe(months >= 2)
    )
    complete = followup_complete("cohort_month", 3, cutoff)
    null_logic_ok = F.col("has_returned_within_3_months").isNull() == ~F.coalesce(complete, F.lit(False))
    people = behavior.agg(
        F.count_if(~segment_ok).alias("segment_consistent"),
        F.count_if(~null_logic_ok).alias("three_month_null_logic"),
        F.count_if(months > orders).alias("months_le_orders"),
    )

    def unpivot(row: DataFrame) -> DataFrame:
        names = row.columns
        args = ", ".join(f"'{name}', CAST(`{name}` AS BIGINT)" for name in names)
        return row.selectExpr(f"stack({len(names)}, {args}) AS (invariant, violations)")

    return unpivot(grid).unionByName(unpivot(grain)).unionByName(unpivot(people))


# Checks of single values in the built facts, dimensions and marts.
MART_VALUES: dict[str, dict] = {
    "order_facts": {"not_null": ["order_id", "customer_unique_id", "order_purchase_date"]},
    "order_item_facts": {"not_null": [
        "order_id", "order_item_id", "product_id", "seller_id", "customer_unique_id", "item_total_value"]},
    "order_item_summary": {"not_null": [
        "order_id", "item_count", "merchandise_value", "freight_value", "total_item_value"]},
    "order_payment_summary": {"not_null": [
        "order_id", "total_payment_value", "payment_record_count", "payment_type_count", "primary_payment_type"]},
    "customer_dimension": {"not_null": ["customer_unique_id", "latest_customer_id", "customer_state"]},
    "product_dimension": {"not_null": ["product_id"]},
    "seller_dimension": {"not_null": ["seller_id"]},
    "monthly_revenue_metrics": {"not_null": [
        "order_month", "order_count", "delivered_order_count", "unique_customers"]},
    "monthly_revenue_reporting": {"not_null": [
        "order_month", "order_count", "delivered_order_count", "unique_customers"]},
    "customer_metrics": {"not_null": [
        "customer_unique_id", "first_order_date", "last_order_date", "order_count", "delivered_order_count",
        "orders_missing_payment"]},
    "customer_monthly_activity": {
        "not_null": ["customer_unique_id", "activity_month", "delivered_order_count"],
        "positive": ["delivered_order_count"]},
    "customer_cohorts": {
        "not_null": ["customer_unique_id", "cohort_month", "total_delivered_orders", "active_month_count"],
        "positive": ["total_delivered_orders", "active_month_count"],
        "integer": ["total_delivered_orders", "active_month_count"]},
    "cohort_retention": {
        "not_null": ["cohort_month", "activity_month", "months_since_first_purchase", "cohort_size",
                     "retained_customers", "retention_rate"],
        "positive": ["cohort_size"],
        "integer": ["months_since_first_purchase"]},
    "repeat_behavior": {
        "not_null": ["customer_unique_id", "cohort_month", "total_delivered_orders_through_cutoff",
                     "active_month_count_through_cutoff", "is_repeat_purchaser", "has_returned_later_month",
                     "has_complete_3_month_followup", "customer_segment"],
        "positive": ["total_delivered_orders_through_cutoff", "active_month_count_through_cutoff",
                     "first_return_month_age"],
        "integer": ["total_delivered_orders_through_cutoff", "active_month_count_through_cutoff",
                    "first_return_month_age"],
        "accepted": {"customer_segment": list(cohorts.SEGMENTS)}},
}

MART_UNIQUE = [
    ("order_facts", "order_id"),
    ("order_item_summary", "order_id"),
    ("order_payment_summary", "order_id"),
    ("customer_dimension", "customer_unique_id"),
    ("product_dimension", "product_id"),
    ("seller_dimension", "seller_id"),
    ("monthly_revenue_metrics", "order_month"),
    ("monthly_revenue_reporting", "order_month"),
    ("customer_metrics", "customer_unique_id"),
    ("customer_monthly_activity", "customer_unique_id, activity_month"),
    ("customer_cohorts", "customer_unique_id"),
    ("repeat_behavior", "customer_unique_id"),
]

MART_RELATIONSHIPS = [
    ("order_item_facts", "product_id", "product_dimension"),
    ("order_item_facts", "seller_id", "seller_dimension"),
    ("order_item_facts", "customer_unique_id", "customer_dimension"),
    ("customer_monthly_activity", "customer_unique_id", "customer_dimension"),
    ("customer_cohorts", "customer_unique_id", "customer_dimension"),
    ("repeat_behavior", "customer_unique_id", "customer_cohorts"),
]


def mart_column_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of the column checks above, one row per check; ``tables`` are best read from files."""
    parts = [single_pass_checks(tables[table], table, **checks) for table, checks in MART_VALUES.items()]
    parts += all_key_checks(tables, MART_UNIQUE, MART_RELATIONSHIPS)
    return _with_passed(reduce(DataFrame.unionByName, parts))


# --- the report --------------------------------------------------------------------------------


class MartChecks:
    """The marts a check run needs, built once from a raw folder.

    The monthly activity is materialised in the session's checkpoint folder, since
    every mart reads it.  With ``reconcile`` so are the orders' person, status and
    date, which the reconciliation with the source reads a second time.
    """

    def __init__(self, raw: RawTables, cutoff=cohorts.DEFAULT_CUTOFF, reconcile: bool = False):
        self.cutoff = parse_month_end(cutoff)
        orders = build_order_header(raw).select("customer_unique_id", "order_status", "order_purchase_date")
        self.header = cut_lineage(orders) if reconcile else orders
        self.activity = cut_lineage(cohorts.customer_monthly_activity(self.header))
        self.cohorts = cohorts.customer_cohorts(self.activity)
        self.retention = cohorts.cohort_retention(self.activity, self.cutoff)
        self.behavior = cohorts.repeat_behavior(self.activity, self.cutoff)


def mart_report(retention: DataFrame, behavior: DataFrame, person_cohorts: DataFrame,
                header: DataFrame, cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Mart invariants, grid completeness and source reconciliation as report rows."""
    invariants = mart_invariant_checks(retention, behavior, cutoff).select(
        F.lit("mart_invariant").alias("check"),
        F.when(F.col("invariant").isin("rate_in_range", "age_zero_full", "age_consistent", "grain_unique"),
               F.lit("cohort_retention")).otherwise(F.lit("repeat_behavior")).alias("table_name"),
        F.col("invariant").alias("column_name"),
        "violations",
    )
    grid = cohort_grid_check(retention, person_cohorts, cutoff).agg(
        *_report_row("complete_grid", "cohort_retention", "cohort_month", F.count(F.lit(1))))
    recon = repeat_behavior_reconciliation(behavior, recomputed_repeat_behavior(header, cutoff)).agg(
        *_report_row("source_reconciliation", "repeat_behavior", "customer_unique_id", F.count(F.lit(1))))
    return _with_passed(invariants.unionByName(grid).unionByName(recon))


EXPOSURE_REASONS = ["null_field", "blank_user", "repeated_user", "invalid_outcome", "invalid_variant"]


def experiment_report(x: ExperimentInputs) -> DataFrame:
    """Bad exposure rows per rule and experiments lacking a clean row in either arm."""
    bad = quarantine_rows(x.flagged, x.groups)
    aggs = [F.count_if(F.col("reason") == r).alias(r) for r in EXPOSURE_REASONS]
    per_rule = _stack(bad.agg(*aggs), [("exposure_rows", "exposures", r, r) for r in EXPOSURE_REASONS])
    missing = x.summary.agg(*_report_row(
        "both_arms_present", "exposures", "variant", F.count_if(~F.col("has_both_arms"))))
    return _with_passed(per_rule.unionByName(missing))


def data_quality_report(raw: RawTables, tables: Mapping[str, DataFrame], cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Every raw, mart and experiment check as one table of (check, table, column, violations, passed).

    ``tables`` are the built facts, dimensions and marts.
    """
    marts = mart_report(tables["cohort_retention"], tables["repeat_behavior"], tables["customer_cohorts"], tables["order_facts"], cutoff)
    return (
        raw_table_checks(raw).unionByName(marts).unionByName(mart_column_checks(tables))
        .unionByName(experiment_report(ExperimentInputs(raw.spark, raw.base_dir)))
    )


# --- jobs over a raw folder --------------------------------------------------------------------


def run_raw_table_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_table_checks(RawTables(spark, base_dir))


def run_cohort_grid_check(spark: SparkSession, base_dir: str, cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    marts = MartChecks(RawTables(spark, base_dir), cutoff)
    return cohort_grid_check(marts.retention, marts.cohorts, marts.cutoff)


def run_repeat_behavior_reconciliation(spark: SparkSession, base_dir: str,
                                       cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    marts = MartChecks(RawTables(spark, base_dir), cutoff, reconcile=True)
    return repeat_behavior_reconciliation(marts.behavior, recomputed_repeat_behavior(marts.header, marts.cutoff))


def run_mart_invariant_checks(spark: SparkSession, base_dir: str, cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    marts = MartChecks(RawTables(spark, base_dir), cutoff)
    return mart_invariant_checks(marts.retention, marts.behavior, marts.cutoff)
