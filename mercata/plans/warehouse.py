"""Loading the raw tables, building the whole warehouse behind a quality gate, and
merging new orders into the order fact table.

All three write with the versioned writer (``mercata.sources.tables``): a table
is written to a fresh folder and only then published, so a reader never sees a
partly written or partly replaced table, and a rerun after a lost executor or a
failed job simply writes another version.

Scale notes:
* ``raw_tables_load`` reads every file's schema before writing anything; row
  counts are observed while writing (``DataFrame.observe``), not by a second
  scan.
* ``warehouse_build`` writes the order facts, activity and cohorts once and
  reads them back, so each mart, the order-line facts and the customer dimension
  start from a short lineage instead of recomputing the joins of the raw tables; the row counts of its report are
  observed during the writes.
* The incremental merge picks the new orders first and summarises only their
  lines and payments.  The fact table is kept in one part a purchase month, so
  only the months of new orders are read and replaced.
* ``merge_new_orders`` is an anti-join of the target on the new order ids plus
  a union: one shuffle on ``order_id`` (AQE broadcasts the new side when it is
  small), never a full rewrite through one task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from mercata.plans import cohorts, customers, monthly
from mercata.plans.facts import (
    ORDER_FACT_COLUMNS,
    customer_dimension,
    order_facts,
    order_header,
    order_item_facts,
    order_item_summary,
    order_payment_summary,
    product_dimension,
    seller_dimension,
    with_summaries,
)
from mercata.plans.quality import data_quality_report, mart_column_checks, mart_report, raw_table_checks
from mercata.session import cut_lineage
from mercata.sources.raw import RawTables, read_raw_csv
from mercata.sources.schemas import MARKETPLACE_TABLES, ORDER_FACTS_SCHEMA
from mercata.sources.tables import (
    WHOLE,
    Tables,
    output_root,
    publish_all,
    update,
    write_parts,
    write_table,
    write_version,
)

LOAD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("loaded_rows", LongType(), False),
])

BUILD_REPORT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("path", StringType(), False),
    StructField("published", BooleanType(), False),
])


def row_count(table: str) -> Observation:
    """An observation that collects the number of rows a write of ``table`` wrote."""
    return Observation(f"{table}-rows-{uuid.uuid4().hex}")


def raw_tables_load(raw: RawTables, root: str) -> DataFrame:
    """Replace each raw marketplace table under ``root`` with the rows read, unchanged.

    Every schema is checked before the first write, so a mismatching file fails
    the whole load with nothing written.
    """
    frames = {name: raw[name] for name in MARKETPLACE_TABLES}
    counts = []
    for name, df in frames.items():
        rows = row_count(name)
        write_table(df.observe(rows, F.count(F.lit(1)).alias("rows")), root, name)
        counts.append((name, rows.get["rows"]))
    return raw.spark.createDataFrame(counts, LOAD_REPORT_SCHEMA)


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULLs and distinct values of each column; 0 and -0 are one value."""
    aggregates, parts = [F.count(F.lit(1)).alias("rows")], []
    for i, (name, kind) in enumerate(df.dtypes):
        value = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)
        aggregates += [F.count_if(F.col(name).isNull()).alias(f"nulls{i}"), F.countDistinct(value).alias(f"values{i}")]
        parts.append(f"'{table}', '{name}', rows, nulls{i}, values{i}")
    return df.agg(*aggregates).selectExpr(
        f"stack({len(parts)}, {', '.join(parts)}) AS (table_name, column_name, loaded_rows, null_values, distinct_values)")


def raw_csv_load(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """Replace the raw tables under ``root`` with the files ``<csv_dir>/<table>.csv`` and profile their columns.

    A file whose header or values don't fit the declared columns ends the load.  The
    new tables are published together after all were written, so none is replaced then.
    """
    staged = StagedTables(spark, root)
    for name in MARKETPLACE_TABLES:
        staged.add(name, read_raw_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", name))
    publish_all(spark, root, staged.paths)
    return reduce(DataFrame.unionByName, (column_profile(df, name) for name, df in staged.items()))


class StagedTables(dict):
    """Tables written as unpublished versions under ``root``, by name and read back from there."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark, self.root = spark, root
        self.paths: dict[str, str] = {}
        self.counts: dict[str, Observation] = {}

    def add(self, name: str, df: DataFrame) -> DataFrame:
        self.counts[name] = row_count(name)
        observed = df.observe(self.counts[name], F.count(F.lit(1)).alias("rows"))
        self.paths[name] = write_version(observed, self.root, name)
        self[name] = self.spark.read.schema(df.schema).parquet(self.paths[name])
        return self[name]


def stage_warehouse(raw: RawTables, root: str, cutoff=cohorts.DEFAULT_CUTOFF) -> StagedTables:
    """Build every fact table, dimension and mart as an unpublished version."""
    staged = StagedTables(raw.spark, root)
    items = staged.add("order_item_summary", order_item_summary(raw.order_lines))
    payments = staged.add("order_payment_summary", order_payment_summary(raw.order_payments))
    header = order_header(raw.shop_orders, raw.buyer_accounts)
    facts = staged.add("order_facts", with_summaries(header, items, payments).select(*ORDER_FACT_COLUMNS))
    staged.add("order_item_facts", order_item_facts(raw.order_lines, facts))
    staged.add("customer_dimension", customer_dimension(facts))
    staged.add("product_dimension", product_dimension(raw.catalog_products))
    staged.add("seller_dimension", seller_dimension(raw.merchants))
    staged.add("customer_metrics", customers.customer_metrics(facts))
    months = staged.add("monthly_revenue_metrics", monthly.monthly_revenue_metrics(facts))
    staged.add("monthly_revenue_reporting", monthly.reporting_window(months))
    activity = staged.add("customer_monthly_activity", cohorts.customer_monthly_activity(facts))
    staged.add("customer_cohorts", cohorts.customer_cohorts(activity))
    staged.add("cohort_retention", cohorts.cohort_retention(activity, cutoff))
    staged.add("repeat_behavior", cohorts.repeat_behavior(activity, cutoff))
    return staged


def warehouse_build(raw: RawTables, root: str, cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Build facts, dimensions and marts, run the quality checks, publish only when all pass.

    Every table is first written as an unpublished version; the checks read
    those versions.  When all pass, the tables are published together in one step;
    the check results are published as ``quality_checks`` in any case.  The report
    lists each table with its row count, path and whether it was published.
    """
    staged = stage_warehouse(raw, root, cutoff)
    marts = mart_report(staged["cohort_retention"], staged["repeat_behavior"], staged["customer_cohorts"],
                        staged["order_facts"], cutoff)
    checks = staged.add("quality_checks",
                        raw_table_checks(raw).unionByName(marts).unionByName(mart_column_checks(staged)))
    passed = checks.where(~F.col("passed")).isEmpty()
    published = staged.paths if passed else {"quality_checks": staged.paths["quality_checks"]}
    publish_all(raw.spark, root, published)
    rows = [(name, staged.counts[name].get["rows"], path, name in published) for name, path in staged.paths.items()]
    return raw.spark.createDataFrame(rows, BUILD_REPORT_SCHEMA)


# --- incremental order facts -------------------------------------------------------------------

def new_orders(candidates: DataFrame, target: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Candidate rows purchased after the target's latest purchase.

    With ``lookback_days > 0`` the window reaches back that many days from the
    latest purchase (inclusive), so late-arriving updates of recent orders are
    reloaded.  An empty target takes every candidate.
    """
    latest = target.agg(F.max("order_purchase_timestamp")).first()[0]
    if latest is None:
        return candidates
    ts = F.col("order_purchase_timestamp")
    if lookback_days > 0:
        return candidates.where(ts >= F.lit(latest - dt.timedelta(days=lookback_days)))
    return candidates.where(ts > F.lit(latest))


def merge_new_orders(target: DataFrame, new: DataFrame) -> DataFrame:
    """Target rows whose order id is not among the new rows, plus all new rows."""
    kept = target.join(new.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(new)


def incremental_facts(orders: DataFrame, raw: RawTables) -> DataFrame:
    """Order facts of ``orders``, made from their own lines and payments only."""
    ids = orders.select("order_id")
    return order_facts(orders, raw.buyer_accounts, raw.order_lines.join(ids, "order_id", "left_semi"),
                       raw.order_payments.join(ids, "order_id", "left_semi"))


def month_part() -> Column:
    """Name of the part of the order facts that holds a row: its purchase month, or 'none'."""
    return F.coalesce(F.date_format("order_purchase_date", "yyyy-MM"), F.lit("none"))


def write_months(facts: DataFrame, root: str, table: str) -> dict[str, str]:
    return write_parts(facts.withColumn("purchase_month", month_part()), root, table, "purchase_month")


def month_parts(tables: Tables, table: str) -> dict[str, str]:
    """Folders of the order facts by month; a table that was written as a whole is split once."""
    parts = tables.parts.get(table, {})
    return write_months(tables.read(table), tables.root, table) if WHOLE in parts else parts


def order_facts_incremental(raw: RawTables, root: str, table: str = "order_facts",
                            lookback_days: int = 0) -> DataFrame:
    """Merge the new orders of ``raw`` into the published ``table`` under ``root`` and publish the result.

    A table that was never published counts as empty, so the first run loads
    everything.  Months without new orders are neither read nor written: an order keeps
    its purchase time, so the row it replaces lies in the same month.  ``warehouse_refresh``
    takes in changes of any kind.  Two merges at once lose and repeat nothing.
    """
    def merge(tables: Tables) -> dict[str, dict[str, str]]:
        parts = month_parts(tables, table)
        held = Tables(tables.spark, root, parts={table: parts})
        last = max((month for month in parts if month != "none"), default="none")
        arrived = new_orders(raw.shop_orders, held.read(table, ORDER_FACTS_SCHEMA, [last]), lookback_days)
        fresh = cut_lineage(incremental_facts(arrived, raw))
        months = [row[0] for row in fresh.select(month_part()).distinct().collect()]
        if not months:
            return {} if parts == tables.parts.get(table) else {table: parts}
        merged = merge_new_orders(held.read(table, ORDER_FACTS_SCHEMA, months), fresh)
        return {table: parts | write_months(merged, root, table)}

    tables = update(raw.spark, root, [table], merge)
    return tables.read(table, ORDER_FACTS_SCHEMA) if table in tables else raw.spark.createDataFrame([], ORDER_FACTS_SCHEMA)


# --- jobs over a raw folder --------------------------------------------------------------------


def run_raw_tables_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return raw_tables_load(RawTables(spark, base_dir), output_root(spark, out_dir))


def run_warehouse_build(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    return warehouse_build(RawTables(spark, base_dir), output_root(spark, out_dir), cutoff)


def run_order_facts_incremental(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                lookback_days: int = 0) -> DataFrame:
    """Merge the orders of ``base_dir`` into the published order facts under ``out_dir``."""
    return order_facts_incremental(RawTables(spark, base_dir), output_root(spark, out_dir),
                                   "order_facts_incremental", lookback_days)


def run_mart_column_checks(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                           cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Build the warehouse tables without publishing them and count the violations of their column checks."""
    return mart_column_checks(stage_warehouse(RawTables(spark, base_dir), output_root(spark, out_dir), cutoff))


def run_data_quality_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Build the warehouse tables without publishing them and run every check on raw tables, marts and experiments."""
    raw = RawTables(spark, base_dir)
    return data_quality_report(raw, stage_warehouse(raw, output_root(spark, out_dir), cutoff), cutoff)
