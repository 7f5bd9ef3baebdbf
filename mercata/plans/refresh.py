"""Bringing the order facts and the marts up to date after new orders and late changes to old ones.

The raw tables come whole and say nothing about what has changed since the last run.  So
each order has a fingerprint, a hash of its own row, its buyer and all its lines and
payments, which is stored beside the facts.  Orders whose fingerprint differs are built
again; everything else follows from them:

* of the fact table, only the purchase months of changed orders are replaced;
* of the monthly metrics, only the rows of these months are computed again;
* customer metrics and repeat behaviour are computed again for the persons of changed
  orders, from all orders of these persons;
* the retention grid is corrected by what these persons counted before and count now.

Facts, marts and fingerprints change in one commit, which is refused and made again if
another writer has changed one of them meanwhile.  Where they don't come from one commit, as
before the first run or after a full build, all are built anew.

Scale notes: finding the changes reads the raw tables once, but shuffles only ids and
hashes, summed before the shuffle.  The only further pass over all months is a semi-join of
seven columns with the persons concerned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.dates import parse_month_end, utc_date
from mercata.operators.checksums import changed_rows, hash_sum, row_hash
from mercata.plans import cohorts, customers, monthly
from mercata.plans.facts import build_order_facts
from mercata.plans.warehouse import incremental_facts, month_part, write_months
from mercata.session import cut_lineage
from mercata.sources.raw import RawTables
from mercata.sources.schemas import ORDER_FACTS_SCHEMA
from mercata.sources.tables import WHOLE, Tables, current_tables, output_root, update, write_version

FACTS, FINGERPRINTS = "order_facts", "order_fingerprints"
MARTS = ("monthly_revenue_metrics", "customer_metrics", "cohort_retention", "repeat_behavior")
REFRESHED = (FACTS, FINGERPRINTS, *MARTS)

#: Columns of the order facts from which the marts of persons follow.
_HISTORY = ("order_id", "customer_unique_id", "order_status", "order_purchase_date", "total_payment_value",
            "merchandise_value", "freight_value")


def hashes_by_key(rows: DataFrame, column: str, name: str) -> DataFrame:
    """One hash for all ``rows`` with the same ``column``, whatever their order, by the hash of that id (``<column>_key``)."""
    hashed = rows.select(F.xxhash64(column).alias(f"{column}_key"), row_hash(*rows.columns).alias("hash"))
    return hashed.groupBy(f"{column}_key").agg(F.xxhash64(hash_sum("hash")).alias(name))


def order_fingerprints(raw: RawTables) -> DataFrame:
    """One row per order (order_id, purchase_month, fingerprint).

    Rows meet by the hashes of their ids, which are shorter.  Should two ids have the same hash,
    a change to one order has the other built again as well, which changes nothing.
    """
    orders = raw.shop_orders.select("order_id", F.xxhash64("customer_id").alias("customer_id_key"),
                                    utc_date("order_purchase_timestamp").alias("order_purchase_date"),
                                    row_hash(*raw.shop_orders.columns).alias("order_hash"))
    joined = (
        orders.join(hashes_by_key(raw.buyer_accounts, "customer_id", "account_hash"), "customer_id_key", "left")
        .withColumn("order_id_key", F.xxhash64("order_id"))
        .join(hashes_by_key(raw.order_lines, "order_id", "lines_hash"), "order_id_key", "left")
        .join(hashes_by_key(raw.order_payments, "order_id", "payments_hash"), "order_id_key", "left")
    )
    parts = joined.select("order_id", month_part().alias("purchase_month"), "order_hash", "account_hash", "lines_hash", "payments_hash")
    return parts.select("order_id", "purchase_month", F.xxhash64(*[
        F.coalesce(F.col(c), F.lit(0)) for c in parts.columns[2:]]).alias("fingerprint"))


def changed_orders(before: DataFrame, now: DataFrame) -> DataFrame:
    """Orders that came, went or changed, with their purchase month before and now (NULL where there is none)."""
    old = before.select("order_id", F.col("purchase_month").alias("month_before"), F.col("fingerprint").alias("old"))
    new = now.select("order_id", F.col("purchase_month").alias("month_now"), F.col("fingerprint").alias("new"))
    return old.join(new, "order_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).drop("old", "new")


def build_marts(facts: DataFrame, cutoff) -> dict[str, DataFrame]:
    activity = cohorts.customer_monthly_activity(facts)
    return {
        "monthly_revenue_metrics": monthly.monthly_revenue_metrics(facts),
        "customer_metrics": customers.customer_metrics(facts),
        "cohort_retention": cohorts.cohort_retention(activity, cutoff),
        "repeat_behavior": cohorts.repeat_behavior(activity, cutoff),
    }


def corrected_retention(grid: DataFrame, before: DataFrame, now: DataFrame, cutoff) -> DataFrame:
    """The grid after the activity of some persons changed from ``before`` to ``now``."""
    counts = grid.where(F.col("retained_customers") > 0).select("cohort_month", "activity_month", "retained_customers")
    gone = cohorts.retained_customers(before, cutoff).withColumn("retained_customers", -F.col("retained_customers"))
    summed = counts.unionByName(gone).unionByName(cohorts.retained_customers(now, cutoff)).groupBy(
        "cohort_month", "activity_month").agg(F.sum("retained_customers").alias("retained_customers"))
    return cohorts.retention_grid(summed.where(F.col("retained_customers") > 0), cutoff)


def _updated(tables: Tables, raw: RawTables, changes: DataFrame, months: set[str], cutoff) -> tuple[dict[str, str], dict[str, DataFrame]]:
    """New folders of the changed months of the fact table, and the marts as they are now."""
    ids, parts = changes.select("order_id"), tables.parts[FACTS]
    fresh = cut_lineage(incremental_facts(raw.shop_orders.join(ids, "order_id", "left_semi"), raw))
    old_months = tables.read(FACTS, ORDER_FACTS_SCHEMA, months)
    kept = old_months.join(ids, "order_id", "left_anti")
    parts = {month: path for month, path in parts.items() if month not in months} | write_months(
        kept.unionByName(fresh), tables.root, FACTS)
    replaced = Tables(tables.spark, tables.root, parts={FACTS: parts})

    persons = cut_lineage(
        old_months.join(ids, "order_id", "left_semi").select("customer_unique_id")
        .union(fresh.select("customer_unique_id")).where("customer_unique_id is not null").distinct())
    before = cut_lineage(tables.read(FACTS, ORDER_FACTS_SCHEMA).select(*_HISTORY).join(persons, "customer_unique_id", "left_semi"))
    now = before.join(ids, "order_id", "left_anti").unionByName(
        fresh.where("customer_unique_id is not null").select(*before.columns))
    activity_before, activity = cohorts.customer_monthly_activity(before), cohorts.customer_monthly_activity(now)

    def others(mart: str) -> DataFrame:
        return tables.read(mart).join(persons, "customer_unique_id", "left_anti")

    month_rows = tables.read("monthly_revenue_metrics").withColumnRenamed("order_month", "order_purchase_date").where(
        ~month_part().isin(*months)).withColumnRenamed("order_purchase_date", "order_month")
    base = monthly.monthly_base(replaced.read(FACTS, ORDER_FACTS_SCHEMA, months))
    return parts, {
        "monthly_revenue_metrics": monthly.with_previous_month(month_rows.select(*base.columns).unionByName(base)),
        "customer_metrics": others("customer_metrics").unionByName(customers.customer_metrics(now)),
        "cohort_retention": corrected_retention(tables.read("cohort_retention"), activity_before, activity, cutoff),
        "repeat_behavior": others("repeat_behavior").unionByName(cohorts.repeat_behavior(activity, cutoff)),
    }


def _is_usable(tables: Tables, cutoff) -> bool:
    """Whether facts, marts and fingerprints come from one commit and the retention grid ends at the cutoff."""
    if len({tables.changed.get(table) for table in REFRESHED}) > 1 or FACTS not in tables:
        return False
    return tables.read("cohort_retention").agg(F.max("activity_month")).first()[0] == parse_month_end(cutoff).replace(day=1)


def restated_months(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """Months whose number of orders or delivered orders differs between two states of the monthly metrics."""
    def state(df: DataFrame, name: str) -> DataFrame:
        return df.select("order_month", F.col("order_count").alias(f"orders_{name}"),
                         F.col("delivered_order_count").alias(f"delivered_{name}"), F.col("delivered_revenue").alias(f"revenue_{name}"))

    before = now.limit(0) if before is None else before
    both = state(before, "before").join(state(now, "after"), "order_month", "full_outer")
    differs = [~F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ("orders", "delivered")]
    return both.where(differs[0] | differs[1]).select(
        "order_month", *[f"{c}_{when}" for c in ("orders", "delivered", "revenue") for when in ("before", "after")])


def order_facts_changes(before: Tables, after: Tables, table: str = FACTS) -> DataFrame:
    """Orders (order_id, change, changed_columns) added, removed or changed between two states of the order facts.

    Months whose folder is the same in both states are not read.
    """
    old, new = before.parts[table], after.parts[table]
    return changed_rows(*[state.read(table, ORDER_FACTS_SCHEMA, [month for month in state.parts[table] if old.get(month) != new.get(month)])
                          for state in (before, after)], key="order_id")


def warehouse_refresh(raw: RawTables, root: str, cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    """Bring order facts and marts under ``root`` in line with ``raw``; return the restated months.

    One row per purchase month whose order counts changed, with counts and delivered revenue
    before and after.  When nothing has changed, nothing is committed and no row comes back.
    """
    parse_month_end(cutoff)
    read = {}

    def refresh(tables: Tables) -> dict[str, dict[str, str]]:
        read["monthly"] = tables.read("monthly_revenue_metrics") if "monthly_revenue_metrics" in tables else None
        path = write_version(order_fingerprints(raw), root, FINGERPRINTS)
        if _is_usable(tables, cutoff):
            changes = cut_lineage(changed_orders(tables.read(FINGERPRINTS), raw.spark.read.parquet(path)))
            months = {month for row in changes.select("month_before", "month_now").distinct().collect() for month in row if month}
            if not months:
                return {}
            parts, marts = _updated(tables, raw, changes, months, cutoff)
        else:
            parts = write_months(build_order_facts(raw), root, FACTS)
            marts = build_marts(Tables(raw.spark, root, parts={FACTS: parts}).read(FACTS, ORDER_FACTS_SCHEMA), cutoff)
        folders = {name: write_version(mart, root, name) for name, mart in marts.items()} | {FINGERPRINTS: path}
        return {name: {WHOLE: folder} for name, folder in folders.items()} | {FACTS: parts}

    now = update(raw.spark, root, REFRESHED, refresh)
    return restated_months(read["monthly"], now.read("monthly_revenue_metrics"))


def run_warehouse_refresh(spark: SparkSession, base_dir: str, out_dir: str | None = None, cutoff=cohorts.DEFAULT_CUTOFF) -> DataFrame:
    return warehouse_refresh(RawTables(spark, base_dir), output_root(spark, out_dir), cutoff)
