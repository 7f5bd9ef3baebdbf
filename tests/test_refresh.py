"""Refresh of facts and marts: always equal to a full build, whatever has changed in the raw tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from mercata.plans import refresh as R
from mercata.plans.facts import build_order_facts
from mercata.sources.raw import RawTables
from mercata.sources.schemas import RAW_SCHEMAS
from mercata.sources.tables import current_tables


def _before_july():
    return F.col("order_purchase_timestamp") < F.lit(dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc))


def _assert_equals_full_build(tables, raw, cutoff="2018-08-31"):
    facts = build_order_facts(raw)
    expected = R.build_marts(facts, cutoff) | {R.FACTS: facts}
    for name, frame in expected.items():
        assert_same_rows(tables.read(name).toPandas()[frame.columns], frame.toPandas())


def _altered(raw):
    """The tables with changes of every kind, made up for the test; they touch orders of any month up to June 2018."""
    def some(share, *columns):
        return F.pmod(F.xxhash64(F.lit(share), *columns), F.lit(share)) == 0

    orders, early = raw.shop_orders, _before_july()
    shifted = F.when(early & some(97, "order_id"), F.add_months("order_purchase_timestamp", -2).cast("timestamp"))
    orders = orders.where(~(early & some(89, "order_id"))).withColumns({
        "order_status": F.when(early & some(53, "order_id"), "delivered").otherwise(F.col("order_status")),
        "order_purchase_timestamp": F.coalesce(shifted, "order_purchase_timestamp")})
    accounts = raw.buyer_accounts.withColumns({
        "customer_unique_id": F.when(some(101, "customer_id"), "moved").otherwise(F.col("customer_unique_id")),
        "customer_state": F.when(some(71, "customer_id"), "XX").otherwise(F.col("customer_state"))})
    lines = raw.order_lines.where(~some(61, "order_id")).unionByName(raw.order_lines.where(some(67, "order_id")))
    payments = raw.order_payments.withColumn(
        "payment_value", F.when(some(59, "order_id"), None).otherwise(F.col("payment_value")))
    return raw.replace(shop_orders=orders, buyer_accounts=accounts, order_lines=lines, order_payments=payments)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refreshed_tables_equal_their_full_builds(spark, data_root, out_dir, folder):
    raw = RawTables(spark, f"{data_root}/{folder}")
    altered = _altered(raw)
    first = R.warehouse_refresh(altered, out_dir)
    assert first.where("orders_before is not null").isEmpty() and not first.isEmpty()
    R.warehouse_refresh(raw, out_dir)
    tables = current_tables(spark, out_dir)
    _assert_equals_full_build(tables, raw)
    assert R.warehouse_refresh(raw, out_dir).isEmpty()
    assert current_tables(spark, out_dir).number == tables.number


def test_only_months_of_changed_orders_are_replaced_and_reported(spark, sf_dir, out_dir):
    raw = RawTables(spark, sf_dir)
    R.warehouse_refresh(raw.replace(shop_orders=raw.shop_orders.where(_before_july())), out_dir)
    before = current_tables(spark, out_dir)
    restated = {r.order_month.isoformat()[:7]: r for r in R.warehouse_refresh(raw, out_dir).collect()}
    after = current_tables(spark, out_dir)
    assert set(restated) == {month for month, path in after.parts[R.FACTS].items() if before.parts[R.FACTS].get(month) != path}
    assert min(restated) == "2018-07" and all(r.orders_before is None for r in restated.values())
    _assert_equals_full_build(after, raw)


def test_another_cutoff_builds_anew(spark, tiny_dir, out_dir):
    raw = RawTables(spark, tiny_dir)
    R.warehouse_refresh(raw, out_dir)
    assert R.warehouse_refresh(raw, out_dir, "2018-05-31").isEmpty()
    _assert_equals_full_build(current_tables(spark, out_dir), raw, "2018-05-31")
    with pytest.raises(ValueError):
        R.warehouse_refresh(raw, out_dir, "2018-05-30")


def test_changes_between_two_states_of_the_facts(spark, sf_dir, out_dir):
    raw = RawTables(spark, sf_dir)
    R.warehouse_refresh(raw, out_dir)
    before = current_tables(spark, out_dir)
    late = raw.shop_orders.where(~_before_july()).orderBy("order_id").limit(3).select("order_id").toPandas()["order_id"]
    orders = raw.shop_orders.where(F.col("order_id") != late[0]).withColumn(
        "order_status", F.when(F.col("order_id") == late[1], "lost").otherwise(F.col("order_status")))
    R.warehouse_refresh(raw.replace(shop_orders=orders), out_dir)
    changes = R.order_facts_changes(before, current_tables(spark, out_dir))
    assert {tuple(r[:2]): r.changed_columns for r in changes.collect()} == {
        (late[0], "removed"): [], (late[1], "changed"): ["order_status"]}
    assert len(changes.inputFiles()) <= 8  # of two months in two states


def test_an_order_has_one_fingerprint_though_its_account_comes_twice(spark):
    def table(name, *rows):
        schema = RAW_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)

    account = {"customer_id": "c", "customer_unique_id": "p"}
    raw = RawTables(spark, "").replace(
        shop_orders=table("shop_orders", {"order_id": "o", "customer_id": "c"}), buyer_accounts=table("buyer_accounts", account, account),
        order_lines=table("order_lines", {"order_id": "o"}), order_payments=table("order_payments"))
    moved = raw.replace(buyer_accounts=table("buyer_accounts", account, account | {"customer_city": "Lima"}))
    (before,), (now,) = R.order_fingerprints(raw).collect(), R.order_fingerprints(moved).collect()
    assert before.order_id == now.order_id == "o" and before.fingerprint != now.fingerprint
