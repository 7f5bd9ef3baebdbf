"""Raw load, gated warehouse build and the incremental order merge."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from mercata.plans import warehouse as W
from mercata.plans.facts import build_order_facts
from mercata.sources.raw import RawTables, SchemaMismatch
from mercata.sources.schemas import MARKETPLACE_TABLES, RAW_SCHEMAS
from mercata.sources.tables import current_path, current_tables, read_table, write_table

ORDER_SCHEMA = ("order_id string, order_status string, order_purchase_timestamp timestamp, "
                "total_item_value double, total_payment_value double")


def _ts(day):
    return dt.datetime(2018, 1, day, tzinfo=dt.timezone.utc)


def test_load_copies_every_row_and_is_repeatable(spark, data_root, out_dir):
    source = f"{data_root}/odd"
    first = {r.table_name: r.loaded_rows for r in W.run_raw_tables_load(spark, source, out_dir).collect()}
    again = {r.table_name: r.loaded_rows for r in W.run_raw_tables_load(spark, source, out_dir).collect()}
    assert first == again
    for name in MARKETPLACE_TABLES:
        raw = spark.read.parquet(f"{source}/{name}.parquet")
        assert first[name] == raw.count()
        assert read_table(spark, out_dir, name).exceptAll(raw).isEmpty()


def test_load_refuses_a_wrong_schema_before_writing(spark, data_root, tmp_path, out_dir):
    folder = tmp_path / "raw"
    folder.mkdir()
    for name in MARKETPLACE_TABLES:
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    bad = spark.read.parquet(f"{data_root}/sf0.001/merchants.parquet").withColumn(
        "seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("long"))
    (folder / "merchants.parquet").unlink()
    bad.write.parquet(str(folder / "merchants.parquet"))
    with pytest.raises(SchemaMismatch):
        W.run_raw_tables_load(spark, str(folder), out_dir)
    assert all(current_path(spark, out_dir, name) is None for name in MARKETPLACE_TABLES)


def test_build_publishes_only_when_checks_pass(spark, sf_dir, out_dir):
    report = {r.table_name: r for r in W.run_warehouse_build(spark, sf_dir, out_dir).collect()}
    checks = read_table(spark, out_dir, "quality_checks")
    passed = checks.where(~F.col("passed")).isEmpty()
    assert report["order_facts"].published is passed
    assert (current_path(spark, out_dir, "order_facts") is not None) is passed
    assert report["order_facts"].rows == spark.read.parquet(f"{sf_dir}/shop_orders.parquet").count()


def _write_small_shop(spark, folder, price):
    """Two delivered orders of two persons, with nothing for a raw check to find."""
    day = "TIMESTAMP '2018-0{0}-0{1} 10:00:00'"
    texts = {
        "shop_orders": "VALUES " + ", ".join(
            f"('o{i}', 'c{i}', 'delivered', {day.format(i, 1)}, {day.format(i, 1)}, {day.format(i, 2)}, "
            f"{day.format(i, 4)}, {day.format(i, 8)})" for i in (1, 2)),
        "buyer_accounts": "VALUES ('c1', 'p1', '01001', 'a', 'SP'), ('c2', 'p2', '01001', 'a', 'SP')",
        "order_lines": f"VALUES ('o1', 1, 'x', 's', {day.format(1, 3)}, 5, 1), "
                       f"('o2', 1, 'x', 's', {day.format(2, 3)}, {price}, 1)",
        "order_payments": "VALUES ('o1', 1, 'card', 1, 6), ('o2', 1, 'card', 1, 6)",
        "catalog_products": "VALUES ('x', 'toys', 1, 1, 1, 1, 1, 1, 1)",
        "merchants": "VALUES ('s', '01001', 'a', 'SP')",
    }
    for name, text in texts.items():
        schema = RAW_SCHEMAS[name]
        rows = spark.sql(f"SELECT * FROM {text}").toDF(*schema.names)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{folder}/{name}.parquet")


def test_clean_tables_are_published_together(spark, tmp_path, out_dir):
    _write_small_shop(spark, tmp_path / "raw", price="5")
    report = W.run_warehouse_build(spark, str(tmp_path / "raw"), out_dir).collect()
    assert all(r.published for r in report)
    assert all(current_path(spark, out_dir, r.table_name) == r.path for r in report)
    assert read_table(spark, out_dir, "order_facts").count() == 2
    assert set(current_tables(spark, out_dir).changed.values()) == {1}


def test_a_broken_mart_blocks_publication(spark, tmp_path, out_dir):
    # a line without a price passes the raw checks, but leaves the line facts without a total
    _write_small_shop(spark, tmp_path / "raw", price="NULL")
    report = W.run_warehouse_build(spark, str(tmp_path / "raw"), out_dir).collect()
    assert [r.table_name for r in report if r.published] == ["quality_checks"]
    failed = read_table(spark, out_dir, "quality_checks").where("not passed").collect()
    assert ("not_null", "order_item_facts", "item_total_value", 1) in [tuple(r)[:4] for r in failed]
    assert all(r.table_name.startswith("order_item") for r in failed)


def test_merge_replaces_by_order_id_and_loads_empty_target(spark):
    target = spark.createDataFrame([("a", "shipped", _ts(1), 1.0, 1.0), ("b", "shipped", _ts(3), 2.0, 2.0)],
                                   ORDER_SCHEMA)
    candidates = spark.createDataFrame([
        ("a", "delivered", _ts(1), 1.0, 1.5),   # older than the target's latest: only with a lookback
        ("b", "delivered", _ts(3), 2.0, 2.0),   # tie at the latest: only with a lookback
        ("c", "created", _ts(4), 3.0, None),
    ], ORDER_SCHEMA)

    def merged(lookback):
        rows = W.merge_new_orders(target, W.new_orders(candidates, target, lookback)).collect()
        return {r.order_id: r.order_status for r in rows}

    assert merged(0) == {"a": "shipped", "b": "shipped", "c": "created"}
    assert merged(1) == {"a": "shipped", "b": "delivered", "c": "created"}
    assert merged(5) == {"a": "delivered", "b": "delivered", "c": "created"}
    empty = spark.createDataFrame([], ORDER_SCHEMA)
    assert W.new_orders(candidates, empty).count() == 3


def test_incremental_job_twice_gives_the_same_table(spark, sf_dir, out_dir):
    first = W.run_order_facts_incremental(spark, sf_dir, out_dir).toPandas()
    second = W.run_order_facts_incremental(spark, sf_dir, out_dir).toPandas()
    assert len(first) == len(second) == first["order_id"].nunique()
    assert sorted(first["order_id"]) == sorted(second["order_id"])


def test_merge_keeps_all_columns_and_leaves_other_months_alone(spark, sf_dir, out_dir):
    """New orders of two months arrive at a table that a full build wrote, under its own name."""
    raw, cutoff = RawTables(spark, sf_dir), dt.datetime(2018, 7, 10, tzinfo=dt.timezone.utc)
    until = raw.replace(shop_orders=raw.shop_orders.where(F.col("order_purchase_timestamp") < F.lit(cutoff)))
    write_table(build_order_facts(until), out_dir, "order_facts")
    W.order_facts_incremental(until, out_dir)
    before = current_tables(spark, out_dir).parts["order_facts"]
    merged = W.order_facts_incremental(raw, out_dir)
    assert_same_rows(merged.toPandas(), build_order_facts(raw).toPandas(), key=["order_id"])
    after = current_tables(spark, out_dir).parts["order_facts"]
    assert {month for month in after if after[month] != before.get(month)} == {
        month for month in after if "2018-07" <= month < "none"}
    number = current_tables(spark, out_dir).number
    W.order_facts_incremental(raw, out_dir)
    assert current_tables(spark, out_dir).number == number


def test_merges_at_once_lose_and_repeat_nothing(spark, sf_dir, out_dir, monkeypatch):
    """A second merge, of later orders, is committed while the first is still at work."""
    raw = RawTables(spark, sf_dir)

    def until(year, month):
        end = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
        return raw.replace(shop_orders=raw.shop_orders.where(F.col("order_purchase_timestamp") < F.lit(end)))

    W.order_facts_incremental(until(2018, 1), out_dir)
    merge, others = W.merge_new_orders, [until(2018, 3)]

    def interrupted(target, new):
        if others:
            W.order_facts_incremental(others.pop(), out_dir)
        return merge(target, new)

    monkeypatch.setattr(W, "merge_new_orders", interrupted)
    W.order_facts_incremental(until(2018, 2), out_dir)
    expected = until(2018, 3).shop_orders.select("order_id").toPandas()
    assert sorted(read_table(spark, out_dir, "order_facts").toPandas()["order_id"]) == sorted(expected["order_id"])
