"""Intake of order lines: faults, what is added, and the filter of known lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercata.operators import known_keys as K
from mercata.plans import intake as I
from mercata.sources.raw import RawTables
from mercata.sources.tables import current_tables


def test_filter_finds_all_known_keys_and_few_others(spark):
    keys = ["a", "b"]
    known = spark.range(20_000).selectExpr("string(id div 2) AS a", "id % 2 AS b")
    others = spark.range(50_000).selectExpr("string(id) AS a", "2L AS b")
    bitmaps = K.key_filter(known, keys).cache()
    size = K.filter_size(bitmaps)
    assert size >= 20_000 * K.BITS_PER_KEY
    assert K.maybe_known(known, keys, bitmaps, size).count() == 20_000
    assert K.maybe_known(others, keys, bitmaps, size).count() < 200
    more = bitmaps.unionByName(K.key_filter(others, keys, size))
    assert K.maybe_known(others.unionByName(known), keys, more, size).count() == 70_000
    assert K.filter_size(K.key_filter(known, keys, 32_768)) is None and K.filter_size(bitmaps.limit(0)) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlapping_extracts_are_taken_in_once(spark, data_root, out_dir, folder):
    raw = RawTables(spark, f"{data_root}/{folder}")
    lines = raw.order_lines.toPandas()
    orders, products, sellers = (set(raw[t].toPandas()[c]) for t, c in (
        ("shop_orders", "order_id"), ("catalog_products", "product_id"), ("merchants", "seller_id")))
    loaded, ends = Counter(), [None, dt.datetime(2017, 9, 1), dt.datetime(2018, 3, 1), None]
    for number, (start, end) in enumerate(zip(ends, ends[1:])):
        inside = F.lit(True)
        picked = lines["order_id"].notna()
        if start:  # each extract reaches back into the one before
            start = start - dt.timedelta(days=30)
            inside &= F.col("shipping_limit_date") >= F.lit(start.replace(tzinfo=dt.timezone.utc))
            picked &= lines["shipping_limit_date"] >= start
        if end:
            inside &= F.col("shipping_limit_date") < F.lit(end.replace(tzinfo=dt.timezone.utc))
            picked &= lines["shipping_limit_date"] < end
        found = {tuple(r)[:2]: tuple(r)[2:] for r in I.order_lines_intake(raw.order_lines.where(inside), raw, out_dir).collect()}
        expected = {}
        for key, rows in lines[picked].groupby(I.LINE_KEY):
            flags = (key in loaded, len(rows) > 1, key[0] not in orders, any(p not in products for p in rows["product_id"]),
                     any(s not in sellers for s in rows["seller_id"]))
            expected[key] = (len(rows), *flags)
        faulty = {key: value for key, value in expected.items() if any(value[1:])}
        assert found == faulty and faulty
        loaded.update(key for key in expected if key not in faulty)
        held = current_tables(spark, out_dir).read(I.LINES).select(*I.LINE_KEY).collect()
        assert Counter(map(tuple, held)) == loaded
        commits = current_tables(spark, out_dir).number
        I.order_lines_intake(raw.order_lines.where(inside), raw, out_dir)
        assert current_tables(spark, out_dir).number == commits == number + 1
