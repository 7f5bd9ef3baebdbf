"""Commits: one writer a number, refused writes after a change, and appends that overlap."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from mercata.sources import tables as T

LANDING = "ingested_at timestamp, source string, payload string"


def _write(spark, root, table, rows):
    return {T.WHOLE: T.write_version(spark.createDataFrame([(i,) for i in rows], "id long"), root, table)}


def test_a_commit_is_refused_after_a_table_it_read_changed(spark, out_dir):
    base = T.commit(T.Tables(spark, out_dir), {"a": _write(spark, out_dir, "a", [1]), "b": _write(spark, out_dir, "b", [2])})
    T.commit(base, {"a": _write(spark, out_dir, "a", [3])}, read=["a"])
    with pytest.raises(T.ConflictingWrite):
        T.commit(base, {"c": _write(spark, out_dir, "c", [4])}, read=["a"])
    T.commit(base, {"c": _write(spark, out_dir, "c", [5])}, read=["b"])
    now = T.current_tables(spark, out_dir)
    assert now.number == 3 and {t: now.read(t).first().id for t in "abc"} == {"a": 3, "b": 2, "c": 5}
    assert base.read("a").first().id == 1  # an earlier state stays readable


def test_each_commit_number_goes_to_one_writer(spark, out_dir):
    with ThreadPoolExecutor(6) as pool:
        won = list(pool.map(lambda i: T._create(spark, f"{out_dir}/numbers/7.json", str(i)), range(12)))
    assert won.count(True) == 1 and T._names(spark, f"{out_dir}/numbers") == ["7.json"]

    def add(i):
        T.update(spark, out_dir, ["sum"], lambda tables: {"sum": tables.parts.get("sum", {}) | {str(i): "folder"}})

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(8)))
    assert set(T.current_tables(spark, out_dir).parts["sum"]) == set(map(str, range(8)))


def test_versions_are_compressed_with_zstandard(spark, tmp_path):
    path = T.write_version(spark.range(3), str(tmp_path), "numbers")
    assert spark.read.parquet(path).count() == 3
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(path).inputFiles())
