"""CSV files read in small splits equal the same files read by one task."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import StructType

from mercata.sources.export import read_exact_csv
from mercata.sources.split_csv import read_split_csv

SCHEMA = (StructType().add("id", "long").add("text", "string").add("other", "string").add("price", "double")
          .add("at", "timestamp"))


@pytest.fixture()
def small_splits(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _texts(seed):
    """Texts made up for the test, with quotes, commas and line breaks; a few are longer than several splits."""
    draw = random.Random(seed)
    parts = ["a", "b c", '"', '""', ",", "\n", "\n\n", "é", " ", "\r\n", "1,2"]
    for _ in range(300):
        yield "".join(draw.choice(parts) for _ in range(draw.choice((0, 1, 3, 8, 8, 900))))


def _write(path, seed, end="\n"):
    def quoted(value):
        return '"' + value.replace('"', '""') + '"'
    rows = ["id,text,other,price,at"]
    for i, text in enumerate(_texts(seed)):
        rows.append(f"{i},{quoted(text)},{'' if i % 3 else quoted('')},{i / 4 if i % 5 else ''},2018-01-02T03:04:05Z")
    path.write_bytes((end.join(rows) + end).encode())


def test_many_splits_give_the_records_of_one_task(spark, tmp_path, small_splits):
    folder = tmp_path / "files.csv"
    folder.mkdir()
    for seed in range(3):
        _write(folder / f"part-{seed}.csv", seed)
    found = read_split_csv(spark, str(folder), SCHEMA)
    expected = read_exact_csv(spark, str(folder), SCHEMA)
    assert found.rdd.getNumPartitions() > 20 and found.schema == expected.schema
    key = lambda row: (row.id, row.text or "", row.price or 0)
    assert sorted(found.collect(), key=key) == sorted(expected.collect(), key=key)


def test_windows_line_ends_and_blank_lines(spark, tmp_path, small_splits):
    (tmp_path / "a.csv").write_bytes(b'id,text,other,price,at\r\n1,"x\r\ny",,2.5,\r\n\r\n2,,"",,\r\n')
    assert sorted(tuple(r)[:4] for r in read_split_csv(spark, str(tmp_path / "a.csv"), SCHEMA).collect()) == [
        (1, "x\r\ny", None, 2.5), (2, None, "", None)]


@pytest.mark.parametrize("text", [
    "id,text,price,other,at\n1,a,b,2,\n", "id,text,other,price,at\n1,a,b,two,\n", "id,text,other,price,at\n1,a\n",
    'id,text,other,price,at\n1,"a,b,2,\n'])
def test_files_that_do_not_fit_are_refused(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception):
        read_split_csv(spark, str(tmp_path / "bad.csv"), SCHEMA).collect()
