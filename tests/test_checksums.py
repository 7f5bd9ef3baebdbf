"""Rows that differ between two tables, against a plain comparison of rows made up for the test."""

from __future__ import annotations

import math
import random
import re

import pytest

from mercata.operators.checksums import changed_rows, row_hash

SCHEMA = "id string, a string, b string, x double, n long"


def _equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or abs(a - b) < 0.005
    return a == b


def _expected(old, new):
    out = {}
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            out[key] = ("added" if key in new else "removed", [])
        elif names := [c for c, a, b in zip("abxn", old[key], new[key]) if not _equal(a, b)]:
            out[key] = ("changed", names)
    return out


@pytest.mark.parametrize("buckets", [1, 7, 1 << 16])
def test_changed_rows_are_those_of_a_plain_comparison(spark, buckets):
    draw = random.Random(buckets)
    values = [None, 0.0, -0.0, 1.0, 1.0049, 1.0051, 1.0149, math.nan, math.inf, -math.inf, 1e300]

    def row():
        return draw.choice([None, "", "x"]), draw.choice([None, "x", "X"]), draw.choice(values), draw.choice([None, 1, 2])

    old = {str(i): row() for i in range(400)}
    new = {key: row() if draw.random() < 0.5 else value for key, value in old.items() if draw.random() < 0.9}
    new |= {str(i): row() for i in range(400, 440)}
    frames = [spark.createDataFrame([(key, *value) for key, value in side.items()], SCHEMA) for side in (old, new)]

    def found(*sides):
        return {r.id: (r.change, r.changed_columns) for r in changed_rows(*sides, key="id", buckets=buckets).collect()}

    assert found(*frames) == _expected(old, new) and found(*frames[::-1]) == _expected(new, old)
    assert found(frames[0], frames[0]) == {} and found(frames[0].limit(0), frames[0].limit(0)) == {}


def test_a_value_that_moves_to_another_column_changes_the_hash(spark):
    rows = spark.createDataFrame([(1, "x", None), (1, None, "x")], "id long, a string, b string")
    assert rows.select(row_hash(*rows.columns)).distinct().count() == 2


def test_texts_are_compared_by_their_hashes(spark, capsys):
    old = spark.createDataFrame([("1", "a", None), ("2", "x", "y")], "id string, first string, second string")
    new = spark.createDataFrame([("1", "A", ""), ("2", "x", "y")], old.schema)
    changes = changed_rows(old, new, key="id")
    changes.explain()
    assert re.search(r"xxhash64\(first#\d+, 42\)", capsys.readouterr().out)
    assert [tuple(r) for r in changes.collect()] == [("1", "changed", ["first", "second"])]
