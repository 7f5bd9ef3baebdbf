"""Top-k search against scores computed one by one, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from mercata.llm import top_matches


def _expected(rows: list[tuple], k: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, q in usable:
        if query % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in usable if i != query and len(v) == len(q))
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def _found(frame, k: int) -> list[tuple]:
    return sorted(tuple(r) for r in top_matches.top_matches(frame, F.col("vec_id") % 5 == 0, k).collect())


@pytest.mark.parametrize("k", [1, 5, 70, 1000])
def test_matches_are_those_of_a_plain_search(spark, k):
    draw = random.Random(k)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[i % 7][1]) for i in range(300, 420)]  # copies, so that many scores are equal
    rows += [(420, None), (421, [1.0, None] * 3), (425, [math.nan] * 6), (430, [math.inf] * 6), (435, [0.5, 0.25]), (436, [-1.0, 2.0]),
             (440, []), (450, [0.0] * 6), (None, [1.0] * 6), (7, [1.0] * 6)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, score int")
    assert _found(frame.repartition(5), k) == _expected(rows, k)


def test_large_numbers_repeated_queries_and_empty_tables(spark):
    draw = random.Random(2)
    rows = [(i, [draw.uniform(-1, 1) * 10.0**draw.choice((0, 3, 6)) for _ in range(4)]) for i in range(60)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert _found(frame, 3) == _expected(rows, 3)
    twice = rows + [rows[5]]
    assert _found(spark.createDataFrame(twice, frame.schema), 3) == _expected(twice, 3)
    huge = spark.createDataFrame([(0, [1e300, 1.0]), (1, [1e300, 1.0]), (2, [-1e300, 1.0])], frame.schema)
    assert [(r[2], r[3]) for r in _found(huge, 2)] == [(1, top_matches.MAX_SCORE), (2, -top_matches.MAX_SCORE)]
    assert _found(frame.limit(0), 3) == [] and _found(frame.where("vec_id = 5"), 3) == []
