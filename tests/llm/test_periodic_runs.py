"""Periodic runs against a plain search for every period, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from mercata.llm import periodic_runs


def _runs(words: list) -> list[tuple[int, int, int]]:
    found, n = set(), len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        for at in range(period, n + 1):
            if at == n or words[at] != words[at - period]:
                length = at - start
                if length >= max(24, 3 * period) and not any(
                        all(words[i] == words[i + q] for i in range(start, at - q)) for q in range(1, period)):
                    found.add((start, length, period))
                start = at - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts() -> list[str | None]:
    draw, texts = random.Random(8), []
    for size in range(1, 60):
        root = [draw.choice("abcdefgh") for _ in range(size)]
        tail = root * 5
        texts.append(" ".join([draw.choice("abcxyz") for _ in range(draw.randint(0, 30))]
                              + tail[:draw.randint(3 * size - 2, 5 * size)] + [draw.choice("abcxyz") for _ in range(9)]))
    for _ in range(80):  # few different words, so that runs meet, overlap and hold other runs
        texts.append(" ".join(draw.choice("ab") * draw.choice((1, 1, 1, 9)) for _ in range(draw.randint(20, 300))))
    inner = ["a"] * 30 + ["b"]
    texts += [" ".join(inner * 4), " ".join((inner * 3 + ["c"]) * 3), "a " * 23, "a " * 24, "b\n" * 25]
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue = "a"
    for _ in range(9):
        thue += thue.translate(str.maketrans("ab", "ba"))
    return texts + [" ".join(fibonacci[-1]), " ".join(thue), " ".join(thue * 4), None, "", " \n", "one"]


def test_runs_are_those_of_a_plain_search(spark):
    texts = dict(enumerate(_texts()))
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, texts[5], 0), (5, texts[5], 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    collapsed = periodic_runs.collapse_runs(frame)
    found = collapsed.collect()
    assert len(found) == len(rows)
    most = {r.doc_id: r for r in periodic_runs.summarise_runs(collapsed).collect()}
    total = 0
    for row in found:
        words = (texts[5] if row.doc_id is None else texts[row.doc_id] or "").split()
        runs = _runs(words)
        total += len(runs)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.collapsed_text == kept
        got = most[row.doc_id]
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (got.n_runs, got.start, got.length, got.period) == (len(runs), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert got.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert total > 100
    assert periodic_runs.summarise_runs(periodic_runs.collapse_runs(frame.limit(0))).count() == 0


def test_very_long_texts(spark):
    rows = [(1, "word " * 300_000), (2, " ".join(f"w{i % 7919}" for i in range(100_000))), (3, " ".join(map(str, range(200_000))))]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(run) for run in found[1].runs] == [(0, 300_000, 1)] and found[1].collapsed_text == "word"
    assert [tuple(run) for run in found[2].runs] == [(0, 100_000, 7919)]
    assert not found[3].runs and found[3].collapsed_text == rows[2][1]


def test_successor_within_a_range():
    draw = np.random.default_rng(3)
    values = draw.permutation(500)
    start, end, least = draw.integers(0, 250, 400), draw.integers(250, 501, 400), draw.integers(0, 520, 400)
    found = periodic_runs.WaveletTree(values).successor(start, end, least)
    assert found.tolist() == [min((v for v in values[a:b].tolist() if v >= x), default=-1) for a, b, x in zip(start, end, least)]
