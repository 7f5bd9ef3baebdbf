"""Very long words, large benchmarks and work cut into many parts give the results of the ordinary way; all texts are made up."""

from __future__ import annotations

import random
import resource
import time

import numpy as np
import pytest

from mercata.llm import decontamination, lattice_scores, mixing, substring_dedup


def _lattice():
    draw = random.Random(5)
    pieces = {bytes([c]) for c in b"abc"} | {"".join(draw.choices("abc", k=draw.randint(2, 40))).encode() for _ in range(400)}
    return lattice_scores.Lattice(sorted(pieces), np.log(np.random.default_rng(5).random(len(pieces)) / len(pieces)))


def test_long_words_score_as_in_one_piece():
    lattice, draw = _lattice(), random.Random(6)
    for length in (1, 2, 39, 40, 41, 1023, 1024, 1025, 3000):
        word = np.frombuffer("".join(draw.choices("abc", k=length)).encode(), np.uint8)
        assert lattice._long_word(word) == pytest.approx(lattice._equal_lengths(word[None])[0])


def test_memory_does_not_grow_with_the_word():
    lattice, before, began = _lattice(), resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, time.time()
    assert lattice.score([b"abcab" * 100_000])[0] < -1000
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 100_000 and time.time() - began < 60


def test_large_benchmarks_are_joined_with_the_same_result(spark, data_root, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(3).selectExpr("CAST(NULL AS LONG) AS doc_id", "text"))
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")

    def found():
        return sorted(map(str, decontamination.contamination(docs, benchmark).drop("text").collect()))

    expected = found()
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert found() == expected and any("contaminated=True" in row for row in expected)


def test_more_parts_leave_the_mix_and_the_passages_as_they_are(spark, data_root, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "source", "text")

    def results():
        queue = mixing.fair_queue(docs).select("doc_id", "source", "queued", "taken")
        spans = substring_dedup.repeated_passages(docs).groupBy("found_id").agg({"n": "sum"})
        return sorted(map(str, queue.collect())), sorted(map(str, spans.collect()))

    expected = results()
    monkeypatch.setattr(mixing, "PART_ROWS", 3)
    monkeypatch.setattr(substring_dedup, "PARTITION_TEXT_BYTES", 10_000)
    assert results() == expected and all(expected)
