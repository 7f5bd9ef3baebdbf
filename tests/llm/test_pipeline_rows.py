"""Pipeline stages on odd rows and on columns named like those that the stages use; all texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

OTHERS = ["part", "size", "gone_id", "n_words", "tokens", "gone_hash", "row_hash", "spans", "pass", "finish", "score", "key"]


@pytest.fixture(scope="module")
def docs(spark, data_root):
    draw = random.Random(1)
    good = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").limit(60).collect()]
    texts = good + good[:3] + [None, "", " \n", "word", " ".join(draw.choice("abc") for _ in range(50))]
    rows = [(None if i == 9 else i, t, None if i % 3 else "web", *[f"{name}-{i}" for name in OTHERS]) for i, t in enumerate(texts)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in OTHERS))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_keeps_other_columns_and_takes_odd_rows(spark, data_root, docs, name, stage):
    folder = f"{data_root}/sf0.001"
    found = stage(spark, docs, folder).collect()
    assert found and not stage(spark, docs.limit(0), folder).collect()
    if name == "token files":
        assert len(found) == docs.count()
        return
    given = {tuple(r) for r in docs.collect()}
    assert all(tuple(r) in given for r in found) and found[0].__fields__ == docs.columns
    blank = {r.part for r in found if not (r.text or "").strip()}
    if name in ("near duplicates", "benchmark decontamination"):
        assert len(blank) >= 3
    if name == "near duplicates":
        assert not {"part-60", "part-61", "part-62"} & {r.part for r in found}
    if name == "source mix":
        assert not blank
