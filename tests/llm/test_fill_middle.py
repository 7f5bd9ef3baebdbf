"""Fill-in-the-middle forms against a plain version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from mercata.llm import fill_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    draw = random.Random(3)
    parts = ["a", "été", "日本語", " x", "😀", "long" * 60, "<", "P>", "<S", "<<", "$1"]
    gaps = [" ", "\n", "\t ", "  ", " \x0b"]
    texts = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    return texts + [t.strip() for t in texts[:50]] + [
        None, "", " ", " \n ", "one", " one", "one ", "with <P> inside", "x" * 70_000, "short " * 3000 + "y" * 5000 + " z" * 4000]


def _expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    cuts = [0, *(m.end() for m in TOKEN.finditer(text))]
    n = len(cuts) - 1
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:cuts[a]], text[cuts[a]:cuts[b]], text[cuts[b]:]
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_and_restored_texts(spark):
    texts = dict(enumerate(_texts()))
    rows = [(i, t, 1) for i, t in texts.items()] + [(None, "no id here", 2), (3, texts[3], 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, output int")
    found = fill_middle.fill_in_middle(frame).withColumn("restored", fill_middle.restored_text()).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for row in found:
        text = texts.get(row.doc_id, "no id here")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == _expected(row.doc_id, text)
        assert row.restored == (text or "")
    assert fill_middle.fill_in_middle(frame.limit(0)).count() == 0
    never = fill_middle.fill_in_middle(frame, cut_percent=0)
    assert never.where(F.col("form") != "plain").isEmpty()


def test_index_gives_every_offset_exactly():
    draw = np.random.default_rng(5)
    lists = [np.cumsum(draw.integers(1, top, size)) for top, size in ((9, 5000), (4000, 700), (2, 1), (50, 0), (10**9, 40))]
    lists.append(np.append(np.arange(3000), 10**12))
    offsets, bounds = np.concatenate(lists), np.concatenate([[0], np.cumsum([len(part) for part in lists])])
    for limit in (127, 3):
        index = fill_middle.fit_rank_index(offsets, bounds, limit)
        assert (index.look_up(np.arange(len(offsets))) == offsets).all()
        assert np.abs(index.residual.astype(int)).max() <= limit
    assert len(fill_middle.fit_rank_index(offsets, bounds).first) < len(offsets) / 3
