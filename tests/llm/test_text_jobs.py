"""Text preparation jobs against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercata.llm import (decontamination, lattice_scores, mixing, near_duplicates, quality_model, repetition,
                         substring_dedup, token_counts, token_files, url_rules)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"


def _made_up_texts() -> list[tuple]:
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["été", "Ünder", "naïve", "don't", "x#y", "12", "日本語"]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passage, base = text(30), text(120).split()
    rows = [text(draw.randint(1, 90)) for _ in range(40)]
    rows += [f"{text(20)} {passage} {text(9)}" for _ in range(6)]
    for _ in range(8):
        copy = list(base)
        copy[draw.randrange(120)] = "changed"
        rows.append(" ".join(copy))
    rows += [" ".join(base)] * 3
    rows += [None, "", " \n\t ", "one", "two words", "a  b\n\n c\t\td ", "<|endoftext|> in a text", "▁x ▁", "x" * 3000,
             "line one here\nline one here\nother", "same five words come again " * 9, "word " * 30_000, "\u00a0\x1c\u3000a"]
    return [(i, t, [None, "b", "a", "ß"][i % 4], "en", len(t or "")) for i, t in enumerate(rows)]


TEXTS = _made_up_texts()


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(frame) -> dict:
    return {row.doc_id: row for row in frame.collect()}


def test_url_rules(spark):
    urls = {0: None, 1: "no scheme", 2: "http://A.Example.org/es/x?y", 3: "https://example.org/en/17#a", 4: "x://b.org/z",
            5: "http://notorg/", 6: "http://x.com/fr/?", 7: "http://x.com", 8: "http://bad.net/q/1", 9: "http://É.com/de/"}
    urls |= {i: f"http://s{i}.bad.com/de/{i}" for i in range(10, 60)}
    pages = spark.createDataFrame([(i, u, "kept") for i, u in urls.items()], "page_id long, url string, verdict string")
    rows = {r.page_id: r for r in url_rules.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(10)] == [
        ("", "", None), ("", "", None), ("a.example.org", "/es/x", "example.org/es/"),
        ("example.org", "/en/17", "example.org/en/1"), ("b.org", "/z", "org/"), ("notorg", "/", None),
        ("x.com", "/fr/", "com/fr/"), ("x.com", "", None), ("bad.net", "/q/1", None), ("É.com", "/de/", "com/de/")]
    assert rows[8].verdict == "block" and "host:bad" in rows[8].mined_tokens  # learned from the hosts under /de/
    assert rows[0].verdict == "allow"
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_token_counts(docs, empty):
    counts = token_counts.PartCounts(f"{TOKENIZERS}/piece_bpe_32k.model")
    rows = _by_id(token_counts.token_counts(docs, f"{TOKENIZERS}/piece_bpe_32k.model"))
    for i, text, *_ in TEXTS:
        expected = len(counts.model.encode(text or ""))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (
            len((text or "").encode()), expected, expected > 4096)
    assert token_counts.token_counts(empty, f"{TOKENIZERS}/piece_bpe_32k.model").count() == 0


def test_repeated_passages(docs, empty):
    rows, owner = _by_id(substring_dedup.remove_repeated_passages(docs)), {}
    for i, text, *_ in TEXTS:
        words = _words(text)
        gone = [False] * len(words)
        for at in range(len(words) - 12):
            if owner.setdefault(tuple(words[at:at + 13]), i) < i:
                gone[at:at + 13] = [True] * 13
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(words), sum(gone), kept.decode())
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_contamination(spark, docs, empty):
    items = [(7, TEXTS[3][1]), (10, TEXTS[45][1]), (9, "TWO, words!"), (8, None), (6, "..."), (5, TEXTS[45][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = {tuple(w[a:a + 13]): None for _, t in items for w in [split(t)] for a in range(max(1, len(w) - 12)) if w}
    holders = {key: {i for i, t in items for w in [split(t)] if key in {
        tuple(w[a:a + 13]) for a in range(max(1, len(w) - 12))}} for key in windows}
    rows = _by_id(decontamination.contamination(docs.withColumn("n_hit", F.lit("own")), benchmark))
    for i, text, *_ in TEXTS:
        words, hit, found = split(text), set(), set()
        for size in {len(key) for key in windows}:
            for at in range(len(words) - size + 1):
                if (key := tuple(words[at:at + size])) in windows:
                    hit.update(range(at, at + size))
                    found |= holders[key]
        assert (rows[i].n_words, rows[i].n_hit, rows[i].item_ids, rows[i].contaminated) == (
            len(words), len(hit), sorted(map(str, found)), bool(hit) and 20 * len(hit) >= len(words))
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(empty, benchmark).count() == 0


def test_repetition_rules(docs, empty):
    rows = _by_id(repetition.repetition_rules(docs))
    for i, text, *_ in TEXTS:
        words = [w.decode() for w in _words(text)]
        windows = [tuple(words[a:a + 5]) for a in range(len(words) - 4)]
        counts, covered, seen, repeats = Counter(windows), set(), set(), 0
        for at, key in enumerate(windows):
            covered.update(range(at, at + 5) if counts[key] > 1 else ())
        for line in (text or "").split("\n"):
            if line.encode().split():
                repeats += line in seen
                seen.add(line)
        got = rows[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered))
        assert got.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (got.kept and got.base_failed)
    assert repetition.repetition_rules(empty).count() == 0


def test_source_mix(docs, empty):
    rows = mixing.fair_queue(docs).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, *_ in TEXTS]
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        assert row.size == len(_words(row.text)) and 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
    # share the budget by weight again and again until no source exceeds its limit
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2, 3)))
    left, full = 1.5 * sum(sizes.values()), {}
    while True:
        shares = {s: left * w / sum(v for k, v in weights.items() if k not in full)
                  for s, w in weights.items() if s not in full}
        over = {s: 2.0 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]}
        if not over:
            break
        full |= over
        left -= sum(over.values())
    for source, target in (full | shares).items():
        assert targets[source] == pytest.approx(target) and abs(taken[source] - target) <= 1
    assert {r.doc_id: r.taken for r in mixing.fair_queue(docs.repartition(7)).collect()} == {
        r.doc_id: r.taken for r in rows}
    assert mixing.mix(docs).columns == docs.columns and mixing.fair_queue(empty).count() == 0


def test_mix_amounts_are_those_of_the_queue_sorted_by_finish_time(docs):
    rows = mixing.fair_queue(docs).collect()
    targets = {r.source: r.target for r in rows}
    words = sorted(((r.queued + r.source_size * i + n) / r.target, r.doc_id)
                   for r in rows for i in range(mixing.MAX_PASSES) for n in range(1, r.size + 1))
    taken = Counter(doc_id for _, doc_id in words[:round(sum(targets.values()))])
    # a source's last word may fall on either side of the cut
    assert sum(abs(taken[r.doc_id] - r.taken) for r in rows) <= len(targets)


def test_pairs_are_summed_in_linear_time():
    draw = np.random.default_rng(1)
    model = quality_model.FactorisationMachine(0.3, draw.random(6), draw.random((6, 3)), np.zeros(6), np.ones(6))
    x = draw.random(6)
    pairs = sum(model.factors[i] @ model.factors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert model.logits(x[None])[0] == pytest.approx(0.3 + x @ model.linear + pairs)


def test_quality_scores_of_held_out_documents(spark, data_root, docs, empty):
    folder = f"{data_root}/sf0.1"
    rows = quality_model.run_quality_scores(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and r.predicted == (r.score >= 0.7) for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    labels = spark.createDataFrame([(1, 1), (99, None)], "doc_id long, quality int")
    model = quality_model.fit_quality_model(docs, labels)
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, model).collect())
    assert quality_model.score_quality(empty, quality_model.fit_quality_model(empty, labels)).count() == 0


def test_token_files_round_trip(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    token_files.write_token_files(docs, path, str(tmp_path / "files"), shard_tokens=500)
    rows, start = _by_id(token_files.read_token_files(spark, str(tmp_path / "files"))), 0
    tokenizer = Tokenizer.from_file(path)
    for i, text, *_ in TEXTS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(empty, path, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (3, "c"), (3, "c"), (3, "d e f"), (None, None)], "doc_id long, text string")
    token_files.write_token_files(odd, path, str(tmp_path / "odd"))
    found = sorted((r.start, r.n_tokens) for r in token_files.read_token_files(spark, str(tmp_path / "odd")).collect())
    assert len(found) == 5 and all(a[0] + a[1] == b[0] for a, b in zip(found, found[1:]))


def test_index_finds_each_id_and_no_other():
    ids = np.unique(np.random.default_rng(2).integers(-2**62, 2**62, 20_000))
    index = token_files.build_index(ids, np.arange(len(ids)))
    assert (token_files.look_up(ids, index) == np.arange(len(ids))).all()
    assert (token_files.look_up(ids + 1, index) >= 0).mean() < 1e-3


def _classes(texts: dict, size: int = 4) -> dict:
    sets = {i: {tuple(w[a:a + size]) for a in range(max(1, len(w) - size + 1))} if w else set()
            for i, w in ((i, (t or "").encode().lower().split()) for i, t in texts.items())}
    label = {i: i for i in sets}
    for _ in sets:
        before = dict(label)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates(spark, docs, empty):
    rows = _by_id(near_duplicates.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in rows.items()} == _classes({i: t for i, t, *_ in TEXTS})
    assert all(r.kept == (i == r.component_id) for i, r in rows.items())
    assert near_duplicates.near_duplicates(empty).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (4, "A B"), (5, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.kept) for r in near_duplicates.near_duplicates(odd).collect()) == [
        (0, True), (3, True), (3, True), (4, False), (5, True)]


def test_near_duplicates_within_a_shared_template(spark):
    """Pairs of near copies among many made-up texts that are alike by two thirds."""
    draw, texts = random.Random(6), {}
    template = [f"t{i}" for i in range(160)]
    for i in range(0, 600, 2):
        own = template + [f"u{i}-{j}" for j in range(40)]
        copy = list(own)
        for _ in range(4):
            copy[draw.randrange(200)] = f"c{draw.random()}"
        texts |= {i: " ".join(own), i + 1: " ".join(copy)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = _by_id(near_duplicates.near_duplicates(frame))
    assert {i: r.component_id for i, r in rows.items()} == {i: i - i % 2 for i in texts}


def test_near_duplicates_that_are_little_more_than_a_shared_passage(spark):
    """Two made-up near copies whose whole passage many longer texts hold too."""
    passage = [f"p{i}" for i in range(103)]
    texts = {i: passage + [f"u{i}-{j}" for j in range(43 if i < 200 else 3)] for i in range(202)}
    frame = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    rows = _by_id(near_duplicates.near_duplicates(frame))
    assert {i: r.component_id for i, r in rows.items()} == {i: min(i, 200) for i in texts}


def test_long_near_copies_close_to_the_threshold(spark):
    """Made-up pairs alike by 0.81 that share 10 of their 117 shingles outside a common template."""
    template, texts = [f"t{i}" for i in range(903)], {}
    for i in range(400):
        texts[i] = " ".join(template + [f"q{i // 2}-{j}" for j in range(10)] + [f"u{i}-{j}" for j in range(107)])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = _by_id(near_duplicates.near_duplicates(frame))
    assert {i: r.component_id for i, r in rows.items()} == {i: i - i % 2 for i in texts}


def test_long_chains_are_connected(spark):
    links = spark.range(1, 70).select((F.col("id") - 1).alias("leader"), F.col("id").alias("member"))
    assert {(r.node, r.label) for r in near_duplicates.connected(links).collect()} == {(i, 0) for i in range(70)}


def test_lattice_sums_all_segmentations():
    pieces = {b"a": .3, b"b": .2, b"ab": .1, b"aba": .05, b"ba": .04}

    def total(word):
        return 1.0 if not word else sum(p * total(word[len(k):]) for k, p in pieces.items() if word.startswith(k))

    words = [b"a", b"ab", b"abab", b"babaab", b"ab" * 40]
    scores = lattice_scores.Lattice(list(pieces), np.log(list(pieces.values()))).score(words)
    assert scores[:4] == pytest.approx([math.log10(total(w)) for w in words[:4]])
    assert -60 < scores[4] < 0


def test_lattice_scores(docs, empty):
    rows = _by_id(lattice_scores.lattice_scores(docs, f"{TOKENIZERS}/byte_bpe_50k.tiktoken"))
    tokens = {i: [w.lower() for w in _words(t)] + [None] for i, t, *_ in TEXTS}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 10 for w in t)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            len(words), sum(counts[w] > 0 for w in words), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert lattice_scores.lattice_scores(empty, f"{TOKENIZERS}/byte_bpe_50k.tiktoken").count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        sizes.append(kept.count())
        docs = kept
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.6 * sizes[0]
