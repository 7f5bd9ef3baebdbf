"""Mined URL rules against an enumeration of all token combinations, and URLs with very many tokens."""

from __future__ import annotations

import math
import random
from itertools import combinations

from mercata.llm import url_rules


def _tokens(url: str) -> tuple[str, ...]:
    host, _, path = url.partition("://")[2].partition("/")
    found = {f"host:{x}" for x in host.split(".")} | {f"path:{x}" for x in path.split("/")}
    return tuple(sorted(t for t in found if any(not c.isdigit() for c in t.partition(":")[2])))


def _best_rules(rows: list[tuple], min_support: float, min_confidence: float) -> dict:
    """Verdict and tokens for every page without a hand-written rule, from all combinations of tokens."""
    labelled = [(set(_tokens(url)), verdict) for url, rule, verdict in rows if rule]
    rules = []
    subsets = {s for tokens, _ in labelled for n in range(1, len(tokens) + 1) for s in combinations(sorted(tokens), n)}
    for subset in subsets:
        verdicts = [verdict for tokens, verdict in labelled if tokens.issuperset(subset)]
        for verdict in set(verdicts):
            hits = verdicts.count(verdict)
            if hits >= math.ceil(min_support * len(labelled)) and hits / len(verdicts) >= min_confidence:
                rules.append((hits / len(verdicts), hits, len(subset), verdict, subset))
    return {url: max((r for r in rules if set(_tokens(url)).issuperset(r[4])), default=(0, 0, 0, "allow", None))[3:]
            for url, rule, _ in rows if not rule}


def test_mined_verdicts_are_those_of_all_combinations(spark):
    draw = random.Random(11)
    urls = set()
    while len(urls) < 260:  # made-up URLs; words go together so that some tokens never part
        words = [w for pair in draw.sample([("a", "b"), ("c", "d", "e"), ("f",), ("g",), ("h", "i")], 2) for w in pair]
        host = f"{draw.choice(('x', 'y', 'z'))}.{draw.choice(('com', 'com', 'org', 'net'))}"
        urls.add(f"http://{host}/{draw.choice(('fr', 'de', 'it'))}/{'/'.join(words[:draw.randint(1, 5)])}/{len(urls) % 7}")
    pages = spark.createDataFrame([(u, "kept", i) for i, u in enumerate(sorted(urls))], "url string, tokens string, page int")
    for support, confidence in ((0.05, 0.8), (0.15, 0.6)):
        found = url_rules.judge_urls(pages, min_support=support, min_confidence=confidence).collect()
        expected = _best_rules([(r.url, r.rule, r.verdict) for r in found], support, confidence)
        assert len(found) == len(urls) and len(expected) > 60 and {r.tokens for r in found} == {"kept"}
        assert {r.url: (r.verdict, tuple(r.mined_tokens) if r.mined_tokens else None) for r in found if not r.rule} == expected


def test_deep_paths_are_mined_in_seconds(spark):
    deep = "/".join(f"folder-{chr(97 + i % 26)}{i}" for i in range(40))
    few = [f"http://a.com/de/{deep}", f"http://b.net/{deep}"]
    many = [f"http://h{i}.com/de/{deep}/p{i}" for i in range(30)] + [f"http://b{i}.net/folder-a0/q{i}" for i in range(9)]
    for urls in (few, many):
        found = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
        assert {r.verdict for r in found} == {"block"}
