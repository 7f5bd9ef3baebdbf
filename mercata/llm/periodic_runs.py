"""Stretches of a text that repeat the same few words again and again.

A run is a stretch of words with a smallest period that fits into it three times or more.
Any run holds a block of words, one of a grid of blocks for each dyadic length, that occurs
again one period later: the next occurrence in the window beside a block is the next member
of a progression whose difference is the period.  Occurrences come from a suffix array over
the words of many texts, whose wavelet tree answers "the smallest position from here on
within this range"; each candidate period is then extended both ways as far as it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.text import Words, covered, map_chunks, split_words

MIN_WORDS = 24
REPEATS = 3


class StretchNames:
    """Names of all stretches of 1, 2, 4, ... symbols, and the positions in suffix order.

    Two stretches have one name exactly if they are equal.  Every text ends in a symbol of
    its own, so equal stretches never reach beyond a text.
    """

    def __init__(self, words: Words):
        documents = np.arange(len(words.counts))
        at, ends = np.arange(len(words.starts)) + words.documents, words.bounds[1:] + documents
        hashes = words.hashes() if len(at) else np.zeros(0, np.uint64)
        by_word = np.argsort(hashes)
        self.order = np.concatenate([at[by_word], ends])
        size = len(self.order)
        new = np.ones(size + 1, bool)  # slots at which another name starts
        new[1:len(at)] = np.diff(hashes[by_word]) != 0
        slots, names = np.arange(size), np.empty(size, np.int32)
        names[self.order] = np.maximum.accumulate(np.where(new[:-1], slots, 0))
        self.levels = [names]
        while len(tied := np.flatnonzero(~(new[:-1] & new[1:]))):
            places = self.order[tied]
            keys = names[places].astype(np.int64) * size + names[places + (1 << len(self.levels) - 1)]
            by_key = np.argsort(keys, kind="stable")
            places, keys = places[by_key], keys[by_key]
            self.order[tied] = places
            new[tied] |= np.append(True, np.diff(keys) != 0)
            names = names.copy()
            names[places] = np.maximum.accumulate(np.where(new[:-1], slots, 0))[tied]
            self.levels.append(names)

    def same(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the stretches of ``length`` symbols at ``a`` and ``b`` are equal."""
        level = length.bit_length() - 1
        if level >= len(self.levels):
            return np.zeros(len(a), bool)
        names, rest = self.levels[level], length - (1 << level)
        out = names[a] == names[b]
        out[out] = names[a[out] + rest] == names[b[out] + rest]
        return out

    def common(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols before, and from, ``a`` and ``b > a`` on are the same."""
        before, after = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            names = self.levels[level]
            after += (names[a + after] == names[b + after]) * (1 << level)
            left = a - before - (1 << level)
            inside = np.maximum(left, 0)
            before += ((left >= 0) & (names[inside] == names[inside + b - a])) * (1 << level)
        return before, after


class WaveletTree:
    """Order statistics of any range of ``values``, by one pass over their bits."""

    def __init__(self, values: np.ndarray):
        self.bits, self.zeros = int(values.max(initial=0)).bit_length(), []
        for bit in reversed(range(self.bits)):
            zero = (values >> bit) & 1 == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero, dtype=np.int32)]))
            values = np.concatenate([values[zero], values[~zero]])

    def successor(self, start: np.ndarray, end: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value from ``least`` on within each range ``start:end``, or -1."""
        rank, low, high = np.zeros(len(start), np.int64), start, end
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            one = (least >> bit) & 1 == 1
            rank += np.where(one, zeros[high] - zeros[low], 0)
            low, high = (np.where(one, zeros[-1] + side - zeros[side], zeros[side]) for side in (low, high))
        rank = np.where(least >> self.bits, end - start, rank)
        found, value, low, high = rank < end - start, np.zeros(len(start), np.int64), start, end
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            smaller = zeros[high] - zeros[low]
            one = rank >= smaller
            rank, value = np.where(one, rank - smaller, rank), value | (one.astype(np.int64) << bit)
            low, high = (np.where(one, zeros[-1] + side - zeros[side], zeros[side]) for side in (low, high))
        return np.where(found, value, -1)


def _grids(size: int) -> Iterator[tuple[int, int]]:
    """Block lengths (8, 12, 16, 24, 32, ...) and the step between blocks of each.

    A length serves the periods up to it that the length before doesn't.  Every run of such a
    period p holds a whole block and p words after it.
    """
    length, above, step = MIN_WORDS // REPEATS, 0, MIN_WORDS - 2 * (MIN_WORDS // REPEATS) + 1
    while length + above < size:
        yield length, step
        above, length = length, length * 3 // 2 if length & (length - 1) == 0 else length * 4 // 3
        step = (REPEATS - 1) * (above + 1) - length + 1


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words (counted over all texts), lengths and periods of all runs, in order of first word and period."""
    names = StretchNames(words)
    shortest = MIN_WORDS // REPEATS
    repeats = names.same(names.order[:-1], names.order[1:], shortest)
    occurrences = names.order[np.append(repeats, False) | np.insert(repeats, 0, False)]
    starts, periods = [], []
    if len(occurrences):
        tree = WaveletTree(occurrences)
        slot = np.full(len(names.order), -1)
        slot[occurrences] = np.arange(len(occurrences))
        for length, step in _grids(len(names.order)):
            border = np.concatenate([[True], ~names.same(occurrences[:-1], occurrences[1:], length), [True]])
            if border.all():
                break
            edges = np.flatnonzero(border)
            blocks = np.arange(0, len(names.order), step)
            blocks = blocks[slot[blocks] >= 0]
            group = np.searchsorted(edges, slot[blocks], "right") - 1
            held = edges[group + 1] - edges[group] > 1
            blocks, group = blocks[held], group[held]
            period = tree.successor(edges[group], edges[group + 1], blocks + 1) - blocks
            near = (period > 0) & (period <= length)
            starts.append(blocks[near])
            periods.append(period[near])
    start, period = (np.concatenate(part) if part else np.zeros(0, np.int64) for part in (starts, periods))
    before, after = names.common(start, start + period)
    length = before + after + period
    is_run = length >= np.maximum(MIN_WORDS, REPEATS * period)
    runs = np.unique(np.stack([start - before, period, length])[:, is_run], axis=1)
    ends = words.bounds[1:] + np.arange(len(words.counts))
    return runs[0] - np.searchsorted(ends, runs[0]), runs[2], runs[1]


def _collapse(chunk: pa.RecordBatch) -> dict:
    words = split_words(chunk.column("text"))
    first, lengths, periods = find_runs(words)
    gone = covered(first + periods, lengths - periods, len(words.starts))
    own = np.searchsorted(first, words.bounds)
    document = np.searchsorted(words.bounds, first, "right") - 1
    data, texts = words.data.tobytes(), []
    for i, (start, end) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
        kept = data[start:end].split()
        if own[i + 1] > own[i]:
            kept = [w for w, g in zip(kept, gone[words.bounds[i]:words.bounds[i + 1]].tolist()) if not g]
        texts.append(b" ".join(kept))

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(own, pa.int32()), pa.array(values, pa.int64()))

    return {"doc_id": chunk.column("doc_id"), "n_words": words.counts, "starts": lists(first - words.bounds[document]),
            "lengths": lists(lengths), "periods": lists(periods), "collapsed_text": pa.array(texts, pa.binary()).cast(pa.string())}


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, n_words, runs and collapsed_text.

    ``runs`` lists every run (start, length, period) in order of start, then period: a longest
    possible stretch of at least 24 words in which words a period apart are the same, the
    smallest such period fitting three times or more.  ``collapsed_text`` keeps the first
    period of each run and all words outside runs, joined by single spaces.  Null and empty
    texts have no words.  Each input row comes back once; other columns are left out.
    """
    found = map_chunks(documents.select("doc_id", "text"), _collapse, "doc_id long, n_words long, starts array<long>, "
                       "lengths array<long>, periods array<long>, collapsed_text string")
    runs = F.transform(F.arrays_zip("starts", "lengths", "periods"), lambda run: F.struct(
        run["starts"].alias("start"), run["lengths"].alias("length"), run["periods"].alias("period")))
    return found.select("doc_id", "n_words", runs.alias("runs"), "collapsed_text")


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """One row per document: number of runs, the one repeated most often, and digests of all runs and of the kept text.

    Length over period is compared as a fraction; ties go to the smallest start, then period.
    """
    most = F.expr("""array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period > b.length * a.period THEN -1 WHEN a.length * b.period < b.length * a.period THEN 1
        WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1
        WHEN a.period < b.period THEN -1 WHEN a.period > b.period THEN 1 ELSE 0 END)""")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return collapsed.withColumn("most", F.get(most, F.lit(0))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
