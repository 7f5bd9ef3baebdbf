"""Repetition rules: how much of a text repeats itself.

For several n-gram lengths the rolling hashes of all word windows are compared within a
document; the characters of words inside repeated windows, and of repeated lines, are
measured as shares of all word characters.  A document that exceeds a limit is dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mercata.llm.text import covered, map_chunks, mix, per_document, read_documents, repeated, split_words, windows

#: Largest allowed share of characters inside repeated n-grams, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest allowed share of characters in lines equal to an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, dup_line_share double, dup_ngram_shares array<double>")


def _lines(words):
    """Lines that hold a word: hash with document, document, first and last word bound."""
    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == 0x0A)
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    full = last > first
    starts, ends, first, last = starts[full], ends[full], first[full], last[full]
    document = np.searchsorted(words.offsets, starts, side="right") - 1
    return words.span_hashes(starts, ends) + mix(document.astype(np.uint64) + np.uint64(1)), document, first, last


def _measure(chunk: pa.RecordBatch, ngram_limits: dict[int, float], line_limit: float) -> dict:
    words = split_words(chunk.column("text"))
    hashes, document = words.hashes(), words.documents
    count = len(hashes)
    points = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=points[1:])
    chars = points[words.ends] - points[words.starts]
    word_chars = per_document(chars, words.bounds)
    salt = mix(document.astype(np.uint64) + np.uint64(1))

    shares, repeat_words = [], np.zeros(len(words.counts), np.int64)
    for size in sorted({5, *ngram_limits}):
        first, keys = windows(hashes, words, size)
        inside = covered(first[repeated(keys + salt[first])], size, count)
        if size == 5:
            repeat_words = per_document(inside, words.bounds)
        if size in ngram_limits:
            shares.append(per_document(chars * inside, words.bounds) / np.maximum(word_chars, 1))

    keys, line_document, first, last = _lines(words)
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    upto = np.concatenate([[0], np.cumsum(chars)])
    line_share = np.bincount(line_document[later], (upto[last] - upto[first])[later],
                             len(words.counts)) / np.maximum(word_chars, 1)

    failed = (words.counts < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * words.counts)
    kept = ~failed & (line_share <= line_limit)
    for share, limit in zip(shares, (ngram_limits[n] for n in sorted(ngram_limits))):
        kept &= share <= limit
    table = np.stack(shares, 1) if shares else np.zeros((len(kept), 0))
    return {
        "doc_id": chunk.column("doc_id"),
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": per_document(_SYMBOL[words.data], words.offsets),
        "n_dup_lines": np.bincount(line_document[later], minlength=len(words.counts)),
        "n_repeat_words": repeat_words,
        "base_failed": failed,
        "kept": kept,
        "dup_line_share": line_share,
        "dup_ngram_shares": pa.array(list(table), pa.list_(pa.float64())),
    }


def repetition_rules(documents: DataFrame, ngram_limits: dict[int, float] = NGRAM_LIMITS,
                     line_limit: float = LINE_LIMIT) -> DataFrame:
    """Repetition measures and verdict of each row of ``documents`` (doc_id, text).

    One output row for each input row, repeated rows and null ids included.  Null, empty
    and blank texts have no words and fail; other columns are ignored.  Repeats are looked
    for within a document only, so rows never influence each other.
    """
    return map_chunks(documents.select("doc_id", "text"),
                      lambda chunk: _measure(chunk, ngram_limits, line_limit), _SCHEMA)


def run_repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition rules over all documents."""
    return repetition_rules(read_documents(spark, sf_dir))
