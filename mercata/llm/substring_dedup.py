"""Removal of passages that an earlier document already holds.

Every window of thirteen words has one anchor: the smallest hash among its five-word grams.
Equal windows have equal anchors, so documents meet on the anchors they share (the seeds),
and are compared only around them: the windows on both sides that belong to the anchor
extend the match, and touching windows join into the full repeated passage.  Windows travel
in packed blocks, a few bytes for each; copies inside one chunk of documents are settled
before anything is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text import covered, map_chunks, mix, per_document, read_documents, repeated, split_words, windows

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
#: Text behind the anchors of one shuffle partition at most, about, and anchor blocks in each.
PARTITION_TEXT_BYTES = 128 << 20
BLOCKS_PER_PARTITION = 2

_BLOCK = "block int, ids binary, anchors binary, counts binary, starts binary, windows binary"
_SPAN = "found_id long, start int, n int"


def _anchors(hashes: np.ndarray, words, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """First windows, their anchors, and counts of the runs of windows with one anchor; all window hashes."""
    first, keys = windows(hashes, words, size)
    if not len(first):
        return first, keys, first, keys
    grams = np.zeros(len(hashes) - anchor + 1, np.uint64)
    at, gram_keys = windows(hashes, words, anchor)
    grams[at] = gram_keys
    best, place = grams[first], first.copy()
    for shift in range(1, size - anchor + 1):
        other = grams[first + shift]
        better = other < best
        best = np.where(better, other, best)
        place = np.where(better, first + shift, place)
    new = np.flatnonzero(np.append(True, (np.diff(place) != 0) | (np.diff(first) != 1)))
    return first[new], best[new], np.diff(np.append(new, len(first))), keys


def _pack(block: int, ids, anchors, counts, starts, keys) -> tuple:
    return (block, ids.astype("<i8").tobytes(), anchors.astype("<u8").tobytes(), counts.astype("<u1").tobytes(),
            starts.astype("<u4").tobytes(), keys)


def _blocks(chunk: pa.RecordBatch, blocks: int, size: int, anchor: int) -> dict:
    """Runs of windows of a chunk, packed by the block of their anchor."""
    order = np.argsort(chunk.column("doc_id").to_numpy(), kind="stable")
    ids = chunk.column("doc_id").to_numpy()[order]
    words = split_words(chunk.column("text").take(pa.array(order)))
    starts, anchors, counts, keys = _anchors(words.hashes(), words, size, anchor)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    document = words.documents[starts] if len(starts) else starts
    own_ids, local = ids[document], starts - words.bounds[document]
    # a run equal to one of an earlier document of this chunk is settled here
    total = np.concatenate([[0], np.cumsum(keys)]).astype(np.uint64)
    run = mix(total[bounds[1:]] - total[bounds[:-1]] + anchors)
    _, earliest, place = np.unique(run, return_index=True, return_inverse=True)
    settled = own_ids > own_ids[earliest][place] if len(run) else np.zeros(0, bool)

    rows = []
    spread = int(mix(np.array([len(run) + int(ids[0])], np.uint64))[0] % np.uint64(blocks))
    if settled.any():
        rows.append(_pack(spread, own_ids[settled], anchors[:0], counts[settled], local[settled], b""))
    target = np.where(settled, blocks, (anchors % np.uint64(blocks)).astype(np.int64))
    by_block = np.argsort(target, kind="stable")
    # forty bits tell the windows of one anchor apart
    short = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]
    ends = np.searchsorted(target[by_block], np.arange(blocks + 1))
    for block in np.flatnonzero(np.diff(ends)).tolist():
        runs = by_block[ends[block]:ends[block + 1]]
        inside = np.repeat(bounds[runs] - np.cumsum(counts[runs]) + counts[runs], counts[runs]) + np.arange(
            counts[runs].sum())
        rows.append(_pack(block, own_ids[runs], anchors[runs], counts[runs], local[runs], short[inside].tobytes()))
    return dict(zip(("block", "ids", "anchors", "counts", "starts", "windows"), map(list, zip(*rows)))) if rows else None


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _extend(block: pa.Table) -> pa.Table:
    """Spans of windows that an earlier document holds too."""
    local = pc.equal(pc.binary_length(block["anchors"]), 0)
    settled, runs = block.filter(local), block.filter(pc.invert(local))
    ids, counts = _joined(runs["ids"], "<i8"), _joined(runs["counts"], "<u1").astype(np.int64)
    anchors, starts = _joined(runs["anchors"], "<u8"), _joined(runs["starts"], "<u4").astype(np.int64)
    seeds = repeated(mix(anchors))
    inside = np.repeat(seeds, counts)
    short = np.zeros((int(inside.sum()), 8), np.uint8)
    short[:, 3:] = _joined(runs["windows"], np.uint8).reshape(-1, 5)[inside]
    ids, anchors, starts, counts = ids[seeds], anchors[seeds], starts[seeds], counts[seeds]
    keys = mix(short.view("<u8").ravel() ^ np.repeat(mix(anchors), counts))
    owner = np.repeat(ids, counts)
    at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(len(keys))
    order = np.lexsort((owner, keys))
    new = np.append(True, np.diff(keys[order]) != 0)[:len(order)]
    earliest = owner[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else owner
    late = np.sort(order[owner[order] > earliest])
    owner, at = owner[late], at[late]
    first = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(at) != 1)))[:len(late)]
    return pa.table({
        "found_id": np.concatenate([_joined(settled["ids"], "<i8"), owner[first]]),
        "start": np.concatenate([_joined(settled["starts"], "<u4"), at[first]]).astype(np.int32),
        "n": np.concatenate([_joined(settled["counts"], "<u1"), np.diff(np.append(first, len(late)))]).astype(np.int32),
    })


def repeated_passages(documents: DataFrame, size: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Runs (found_id, start, n) of windows that also start in a document with a smaller doc_id."""
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    text_bytes = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    partitions = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                     text_bytes // PARTITION_TEXT_BYTES)
    blocks = BLOCKS_PER_PARTITION * partitions
    return map_chunks(texts, lambda chunk: _blocks(chunk, blocks, size, anchor), _BLOCK, max_bytes=4 << 20).repartition(
        partitions, "block").groupBy("block").applyInArrow(_extend, _SPAN)


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` (doc_id, text) with n_words, n_removed and the kept text, words joined by single spaces.

    A word goes if it lies in a window of ``size`` words that also starts in a document with
    a smaller doc_id; the smallest keeps its copy.  Windows are judged on the texts as they
    came.  Each input row comes back once.  Null, empty and short texts lose nothing; a
    document without an id loses nothing and takes nothing.  Rows that repeat an id never take words from
    each other; rows with one id and different texts all lose what is found in any of them.
    """
    spans = repeated_passages(documents, size).groupBy("found_id").agg(
        F.collect_list(F.struct("start", "n")).alias("spans"))
    joined = documents.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("found_id"), "left").select(
        "doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.n").alias("sizes"))

    def cut(chunk: pa.RecordBatch) -> dict:
        words = split_words(chunk.column("text"))
        count = len(words.starts)
        starts, sizes = chunk.column("starts"), chunk.column("sizes")
        base = np.repeat(words.bounds[:-1], pc.fill_null(pc.list_value_length(starts), 0).to_numpy())
        first = np.minimum(base + starts.flatten().to_numpy(), count)
        last = np.minimum(first + sizes.flatten().to_numpy() + size - 1, count)
        gone = covered(first, last - first, count)
        texts = []
        data, bounds = words.data.tobytes(), words.bounds.tolist()
        for document, lost in enumerate(per_document(gone, words.bounds).tolist()):
            kept = data[words.offsets[document]:words.offsets[document + 1]].split()
            if lost:
                kept = [w for w, g in zip(kept, gone[bounds[document]:bounds[document + 1]].tolist()) if not g]
            texts.append(b" ".join(kept))
        return {"doc_id": chunk.column("doc_id"), "n_words": words.counts, "n_removed": per_document(gone, words.bounds),
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string())}

    return map_chunks(joined, cut, "doc_id long, n_words long, n_removed long, kept_text string")


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document keeps, as word counts and a digest of the kept text."""
    return remove_repeated_passages(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
