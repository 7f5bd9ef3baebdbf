"""Near-duplicate documents by MinHash with tensored tables.

A document is its set of word shingles.  Two small collections of MinHash values are drawn,
each cut into short keys, and every pair of a key from the first and one from the second
names a table: with eight keys on each side, 32 hash values serve 64 tables that would
otherwise take 256.  Documents that meet in a table are candidates; every link is confirmed
on the full shingle sets.

Documents with equal sets are one class from the start, and one of them stands for all.  In
a table, members are compared with one leader each, never all with all.  Where the members of
a leader are not all connected, as with documents that only share a template, they meet again
on their rarest shingles, as many as it takes for similar documents to have one in common:
first with one document for each such shingle, then every two that are still apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.llm.text import (Words, keep_columns, map_chunks, mix, read_documents, repeated, split_words, stored,
                              windows)

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
#: Keys on each side of the tensor, and MinHash values in each key.
SIDE_KEYS, KEY_HASHES = 8, 2
#: Ids of candidates are broadcast to the scan of the texts up to this count (about 270 MB in memory).
BROADCAST_IDS = 2_000_000

_RANDOM = np.random.default_rng(3).integers(1, 2**63, (2, 2 * SIDE_KEYS * KEY_HASHES), dtype=np.uint64)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, and where each document's begin."""
    hashes = words.hashes()
    first, keys = windows(hashes, words, size)
    for fewer in range(1, size):
        at, whole = windows(hashes, words, fewer)
        short = words.counts[words.documents[at]] == fewer
        first, keys = np.concatenate([first, at[short]]), np.concatenate([keys, whole[short]])
    order = np.argsort(first, kind="stable")
    keys, document = keys[order], words.documents[first[order]]
    salted = keys + mix(document.astype(np.uint64) + np.uint64(1))
    again = np.flatnonzero(repeated(salted))
    keep = np.ones(len(keys), bool)
    keep[again] = False
    keep[again[np.unique(salted[again], return_index=True)[1]]] = True
    keys, document = keys[keep], document[keep]
    return keys, np.searchsorted(document, np.arange(len(words.counts) + 1))


def _signatures(chunk: pa.RecordBatch, size: int) -> dict:
    keys, bounds = _shingles(split_words(chunk.column("text"), lower=True), size)
    counts = np.diff(bounds)
    full = np.flatnonzero(counts)
    total = np.concatenate([[0], np.cumsum(mix(keys + np.uint64(9)))]).astype(np.uint64)
    sides = np.zeros((len(counts), 2 * SIDE_KEYS), np.uint64)
    if len(full):
        for number, (flip, factor) in enumerate(_RANDOM.T):
            least = np.minimum.reduceat((keys ^ flip) * (factor | np.uint64(1)), bounds[full])
            column = number // KEY_HASHES
            sides[full, column] = mix(sides[full, column] + least)
    sides = pa.array(list(sides.view(np.int64)), pa.list_(pa.int64()))
    return {"doc_id": chunk.column("doc_id"), "row_hash": chunk.column("row_hash"), "n_shingles": counts,
            "set_hash": (total[bounds[1:]] - total[bounds[:-1]]).view(np.int64), "sides": sides}


def _sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Sorted shingle hashes (node, items) of the wanted documents."""
    ids = wanted.select(F.col("node"), F.col("text_hash").alias("of_text"))
    if wanted.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = documents.select("doc_id", "text").withColumn("row_hash", F.xxhash64("text")).join(
        ids, (F.col("doc_id") == F.col("node")) & (F.col("row_hash") == F.col("of_text"))).select("node", "text")

    def collect(chunk: pa.RecordBatch) -> dict:
        keys, bounds = _shingles(split_words(chunk.column("text"), lower=True), size)
        return {"node": chunk.column("node"),
                "items": [np.sort(keys[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]}

    return stored(map_chunks(texts, collect, "node long, items binary").dropDuplicates(["node"]))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (leader, member) with ``alike``, judged on their full sets."""
    def compare(chunk: pa.RecordBatch) -> dict:
        alike = []
        for ours, theirs in zip(chunk.column("items").to_pylist(), chunk.column("leader_items").to_pylist()):
            ours, theirs = np.frombuffer(ours, np.uint64), np.frombuffer(theirs, np.uint64)
            common = int((theirs[np.minimum(np.searchsorted(theirs, ours), len(theirs) - 1)] == ours).sum())
            alike.append(100 * common >= percent * (len(ours) + len(theirs) - common))
        return {"leader": chunk.column("leader"), "member": chunk.column("member"), "alike": alike}

    members = pairs.join(sets.withColumnRenamed("node", "member"), "member")
    both = members.join(sets.select(F.col("node").alias("leader"), F.col("items").alias("leader_items")), "leader")
    return stored(map_chunks(both, compare, "leader long, member long, alike boolean", column="items"))


def _led(groups: DataFrame) -> DataFrame:
    """Distinct pairs of a group's smallest node and each other member, from rows of (key, node)."""
    leaders = groups.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("members")).where("members > 1")
    return groups.join(leaders, "key").where("leader != node").select("leader", F.col("node").alias("member")).distinct()


def _rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Shingles (key, node, label, size, left) on which similar ``members`` (node, label) meet.

    Only shingles that several labels hold can link two of them.  All documents have these in
    one order, rare ones first, and ``left`` counts a document's from this one to the last.
    What two documents share begins with their first common shingle, so it is at most what
    either has left there; shingles with too little left for any link are not needed.
    """
    def spread(chunk: pa.RecordBatch) -> dict:
        sizes = pc.binary_length(chunk.column("items")).to_numpy() // 8
        return {"key": np.frombuffer(b"".join(chunk.column("items").to_pylist()), np.int64),
                "node": np.repeat(chunk.column("node").to_numpy(), sizes),
                "label": np.repeat(chunk.column("label").to_numpy(), sizes), "size": np.repeat(sizes, sizes)}

    own = Window.partitionBy("node").orderBy(F.desc("holders"), "key")
    shingles = stored(map_chunks(sets.join(members, "node"), spread, "key long, node long, label long, size long",
                                 column="items"))
    # counted apart and joined, not in a window, so that no task must take all holders of a common shingle
    held = shingles.groupBy("key").agg(F.count("*").alias("holders"), F.min("label").alias("least"),
                                       F.max("label").alias("most")).where("least < most").select("key", "holders")
    return stored(shingles.join(held, "key").select("key", "node", "label", "size", F.row_number().over(own).alias("left")).where(
        f"100 * left >= {percent} * size"))


def _meeting(some: DataFrame, others: DataFrame, percent: int, also: str = "true") -> DataFrame:
    """Distinct pairs that share a rare shingle, have different labels and may be similar."""
    enough = f"{100 + percent} * least(a.left, b.left) >= {percent} * (a.size + b.size)"
    return some.alias("a").join(others.alias("b"), F.expr(
        f"a.key = b.key and a.label != b.label and {enough} and ({also})")).selectExpr(
        "least(a.node, b.node) as leader", "greatest(a.node, b.node) as member").distinct()


def _labelled(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """``nodes`` with their labels; a node that is linked with none is its own."""
    return nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))


def connected(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches, as (node, label), by repeated joins.

    Each round takes the smallest label among the neighbours and then that label's own label,
    so the rounds needed grow with the logarithm of the longest chain.
    """
    edges = stored(links.select(F.col("leader").alias("node"), F.col("member").alias("near")).unionAll(
        links.select(F.col("member").alias("node"), F.col("leader").alias("near"))).distinct())
    labels = stored(edges.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("label")))
    while True:
        around = edges.join(labels.select(F.col("node").alias("near"), "label"), "near").groupBy("node").agg(
            F.min("label").alias("around"))
        nearer = labels.join(around, "node").select("node", "label", F.least("label", "around").alias("new"))
        up = labels.select(F.col("node").alias("new"), F.col("label").alias("up"))
        found = stored(nearer.join(up, "new").select("node", F.least("new", "up").alias("label"),
                                                     (F.least("new", "up") < F.col("label")).alias("moved")))
        labels = found.select("node", "label")
        if found.where("moved").isEmpty():
            return labels


def near_duplicates(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Class of each row of ``documents`` (doc_id, text): n_shingles, component_id and kept.

    Documents are linked when their shingle sets (lower-cased words, ``size`` at a time) have
    a Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks that document.  Each input row comes back once.
    Texts with fewer words are one shingle; null, empty and blank texts have none and are
    linked with nothing.  Documents without an id have no component and are kept.  Rows that
    repeat an id are one document if their texts agree, and are judged one by one if not.
    """
    texts = documents.select("doc_id", "text").withColumn("row_hash", F.xxhash64("text"))
    signed = stored(map_chunks(texts, lambda chunk: _signatures(chunk, size),
                               "doc_id long, row_hash long, n_shingles long, set_hash long, sides array<long>"))
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash", "n_shingles").agg(
        F.min(F.struct("doc_id", "row_hash", "sides")).alias("first")).select(
        "set_hash", "n_shingles", F.col("first.doc_id").alias("node"), F.col("first.row_hash").alias("text_hash"),
        F.col("first.sides").alias("sides")))

    tables = classes.select("node", F.explode(F.expr(
        f"flatten(transform(slice(sides, 1, {SIDE_KEYS}), (a, i) -> "
        f"transform(slice(sides, {SIDE_KEYS + 1}, {SIDE_KEYS}), (b, j) -> xxhash64(i, j, a, b))))")).alias("key"))
    pairs = stored(_led(tables))
    met = pairs.select(F.explode(F.array("leader", "member")).alias("node")).distinct()
    sets = _sets(documents, met.join(classes.select("node", "text_hash"), "node"), size)
    compared = _compared(pairs, sets, percent)
    labels = connected(compared.where("alike"))

    # members that are connected by now have no link to find
    members = _labelled(compared.select("leader", F.col("member").alias("node")), labels)
    divided = members.groupBy("leader").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    rare = _rare_shingles(members.join(divided, "leader", "left_semi").select("node", "label").distinct(), sets, percent)
    # the document with the least besides the common part is like most that any other is like
    leaders = rare.groupBy("key").agg(F.max(F.struct(
        (F.col("left") / F.col("size")).alias("share"), "node", "label", "size", "left")).alias("first")).select("key", "first.*")
    found = _compared(_meeting(leaders, rare, percent).join(compared, ["leader", "member"], "left_anti"), sets, percent)
    compared = compared.unionAll(found)
    if not found.where("alike").isEmpty():
        labels = connected(compared.where("alike"))
        rare = _labelled(rare.drop("label"), labels)

    # pairs within a key's largest class are never formed
    largest = rare.groupBy("key", "label").count().groupBy("key").agg(
        F.max_by("label", F.struct("count", "label")).alias("main"))
    apart = _meeting(rare.join(largest, "key").where("label != main"), rare, percent, "b.label = a.main or a.node < b.node")
    found = _compared(apart.join(compared, ["leader", "member"], "left_anti"), sets, percent)
    if not found.where("alike").isEmpty():
        labels = connected(compared.unionAll(found).where("alike"))

    of_class = classes.join(labels, "node", "left").select(
        F.col("set_hash").alias("of_set"), F.col("n_shingles").alias("of_size"),
        F.coalesce("label", "node").alias("class_label"))
    joined = signed.join(of_class, (F.col("set_hash") == F.col("of_set")) & (F.col("n_shingles") == F.col("of_size"))
                         & F.col("doc_id").isNotNull(), "left")
    component = F.when(F.col("n_shingles") > 0, F.col("class_label")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "row_hash", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``documents`` with one document left of each group of near duplicates, all columns kept.

    Rows without an id, and null, empty and blank texts, all stay.  Repeated rows stay or go together.
    """
    def keep(rows: DataFrame) -> DataFrame:
        gone = near_duplicates(rows, size, percent).where("not kept").select(
            F.col("doc_id").alias("gone_id"), F.col("row_hash").alias("gone_hash")).distinct()
        if gone.count() <= BROADCAST_IDS:
            gone = F.broadcast(gone)
        return rows.join(gone, (F.col("doc_id") == F.col("gone_id"))
                         & F.xxhash64("text").eqNullSafe(F.col("gone_hash")), "left_anti")

    return keep_columns(documents, ["doc_id", "text"], keep)


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_documents(spark, sf_dir)).drop("row_hash")
