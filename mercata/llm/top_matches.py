"""Exact top-k search over vectors by selection on distributed histograms.

Every query is scored against every vector.  Tasks count the scores of each query in the bins
of a histogram, the sums of these counts tell the bin that holds the k-th highest score, and
the next round counts inside that bin, until it is one score wide.  Only then are rows
produced: those above the k-th score and, of those equal to it, the smallest ids.  Vectors
travel in packed blocks; each block of queries meets each block of vectors once a round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.llm.text import stored

SCALE = 256
TOP = 5
#: Bins of a histogram, as a power of two.
BIN_BITS = 10
#: Scores computed at once.
TILE_SCORES = 1 << 21
#: Blocks of vectors in a stored file, so that the work spreads over many tasks.
BLOCKS_PER_FILE = 8
#: Scores beyond this size count as this size.
MAX_SCORE = 1 << 61

_BLOCK = "size int, width int, ids binary, vectors binary, peak double, reach double"
_COUNTS = "block long, place int, low long, need long, bin int, n long"
_HITS = "block long, place int, query_id long, vec_id long, score long"


def _whole_numbers(column: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled components of all usable vectors, end to end, with the vectors' rows and lengths."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    values = np.floor(scale * values)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    ends = np.cumsum(lengths)
    usable = (bad[ends] == bad[ends - lengths]) & column.is_valid().to_numpy(zero_copy_only=False)
    return values[np.repeat(usable, lengths)], np.flatnonzero(usable), lengths[usable]


def pack_vectors(vectors: DataFrame, scale: float = SCALE) -> DataFrame:
    """Blocks of ids and whole-number vectors of one length each, from (vec_id, embedding)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, rows, lengths = _whole_numbers(batch.column("embedding"), scale)
            ids = batch.column("vec_id").to_numpy()[rows]
            for width in np.unique(lengths).tolist():
                own = lengths == width
                block = values[np.repeat(own, lengths)].reshape(int(own.sum()), width)
                size = np.abs(block)
                kind = "<f4" if size.max(initial=0) < 1 << 24 else "<f8"
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([len(block)], pa.int32()), "width": pa.array([width], pa.int32()),
                    "ids": [ids[own].astype("<i8").tobytes()], "vectors": [block.astype(kind).tobytes()],
                    "peak": [float(size.max(initial=0))], "reach": [float(size.sum(1).max(initial=0))]})

    return vectors.where("vec_id is not null").select("vec_id", "embedding").mapInArrow(pack, _BLOCK)


def _vectors(data: bytes, size: int, width: int) -> np.ndarray:
    return np.frombuffer(data, "<f4" if len(data) == 4 * size * width else "<f8").reshape(size, width)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, in the narrowest type that holds every partial sum."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if bound < 1 << 53:
        kind = np.float32 if bound < 1 << 24 else np.float64
        return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    whole = [np.vectorize(int, otypes=[object])(side) if side.size else side.astype(object) for side in (left, right)]
    return np.clip(whole[0] @ whole[1].T, -MAX_SCORE, MAX_SCORE).astype(np.int64)


def _tiles(pair: dict, step: int) -> Iterator[tuple]:
    """Scores of a pair of blocks in tiles: part of the queries, ids of both sides, scores and own rows."""
    if pair["width"] != pair["query_width"]:
        return
    places = np.array(pair["places"], np.int64)
    queries = _vectors(pair["queries"], pair["query_size"], pair["width"])
    query_ids, ids = np.frombuffer(pair["query_ids"], "<i8"), np.frombuffer(pair["ids"], "<i8")
    vectors = _vectors(pair["vectors"], pair["size"], pair["width"])
    for first in range(0, len(places), step):
        part = places[first:first + step]
        rows = max(1, TILE_SCORES // len(part))
        for start in range(0, len(ids), rows):
            own_ids = ids[start:start + rows]
            scores = inner_products(vectors[start:start + rows], queries[part])
            shared = np.flatnonzero(np.isin(query_ids[part], own_ids))
            own = np.nonzero(own_ids[:, None] == query_ids[part[shared]])
            yield slice(first, first + step), query_ids[part], own_ids, scores, (own[0], shared[own[1]])


def _count_scores(shift: int, bits: int):
    """Counts of scores by query and bin; bins too low to hold the score looked for are left out."""
    bins = 1 << bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                low, need = np.array(pair["lows"], np.int64), np.array(pair["needs"], np.int64)
                totals = np.zeros((len(low), bins), np.int64)
                for part, _, _, scores, own in _tiles(pair, 1024):
                    places = (scores - low[part]) >> shift
                    places[own] = -1
                    inside = (places >= 0) & (places < bins)
                    places += np.arange(places.shape[1]) * bins
                    totals[part] += np.bincount(places[inside], minlength=places.shape[1] * bins).reshape(-1, bins)
                higher = np.cumsum(totals[:, ::-1], axis=1)[:, ::-1] - totals
                query, at = np.nonzero((totals > 0) & (higher < need[:, None]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at), pair["block"]), pa.int64()), pa.array(np.array(pair["places"])[query], pa.int32()),
                    pa.array(low[query]), pa.array(need[query]), pa.array(at, pa.int32()), pa.array(totals[query, at]),
                ], ["block", "place", "low", "need", "bin", "n"])

    return count


def _find_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows above each query's last score, and of those equal to it as many as are needed, smallest ids first."""
    for batch in batches:
        for pair in batch.to_pylist():
            low, need, places = (np.array(pair[name], np.int64) for name in ("lows", "needs", "places"))
            for part, query_ids, ids, scores, own in _tiles(pair, 1024):
                reached = scores >= low[part]
                reached[own] = False
                row, query = np.nonzero(reached)
                score = scores[row, query]
                order = np.lexsort((ids[row], score > low[part][query], query))
                row, query, score = row[order], query[order], score[order]
                new = np.append(True, np.diff(query) != 0)[:len(query)]
                rank = np.arange(len(query)) - np.maximum.accumulate(np.where(new, np.arange(len(query)), 0))
                kept = (score > low[part][query]) | (rank < need[part][query])
                row, query, score = row[kept], query[kept], score[kept]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(row), pair["block"]), pa.int64()), pa.array(places[part][query], pa.int32()),
                    pa.array(query_ids[query]), pa.array(ids[row]), pa.array(score),
                ], ["block", "place", "query_id", "vec_id", "score"])


def _pairs(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Each block of vectors beside each block of queries; Spark broadcasts the queries if they are few.

    Blocks of different widths are told apart later: as a condition here, the width would
    become the join key, and most rows have the same one.
    """
    return blocks.select("size", "width", "ids", "vectors").crossJoin(queries.withColumnRenamed("width", "query_width"))


def _kth_bins(counts: DataFrame, shift: int) -> DataFrame:
    """Per query, where the bin that holds its k-th score starts, and how many rows are needed from it."""
    summed = counts.groupBy("block", "place", "low", "need", "bin").agg(F.sum("n").alias("n"))
    query = Window.partitionBy("block", "place")
    downwards = query.orderBy(F.col("bin").desc())
    ranked = summed.withColumns({"reached": F.sum("n").over(downwards), "all": F.sum("n").over(query)})
    wanted = F.least("need", "all")
    return ranked.where((F.col("reached") >= wanted) & (F.col("reached") - F.col("n") < wanted)).select(
        "block", "place", (F.col("low") + F.shiftleft(F.col("bin").cast("long"), shift)).alias("low"),
        (F.col("need") - F.col("reached") + F.col("n")).alias("need"))


def top_matches(vectors: DataFrame, is_query: Column, k: int = TOP, scale: float = SCALE) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query: query_id, rank, vec_id and score.

    ``vectors`` holds vec_id and embedding; ``is_query`` picks the queries.  Components x count
    as floor(scale * x).  Equal scores rank by vec_id.  Vectors with an id of the query are
    not compared with it, nor are vectors of another length; where fewer than ``k`` are
    left, all are returned.  Rows without an id or vector, or with a null or non-finite
    component, take no part.  Each repeated row counts as a vector of its own, and as a query
    of its own.  Other columns are left out.
    """
    blocks = stored(pack_vectors(vectors, scale), maxRecordsPerFile=BLOCKS_PER_FILE)
    spread = vectors.where(is_query).select("vec_id", "embedding").repartition(F.col("vec_id"))
    queries = stored(pack_vectors(spread, scale).select(
        F.monotonically_increasing_id().alias("block"), F.col("size").alias("query_size"), "width",
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "reach"))
    peak, reach = blocks.agg(F.max("peak")).first()[0] or 0, queries.agg(F.max("reach")).first()[0] or 0
    limit = int(min(peak * reach, MAX_SCORE))
    rounds = max(1, -(-(2 * limit + 1).bit_length() // BIN_BITS))
    queries = queries.drop("reach")
    size = F.col("query_size")
    asked = queries.withColumns({
        "places": F.sequence(F.lit(0), size - 1), "lows": F.array_repeat(F.lit(-limit).cast("long"), size),
        "needs": F.array_repeat(F.lit(k).cast("long"), size)})
    for shift in reversed(range(0, rounds * BIN_BITS, BIN_BITS)):
        counts = _pairs(blocks, asked).mapInArrow(_count_scores(shift, BIN_BITS), _COUNTS)
        state = _kth_bins(counts, shift).groupBy("block").agg(F.collect_list(F.struct("place", "low", "need")).alias("state"))
        asked = stored(queries.join(state, "block").select(
            *queries.columns, F.col("state.place").alias("places"), F.col("state.low").alias("lows"),
            F.col("state.need").alias("needs")))
    hits = _pairs(blocks, asked).mapInArrow(_find_hits, _HITS)
    best = Window.partitionBy("block", "place").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return top_matches(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
