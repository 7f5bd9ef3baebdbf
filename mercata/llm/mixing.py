"""Mixing sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order.  A document's virtual finish time is
the number of words its source has queued up to its end, divided by the source's target, so
every source reaches its target at time 1.  Sorting the queue by finish time interleaves the
sources in proportion to their targets; cutting it at time 1 cuts it at the total budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.llm.text import keep_columns, read_documents

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_PASSES = 2
#: Documents in a part of a source's queue, about; running totals are taken part by part.
PART_ROWS = 10_000

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Target words of each source, from one row per source (source, source_size).

    Sources take the weights in turn, by code point, null last.  A target never exceeds
    ``max_passes`` times the source's size; what it leaves is shared again by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    everything = Window.partitionBy()
    ranked = sizes.withColumn("turn", (F.row_number().over(by_name) - 1) % len(weights)).select(
        "source", "source_size", (F.col("source_size") * max_passes).alias("limit"),
        F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn")).alias("weight"))
    # words per unit of weight if this source and all with a higher limit per weight stay below theirs
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * budget_share
    rates = ranked.withColumn("rate", (budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0)))
                              / F.sum("weight").over(later))
    fits = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))
    chosen = F.coalesce(F.min_by(fits, F.when(fits.isNotNull(), F.col("limit") / F.col("weight"))).over(everything),
                        F.lit(float("inf")))
    return rates.withColumn("chosen", chosen).select(
        "source", "source_size", F.least(F.col("chosen") * F.col("weight"), F.col("limit").cast("double")).alias("target"))


def fair_queue(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
               max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """``documents`` with size, source_size, target, queued (words before it in its source) and taken.

    ``taken`` is the number of words the mix takes from the document over all passes; the one
    on which the budget ends is taken in part.  The order within a source depends on doc_id,
    text and ``seed`` only, so reruns agree.  Null and empty texts have size 0 and are never
    taken; documents without a source form one of their own.  Repeated rows queue one after
    the other.  Columns named like an added one are replaced.
    """
    # parts are ranges of the shuffled order, so the order doesn't depend on their number
    part_bits = min(40, (documents.count() // PART_ROWS).bit_length())
    added = ("size", "source_size", "target", "queued", "taken", "part", "order_hash")
    sized = documents.drop(*added).withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"),
        "order_hash": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }).withColumn("part", F.floor(F.col("order_hash") / F.lit(2.0 ** (64 - part_bits))))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    in_source = Window.partitionBy("source")
    parts = parts.select(
        "source", "part", F.sum("part_size").over(in_source).alias("source_size"),
        (F.sum("part_size").over(in_source.orderBy("part")) - F.col("part_size")).alias("part_start"))
    targets = source_targets(parts.groupBy("source").agg(F.first("source_size").alias("source_size")),
                             weights, budget_share, max_passes)
    starts = parts.drop("source_size").alias("p").join(
        targets.alias("t"), F.expr("p.source <=> t.source")).selectExpr(
        "p.source as of_source", "part as of_part", "part_start", "source_size", "target")
    in_part = Window.partitionBy("source", "part").orderBy("order_hash", "doc_id")
    queue = sized.withColumn("before", F.sum("size").over(
        in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    queued = queue.join(starts, F.expr("source <=> of_source and part = of_part")).withColumn(
        "queued", F.col("part_start") + F.col("before"))
    quota = F.round("target").cast("long")
    taken = sum((F.least("size", F.greatest(F.lit(0), quota - F.col("source_size") * i - F.col("queued")))
                 for i in range(max_passes)), F.lit(0))
    return queued.withColumn("taken", taken.cast("long")).drop(
        "part", "order_hash", "before", "part_start", "of_source", "of_part")


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
        max_passes: int = MAX_PASSES, seed: int = 17) -> DataFrame:
    """The mixed training set: the columns of ``documents``, whole documents in queue order.

    A document comes once for each pass that takes at least half of it; the others fall
    beyond the budget.  Documents without words are not part of the mix.
    """
    def queue(rows: DataFrame) -> DataFrame:
        passes = fair_queue(rows, weights, budget_share, max_passes, seed).withColumn(
            "pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
        end = F.col("queued") + F.col("source_size") * F.col("pass") + F.col("size")
        return passes.where((F.col("size") > 0) & (F.col("target") > 0)).withColumn(
            "finish", end / F.col("target")).where(end - F.col("size") / 2 <= F.col("target")).orderBy("finish", "source", "doc_id")

    return keep_columns(documents, ["doc_id", "text", "source"], queue)


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes from each document."""
    return fair_queue(read_documents(spark, sf_dir).select("doc_id", "source", "text")).select(
        "doc_id", "size", "source_size", "target", "taken")
