"""Removal of benchmark passages from training text.

Benchmark texts are normalised and cut into windows of thirteen words (a shorter text is one
window).  Every window of every document is hashed and looked up in the set of benchmark
windows; hits are verified word for word by hash.  The set is broadcast once its counted rows are few
enough; beyond that, hashes are joined by shuffle and the texts with hits looked at again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.text import read_documents

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in this many lies in a benchmark passage.
CONTAMINATED_ONE_IN = 20
#: Windows are broadcast up to this count: about 100 MB of hashes and words.
BROADCAST_WINDOWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of digits, letters and non-ASCII characters; none for null."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, _SEPARATORS), ""), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of normalised words, without building them in lower case."""
    breaks = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    ends = sum(F.rlike(F.substring(text, at, 1), F.lit(breaks)).cast("int") for at in (1, -1))
    return F.coalesce(F.when(text != "", F.size(F.split(text, f"{breaks}+")) - ends), F.lit(0)).cast("long")


def _word_hashes(text: Column) -> Column:
    return F.transform(normalised_words(text), lambda word: F.xxhash64(word))


def _window_hash(hashes: Column, start: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(hashes, start + i) for i in range(size)])


def _difference(hashes: Column, start: Column, window: Column, size: int) -> Column:
    """0 if the words from ``start`` are those of the window.

    One number, as equal words stated one by one would become join keys and be compared
    for every word of the corpus instead of for hits only.
    """
    bits = [F.get(hashes, start + i).bitwiseXOR(F.get(window, F.lit(i))) for i in range(size)]
    return reduce(Column.bitwiseOR, bits)


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (item_id, n, word hashes) of the benchmark texts; texts without words have none."""
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("all")).where(F.size("all") > 0)
    length = F.least(F.size("all"), F.lit(size))
    return (
        items.select("item_id", "all", length.alias("n"),
                     F.explode(F.sequence(F.lit(0), F.size("all") - length)).alias("at"))
        .select("item_id", "n", F.expr("slice(all, at + 1, n)").alias("window")).distinct()
    )


def _matches(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences (key, at, n, item_id) of benchmark windows in the documents."""
    sizes = [(row["n"], row["count"]) for row in windows.groupBy("n").count().collect()]
    words = documents.select("key", _word_hashes(F.col("text")).alias("words"))
    found = []
    for size, count in sorted(sizes):
        wanted = windows.where(F.col("n") == size).select(
            "item_id", "window", _window_hash(F.col("window"), F.lit(0), size).alias("hash"))
        # the outer form keeps the optimizer from splitting each text once more to test for words
        places = words.select("key", "words", F.posexplode_outer("words").alias("at", "word")).where(
            F.col("at") + size <= F.size("words")).withColumn("hash", _window_hash(F.col("words"), F.col("at"), size))
        if sum(c for _, c in sizes) <= BROADCAST_WINDOWS:
            hits = places.join(F.broadcast(wanted), "hash")
        else:  # only hashes and places are shuffled; the words come back to the hits
            hits = places.select("key", "at", "hash").join(wanted, "hash").join(words, "key")
        found.append(
            hits.where(_difference(F.col("words"), F.col("at"), F.col("window"), size) == 0)
            .select("key", "at", F.lit(size).alias("n"), "item_id")
        )
    return reduce(DataFrame.unionAll, found) if found else words.select(
        "key", F.lit(0).alias("at"), F.lit(0).alias("n"), F.lit(None).alias("item_id")).limit(0)


def _covered_words(spans: Column) -> Column:
    """Words inside at least one of the (at, n) spans, sorted by start."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("hit"))
    return F.aggregate(spans, start, lambda seen, span: F.struct(
        F.greatest(seen["upto"], span["at"] + span["n"]).alias("upto"),
        (seen["hit"] + F.greatest(F.lit(0), span["at"] + span["n"] - F.greatest(seen["upto"], span["at"])))
        .alias("hit"),
    ))["hit"]


def contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                  one_in: int = CONTAMINATED_ONE_IN) -> DataFrame:
    """``documents`` with the benchmark passages found in each text.

    Adds n_words, n_hit (words inside a benchmark window), item_ids (sorted as strings),
    spans (start word and length of each window found) and contaminated.  Every input row
    comes back once: rows are told apart by doc_id and text, so repeated rows get equal
    results and null ids are judged like others.  Null and empty texts have no words and are
    clean.  An empty benchmark leaves everything clean; items without words are ignored.
    Columns named like an added one are replaced.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = (
        _matches(documents.select(key.alias("key"), "text"), benchmark_windows(benchmark, size))
        .groupBy("key")
        .agg(F.array_sort(F.collect_set(F.struct("at", "n"))).alias("spans"),
             F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
        .select(F.col("key").alias("found_key"), "spans", "item_ids", _covered_words(F.col("spans")).alias("n_hit"))
    )
    added = ("spans", "item_ids", "n_hit", "n_words", "contaminated")
    base = documents.drop(*added).withColumns({
        "found_by": key, "n_words": word_count(F.col("text"))})
    return (
        base.join(found, F.col("found_by").eqNullSafe(F.col("found_key")), "left").drop("found_by", "found_key")
        .withColumns({
            "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
            "item_ids": F.coalesce("item_ids", F.array().cast("array<string>")),
        })
        .withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))
    )


def run_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents, as counts and a digest of the items found."""
    judged = contamination(read_documents(spark, sf_dir).select("doc_id", "text"),
                           spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
