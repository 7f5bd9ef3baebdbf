"""URL filter: hand-written host and path rules, and rules mined from what they decide.

URLs that a hand-written rule decides are the labelled examples.  Frequent-pattern mining
finds the token combinations of host and path that go with one verdict often enough
(support) and almost always (confidence).  Tokens that always occur together are mined as one
item, or a single deep path would have more combinations than can be listed; any of them then
stands for the item.  A mined rule is indexed under its rarest item; a URL only meets the rules
filed under one of its own items, and fires those whose items it holds completely.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Rules (host and path prefix) with their verdict; a rule holds for subdomains too.
RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _host_and_path(url: Column) -> tuple[Column, Column]:
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url)))
    return (F.coalesce(F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER), F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def _longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null where none fits."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | F.endswith(host, F.lit("." + of_host))) & F.startswith(path, F.lit(slash + of_path))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: each label of the host and each named folder or file of the path."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    names = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.filter(F.array_distinct(F.concat(labels, names)), lambda x: x.rlike(r":.*[^0-9]")))


def merge_tokens(labelled: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """The frequent tokens of ``labelled`` (tokens), each with its item: the first token found in exactly the same rows.

    Rows are told apart by hashes of their tokens, whose halves are summed on their own so
    that the sums can't overflow.
    """
    least = max(1, math.ceil(min_support * labelled.count() - 1e-9))
    rows = labelled.select(F.xxhash64("tokens").alias("row"), F.explode("tokens").alias("token"))
    places = rows.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("row").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned("row", 32)).alias("high")).where(F.col("n") >= least)
    return places.select("token", F.min("token").over(Window.partitionBy("n", "low", "high")).alias("item"))


def mine_rules(labelled: DataFrame, items: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules (items, mined_verdict, confidence, support, anchor) from rows of (tokens, verdict) and items by token."""
    numbered = labelled.withColumn("row", F.monotonically_increasing_id())
    found = numbered.select("row", "verdict", F.explode_outer("tokens").alias("token")).join(
        items.where("token = item"), "token", "left")
    baskets = found.groupBy("row", "verdict").agg(F.collect_set("item").alias("held")).select(
        F.concat("held", F.array(F.concat(F.lit("="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    singles = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("anchor"), "freq")
    rules = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("="))).select(
        F.array_sort("antecedent").alias("items"), F.expr("substr(consequent[0], 2)").alias("mined_verdict"),
        "confidence", "support")
    rarest = rules.select("*", F.explode("items").alias("anchor")).join(singles, "anchor")
    return rarest.groupBy("items", "mined_verdict", "confidence", "support").agg(
        F.min_by("anchor", F.struct("freq", "anchor")).alias("anchor"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``pages`` with host, path, rule, verdict and the mined tokens behind it.

    The longest hand-written rule decides; elsewhere the mined rule of highest confidence,
    then support, then most tokens; a URL that no rule fits is allowed.  Every input row
    comes back once, repeated rows alike.  A null URL, or one without ``://``, has an empty
    host and path and is allowed.  Without labelled URLs nothing is mined.  Columns named
    like an added one are replaced, all others kept.
    """
    added = ("host", "path", "rule", "verdict", "mined_tokens")
    kept = [c for c in pages.columns if c not in added]
    host, path = _host_and_path(F.col("page.url"))
    parsed = pages.select(F.struct(*kept).alias("page")).withColumns({"host": host, "path": path}).withColumns({
        "chosen": _longest_rule(F.col("host"), F.col("path"), rules), "tokens": _tokens(F.col("host"), F.col("path"))})
    labelled = parsed.where("chosen is not null").select("tokens", "chosen.verdict")
    items = merge_tokens(labelled, min_support)
    mined = mine_rules(labelled, items, min_support, min_confidence)
    # equal token sets share their verdict, so a host with many pages is judged once
    open_sets = parsed.where("chosen is null").select(F.col("tokens").alias("held")).distinct()
    known = open_sets.select("held", F.explode("held").alias("token")).join(items, "token").groupBy("held").agg(
        F.collect_list(F.struct("item", "token")).alias("known"))
    tokens = F.array_sort(F.transform(F.filter("known", lambda x: F.array_contains("items", x["item"])), lambda x: x["token"]))
    fired = (
        known.select("*", F.explode(F.array_distinct("known.item")).alias("anchor"))
        .join(mined, "anchor").where(F.size(F.array_except("items", "known.item")) == 0).withColumn("tokens", tokens)
        .groupBy("held").agg(F.max_by(
            F.struct("mined_verdict", "tokens"),
            F.struct("confidence", "support", F.size("tokens"), "mined_verdict", "tokens")).alias("best"))
    )
    return parsed.join(fired, (F.col("tokens") == F.col("held")) & F.col("chosen").isNull(), "left").select(
        *[F.col("page")[c].alias(c) for c in kept], "host", "path", F.col("chosen.rule").alias("rule"),
        F.coalesce("chosen.verdict", "best.mined_verdict", F.lit(ALLOW)).alias("verdict"), F.col("best.tokens").alias("mined_tokens"))


def run_url_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every crawled page's URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "mined_tokens")
