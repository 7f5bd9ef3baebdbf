"""Statements in KPI commentaries that the month's KPIs contradict.

A commentary can be wrong although each number in it is right: "revenue rose" in a month in
which it fell, "orders fell 4.1%" where that was the change in revenue, or "freight exceeded
merchandise value".  Such claims are read from the text as a metric, a relation and what it
is compared with, and are then evaluated on the KPIs:

* a direction (rose, fell, held steady) compares a month with the month before, and a
  percentage after it is the size of that change;
* above, below and the like compare with the month before, an amount or another metric;
* "not", "never" or "failed to" turn a claim round;
* one verb may have several metrics, and one sentence several claims.

Only claims that the KPIs can decide are judged.  Statements about a part of the country,
another base of comparison ("compared with May"), metrics without a KPI, and months without
KPIs or without a month before are left alone.

Scale notes: claims are found by JVM regular expressions where the commentaries are read,
and meet one row of KPIs per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.dates import month_diff
from mercata.functions.numeric import safe_div
from mercata.plans import monthly
from mercata.plans.commentary import commentary_fields
from mercata.plans.facts import build_order_facts
from mercata.sources.raw import RawTables

#: How commentaries call each KPI.
METRIC_NAMES = {
    "delivered_revenue": ("delivered revenue", "revenue", "sales"),
    "delivered_average_order_value": ("average order value", "basket size", "aov"),
    "delivered_merchandise_value": ("merchandise value",),
    "delivered_freight_value": ("freight value", "freight"),
    "delivered_order_count": ("delivered orders",),
    "order_count": ("order count", "total orders", "orders"),
    "unique_customers": ("unique customers", "customers", "buyers"),
}
UP = ("rose", "rise", "risen", "increased", "increase", "grew", "grow", "grown", "climbed", "climb", "went up", "up", "higher")
DOWN = ("fell", "fall", "fallen", "declined", "decline", "decreased", "decrease", "dropped", "drop", "shrank", "went down",
        "down", "lower")
STEADY = ("held steady", "hold steady", "steady", "flat", "stable", "unchanged")
CHANGED = ("changed", "change")
ABOVE = ("above", "over", "more than", "higher than", "greater than", "ahead of", "exceeded", "exceed")
BELOW = ("below", "under", "less than", "lower than", "smaller than", "behind", "fell short of")
NEGATIONS = ("did not", "didn't", "has not", "hasn't", "have not", "haven't", "was not", "wasn't", "were not", "weren't", "not",
             "never", "no longer", "failed to")
#: A change of at most so many percent counts as steady.
STEADY_PCT = 2.0

_PREVIOUS = "(?:the )?(?:previous|prior|last) (?:month|period)"
_AMOUNT = r"(?:r?\$ ?|€ ?)?\d[\d,]*(?:\.\d+)? ?(?:million\b|thousand\b|m\b|k\b)?(?! ?%| ?pct| ?percent)"
_PERCENT = r"\d[\d,]*(?:\.\d+)?(?= ?%| ?pct| ?percent)"
_REGION = "in the (?:north|south|east|west|centre|region)"


def _any(*words: str) -> str:
    return "(?:" + "|".join(sorted(words, key=len, reverse=True)) + ")"


_METRIC = "(?:the )?" + _any(*[name for names in METRIC_NAMES.values() for name in names])
_SUBJECT = rf"({_METRIC}(?:(?:,? and |, ){_METRIC})*)"
_BETWEEN = rf"(?: (?:of|at|has|have|had|was|were|is|are|also|again|then|still|slightly|sharply|strongly|remained|stayed|be|been|{_AMOUNT}))*"
_SCOPE = rf"(?<!\b{_REGION},? )\b"
_DIRECTION = rf"{_SUBJECT}{_BETWEEN}(?: ({_any(*NEGATIONS)}))?{_BETWEEN} ({_any(*UP, *DOWN, *STEADY, *CHANGED)})\b(?:(?: by| to)? ({_PERCENT}))?+"
_COMPARISON = rf"{_SUBJECT}{_BETWEEN}(?: ({_any(*NEGATIONS)}))?{_BETWEEN} ({_any(*ABOVE, *BELOW)}) ({_PREVIOUS}|{_METRIC}\b|{_AMOUNT})"
_OTHER_BASE = rf"(?! ?(?:%|pct|percent)?,? (?:{_REGION}|than\b|(?:compared (?:with|to)|versus|vs\.?|against|since|from) (?!{_PREVIOUS})))"


def _metric_of(name: Column) -> Column:
    """KPI column of a metric as written."""
    plain = F.regexp_replace(name, "^the ", "")
    chosen = F.lit(None).cast("string")
    for kpi, names in METRIC_NAMES.items():
        chosen = F.when(plain.isin(*names), F.lit(kpi)).otherwise(chosen)
    return chosen


def _number(text: Column) -> Column:
    """Value of an amount as written, with its thousands or millions."""
    digits = F.regexp_replace(F.regexp_extract(text, r"\d[\d,]*(?:\.\d+)?", 0), ",", "")
    scale = F.when(text.rlike(r"\d ?(?:m|million)$"), 1e6).when(text.rlike(r"\d ?(?:k|thousand)$"), 1e3).otherwise(1.0)
    return digits.try_cast("double") * scale


def commentary_claims(commentaries: DataFrame) -> DataFrame:
    """Every claim about a KPI: commentary_id, order_month, field, claim, metric, relation, negated, target and size.

    ``relation`` is up, down, steady, above or below; ``target`` is what above and below
    compare with, ``size`` the percentage after a direction as written.
    """
    text = F.trim(F.regexp_replace(F.lower(F.translate("text", "’−", "'-")), r"(?U)\s+", " "))
    fields = commentary_fields(commentaries).withColumn("text", text)
    found = []
    for pattern, words in ((_DIRECTION, {"up": UP, "down": DOWN, "steady": STEADY, "changed": CHANGED}),
                           (_COMPARISON, {"above": ABOVE, "below": BELOW})):
        claims = fields.withColumn("claim", F.explode(F.regexp_extract_all(
            "text", F.lit(f"{_SCOPE}{pattern}{_OTHER_BASE}"), 0)))
        # a percentage is recognised by the sign after it, which is not part of the claim
        part = [F.regexp_extract(F.concat("claim", F.lit("%")) if words.get("up") else F.col("claim"), pattern, i) for i in range(5)]
        relation = F.lit(None).cast("string")
        for name, verbs in words.items():
            relation = F.when(part[3].isin(*verbs), F.lit(name)).otherwise(relation)
        found.append(claims.select(
            "commentary_id", "order_month", "field", "claim", F.explode(F.regexp_extract_all(part[1], F.lit(f"({_METRIC})"), 1)).alias("name"),
            relation.alias("relation"), (part[2] != "").alias("negated"), F.nullif(part[4], F.lit("")).alias("rest")))
    directions, comparisons = found
    claims = directions.withColumns({"size": F.col("rest"), "target": F.lit(None).cast("string")}).unionByName(
        comparisons.withColumns({"size": F.lit(None).cast("string"), "target": F.col("rest")}))
    # something that has changed is something that has not stayed steady
    return claims.select(
        "commentary_id", "order_month", "field", "claim", _metric_of(F.col("name")).alias("metric"),
        F.when(F.col("relation") == "changed", "steady").otherwise(F.col("relation")).alias("relation"),
        (F.col("negated") != (F.col("relation") == "changed")).alias("negated"), "target", "size")


def kpis_by_month(reporting: DataFrame) -> DataFrame:
    """One row per month with a map from each metric to its value and that of the month before (NULL after a gap)."""
    by_month = Window.orderBy("order_month")
    kpis = monthly.kpi_rows(reporting).withColumn("order_month", F.to_date("order_month"))
    follows = month_diff(F.col("order_month"), F.lag("order_month").over(by_month)) == 1
    entries = [part for kpi in METRIC_NAMES for part in (F.lit(kpi), F.struct(
        F.col(kpi).cast("double").alias("value"), F.when(follows, F.lag(kpi).over(by_month)).cast("double").alias("previous")))]
    return kpis.select("order_month", F.create_map(*entries).alias("kpis"))


def contradicted_claims(claims: DataFrame, kpis: DataFrame, steady_pct: float = STEADY_PCT) -> DataFrame:
    """The claims that are false, with the metric's value, what it is compared with, and its change in percent.

    A claim about something unknown is neither true nor false, and is left out.
    """
    def kpi(name: Column) -> Column:
        return F.try_element_at("kpis", name)

    target = _metric_of(F.col("target"))
    base = (F.when(F.col("target").isNull() | F.col("target").rlike(f"^{_PREVIOUS}$"), kpi(F.col("metric"))["previous"])
            .when(target.isNotNull(), kpi(target)["value"]).otherwise(_number(F.col("target"))))
    judged = claims.join(kpis, "order_month").withColumns({"value": kpi(F.col("metric"))["value"], "compared_with": base}).withColumn(
        "change_pct", safe_div(F.col("value") - F.col("compared_with"), F.abs("compared_with")) * 100)
    value, other, relation = F.col("value"), F.col("compared_with"), F.col("relation")
    holds = (F.when(relation.isin("up", "above"), value > other).when(relation.isin("down", "below"), value < other)
             .otherwise(F.abs("change_pct") <= steady_pct))
    # a size is right if the change rounds to it
    places = F.length(F.regexp_extract("size", r"\.(\d+)", 1))
    size = F.regexp_replace("size", ",", "").try_cast("double")
    sized = F.col("size").isNull() | F.col("negated") | (
        F.abs(F.abs("change_pct") - size) <= 0.5 * F.pow(F.lit(10.0), -places) + 1e-9)
    return judged.where(~((holds != F.col("negated")) & sized)).select(
        "commentary_id", "order_month", "field", "claim", "metric", "relation", "negated", "value", "compared_with",
        F.round("change_pct", 2).alias("change_pct"))


def run_commentary_claim_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """False claims of all commentaries about the reporting months."""
    raw = RawTables(spark, base_dir)
    reporting = monthly.monthly_revenue_reporting(build_order_facts(raw))
    return contradicted_claims(commentary_claims(raw.commentaries), kpis_by_month(reporting))
