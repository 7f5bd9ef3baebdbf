"""Numbers written in KPI commentaries, and the ones the month's KPIs do not support.

A commentary is checked against the KPI row of its month: every number it
writes must be one of the KPI values, their magnitudes, either rounded to one
or two places, or the year, month or day of the month itself.

Scale notes: numbers are extracted with JVM regular expressions inside the
projection (no Python), and the KPI side is one row per month, so the join of
commentaries to their month's allowed numbers is a broadcast-sized lookup by
construction (AQE broadcasts it after measuring; nothing is forced).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.numeric import round_half_away
from mercata.functions.text import extract_numbers
from mercata.plans import monthly
from mercata.plans.facts import build_order_facts
from mercata.sources.raw import RawTables

TEXT_FIELDS = ["headline", "summary", "watchout"]

# KPI columns that hold numbers (order_month is text and authorises its parts instead).
KPI_NUMERIC = [c for c in monthly.KPI_COLUMNS if c != "order_month"]


def commentary_fields(commentaries: DataFrame) -> DataFrame:
    """One row per commentary and non-NULL text: headline, summary, watchout, observation_N."""
    named = [F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in TEXT_FIELDS]
    observations = F.transform(
        F.coalesce(F.col("key_observations"), F.array().cast("array<string>")),
        lambda text, i: F.struct(F.concat(F.lit("observation_"), (i + 1).cast("string")).alias("field"),
                                 text.alias("text")),
    )
    return (
        commentaries.select("commentary_id", "order_month",
                            F.inline(F.concat(F.array(*named), observations)))
        .where(F.col("text").isNotNull())
    )


def commentary_numbers(commentaries: DataFrame) -> DataFrame:
    """Numbers per commentary and field, left to right, ISO dates removed first."""
    return commentary_fields(commentaries).select(
        "commentary_id", "field", extract_numbers("text").alias("numbers")
    )


def allowed_numbers(kpis: DataFrame) -> DataFrame:
    """Per KPI month: every value, its magnitude, both rounded to 1 and 2 places, and the date parts."""
    variants = []
    for c in KPI_NUMERIC:
        value = F.col(c).cast("double")
        for v in (value, F.abs(value)):
            variants += [v, round_half_away(v, 1), round_half_away(v, 2)]
    month = F.to_date("order_month")
    parts = [F.year(month), F.month(month), F.dayofmonth(month)]
    allowed = F.filter(
        F.array(*[v.cast("double") for v in variants + parts]), lambda x: x.isNotNull()
    )
    return kpis.select(month.alias("order_month"), F.array_distinct(allowed).alias("allowed"))


def commentary_grounding(commentaries: DataFrame, kpis: DataFrame) -> DataFrame:
    """Commentaries with at least one number their month's KPIs do not support.

    A commentary whose month has no KPI row supports none of its numbers.
    """
    found = (
        commentary_fields(commentaries)
        .select("commentary_id", "order_month", F.explode(extract_numbers("text")).alias("number"))
        .groupBy("commentary_id", "order_month")
        .agg(F.collect_set("number").alias("found"))
    )
    checked = found.join(allowed_numbers(kpis), "order_month", "left").select(
        "commentary_id",
        "order_month",
        F.array_sort(F.array_except(
            "found", F.coalesce(F.col("allowed"), F.array().cast("array<double>"))
        )).alias("unsupported"),
    )
    return checked.where(F.size("unsupported") > 0)


# --- jobs over a raw folder --------------------------------------------------------------------


def run_commentary_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return commentary_numbers(RawTables(spark, base_dir).commentaries)


def run_commentary_grounding(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = RawTables(spark, base_dir)
    kpis = monthly.kpi_rows(monthly.monthly_revenue_reporting(build_order_facts(raw)))
    return commentary_grounding(raw.commentaries, kpis)
