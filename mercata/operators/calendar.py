"""Calendar dimension and drill-path roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar(dates: DataFrame, date_col: str) -> DataFrame:
    """One row per day of the whole years spanned by ``date_col``.

    The global min/max is a one-row aggregate; the days are generated from it
    with ``sequence`` (about 366 rows per year), so nothing passes the driver.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
    )).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter_no"),
        F.concat(F.lit("Qtr "), F.quarter(d).cast("string")).alias("quarter"),
        F.month(d).alias("month_no"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
    )


_LEVELS = {0: "day", 1: "month", 3: "quarter", 7: "year", 15: "total"}


def drill_rollup(rows: DataFrame, date_col: str, *aggregates: Column) -> DataFrame:
    """Aggregates along year > quarter > month > day with subtotals at each level.

    ``rollup`` copies each row once per level, so pass rows that are already
    summed per day and aggregates that add those sums up.
    """
    d = F.col(date_col)
    grouped = rows.select(
        F.year(d).alias("year"), F.quarter(d).alias("quarter_no"), F.month(d).alias("month_no"),
        F.dayofmonth(d).alias("day"), *[c for c in rows.columns if c != date_col]
    ).rollup("year", "quarter_no", "month_no", "day").agg(*aggregates, F.grouping_id().alias("gid"))
    level = F.create_map(*[x for k, v in _LEVELS.items() for x in (F.lit(k), F.lit(v))])[F.col("gid")]
    names = [c for c in grouped.columns if c not in ("year", "quarter_no", "month_no", "day", "gid")]
    return grouped.select(level.alias("level"), "year", "quarter_no", "month_no", "day", *names)
