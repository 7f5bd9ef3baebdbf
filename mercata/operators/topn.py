"""Top-n of an aggregated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(rows: DataFrame, member: str, measure: str, n: int = 10) -> DataFrame:
    """The ``n`` members with the highest non-NULL ``measure``; ties by member ascending.

    Rows with a NULL member or measure are left out.  ``orderBy`` + ``limit``
    plans as a distributed take-ordered (each partition keeps its own top n), so
    only n rows per partition reach the final merge; the rank is then numbered
    over those n rows.
    """
    ordering = [F.col(measure).desc(), F.col(member).asc()]
    best = (
        rows.where(F.col(member).isNotNull() & F.col(measure).isNotNull())
        .select(member, measure)
        .orderBy(*ordering)
        .limit(n)
    )
    return best.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"), member, measure
    )
