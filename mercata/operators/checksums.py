"""Checksums of rows and groups of rows, and the rows in which two tables differ.

Two versions of a large table mostly hold the same rows.  So ids are hashed into buckets, and
each table is reduced to one sum of row hashes per bucket.  Only the rows of buckets whose sums
differ are joined and compared; equal buckets are read once and never shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16


def row_hash(*columns: Column | str) -> Column:
    """Hash of several columns; a value tells from the same value in another column."""
    columns = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def hash_sum(hashes: Column | str) -> Column:
    """Aggregate that is equal for the same hashes in any order.

    The halves of the hashes are summed on their own, so that the sums can't overflow.
    """
    hashes = F.col(hashes) if isinstance(hashes, str) else hashes
    return F.struct(F.sum(hashes.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftrightunsigned(hashes, 32)).alias("high"))


def changed_rows(old: DataFrame, new: DataFrame, key: str, tolerance: float = 0.005, buckets: int = BUCKETS) -> DataFrame:
    """Rows (``key``, change, changed_columns) that were added, removed or changed from ``old`` to ``new``.

    Both tables have one row per ``key`` and the columns of ``new``.  NULL equals only NULL,
    NaN equals NaN, and floating-point numbers less than ``tolerance`` apart are equal.
    """
    columns = [c for c in new.columns if c != key]
    inexact = {name for name, kind in new.dtypes if kind in ("double", "float")}
    texts = {name for name, kind in new.dtypes if kind == "string"} - {key}
    # numbers that round alike are less than the tolerance apart, so equal sums hide no change
    places = math.floor(-math.log10(tolerance)) + 1
    hashed = row_hash(key, *[F.round(c, places) if c in inexact else F.col(c) for c in columns])
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")

    def sums(table: DataFrame, name: str) -> DataFrame:
        return table.select(bucket, hashed.alias("hash")).groupBy("bucket").agg(hash_sum("hash").alias(name))

    differing = sums(old, "old").join(sums(new, "new"), "bucket", "full_outer").where(
        ~F.col("old").eqNullSafe(F.col("new"))).select("bucket")

    def opened(table: DataFrame, name: str) -> DataFrame:
        # of texts only their hashes are compared, so only these are shuffled
        compared = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) if c in texts else F.col(c) for c in columns]
        return table.select(key, bucket, *compared).join(differing, "bucket", "left_semi").select(
            key, F.struct(*columns).alias(name))

    def differs(name: str) -> Column:
        before, after = F.col("old")[name], F.col("new")[name]
        same = before.eqNullSafe(after)
        if name in inexact:
            same = same | F.coalesce(F.abs(before - after) < tolerance, F.lit(False))
        return F.when(~same, F.lit(name))

    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    names = F.when(change == "changed", F.array_compact(F.array(*[differs(c) for c in columns]))).otherwise(
        F.array().cast("array<string>"))
    return opened(old, "old").join(opened(new, "new"), key, "full_outer").select(
        key, change.alias("change"), names.alias("changed_columns")).where("change != 'changed' or size(changed_columns) > 0")
