"""Reporting CSV files: fixed column order, header first, NULL as an empty field.

A NULL is written as an empty field (never 0 or text) and an empty string as
``""``, so reading a file back with its declared schema restores the same rows.
Rows are sorted by the file's key; the sort is a distributed range sort, so the
part files are in key order without funnelling rows through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercata.sources.tables import new_version_path, publish

#: Quotes are doubled inside quoted values, and white space belongs to the value.
_EXACT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: How values are read: the mark for an empty field is one that no text holds, so that a quoted empty string differs from it.
EXACT_VALUES = {**_EXACT, "nullValue": "\u0001", "emptyValue": ""}


def export_csv(df: DataFrame, root: str, name: str, key: list[str]) -> str:
    """Write ``df`` as header-first CSV, publish it as the current version of ``name`` and return its path."""
    path = new_version_path(root, name)
    (
        df.orderBy(*key)
        .write.mode("errorifexists")
        .options(**_EXACT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    publish(df.sparkSession, root, name, path)
    return path


def read_exact_csv(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Read CSV files with their declared types; empty fields become NULL, ``""`` an empty text."""
    return (
        spark.read.schema(schema)
        .options(**EXACT_VALUES)
        .option("multiLine", True)
        .options(**options)
        .csv(path)
    )
