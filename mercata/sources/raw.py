"""Readers of the raw tables with their declared schemas.

``RawTables`` is the handle every job takes: it reads each table lazily from a
folder (one Parquet file or folder per table, ``<dir>/<name>.parquet``) and
checks names and types against ``RAW_SCHEMAS``.  Reading is lazy, so a job that
needs two columns of a table scans only those two (Parquet column pruning) and
its filters reach the scan (predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercata.sources.schemas import RAW_SCHEMAS
from mercata.sources.split_csv import read_split_csv


class SchemaMismatch(ValueError):
    """A raw file does not have the declared columns and types."""


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise ``SchemaMismatch``."""
    declared = RAW_SCHEMAS[name]
    found = dict(_describe(df.schema))
    expected = dict(_describe(declared))
    if found != expected:
        missing = sorted(set(expected) - set(found))
        extra = sorted(set(found) - set(expected))
        wrong = sorted(c for c in set(found) & set(expected) if found[c] != expected[c])
        raise SchemaMismatch(
            f"{name}: columns or types differ from the declared schema "
            f"(missing={missing}, unexpected={extra}, wrong_type={wrong})"
        )
    return df.select(*declared.fieldNames())


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` and check its schema."""
    return check_schema(spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet"), name)


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export of table ``name``: header row, quoted newlines, declared types.

    A header that differs from the declared columns or a malformed value fails the
    read instead of turning into NULLs.  An empty field is NULL, ``""`` an empty text.
    """
    return read_split_csv(spark, path, RAW_SCHEMAS[name])


class RawTables:
    """Lazy, schema-checked access to the raw tables of one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def replace(self, **tables: DataFrame) -> RawTables:
        """The same tables, but for those given."""
        other = RawTables(self.spark, self.base_dir)
        other._cache = self._cache | {name: check_schema(df, name) for name, df in tables.items()}
        return other

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)
