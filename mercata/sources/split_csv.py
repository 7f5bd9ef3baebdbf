"""Large CSV files whose quoted values hold line breaks, read by many tasks.

Whether a line break ends a record depends on the number of quotes before it, so Spark's own
reader gives such a file to one task.  Here the file is read twice in ordinary splits.  The
first pass counts the quotes of each split; the running parity of these counts tells for
every split whether it starts inside a quoted value.  Knowing this, the second pass joins
lines to records within each split.  Only a record that crosses the border of two splits is
put together afterwards, from pieces of these splits.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercata.sources.export import EXACT_VALUES

_SPLITS = "file string, start long, file_number int, split int, is_open boolean, is_cut boolean"
_RECORDS = "file_number int, split int, is_whole boolean, is_start boolean, record string"


def _splits(lines: DataFrame) -> list[tuple]:
    """One row per split, in file order: its numbers, whether it starts inside a value, and whether a border cuts a record.

    The driver keeps a task for each split anyway, so these rows are few enough for it.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counts = sorted(lines.groupBy("file", "start").agg(F.sum(quotes)).collect())
    rows, file, files, is_open = [], None, -1, False
    for split, (name, start, count) in enumerate(counts):
        if name != file:
            if is_open:
                raise ValueError(f"{file} ends inside a quoted value")
            file, files = name, files + 1
        ends_open = is_open ^ bool(count % 2)
        rows.append((name, start, files, split, is_open, is_open or ends_open))
        is_open = ends_open
    if is_open:
        raise ValueError(f"{file} ends inside a quoted value")
    return rows


def _join_lines(header: list[str], only_cut: bool):
    """Records of each split; pieces of cut records are marked, and the header of each file is checked and dropped."""
    def out(first: dict, records: pa.Array, whole: bool, start: bool) -> pa.RecordBatch:
        size = len(records)
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(size, first["file_number"]), pa.int32()), pa.array(np.full(size, first["split"]), pa.int32()),
            pa.array(np.full(size, whole)), pa.array(np.full(size, start)), records.cast(pa.string())],
            ["file_number", "split", "is_whole", "is_start", "record"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rest, inside = None, pa.array([], pa.string()), False
        for batch in batches:
            numbers = batch.column("split").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                if current is None or numbers[begin] != current["split"]:
                    if len(rest):
                        yield out(current, _joined(rest, [0, len(rest)]), False, not inside)
                    current = part.slice(0, 1).drop_columns(["value"]).to_pylist()[0]
                    rest, inside, at_header = rest[:0], current["is_open"], current["start"] == 0
                lines = pa.concat_arrays([rest, part.column("value")])
                parity = (np.cumsum(pc.count_substring(lines, '"').to_numpy()) + inside) % 2
                bounds = np.append(0, np.flatnonzero(parity == 0) + 1)
                records, rest = _joined(lines, bounds), lines[int(bounds[-1]):]
                if inside and len(records):
                    yield out(current, records[:1], False, False)
                    records, inside = records[1:], False
                if at_header and len(records):
                    if next(csv.reader([records[0].as_py().strip()]), []) != header:
                        raise ValueError(f"header {records[0].as_py()!r} is not {','.join(header)!r}")
                    records, at_header = records[1:], False
                if len(records) and not only_cut:
                    yield out(current, records, True, True)
        if len(rest):
            yield out(current, _joined(rest, [0, len(rest)]), False, not inside)

    return join


def _joined(lines: pa.Array, bounds) -> pa.Array:
    """Lines from each bound to the next, as one text each."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines), "\n")


def _whole_again(pieces: DataFrame) -> DataFrame:
    """Records from the pieces that the borders of splits left, at most two a split."""
    in_file = Window.partitionBy("file_number").orderBy("split", "is_start")
    return pieces.withColumn("number", F.sum(F.col("is_start").cast("int")).over(in_file)).groupBy("file_number", "number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "is_start", "record"))), lambda x: x["record"]), "\n")
        .alias("record")).select("record")


def read_split_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The records of one or many CSV files with the columns of ``schema``, in no particular order.

    Every file starts with a header that names these columns.  Quotes are doubled inside
    quoted values; an empty field is NULL, ``""`` an empty text; blank lines are no records.
    A header or value that doesn't fit ends the read, as does a file that ends inside a value.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    splits = _splits(lines)
    placed = lines.join(F.broadcast(spark.createDataFrame(splits, _SPLITS)), ["file", "start"]).drop("file")
    records = placed.drop("is_cut").mapInArrow(_join_lines(schema.names, False), _RECORDS).where("is_whole").select("record")
    if any(split[-1] for split in splits):
        pieces = placed.where("is_cut").drop("is_cut").mapInArrow(_join_lines(schema.names, True), _RECORDS).where("not is_whole")
        records = records.unionByName(_whole_again(pieces))
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    options = {name: str(value) for name, value in EXACT_VALUES.items()} | {"multiLine": "true", "mode": "FAILFAST"}
    kept = records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")
    return kept.select(F.from_csv("record", columns, options).alias("row")).select("row.*")
