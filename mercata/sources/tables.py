"""Versioned tables: write to a new folder, then commit.

A job never overwrites a folder that it or a reader may be reading.  Each write goes to a
fresh folder ``<root>/<table>/v-<stamp>-<id>``; only after it is complete does a commit
make it part of the table.  Commit ``n`` is the file ``<root>/_commits/<n>.json``, which
lists every table's folders, so readers see all tables of one commit or none of them.  A
table has one folder, or one for each part of it (such as a month), and parts can be
replaced on their own.

Writers don't wait for each other.  Exactly one of them gets the next commit number, and a
writer whose new data follows from tables that it read names them: if another commit has
changed one of these meanwhile, its own is refused, and ``update`` starts it again from the
new state.  This needs a file system on which a rename never replaces a file, as on HDFS.

The root defaults to a ``mercata`` folder under the session's
``spark.checkpoint.dir`` (the shared folder the cluster names).  Only a local
session without one falls back to a fresh temporary folder.  Old folders and commits stay
for time travel and are removed by a retention job outside this library.
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercata.session import checkpoint_dir

#: Part name of a table that has only one.
WHOLE = ""

_LOCAL_ROOTS: dict[str, str] = {}


class ConflictingWrite(RuntimeError):
    """Another writer has changed a table that this one read."""


def output_root(spark: SparkSession, out_dir: str | None = None) -> str:
    """Folder under which jobs write their tables."""
    if out_dir:
        return out_dir.rstrip("/")
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/mercata"
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        key = sc.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="mercata-out-")
        return _LOCAL_ROOTS[key]
    raise RuntimeError(
        "no output folder: pass out_dir or set spark.checkpoint.dir to a shared folder"
    )


def new_version_path(root: str, table: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> str:
    """Write ``df`` into a new version folder of ``table``; return its path.

    Files are compressed with Zstandard: ids in hexadecimal take half the space they do with Snappy.
    """
    path = new_version_path(root, table)
    writer = df.write.mode("errorifexists").format(fmt).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_parts(df: DataFrame, root: str, table: str, by: str) -> dict[str, str]:
    """Write ``df`` without its column ``by`` into one new folder for each value of it; return the folders.

    Rows are spread so that a small part is one file and a large one many.
    """
    return part_folders(df.sparkSession, write_version(df.hint("rebalance", by), root, table, [by]), by)


def part_folders(spark: SparkSession, path: str, by: str) -> dict[str, str]:
    """Folders under ``path`` by their value of the partition column ``by``; none if no row was written."""
    return {name.partition("=")[2]: f"{path}/{name}" for name in _names(spark, path) if name.startswith(f"{by}=")}


# --- commits -----------------------------------------------------------------------------------


@dataclass
class Tables:
    """The tables under a root as one commit left them: folders by part, and the commit that last changed each."""

    spark: SparkSession
    root: str
    number: int = 0
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    changed: dict[str, int] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.parts

    def read(self, table: str, schema: StructType | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The whole table or the parts named; an empty table needs a schema."""
        if table not in self:
            raise LookupError(f"table {table!r} has no published version under {self.root}")
        held = self.parts[table]
        folders = [held[part] for part in (held if parts is None else parts) if part in held]
        if not folders and schema is not None:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.option("recursiveFileLookup", WHOLE not in held).parquet(*folders)


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, place = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(place)) if files.exists(place) else []


def _create(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with this text, complete from the start; False if there is one already."""
    folder, _, name = path.rpartition("/")
    files, draft = _file_system(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    target, jvm = spark._jvm.org.apache.hadoop.fs.Path(path), spark._jvm
    out = files.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if files.getScheme() == "file":  # a local rename replaces files, a link never does
            draft_file, target_file = (jvm.java.io.File(place.toUri().getPath()).toPath() for place in (draft, target))
            jvm.java.nio.file.Files.createLink(target_file, draft_file)
        else:
            context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
                files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
            plainly = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
            context.rename(draft, target, plainly)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
            raise
        return False
    finally:
        if files.exists(draft):
            files.delete(draft, False)


def current_tables(spark: SparkSession, root: str) -> Tables:
    """The tables as the latest commit left them."""
    commits = [name for name in _names(spark, f"{root}/_commits") if name[0] != "."]
    if not commits:
        return Tables(spark, root)
    files, place = _file_system(spark, f"{root}/_commits/{commits[-1]}")
    stream = files.open(place)
    state = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    stream.close()
    return Tables(spark, root, int(commits[-1].partition(".")[0]), state["parts"], state["changed"])


def commit(base: Tables, changes: dict[str, dict[str, str]], read: Iterable[str] = ()) -> Tables:
    """Give each table in ``changes`` its new folders by part, all in one step.

    Raises ``ConflictingWrite`` if a table in ``read`` has changed since ``base``.
    """
    while True:
        latest = current_tables(base.spark, base.root)
        for table in read:
            if latest.changed.get(table) != base.changed.get(table):
                raise ConflictingWrite(f"{table} changed in commit {latest.changed.get(table)}, after commit {base.number}")
        number = latest.number + 1
        result = Tables(base.spark, base.root, number, latest.parts | changes, latest.changed | dict.fromkeys(changes, number))
        if _create(base.spark, f"{base.root}/_commits/{number:012d}.json",
                   json.dumps({"parts": result.parts, "changed": result.changed})):
            return result


def update(spark: SparkSession, root: str, read: Iterable[str],
           build: Callable[[Tables], dict[str, dict[str, str]]], attempts: int = 10) -> Tables:
    """Commit what ``build`` makes of the current tables; build again if one in ``read`` changed meanwhile."""
    for attempt in range(attempts):
        base = current_tables(spark, root)
        changes = build(base)
        if not changes:
            return base
        try:
            return commit(base, changes, read)
        except ConflictingWrite:
            if attempt == attempts - 1:
                raise
    raise ValueError("attempts must be at least 1")


def publish(spark: SparkSession, root: str, table: str, path: str) -> None:
    """Make ``path`` the whole of ``table``, whatever it was before."""
    publish_all(spark, root, {table: path})


def publish_all(spark: SparkSession, root: str, paths: dict[str, str]) -> None:
    """Make each path the whole of its table, all in one commit."""
    commit(Tables(spark, root), {table: {WHOLE: path} for table, path in paths.items()})


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    """Folder of a table of one part, or None before its first commit."""
    return current_tables(spark, root).parts.get(table, {}).get(WHOLE)


def write_table(df: DataFrame, root: str, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version of ``table``, publish it and return it read back."""
    spark = df.sparkSession
    path = write_version(df, root, table, partition_by)
    publish(spark, root, table, path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read the current published version of ``table``."""
    return current_tables(spark, root).read(table)
