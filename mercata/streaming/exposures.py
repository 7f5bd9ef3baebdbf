"""Running users and conversions per experiment and arm from exposures arriving as a stream.

The result equals the batch arm summary over everything received so far,
including its rule that every row of a repeated user is excluded, also when the
repeat arrives in a later batch.  That needs per-user memory, and it is kept
by Spark's own streaming aggregation (JVM state store, no Python per key),
keyed by (experiment, user), with these running values:

* ``rows``: how many rows the user has sent;
* ``first_row``: variant, outcome and validity of the user's earliest row;
* ``first_seen``, ``last_seen`` and ``seen_sum``: the earliest, latest and sum
  of the micro-batch times of the user's rows.  In a streaming query
  ``current_timestamp()`` is the time of the micro-batch, the same for every
  row of a batch and restored from the offset log when a batch is replayed.

A user counts (one user, plus a conversion, in the arm of ``first_row``) while
they have exactly one valid row.  In update mode each micro-batch emits the
totals of the users it touched, and for each of them the change of their
contribution is known without any per-user lookup:

* after the batch the user counts when ``rows == 1`` and that row is valid;
* before the batch the user counted when exactly one of their rows is older
  than this batch (whose time is ``last_seen``), which holds exactly when
  ``first_seen < last_seen`` and ``seen_sum == first_seen + (rows - 1) * last_seen``
  (every row after the first came in this batch), and that row is valid.

The signed changes are summed per (experiment, arm), written for the batch
(``<table>_deltas/batch_id=<n>``) and added to the snapshot of the batch before, the
only one read, giving ``batch_id=<n>`` of the arm count table.  Both are overwritten
on replay, so a batch re-run after a failure gives the same snapshot.  Batch times
must increase from batch to batch.  The latest is kept in ``<table>_times``: a restart
on a machine with a slower clock waits until that time has passed, and should the
clock step back later, the batch fails instead of counting wrongly.

Scale: rows with a NULL or blank user can never count and are dropped before
the state operator, so they never form a hot key; the aggregation is partial
per partition before its shuffle, so a user repeated many times in one batch
is reduced on the mappers.  For large state, configure the RocksDB state store
provider on the session.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from mercata.functions.numeric import safe_div
from mercata.plans.experiments import flag_rows
from mercata.sources.raw import RawTables
from mercata.sources.schemas import RAW_SCHEMAS
from mercata.sources.tables import output_root

DELTA_SCHEMA = StructType([
    StructField("experiment_id", StringType()),
    StructField("variant", StringType()),
    StructField("d_users", LongType()),
    StructField("d_conversions", LongType()),
    StructField("batch_time", LongType()),
])

COUNT_COLUMNS = ["experiment_id", "variant", "users", "conversions", "conversion_rate"]


def user_totals(exposures: DataFrame, arm_plans: DataFrame) -> DataFrame:
    """Running totals per (experiment, user) of a stream of exposure rows."""
    seen_at = F.unix_micros(F.current_timestamp())
    rows = flag_rows(exposures, arm_plans).where("user_ok").select(
        "experiment_id", "user_id",
        F.struct("variant", "converted", "row_ok").alias("row"),
        seen_at.alias("seen_at"),
    )
    return rows.groupBy("experiment_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min_by("row", "seen_at").alias("first_row"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.sum(F.col("seen_at").cast("decimal(20,0)")).alias("seen_sum"),
    )


def _wide(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def arm_deltas(updated: DataFrame) -> DataFrame:
    """Signed arm-count changes of one micro-batch from the updated user totals."""
    now = F.col("last_seen")
    counted_before = (F.col("first_seen") < now) & (
        _wide(F.col("seen_sum")) == _wide(F.col("first_seen")) + _wide(F.col("rows") - 1) * _wide(now))
    counts_after = F.col("rows") == 1
    valid = F.coalesce(F.col("first_row.row_ok"), F.lit(False))
    change = F.when(valid, counts_after.cast("long") - counted_before.cast("long")).otherwise(F.lit(0))
    converted = (F.col("first_row.converted") == 1.0).cast("long")
    per_user = updated.select(
        "experiment_id", F.col("first_row.variant").alias("variant"),
        change.alias("d"), F.coalesce(change * converted, F.lit(0)).alias("dc"), now.alias("now"),
    )
    return per_user.groupBy("experiment_id", "variant").agg(
        F.sum("d").cast("long").alias("d_users"),
        F.sum("dc").cast("long").alias("d_conversions"),
        F.max("now").alias("batch_time"),
    )


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_counts(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest arm count snapshot, or None."""
    snapshots = _existing(spark, table_path)
    if snapshots is None:
        return None
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == newest).select(*COUNT_COLUMNS)


def apply_deltas(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """Previous counts plus the summed deltas; arms left without users are dropped."""
    summed = deltas.groupBy("experiment_id", "variant").agg(
        F.sum("d_users").alias("d_users"), F.sum("d_conversions").alias("d_conversions"))
    if previous is None:
        merged = summed.select("experiment_id", "variant", F.col("d_users").alias("users"),
                               F.col("d_conversions").alias("conversions"))
    else:
        merged = previous.join(summed, ["experiment_id", "variant"], "full_outer").select(
            "experiment_id", "variant",
            (F.coalesce("users", F.lit(0)) + F.coalesce("d_users", F.lit(0))).alias("users"),
            (F.coalesce("conversions", F.lit(0)) + F.coalesce("d_conversions", F.lit(0))).alias("conversions"),
        )
    return (
        merged.where(F.col("users") > 0)
        .select("experiment_id", "variant", F.col("users").cast("long"), F.col("conversions").cast("long"))
        .withColumn("conversion_rate", safe_div("conversions", "users"))
    )


def write_counts(counts: DataFrame, path: str) -> None:
    """Write the few rows of ``counts`` as one file, after many tasks have aggregated them.

    Unlike ``coalesce(1)``, this keeps the memory of all these aggregations out of a single task.
    """
    counts.repartition(1).write.mode("overwrite").parquet(path)


def _record_time(spark: SparkSession, times_path: str, batch_id: int, deltas: DataFrame) -> None:
    """Keep the latest batch time so far; refuse a batch that is not later than those before it."""
    now = deltas.agg(F.max("batch_time")).first()[0]
    before = None
    if batch_id > 0:
        before = spark.read.parquet(f"{times_path}/batch_id={batch_id - 1}").first()["latest"]
    if now is not None and before is not None and now <= before:
        raise RuntimeError(f"micro-batch time {now} is not after the earlier batch time {before}")
    latest = before if now is None else now
    spark.createDataFrame([(latest,)], "latest long").coalesce(1).write.mode("overwrite").parquet(
        f"{times_path}/batch_id={batch_id}")


def _wait_for_clock(spark: SparkSession, times_path: str) -> None:
    """Return once this machine's clock has passed the latest recorded batch time."""
    times = _existing(spark, times_path)
    latest = None if times is None else times.agg(F.max("latest")).first()[0]
    if latest is not None:
        time.sleep(max(0.0, latest / 1e6 - time.time() + 0.001))


def start_exposure_stream(spark: SparkSession, exposures_path: str, arm_plans: DataFrame, table_path: str,
                          checkpoint_path: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start maintaining the arm count snapshots under ``table_path``.

    The per-batch changes and times are kept beside it, under ``<table_path>_deltas``
    and ``<table_path>_times``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["exposures"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = user_totals(reader.parquet(exposures_path), arm_plans)
    times_path = f"{table_path}_times"
    _wait_for_clock(spark, times_path)

    def write_snapshot(updated: DataFrame, batch_id: int) -> None:
        session = updated.sparkSession
        batch_deltas = f"{table_path}_deltas/batch_id={batch_id}"
        arm_deltas(updated).write.mode("overwrite").parquet(batch_deltas)
        deltas = session.read.parquet(batch_deltas)
        _record_time(session, times_path, batch_id, deltas)
        previous = session.read.parquet(f"{table_path}/batch_id={batch_id - 1}") if batch_id > 0 else None
        write_counts(apply_deltas(previous, deltas), f"{table_path}/batch_id={batch_id}")

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_exposure_stream_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the exposures of ``base_dir`` into a new arm count table and return its latest snapshot."""
    root = f"{output_root(spark, out_dir)}/exposure-stream-{uuid.uuid4().hex}"
    arm_plans = RawTables(spark, base_dir).arm_plans
    query = start_exposure_stream(spark, f"{base_dir.rstrip('/')}/{{exposures.parquet}}", arm_plans,
                                  f"{root}/arm_counts", f"{root}/_checkpoint")
    query.awaitTermination()
    counts = latest_counts(spark, f"{root}/arm_counts")
    if counts is None:
        return spark.createDataFrame([], apply_deltas(None, spark.createDataFrame([], DELTA_SCHEMA)).schema)
    return counts
