"""Keep the daily FX rate table current from landed fetches arriving as a stream.

Each micro-batch is validated and appended exactly as the batch job does
(``mercata.plans.fx``): invalid fetches go to the quarantine folder of that
batch, and only rate dates the table does not hold yet are appended.  The
append is idempotent, so when a batch is replayed after a failure (Spark
re-runs the last uncommitted batch from its checkpoint) the dates it already
wrote are skipped and nothing is written twice; progress through the landing
files lives in the checkpoint, so a restart resumes where the last committed
batch ended.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mercata.plans.fx import append_rates, fx_payload_validation, read_rates, valid_fetches
from mercata.sources.schemas import RAW_SCHEMAS
from mercata.sources.tables import output_root


def start_fx_landing_stream(spark: SparkSession, landing_path: str, table_path: str, quarantine_path: str,
                            checkpoint_path: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``landing_path`` (a folder or glob of Parquet files).

    With ``available_now`` the query processes everything landed so far and
    stops; otherwise it keeps polling for new files.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["fx_landing"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landing = reader.parquet(landing_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad = fx_payload_validation(batch)
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            append_rates(batch.sparkSession, valid_fetches(batch), table_path)
        finally:
            batch.unpersist()

    writer = landing.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_fx_landing_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume the landed fetches of ``base_dir`` into a new rate table and return the table."""
    root = f"{output_root(spark, out_dir)}/fx-stream-{uuid.uuid4().hex}"
    query = start_fx_landing_stream(
        spark, f"{base_dir.rstrip('/')}/{{fx_landing.parquet}}", f"{root}/fx_rates",
        f"{root}/fx_quarantine", f"{root}/_checkpoint",
    )
    query.awaitTermination()
    return read_rates(spark, f"{root}/fx_rates")
