"""Session helpers.

Jobs never build their own session; they receive one.  ``local_session`` is a
convenience for tests and single-machine runs with the settings the jobs assume:
UTC session time zone, adaptive query execution with partition coalescing and
skew-join splitting, and no web UI.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app_name: str = "mercata") -> SparkSession:
    """Build (or reuse) a local session configured as the jobs expect.

    A checkpoint folder is created only when the session has none, since on a
    cluster ``spark.checkpoint.dir`` names the shared folder to use.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mercata-ckpt-"))
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None when it names none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and return it read from there.

    Used for small intermediate results that many later plans read, so that
    their (large) inputs are scanned once.  The folder is the one the session
    names (``spark.checkpoint.dir``); a session that names none gets ``df``
    back unchanged.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)
