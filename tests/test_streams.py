"""Streaming arm counts: equal to the batch arm summary, across batches and restarts."""

from __future__ import annotations

import time

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from frames import assert_same_rows
from mercata.plans import experiments as X
from mercata.streaming import exposures as S

EXPOSURE_SCHEMA = "experiment_id string, user_id string, variant string, converted double"
PLAN_SCHEMA = "experiment_id string, variant string, expected_share double"


def _write(df, path):
    df.toPandas().to_parquet(path, index=False)


def _run(spark, folder, plans, root):
    query = S.start_exposure_stream(spark, str(folder), plans, str(root / "counts"), str(root / "ckpt"),
                                    max_files_per_trigger=1)
    query.awaitTermination()
    return S.latest_counts(spark, str(root / "counts"))


def test_repeat_in_later_batch_retracts_the_user(spark, tmp_path):
    # made-up exposures: u1 repeats in batch 3, u2 converts, u4 has an invalid variant, u5 a blank id
    plans = spark.createDataFrame([("e", "A", 0.5), ("e", "B", 0.5)], PLAN_SCHEMA)
    batches = [
        [("e", "u1", "A", 1.0), ("e", "u2", "B", 1.0), ("e", "u3", "B", 0.0)],
        [("e", "u4", "C", 0.0), ("e", " ", "A", 1.0), ("e", "u6", "A", 0.0)],
        [("e", "u1", "A", 1.0), ("e", "u3", "B", 0.0), ("e", "u3", "B", 0.0)],
    ]
    folder = tmp_path / "in"
    folder.mkdir()
    for i, rows in enumerate(batches):
        _write(spark.createDataFrame(rows, EXPOSURE_SCHEMA), folder / f"part-{i}.parquet")
    got = {(r.variant, r.users, r.conversions) for r in _run(spark, folder, plans, tmp_path).collect()}
    assert got == {("A", 1, 0), ("B", 1, 1)}


def test_user_repeated_within_and_across_batches_never_counts(spark, tmp_path):
    # made-up exposures: u7 twice in batch 1 and again in batch 3, u8 invalid then repeated,
    # u9 once per batch in all three batches, u10 valid and alone throughout
    plans = spark.createDataFrame([("e", "A", 0.5), ("e", "B", 0.5)], PLAN_SCHEMA)
    batches = [
        [("e", "u7", "A", 1.0), ("e", "u7", "A", 1.0), ("e", "u8", "A", 2.0), ("e", "u9", "B", 1.0)],
        [("e", "u9", "B", 1.0), ("e", "u8", "A", 1.0), ("e", "u10", "B", 1.0)],
        [("e", "u7", "A", 1.0), ("e", "u9", "B", 1.0)],
    ]
    folder = tmp_path / "in"
    folder.mkdir()
    for i, rows in enumerate(batches):
        _write(spark.createDataFrame(rows, EXPOSURE_SCHEMA), folder / f"part-{i}.parquet")
    got = {(r.variant, r.users, r.conversions) for r in _run(spark, folder, plans, tmp_path).collect()}
    assert got == {("B", 1, 1)}


@pytest.mark.parametrize("restart_after", [1, 3])
def test_stream_equals_batch_after_restart(spark, data_root, tmp_path, restart_after):
    source = f"{data_root}/odd"
    exposures = spark.read.parquet(f"{source}/exposures.parquet").toPandas()
    plans = spark.read.parquet(f"{source}/arm_plans.parquet")
    folder = tmp_path / "in"
    folder.mkdir()
    size = -(-len(exposures) // 4)
    for i in range(4):
        exposures.iloc[i * size:(i + 1) * size].to_parquet(folder / f"part-{i}.parquet", index=False)
        if i + 1 == restart_after:
            _run(spark, folder, plans, tmp_path)
    got = _run(spark, folder, plans, tmp_path).toPandas()
    expected = X.run_arm_summary(spark, source).toPandas()
    assert_same_rows(got, expected[got.columns], key=["experiment_id", "variant"])


def test_restart_with_a_slower_clock_waits_and_counts_on(spark, tmp_path):
    # made-up exposures; the recorded batch time is moved ahead as if an earlier machine's clock was fast
    plans = spark.createDataFrame([("e", "A", 0.5), ("e", "B", 0.5)], PLAN_SCHEMA)
    folder = tmp_path / "in"
    folder.mkdir()
    _write(spark.createDataFrame([("e", "u1", "A", 1.0), ("e", "u2", "B", 1.0)], EXPOSURE_SCHEMA), folder / "0.parquet")
    _run(spark, folder, plans, tmp_path)
    ahead = int((time.time() + 8) * 1e6)
    spark.createDataFrame([(ahead,)], "latest long").write.mode("overwrite").parquet(
        str(tmp_path / "counts_times" / "batch_id=0"))
    _write(spark.createDataFrame([("e", "u1", "A", 1.0), ("e", "u3", "B", 0.0)], EXPOSURE_SCHEMA), folder / "1.parquet")
    got = {(r.variant, r.users, r.conversions) for r in _run(spark, folder, plans, tmp_path).collect()}
    assert time.time() * 1e6 > ahead
    assert got == {("B", 2, 1)}


def test_registered_job_equals_arm_summary(spark, sf_dir, out_dir):
    got = S.run_exposure_stream_counts(spark, sf_dir, out_dir).toPandas()
    expected = X.run_arm_summary(spark, sf_dir).toPandas()
    assert_same_rows(got, expected[got.columns], key=["experiment_id", "variant"])


def test_a_snapshot_is_one_file_from_several_tasks(spark, tmp_path):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    S.write_counts(spark.range(0, 8, 1, 4).select(task("id").alias("task")), str(tmp_path / "counts"))
    assert spark.read.parquet(str(tmp_path / "counts")).distinct().count() == 4
    assert len(list((tmp_path / "counts").glob("*.parquet"))) == 1
