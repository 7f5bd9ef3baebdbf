"""Inputs that once broke a job: experiments without clean rows, damaged payloads, awkward CSV values."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from mercata.plans import cohorts, facts
from mercata.plans import experiments as X
from mercata.sources.export import export_csv, read_exact_csv
from mercata.sources.tables import current_path, read_table


def test_sample_ratio_of_experiments_without_clean_rows(spark):
    # made-up exposures: one experiment has bad rows only, one has a plan but no rows
    exposures = spark.createDataFrame([("bad", None, "A", 1.0), ("bad", "u", "A", 7.0)],
                                      "experiment_id string, user_id string, variant string, converted double")
    plans = spark.createDataFrame([(e, v, 0.5) for e in ("bad", "none") for v in "AB"],
                                  "experiment_id string, variant string, expected_share double")
    groups = X.user_groups(X.flag_rows(exposures, plans), plans)
    stats = X.arm_stats(groups)
    rows = X.sample_ratio_check(X.summary_of(stats), X.arms_of(stats), plans).collect()
    assert {(r.experiment_id, r.status, r.p_value) for r in rows} == {("bad", "no_rows", None), ("none", "no_rows", None)}


def test_quarantine_is_found_by_name(spark, tiny_dir, out_dir):
    X.run_exposure_validation(spark, tiny_dir, out_dir).count()
    kept = read_table(spark, out_dir, "exposure_quarantine")
    assert kept.count() == X.run_exposure_quarantine(spark, tiny_dir).count() > 0


def _fetch(date, tail=""):
    body = json.dumps({"amount": 1.0, "base": "EUR", "date": date, "rates": {"USD": 1.2}})
    return dt.datetime(2018, 1, 2), "a", body + tail


def test_csv_values_come_back_as_written(spark, out_dir):
    values = [" B", "B ", 'a "quoted" one', "two\nlines", "a,b", "", None, "back\\slash", '"']
    frame = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    export_csv(frame, out_dir, "values", ["n"])
    back = read_exact_csv(spark, current_path(spark, out_dir, "values"), frame.schema)
    assert {r.n: r.value for r in back.collect()} == dict(enumerate(values))


def test_order_summaries_shuffle_once(spark, tiny_dir):
    lines = spark.read.parquet(f"{tiny_dir}/order_lines.parquet")
    payments = spark.read.parquet(f"{tiny_dir}/order_payments.parquet")
    for summary in (facts.order_item_summary(lines), facts.order_payment_summary(payments)):
        plan = summary._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1, plan


def test_retention_matrix_covers_a_later_cutoff(spark, tiny_dir):
    matrix = cohorts.run_retention_matrix(spark, tiny_dir, cutoff=dt.date(2019, 6, 30))
    retention = cohorts.run_cohort_retention(spark, tiny_dir, cutoff=dt.date(2019, 6, 30))
    oldest = retention.agg(F.max("months_since_first_purchase")).first()[0]
    assert oldest >= 24 and f"age_{oldest}" in matrix.columns
