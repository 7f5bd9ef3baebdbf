"""Customer, monthly and cohort jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from frames import assert_same_rows
from mercata.plans import cohorts, customers, monthly
from mercata.plans.sql import statement

CASES = [
    ("customer_metrics", customers.run_customer_metrics, ["customer_unique_id"]),
    ("customer_type_summary", customers.run_customer_type_summary, ["customer_type"]),
    ("monthly_revenue_reporting", monthly.run_monthly_revenue_reporting, ["order_month"]),
    ("reporting_totals", monthly.run_reporting_totals, None),
    ("customer_monthly_activity", cohorts.run_customer_monthly_activity, ["customer_unique_id", "activity_month"]),
    ("customer_cohorts", cohorts.run_customer_cohorts, ["customer_unique_id"]),
    ("retention_matrix", cohorts.run_retention_matrix, ["cohort_month"]),
    ("retention_bands", cohorts.run_retention_bands, ["cohort_month", "activity_month"]),
    ("cohort_summary_measures", cohorts.run_cohort_summary_measures, None),
    ("cohort_size_selection", cohorts.run_cohort_size_selection, None),
    ("segment_counts", cohorts.run_segment_counts, ["customer_segment"]),
    ("three_month_return", cohorts.run_three_month_return, ["cohort_month"]),
]


@pytest.mark.parametrize("name,job,key", [
    ("monthly_revenue_metrics", monthly.run_monthly_revenue_metrics, ["order_month"]),
    ("cohort_retention", cohorts.run_cohort_retention, ["cohort_month", "activity_month"]),
    ("repeat_behavior", cohorts.run_repeat_behavior, ["customer_unique_id"]),
], ids=["monthly_revenue_metrics", "cohort_retention", "repeat_behavior"])
def test_written_marts_match_sql(spark, sf_dir, duck, out_dir, name, job, key):
    got = job(spark, sf_dir, out_dir=out_dir)
    assert_same_rows(got.toPandas(), duck.sql(statement(name)).df(), key=key)


@pytest.mark.parametrize("bad", ["2018-08-30", "2018-02-28x", "2018-09-01", "not a date"])
def test_cutoff_must_be_a_month_end(spark, sf_dir, bad):
    with pytest.raises(ValueError):
        cohorts.run_cohort_retention(spark, sf_dir, cutoff=bad)
    with pytest.raises(ValueError):
        cohorts.run_repeat_behavior(spark, sf_dir, cutoff=bad)


def test_leap_february_is_a_month_end(spark, tiny_dir, out_dir):
    assert cohorts.run_cohort_retention(spark, tiny_dir, cutoff="2016-02-29", out_dir=out_dir).count() == 0
