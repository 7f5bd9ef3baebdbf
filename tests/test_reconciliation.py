"""Reconciliation, address, segment and summary jobs, also on odd rows."""

from __future__ import annotations

import pytest

from frames import assert_same_rows
from mercata.plans import customers, items, reconciliation, segments
from mercata.plans import experiments as X
from mercata.sources.export import read_exact_csv
from mercata.sources.tables import current_path

CASES = [
    ("payment_reconciliation", reconciliation.run_payment_reconciliation, ["order_month", "outcome"]),
    ("seller_fulfilment", reconciliation.run_seller_fulfilment, ["seller_id"]),
    ("monthly_revenue_in_euro", reconciliation.run_monthly_revenue_in_euro, ["order_month"]),
    ("customer_address_history", customers.run_customer_address_history, ["customer_unique_id", "valid_from"]),
    ("active_filter_members", items.run_active_filter_members, ["dimension", "member"]),
    ("top_categories_by_merchandise", items.run_top_categories_by_merchandise, ["rank"]),
]


def test_returning_to_an_address_starts_a_new_period(spark):
    orders = spark.sql("""SELECT * FROM VALUES
        ('o1', 'c1', TIMESTAMP '2018-01-01'), ('o2', 'c2', TIMESTAMP '2018-01-05'),
        ('o3', 'c3', TIMESTAMP '2018-02-01'), ('o4', 'c4', TIMESTAMP '2018-02-01'),
        ('o5', 'c1', TIMESTAMP '2018-03-01') AS t(order_id, customer_id, order_purchase_timestamp)""")
    accounts = spark.sql("""SELECT customer_id, 'p' AS customer_unique_id, zip AS customer_zip_code_prefix,
        'city' AS customer_city, CAST(NULL AS STRING) AS customer_state
        FROM VALUES ('c1', '1'), ('c2', '1'), ('c3', '1'), ('c4', '2') AS t(customer_id, zip)""")
    rows = customers.customer_address_history(orders, accounts).orderBy("valid_from").collect()
    assert [(r.valid_from.month, r.valid_to and r.valid_to.month, r.customer_zip_code_prefix) for r in rows] == [
        (1, 2, "1"), (2, 3, "2"), (3, None, "1")]


def test_segment_equals_the_experiment_of_its_users(spark, data_root, sf_dir):
    x = X.ExperimentInputs(spark, sf_dir)
    report = segments.run_segment_experiment_report(spark, sf_dir).toPandas()
    totals = report.groupby(["experiment_id", "dimension"])["total_users"].sum()
    clean = x.summary.where("clean_rows > 0").toPandas().set_index("experiment_id")["clean_rows"]
    for dimension in ("platform", "country"):
        assert totals.xs(dimension, level="dimension").to_dict() == clean.to_dict()
    assert not report.duplicated(["experiment_id", "dimension", "segment"]).any()
    assert report["segment"].isna().any()

    # everyone in one segment: its figures are those of the whole experiment
    users = x.raw.exposures.selectExpr("user_id", "'web' AS platform", "'DE' AS country").where(
        "user_id IS NOT NULL").distinct()
    whole = segments.segment_experiment_report(segments.segment_arms(X.clean_rows(x.groups), users), x.raw.arm_plans)
    columns = ["experiment_id", "absolute_uplift_pp", "p_value", "ci_lower", "ci_upper"]
    got = whole.where("dimension = 'country' AND absolute_uplift_pp IS NOT NULL").select(columns).toPandas()
    assert_same_rows(got, x.test.select(columns).toPandas(), key=["experiment_id"])
    ratio = X.sample_ratio_check(x.summary, x.arms, x.raw.arm_plans).where("status = 'ok'")
    got = whole.where("dimension = 'platform' AND srm_flag IS NOT NULL").select("experiment_id", "srm_p_value")
    assert_same_rows(got.toPandas(), ratio.selectExpr("experiment_id", "p_value AS srm_p_value").toPandas(),
                     key=["experiment_id"])


def test_summary_agrees_with_its_parts_and_its_file(spark, sf_dir, out_dir):
    summary = X.run_experiment_summary(spark, sf_dir, out_dir)
    rows = summary.toPandas()
    x = X.ExperimentInputs(spark, sf_dir)
    test = x.test.toPandas().set_index("experiment_id")
    assert sorted(rows["experiment_id"]) == sorted(test.index)
    difference = rows.set_index("experiment_id")["conversion_difference"]
    assert (abs(100 * difference - test["absolute_uplift_pp"]) < 1e-9).all()
    back = read_exact_csv(spark, current_path(spark, out_dir, "experiment_summary"), summary.schema)
    assert_same_rows(back.toPandas(), rows, key=["experiment_id"])
