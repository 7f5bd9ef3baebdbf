"""Quality checks: the raw checks against DuckDB, and the mart checks on real and on broken marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from frames import assert_same_rows
from mercata.plans import cohorts
from mercata.plans import quality as Q
from mercata.plans.warehouse import run_data_quality_report
from mercata.plans.sql import statement
from mercata.sources.raw import RawTables


def test_raw_checks_match_sql(spark, sf_dir, duck):
    assert_same_rows(Q.run_raw_table_checks(spark, sf_dir).toPandas(), duck.sql(statement("raw_table_checks")).df(),
                     key=["check", "table_name", "column_name"])


def test_raw_checks_on_odd_rows(spark, data_root, odd_duck):
    assert_same_rows(Q.run_raw_table_checks(spark, f"{data_root}/odd").toPandas(),
                     odd_duck.sql(statement("raw_table_checks")).df(), key=["check", "table_name", "column_name"])


def test_correct_marts_give_no_violations(spark, sf_dir):
    assert Q.run_cohort_grid_check(spark, sf_dir).count() == 0
    assert Q.run_repeat_behavior_reconciliation(spark, sf_dir).count() == 0
    invariants = {r.invariant: r.violations for r in Q.run_mart_invariant_checks(spark, sf_dir).collect()}
    assert set(invariants) == set(Q.MART_INVARIANTS)
    assert all(v == 0 for v in invariants.values())


def test_broken_marts_are_found(spark, sf_dir):
    marts = Q.MartChecks(RawTables(spark, sf_dir))
    retention = marts.retention
    first = retention.agg(F.min("cohort_month")).first()[0]
    # drop one grid month, double one cell's rate and repeat one row
    dropped = retention.where(~((F.col("cohort_month") == first) & (F.col("months_since_first_purchase") == 2)))
    broken = (
        retention.withColumn("retention_rate", F.when(
            (F.col("cohort_month") == first) & (F.col("months_since_first_purchase") == 1),
            F.lit(2.0)).otherwise(F.col("retention_rate")))
        .unionByName(retention.where((F.col("cohort_month") == first) & (F.col("months_since_first_purchase") == 0)))
    )
    grid = Q.cohort_grid_check(dropped, marts.cohorts).collect()
    assert [r.cohort_month for r in grid] == [first]
    counts = {r.invariant: r.violations for r in Q.mart_invariant_checks(broken, marts.behavior).collect()}
    assert counts["rate_in_range"] == 1
    assert counts["grain_unique"] == 2
    assert counts["age_zero_full"] == 0


def test_reconciliation_names_first_differing_field(spark, sf_dir):
    marts = Q.MartChecks(RawTables(spark, sf_dir))
    people = marts.behavior.orderBy("customer_unique_id").limit(3).collect()
    changed = marts.behavior.withColumn(
        "active_month_count_through_cutoff",
        F.when(F.col("customer_unique_id") == people[0].customer_unique_id, F.lit(99))
        .otherwise(F.col("active_month_count_through_cutoff")),
    ).where(F.col("customer_unique_id") != people[1].customer_unique_id)
    found = {r.customer_unique_id: r.mismatch for r in Q.repeat_behavior_reconciliation(
        changed, Q.recomputed_repeat_behavior(marts.header)).collect()}
    assert found == {people[0].customer_unique_id: "active_month_count_through_cutoff",
                     people[1].customer_unique_id: "missing"}


def test_grid_check_ignores_cohorts_after_cutoff(spark):
    person_cohorts = spark.createDataFrame(
        [("a", dt.date(2018, 7, 1)), ("b", dt.date(2018, 9, 1))], "customer_unique_id string, cohort_month date")
    activity = spark.createDataFrame(
        [("a", dt.date(2018, 7, 1), 1), ("b", dt.date(2018, 9, 1), 1)],
        "customer_unique_id string, activity_month date, delivered_order_count long")
    retention = cohorts.cohort_retention(activity, dt.date(2018, 8, 31))
    assert Q.cohort_grid_check(retention, person_cohorts, dt.date(2018, 8, 31)).count() == 0


def test_report_stacks_every_check(spark, sf_dir):
    report = run_data_quality_report(spark, sf_dir).toPandas()
    assert list(report.columns) == Q.REPORT_COLUMNS
    assert set(report["check"]) >= {"not_null", "unique", "relationships", "accepted_values", "mart_invariant",
                                    "complete_grid", "source_reconciliation", "exposure_rows", "both_arms_present"}
    assert (report["passed"] == (report["violations"] == 0)).all()


def test_column_checks_find_each_kind_of_fault(spark):
    rows = spark.sql("""SELECT * FROM VALUES ('a', 'm', 1.5), ('a', 'm', 0), ('a', NULL, 2), ('b', 'n', NULL)
                        AS t(person, month, n)""")
    values = Q.single_pass_checks(rows, "t", ["month"], {"month": ["m"]}, positive=["n"], integer=["n"])
    assert {r.check: r.violations for r in values.collect()} == {
        "not_null": 1, "accepted_values": 1, "positive": 1, "integer": 1}
    assert Q.unique_check(rows, "t", "person, month").first().violations == 2
    assert Q.unique_check(rows, "t", "person").first().violations == 3


def test_tables_that_share_a_key_are_checked_by_one_shuffle(spark, capsys):
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    child = spark.createDataFrame([("a",), ("c",), ("c",), (None,)], "k string")
    checks = Q.key_checks({"parent": parent, "child": child}, "k", ["parent", "child"], [("child", "parent")])
    checks.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert {(r.check, r.table_name): r.violations for r in checks.collect()} == {
        ("unique", "parent"): 2, ("unique", "child"): 2, ("relationships", "child"): 2}
