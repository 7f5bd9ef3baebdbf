"""Experiment statistics: DuckDB statements, golden values and metamorphic properties."""

from __future__ import annotations

import math

import pytest
from mercata.functions.stats import chi2_sf_value
from mercata.plans import experiments as X

CASES = [
    ("exposure_validation", X.run_exposure_validation, ["experiment_id"]),
    ("arm_summary", X.run_arm_summary, ["experiment_id", "variant"]),
    ("guardrail_verdicts", X.run_guardrail_verdicts, ["experiment_id", "guardrail_metric"]),
    ("guardrail_availability_text", X.run_guardrail_availability_text, ["experiment_id"]),
]


def _exposures(spark, arms):
    """Exposure rows built from (experiment, variant, users, conversions) counts."""
    rows = []
    for exp, variant, users, conv in arms:
        rows += [(exp, f"{exp}-{variant}-{i}", variant, 1.0 if i < conv else 0.0) for i in range(users)]
    return spark.createDataFrame(rows, "experiment_id string, user_id string, variant string, converted double")


def _plans(spark, rows=()):
    return spark.createDataFrame(list(rows), "experiment_id string, variant string, expected_share double")


def _test_rows(spark, arms, plans=()):
    plan_rows = _plans(spark, plans)
    groups = X.user_groups(X.flag_rows(_exposures(spark, arms), plan_rows), plan_rows)
    counts = X.two_arm_counts(X.arm_summary(groups), X.exposure_summary(groups))
    return {r.experiment_id: r for r in X.conversion_uplift_test(counts).collect()}


def test_golden_z_p_and_interval(spark):
    r = _test_rows(spark, [("g", "A", 4433, 527), ("g", "B", 4433, 603)])["g"]
    assert r.z_statistic == pytest.approx(2.4203602035, abs=1e-9)
    assert r.p_value == pytest.approx(0.0155051398, abs=1e-9)
    assert r.ci_lower == pytest.approx(0.0032593182, abs=1e-9)
    assert r.ci_upper == pytest.approx(0.0310341635, abs=1e-9)
    assert r.significant is True and list(r.warnings) == []


def test_swapping_arms_flips_sign_and_keeps_p(spark):
    rows = _test_rows(spark, [("x", "A", 1000, 100), ("x", "B", 1000, 160),
                              ("y", "A", 1000, 160), ("y", "B", 1000, 100)])
    x, y = rows["x"], rows["y"]
    assert x.z_statistic == pytest.approx(-y.z_statistic)
    assert x.p_value == pytest.approx(y.p_value)
    assert x.ci_lower == pytest.approx(-y.ci_upper) and x.ci_upper == pytest.approx(-y.ci_lower)
    assert y.absolute_uplift_pp == pytest.approx(-6.0) and y.relative_uplift_pct == pytest.approx(-37.5)


def test_unequal_arms_and_newcombe_construction(spark):
    r = _test_rows(spark, [("u", "A", 100, 20), ("u", "B", 100, 35)])["u"]
    z = 1.959963984540054

    def wilson(rate, n):
        den = 1 + z * z / n
        center = (rate + z * z / (2 * n)) / den
        half = z * math.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n)) / den
        return center - half, center + half

    a_lo, a_hi = wilson(0.20, 100)
    b_lo, b_hi = wilson(0.35, 100)
    assert r.ci_lower == pytest.approx(0.15 - math.sqrt((0.35 - b_lo) ** 2 + (a_hi - 0.20) ** 2))
    assert r.ci_upper == pytest.approx(0.15 + math.sqrt((b_hi - 0.35) ** 2 + (0.20 - a_lo) ** 2))
    assert r.absolute_uplift_pp == pytest.approx(15.0)


def test_zero_control_and_zero_variance(spark):
    rows = _test_rows(spark, [("z", "A", 100, 0), ("z", "B", 100, 3), ("v", "A", 100, 0), ("v", "B", 100, 0)])
    z, v = rows["z"], rows["v"]
    assert z.relative_uplift_pct is None
    assert list(z.warnings) == ["zero_control_rate", "small_count_A", "small_count_B"]
    assert v.z_statistic is None and v.p_value is None and v.significant is None
    assert list(v.warnings) == ["zero_control_rate", "small_count_A", "small_count_B", "zero_variance"]


def test_bad_rows_and_repeated_users(spark):
    rows = [
        ("e", "u1", "A", 1.0), ("e", "u2", "B", 0.0),
        ("e", "u3", "A", 0.0), ("e", "u3", "B", 1.0),      # repeated user, other arm
        ("e", None, "A", 0.0), ("e", "\t", "B", 0.0), ("e", " ", "A", 1.0),  # NULL and blank ids
        ("e", "u4", "a", 0.0), ("e", "u5", " B", 0.0), ("e", "u6", "C", 0.0), ("e", "u7", None, 0.0),
        ("e", "u8", "A", -1.0), ("e", "u9", "B", 2.0), ("e", "u10", "A", 0.5),
        ("e", "u11", "A", float("nan")), ("e", "u12", "B", float("inf")), ("e", "u13", "B", None),
        ("p", "u1", "C", 1.0), ("p", "u2", "A", 0.0),      # C is planned for p
    ]
    exposures = spark.createDataFrame(rows, "experiment_id string, user_id string, variant string, converted double")
    plans = _plans(spark, [("p", "A", 0.5), ("p", "C", 0.5)])
    flagged = X.flag_rows(exposures, plans)
    groups = X.user_groups(flagged, plans)
    summary = {r.experiment_id: r for r in X.exposure_summary(groups).collect()}
    e = summary["e"]
    assert (e.total_rows, e.bad_rows, e.duplicate_user_rows, e.clean_rows) == (17, 15, 2, 2)
    assert e.has_both_arms is True
    assert summary["p"].clean_rows == 2 and summary["p"].has_both_arms is False
    quarantine = X.quarantine_rows(flagged, groups).groupBy("experiment_id").count().collect()
    assert {r.experiment_id: r["count"] for r in quarantine} == {"e": 15}


def test_chi_square_tail_closed_forms():
    assert chi2_sf_value(900.0, 1) == pytest.approx(9.8e-198, rel=0.05)
    assert chi2_sf_value(0.09, 1) == pytest.approx(0.764, abs=1e-3)
    assert chi2_sf_value(0.0, 2) == 1.0
    assert chi2_sf_value(2.0, 2) == pytest.approx(math.exp(-1.0))
    # df 3 against the series definition of the regularised gamma function
    x = 4.5
    expected = math.erfc(math.sqrt(x / 2)) + math.exp(-x / 2) * math.sqrt(x / 2) / math.gamma(1.5)
    assert chi2_sf_value(x, 3) == pytest.approx(expected)


def test_srm_flags_imbalance(spark):
    plans = _plans(spark, [("s", "A", 0.5), ("s", "B", 0.5), ("t", "A", 0.5), ("t", "B", 0.5)])
    groups = X.user_groups(X.flag_rows(
        _exposures(spark, [("s", "A", 650, 10), ("s", "B", 350, 10), ("t", "A", 500, 5), ("t", "B", 500, 5)]),
        plans), plans)
    srm = X.sample_ratio_check(X.exposure_summary(groups), X.arm_summary(groups), plans)
    rows = {r.experiment_id: r for r in srm.collect()}
    assert rows["s"].chi_square == pytest.approx(90.0) and rows["s"].srm_flag is True
    assert rows["t"].chi_square == pytest.approx(0.0) and rows["t"].p_value == pytest.approx(1.0)
    assert rows["t"].srm_flag is False and rows["t"].status == "ok"


def test_srm_invalid_plans(spark):
    plans = _plans(spark, [("pct", "A", 50.0), ("pct", "B", 50.0), ("short", "A", 0.5), ("short", "B", 0.4),
                           ("nul", "A", None), ("nul", "B", 0.5)])
    groups = X.user_groups(X.flag_rows(
        _exposures(spark, [("pct", "A", 10, 1), ("none", "A", 10, 1)]), plans), plans)
    srm = {r.experiment_id: r for r in X.sample_ratio_check(X.exposure_summary(groups), X.arm_summary(groups),
                                                             plans).collect()}
    assert {k: v.status for k, v in srm.items()} == {
        "pct": "invalid_plan", "short": "invalid_plan", "nul": "invalid_plan", "none": "invalid_plan"}
    assert all(v.chi_square is None for v in srm.values())


def test_sample_size_and_power_golden(spark):
    counts = spark.createDataFrame([("g", 4433, 532, 4433, 620)],
                                   "experiment_id string, control_users long, control_conversions long, "
                                   "treatment_users long, treatment_conversions long")
    plan = X.sample_size_plan(counts, lift=0.02).collect()[0]
    assert plan.baseline_rate == pytest.approx(0.12, abs=1e-3)
    exact = spark.createDataFrame([("g", 10000, 1200, 4433, 1)], counts.schema)
    assert X.sample_size_plan(exact, lift=0.02).collect()[0].users_per_arm == 4433
    # a baseline of exactly 12 % at 4433 users per arm needs a fractional count
    fractional = spark.createDataFrame([("g", 4433, 531.96, 4433, 0)],
                                       "experiment_id string, control_users long, control_conversions double, "
                                       "treatment_users long, treatment_conversions long")
    power = X.achieved_power(fractional, 0.02).collect()[0].power
    assert power == pytest.approx(0.80004753549, abs=1e-9)


def test_guardrail_rules(spark):
    readings = spark.createDataFrame(
        [("e", m, d, 10.0, t, 1.0, "u", "def", "available") for m, d, t in [
            ("l9", "lower-is-better", 9.0), ("l11", "lower-is-better", 11.0), ("l12", "lower-is-better", 12.0),
            ("h11", "higher-is-better", 11.0), ("h9", "higher-is-better", 9.0), ("h8", "higher-is-better", 8.0),
        ]] + [("e", "miss", "lower-is-better", None, None, 1.0, "u", "def", "missing"),
              ("e", "inc", "lower-is-better", 10.0, 10.5, 1.0, "u", "def", "incomplete")],
        "experiment_id string, guardrail_metric string, direction string, control_value double, "
        "treatment_value double, max_tolerable_deterioration double, unit string, metric_definition string, "
        "data_availability string")
    got = {r.guardrail_metric: r.assessment for r in X.guardrail_verdicts(readings).collect()}
    assert got == {"l9": "Within specified threshold", "l11": "Within specified threshold",
                   "l12": "Threshold breached", "h11": "Within specified threshold",
                   "h9": "Within specified threshold", "h8": "Threshold breached",
                   "miss": "Insufficient data", "inc": "Insufficient data"}
    text = X.guardrail_availability_text(readings).collect()[0].availability_text
    assert text.splitlines()[0] == "h11: available" and "miss: Not measured" in text
    assert text.endswith("\n" + X.GUARDRAIL_FOOTER)


def test_business_impact_golden(spark):
    test = spark.createDataFrame(
        [("c", 1000, 100, 1000, 100, -0.0472, 0.0)],
        "experiment_id string, control_users long, control_conversions long, treatment_users long, "
        "treatment_conversions long, ci_lower double, ci_upper double")
    econ = spark.createDataFrame([("c", 100000, 12.0, 40000.0, 0.0, "EUR")],
                                 "experiment_id string, exposed_users long, value_per_conversion double, "
                                 "implementation_cost double, ongoing_costs double, currency string")
    rows = {r.scenario: r for r in X.business_impact_scenarios(test, econ).collect()}
    assert rows["point"].net_benefit == pytest.approx(-40000.0)
    assert rows["lower"].incremental_conversions == pytest.approx(-4720.0)
    assert rows["point"].break_even_uplift_pp == pytest.approx(3.3333333, abs=1e-6)


def test_aa_calibration_is_calibrated_and_matches_brute_force(spark, sf_dir):
    x = X.ExperimentInputs(spark, sf_dir)
    got = X.aa_calibration(x.groups, replicates=400).collect()
    alpha, r = 0.05, 400
    for row in got:
        assert row.replicates == r
        assert abs(row.mean_uplift_pp) <= 4 * row.sd_uplift_pp / math.sqrt(r) + 1e-12
        assert abs(row.rejection_rate - alpha) <= 4 * math.sqrt(alpha * (1 - alpha) / (r - row.undefined_count))
    # brute force: assign every clean user by a hash per replicate and compare the uplift spread
    from pyspark.sql import functions as F

    clean = X.clean_rows(x.groups).where(F.col("experiment_id") == got[0].experiment_id)
    reps = clean.select("*", F.explode(F.sequence(F.lit(0), F.lit(199))).alias("rep"))
    arm_b = (F.xxhash64("user_id", "rep") % 2) == 0
    per = reps.groupBy("rep").agg(
        F.count_if(arm_b).alias("nb"), F.count_if(arm_b & (F.col("converted") == 1)).alias("cb"),
        F.count_if(~arm_b).alias("na"), F.count_if(~arm_b & (F.col("converted") == 1)).alias("ca"))
    sd = per.select((100 * (F.col("cb") / F.col("nb") - F.col("ca") / F.col("na"))).alias("u")).agg(
        F.stddev_samp("u")).collect()[0][0]
    assert sd == pytest.approx(got[0].sd_uplift_pp, rel=0.25)


def test_report_reads_checkpointed_statistics_not_the_exposures(spark, sf_dir):
    x = X.ExperimentInputs(spark, sf_dir)
    plan = X.experiment_report(x)._jdf.queryExecution().executedPlan().toString()
    assert "guardrail_readings.parquet" in plan
    assert "exposures.parquet" not in plan
