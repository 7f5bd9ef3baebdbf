"""Grouped A/B-test statistics: validation, arm counts, z-test, intervals, SRM,
guardrails, business impact, decision flags, planning, power and A/A calibration.

Every statistic is computed for many experiments at once.  Raw exposure rows
are touched by exactly one aggregation, keyed by (experiment, user), that both
detects repeated users and reduces the rows; everything after it works on one
row per experiment and arm, where the closed-form statistics are column
expressions.  Python code computes normal and chi-square tails on those rows,
and assigns users to arms for the A/A calibration.

Skew: one experiment may hold a large share of all rows.  The (experiment,
user) key spreads it over all partitions, and NULL or blank user ids (one group
per experiment) are reduced map-side by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.numeric import safe_div
from mercata.functions.stats import chi2_sf, normal_cdf, normal_quantile, two_sided_p_value
from mercata.functions.text import has_text
from mercata.sources.export import export_csv
from mercata.sources.raw import RawTables
from mercata.session import cut_lineage
from mercata.sources.tables import output_root, write_table

ALPHA = 0.05
SRM_THRESHOLD = 0.001
GUARDRAIL_FOOTER = "Descriptive checks only; missing data cannot establish safety."


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- validation ------------------------------------------------------------------------------


def valid_arms(arm_plans: DataFrame) -> DataFrame:
    """Planned arm names per experiment (a handful per experiment), sorted so that positions are stable."""
    return arm_plans.groupBy("experiment_id").agg(F.array_sort(F.collect_set("variant")).alias("planned_arms"))


def flag_rows(exposures: DataFrame, arm_plans: DataFrame) -> DataFrame:
    """Exposure rows with ``user_ok`` (non-blank user) and ``row_ok`` (row valid on its own).

    Valid arms are the plan's variants, or 'A' and 'B' for an experiment without
    a plan, compared exactly; outcomes must be exactly 0 or 1.  ``arm`` is the
    variant's position in that list (1-based, 0 when it is not a valid arm).
    """
    arms = F.coalesce(F.col("planned_arms"), F.array(F.lit("A"), F.lit("B")))
    user_ok = has_text("user_id")
    row_ok = (
        user_ok
        & F.col("variant").isNotNull()
        & F.col("converted").isNotNull()
        & F.coalesce(F.array_contains(arms, F.col("variant")), F.lit(False))
        & F.col("converted").isin(0.0, 1.0)
    )
    return (
        exposures.join(valid_arms(arm_plans), "experiment_id", "left")
        .select("experiment_id", "user_id", "variant", "converted",
                user_ok.alias("user_ok"), row_ok.alias("row_ok"),
                F.array_position(arms, F.col("variant")).alias("arm"))
    )


def user_groups(flagged: DataFrame, arm_plans: DataFrame) -> DataFrame:
    """One row per (experiment, user id): row count, invalid rows and the single row's values.

    A non-blank user on more than one row is a repeated user and every one of
    their rows is bad.  For a user with one row, ``max`` returns that row.  The
    variant is aggregated as its position in the experiment's arm list, so all
    aggregate values are fixed-width and Spark hashes instead of sorting the
    exposures; the name is looked up afterwards from the (per experiment, small)
    arm lists.  ``variant`` is NULL for a user whose row has no valid arm.
    """
    groups = flagged.groupBy("experiment_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("row_ok")).alias("n_invalid"),
        F.max("user_ok").alias("user_ok"),
        F.max("arm").alias("arm"),
        F.max("converted").alias("converted"),
    )
    arms = F.coalesce(F.col("planned_arms"), F.array(F.lit("A"), F.lit("B")))
    variant = F.when(F.col("arm") > 0, F.element_at(arms, F.col("arm").cast("int")))
    repeated = F.col("user_ok") & (F.col("n") > 1)
    return groups.join(valid_arms(arm_plans), "experiment_id", "left").select(
        "experiment_id", "user_id", "n", variant.alias("variant"), "converted",
        repeated.alias("repeated"),
        F.when(repeated, F.col("n")).otherwise(F.col("n_invalid")).alias("bad"),
        (~repeated & (F.col("n_invalid") == 0)).alias("clean"),
    )


def clean_rows(groups: DataFrame) -> DataFrame:
    """The clean exposure rows (one per clean user): experiment, user, arm and outcome."""
    return groups.where("clean").select("experiment_id", "user_id", "variant", "converted")


def arm_stats(groups: DataFrame) -> DataFrame:
    """Per experiment and arm (the variant of each user's single row): row totals and clean counts.

    The validation summary and the arm summary are both small derivations of
    these rows, so the exposures are reduced once for all experiment statistics.
    ``variant`` may be any value written, including NULL; only clean users count.
    """
    clean = F.col("clean")
    return groups.groupBy("experiment_id", "variant").agg(
        F.sum("n").alias("total_rows"),
        F.sum("bad").alias("bad_rows"),
        F.sum(F.when(F.col("repeated"), F.col("n")).otherwise(0)).alias("duplicate_user_rows"),
        F.count_if(clean).alias("users"),
        F.count_if(clean & (F.col("converted") == 1.0)).alias("conversions"),
    )


def summary_of(stats: DataFrame) -> DataFrame:
    """Per experiment: total, bad, repeated-user and clean rows, and whether both A and B have clean rows."""
    has_clean = F.col("users") > 0
    summary = stats.groupBy("experiment_id").agg(
        F.sum("total_rows").alias("total_rows"),
        F.sum("bad_rows").alias("bad_rows"),
        F.sum("duplicate_user_rows").alias("duplicate_user_rows"),
        F.max(has_clean & (F.col("variant") == "A")).alias("has_a"),
        F.max(has_clean & (F.col("variant") == "B")).alias("has_b"),
    )
    return summary.select(
        "experiment_id",
        F.col("total_rows").cast("long").alias("total_rows"),
        F.col("bad_rows").cast("long").alias("bad_rows"),
        F.col("duplicate_user_rows").cast("long").alias("duplicate_user_rows"),
        (F.col("total_rows") - F.col("bad_rows")).cast("long").alias("clean_rows"),
        (F.col("has_a") & F.col("has_b")).alias("has_both_arms"),
    )


def arms_of(stats: DataFrame) -> DataFrame:
    """Users, conversions and rate per experiment and arm with clean rows."""
    return stats.where(F.col("users") > 0).select(
        "experiment_id", "variant", "users", "conversions",
        safe_div("conversions", "users").alias("conversion_rate"),
    )


def exposure_summary(groups: DataFrame) -> DataFrame:
    """Per experiment: total, bad, repeated-user and clean rows, and whether both A and B have clean rows."""
    return summary_of(arm_stats(groups))


def quarantine_rows(flagged: DataFrame, groups: DataFrame) -> DataFrame:
    """Bad exposure rows with the first rule they break.

    Repeated users are found by the aggregate and joined back on (experiment,
    user); AQE broadcasts that list when it is small and splits a hot key's
    partition otherwise.  Rows without a user can't repeat one and skip the join.
    """
    repeated = groups.where("repeated").select("experiment_id", "user_id", F.lit(True).alias("is_repeat"))
    named = flagged.where("user_ok").join(repeated, ["experiment_id", "user_id"], "left")
    unnamed = flagged.where("not user_ok").withColumn("is_repeat", F.lit(None).cast("boolean"))
    rows = named.unionByName(unnamed)
    reason = (
        F.when(F.col("user_id").isNull() | F.col("variant").isNull() | F.col("converted").isNull(),
               F.lit("null_field"))
        .when(~F.col("user_ok"), F.lit("blank_user"))
        .when(F.col("is_repeat").isNotNull(), F.lit("repeated_user"))
        .when(~F.col("row_ok") & ~F.col("converted").isin(0.0, 1.0), F.lit("invalid_outcome"))
        .when(~F.col("row_ok"), F.lit("invalid_variant"))
    )
    return rows.select("experiment_id", "user_id", "variant", "converted", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def arm_summary(groups: DataFrame) -> DataFrame:
    """Users, conversions and rate per experiment and arm over clean rows."""
    return arms_of(arm_stats(groups))


# --- B versus A ------------------------------------------------------------------------------


def two_arm_counts(arms: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per experiment with clean rows in both A and B: nA, cA, nB, cB."""
    def pick(variant, c):
        return F.sum(F.when(F.col("variant") == variant, F.col(c))).cast("long")

    counts = arms.where(F.col("variant").isin("A", "B")).groupBy("experiment_id").agg(
        pick("A", "users").alias("control_users"),
        pick("A", "conversions").alias("control_conversions"),
        pick("B", "users").alias("treatment_users"),
        pick("B", "conversions").alias("treatment_conversions"),
    )
    both = summary.where("has_both_arms").select("experiment_id")
    return counts.join(both, "experiment_id", "left_semi")


def wilson_bounds(conversions, users, z: float) -> tuple[Column, Column]:
    """Wilson score interval of a proportion."""
    n = _col(users).cast("double")
    p = _col(conversions) / n
    denominator = 1 + z * z / n
    center = (p + z * z / (2 * n)) / denominator
    half = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / denominator
    return center - half, center + half


def conversion_uplift_test(counts: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Rates, uplift, pooled two-sided z-test, Newcombe interval and warnings per experiment."""
    z_crit = normal_quantile(1 - alpha / 2)
    n_a, c_a = F.col("control_users"), F.col("control_conversions")
    n_b, c_b = F.col("treatment_users"), F.col("treatment_conversions")
    p_a, p_b = c_a / n_a, c_b / n_b
    pooled = (c_a + c_b) / (n_a + n_b)
    degenerate = (pooled == 0) | (pooled == 1)
    z = F.when(~degenerate, (p_b - p_a) / F.sqrt(pooled * (1 - pooled) * (1 / n_a + 1 / n_b)))
    lo_a, hi_a = wilson_bounds(c_a, n_a, z_crit)
    lo_b, hi_b = wilson_bounds(c_b, n_b, z_crit)
    diff = p_b - p_a
    warnings = F.array_compact(F.array(
        F.when(p_a == 0, F.lit("zero_control_rate")),
        F.when(F.least(c_a, n_a - c_a) < 5, F.lit("small_count_A")),
        F.when(F.least(c_b, n_b - c_b) < 5, F.lit("small_count_B")),
        F.when(degenerate, F.lit("zero_variance")),
    ))
    out = counts.select(
        "experiment_id", "control_users", "control_conversions", "treatment_users", "treatment_conversions",
        (100 * diff).alias("absolute_uplift_pp"),
        F.when(p_a != 0, 100 * diff / p_a).alias("relative_uplift_pct"),
        z.alias("z_statistic"),
        (diff - F.sqrt((p_b - lo_b) ** 2 + (hi_a - p_a) ** 2)).alias("ci_lower"),
        (diff + F.sqrt((hi_b - p_b) ** 2 + (p_a - lo_a) ** 2)).alias("ci_upper"),
        warnings.alias("warnings"),
    )
    p_value = two_sided_p_value("z_statistic")
    return out.select(
        "experiment_id", "control_users", "control_conversions", "treatment_users", "treatment_conversions",
        "absolute_uplift_pp", "relative_uplift_pct", "z_statistic",
        F.when(F.col("z_statistic").isNotNull(), p_value).alias("p_value"),
        F.when(F.col("z_statistic").isNotNull(), p_value < alpha).alias("significant"),
        "ci_lower", "ci_upper", "warnings",
    )


def variant_readings(test: DataFrame) -> DataFrame:
    """Dashboard readings: participants, arm rates in percent, uplift and p-value."""
    return test.select(
        "experiment_id",
        (F.col("control_users") + F.col("treatment_users")).alias("total_participants"),
        (100 * F.col("control_conversions") / F.col("control_users")).alias("control_rate_pct"),
        (100 * F.col("treatment_conversions") / F.col("treatment_users")).alias("treatment_rate_pct"),
        F.col("absolute_uplift_pp").alias("uplift_pp"),
        "p_value",
    )


# --- sample ratio mismatch -------------------------------------------------------------------


def sample_ratio_check(exposure_summary_df: DataFrame, arms: DataFrame, arm_plans: DataFrame,
                       threshold: float = SRM_THRESHOLD) -> DataFrame:
    """Chi-square test of observed clean arm counts against planned shares, per experiment."""
    share = F.col("expected_share")
    plan_quality = arm_plans.groupBy("experiment_id").agg(
        F.count_if(share.isNull() | (share <= 0) | (share >= 1)).alias("bad_shares"),
        F.sum(share).alias("share_sum"),
    )
    valid_plans = plan_quality.where(
        (F.col("bad_shares") == 0) & (F.abs(F.col("share_sum") - 1) <= 1e-12)
    ).select("experiment_id")
    observed = (
        arm_plans.join(valid_plans, "experiment_id", "left_semi")
        .join(arms.select("experiment_id", "variant", "users"), ["experiment_id", "variant"], "left")
        .withColumn("observed", F.coalesce(F.col("users"), F.lit(0)))
    )
    per_plan = (
        observed.withColumn("total", F.sum("observed").over(_by_experiment()))
        .withColumn("expected", F.col("total") * share)
        .groupBy("experiment_id")
        .agg(
            F.max("total").cast("long").alias("total_users"),
            F.sum(safe_div((F.col("observed") - F.col("expected")) ** 2, "expected")).alias("chi_square"),
            (F.count(F.lit(1)) - 1).cast("int").alias("degrees_of_freedom"),
            F.max(F.col("expected") < 5).alias("low_expected_warning"),
        )
    )
    experiments = (
        exposure_summary_df.select("experiment_id").unionByName(arm_plans.select("experiment_id")).distinct()
    )
    joined = experiments.join(per_plan, "experiment_id", "left")
    has_plan = F.col("total_users").isNotNull()
    has_rows = has_plan & (F.col("total_users") > 0)
    status = F.when(~has_plan, F.lit("invalid_plan")).when(~has_rows, F.lit("no_rows")).otherwise(F.lit("ok"))
    p_value = chi2_sf("chi_square", "degrees_of_freedom")
    return joined.select(
        "experiment_id",
        status.alias("status"),
        "total_users",
        F.when(has_rows, F.col("chi_square")).alias("chi_square"),
        F.when(has_rows, F.col("degrees_of_freedom")).alias("degrees_of_freedom"),
        F.when(has_rows, p_value).alias("p_value"),
        F.when(has_rows, p_value < threshold).alias("srm_flag"),
        F.when(has_rows, F.col("low_expected_warning")).alias("low_expected_warning"),
    )


def _by_experiment():
    return Window.partitionBy("experiment_id")


# --- guardrails ------------------------------------------------------------------------------


def guardrail_verdicts(readings: DataFrame) -> DataFrame:
    """Deterioration against the tolerable limit, or 'Insufficient data'."""
    control, treatment = F.col("control_value"), F.col("treatment_value")
    deterioration = F.when(
        (F.col("data_availability") == "available") & control.isNotNull() & treatment.isNotNull(),
        F.when(F.col("direction") == "lower-is-better", treatment - control)
        .when(F.col("direction") == "higher-is-better", control - treatment),
    )
    limit = F.col("max_tolerable_deterioration")
    d = F.col("deterioration")
    within = (d <= limit) | (F.abs(d - limit) <= 1e-12 * F.greatest(F.abs(d), F.abs(limit)))
    return readings.select("experiment_id", "guardrail_metric", deterioration.alias("deterioration"), limit).select(
        "experiment_id", "guardrail_metric", "deterioration",
        F.when(d.isNull(), F.lit("Insufficient data"))
        .when(within, F.lit("Within specified threshold"))
        .otherwise(F.lit("Threshold breached"))
        .alias("assessment"),
    )


def guardrail_availability_text(readings: DataFrame) -> DataFrame:
    """One text block per experiment: 'METRIC: STATE' lines sorted by metric, then the footer.

    Guardrails per experiment are a short fixed list, so collecting them is bounded.
    """
    state = F.when(F.col("data_availability") == "missing", F.lit("Not measured")).otherwise(
        F.col("data_availability"))
    line = F.struct(F.col("guardrail_metric").alias("metric"),
                    F.concat_ws(": ", F.col("guardrail_metric"), state).alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda s: s["line"])
    return readings.groupBy("experiment_id").agg(
        F.concat(F.array_join(lines, "\n"), F.lit("\n" + GUARDRAIL_FOOTER)).alias("availability_text")
    )


# --- business impact and decision ------------------------------------------------------------


def business_impact_scenarios(test: DataFrame, economics: DataFrame) -> DataFrame:
    """Point, lower and upper projections per experiment with a business case."""
    effect_point = F.col("treatment_conversions") / F.col("treatment_users") - F.col(
        "control_conversions") / F.col("control_users")
    scenarios = F.explode(F.array(
        F.struct(F.lit("point").alias("scenario"), effect_point.alias("effect")),
        F.struct(F.lit("lower").alias("scenario"), F.col("ci_lower").alias("effect")),
        F.struct(F.lit("upper").alias("scenario"), F.col("ci_upper").alias("effect")),
    )).alias("s")
    rows = test.join(economics, "experiment_id", "inner").select(
        "experiment_id", "exposed_users", "value_per_conversion", "implementation_cost", "ongoing_costs", scenarios,
    )
    incremental = F.col("exposed_users") * F.col("s.effect")
    contribution = incremental * F.col("value_per_conversion")
    total_cost = F.col("implementation_cost") + F.col("ongoing_costs")
    return rows.select(
        "experiment_id",
        F.col("s.scenario").alias("scenario"),
        F.col("s.effect").alias("effect"),
        incremental.cast("double").alias("incremental_conversions"),
        contribution.alias("contribution"),
        total_cost.alias("total_cost"),
        (contribution - total_cost).alias("net_benefit"),
        safe_div(100 * total_cost, F.col("exposed_users") * F.col("value_per_conversion")).alias(
            "break_even_uplift_pp"),
    )


def decision_flags(impact: DataFrame, test: DataFrame, verdicts: DataFrame, readings: DataFrame) -> DataFrame:
    """Decision flags and recommendation text per experiment with a projection."""
    point = impact.where(F.col("scenario") == "point").select("experiment_id", "net_benefit", "break_even_uplift_pp")
    guard = readings.groupBy("experiment_id").agg(
        F.max(F.col("data_availability") == "missing").alias("any_missing"),
    ).join(
        verdicts.groupBy("experiment_id").agg(
            F.max(F.col("assessment") == "Threshold breached").alias("any_breached")),
        "experiment_id", "left",
    )
    rows = point.join(test.select("experiment_id", "ci_upper", "control_users", "control_conversions"),
                      "experiment_id", "left").join(guard, "experiment_id", "left")

    def flag(c):
        return F.coalesce(c, F.lit(False))

    p_a = F.col("control_conversions") / F.col("control_users")
    missing = flag(F.col("any_missing"))
    recommendation = F.concat(
        F.lit("No full rollout recommended: "),
        F.when(flag(F.col("net_benefit") < 0), F.lit("negative financial projection; "))
        .otherwise(F.lit("financial assumptions require validation; ")),
        F.when(missing, F.lit("guardrails not measured; ")).otherwise(F.lit("guardrails require review; ")),
        F.lit("validity and instrumentation require review."),
    )
    return rows.select(
        "experiment_id",
        flag(F.col("net_benefit") > 0).alias("economically_attractive"),
        flag(F.col("ci_upper") < 0).alias("upper_bound_negative"),
        flag(F.col("break_even_uplift_pp") > 100 * (1 - p_a)).alias("break_even_above_feasible"),
        F.col("any_missing").isNotNull().alias("guardrails_evaluated"),
        missing.alias("guardrails_missing"),
        flag(F.col("any_breached")).alias("guardrails_breached"),
        recommendation.alias("recommendation"),
    )


# --- planning and power ----------------------------------------------------------------------


def cohens_h(p1, p2) -> Column:
    return F.abs(2 * F.asin(F.sqrt(_col(p2))) - 2 * F.asin(F.sqrt(_col(p1))))


def sample_size_plan(test: DataFrame, lift: float = 0.02, alpha: float = ALPHA, power: float = 0.8) -> DataFrame:
    """Users per arm to detect ``lift`` over each experiment's observed baseline."""
    if not 0 < alpha < 1 or not 0 < power < 1 or power <= alpha:
        raise ValueError("need 0 < alpha < power < 1")
    if lift <= 0:
        raise ValueError("lift must be positive")
    z_sum = normal_quantile(1 - alpha / 2) + normal_quantile(power)
    baseline = F.col("control_conversions") / F.col("control_users")
    rows = test.select("experiment_id", baseline.alias("baseline_rate")).withColumn(
        "target_rate", F.col("baseline_rate") + F.lit(lift))
    valid = F.col("target_rate") <= 1
    h = F.when(valid, cohens_h("baseline_rate", "target_rate"))
    return rows.withColumn("cohens_h", h).withColumn(
        "users_per_arm",
        F.when(F.col("cohens_h") > 0, F.ceil(2 * (F.lit(z_sum) / F.col("cohens_h")) ** 2)).cast("long"),
    )


def achieved_power(test: DataFrame, lift: float = 0.02, alpha: float = ALPHA) -> DataFrame:
    """Two-sided power at the actual arm sizes for ``lift`` over the observed baseline."""
    z = normal_quantile(1 - alpha / 2)
    p_a = F.col("control_conversions") / F.col("control_users")
    target = p_a + F.lit(lift)
    s = cohens_h(p_a, target) / F.sqrt(1 / F.col("control_users") + 1 / F.col("treatment_users"))
    power = normal_cdf(s - z) + normal_cdf(-s - z)
    return test.select(
        "experiment_id", "control_users", "treatment_users",
        F.when(target <= 1, power).alias("power"),
    )


# --- A/A calibration -------------------------------------------------------------------------

_ASSIGNED = "experiment_id string, users long, conversions long, users_b array<long>, conversions_b array<long>"
_USERS_AT_ONCE = 4096


def _random_bits(user_hashes: np.ndarray, replicates: int) -> np.ndarray:
    """One fair bit per user and replicate; each 64-bit hash serves 64 replicates."""
    blocks = np.arange(1, -(-replicates // 64) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = user_hashes[:, None] + blocks
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    return np.unpackbits(bits.view(np.uint8), axis=1)[:, :replicates]


def _assign(batches: Iterator[pa.RecordBatch], replicates: int) -> Iterator[pa.RecordBatch]:
    """Assign every user of a batch in every replicate; sum per experiment."""
    for batch in batches:
        names = batch.column("experiment_id").dictionary_encode()
        codes = names.indices.to_numpy()
        hashes = batch.column("user_hash").to_numpy().view(np.uint64)
        converted = batch.column("converted").to_numpy() == 1.0
        rows = []
        for code in np.unique(codes).tolist():
            members = np.flatnonzero(codes == code)
            users_b, conversions_b = np.zeros((2, replicates), np.int64)
            for start in range(0, len(members), _USERS_AT_ONCE):
                part = members[start:start + _USERS_AT_ONCE]
                in_b = _random_bits(hashes[part], replicates)
                users_b += in_b.sum(0, dtype=np.int64)
                conversions_b += in_b[converted[part]].sum(0, dtype=np.int64)
            rows.append({"experiment_id": names.dictionary[code].as_py(), "users": len(members),
                         "conversions": int(converted[members].sum()), "users_b": users_b,
                         "conversions_b": conversions_b})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def aa_calibration(groups: DataFrame, replicates: int = 1000, alpha: float = ALPHA, seed: int = 0) -> DataFrame:
    """Re-randomise each experiment's clean users into two equal-chance arms R times.

    Every clean user is assigned in every replicate by a bit of a hash of
    experiment, user and seed, and keeps their outcome.  The arms are summed where
    the users are, so only sums per experiment and replicate are shuffled.
    """
    if replicates < 1:
        raise ValueError("replicates must be positive")
    z_crit = normal_quantile(1 - alpha / 2)
    users = clean_rows(groups).select(
        "experiment_id", F.xxhash64(F.lit(seed), "experiment_id", "user_id").alias("user_hash"), "converted")
    assigned = users.mapInArrow(lambda batches: _assign(batches, replicates), _ASSIGNED)
    drawn = assigned.select(
        "experiment_id", "users", "conversions",
        F.posexplode(F.arrays_zip("users_b", "conversions_b")).alias("replicate", "b"),
    ).groupBy("experiment_id", "replicate").agg(
        F.sum("users").alias("users"), F.sum("conversions").alias("conversions"),
        F.sum("b.users_b").alias("treatment_users"), F.sum("b.conversions_b").alias("treatment_conversions"))
    n_b, c_b = F.col("treatment_users"), F.col("treatment_conversions")
    n_a, c_a = F.col("users") - n_b, F.col("conversions") - c_b
    pooled = F.col("conversions") / F.col("users")
    defined = (n_a > 0) & (n_b > 0) & (pooled > 0) & (pooled < 1)
    diff = safe_div(c_b, n_b) - safe_div(c_a, n_a)
    z = safe_div(diff, F.sqrt(pooled * (1 - pooled) * (safe_div(F.lit(1), n_a) + safe_div(F.lit(1), n_b))))
    per_rep = drawn.select(
        "experiment_id",
        defined.alias("defined"),
        F.when(defined, F.abs(z) > z_crit).alias("rejected"),
        F.when(defined, 100 * diff).alias("uplift_pp"),
    )
    return per_rep.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.count_if(~F.col("defined")).alias("undefined_count"),
        safe_div(F.count_if(F.col("rejected")), F.count_if(F.col("defined"))).alias("rejection_rate"),
        F.avg("uplift_pp").alias("mean_uplift_pp"),
        F.stddev_samp("uplift_pp").alias("sd_uplift_pp"),
    )


# --- jobs over a raw folder ----------------------------------------------------------------


class ExperimentInputs:
    """Shared frames of one raw folder, built on first use.

    The per-arm statistics are materialised once in the session's checkpoint
    folder, so a job that reports several statistics (tests, sample ratio,
    projections, flags) reads the exposures once instead of once per branch of
    its plan.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.raw = RawTables(spark, base_dir)
        self.flagged = flag_rows(self.raw.exposures, self.raw.arm_plans)
        self.groups = user_groups(self.flagged, self.raw.arm_plans)

    @cached_property
    def stats(self) -> DataFrame:
        return cut_lineage(arm_stats(self.groups))

    @cached_property
    def summary(self) -> DataFrame:
        return summary_of(self.stats)

    @cached_property
    def arms(self) -> DataFrame:
        return arms_of(self.stats)

    @cached_property
    def counts(self) -> DataFrame:
        return two_arm_counts(self.arms, self.summary)

    @cached_property
    def test(self) -> DataFrame:
        return conversion_uplift_test(self.counts)


def run_exposure_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation summary per experiment; bad rows are written to a quarantine table."""
    x = ExperimentInputs(spark, base_dir)
    root = output_root(spark, out_dir)
    write_table(quarantine_rows(x.flagged, x.groups), root, "exposure_quarantine")
    return x.summary


def run_arm_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ExperimentInputs(spark, base_dir).arms


def run_conversion_uplift_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return ExperimentInputs(spark, base_dir).test


def run_variant_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return variant_readings(ExperimentInputs(spark, base_dir).test)


def run_sample_ratio_check(spark: SparkSession, base_dir: str) -> DataFrame:
    x = ExperimentInputs(spark, base_dir)
    return sample_ratio_check(x.summary, x.arms, x.raw.arm_plans)


def run_guardrail_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return guardrail_verdicts(RawTables(spark, base_dir).guardrail_readings)


def run_guardrail_availability_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return guardrail_availability_text(RawTables(spark, base_dir).guardrail_readings)


def run_business_impact_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    x = ExperimentInputs(spark, base_dir)
    return business_impact_scenarios(x.test, x.raw.experiment_economics)


def run_decision_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    x = ExperimentInputs(spark, base_dir)
    readings = x.raw.guardrail_readings
    impact = business_impact_scenarios(x.test, x.raw.experiment_economics)
    return decision_flags(impact, x.test, guardrail_verdicts(readings), readings)


def run_sample_size_plan(spark: SparkSession, base_dir: str, lift: float = 0.02) -> DataFrame:
    return sample_size_plan(ExperimentInputs(spark, base_dir).test, lift)


def run_achieved_power(spark: SparkSession, base_dir: str, lift: float = 0.02) -> DataFrame:
    return achieved_power(ExperimentInputs(spark, base_dir).test, lift)


def run_aa_calibration(spark: SparkSession, base_dir: str, replicates: int = 1000) -> DataFrame:
    return aa_calibration(ExperimentInputs(spark, base_dir).groups, replicates)


def experiment_report(x: ExperimentInputs) -> DataFrame:
    """Per-experiment summary row for reporting."""
    readings = x.raw.guardrail_readings
    impact = business_impact_scenarios(x.test, x.raw.experiment_economics)
    flags = decision_flags(impact, x.test, guardrail_verdicts(readings), readings)
    srm = sample_ratio_check(x.summary, x.arms, x.raw.arm_plans)
    point = impact.where(F.col("scenario") == "point").select("experiment_id", "net_benefit")
    return (
        x.test.select(
            "experiment_id",
            (F.col("control_users") + F.col("treatment_users")).alias("total_participants"),
            "p_value", "absolute_uplift_pp", "ci_lower", "ci_upper",
        )
        .join(srm.select("experiment_id", "srm_flag"), "experiment_id", "left")
        .join(point, "experiment_id", "left")
        .join(flags.select("experiment_id", "guardrails_missing"), "experiment_id", "left")
    )


def run_experiment_report_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the arms, summary and guardrail CSV files and return the summary rows."""
    x = ExperimentInputs(spark, base_dir)
    root = output_root(spark, out_dir)
    summary = experiment_report(x)
    export_csv(x.arms, root, "ab_arms", ["experiment_id", "variant"])
    export_csv(summary, root, "ab_summary", ["experiment_id"])
    export_csv(guardrail_verdicts(x.raw.guardrail_readings), root, "ab_guardrails",
               ["experiment_id", "guardrail_metric"])
    return summary


def experiment_summary(x: ExperimentInputs) -> DataFrame:
    """Everything known about each tested experiment in one row; rates and uplifts are fractions."""
    rate_a = F.col("control_conversions") / F.col("control_users")
    rate_b = F.col("treatment_conversions") / F.col("treatment_users")
    test = x.test.select(
        "experiment_id", rate_a.alias("control_conversion_rate"), rate_b.alias("treatment_conversion_rate"),
        (rate_b - rate_a).alias("conversion_difference"),
        safe_div(rate_b - rate_a, rate_a).alias("relative_uplift"),
        "z_statistic", "p_value", "ci_lower", "ci_upper", F.col("significant").alias("statistically_significant"),
    )
    plan = sample_size_plan(x.test).select(
        "experiment_id", F.col("users_per_arm").alias("planned_sample_size_per_arm"))
    power = achieved_power(x.test).select("experiment_id", F.col("power").alias("theoretical_power"))
    ratio = sample_ratio_check(x.summary, x.arms, x.raw.arm_plans).select(
        "experiment_id", F.col("chi_square").alias("srm_statistic"),
        F.col("degrees_of_freedom").alias("srm_degrees_of_freedom"), F.col("p_value").alias("srm_p_value"),
        F.col("srm_flag").alias("srm_detected"))

    def scenario(name: str, column: str) -> Column:
        return F.max(F.when(F.col("scenario") == name, F.col(column)))

    benefit = scenario("point", "net_benefit")
    impact = business_impact_scenarios(x.test, x.raw.experiment_economics).groupBy("experiment_id").agg(
        scenario("point", "incremental_conversions").alias("expected_incremental_conversions"),
        scenario("point", "contribution").alias("expected_incremental_contribution"),
        benefit.alias("estimated_net_financial_benefit"),
        scenario("lower", "net_benefit").alias("lower_net_financial_scenario"),
        scenario("upper", "net_benefit").alias("upper_net_financial_scenario"),
        (scenario("point", "break_even_uplift_pp") / 100).alias("break_even_uplift"),
        (benefit > 0).alias("economically_attractive_under_assumptions"),
    )
    currency = x.raw.experiment_economics.select("experiment_id", "currency")
    for part in (plan, power, ratio, impact, currency):
        test = test.join(part, "experiment_id", "left")
    return test


def run_experiment_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the summary rows of all experiments as a CSV file and return them."""
    summary = experiment_summary(ExperimentInputs(spark, base_dir))
    export_csv(summary, output_root(spark, out_dir), "experiment_summary", ["experiment_id"])
    return summary


def run_exposure_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    x = ExperimentInputs(spark, base_dir)
    return quarantine_rows(x.flagged, x.groups)

