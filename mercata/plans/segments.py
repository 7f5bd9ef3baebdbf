"""Experiment results per platform and per country.

Clean users are counted once per (experiment, platform, country, arm); both
dimensions are summed from those counts.  A segment is then treated as an experiment
of its own, whose key is the struct (experiment, dimension, segment), so the tests of
whole experiments apply to it as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.plans.experiments import (
    ExperimentInputs,
    achieved_power,
    clean_rows,
    conversion_uplift_test,
    sample_ratio_check,
)
from mercata.session import cut_lineage


def segment_arms(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Users and conversions per segment and arm; ``experiment_id`` is the segment's key.

    Users without a row in ``users`` belong to the segment NULL of both dimensions.
    """
    counts = (
        clean.join(users.select("user_id", "platform", "country"), "user_id", "left")
        .groupBy("experiment_id", "platform", "country", "variant")
        .agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("converted") == 1.0).alias("conversions"))
    )
    keys = F.explode(F.array(*[
        F.struct("experiment_id", F.lit(name).alias("dimension"), F.col(name).alias("segment"))
        for name in ("platform", "country")
    ]))
    return counts.select(keys.alias("key"), "variant", "users", "conversions").groupBy(
        F.col("key").alias("experiment_id"), "variant"
    ).agg(F.sum("users").alias("users"), F.sum("conversions").alias("conversions"))


def segment_experiment_report(arms: DataFrame, arm_plans: DataFrame, lift: float = 0.02) -> DataFrame:
    """Arm counts, uplift test, power and sample ratio check per segment.

    Test and power are NULL where A or B has no user, the sample ratio where the
    experiment has no valid plan.
    """
    def of(variant: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("variant") == variant, F.col(column))), F.lit(0)).cast("long")

    counts = arms.groupBy("experiment_id").agg(
        F.sum("users").cast("long").alias("total_users"),
        of("A", "users").alias("control_users"), of("A", "conversions").alias("control_conversions"),
        of("B", "users").alias("treatment_users"), of("B", "conversions").alias("treatment_conversions"),
    )
    both = counts.where("control_users > 0 AND treatment_users > 0")
    test = conversion_uplift_test(both).select("experiment_id", "absolute_uplift_pp", "p_value", "ci_lower", "ci_upper")
    power = achieved_power(both, lift).select("experiment_id", "power")
    segments = counts.select(F.col("experiment_id").alias("key"))
    plans = segments.join(arm_plans, F.col("key.experiment_id") == arm_plans["experiment_id"]).select(
        F.col("key").alias("experiment_id"), "variant", "expected_share")
    ratio = sample_ratio_check(counts, arms, plans).select(
        "experiment_id", F.col("p_value").alias("srm_p_value"), "srm_flag")
    return (
        counts.join(test, "experiment_id", "left").join(power, "experiment_id", "left")
        .join(ratio, "experiment_id", "left")
        .select("experiment_id.*", *counts.columns[1:], "absolute_uplift_pp", "p_value", "ci_lower", "ci_upper",
                "power", "srm_p_value", "srm_flag")
    )


def run_segment_experiment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results of every experiment per platform and country."""
    inputs = ExperimentInputs(spark, base_dir)
    arms = segment_arms(clean_rows(inputs.groups), inputs.raw.exposed_users)
    return segment_experiment_report(cut_lineage(arms), inputs.raw.arm_plans)
