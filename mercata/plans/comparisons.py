"""Experiment results that hold up: adjusted for the mix of users, and for the number of tests.

If one arm has more users on a platform where everybody converts, it looks better without
being so.  The adjusted uplift compares the arms within each platform and country only, and
averages the differences by how much each of these can tell (Mantel-Haenszel weights).

Of many tests without any effect, one in twenty is significant by chance.  Adjusted p-values
(Benjamini-Hochberg) bound the share of such results among the discoveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.numeric import safe_div
from mercata.functions.stats import two_sided_p_value
from mercata.plans.experiments import ExperimentInputs, clean_rows
from mercata.plans.segments import segment_arms, segment_experiment_report
from mercata.session import cut_lineage

FALSE_DISCOVERIES = 0.05


def stratum_counts(clean: DataFrame, users: DataFrame) -> DataFrame:
    """Users and conversions of arms A and B per experiment, platform and country (NULL is a value)."""
    def of(arm: str, column) -> F.Column:
        return F.count_if((F.col("variant") == arm) & column)

    converted = F.col("converted") == 1.0
    return clean.where(F.col("variant").isin("A", "B")).join(
        users.select("user_id", "platform", "country"), "user_id", "left").groupBy("experiment_id", "platform", "country").agg(
        of("A", F.lit(True)).alias("a"), of("B", F.lit(True)).alias("b"),
        of("A", converted).alias("converted_a"), of("B", converted).alias("converted_b"))


def experiment_adjusted_uplift(strata: DataFrame, test: DataFrame) -> DataFrame:
    """Uplift of each experiment in ``test``, as it is and from differences within strata, with a test of the latter.

    A stratum without users in one of the arms says nothing about their difference and is left out.
    """
    a, b, n = F.col("a").cast("double"), F.col("b").cast("double"), (F.col("a") + F.col("b")).cast("double")
    converted = F.col("converted_a") + F.col("converted_b")
    matched = (F.col("a") > 0) & (F.col("b") > 0)
    difference = safe_div("converted_b", "b") - safe_div("converted_a", "a")
    summed = strata.groupBy("experiment_id").agg(
        F.count_if(matched).alias("matched_strata"),
        F.coalesce(F.sum(F.when(matched, F.col("a") + F.col("b"))), F.lit(0)).alias("matched_users"),
        F.coalesce(F.sum(F.when(~matched, F.col("a") + F.col("b"))), F.lit(0)).alias("unmatched_users"),
        F.sum(F.when(matched, a * b / n)).alias("weight"),
        F.sum(F.when(matched, a * b / n * difference)).alias("weighted"),
        F.sum(F.when(matched, F.try_divide(a * b * converted * (n - converted), n * n * (n - 1)))).alias("variance"))
    tested = summed.join(test.select("experiment_id", "absolute_uplift_pp"), "experiment_id").withColumn(
        "z_statistic", F.when(F.col("variance") > 0, F.col("weighted") / F.sqrt("variance")))
    return tested.select(
        "experiment_id", "matched_strata", "matched_users", "unmatched_users",
        F.col("absolute_uplift_pp").alias("unadjusted_uplift_pp"), (100 * safe_div("weighted", "weight")).alias("adjusted_uplift_pp"),
        "z_statistic", F.when(F.col("z_statistic").isNotNull(), two_sided_p_value("z_statistic")).alias("p_value"))


def experiment_discoveries(tests: DataFrame, share: float = FALSE_DISCOVERIES) -> DataFrame:
    """``tests`` (dimension, p_value and others) with p-values adjusted for all tests of the same dimension.

    The windows span results, one row per experiment and segment, never users.
    """
    family = Window.partitionBy("dimension")
    upwards = family.orderBy("p_value")
    ranked = tests.where("p_value is not null").withColumn("family_tests", F.count(F.lit(1)).over(family)).withColumn(
        "bound", F.col("family_tests") * F.col("p_value") / F.count(F.lit(1)).over(
            upwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    adjusted = F.min("bound").over(upwards.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    return ranked.withColumn("adjusted_p_value", F.greatest("p_value", adjusted)).withColumn(
        "discovery", F.col("adjusted_p_value") < share).drop("bound")


def run_experiment_adjusted_uplift(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = ExperimentInputs(spark, base_dir)
    return experiment_adjusted_uplift(stratum_counts(clean_rows(inputs.groups), inputs.raw.exposed_users), inputs.test)


def run_experiment_discoveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """All experiments and their segments by platform and country, with adjusted p-values."""
    inputs = ExperimentInputs(spark, base_dir)
    whole = inputs.test.select(
        "experiment_id", F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("segment"), "p_value")
    arms = cut_lineage(segment_arms(clean_rows(inputs.groups), inputs.raw.exposed_users))
    segments = segment_experiment_report(arms, inputs.raw.arm_plans).select(*whole.columns)
    return experiment_discoveries(whole.unionByName(segments)).select(
        "experiment_id", "dimension", "segment", "p_value", "family_tests", "adjusted_p_value", "discovery")
