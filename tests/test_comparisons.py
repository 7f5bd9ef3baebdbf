"""Adjusted uplift, adjusted p-values, city markets and revenue as known, against plain versions."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from frames import assert_same_rows
from mercata.plans import comparisons as C
from mercata.plans import experiments as X
from mercata.plans import markets as M
from mercata.plans.sql import statement


def _uplift(rows):
    """Adjusted uplift in points and its z value from (platform, country, arm, converted) rows."""
    strata = defaultdict(lambda: {"A": [], "B": []})
    for platform, country, arm, converted in rows:
        if arm in ("A", "B"):
            strata[platform, country][arm].append(converted)
    weight = weighted = variance = users = 0
    for arms in strata.values():
        a, b = len(arms["A"]), len(arms["B"])
        if a and b:
            n, c = a + b, sum(arms["A"]) + sum(arms["B"])
            weight += a * b / n
            weighted += a * b / n * (sum(arms["B"]) / b - sum(arms["A"]) / a)
            variance += a * b * c * (n - c) / (n * n * (n - 1))
            users += n
    return users, 100 * weighted / weight if weight else None, weighted / math.sqrt(variance) if variance else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adjusted_uplift_of_every_experiment(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    inputs = X.ExperimentInputs(spark, base)
    users = {r.user_id: (r.platform, r.country) for r in inputs.raw.exposed_users.collect()}
    rows = defaultdict(list)
    for r in X.clean_rows(inputs.groups).collect():
        rows[r.experiment_id].append((*users.get(r.user_id, (None, None)), r.variant, r.converted))
    found = C.run_experiment_adjusted_uplift(spark, base).collect()
    assert {r.experiment_id for r in found} == {r.experiment_id for r in inputs.summary.where("has_both_arms").collect()}
    for r in found:
        matched, uplift, z = _uplift(rows[r.experiment_id])
        assert r.matched_users == matched
        assert r.matched_users + r.unmatched_users == sum(row[2] in ("A", "B") for row in rows[r.experiment_id])
        assert r.adjusted_uplift_pp == (None if uplift is None else pytest.approx(uplift, abs=1e-9))
        assert r.z_statistic == (None if z is None else pytest.approx(z, abs=1e-9))
        assert r.p_value == (None if z is None else pytest.approx(math.erfc(abs(z) / math.sqrt(2))))


def test_uplift_within_one_stratum_is_the_plain_one(spark):
    counts = spark.createDataFrame([("e", "web", None, 40, 60, 10, 20), ("f", None, None, 5, 0, 1, 0)],
                                   "experiment_id string, platform string, country string, a long, b long, converted_a long, converted_b long")
    test = spark.createDataFrame([("e", 100 * (20 / 60 - 10 / 40)), ("f", 3.0)], "experiment_id string, absolute_uplift_pp double")
    rows = {r.experiment_id: r for r in C.experiment_adjusted_uplift(counts, test).collect()}
    assert rows["e"].adjusted_uplift_pp == pytest.approx(rows["e"].unadjusted_uplift_pp)
    assert (rows["f"].matched_users, rows["f"].unmatched_users, rows["f"].adjusted_uplift_pp, rows["f"].p_value) == (0, 5, None, None)


def test_adjusted_p_values(spark):
    values = {"x": [0.01, 0.02, 0.02, 0.04, 0.9, None, 0.0], "y": [0.03], "z": [1.0, 1.0]}
    rows = [(f"e{i}", d, p) for d, ps in values.items() for i, p in enumerate(ps)]
    found = C.experiment_discoveries(spark.createDataFrame(rows, "experiment_id string, dimension string, p_value double")).collect()
    assert len(found) == 9
    for r in found:
        family = [p for p in values[r.dimension] if p is not None]
        expected = min(len(family) * q / sum(p <= q for p in family) for q in family if q >= r.p_value)
        assert (r.family_tests, r.discovery) == (len(family), expected < 0.05)
        assert r.adjusted_p_value == pytest.approx(expected) and r.p_value <= r.adjusted_p_value <= 1


def test_discoveries_cover_experiments_and_segments(spark, sf_dir):
    found = C.run_experiment_discoveries(spark, sf_dir).toPandas()
    assert set(found["dimension"]) == {"all", "platform", "country"} and not found.duplicated(["experiment_id", "dimension", "segment"]).any()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", [("city_market", M.run_city_market), ("revenue_as_known", M.run_revenue_as_known)])
def test_market_jobs_match_their_statements(spark, data_root, duck, odd_duck, name, job, folder):
    expected = (odd_duck if folder == "odd" else duck).sql(statement(name)).df()
    assert_same_rows(job(spark, f"{data_root}/{folder}").toPandas(), expected)


def test_city_names_are_put_in_order(spark):
    names = spark.createDataFrame([(n,) for n in (" São\tPaulo ", "SÃO  PAULO", "sao paulo", None, "İzmir", "Straße", " ")], "name string")
    assert [r.city for r in M.with_city(names, "name").orderBy("city").collect()] == [
        None, "", "izmir", "sao paulo", "sao paulo", "sao paulo", "straße"]


def test_a_later_cutoff_only_adds_rows(spark, sf_dir):
    early, late = (set(map(tuple, M.run_revenue_as_known(spark, sf_dir, cutoff).drop("delivered_revenue").collect()))
                   for cutoff in ("2018-02-28", "2019-12-31"))
    assert early < late and all(share == 1 for _, known, _, share in late if str(known) == "2019-12-31")
    with pytest.raises(ValueError):
        M.run_revenue_as_known(spark, sf_dir, "2018-08-30")
