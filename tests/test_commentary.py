"""Commentary numbers and grounding: DuckDB statement, hand-made texts and a brute-force check."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from frames import assert_same_rows
from mercata.plans import commentary as C
from mercata.plans import monthly
from mercata.plans.sql import statement

COMMENTARY_SCHEMA = (
    "commentary_id long, order_month date, generated_at timestamp, headline string, summary string, "
    "key_observations array<string>, watchout string"
)


def test_numbers_match_sql(spark, sf_dir, duck):
    assert_same_rows(C.run_commentary_numbers(spark, sf_dir).toPandas(), duck.sql(statement("commentary_numbers")).df(),
                     key=["commentary_id", "field"])


def test_numbers_on_odd_rows_match_sql(spark, data_root, odd_duck):
    assert_same_rows(C.run_commentary_numbers(spark, f"{data_root}/odd").toPandas(),
                     odd_duck.sql(statement("commentary_numbers")).df(), key=["commentary_id", "field"])


def _commentaries(spark, rows):
    now = dt.datetime(2018, 9, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(cid, month, now, head, summary, obs, watch) for cid, month, head, summary, obs, watch in rows],
        COMMENTARY_SCHEMA,
    )


def test_number_forms(spark):
    # made-up commentary texts for the test
    df = _commentaries(spark, [
        (1, dt.date(2018, 8, 1), "Revenue fell -4.13% to 985,414.28 on 2018-08-31",
         "Orders −2.5 and 12,345 and 1,2345", ["first 7", None, "none here"], None),
    ])
    got = {r.field: list(r.numbers) for r in C.commentary_numbers(df).collect()}
    assert got == {
        "headline": [-4.13, 985414.28],
        "summary": [2.5, 12345.0, 1234.0, 5.0],
        "observation_1": [7.0],
        "observation_3": [],
    }


def test_grounding_examples(spark):
    kpis = spark.createDataFrame(
        [("2018-08-01", 10, 8, 7, 1234.5, 154.31, 1000.0, -4.13, 9, 11.11, 1000.0, 234.5)],
        "order_month string, order_count long, delivered_order_count long, unique_customers long, "
        "delivered_revenue double, delivered_average_order_value double, previous_month_revenue double, "
        "revenue_growth_pct double, previous_month_order_count long, order_growth_pct double, "
        "delivered_merchandise_value double, delivered_freight_value double",
    )
    df = _commentaries(spark, [
        (1, dt.date(2018, 8, 1), "Down 4.13 in 2018, 8 orders, 1,234.5 revenue", "Also 154.3 and 1235", [], None),
        (2, dt.date(2018, 8, 1), "Up 4.130001", None, [], None),
        (3, dt.date(2018, 7, 1), "July 2018", None, [], None),
        (4, dt.date(2018, 8, 1), "No numbers", None, [], None),
    ])
    got = {r.commentary_id: list(r.unsupported) for r in C.commentary_grounding(df, kpis).collect()}
    assert got == {1: [1235.0], 2: [4.130001], 3: [2018.0]}


def _round_half_away(x: float, places: int) -> float:
    q = decimal.Decimal(1).scaleb(-places)
    return float(decimal.Decimal(repr(x)).quantize(q, rounding=decimal.ROUND_HALF_UP))


def test_grounding_matches_brute_force(spark, sf_dir):
    kpis = monthly.kpi_rows(monthly.run_monthly_revenue_reporting(spark, sf_dir)).toPandas()
    allowed = {}
    for row in kpis.to_dict("records"):
        values = set()
        for c in C.KPI_NUMERIC:
            v = row[c]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                continue
            for x in (float(v), abs(float(v))):
                values |= {x, _round_half_away(x, 1), _round_half_away(x, 2)}
        values |= {float(p) for p in row["order_month"].split("-")}
        allowed[row["order_month"]] = values
    commentaries = spark.read.parquet(f"{sf_dir}/commentaries.parquet")
    months = {r.commentary_id: r.order_month.isoformat() for r in commentaries.select("commentary_id", "order_month")
              .collect()}
    found: dict[int, set] = {}
    for r in C.commentary_numbers(commentaries).collect():
        found.setdefault(r.commentary_id, set()).update(r.numbers)
    expected = {}
    for cid, numbers in found.items():
        bad = sorted(x for x in numbers if x not in allowed.get(months[cid], set()))
        if bad:
            expected[cid] = bad
    got = {r.commentary_id: list(r.unsupported) for r in C.run_commentary_grounding(spark, sf_dir).collect()}
    assert got == expected
