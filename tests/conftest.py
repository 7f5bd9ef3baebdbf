"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB oracle."""

from __future__ import annotations

import os

import duckdb
import pytest

from mercata.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]

ORACLE_TABLES = (
    "shop_orders", "buyer_accounts", "order_lines", "order_payments", "catalog_products", "merchants",
    "fx_landing", "exposures", "arm_plans", "experiment_economics", "guardrail_readings", "commentaries",
)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores="4", shuffle_partitions=8)


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ORACLE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def data_root() -> str:
    return DATA_ROOT


@pytest.fixture(scope="session")
def odd_duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ORACLE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{DATA_ROOT}/odd/{name}.parquet')")
    return con


@pytest.fixture()
def out_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")
