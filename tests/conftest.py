"""Shared fixtures: one local Spark session and the folder of generated test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from txnguard.session import local_session

TABLES = ("card_txns", "txn_messages", "uploads", "upload_lines", "score_models", "model_terms")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, shuffle_partitions=8, app="txnguard-tests")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="txnguard-test-")


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def run(data_dir: str, sql: str):
        con = duckdb.connect()
        for t in TABLES:
            path = os.path.join(data_dir, f"{t}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        rel = con.sql(sql)
        return rel.columns, rel.fetchall()

    return run
