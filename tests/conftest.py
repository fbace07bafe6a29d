"""Shared fixtures: one local Spark session, and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tableferry.session import build_session

TABLES = ("schools", "frpm", "frpm_loaded", "satscores", "inspections", "workload", "candidates",
          "bench_questions", "column_catalog", "customer", "orders",
          "lineitem", "part", "supplier", "nation", "region")


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tableferry-test-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=os.path.join(scratch, "shared"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def rows_equal(spark_rows, duck_rows) -> tuple[bool, str]:
    """Compare two row multisets, rounding floats to 6 places and NaN equal to NaN."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} vs expected {y}"
    return True, ""
