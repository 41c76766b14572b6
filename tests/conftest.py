"""Shared fixtures: one local Spark session and a DuckDB connection per data scale.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from cabwork.session import build_session

TABLES = ["taxi_zones", "yellow_trips", "green_trips", "fhv_trips", "landed_lines", "ingest_runs"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="cabwork-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "cabwork.output.root": os.path.join(scratch, "out"),
        "spark.driver.memory": "4g",
    }
    session = build_session("cabwork-tests", master="local[4]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(tables_dir):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
            out.append((1, float(v)))
        elif isinstance(v, (dt.datetime, dt.date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def assert_rows_equal(got, want, rel=1e-9, ordered=False):
    """Compare two row lists as multisets (or in order), floats to ``rel``."""
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(got, want)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"row {i}: {a} != {b}"
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), f"row {i}: {a} != {b}"
            else:
                assert x == y, f"row {i}: {a} != {b}"


@pytest.fixture(scope="session")
def compare(duck):
    def run(df, sql, rel=1e-9, ordered=False):
        got = [tuple(r) for r in df.collect()]
        want = duck.execute(sql).fetchall()
        assert_rows_equal(got, want, rel=rel, ordered=ordered)
        return got
    return run
