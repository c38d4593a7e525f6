"""Shared fixtures: one local Spark session, the table folders, and small built tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile

import duckdb
import pytest

from shoptrail.session import build_session
from shoptrail.sources.tables import ORDER_LINES_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-test-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck(folder: str):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"create view {os.path.basename(f)[:-8]} as select * from '{f}'")
    return con


def _key(row):
    def part(v):
        if isinstance(v, float):
            return (v is None, "nan" if math.isnan(v) else f"{v:.6g}")
        return (v is None, str(v))
    return tuple(part(v) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want):
    """Multiset equality of row tuples with a float tolerance."""
    a = sorted((tuple(r) for r in got), key=_key)
    b = sorted((tuple(r) for r in want), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"


def lines_frame(spark, rows):
    """Order lines from (row_seq, order_id, product_id, order_date, customer_id, quantity, price, total)."""
    data = [(o, p, f"item {p}", q, pr, t, d, c, s) for s, o, p, d, c, q, pr, t in rows]
    return spark.createDataFrame(data, ORDER_LINES_SCHEMA)


# The worked transactions of the study's examples, made up for the tests.
WORKED = [
    (1, "1001", "10001A", dt.datetime(2011, 8, 15, 10), 1, 10, 40.0, 400.0),
    (2, "1002", "10001B", dt.datetime(2011, 10, 1), 1, 1, 50.0, 50.0),
    (3, "1003", "20002", dt.datetime(2011, 10, 5, 9), 1, 1, 10.0, 10.0),
    (4, "1003", "10001A", dt.datetime(2011, 10, 5, 9), 1, 2, 10.0, 20.0),
    (5, "1003", "10001B", dt.datetime(2011, 10, 5, 9), 1, 4, 10.0, 40.0),
    (6, "1004", "20002", dt.datetime(2011, 10, 11, 12), 2, 10, 10.0, 100.0),
    (7, "1004", "POST", dt.datetime(2011, 10, 11, 12), 2, 1, 18.0, 18.0),
    (8, "C1005", "20002", dt.datetime(2011, 10, 20, 8), 3, -2, 10.0, -20.0),
    (9, "1006", "20002", dt.datetime(2011, 11, 2, 10), 1, 30, 10.0, 300.0),
    (10, "1007", "20002", dt.datetime(2011, 11, 3, 10), 2, 31, 10.0, 310.0),
    (11, "1008", "20002", dt.datetime(2011, 11, 4, 10), 4, 50, 10.0, 500.0),
]


@pytest.fixture(scope="session")
def worked(spark):
    return lines_frame(spark, WORKED)
