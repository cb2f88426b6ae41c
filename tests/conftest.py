"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from shoplens.session import build_session
    session = build_session("local[4]", "shoplens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted, rounded tuples."""
    out = [tuple(norm_value(x) for x in r) for r in df.collect()]
    return sorted(out, key=repr)


def pandas_rows(pdf) -> list[tuple]:
    out = []
    for r in pdf.itertuples(index=False):
        vals = []
        for x in r:
            if x is None:
                vals.append(None)
            elif hasattr(x, "to_pydatetime"):
                vals.append(x.to_pydatetime())
            elif hasattr(x, "item"):
                vals.append(norm_value(x.item()))
            else:
                vals.append(norm_value(x))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6):
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, e)
            else:
                assert x == y, (a, e)
