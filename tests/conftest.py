"""Shared fixtures: one local Spark session, the test-data folder and helpers
that compare a Spark result with a DuckDB result as a multiset of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from voltlake.session import build_session

    scratch = tempfile.mkdtemp(prefix="voltlake-test-")
    s = build_session(
        "voltlake-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": f"{scratch}/checkpoints",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse",
              "spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="voltlake-case-")


def _isnull(x) -> bool:
    if x is None:
        return True
    if isinstance(x, float) and math.isnan(x):
        return True
    return type(x).__name__ in ("NaTType", "NAType")


def norm(v):
    """A comparable, hashable form of one value from either engine."""
    if _isnull(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else (
            v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item") and not hasattr(v, "tolist"):
        v = v.item()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):  # a struct, as DuckDB returns it
        v = list(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return float(v)
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    parts = []
    for x in row:
        if isinstance(x, float):
            parts.append((2, f"{x:.3f}"))
        elif x is None:
            parts.append((0, ""))
        else:
            parts.append((1, str(x)))
    return tuple(parts)


def rows_of(pdf, columns):
    out = [tuple(norm(x) for x in rec) for rec in pdf[columns].itertuples(index=False)]
    return sorted(out, key=_key)


def _close(x, y, rel):
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not (
            isinstance(x, int) and isinstance(y, int)):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, duck_pdf, rel=1e-6):
    """Spark result equals DuckDB result as a multiset of rows (floats by tolerance)."""
    cols = spark_df.columns
    assert list(duck_pdf.columns) == cols, (list(duck_pdf.columns), cols)
    left = rows_of(spark_df.toPandas(), cols)
    right = rows_of(duck_pdf, cols)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        for x, y, c in zip(a, b, cols):
            assert _close(x, y, rel), (c, x, y, a, b)


def duck_run(root: str, sql: str):
    """Run reference SQL in DuckDB over the parquet tables of ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{root}/{f}')")
    return con.execute(sql).df()
