"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparison helper.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile

import datetime as dt
from dataclasses import dataclass

import duckdb
import pytest

from courtcast.session import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """A small copy of the tables with extra nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="courtcast-tests-")
    session = local_session(
        cores=4,
        shuffle_partitions=4,
        checkpoint_dir=f"{scratch}/checkpoints",
        warehouse_dir=f"{scratch}/warehouse",
    )
    yield session
    session.stop()


@dataclass
class Result:
    columns: list[str]
    rows: list[tuple]


def duck_query(base_dir: str, sql: str) -> Result:
    """Run ``sql`` in DuckDB with each table of ``base_dir`` registered as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _cell(v):
    if v is None:
        return ("null", None)
    if isinstance(v, bool):
        return ("val", str(v))
    if isinstance(v, float):
        return ("nan", None) if math.isnan(v) else ("num", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.isoformat())
    return ("val", str(v))


def _rows(rows) -> list[tuple]:
    cells = [tuple(_cell(v) for v in row) for row in rows]

    def key(row):
        return tuple((k, round(v, 3) if k == "num" else v) for k, v in row)

    return sorted(cells, key=lambda r: repr(key(r)))


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=rel)
    return a[1] == b[1]


def assert_same_rows(spark_df, expected, rel: float = 1e-7) -> None:
    """Order-insensitive equality of a Spark result with DuckDB rows or another Spark result.

    NULL and NaN stay distinct; floats match within ``rel``.
    """
    if not isinstance(expected, Result):
        expected = Result(expected.columns, [tuple(r) for r in expected.collect()])
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    left = _rows(tuple(r) for r in spark_df.collect())
    right = _rows(expected.rows)
    assert len(left) == len(right), f"{len(left)} rows, expected {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"first difference: {a} != {b}"
