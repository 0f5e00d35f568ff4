"""Shared fixtures: one local Spark session, the test data folders and a DuckDB
connection with the sensor tables registered as views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import pytest

from sluice.session import local_session

TABLES = ("readings", "sensor_messages", "text_lines", "thresholds", "valve_events", "flow_samples")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="sluice-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


def duck_views(path: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def _key(row):
    return tuple((0, 0) if x is None else (1, x) for x in row)


def as_rows(rows) -> list[tuple]:
    """Rows as normalized tuples in a fixed order (natural order, nulls first)."""
    out = [tuple(norm(x) for x in r) for r in rows]
    try:
        return sorted(out, key=_key)
    except TypeError:
        return sorted(out, key=repr)


def collect(df, *cols) -> list[tuple]:
    return as_rows((df.select(*cols) if cols else df).collect())
