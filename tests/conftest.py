"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparer."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from ledgerline.session import build_session

TABLES = ["games", "collection", "nft", "chain_blocks", "nft_events", "collection_dynamic",
          "collection_stats", "social_counts", "contract_list", "landed_pages", "snapshot_feed"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-test-")
    session = build_session("local[4]", "ledgerline-tests", 4,
                            {"spark.checkpoint.dir": scratch,
                             "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


def duck_rows(root: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    return normalize_rows(rows, columns)


def spark_rows(df, columns):
    return normalize_rows([r.asDict() for r in df.collect()], columns)


def assert_same(df, root, sql):
    columns = df.columns
    got = spark_rows(df, columns)
    want = duck_rows(root, sql, columns)
    assert len(got) == len(want), (len(got), len(want))
    # Two sums of the same numbers can round to neighbouring sixth decimals.
    alike = lambda a, b: abs(a - b) < 2e-6 if isinstance(a, float) and isinstance(b, float) else a == b
    assert all(all(map(alike, a, b)) for a, b in zip(got, want)), next((a, b) for a, b in zip(got, want) if a != b)
