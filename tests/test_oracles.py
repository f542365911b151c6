"""Each job with a SQL statement of its result, against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from infolens import jobs
from infolens.plans.sql import oracle_queries

TABLES = ["articles", "countries", "requested_cities", "feed_messages"]
ORACLES = oracle_queries()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, duck, name):
    folder, con = duck
    sql = ORACLES[name]
    expected = [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)
    if sql.rstrip().splitlines()[-1].lstrip().startswith("ORDER BY") and "LIMIT" not in sql:
        assert got == expected
