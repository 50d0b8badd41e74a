"""The Spark reports against their DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from logwarden.plans import jobs, queries, sql_statements

TABLES = ["log_lines", "agent_events", "ip_history"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{request.param}/{t}.parquet')")
    return con, request.param


@pytest.mark.parametrize("name", sorted(sql_statements.statements()))
def test_report_equals_sql(spark, data_dir, duck, name):
    con, folder = duck
    fn = getattr(queries, name, None) or getattr(jobs, name)
    got = fn(spark, f"{data_dir}/{folder}")
    want = con.execute(sql_statements.statements()[name]).fetchall()
    assert _rows(got.collect()) == _rows(want)
