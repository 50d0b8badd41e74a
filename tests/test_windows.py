"""Trailing per-address window features against their direct definition."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logwarden.operators.windows import approx_window_distinct_users, window_features
from logwarden.plans.pipeline import clean_events
from logwarden.session import staged_tables

EPOCH = dt.datetime(2024, 1, 8, tzinfo=dt.timezone.utc)
SCHEMA = "line_id long, ip string, user string, severity int, timestamp timestamp"


def events(spark, rows):
    """rows: (line_id, ip, user, severity, seconds after a fixed epoch)."""
    data = [(i, ip, u, s, EPOCH + dt.timedelta(seconds=sec)) for i, ip, u, s, sec in rows]
    return spark.createDataFrame(data, SCHEMA)


def direct(df, window=300):
    """The definition: one range frame per address over whole epoch seconds."""
    w = Window.partitionBy("ip").orderBy("_sec").rangeBetween(-window, 0)
    return (
        df.withColumn("_sec", F.unix_seconds("timestamp"))
        .select(
            "line_id",
            F.count(F.lit(1)).over(w).alias("attempts_5min"),
            F.size(F.collect_set("user").over(w)).cast("long").alias("distinct_users_5min"),
            F.avg("severity").over(w).alias("avg_severity_5min"),
        )
    )


def features_by_id(df):
    return {r["line_id"]: (r["attempts_5min"], r["distinct_users_5min"], r["avg_severity_5min"]) for r in df.collect()}


def test_frame_bounds(spark):
    df = events(spark, [(1, "a", None, 6, 0), (2, "a", None, 6, 300), (3, "a", None, 6, 301),
                        (4, "b", None, 6, 10.1), (5, "b", None, 6, 10.9)])
    got = features_by_id(window_features(df))
    assert [got[i][0] for i in (1, 2, 3)] == [1, 2, 2]
    assert [got[i][0] for i in (4, 5)] == [2, 2]


def test_pooled_no_address_users(spark):
    df = events(spark, [(1, None, "x", 6, 0), (2, None, "y", 6, 1), (3, None, "z", 6, 2)])
    got = features_by_id(window_features(df))
    assert [got[i][1] for i in (1, 2, 3)] == [1, 2, 3]


def test_unpooled_no_address(spark):
    df = events(spark, [(1, None, "x", 6, 0), (2, None, "y", 6, 1), (3, "a", "z", 2, 2)])
    got = features_by_id(window_features(df, pool_null_ip=False))
    assert got[1] == (None, None, None) and got[2] == (None, None, None)
    assert got[3] == (1, 1, 2.0)


def test_empty_and_null_addresses_are_separate_groups(spark):
    df = events(spark, [(1, "", "u", 6, 0), (2, None, "v", 4, 0), (3, "", "w", 2, 1)])
    got = features_by_id(window_features(df))
    assert got[1] == (1, 1, 6.0) and got[2] == (1, 1, 4.0) and got[3] == (2, 2, 4.0)


def test_same_second_later_rows_are_inside(spark):
    # Odd rows: repeated users, NULL users and long gaps that merge or split user runs.
    rows = [(1, "a", "u", 6, 0), (2, "a", "u", 5, 0.5), (3, "a", None, 3, 300), (4, "a", "v", 6, 301),
            (5, "a", "u", 6, 602), (6, "a", "u", 1, 603), (7, "a", "w", 6, 1000), (8, "a", "u", 6, 1000)]
    df = events(spark, rows)
    assert features_by_id(window_features(df)) == features_by_id(direct(df))


@pytest.mark.parametrize("bucket", [1, 60, 301, 3600])
def test_equals_definition_on_whole_table(spark, data_dir, bucket):
    cleaned = clean_events(spark.read.parquet(f"{data_dir}/sf0.01/log_lines.parquet"), "2024-02-01T00:00:00Z")
    df = cleaned.select("line_id", "ip", "user", "severity", "timestamp").cache()
    got = features_by_id(window_features(df, bucket_seconds=bucket))
    want = features_by_id(direct(df))
    assert len(got) == len(want)
    bad = [k for k in want if got[k][:2] != want[k][:2] or abs(got[k][2] - want[k][2]) > 1e-9]
    assert bad == []


def test_approximate_distinct_users_within_error(spark, data_dir):
    cleaned = clean_events(spark.read.parquet(f"{data_dir}/sf0.01/log_lines.parquet"), "2024-02-01T00:00:00Z")
    df = cleaned.select("line_id", "ip", "user", "severity", "timestamp").cache()
    exact = {k: v[1] for k, v in features_by_id(direct(df)).items()}
    approx = {r["line_id"]: r["distinct_users_5min_approx"] for r in approx_window_distinct_users(df).collect()}
    rel = []
    for k, d in exact.items():
        e = approx[k]
        assert (e == 0) == (d == 0)
        assert abs(e - d) <= max(1, 0.15 * d)
        if d >= 20:
            rel.append(abs(e - d) / d)
    assert not rel or sum(rel) / len(rel) <= 0.05


def test_distinct_users_need_no_staged_table(spark):
    rows = [(1, "10.0.0.1", "a", 6, 3599), (2, "10.0.0.1", "b", 6, 3600), (3, "10.0.0.1", "a", 6, 3899), (4, "10.0.0.1", None, 6, 3901), (5, None, "a", 6, 3601)]
    events = spark.createDataFrame(rows, "line_id long, ip string, user string, severity int, second long")
    staged = len(staged_tables())
    found = window_features(events.withColumn("timestamp", F.timestamp_seconds("second"))).orderBy("line_id").collect()
    assert len(staged_tables()) == staged
    # The frames of the second hour reach back into the first.
    assert [(r.attempts_5min, r.distinct_users_5min) for r in found] == [(1, 1), (2, 2), (3, 2), (2, 1), (1, 1)]
