"""Per-address history against row-by-row statements of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logwarden.operators import history as H
from logwarden.plans.pipeline import clean_events
from logwarden.plans.jobs import run_daily_rollforward, run_history_update

EPOCH = dt.datetime(2024, 1, 8)


def batch(spark, rows):
    """rows: (line_id, ip, brute force?, seconds after a fixed epoch)."""
    data = [(i, ip, ["brute_force"] if bf else [], EPOCH + dt.timedelta(seconds=s)) for i, ip, bf, s in rows]
    return spark.createDataFrame(data, "line_id long, ip string, tags array<string>, timestamp timestamp")


def empty_history(spark):
    return spark.createDataFrame([], H.HISTORY_SCHEMA)


def test_counts_before_each_event(spark):
    ev = batch(spark, [(1, "a", True, 0), (2, "a", True, 1), (3, "a", True, 2), (4, None, True, 3)])
    got = {r["line_id"]: (r["brute_force_store_count"], r["total_events_seen"]) for r in H.enrich_with_history(empty_history(spark), ev).collect()}
    assert got == {1: (0, 0), 2: (1, 1), 3: (2, 2), 4: (None, None)}


def test_list_cap_and_first_retained(spark):
    ev = batch(spark, [(i, "a", False, i) for i in range(105)])
    enriched = {r["line_id"]: r["total_events_seen"] for r in H.enrich_with_history(empty_history(spark), ev).collect()}
    assert enriched[100] == 100 and enriched[99] == 99
    times = H.recent_event_times(empty_history(spark), ev)
    freq = H.event_frequency(times, ev).first()
    assert freq["total_events"] == 100
    assert freq["first_seen"] == EPOCH + dt.timedelta(seconds=5)
    assert freq["last_seen"] == EPOCH + dt.timedelta(seconds=104)


def test_counter_update_and_lookup(spark):
    prior = spark.createDataFrame(
        [("a", 2, None), ("b", None, [EPOCH]), ("c", 5, [])], H.HISTORY_SCHEMA
    )
    ev = batch(spark, [(1, "a", True, 0), (2, "b", True, 1), (3, "d", False, 2), (4, None, True, 3)])
    counts = {r["ip"]: r["brute_force_count"] for r in H.update_brute_force_counts(prior, ev).collect()}
    assert counts == {"a": 3, "b": 1, "c": 5}
    lookup = {r["ip"]: r["brute_force_count"] for r in H.lookup_brute_force_counts(prior, ev).collect()}
    assert lookup == {"a": 2, "b": 0, "d": 0}
    merged = {r["ip"]: (r["brute_force_count"], r["event_times"]) for r in H.update_ip_history(prior, ev).collect()}
    assert merged["a"] == (3, [EPOCH])
    assert merged["b"] == (1, [EPOCH, EPOCH + dt.timedelta(seconds=1)])
    assert merged["c"] == (5, [])
    assert merged["d"] == (None, [EPOCH + dt.timedelta(seconds=2)])


def _events(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/log_lines.parquet")
    return clean_events(lines, "2024-02-01T00:00:00Z").cache()


def test_enrichment_equals_row_by_row(spark, data_dir):
    ev = _events(spark, data_dir)
    prior = spark.read.parquet(f"{data_dir}/sf0.01/ip_history.parquet")
    stored = {r["ip"]: (r["brute_force_count"] or 0, len(r["event_times"] or [])) for r in prior.collect()}
    rows = ev.select("line_id", "ip", "timestamp", F.array_contains("tags", "brute_force").alias("bf")).collect()
    seen: dict = {}
    expected = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["line_id"])):
        if r["ip"] is None:
            expected[r["line_id"]] = (None, None)
            continue
        bf0, n0 = stored.get(r["ip"], (0, 0))
        bf, n = seen.get(r["ip"], (0, 0))
        expected[r["line_id"]] = (bf0 + bf, min(100, n0 + n))
        seen[r["ip"]] = (bf + int(bool(r["bf"])), n + 1)
    got = {r["line_id"]: (r["brute_force_store_count"], r["total_events_seen"]) for r in H.enrich_with_history(prior, ev).collect()}
    assert got == expected


def test_recent_times_equal_row_by_row(spark, data_dir):
    ev = _events(spark, data_dir)
    prior = spark.read.parquet(f"{data_dir}/sf0.01/ip_history.parquet")
    lists = {r["ip"]: list(r["event_times"]) for r in prior.collect() if r["event_times"] is not None}
    for r in sorted(ev.filter("ip is not null").select("line_id", "ip", "timestamp").collect(), key=lambda r: (r["timestamp"], r["line_id"])):
        lists[r["ip"]] = (lists.get(r["ip"], []) + [r["timestamp"]])[-100:]
    got = {r["ip"]: r["event_times"] for r in H.recent_event_times(prior, ev).collect()}
    assert got == lists


def test_daily_rollforward_equals_one_batch(spark, data_dir, scratch_dir):
    ev = _events(spark, data_dir)
    prior = spark.read.parquet(f"{data_dir}/sf0.01/ip_history.parquet")
    once = {r["ip"]: (r["brute_force_count"], r["event_times"]) for r in run_history_update(prior, ev, f"{scratch_dir}/once").collect()}
    daily = {r["ip"]: (r["brute_force_count"], r["event_times"]) for r in run_daily_rollforward(prior, ev, f"{scratch_dir}/daily").collect()}
    assert daily == once
