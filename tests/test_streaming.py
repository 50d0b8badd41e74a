"""Streaming jobs over a few events, some of them late, against the batch operators."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from logwarden.operators.alerts import build_alerts
from logwarden.operators.features import event_features
from logwarden.operators.history import HISTORY_SCHEMA, update_ip_history
from logwarden.operators.scoring import analyze_events
from logwarden.operators.windows import window_features
from logwarden.sources import history_store
from logwarden.streaming import jobs

# Made-up events: number, address, seconds after the start, user; in order of arrival, the third and last ones late.
EVENTS = [(1, "a", 1000, "u"), (2, "a", 1290, "v"), (3, "a", 995, "w"), (4, None, 1000, None), (5, "b", 5, "u"), (6, "a", 1290, "v"), (7, "a", 1100, "x")]


def events_table(spark):
    rows = spark.createDataFrame(EVENTS, "line_id long, ip string, second long, user string")
    return rows.select(
        "line_id", "ip", F.timestamp_seconds(F.col("second") + 1_704_700_000).alias("timestamp"), "user",
        F.lit(4).alias("severity"), F.lit("m").alias("message"), F.array(F.lit("brute_force")).alias("tags"),
        F.timestamp_seconds(F.col("line_id") + 1_704_800_000).alias("received_at"),
    )


def feed(spark, source, cuts, start):
    """Runs the job once for each slice of arrivals, always on one checkpoint."""
    events = events_table(spark)
    for low, high in zip([0, *cuts], [*cuts, 99]):
        events.filter(F.col("line_id").between(low + 1, high)).write.mode("append").parquet(source)
        start(jobs.read_stream(spark, source, events.schema)).awaitTermination()


def rows(df):
    return sorted(map(repr, df.collect()))


def test_history_is_carried_on_in_order_of_arrival(spark, scratch_dir):
    out, prior = f"{scratch_dir}/out", spark.createDataFrame([("a", 3, None), ("z", None, [])], HISTORY_SCHEMA)
    feed(spark, f"{scratch_dir}/in", [3], lambda s: jobs.start_history(s, prior, out, f"{scratch_dir}/ck"))
    want = update_ip_history(prior, events_table(spark), order_cols=["received_at", "line_id"])
    got = jobs.current_history(spark, out)
    assert rows(got) == rows(want)
    times = {r["ip"]: [int(t.timestamp()) - 1_704_700_000 for t in r["event_times"]] for r in got.collect()}
    assert times == {"a": [1000, 1290, 995, 1290, 1100], "b": [5], "z": []}


def test_history_writes_only_changed_addresses(spark, scratch_dir):
    store, events = f"{scratch_dir}/history", events_table(spark)
    prior = spark.createDataFrame([("a", 3, None), ("z", None, [])], HISTORY_SCHEMA)
    history_store.begin(prior, store)
    order = ["received_at", "line_id"]
    for version, (low, high) in enumerate([(1, 3), (4, 5), (6, 7), (4, 5), (6, 7)]):
        # The last two batches are repeated, as after a failure.
        history_store.add_changes(events.filter(F.col("line_id").between(low, high)), store, version if version < 3 else version - 2, order_cols=order)
    assert rows(history_store.history_as_of(spark, store)) == rows(update_ip_history(prior, events, order_cols=order))
    early = update_ip_history(prior, events.filter("line_id <= 3"), order_cols=order)
    assert rows(history_store.history_as_of(spark, store, 0)) == rows(early)
    changed = {(r["version"], r["ip"]) for r in history_store.changes(spark, store).filter("version >= 0").collect()}
    assert changed == {(0, "a"), (1, "b"), (2, "a")}


def test_log_files_are_followed(spark, scratch_dir):
    # Made-up log files with all three line ends, a blank line and a name that needs escaping.
    root, line = f"{scratch_dir}/logs", "<34>Jan  8 05:25:2{} h sshd[1]: Failed password for root from 10.0.0.{}"
    texts = {"file:/var/log/a+b c%.log": [line.format(1, 1) + "\r\n\n" + line.format(2, 2) + "\r" + line.format(3, 3)], "udp:514": [line.format(1, 1) + "\n"] * 2}
    out, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for source, files in texts.items():
        for text in files:
            spark.createDataFrame([(source, text)], "source string, value string").write.mode("append").partitionBy("source").text(root)
            jobs.start_log_file_ingest(jobs.read_log_files(spark, root), out, checkpoint, "2024-02-01T00:00:00Z").awaitTermination()
    got = [(r["source"], r["ip"]) for r in spark.read.parquet(out).collect()]
    first = next(iter(texts))
    assert sorted(got) == sorted([(first, "10.0.0.1"), (first, "10.0.0.2"), (first, "10.0.0.3"), ("udp:514", "10.0.0.1"), ("udp:514", "10.0.0.1")])


def test_records_sent_again_are_stored_once(spark, scratch_dir):
    # Made-up agent records; the second is sent again in the same batch and after a restart.
    body = '{"timestamp":"2024-01-08T05:25:26Z","message":"m"}'
    batches = [[(1, 0, body), (2, 1, body), (2, 2, body), (3, 3, "[]")], [(2, 4, body), (4, 5, body)], [(1, 6, body)]]
    for name, within in [("all", None), ("recent", "1 hour")]:
        source, out = f"{scratch_dir}/{name}-in", f"{scratch_dir}/{name}-out"
        for batch in batches:
            table = spark.createDataFrame([(i, "h", at, text) for i, at, text in batch], "record_id long, agent_host string, at long, body string")
            table = table.select("record_id", "agent_host", F.timestamp_seconds(F.col("at") + 1_704_700_000).alias("shipped_at"), "body")
            table.write.mode("append").parquet(source)
            stream = jobs.read_stream(spark, source, jobs.AGENT_RECORD_SCHEMA)
            jobs.start_unique_agent_ingest(stream, out, f"{scratch_dir}/{name}-ck", resent_within=within).awaitTermination()
        assert sorted(r["record_id"] for r in spark.read.parquet(out).collect()) == [1, 2, 4]


def batch_alerts(events):
    return build_alerts(analyze_events(event_features(window_features(events)), "2024-02-01T00:00:00Z"))
