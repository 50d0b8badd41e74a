"""JSON event round trips, agent records and the alert store."""

from __future__ import annotations

import datetime as dt

from logwarden.operators.quality import rejected_agent_events
from logwarden.sources.logs import EVENT_COLUMNS, read_events_json, read_events_json_files
from logwarden.sources.sinks import export_report, read_alerts, report, write_alerts, write_events_json, write_parquet

EVENT_DDL = (
    "timestamp string, hostname string, ip string, user string, process string, pid string, message string, "
    "severity int, severity_label string, format string, raw string, parsed_at string, tags array<string>"
)


def test_event_json_round_trip(spark, scratch_dir):
    rows = [
        ("2024-01-08T00:00:00Z", "h", None, "josé", "p", None, 'tab\there "quote" \\ back', 3, "ERROR", "RFC3164", "", "x", []),
        (None, None, "", None, None, "12", "", None, None, None, None, None, None),
        ("t", "h2", "1.2.3.4", "u", "p", "1", "msg line", 6, "INFO", "AUTH_LOG", "raw", "p", ["a", "b"]),
    ]
    df = spark.createDataFrame(rows, EVENT_DDL)
    write_events_json(df, f"{scratch_dir}/events")
    write_events_json(df, f"{scratch_dir}/events")
    back = read_events_json_files(spark, f"{scratch_dir}/events")
    assert all(file.endswith(".gz") for file in back.inputFiles())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_agent_records(spark):
    # Made-up agent bodies covering the malformed shapes the reader must tolerate.
    bodies = [
        '{"timestamp": "2024-01-08T05:25:26Z", "pid": 4812, "severity": "5", "message": "x", "tags": null}',
        '{"timestamp": 1704773727093, "severity": 5.0, "ip": "", "user": "jos\\u00e9", "message": "y"}',
        "{}", "[]", "null", "", "prose", '{"timestamp": "2024-01-08T0',
        '{"timestamp": "Jan  8 05:25:26", "message": "z"}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "record_id long, body string")
    got = {r["record_id"]: r for r in read_events_json(df).collect()}
    assert got[0]["pid"] == "4812" and got[0]["severity"] is None and got[0]["message"] == "x"
    assert got[1]["timestamp"] == "1704773727093" and got[1]["ip"] == "" and got[1]["user"] == "josé"
    assert all(all(got[i][c] is None for c in EVENT_COLUMNS) for i in range(2, 8))
    reasons = {r["record_id"]: r["reason"] for r in rejected_agent_events(df).collect()}
    assert reasons == {1: "bad_timestamp", 2: "no_message", 3: "malformed", 4: "malformed", 5: "malformed",
                       6: "malformed", 7: "malformed", 8: "bad_timestamp"}


def test_alert_store_appends_by_date(spark, scratch_dir):
    ddl = "line_id long, timestamp timestamp, ip string, user string, message string, risk_level string, final_score double, mitre_tags array<string>"
    a = spark.createDataFrame([(1, dt.datetime(2024, 1, 8, 23, 59), "a", "u", "m", "HIGH", 0.65, ["T1110"])], ddl)
    b = spark.createDataFrame([(2, dt.datetime(2024, 1, 9, 0, 1), None, None, "n", "CRITICAL", 0.8, [])], ddl)
    store = f"{scratch_dir}/alerts"
    write_alerts(a, store)
    write_alerts(b, store)
    got = {r["line_id"]: r["event_date"] for r in read_alerts(spark, store).collect()}
    assert got == {1: dt.date(2024, 1, 8), 2: dt.date(2024, 1, 9)}


def test_ingest_from_text_files(spark, scratch_dir):
    from logwarden.plans.jobs import JSON_EVENT_SCHEMA, run_ingest
    from logwarden.sources.logs import read_text_logs

    # A made-up log file: two real-looking lines, a blank line and junk.
    text = (
        "May 24 13:00:01 myhost sshd[1234]: Failed password for root from 192.168.1.1\n"
        "   \n"
        "<165>1 2026-05-24T13:00:00Z myhost myapp 1234 ID47 - Login failed for root\n"
        "garbage\n"
    )
    with open(f"{scratch_dir}/auth.log", "w", encoding="utf-8") as fh:
        fh.write(text)
    lines = read_text_logs(spark, f"{scratch_dir}/auth.log")
    run_ingest(lines, f"{scratch_dir}/events", "2024-02-01T00:00:00Z")
    run_ingest(lines, f"{scratch_dir}/events", "2024-02-01T00:00:00Z")
    assert all(file.endswith(".gz") for file in spark.read.text(f"{scratch_dir}/events").inputFiles())
    got = spark.read.schema(JSON_EVENT_SCHEMA).json(f"{scratch_dir}/events").collect()
    assert sorted(r["format"] for r in got) == ["AUTH_LOG", "RFC5424", "UNKNOWN"]
    assert len({r["line_id"] for r in got}) == 3


def test_json_bodies_that_only_look_right(spark):
    # Made-up bodies: mixed tags, and text behind the object.
    bodies = [
        '{"message":"m","tags":["a",5]}', '{"message":"m","tags":["a","b"]} \n', '{"message":"m","tags":[]}',
        '{"message":"m"} trailing', '{"message":"m","tags":"a"}', "{'message':'m'}", None,
    ]
    df = spark.createDataFrame([*enumerate(bodies)], "record_id long, body string")
    got = {r["record_id"]: (r["message"], r["tags"]) for r in read_events_json(df).collect()}
    nothing = (None, None)
    assert got == {0: ("m", None), 1: ("m", ["a", "b"]), 2: ("m", []), 3: nothing, 4: ("m", None), 5: nothing, 6: nothing}


def test_json_numbers_keep_their_text(spark):
    # Made-up bodies: decimal numbers in text fields, beside strings that look like fields, and more than one object.
    bodies = [
        '{"pid":1.50,"user":1e3,"process":-0.0,"message":"say \\"pid\\": 2.50","severity":4}', '{"pid":"1.50","severity":4.0,"message":7}',
        '{"message":"m"} {"a":1}', '{"message":"m"},{"a":1}', '{"message":"m","tags":["1","true","[x"]}', '{"message":"m","tags":[true]}',
    ]
    df = spark.createDataFrame([*enumerate(bodies)], "record_id long, body string")
    got = {r["record_id"]: r for r in read_events_json(df).collect()}
    assert (got[0]["pid"], got[0]["user"], got[0]["process"], got[0]["severity"]) == ("1.50", "1e3", "-0.0", 4)
    assert got[0]["message"] == 'say "pid": 2.50'
    assert (got[1]["pid"], got[1]["severity"], got[1]["message"]) == ("1.50", None, "7")
    assert got[2]["message"] is None and got[3]["message"] is None
    assert got[4]["tags"] == ["1", "true", "[x"] and got[5]["tags"] is None
    reasons = {r["record_id"]: r["reason"] for r in rejected_agent_events(df).collect()}
    assert reasons == {0: "bad_timestamp", 1: "bad_timestamp", 2: "malformed", 3: "malformed", 4: "bad_timestamp", 5: "bad_timestamp"}


ALERTS = "line_id long, timestamp timestamp, ip string, user string, message string, risk_level string, final_score double, mitre_tags array<string>"


def alert(line_id, risk="HIGH", ip="a"):
    return (line_id, dt.datetime(2024, 1, 8, 23, 59) + dt.timedelta(minutes=line_id), ip, "u", "m", risk, 0.65, ["T1110"])


def test_a_repeated_run_stores_its_alerts_once(spark, scratch_dir):
    store, rows = f"{scratch_dir}/alerts", [alert(i) for i in range(4)]
    # The first attempt stored only some alerts before it failed.
    write_alerts(spark.createDataFrame(rows[:2], ALERTS), store, run="2024-01-09")
    write_alerts(spark.createDataFrame(rows[3:], ALERTS), store, run="2024-01-10")
    write_alerts(spark.createDataFrame(rows[:3], ALERTS), store, run="2024-01-09")
    assert sorted(r["line_id"] for r in read_alerts(spark, store).collect()) == [0, 1, 2, 3]


def test_parquet_is_replaced(spark, scratch_dir):
    write_parquet(spark.range(5), f"{scratch_dir}/table")
    write_parquet(spark.range(7, 9), f"{scratch_dir}/table")
    assert sorted(r["id"] for r in spark.read.parquet(f"{scratch_dir}/table").collect()) == [7, 8]


def test_report_document(spark, scratch_dir):
    alerts = spark.createDataFrame([alert(1), alert(2, "CRITICAL"), alert(3, ip=None), alert(4, ip="b"), alert(5)], ALERTS)
    export_report(alerts, f"{scratch_dir}/report", "2024-02-01T00:00:00Z", limit=3)
    read = spark.read.schema(report(alerts).schema).json(f"{scratch_dir}/report").collect()
    assert len(read) == 1 and read[0].generated_at.startswith("2024-02-01T00:00:00")
    stats = read[0].stats
    assert (stats["total"], stats["critical"], stats["high"], stats["low"]) == (5, 1, 4, 0)
    assert [tuple(x) for x in stats["top_ips"]] == [("a", 3), ("b", 1)] and [tuple(x) for x in stats["mitre_coverage"]] == [("T1110", 5)]
    assert [a["line_id"] for a in read[0].alerts] == [5, 4, 3]


def test_feature_job_equals_plain_frames(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from logwarden.plans.jobs import AGENT_FEATURE_COLUMNS, feature_etl

    got = feature_etl(spark, f"{data_dir}/sf0.001").withColumn("second", F.unix_seconds("timestamp")).persist()
    frame = Window.partitionBy("ip").orderBy("second").rangeBetween(-300, 0)
    again = got.select(
        "*", F.count("*").over(frame).alias("n"), F.size(F.collect_set("user").over(frame)).alias("users"), F.avg("severity").over(frame).alias("mean")
    )
    wrong = again.filter((F.col("n") != F.col("attempts_5min")) | (F.col("users") != F.col("distinct_users_5min")) | (F.abs(F.col("mean") - F.col("avg_severity_5min")) > 1e-9))
    assert wrong.count() == 0 and got.columns == [*AGENT_FEATURE_COLUMNS, "second"]
    records = read_events_json(spark.read.parquet(f"{data_dir}/sf0.001/agent_events.parquet"))
    assert got.count() == records.count() - rejected_agent_events(spark.read.parquet(f"{data_dir}/sf0.001/agent_events.parquet")).count()
