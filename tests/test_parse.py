"""Parsing and normalising raw lines."""

from __future__ import annotations

import datetime as dt
import pytest
from pyspark.sql import functions as F

from logwarden.functions import patterns as P
from logwarden.operators.normalize import clean_logs, normalize_logs, tags_of
from logwarden.operators.parse import decode_priority, parse_auth_log, parse_logs, parse_rfc3164, parse_rfc5424
from logwarden.plans.pipeline import normalized_lines
from logwarden.sources.logs import read_log_lines

AS_OF = "2024-02-01T00:00:00Z"


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, value string")


def normalized(spark, values):
    rows = normalized_lines(lines_df(spark, values), AS_OF).orderBy("line_id").collect()
    return [r.asDict() for r in rows]


DEMO = [
    "<34>Oct 11 22:14:15 mymachine su: 'su root' failed for user on /dev/pts/8",
    "<165>1 2026-05-24T13:00:00Z myhost myapp 1234 ID47 - Login failed for root",
    "May 24 13:00:01 myhost sshd[1234]: Failed password for root from 192.168.1.1",
    "May 24 13:01:00 myhost sudo[5678]: user admin : sudo su root",
    "May 24 13:02:00 myhost sshd[9999]: Accepted password for john from 10.0.0.5",
]


def test_demo_lines(spark):
    got = normalized(spark, DEMO)
    assert [r["format"] for r in got] == ["RFC3164", "RFC5424", "AUTH_LOG", "AUTH_LOG", "AUTH_LOG"]
    assert [r["severity"] for r in got] == [2, 5, 6, 6, 6]
    assert [r["severity_label"] for r in got] == ["CRITICAL", "NOTICE", "INFO", "INFO", "INFO"]
    assert [(r["process"], r["pid"]) for r in got] == [
        ("su", None), ("myapp", "1234"), ("sshd", "1234"), ("sudo", "5678"), ("sshd", "9999")
    ]
    assert [r["timestamp"] for r in got] == [
        "2024-10-11T22:14:15Z", "2026-05-24T13:00:00Z", "2024-05-24T13:00:01Z",
        "2024-05-24T13:01:00Z", "2024-05-24T13:02:00Z",
    ]
    assert [r["ip"] for r in got] == [None, None, "192.168.1.1", None, "10.0.0.5"]
    assert [r["user"] for r in got] == ["user", "root", "root", "admin", "john"]
    assert [r["tags"] for r in got] == [["privilege_esc"], [], ["brute_force"], ["privilege_esc"], ["login_success"]]
    assert all(r["parsed_at"] == "2024-02-01T00:00:00" for r in got)


def test_facility(spark):
    parsed = parse_logs(read_log_lines(lines_df(spark, DEMO[:2])), AS_OF).orderBy("line_id").collect()
    assert [r["facility"] for r in parsed] == [4, 20]


def test_unmatched_and_edge_lines(spark):
    got = normalized(spark, [
        "garbage",
        "May 24 13:00:01 h sshd:",
        "<14>1 - h app - - - hi",
        "<14>1 2024-01-01T00:00:00Z h app 1 m [a][b] hi",
    ])
    assert got[0]["format"] == "UNKNOWN" and got[0]["severity_label"] == "UNKNOWN"
    assert got[0]["severity"] == 6 and got[0]["message"] == "" and got[0]["hostname"] == "unknown"
    assert got[0]["timestamp"] == "2024-02-01T00:00:00"
    assert got[1]["format"] == "UNKNOWN"
    assert got[2]["format"] == "RFC5424" and got[2]["pid"] == "-" and got[2]["timestamp"] == "-"
    assert got[3]["message"] == "[b] hi"


def test_blank_lines_are_skipped(spark):
    kept = read_log_lines(lines_df(spark, ["", "   ", "\t\r\n", "　x ", " a "])).collect()
    assert [r["value"] for r in kept] == ["x", "a"]


def test_priority_without_range_check(spark):
    rows = spark.createDataFrame([(1, 999), (2, None)], "line_id long, priority long")
    got = decode_priority(rows).orderBy("line_id").collect()
    assert (got[0]["facility"], got[0]["severity"], got[0]["severity_label"]) == (124, 7, "DEBUG")
    assert got[1]["facility"] is None and got[1]["severity_label"] is None
    huge = parse_rfc3164(lines_df(spark, ["<99999999999999999999>Jan  1 00:00:00 h p: m"])).first()
    assert huge["priority"] is None


def test_single_grammar_operators(spark):
    df = lines_df(spark, DEMO)
    assert [r["line_id"] for r in parse_rfc3164(df).collect()] == [0]
    assert [r["line_id"] for r in parse_rfc5424(df).collect()] == [1]
    auth = parse_auth_log(df).orderBy("line_id").collect()
    assert [r["line_id"] for r in auth] == [2, 3, 4]
    assert {(r["severity"], r["severity_label"]) for r in auth} == {(6, "INFO")}


@pytest.mark.parametrize(
    "message, ip",
    [
        ("from 999.1.1.1 to 10.0.0.1", "999.1.1.1"),
        ("addr 1234.1.1.1 then 5.6.7.8", "5.6.7.8"),
        ("v6 ::1 and 1.2.3.4.5", "1.2.3.4"),
        ("x1.2.3.4 no", None),
        ("", None),
    ],
)
def test_ip_extraction(spark, message, ip):
    got = normalized(spark, [f"Jan  1 00:00:00 h p: {message}" if message else "Jan  1 00:00:00 h p: -"])
    assert got[0]["ip"] == (ip if message else None)


@pytest.mark.parametrize(
    "message, user",
    [
        ("Failed password for invalid user bob", "invalid"),
        ("standby mode", "mode"),
        ("for john.doe", "john"),
        ("for josé", "josé"),
        ("for www-data", "www"),
        ("USER=root", None),
        ("BY Admin", "Admin"),
    ],
)
def test_user_extraction(spark, message, user):
    assert normalized(spark, [f"Jan  1 00:00:00 h p: {message}"])[0]["user"] == user


@pytest.mark.parametrize(
    "stamp, iso",
    [
        ("Mar  5 01:02:03", "2024-03-05T01:02:03Z"),
        ("oct 11 22:14:15", "2024-01-11T22:14:15Z"),
        ("OCT 11 22:14:15", "OCT 11 22:14:15"),
        ("Feb 30 00:00:00", "2024-02-30T00:00:00Z"),
        ("Dec\t31 23:59:59", "2024-12-31T23:59:59Z"),
    ],
)
def test_timestamp_rewrite(spark, stamp, iso):
    assert normalized(spark, [f"{stamp} h p: m"])[0]["timestamp"] == iso


def test_quick_ascii_searches_find_what_the_general_ones_find(spark):
    messages = [
        "1.2.3.4", "x1.2.3.4 5.6.7.8", "1234.1.2.3.4", "1.2.3.4567 9.9.9.9", "v_1.2.3.4, 10.0.0.1:22", "1.2.3 4.5.6.7.8",
        "for  ann", "before bob", "USER\tcat by dan", "ruby eve", "fuser fay", "bfor gus", "for-user hal", "by", "for",
    ]
    found = spark.createDataFrame([(m,) for m in messages], "m string").selectExpr(
        "m",
        f"regexp_extract(m, r'{P.IPV4_TOKEN}', 0) AS ip",
        f"regexp_extract(m, r'{P.ASCII.ipv4_token}', 0) AS quick_ip",
        f"regexp_extract(m, r'{P.java_case_insensitive(P.USER_AFTER_KEYWORD)}', 1) AS user",
        f"regexp_extract(m, r'{P.ASCII.user_after_keyword}', 1) AS quick_user",
    ).collect()
    assert [(r.quick_ip, r.quick_user) for r in found] == [(r.ip, r.user) for r in found]
    assert {r.ip for r in found} > {"1.2.3.4", "5.6.7.8", ""}


def test_tags_in_fixed_order(spark):
    got = normalized(spark, ["Jan  1 00:00:00 h p: antivirus: session opened by sudo"])[0]
    assert got["tags"] == ["privilege_esc", "login_success", "malware"]
    # Non-ASCII letters that fold onto ASCII ones still match, as with case-insensitive regex.
    folded = normalized(spark, ["Jan  1 00:00:00 h p: İNVALID USER x; ſudo"])[0]
    assert folded["tags"] == ["brute_force", "privilege_esc"]


def test_clean_logs_casts_and_drops(spark):
    rows = [
        (1, "2024-01-08T00:00:06Z", "a"),
        (2, "2024-01-08 01:15:00.699+01:00", "b"),
        (3, "2024-02-30T00:00:00Z", "c"),
        (4, "1704773727093", "d"),
        (5, "2024-01-08T00:00:06", None),
        (6, "n/a", "f"),
        (7, "2024-01-08T00:00:06.1234567Z", ""),
    ]
    df = spark.createDataFrame(rows, "line_id long, timestamp string, message string").withColumn(
        "severity", F.lit(None).cast("int")
    )
    got = {r["line_id"]: r for r in clean_logs(df).collect()}
    assert sorted(got) == [1, 2, 7]
    assert got[1]["timestamp"] == dt.datetime(2024, 1, 8, 0, 0, 6)
    assert got[2]["timestamp"] == dt.datetime(2024, 1, 8, 0, 15, 0, 699000)
    assert got[7]["timestamp"] == dt.datetime(2024, 1, 8, 0, 0, 6, 123456)
    assert {r["severity"] for r in got.values()} == {6}


def test_each_line_is_matched_once(spark):
    lines = spark.createDataFrame([(1, "<86>Jan  8 01:00:00 web sshd[7]: Failed password for root from 10.0.0.1")], "line_id long, value string")
    plan = parse_logs(lines, "2024-02-01T00:00:00Z")._jdf.queryExecution().optimizedPlan().toString()
    # Once by the classes for plain text and once by those for any text; a line takes one of them.
    assert plan.count("regexp_replace(") == 2


def test_tags_are_compiled_with_the_row(spark):
    tagged = spark.createDataFrame([("sudo: session opened",), ("nothing",), (None,)], "message string").select(tags_of(F.col("message")).alias("tags"))
    assert [r.tags for r in tagged.collect()] == [["privilege_esc", "login_success"], [], []]
    # Functions on elements are not compiled.
    assert "lambda" not in tagged._jdf.queryExecution().optimizedPlan().toString()
