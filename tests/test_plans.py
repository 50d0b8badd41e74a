"""Raw lines are parsed once, whatever a report filters on."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from logwarden.plans import queries as Q
from logwarden.streaming import jobs as SJ

REPORTS = [
    Q.detect_privilege_escalation,
    Q.detect_off_hours_login,
    Q.night_logins_by_user,
    Q.update_brute_force_counts,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Log lines made up for this test.
    values = [
        "<86>Jan 10 02:11:12 web1 sshd[7]: Accepted password for ann from 10.0.0.1 port 22",
        "<38>Jan 10 02:11:13 web1 sshd[8]: Failed password for bob from 10.0.0.2 port 22",
        "<85>Jan 10 02:11:14 web1 sudo[9]: ann : USER=root ; COMMAND=/usr/bin/sudo sh",
    ]
    made = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, dt.datetime(2024, 1, 10), "c", "s", value) for i, value in enumerate(values)]
    spark.createDataFrame(rows, SJ.LOG_LINE_SCHEMA).write.parquet(f"{made}/log_lines.parquet")
    spark.createDataFrame([("10.0.0.2", 4, None)], "ip string, brute_force_count long, event_times array<timestamp>").write.parquet(
        f"{made}/ip_history.parquet"
    )
    return made


def _searches(report, capsys) -> int:
    """How many expressions of the plan split a line."""
    capsys.readouterr()
    report.explain()
    return capsys.readouterr().out.count("regexp_replace(CASE WHEN")


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_filtered_reports_split_lines_as_often_as_parsing(spark, folder, report, capsys):
    found = report(spark, folder)
    assert _searches(found, capsys) == _searches(Q.parse_logs(spark, folder), capsys) > 0
    assert found.count() == 1


def test_counted_streams_split_lines_as_often_as_parsing(spark, folder, capsys):
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    counted = SJ.brute_force_count_stream(SJ.ingest_stream(lines, Q.AS_OF))
    assert _searches(counted, capsys) == _searches(Q.parse_logs(spark, folder), capsys) > 0


def test_arrival_delays_split_lines_as_often_as_parsing(spark, folder, capsys):
    named = Q._cleaned(spark, folder, ["hostname", "format"]).filter("format != 'UNKNOWN'")
    assert _searches(named, capsys) == _searches(Q.parse_logs(spark, folder), capsys) > 0


@pytest.mark.parametrize("report", [Q.parse_rfc5424, Q.parse_rfc3164, Q.parse_auth_log], ids=lambda f: f.__name__)
def test_single_grammars_match_each_line_once(spark, folder, report, capsys):
    found = report(spark, folder)
    assert _searches(found, capsys) == _searches(Q.parse_logs(spark, folder), capsys) > 0
    found.explain()
    assert "regexp_extract" not in capsys.readouterr().out
    assert found.count() == (3 if report is Q.parse_rfc3164 else 0)


def test_fields_are_taken_by_group_number(spark, folder):
    # Groups with names would be looked up again for every line.
    names = r"\(\?<[a-z]|\$\{[a-z]"
    for report in (Q.parse_logs, Q.parse_rfc5424, Q.parse_rfc3164, Q.parse_auth_log):
        assert not re.search(names, report(spark, folder)._jdf.queryExecution().analyzed().toString())
