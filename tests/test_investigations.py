"""Incidents, break-ins, sessions, quantiles and model reports against row-by-row computations on made-up events."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logwarden.operators import anomaly as M
from logwarden.operators import incidents as I
from logwarden.operators.quantiles import group_quantiles
from logwarden.operators.stats import message_templates
from logwarden.plans import investigations, queries

START = dt.datetime(2024, 1, 8, 22)
RISKS = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "INFO"]
GAP = dt.timedelta(seconds=300)


def time(rng, seconds=30_000):
    """Mostly whole seconds, so that many times are equal."""
    at = START + dt.timedelta(seconds=rng.randrange(seconds))
    return at + dt.timedelta(microseconds=rng.choice([0, 0, 0, 1, 999_999]))


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_incidents(spark):
    rng = random.Random(3)
    alerts = [
        (time(rng), ip, host, rng.choice([None, "u", "v", "w"]), rng.choice(RISKS), rng.choice([[], ["T2"], ["T1", "T2"]]))
        for _ in range(60) for ip, host in [("a", "h"), (None, "a"), (None, "h"), ("b", "x")]
    ]
    # Pauses of exactly the gap, and one microsecond more.
    alerts += [(START + GAP * i + dt.timedelta(microseconds=i // 4), "edge", "h", "u", "LOW", []) for i in range(9)]
    table = spark.createDataFrame(alerts, "timestamp timestamp, ip string, hostname string, user string, risk_level string, mitre_tags array<string>")
    origins = defaultdict(list)
    for alert in alerts:
        origins[alert[1], alert[2] if alert[1] is None else None].append(alert)
    want = []
    for (ip, host), found in origins.items():
        found.sort(key=lambda a: a[0])
        incidents = [[found[0]]]
        for before, alert in zip(found, found[1:]):
            if alert[0] - before[0] > GAP:
                incidents.append([])
            incidents[-1].append(alert)
        for group in incidents:
            want.append((
                ip, host, group[0][0], group[-1][0], len(group), len({a[3] for a in group} - {None}),
                min((a[4] for a in group), key=RISKS.index), sorted({t for a in group for t in a[5]}),
            ))
    assert rows(I.alert_incidents(table)) == sorted(map(repr, want)) and len(want) > 100
    assert I.alert_incidents(table.limit(0)).count() == 0


def test_compromised_logins(spark):
    rng = random.Random(4)
    hits = [(rng.choice(["a", "b", None]), time(rng)) for _ in range(120)]
    logins = [(i, rng.choice(["a", "b", "c", None]), time(rng)) for i in range(200)] + [(900, "a", hits[0][1])]
    got = I.compromised_logins(
        spark.createDataFrame(logins, "line_id long, ip string, timestamp timestamp"), spark.createDataFrame(hits, "ip string, timestamp timestamp")
    )
    want = []
    for line, ip, at in logins:
        second = at.replace(microsecond=0)
        mine = [t for host, t in hits if ip is not None and host == ip and second - GAP <= t.replace(microsecond=0) <= second]
        if mine:
            want.append((line, ip, at, len(mine), min(mine)))
    assert rows(got.select("line_id", "ip", "timestamp", "brute_force_hits", "first_hit")) == sorted(map(repr, want)) and want


def test_next_escalations(spark):
    rng = random.Random(5)
    events = [(i, time(rng, 90_000), rng.choice("xyz"), f"m{i}") for i in range(90)]
    events += [(200 + i, events[i % 5][1], events[i % 5][2], "copy") for i in range(15)]
    escalations = [e for e in events if e[2] != "z" and e[0] % 3]
    ddl = "line_id long, timestamp timestamp, hostname string, message string"
    got = I.next_escalations(spark.createDataFrame(events, ddl).drop("message"), spark.createDataFrame(escalations, ddl))
    want = []
    for line, at, host, _ in events:
        later = [(t, n, m) for n, t, h, m in escalations if h == host and t >= at and n != line]
        t, n, m = min(later, default=(None, None, None))
        want.append((line, at, host, n, t, m))
    assert rows(got) == sorted(map(repr, want))


def test_login_sessions(spark):
    rng = random.Random(6)
    kinds = [["login_success"], ["logout"], ["login_success", "logout"], [], None]
    events = [
        (i, time(rng), "h", "sshd", rng.choice(["1", "2", "3", "-", None]), rng.choice([None, "a", "b"]), f"m{i}", rng.choice(kinds)) for i in range(260)
    ]
    events += [(1000 + e[0], *e[1:]) for e in events[:40]]
    table = spark.createDataFrame(
        events, "line_id long, timestamp timestamp, hostname string, process string, pid string, ip string, message string, tags array<string>"
    )
    want = []
    for pid in "123":
        steps = [(e[1], 0, e[0], e) for e in events if e[4] == pid and "login_success" in (e[7] or [])]
        steps += [(e[1], 1, e[0], e) for e in events if e[4] == pid and "logout" in (e[7] or [])]
        opened = None
        for at, is_out, _, event in sorted(steps, key=lambda s: s[:3]):
            if is_out and opened:
                want.append((*opened[:4], at, *opened[4:]))
                opened = None
            elif not is_out:
                opened = opened or ["h", "sshd", pid, at, None, event[6]]
                opened[4] = opened[4] or event[5]
        if opened:
            want.append((*opened[:4], None, *opened[4:]))
    assert rows(I.login_sessions(table)) == sorted(map(repr, want)) and len(want) > 30


def test_group_quantiles(spark):
    rng = random.Random(7)
    values = [(rng.choice(["a", "a", "a", "b", None]), int(rng.gauss(0, 10 ** rng.randrange(2, 12)))) for _ in range(900)]
    values += [("one", -5), ("same", 7), ("same", 7), ("hundred", None)] + [("hundred", i) for i in range(100)]
    got = group_quantiles(spark.createDataFrame(values, "host string, delay long"), "host", "delay", {"median": 0.5, "p99": 0.99})
    groups = defaultdict(list)
    for host, value in values:
        if value is not None:
            groups[host].append(value)
    place = lambda found, percent: sorted(found)[math.ceil(len(found) * percent / 100) - 1]
    assert rows(got) == sorted(repr((host, place(found, 50), place(found, 99))) for host, found in groups.items())


def test_message_templates(spark):
    messages = ["Failed password for root from 10.0.0.5 port 22 ssh2", "  a1 b  c\x1c2 ", "a\tb", "a b", "", " \n", "٣ x", "é9 É"]
    events = spark.createDataFrame([(m, ["t"] if i % 2 else [], f"h{i % 3}") for i, m in enumerate(messages)], "message string, tags array<string>, hostname string")
    got = {r.template: (r.events, r.untagged_events, r.hosts) for r in message_templates(events.withColumn("timestamp", F.lit(START))).collect()}
    assert got == {
        "Failed password for root from <*> port <*> <*>": (1, 1, 1), "<*> b <*>": (1, 0, 1), "a b": (2, 1, 2), "": (2, 1, 2),
        "٣ x": (1, 1, 1), "<*> É": (1, 0, 1),
    }


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_incidents_hold_every_alert(spark, folder):
    found = investigations.alert_incidents(spark, folder)
    assert found.agg(F.sum("alerts")).first()[0] == queries.build_alerts(spark, folder).count()


def test_model_reports_agree(spark, folder):
    featured = queries._featured(spark, folder).persist()
    vectors = investigations.FE.feature_matrix(featured)
    model = M.fit_isolation_forest(vectors, trees=20)
    scored = {r.line_id: r for r in model.score(vectors).collect()}
    flagged = {i for i, r in scored.items() if r.is_anomaly}
    drift = M.score_drift(vectors, model).collect()
    assert sum(r.events for r in drift) == len(scored) and sum(r.flagged for r in drift) == len(flagged)
    assert all(r.flagged_share == r.flagged / r.events for r in drift)
    assert all(r.flagged == 0 for r in M.score_drift(vectors, None).collect())

    told = M.explain_anomalies(vectors, model).collect()
    assert {r.line_id for r in told} == flagged and M.explain_anomalies(vectors, None).count() == 0
    names = M.config.FEATURE_NAMES
    some = told[:6]
    variants = [
        (r.line_id, i, [model.means[i] if i == n else x for n, x in enumerate(scored[r.line_id].features)]) for r in some for i in range(len(names))
    ]
    again = defaultdict(dict)
    for r in model.score(spark.createDataFrame(variants, "line_id long, at int, features array<double>")).collect():
        again[r.line_id][r.at] = r.anomaly_score
    for r in some:
        best = max(again[r.line_id], key=lambda i: (again[r.line_id][i], -i))
        assert (r.main_feature, r.score_without, r.anomaly_score) == (names[best], again[r.line_id][best], scored[r.line_id].anomaly_score)


def test_detection_without_a_saved_model_equals_the_rules(spark, folder, scratch_dir):
    from logwarden.plans.jobs import run_model_detection
    from logwarden.sources.sinks import read_model_alerts

    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    run_model_detection(lines, f"{scratch_dir}/no-model", f"{scratch_dir}/alerts", queries.AS_OF)
    got = read_model_alerts(spark, f"{scratch_dir}/alerts")
    assert got.filter("anomaly_score != 0").count() == 0
    want = queries.build_alerts(spark, folder)
    assert rows(got.select(*want.columns)) == rows(want)


def test_joint_detection_adds_up_sources(spark, folder):
    found = investigations.detect_alerts_all_sources(spark, folder).collect()
    joint = {r.event_id: r for r in found if r.source == "syslog"}
    for alert in queries.build_alerts(spark, folder).collect():
        assert set(alert.mitre_tags) <= set(joint[alert.line_id].mitre_tags)
    assert any(r.source == "agent" for r in found) and len({(r.source, r.event_id) for r in found}) == len(found)
