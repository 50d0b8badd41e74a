"""Rules, fusion, risk levels and the alert queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logwarden.operators import alerts as A
from logwarden.operators.rules import apply_rules
from logwarden.operators.scoring import analyze_events, classify_risk, fuse_scores
from logwarden.operators.stats import value_entropy, value_rarity

FEATURES = (
    "line_id long, ip string, user string, tags array<string>, attempts_5min long, distinct_users_5min long, "
    "avg_severity_5min double, severity int, is_night int, hour_of_day int, brute_force_flag int, privilege_flag int, has_ip int"
)


def test_detection_record(spark):
    row = [(1, "192.168.1.1", "root", ["brute_force"], 10, 4, 3.5, 3, 1, 2, 1, 0, 1)]
    got = analyze_events(spark.createDataFrame(row, FEATURES), "2024-02-01T00:00:00Z").first()
    assert [h["rule_id"] for h in got["sigma_alerts"]] == ["SIGMA-001", "SIGMA-004"]
    assert (got["scores"]["sigma_score"], got["scores"]["ml_score"], got["scores"]["final_score"]) == (0.75, 0.5, 0.65)
    assert got["scores"]["risk_level"] == "HIGH" and got["alert"] is True
    assert got["ml_result"]["anomaly_score"] == 0.0 and got["ml_result"]["is_anomaly"] is False
    assert got["analyzed_at"] == dt.datetime(2024, 2, 1)


def test_null_inputs_fire_nothing(spark):
    row = [(1, None, None, None, None, None, None, None, None, None, None, None, None)]
    got = apply_rules(spark.createDataFrame(row, FEATURES)).first()
    assert got["sigma_alerts"] == []


def test_missing_inputs_fire_nothing(spark):
    got = apply_rules(spark.createDataFrame([(1,)], "line_id long")).first()
    assert got["sigma_alerts"] == []


def test_fusion_laws(spark):
    hit = F.array(F.struct(F.lit("R").alias("rule_id"), F.lit("n").alias("rule_name"), F.lit("CRITICAL").alias("severity"), F.lit("T").alias("mitre")))
    none = F.array().cast("array<struct<rule_id:string,rule_name:string,severity:string,mitre:string>>")
    df = spark.createDataFrame([(1, 0.1), (2, -0.5), (3, 0.1)], "line_id long, anomaly_score double").withColumn(
        "sigma_alerts", F.when(F.col("line_id") == 1, hit).otherwise(none)
    )
    got = {r["line_id"]: (r["final_score"], r["risk_level"]) for r in classify_risk(fuse_scores(df)).collect()}
    assert got == {1: (0.76, "HIGH"), 2: (0.4, "MEDIUM"), 3: (0.16, "INFO")}


def test_worst_hit_without_model(spark):
    def hits(*sev):
        return F.array(*[F.struct(F.lit("R").alias("rule_id"), F.lit("n").alias("rule_name"), F.lit(s).alias("severity"), F.lit("T").alias("mitre")) for s in sev])

    df = spark.range(4).select(F.col("id").alias("line_id"))
    df = df.withColumn(
        "sigma_alerts",
        F.when(F.col("line_id") == 0, hits("MEDIUM")).when(F.col("line_id") == 1, hits("MEDIUM", "HIGH"))
        .when(F.col("line_id") == 2, hits("HIGH", "CRITICAL")).otherwise(hits("OTHER")),
    )
    got = {r["line_id"]: (r["final_score"], r["risk_level"]) for r in classify_risk(fuse_scores(df)).collect()}
    assert got == {0: (0.5, "MEDIUM"), 1: (0.65, "HIGH"), 2: (0.8, "CRITICAL"), 3: (0.35, "LOW")}


ALERTS = "line_id long, timestamp timestamp, ip string, user string, message string, risk_level string, final_score double, mitre_tags array<string>"


def alerts(spark):
    t = dt.datetime(2024, 1, 8)
    rows = [
        (1, t, "b", "x", "m" * 60, "HIGH", 0.65, ["T1110", "T1110.003"]),
        (2, t, "a", None, "short", "CRITICAL", 0.8, ["T1548"]),
        (3, t + dt.timedelta(seconds=1), None, "x", "later", "MEDIUM", 0.5, ["T1078"]),
        (4, t, "a", "y", "tie", "HIGH", 0.65, ["T1110.003"]),
    ]
    return spark.createDataFrame(rows, ALERTS)


def test_feed_order_and_format(spark):
    feed = A.recent_alerts(alerts(spark)).collect()
    assert [r["line_id"] for r in feed] == [3, 4, 2, 1]
    assert feed[0]["ip"] == "N/A" and feed[2]["user"] == "N/A"
    assert feed[3]["message_50"] == "m" * 50 and feed[3]["mitre"] == "T1110, T1110.003"
    assert feed[0]["time_text"] == "2024-01-08T00:00:01"
    assert [r["line_id"] for r in A.recent_alerts(alerts(spark), risk="HIGH").collect()] == [4, 1]


def test_rankings_and_counts(spark):
    df = alerts(spark)
    assert [(r["rank"], r["ip"], r["alerts"]) for r in A.top_alert_ips(df).collect()] == [(1, "a", 2), (2, "b", 1)]
    assert [(r["rank"], r["user"]) for r in A.top_alert_users(df).collect()] == [(1, "x"), (2, "y")]
    assert [(r["ip"], r["alerts"]) for r in A.brute_force_ip_alert_counts(df).collect()] == [("b", 1)]
    counts = A.alert_counts(df).first().asDict()
    assert counts == {"total": 4, "critical": 1, "high": 2, "medium": 1, "low": 0}
    cov = {r["mitre"]: r["occurrences"] for r in A.mitre_coverage(df).collect()}
    assert cov == {"T1110": 1, "T1110.003": 2, "T1548": 1, "T1078": 1}
    stats = A.alert_statistics(df).first()
    assert [(x["mitre"], x["count"]) for x in stats["mitre_coverage"]][:1] == [("T1110.003", 2)]
    assert [(x["ip"], x["count"]) for x in stats["top_ips"]] == [("a", 2), ("b", 1)]


def test_statistics_of_no_alerts(spark):
    stats = A.alert_statistics(spark.createDataFrame([], ALERTS)).first().asDict()
    assert stats == {"total": 0, "critical": 0, "high": 0, "medium": 0, "low": 0, "top_ips": [], "top_users": [], "mitre_coverage": []}


def test_entropy_and_rarity(spark):
    msgs = spark.createDataFrame([("Failed password",), ("Failed password",), ("Accepted password",), ("sudo su",)], "message string")
    assert value_entropy(msgs, "message").first()["entropy"] == 1.5
    rarity = {r["message"]: r["rarity"] for r in value_rarity(msgs, "message").collect()}
    assert rarity["sudo su"] == 0.75
    one = spark.createDataFrame([("x",), ("x",)], "message string")
    assert str(value_entropy(one, "message").first()["entropy"]) == "0.0"
    empty = value_entropy(spark.createDataFrame([], "message string"), "message").collect()
    assert [(r["events"], r["entropy"]) for r in empty] == [(0, 0.0)]
