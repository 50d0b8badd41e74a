"""Named reports that follow attacks and watch the data itself, each a function of ``(spark, folder)``.

They read the same tables with the same clock as :mod:`logwarden.plans.queries`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import alerts as A
from logwarden.operators import anomaly as M
from logwarden.operators import features as FE
from logwarden.operators import incidents as I
from logwarden.operators import normalize as N
from logwarden.operators import rules as R
from logwarden.operators import stats as ST
from logwarden.operators import windows as W
from logwarden.operators.quantiles import group_quantiles
from logwarden.functions.columns import utc_date
from logwarden.plans import jobs as J
from logwarden.plans import pipeline as PL
from logwarden.plans.queries import AS_OF, DETECT_COLS, _cleaned, _events, _featured, _lines
from logwarden.session import materialize, new_output_dir
from logwarden.sources import logs as SRC
from logwarden.sources import sinks as SK

# Attacks ---------------------------------------------------------------------


def alert_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts grouped into incidents per attacking address or affected host."""
    featured = PL.featured_events(_events(spark, folder, [*DETECT_COLS, "hostname"]))
    alerts = PL.analyzed_events(featured, AS_OF).filter("alert").select(
        "timestamp", "ip", "hostname", "user", "scores.risk_level", F.transform("sigma_alerts", lambda h: h["mitre"]).alias("mitre_tags")
    )
    return I.alert_incidents(materialize(alerts, "alerts"))


def _compromised(events: DataFrame) -> DataFrame:
    """Logins of cleaned events that follow brute force from their address."""
    hits = R.detect_brute_force(W.window_attempts(events))
    logins = events.filter(F.array_contains("tags", "login_success")).select("line_id", "timestamp", "hostname", "ip", "user")
    return I.compromised_logins(logins, hits).select("line_id", "timestamp", "hostname", "ip", "user", "brute_force_hits", "first_hit")


def compromised_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Successful logins from an address that was brute-forcing just before."""
    return _compromised(_events(spark, folder, [*DETECT_COLS, "hostname"]))


def break_in_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """The next privilege escalation on the host of every login that probably got in by brute force."""
    events = _events(spark, folder, [*DETECT_COLS, "hostname"])
    logins = materialize(_compromised(events).drop("brute_force_hits", "first_hit"), "break-ins")
    return I.next_escalations(logins, R.detect_privilege_escalation(events).select("line_id", "timestamp", "hostname", "message"))


def login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Who was logged in on which host, from separate login and logout events."""
    return I.login_sessions(_events(spark, folder, ["line_id", "timestamp", "hostname", "process", "pid", "ip", "message", "tags"]))


# The data itself ---------------------------------------------------------------


def host_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late each host's lines arrive: exact median and 99th percentile in seconds, and lines from the future."""
    cleaned = _cleaned(spark, folder, ["hostname", "received_at", "timestamp", "format"]).filter(F.col("format") != "UNKNOWN")
    delays = materialize(
        cleaned.select("hostname", (F.unix_micros("received_at") - F.unix_micros("timestamp")).alias("delay")), "arrival-delays"
    )
    counts = delays.groupBy("hostname").agg(F.count("*").alias("events"), F.count_if(F.col("delay") < 0).alias("early_events"))
    found = group_quantiles(delays, "hostname", "delay", {"median_delay": 0.5, "p99_delay": 0.99})
    return counts.join(found, "hostname", "left").select(
        "hostname", "events", "early_events", *[(F.col(c) / 1_000_000).alias(c) for c in ("median_delay", "p99_delay")]
    )


def message_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages grouped by what stays when numbers, addresses and ids are taken out."""
    return ST.message_templates(_cleaned(spark, folder, ["message", "tags", "hostname", "timestamp"]))


# Detection with a saved model ------------------------------------------------------


def _model(spark: SparkSession, featured: DataFrame) -> str:
    """The folder of a model trained on all given events and saved as tables."""
    model_dir = new_output_dir(spark, "model")
    J.run_training(FE.feature_matrix(featured).select("line_id", "features"), model_dir)
    return model_dir


def detect_alerts_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of rules and a saved anomaly model, appended to a fresh store."""
    lines, store = _lines(spark, folder), new_output_dir(spark, "alert-store")
    model_dir = _model(spark, materialize(_featured(spark, folder), "featured"))
    J.run_model_detection(lines, model_dir, store, AS_OF)
    return SK.read_model_alerts(spark, store).drop("event_date")


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of events that a saved model flags on each UTC day."""
    featured = materialize(_featured(spark, folder), "featured")
    model = M.load_model(spark, _model(spark, featured))
    return M.score_drift(FE.feature_matrix(featured).select("timestamp", "features"), model)


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The feature that made each flagged event anomalous to a saved model."""
    featured = materialize(_featured(spark, folder), "featured")
    model = M.load_model(spark, _model(spark, featured))
    return M.explain_anomalies(FE.feature_matrix(featured).select("line_id", "features"), model)


# Several sources --------------------------------------------------------------------


def detect_alerts_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rule hits over syslog lines and agent records together, appended to a fresh store."""
    cols = ["event_id", "timestamp", "hostname", "ip", "user", "message", "severity", "tags"]
    lines = _cleaned(spark, folder, ["line_id", *cols[1:]]).withColumnRenamed("line_id", "event_id")
    # Copies of a record are equal, so any of them will do.
    records = N.clean_logs(SRC.read_events_json(J._records(spark, folder).dropDuplicates(["record_id"])))
    records = records.withColumnRenamed("record_id", "event_id").select(cols)
    events = lines.withColumn("source", F.lit("syslog")).unionByName(records.withColumn("source", F.lit("agent")))
    store = new_output_dir(spark, "alert-store")
    J.run_joint_detection(materialize(events, "events"), store)
    return spark.read.parquet(store).drop("run", "event_date")
