"""Named reports over the input tables, each a function of ``(spark, folder)``.

``folder`` holds the input tables as Parquet (``log_lines``, ``agent_events``,
``ip_history``).  Every report runs over the whole tables, with the clock
fixed to ``AS_OF`` so reruns give the same rows, and returns a DataFrame with
the report's columns.  Reports that store data write to a fresh folder under
the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators import alerts as A
from logwarden.operators import features as FE
from logwarden.operators import history as H
from logwarden.operators import normalize as N
from logwarden.operators import parse as PA
from logwarden.operators import rules as R
from logwarden.operators import scoring as S
from logwarden.operators import stats as ST
from logwarden.operators import windows as W
from logwarden.functions.columns import try_bigint
from logwarden.plans import pipeline as PL
from logwarden.session import input_partitions, materialize
from logwarden.sources import logs as SRC

# Clock of the named reports: parse stamps, default times and the syslog year.
AS_OF = "2024-02-01T00:00:00Z"

EVENT_OUT = ["line_id", *SRC.EVENT_COLUMNS]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw collected lines, dealt over as many tasks as the session asks for."""
    return SRC.spread(_table(spark, folder, "log_lines"), "line_id", input_partitions(spark))


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return SRC.read_log_lines(_lines(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return PA.parse_logs(_read_lines(spark, folder), AS_OF)


def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return N.normalize_logs(_parsed(spark, folder), AS_OF)


# Event columns the window reports read, and the detection reports on top of them.
WINDOW_COLS = ["line_id", "ip", "user", "severity", "timestamp"]
DETECT_COLS = [*WINDOW_COLS, "tags", "message"]
WINDOW_FEATURES = frozenset(["attempts_5min", "distinct_users_5min", "avg_severity_5min"])


def _cleaned(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """Cleaned events; with ``cols``, only those columns are normalised at all."""
    normalized = _normalized(spark, folder)
    if cols:
        normalized = normalized.select(*dict.fromkeys([*cols, "timestamp", "message", "severity"]))
    cleaned = N.clean_logs(normalized)
    return cleaned.select(*cols) if cols else cleaned


def _events(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """Cleaned events, computed once and stored, for reports that read them several times."""
    return materialize(_cleaned(spark, folder, cols), "events")


def _featured(spark: SparkSession, folder: str, pool_null_ip: bool = True) -> DataFrame:
    return PL.featured_events(_events(spark, folder, DETECT_COLS), pool_null_ip=pool_null_ip)


def _analyzed(spark: SparkSession, folder: str) -> DataFrame:
    return PL.analyzed_events(_featured(spark, folder), AS_OF)


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records of the whole batch; each report computes only the columns it reads."""
    return A.build_alerts(_analyzed(spark, folder))


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "ip_history")


# Structuring raw lines -----------------------------------------------------


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank raw lines, repaired and stripped."""
    return _read_lines(spark, folder).select("line_id", "received_at", "value")


def parse_rfc3164(spark: SparkSession, folder: str) -> DataFrame:
    """BSD-syslog lines split into fields."""
    return PA.parse_rfc3164(_read_lines(spark, folder)).select(
        "line_id", "priority", "timestamp", "hostname", "process", "pid", "message"
    )


def parse_rfc5424(spark: SparkSession, folder: str) -> DataFrame:
    """Version-1 syslog lines split into fields."""
    return PA.parse_rfc5424(_read_lines(spark, folder)).select(
        "line_id", "priority", "timestamp", "hostname", "process", "pid", "message"
    )


def parse_auth_log(spark: SparkSession, folder: str) -> DataFrame:
    """Priority-less auth.log lines split into fields."""
    return PA.parse_auth_log(_read_lines(spark, folder)).select(
        "line_id", "timestamp", "hostname", "process", "pid", "message", "severity", "severity_label"
    )


def decode_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Facility, severity and label of every line with a priority."""
    parsed = _parsed(spark, folder).filter(F.col("format").isin("RFC5424", "RFC3164"))
    digits = F.regexp_extract(F.col("raw"), r"^<(\p{Nd}+)>", 1)
    with_pri = parsed.select("line_id", try_bigint(digits).alias("priority"))
    return PA.decode_priority(with_pri).select("line_id", "priority", "facility", "severity", "severity_label")


def parse_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank line parsed by the first grammar that matches, or UNKNOWN."""
    return _parsed(spark, folder).select(
        "line_id", "raw", "format", "timestamp", "hostname", "process", "pid", "message",
        "facility", "severity", "severity_label", "parsed_at",
    )


# Normalising and cleaning ---------------------------------------------------


def extract_ips(spark: SparkSession, folder: str) -> DataFrame:
    """First IPv4-shaped token of each message."""
    return N.extract_ips(_parsed(spark, folder)).select("line_id", "message", "ip")


def extract_users(spark: SparkSession, folder: str) -> DataFrame:
    """Word after the first for/user/by of each message."""
    return N.extract_users(_parsed(spark, folder)).select("line_id", "message", "user")


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """ISO rewrite of each parsed timestamp."""
    return N.normalize_timestamps(_parsed(spark, folder), AS_OF).select("line_id", "timestamp", "timestamp_iso")


def tag_events(spark: SparkSession, folder: str) -> DataFrame:
    """Threat tags of each message."""
    return N.tag_events(_parsed(spark, folder)).select("line_id", "message", "tags")


def normalize_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every line projected onto the 13-field event schema."""
    return _normalized(spark, folder).select(*EVENT_OUT)


def clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Events with a valid time and a message."""
    return N.clean_logs(_normalized(spark, folder)).select(*EVENT_OUT)


# Window features and profiles -----------------------------------------------


def window_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Events of the same address in the trailing five minutes."""
    return W.window_attempts(_events(spark, folder, WINDOW_COLS)).select("line_id", "ip", "timestamp", "attempts_5min")


def window_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users of the same address in the trailing five minutes."""
    return W.window_distinct_users(_events(spark, folder, WINDOW_COLS)).select("line_id", "ip", "timestamp", "distinct_users_5min")


def window_avg_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean severity of the same address in the trailing five minutes."""
    return W.window_avg_severity(_events(spark, folder, WINDOW_COLS)).select("line_id", "ip", "timestamp", "avg_severity_5min")


def window_features_unpooled(spark: SparkSession, folder: str) -> DataFrame:
    """Window features where events without an address get NULL features."""
    return W.window_features(_events(spark, folder, WINDOW_COLS), pool_null_ip=False).select(
        "line_id", "ip", "attempts_5min", "distinct_users_5min", "avg_severity_5min"
    )


def approx_window_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of the distinct users per address in the trailing five minutes."""
    return W.approx_window_distinct_users(_events(spark, folder, WINDOW_COLS)).select("line_id", "ip", "distinct_users_5min_approx")


def event_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-event brute-force, privilege, night and address flags and hour of day."""
    return FE.event_features(_cleaned(spark, folder, ["line_id", "ip", "timestamp", "tags"])).select(
        "line_id", "brute_force_flag", "privilege_flag", "hour_of_day", "is_night", "has_ip"
    )


def ip_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address profile of the events."""
    cols = ["ip", "user", "hostname", "severity", "timestamp", "tags"]
    return FE.ip_profiles(FE.event_features(_cleaned(spark, folder, cols)))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The model's nine-number vector of every event."""
    return FE.feature_matrix(_featured(spark, folder)).select("line_id", "features")


# Rules, scores and verdicts ---------------------------------------------------


def _rule_events(spark: SparkSession, folder: str, rule: R.Rule) -> DataFrame:
    """Events with what the rule reads: window features only if it names one."""
    if WINDOW_FEATURES.isdisjoint(rule.inputs):
        return FE.event_features(_cleaned(spark, folder, DETECT_COLS))
    return _featured(spark, folder)


def _detect(spark: SparkSession, folder: str, rule: R.Rule, extra: str) -> DataFrame:
    return R.detect(_rule_events(spark, folder, rule), rule).select("line_id", "timestamp", "ip", "user", extra)


def detect_brute_force(spark: SparkSession, folder: str) -> DataFrame:
    """Brute-force hits (SIGMA-001, T1110)."""
    return _detect(spark, folder, R.BRUTE_FORCE, "attempts_5min")


def detect_privilege_escalation(spark: SparkSession, folder: str) -> DataFrame:
    """Privilege-escalation hits (SIGMA-002, T1548)."""
    return _detect(spark, folder, R.PRIVILEGE_ESCALATION, "message")


def detect_off_hours_login(spark: SparkSession, folder: str) -> DataFrame:
    """Night-time successful logins (SIGMA-003, T1078)."""
    return _detect(spark, folder, R.OFF_HOURS_LOGIN, "hour_of_day")


def detect_password_spraying(spark: SparkSession, folder: str) -> DataFrame:
    """Many users from one address (SIGMA-004, T1110.003)."""
    return _detect(spark, folder, R.PASSWORD_SPRAYING, "distinct_users_5min")


def detect_critical_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity 0 to 2 (SIGMA-005, T1499)."""
    return _detect(spark, folder, R.CRITICAL_SEVERITY, "severity")


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All rule hits of every event, in rule order."""
    return R.apply_rules(_featured(spark, folder)).select("line_id", "sigma_alerts")


def spraying_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses that triggered the spraying rule, with hits and peak distinct users."""
    return A.spraying_sources(R.detect_password_spraying(_featured(spark, folder)))


def night_logins_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Off-hours successful logins per user."""
    return A.night_logins_by_user(R.detect_off_hours_login(_rule_events(spark, folder, R.OFF_HOURS_LOGIN)))


def tag_counts_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Tagged events per host and tag."""
    return A.tag_counts_by_host(_cleaned(spark, folder, ["hostname", "tags"]))


def fuse_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and anomaly scores fused per event (no model)."""
    return S.fuse_scores(R.apply_rules(_featured(spark, folder))).select(
        "line_id", "sigma_score", "ml_score", "final_score"
    )


def classify_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk level of every scored event (no model)."""
    return S.classify_risk(S.fuse_scores(R.apply_rules(_featured(spark, folder)))).select(
        "line_id", "final_score", "risk_level"
    )


def analyze_events(spark: SparkSession, folder: str) -> DataFrame:
    """Full verdict of every event (no model)."""
    return _analyzed(spark, folder).select("line_id", "analyzed_at", "sigma_alerts", "ml_result", "scores", "alert")


# Alerts and dashboard -----------------------------------------------------------


def build_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert records of every alerting event."""
    return A.build_alerts(_analyzed(spark, folder))


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Live feed: the 20 newest alerts."""
    return A.recent_alerts(_alerts(spark, folder))


def recent_alerts_by_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Live feed of the 20 newest CRITICAL alerts."""
    return A.recent_alerts(_alerts(spark, folder), risk="CRITICAL")


def alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts in total and per risk level."""
    return A.alert_counts(_alerts(spark, folder))


def top_alert_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 addresses by alerts."""
    return A.top_alert_ips(_alerts(spark, folder))


def top_alert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 users by alerts."""
    return A.top_alert_users(_alerts(spark, folder))


def mitre_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each MITRE technique among alerts."""
    return A.mitre_coverage(_alerts(spark, folder))


def brute_force_ip_alert_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 addresses by brute-force (T1110) alerts."""
    return A.brute_force_ip_alert_counts(_alerts(spark, folder))


def daily_alert_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per UTC day and risk level."""
    return A.daily_alert_trend(_alerts(spark, folder))


def host_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per host and risk level with first and last alert time."""
    featured = PL.featured_events(_events(spark, folder, [*DETECT_COLS, "hostname"]))
    return A.host_alert_summary(PL.analyzed_events(featured, AS_OF))


def alert_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard statistics in one row."""
    return A.alert_statistics(materialize(_alerts(spark, folder), "alerts"))


# History and frequency statistics ------------------------------------------------


def update_brute_force_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime brute-force counters after this batch."""
    return H.update_brute_force_counts(_history(spark, folder), _cleaned(spark, folder, ["ip", "tags"]))


def lookup_brute_force_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored brute-force counter of every address seen in the batch."""
    return H.lookup_brute_force_counts(_history(spark, folder), _cleaned(spark, folder, ["ip"]))


def recent_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's last 100 event times after this batch."""
    return H.recent_event_times(_history(spark, folder), _cleaned(spark, folder, ["line_id", "ip", "timestamp"]))


def event_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Count, first and last retained event time per address."""
    events = _events(spark, folder, ["line_id", "ip", "timestamp"])
    return H.event_frequency(H.recent_event_times(_history(spark, folder), events), events)


def enrich_with_history(spark: SparkSession, folder: str) -> DataFrame:
    """Counter and retained-list length of each event's address just before it."""
    return H.enrich_with_history(_history(spark, folder), _events(spark, folder, ["line_id", "ip", "timestamp", "tags"])).select(
        "line_id", "ip", "brute_force_store_count", "total_events_seen"
    )


def value_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy of message values per address."""
    return ST.value_entropy(_cleaned(spark, folder, ["ip", "message"]), "message", ["ip"])


def process_entropy_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy of process names per host."""
    return ST.value_entropy(_cleaned(spark, folder, ["hostname", "process"]), "process", ["hostname"])


def value_rarity(spark: SparkSession, folder: str) -> DataFrame:
    """Rarity of each user value among all events."""
    return ST.value_rarity(_events(spark, folder, ["user"]), "user")
