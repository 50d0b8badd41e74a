"""DuckDB statements of the named reports, over views named after the input tables.

They restate each report in plain SQL (window frames, DISTINCT window
aggregates, group-bys), so the tests can compare the Spark plans, which are
shaped for skew and scale, with the direct definition.  The grammar patterns
are shared with the engine; the parsing itself is checked separately against
a Python statement of the grammars.
"""

from __future__ import annotations

from logwarden import config
from logwarden.functions import patterns as P


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _tag_list(message: str) -> str:
    items = []
    for tag, phrases in config.TAG_PHRASES:
        pattern = "(?i)" + P.phrase_alternation(phrases)
        items.append(f"CASE WHEN regexp_matches({message}, {_q(pattern)}) THEN '{tag}' END")
    return f"list_filter([{', '.join(items)}], lambda x: x IS NOT NULL)"


def _field(name: str) -> str:
    grammars = [("RFC5424", P.RFC5424, P.RFC5424_GROUPS), ("RFC3164", P.RFC3164, P.RFC3164_GROUPS), ("AUTH_LOG", P.AUTH_LOG, P.AUTH_LOG_GROUPS)]
    arms = [f"WHEN '{fmt}' THEN regexp_extract(v, {_q(pat)}, {groups[name]})" for fmt, pat, groups in grammars if name in groups]
    return f"CASE format {' '.join(arms)} END"


_MONTH_CASE = "CASE parts[1] " + " ".join(f"WHEN '{m}' THEN '{i + 1:02d}'" for i, m in enumerate(config.MONTHS)) + " ELSE '01' END"
_LABELS = "[" + ", ".join(f"'{x}'" for x in config.SEVERITY_LABELS) + "]"

# Raw lines, stripped, non-blank ones parsed by the first matching grammar and
# normalised; then cleaned events with window features, flags and rule hits.
EVENTS_CTE = f"""
stripped AS (
  SELECT line_id, received_at, collector, source, value,
         regexp_replace(value, {_q('^' + P.WS + '+|' + P.WS + '+$')}, '', 'g') AS v
  FROM log_lines
),
kept AS (SELECT * FROM stripped WHERE length(v) > 0),
formatted AS (
  SELECT *, CASE WHEN regexp_matches(v, {_q(P.RFC5424)}) THEN 'RFC5424'
                 WHEN regexp_matches(v, {_q(P.RFC3164)}) THEN 'RFC3164'
                 WHEN regexp_matches(v, {_q(P.AUTH_LOG)}) THEN 'AUTH_LOG'
                 ELSE 'UNKNOWN' END AS format
  FROM kept
),
fields AS (
  SELECT line_id, received_at, collector, source, v AS raw, format,
         {_field('timestamp')} AS ts_text, {_field('hostname')} AS hostname, {_field('process')} AS process,
         nullif({_field('pid')}, '') AS pid, {_field('message')} AS message,
         TRY_CAST({_field('priority')} AS BIGINT) AS priority
  FROM formatted
),
parsed AS (
  SELECT *, priority >> 3 AS facility,
         CASE WHEN format = 'AUTH_LOG' THEN 6 ELSE CAST(priority & 7 AS INTEGER) END AS sev,
         CASE WHEN format = 'AUTH_LOG' THEN 'INFO' WHEN format = 'UNKNOWN' THEN 'UNKNOWN'
              ELSE {_LABELS}[CAST(priority & 7 AS INTEGER) + 1] END AS label,
         '2024-02-01T00:00:00' AS parsed_at,
         list_filter(regexp_split_to_array(coalesce(ts_text, ''), {_q(P.WS + '+')}), lambda x: x <> '') AS parts
  FROM fields
),
normalized AS (
  SELECT line_id, received_at, collector, source,
         CASE WHEN ts_text IS NULL OR ts_text = '' THEN '2024-02-01T00:00:00'
              WHEN contains(ts_text, 'T') OR contains(ts_text, '-') THEN ts_text
              WHEN len(parts) = 3 THEN '2024-' || {_MONTH_CASE} || '-'
                   || CASE WHEN length(parts[2]) < 2 THEN lpad(parts[2], 2, '0') ELSE parts[2] END
                   || 'T' || parts[3] || 'Z'
              ELSE ts_text END AS timestamp,
         coalesce(hostname, 'unknown') AS hostname,
         nullif(regexp_extract(coalesce(message, ''), {_q(P.IPV4_TOKEN_RE2)}, 1), '') AS ip,
         nullif(regexp_extract(coalesce(message, ''), {_q('(?i)' + P.USER_AFTER_KEYWORD)}, 1), '') AS "user",
         coalesce(process, 'unknown') AS process, pid, coalesce(message, '') AS message,
         coalesce(sev, 6) AS severity, coalesce(label, 'INFO') AS severity_label, format, raw, parsed_at,
         {_tag_list("coalesce(message, '')")} AS tags
  FROM parsed
),
events AS (
  SELECT * REPLACE (
           timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(timestamp, {_q(P.ISO_HAS_ZONE)}) THEN timestamp
                                         ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) AS timestamp)
  FROM normalized
  WHERE regexp_matches(timestamp, {_q(P.ISO_DATETIME)})
),
cleaned AS (SELECT * FROM events WHERE timestamp IS NOT NULL AND message IS NOT NULL),
windowed AS (
  SELECT *,
         count(*) OVER w AS attempts_5min,
         count(DISTINCT "user") OVER w AS distinct_users_5min,
         avg(severity) OVER w AS avg_severity_5min,
         CASE WHEN list_contains(tags, 'brute_force') THEN 1 ELSE 0 END AS brute_force_flag,
         CASE WHEN list_contains(tags, 'privilege_esc') THEN 1 ELSE 0 END AS privilege_flag,
         CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
         CASE WHEN hour(timestamp) >= 22 OR hour(timestamp) <= 6 THEN 1 ELSE 0 END AS is_night,
         CASE WHEN ip IS NOT NULL THEN 1 ELSE 0 END AS has_ip
  FROM cleaned
  WINDOW w AS (PARTITION BY ip ORDER BY CAST(floor(epoch(timestamp)) AS BIGINT) RANGE BETWEEN 300 PRECEDING AND CURRENT ROW)
),
hits AS (
  SELECT *, list_filter([
           CASE WHEN list_contains(tags, 'brute_force') AND attempts_5min >= 5 THEN {{'rule_id': 'SIGMA-001', 'severity': 'HIGH', 'mitre': 'T1110'}} END,
           CASE WHEN list_contains(tags, 'privilege_esc') THEN {{'rule_id': 'SIGMA-002', 'severity': 'CRITICAL', 'mitre': 'T1548'}} END,
           CASE WHEN is_night = 1 AND list_contains(tags, 'login_success') THEN {{'rule_id': 'SIGMA-003', 'severity': 'MEDIUM', 'mitre': 'T1078'}} END,
           CASE WHEN distinct_users_5min >= 3 THEN {{'rule_id': 'SIGMA-004', 'severity': 'HIGH', 'mitre': 'T1110.003'}} END,
           CASE WHEN severity <= 2 THEN {{'rule_id': 'SIGMA-005', 'severity': 'CRITICAL', 'mitre': 'T1499'}} END
         ], lambda x: x IS NOT NULL) AS hit_list
  FROM windowed
),
scored AS (
  SELECT *,
         coalesce(list_max(list_transform(hit_list, lambda h: CASE h.severity WHEN 'CRITICAL' THEN 1.0 WHEN 'HIGH' THEN 0.75
                                                                    WHEN 'MEDIUM' THEN 0.5 ELSE 0.25 END)), 0.0) AS sigma_raw
  FROM hits
),
fused AS (
  SELECT *, floor((0.6 * sigma_raw + 0.4 * 0.5) * 10000 + 0.5) / 10000 AS final_score FROM scored
),
alerts AS (
  SELECT line_id, timestamp, ip, "user", message,
         CASE WHEN final_score >= 0.8 THEN 'CRITICAL' WHEN final_score >= 0.6 THEN 'HIGH'
              WHEN final_score >= 0.4 THEN 'MEDIUM' WHEN final_score >= 0.2 THEN 'LOW' ELSE 'INFO' END AS risk_level,
         final_score, list_transform(hit_list, lambda h: h.mitre) AS mitre_tags
  FROM fused WHERE final_score >= 0.4
)
"""


def _with(select: str) -> str:
    return "WITH " + EVENTS_CTE.strip() + "\n" + select.strip()


def _top(source: str, key: str, where: str = "TRUE") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, {key} ASC) AS INTEGER) AS rank, {key}, alerts
FROM (SELECT {key}, count(*) AS alerts FROM {source} WHERE {key} IS NOT NULL AND {where} GROUP BY {key})
ORDER BY alerts DESC, {key} ASC LIMIT 10
"""


READ_LOG_LINES_SQL = "SELECT line_id, timezone('UTC', received_at) AS received_at, v AS value FROM (WITH " + EVENTS_CTE.strip().split("kept AS")[0].rstrip().rstrip(",") + " SELECT * FROM stripped) WHERE length(v) > 0"
CLEAN_LOGS_SQL = _with(
    'SELECT line_id, timestamp, hostname, ip, "user", process, pid, message, severity, severity_label, format, raw, parsed_at, tags FROM cleaned'
)
NORMALIZE_LOGS_SQL = _with(
    'SELECT line_id, timestamp, hostname, ip, "user", process, pid, message, severity, severity_label, format, raw, parsed_at, tags FROM normalized'
)
PARSE_LOGS_SQL = _with(
    "SELECT line_id, raw, format, ts_text AS timestamp, hostname, process, pid, message, facility, sev AS severity, label AS severity_label, parsed_at FROM parsed"
)
WINDOW_ATTEMPTS_SQL = _with("SELECT line_id, ip, timestamp, attempts_5min FROM windowed")
WINDOW_DISTINCT_USERS_SQL = _with("SELECT line_id, ip, timestamp, distinct_users_5min FROM windowed")
WINDOW_AVG_SEVERITY_SQL = _with("SELECT line_id, ip, timestamp, avg_severity_5min FROM windowed")
EVENT_FEATURES_SQL = _with("SELECT line_id, brute_force_flag, privilege_flag, hour_of_day, is_night, has_ip FROM windowed")
IP_PROFILES_SQL = _with("""
SELECT ip, count(*) AS total_events, CAST(sum(brute_force_flag) AS BIGINT) AS brute_force_count,
       CAST(sum(privilege_flag) AS BIGINT) AS privilege_count, avg(severity) AS avg_severity,
       max(timestamp) AS last_seen, min(timestamp) AS first_seen,
       coalesce(list_sort(list_distinct(list("user"))), []) AS users_seen,
       coalesce(list_sort(list_distinct(list(hostname))), []) AS hosts_seen
FROM windowed GROUP BY ip
""")
DETECT_BRUTE_FORCE_SQL = _with(
    "SELECT line_id, timestamp, ip, \"user\", attempts_5min FROM windowed WHERE list_contains(tags, 'brute_force') AND attempts_5min >= 5"
)
DETECT_PRIVILEGE_ESCALATION_SQL = _with(
    "SELECT line_id, timestamp, ip, \"user\", message FROM windowed WHERE list_contains(tags, 'privilege_esc')"
)
DETECT_OFF_HOURS_LOGIN_SQL = _with(
    "SELECT line_id, timestamp, ip, \"user\", hour_of_day FROM windowed WHERE is_night = 1 AND list_contains(tags, 'login_success')"
)
DETECT_PASSWORD_SPRAYING_SQL = _with(
    'SELECT line_id, timestamp, ip, "user", distinct_users_5min FROM windowed WHERE distinct_users_5min >= 3'
)
DETECT_CRITICAL_SEVERITY_SQL = _with('SELECT line_id, timestamp, ip, "user", severity FROM windowed WHERE severity <= 2')
FUSE_SCORES_SQL = _with("SELECT line_id, sigma_raw AS sigma_score, 0.5 AS ml_score, final_score FROM fused")
BUILD_ALERTS_SQL = _with("SELECT * FROM alerts")
ALERT_COUNTS_SQL = _with("""
SELECT count(*) AS total, count(*) FILTER (WHERE risk_level = 'CRITICAL') AS critical,
       count(*) FILTER (WHERE risk_level = 'HIGH') AS high, count(*) FILTER (WHERE risk_level = 'MEDIUM') AS medium,
       count(*) FILTER (WHERE risk_level = 'LOW') AS low
FROM alerts
""")
TOP_ALERT_IPS_SQL = _with(_top("alerts", "ip"))
TOP_ALERT_USERS_SQL = _with(_top("alerts", '"user"'))
BRUTE_FORCE_IP_ALERT_COUNTS_SQL = _with(_top("alerts", "ip", "list_contains(mitre_tags, 'T1110')"))
MITRE_COVERAGE_SQL = _with(
    "SELECT mitre, count(*) AS occurrences FROM (SELECT unnest(list_distinct(mitre_tags)) AS mitre FROM alerts) GROUP BY mitre"
)
DAILY_ALERT_TREND_SQL = _with(
    "SELECT CAST(timestamp AS DATE) AS event_date, risk_level, count(*) AS alerts FROM alerts GROUP BY ALL"
)
HOST_ALERT_SUMMARY_SQL = _with("""
SELECT f.hostname, a.risk_level, count(*) AS alerts, min(a.timestamp) AS first_alert, max(a.timestamp) AS last_alert
FROM alerts a JOIN cleaned f ON a.line_id = f.line_id
GROUP BY ALL
""")
SPRAYING_SOURCES_SQL = _with("""
SELECT ip, count(*) AS spray_hits, min(timestamp) AS first_hit, max(timestamp) AS last_hit,
       max(distinct_users_5min) AS peak_distinct_users
FROM windowed WHERE distinct_users_5min >= 3 AND ip IS NOT NULL GROUP BY ip
""")
NIGHT_LOGINS_BY_USER_SQL = _with("""
SELECT "user", count(*) AS night_logins, count(DISTINCT ip) AS distinct_ips, max(timestamp) AS last_login
FROM windowed WHERE is_night = 1 AND list_contains(tags, 'login_success') AND "user" IS NOT NULL GROUP BY "user"
""")
TAG_COUNTS_BY_HOST_SQL = _with(
    "SELECT hostname, tag, count(*) AS events FROM (SELECT hostname, unnest(list_distinct(tags)) AS tag FROM cleaned) GROUP BY ALL"
)
VALUE_ENTROPY_SQL = _with("""
SELECT ip, CAST(sum(c) AS BIGINT) AS events,
       floor(greatest(0.0, -sum((c / n) * log2(c / n))) * 10000 + 0.5) / 10000 AS entropy
FROM (SELECT ip, c, sum(c) OVER (PARTITION BY ip) AS n
      FROM (SELECT ip, message, count(*) AS c FROM cleaned GROUP BY ip, message))
GROUP BY ip
""")
PROCESS_ENTROPY_BY_HOST_SQL = _with("""
SELECT hostname, CAST(sum(c) AS BIGINT) AS events,
       floor(greatest(0.0, -sum((c / n) * log2(c / n))) * 10000 + 0.5) / 10000 AS entropy
FROM (SELECT hostname, c, sum(c) OVER (PARTITION BY hostname) AS n
      FROM (SELECT hostname, process, count(*) AS c FROM cleaned GROUP BY hostname, process))
GROUP BY hostname
""")
VALUE_RARITY_SQL = _with("""
SELECT "user", count(*) AS events,
       floor((1 - count(*) / (SELECT count(*) FROM cleaned)) * 10000 + 0.5) / 10000 AS rarity
FROM cleaned GROUP BY "user"
""")
UPDATE_BRUTE_FORCE_COUNTS_SQL = _with("""
SELECT coalesce(h.ip, b.ip) AS ip, CAST(coalesce(h.brute_force_count, 0) + coalesce(b.n, 0) AS BIGINT) AS brute_force_count
FROM (SELECT ip, brute_force_count FROM ip_history WHERE brute_force_count IS NOT NULL) h
FULL JOIN (SELECT ip, count(*) AS n FROM cleaned WHERE ip IS NOT NULL AND list_contains(tags, 'brute_force') GROUP BY ip) b
ON h.ip = b.ip
""")
LOOKUP_BRUTE_FORCE_COUNTS_SQL = _with("""
SELECT e.ip, CAST(coalesce(h.brute_force_count, 0) AS BIGINT) AS brute_force_count
FROM (SELECT DISTINCT ip FROM cleaned WHERE ip IS NOT NULL) e LEFT JOIN ip_history h ON e.ip = h.ip
""")
RECENT_EVENT_TIMES_SQL = _with("""
SELECT coalesce(h.ip, b.ip) AS ip,
       (coalesce(list_transform(h.event_times, lambda t: timezone('UTC', t)), CAST([] AS TIMESTAMP[]))
        || coalesce(b.times, CAST([] AS TIMESTAMP[])))[-100:] AS event_times
FROM (SELECT ip, event_times FROM ip_history WHERE event_times IS NOT NULL) h
FULL JOIN (SELECT ip, list(timestamp ORDER BY timestamp, line_id) AS times FROM cleaned WHERE ip IS NOT NULL GROUP BY ip) b
ON h.ip = b.ip
""")
EVENT_FREQUENCY_SQL = (
    "SELECT ip, CAST(len(event_times) AS BIGINT) AS total_events, event_times[1] AS first_seen, "
    "event_times[-1] AS last_seen FROM (" + RECENT_EVENT_TIMES_SQL + ")"
)
STANDARDIZE_FEATURES_SQL = _with(" UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS feature_index, '{name}' AS feature, avg(CAST({name} AS DOUBLE)) AS mean, "
    f"CASE WHEN coalesce(stddev_pop(CAST({name} AS DOUBLE)), 0) = 0 THEN 1.0 ELSE stddev_pop(CAST({name} AS DOUBLE)) END AS scale "
    f"FROM windowed"
    for i, name in enumerate(config.FEATURE_NAMES)
))
PARSE_COVERAGE_SQL = "WITH " + EVENTS_CTE.strip().split("normalized AS")[0].rstrip().rstrip(",") + """
SELECT s.collector, s.source, coalesce(p.format, 'BLANK') AS format, count(*) AS lines
FROM stripped s LEFT JOIN parsed p ON s.line_id = p.line_id
GROUP BY ALL
"""


QUARANTINE_LOG_LINES_SQL = _with("""
SELECT line_id, received_at, value, reason FROM (
  SELECT s.line_id, timezone('UTC', s.received_at) AS received_at, s.value,
         CASE WHEN length(s.v) = 0 THEN 'blank'
              WHEN p.format = 'UNKNOWN' THEN 'unparsed'
              WHEN c.line_id IS NULL THEN 'bad_timestamp' END AS reason
  FROM stripped s LEFT JOIN parsed p ON s.line_id = p.line_id LEFT JOIN cleaned c ON s.line_id = c.line_id
) WHERE reason IS NOT NULL
""")
DECODE_PRIORITY_SQL = _with(f"""
SELECT line_id, priority, priority >> 3 AS facility, CAST(priority & 7 AS INTEGER) AS severity,
       {_LABELS}[CAST(priority & 7 AS INTEGER) + 1] AS severity_label
FROM (SELECT line_id, TRY_CAST(regexp_extract(raw, '^<([0-9]+)>', 1) AS BIGINT) AS priority
      FROM parsed WHERE format IN ('RFC5424', 'RFC3164'))
""")


def statements() -> dict[str, str]:
    """Report name to DuckDB statement, for the reports SQL can state."""
    return {
        "read_log_lines": READ_LOG_LINES_SQL,
        "parse_logs": PARSE_LOGS_SQL,
        "normalize_logs": NORMALIZE_LOGS_SQL,
        "clean_logs": CLEAN_LOGS_SQL,
        "parse_coverage": PARSE_COVERAGE_SQL,
        "quarantine_log_lines": QUARANTINE_LOG_LINES_SQL,
        "decode_priority": DECODE_PRIORITY_SQL,
        "window_attempts": WINDOW_ATTEMPTS_SQL,
        "window_distinct_users": WINDOW_DISTINCT_USERS_SQL,
        "window_avg_severity": WINDOW_AVG_SEVERITY_SQL,
        "event_features": EVENT_FEATURES_SQL,
        "ip_profiles": IP_PROFILES_SQL,
        "detect_brute_force": DETECT_BRUTE_FORCE_SQL,
        "detect_privilege_escalation": DETECT_PRIVILEGE_ESCALATION_SQL,
        "detect_off_hours_login": DETECT_OFF_HOURS_LOGIN_SQL,
        "detect_password_spraying": DETECT_PASSWORD_SPRAYING_SQL,
        "detect_critical_severity": DETECT_CRITICAL_SEVERITY_SQL,
        "fuse_scores": FUSE_SCORES_SQL,
        "build_alerts": BUILD_ALERTS_SQL,
        "alert_counts": ALERT_COUNTS_SQL,
        "top_alert_ips": TOP_ALERT_IPS_SQL,
        "top_alert_users": TOP_ALERT_USERS_SQL,
        "brute_force_ip_alert_counts": BRUTE_FORCE_IP_ALERT_COUNTS_SQL,
        "mitre_coverage": MITRE_COVERAGE_SQL,
        "daily_alert_trend": DAILY_ALERT_TREND_SQL,
        "host_alert_summary": HOST_ALERT_SUMMARY_SQL,
        "spraying_sources": SPRAYING_SOURCES_SQL,
        "night_logins_by_user": NIGHT_LOGINS_BY_USER_SQL,
        "tag_counts_by_host": TAG_COUNTS_BY_HOST_SQL,
        "value_entropy": VALUE_ENTROPY_SQL,
        "process_entropy_by_host": PROCESS_ENTROPY_BY_HOST_SQL,
        "value_rarity": VALUE_RARITY_SQL,
        "update_brute_force_counts": UPDATE_BRUTE_FORCE_COUNTS_SQL,
        "recent_event_times": RECENT_EVENT_TIMES_SQL,
        "event_frequency": EVENT_FREQUENCY_SQL,
        "standardize_features": STANDARDIZE_FEATURES_SQL,
        "lookup_brute_force_counts": LOOKUP_BRUTE_FORCE_COUNTS_SQL,
    }
