"""Fixed vocabularies and defaults of the detection engine.

Everything a detection result depends on lives here as plain data, so a
deployment can override it by passing its own values to the operators.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Syslog severity names by numeric severity 0..7 (RFC 5424, section 6.2.1).
SEVERITY_LABELS = [
    "EMERGENCY",
    "ALERT",
    "CRITICAL",
    "ERROR",
    "WARNING",
    "NOTICE",
    "INFO",
    "DEBUG",
]

# Severity given to lines whose grammar carries no priority.
DEFAULT_SEVERITY = 6
DEFAULT_SEVERITY_LABEL = "INFO"

# Threat tags in output order, each with the phrases that set it.  A phrase is
# a plain substring of the message, compared without regard to letter case.
TAG_PHRASES = [
    ("brute_force", ["failed password", "authentication failure", "invalid user"]),
    ("privilege_esc", ["sudo", "su root", "su -"]),
    ("login_success", ["accepted password", "session opened"]),
    ("logout", ["session closed", "logged out"]),
    ("port_scan", ["port scan", "nmap"]),
    ("malware", ["malware", "trojan", "virus", "ransomware"]),
]

# English month abbreviations of year-less syslog times, matched with exact case.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Length of the trailing per-address feature window, in whole seconds.
WINDOW_SECONDS = 300

# Hours counted as night: from NIGHT_START_HOUR to 23 and from 0 to NIGHT_END_HOUR.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6

# Number of recent event times kept per address in the history table.
HISTORY_LENGTH = 100

# Model features, in vector order.
FEATURE_NAMES = [
    "severity",
    "attempts_5min",
    "distinct_users_5min",
    "avg_severity_5min",
    "brute_force_flag",
    "privilege_flag",
    "hour_of_day",
    "is_night",
    "has_ip",
]

# Weight of a rule hit by its severity; any other severity weighs LOW_WEIGHT.
SEVERITY_WEIGHTS = {"CRITICAL": 1.0, "HIGH": 0.75, "MEDIUM": 0.5, "LOW": 0.25}
LOW_WEIGHT = 0.25

# Share of the rule score and of the model score in the final score.
SIGMA_SHARE = 0.6
ML_SHARE = 0.4

# Risk levels with their lower score bounds, highest first; below the last is INFO.
RISK_LEVELS = [("CRITICAL", 0.8), ("HIGH", 0.6), ("MEDIUM", 0.4), ("LOW", 0.2)]
BELOW_RISK_LEVEL = "INFO"

# An event raises an alert from this final score on.
ALERT_THRESHOLD = 0.4

# Isolation forest defaults.
FOREST_TREES = 100
FOREST_SAMPLE = 256
FOREST_CONTAMINATION = 0.05
FOREST_SEED = 42

# Result sizes of the dashboard queries.
FEED_LIMIT = 20
REPORT_ALERT_LIMIT = 1000
TOP_K = 10


@dataclass(frozen=True)
class AsOf:
    """The single clock reading a run uses for parse stamps, default times and the year."""

    moment: _dt.datetime

    @property
    def iso_text(self) -> str:
        """Naive ISO text, the form used for ``parsed_at`` and missing times."""
        return self.moment.astimezone(_dt.timezone.utc).replace(tzinfo=None).isoformat()

    @property
    def year(self) -> int:
        return self.moment.astimezone(_dt.timezone.utc).year


def as_of(value: str | _dt.datetime | AsOf | None = None) -> AsOf:
    """Resolve a run's clock: an ISO string, a datetime, or the current UTC time."""
    if isinstance(value, AsOf):
        return value
    if value is None:
        return AsOf(_dt.datetime.now(_dt.timezone.utc).replace(microsecond=0))
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return AsOf(value)
