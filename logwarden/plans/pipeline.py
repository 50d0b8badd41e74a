"""The detection chain as composable stages.

``raw lines -> parse -> normalise -> clean -> window + event features ->
rules + anomaly score -> fused risk -> alerts``.  Every stage is a lazy
DataFrame transformation; the caller decides where to materialise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logwarden import config
from logwarden.operators.features import event_features
from logwarden.operators.normalize import clean_logs, normalize_logs
from logwarden.operators.parse import parse_logs
from logwarden.operators.scoring import analyze_events
from logwarden.operators.alerts import build_alerts
from logwarden.operators.windows import DEFAULT_BUCKET_SECONDS, window_features
from logwarden.sources.logs import read_log_lines


def normalized_lines(lines: DataFrame, as_of=None, value_col: str = "value") -> DataFrame:
    """Raw lines to normalised events (every non-blank line, unparsable ones as UNKNOWN)."""
    clock = config.as_of(as_of)
    return normalize_logs(parse_logs(read_log_lines(lines, value_col), clock, value_col), clock)


def clean_events(lines: DataFrame, as_of=None, value_col: str = "value") -> DataFrame:
    """Raw lines to cleaned events: the event table the detection stages read."""
    return clean_logs(normalized_lines(lines, as_of, value_col))


def featured_events(
    events: DataFrame,
    window: int = config.WINDOW_SECONDS,
    pool_null_ip: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Cleaned events with window features and event flags."""
    return event_features(window_features(events, window, pool_null_ip, bucket_seconds))


def analyzed_events(featured: DataFrame, as_of=None, rules=None) -> DataFrame:
    """Featured events with rule hits, anomaly result, fused scores and the alert flag."""
    return analyze_events(featured, as_of, rules)


def alerts_from_lines(lines: DataFrame, as_of=None) -> DataFrame:
    """The whole batch chain from raw lines to alert records, without a model."""
    clock = config.as_of(as_of)
    return build_alerts(analyzed_events(featured_events(clean_events(lines, clock)), clock))
