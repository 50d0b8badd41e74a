"""Audits of what the ingestion keeps and drops: parser coverage and quarantines.

Each is one projection over the raw rows plus, for coverage, one map-side
combined count, so no join back to the input is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden import config
from logwarden.functions.columns import iso_to_timestamp, strip_ws
from logwarden.functions.frames import fenced
from logwarden.operators.normalize import iso_timestamp_text
from logwarden.operators.parse import parse_logs
from logwarden.sources.logs import parse_event_bodies

# Reason of a raw line that yields no event, in the order they are tested.
LINE_REASONS = ["blank", "unparsed", "bad_timestamp"]
# Reason of an agent record that the feature job drops, in test order.
RECORD_REASONS = ["malformed", "no_message", "bad_timestamp"]


def _judged_lines(lines: DataFrame, as_of, value_col: str) -> DataFrame:
    """Every raw row with its stripped form parsed; ``_blank`` marks rows the reader skips."""
    stripped = strip_ws(F.make_valid_utf8(F.col(value_col)))
    staged = lines.withColumn("_orig", F.col(value_col)).withColumn(value_col, stripped)
    parsed = parse_logs(staged, as_of, value_col)
    return parsed.withColumn("_blank", F.length(F.col("raw")) == 0)


def parse_coverage(lines: DataFrame, as_of=None, value_col: str = "value") -> DataFrame:
    """Raw rows per collector, source and parsed format (``BLANK`` for skipped rows)."""
    judged = _judged_lines(lines, as_of, value_col)
    fmt = F.when(F.col("_blank"), F.lit("BLANK")).otherwise(F.col("format"))
    return judged.groupBy("collector", "source", fmt.alias("format")).agg(F.count(F.lit(1)).alias("lines"))


def quarantine_log_lines(lines: DataFrame, as_of=None, value_col: str = "value") -> DataFrame:
    """Raw rows that yield no dated event, with the first reason: blank, unparsed or bad_timestamp.

    The value is returned as received (not stripped); other columns pass through.
    """
    clock = config.as_of(as_of)
    judged = _judged_lines(lines, clock, value_col)
    ts = iso_to_timestamp(iso_timestamp_text(F.col("timestamp"), clock))
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("format") == F.lit("UNKNOWN"), F.lit("unparsed"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
    )
    keep = [c for c in lines.columns if c != value_col]
    return fenced(judged.select(*keep, F.col("_orig").alias(value_col), reason.alias("reason"))).filter(
        F.col("reason").isNotNull()
    )


def rejected_agent_events(records: DataFrame, body_col: str = "body") -> DataFrame:
    """Agent records the feature job drops, with the first reason: malformed, no_message, bad_timestamp.

    Other columns and the body pass through unchanged.
    """
    judged = parse_event_bodies(records, body_col, "_event_")
    reason = (
        F.when(~F.col("_event_is_event"), F.lit("malformed"))
        .when(F.col("_event_message").isNull(), F.lit("no_message"))
        .when(iso_to_timestamp(F.col("_event_timestamp")).isNull(), F.lit("bad_timestamp"))
    )
    return fenced(judged.select(*records.columns, reason.alias("reason"))).filter(F.col("reason").isNotNull())
