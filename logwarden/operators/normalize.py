"""Projecting parsed lines onto the common event schema, and cleaning it.

Address, user and tags are read from the message only; year-less syslog
times get the year of the run's clock.  All steps are column expressions
and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden import config
from logwarden.functions import patterns as P
from logwarden.functions.columns import chosen, fold_case, is_ascii, iso_to_timestamp, null_if_empty, split_ws
from logwarden.sources.logs import EVENT_COLUMNS


def ip_of(message: Column) -> Column:
    """Leftmost IPv4-shaped token of a message (octets unchecked), or NULL."""
    found = F.when(is_ascii(message), F.regexp_extract(message, P.ASCII.ipv4_token, 0)).otherwise(
        F.regexp_extract(message, P.IPV4_TOKEN, 0)
    )
    return null_if_empty(found)


def user_of(message: Column, pattern: str = P.USER_AFTER_KEYWORD) -> Column:
    """The word after the leftmost ``for``/``user``/``by`` (any case), or NULL.

    ``pattern`` may be replaced; its first group is the user.
    """
    general = F.regexp_extract(message, P.java_case_insensitive(pattern), 1)
    if pattern != P.USER_AFTER_KEYWORD:
        return null_if_empty(general)
    ascii_only = F.regexp_extract(message, P.ASCII.user_after_keyword, 1)
    return null_if_empty(F.when(is_ascii(message), ascii_only).otherwise(general))


def tags_of(message: Column, tag_phrases=None, folded: Column | None = None) -> Column:
    """Every tag whose phrases occur in the message, ignoring case, in table order.

    ``folded`` may pass the message already run through :func:`fold_case`.
    """
    tag_phrases = tag_phrases or config.TAG_PHRASES
    if folded is None:
        folded = fold_case(F.coalesce(message, F.lit("")))
    hits = []
    for tag, phrases in tag_phrases:
        found = None
        for phrase in phrases:
            test = F.contains(folded, F.lit(phrase.lower()))
            found = test if found is None else found | test
        hits.append((found, F.lit(tag)))
    return chosen(hits, T.StringType())


def iso_timestamp_text(ts: Column, as_of=None) -> Column:
    """Rewrite a year-less syslog time as ISO text in the clock's year.

    Rules, first match wins: NULL or empty gives the clock's ISO text; text
    containing ``T`` or ``-`` is kept; text of exactly three white-space
    separated parts ``Mmm d hh:mm:ss`` becomes ``YYYY-MM-DDThh:mm:ssZ`` (month
    matched with exact case, ``01`` when unknown, the day padded to two
    digits); anything else is kept.
    """
    clock = config.as_of(as_of)
    parts = split_ws(ts)
    months = F.create_map(*[x for i, m in enumerate(config.MONTHS) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))])

    def iso(month: Column, day: Column, time: Column) -> Column:
        number = F.coalesce(F.try_element_at(months, month), F.lit("01"))
        return F.concat(F.lit(f"{clock.year}-"), number, F.lit("-"), day, F.lit("T"), time, F.lit("Z"))

    day = F.get(parts, 1)
    rewritten = iso(F.get(parts, 0), F.when(F.length(day) < 2, F.lpad(day, 2, "0")).otherwise(day), F.get(parts, 2))
    # Nearly all times are padded alike, and their parts stand at fixed places.
    padded = iso(F.substring(ts, 1, 3), F.replace(F.substring(ts, 5, 2), F.lit(" "), F.lit("0")), F.substring(ts, 8, 8))
    return (
        F.when(ts.isNull() | (ts == F.lit("")), F.lit(clock.iso_text))
        .when(F.contains(ts, F.lit("T")) | F.contains(ts, F.lit("-")), ts)
        .when(ts.rlike(P.PADDED_SYSLOG_TIME), padded)
        .when(F.size(parts) == 3, rewritten)
        .otherwise(ts)
    )


def extract_ips(df: DataFrame, message_col: str = "message", out: str = "ip") -> DataFrame:
    """Add the first IPv4-shaped token of the message."""
    return df.withColumn(out, ip_of(F.col(message_col)))


def extract_users(df: DataFrame, message_col: str = "message", out: str = "user", pattern=None) -> DataFrame:
    """Add the word following the first for/user/by keyword of the message."""
    return df.withColumn(out, user_of(F.col(message_col), pattern or P.USER_AFTER_KEYWORD))


def tag_events(df: DataFrame, message_col: str = "message", out: str = "tags", tag_phrases=None) -> DataFrame:
    """Add the array of matching threat tags (empty, never NULL)."""
    return df.withColumn(out, tags_of(F.col(message_col), tag_phrases))


def normalize_timestamps(df: DataFrame, as_of=None, ts_col: str = "timestamp", out: str = "timestamp_iso") -> DataFrame:
    """Add the ISO rewrite of year-less syslog times."""
    return df.withColumn(out, iso_timestamp_text(F.col(ts_col), as_of))


def normalize_logs(parsed: DataFrame, as_of=None, tag_phrases=None, user_pattern=None) -> DataFrame:
    """Project parsed lines onto the 13-field event schema.

    Missing host and process become ``unknown``, a missing message ``''``,
    severity 6 and label ``INFO``; facility is dropped.  Columns that are not
    part of the parsed record (line id, arrival time) pass through first.
    """
    clock = config.as_of(as_of)
    parsed_cols = {"raw", "format", "timestamp", "hostname", "process", "pid", "message",
                   "facility", "severity", "severity_label", "parsed_at"}
    keep = [c for c in parsed.columns if c not in parsed_cols]
    # The message and its case-folded form are computed once and shared by the extractors.
    staged = parsed.withColumn("message", F.coalesce(F.col("message"), F.lit(""))).withColumn(
        "_folded", fold_case(F.col("message"))
    )
    message = F.col("message")
    fields = {
        "timestamp": iso_timestamp_text(F.col("timestamp"), clock),
        "hostname": F.coalesce(F.col("hostname"), F.lit("unknown")),
        "ip": ip_of(message),
        "user": user_of(message, user_pattern or P.USER_AFTER_KEYWORD),
        "process": F.coalesce(F.col("process"), F.lit("unknown")),
        "pid": F.col("pid"),
        "message": message,
        "severity": F.coalesce(F.col("severity"), F.lit(config.DEFAULT_SEVERITY)).cast("int"),
        "severity_label": F.coalesce(F.col("severity_label"), F.lit(config.DEFAULT_SEVERITY_LABEL)),
        "format": F.coalesce(F.col("format"), F.lit("UNKNOWN")),
        "raw": F.coalesce(F.col("raw"), F.lit("")),
        "parsed_at": F.coalesce(F.col("parsed_at"), F.lit(clock.iso_text)),
        "tags": tags_of(message, tag_phrases, folded=F.col("_folded")),
    }
    return staged.select(*keep, *[fields[c].alias(c) for c in EVENT_COLUMNS])


def clean_logs(events: DataFrame) -> DataFrame:
    """Cast event times, default severity to 6, drop events without time or message.

    ``timestamp`` becomes a TIMESTAMP when its text is an ISO-8601 date-time
    (UTC when it names no zone), else NULL; rows with a NULL timestamp or a
    NULL message are dropped, empty messages stay.
    """
    # A filter is not pushed through a generator.  So the time and the columns that are searched
    # from the line are computed once a row, not again for each use of them in a later filter;
    # the other columns stand beside them, and filters on them and pruning reach the scan.
    searched = [c for c in ("ip", "user", "format", "tags") if c in events.columns]
    once = F.struct(iso_to_timestamp(F.col("timestamp")).alias("timestamp"), *searched)
    others = [c for c in events.columns if c not in ("timestamp", *searched)]
    staged = events.select(*others, F.explode(F.array(once)).alias("_once"))
    fixed = {c: F.col("_once")[c] for c in ("timestamp", *searched)} | {
        "severity": F.coalesce(F.col("severity"), F.lit(config.DEFAULT_SEVERITY)).cast("int")
    }
    staged = staged.select(*[fixed.get(c, F.col(c)).alias(c) for c in events.columns])
    return staged.filter(F.col("message").isNotNull() & F.col("timestamp").isNotNull())
