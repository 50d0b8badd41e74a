"""Structuring raw syslog lines into columns.

Three grammars are recognised, anchored at the first character of the
stripped line: RFC 5424 (``<pri>1 time host app procid msgid sd msg``),
RFC 3164 (``<pri>Mmm dd hh:mm:ss host proc[pid]: msg``) and auth.log (the
same without ``<pri>``).  Everything runs as native column expressions in one
projection, so parsing is a narrow, codegen'd map over the scan.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden import config
from logwarden.functions import patterns as P
from logwarden.functions.columns import is_ascii, null_if_empty, try_bigint
from logwarden.functions.frames import fenced

PARSED_FIELDS = ["timestamp", "hostname", "process", "pid", "message"]


def _single_grammar(lines: DataFrame, key: str, value_col: str) -> DataFrame:
    """The lines of one grammar with its fields, by one regex evaluation per line."""
    keep = [c for c in lines.columns if c != value_col]
    escaped, fields = _split_fields(F.col(value_col), key)
    # Behind the fence, neither the filter nor the single fields match the line again.
    staged = fenced(lines.select(*keep, escaped.alias("_esc"), fields.alias("_f"))).filter(F.size("_f") > 1)
    names = [name for name in _FIELD_ORDER if name in _ALT_NAMES[key][1]]
    found = {name: _field(name) for name in names}
    if "priority" in found:
        found["priority"] = try_bigint(found["priority"])
    return staged.select(*keep, *[column.alias(name) for name, column in found.items()])


def parse_rfc3164(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows of BSD-syslog lines split into priority, timestamp, host, process, pid, message.

    Lines of other grammars are dropped.  ``priority`` is NULL when its digits
    exceed the 64-bit range; ``pid`` is NULL without a bracketed pid.
    """
    return _single_grammar(lines, "b", value_col)


def parse_rfc5424(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows of version-1 syslog lines split into priority, timestamp, host, app, procid, message.

    App name becomes ``process`` and process id ``pid``; ``-`` placeholders
    stay literal.  The message id and the first structured-data block are
    dropped; later blocks begin the message.
    """
    return _single_grammar(lines, "a", value_col)


def parse_auth_log(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows of priority-less auth.log lines; severity is always 6, ``INFO``."""
    return _single_grammar(lines, "c", value_col).withColumns(
        {
            "severity": F.lit(config.DEFAULT_SEVERITY).cast("int"),
            "severity_label": F.lit(config.DEFAULT_SEVERITY_LABEL),
        }
    )


def severity_label(severity: Column, labels: list[str] | None = None) -> Column:
    """Name of a numeric severity 0..7."""
    labels = labels or config.SEVERITY_LABELS
    return F.try_element_at(F.array(*[F.lit(x) for x in labels]), severity + 1)


def priority_parts(priority: Column) -> dict[str, Column]:
    """Facility (priority div 8), severity (priority mod 8) and its label; no range check."""
    severity = priority.bitwiseAND(F.lit(7)).cast("int")
    return {
        "facility": F.shiftright(priority, 3),
        "severity": severity,
        "severity_label": severity_label(severity),
    }


def decode_priority(df: DataFrame, priority_col: str = "priority") -> DataFrame:
    """Add facility, severity and severity label from a 64-bit syslog priority."""
    return df.withColumns(priority_parts(F.col(priority_col)))


# One alternation over the three grammars, tried in precedence order.  A trailing
# any-character run swallows text after a line feed, which the single-grammar
# patterns simply leave unmatched.
def _capturing(pattern: str, groups: set[int]) -> str:
    """The pattern with only the given ones of its numbered groups; the others become non-capturing."""
    out, idx, i = [], 0, 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            out.append(pattern[i : i + 2])
            i += 2
            continue
        if ch == "[":
            j = i + 1
            if j < len(pattern) and pattern[j] == "^":
                j += 1
            if j < len(pattern) and pattern[j] == "]":
                j += 1
            while pattern[j] != "]":
                j += 2 if pattern[j] == "\\" else 1
            out.append(pattern[i : j + 1])
            i = j + 1
            continue
        if ch == "(" and not pattern.startswith("(?", i):
            idx += 1
            out.append("(" if idx in groups else "(?:")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


_ALT_NAMES = {
    "a": (P.RFC5424, P.RFC5424_GROUPS),
    "b": (P.RFC3164, P.RFC3164_GROUPS),
    "c": (P.AUTH_LOG, P.AUTH_LOG_GROUPS),
}


def _alternation(grammar: P.Grammar, keys: str) -> str:
    parts = {"a": grammar.rfc5424, "b": grammar.rfc3164, "c": grammar.auth_log}
    return "^(?:" + "|".join(
        _capturing(parts[key][1:], set(_ALT_NAMES[key][1].values())) for key in keys
    ) + r")[\s\S]*$"


_FIELD_ORDER = ["priority", *PARSED_FIELDS]
# Separator of the extracted fields.  Lines holding it, or the escape
# character, are first escaped: ESC becomes ESC+\u0003 and SEP becomes
# ESC+\u0002.  All four characters are neither white space, word characters
# nor digits, so the grammars split an escaped line exactly where they split
# the original, and a field never ends inside an escape pair.
_SEP = "\u0000"
_ESC = "\u0001"
_NAMES = ["RFC5424", "RFC3164", "AUTH_LOG"]


def _escape(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit(_ESC), F.lit(_ESC + "\u0003")), F.lit(_SEP), F.lit(_ESC + "\u0002"))


def _unescape(value: Column) -> Column:
    return F.replace(F.replace(value, F.lit(_ESC + "\u0002"), F.lit(_SEP)), F.lit(_ESC + "\u0003"), F.lit(_ESC))


def _split_fields(value: Column, keys: str) -> tuple[Column, Column]:
    """Whether the line had to be escaped, and an empty text followed by the line's fields.

    These are the priorities of the first and of the second grammar, of which at
    most one is not empty, and ``PARSED_FIELDS``.  If none of the given grammars
    matches, the line itself is the only element.
    """
    needs_escape = F.contains(value, F.lit(_SEP)) | F.contains(value, F.lit(_ESC))
    source = F.when(needs_escape, _escape(value)).otherwise(value)
    # The groups stand in field order, so they are numbered through: no line needs names looked up.
    number = count(1)
    groups = {(key, f): f"${next(number)}" for key in keys for f in _FIELD_ORDER if f in _ALT_NAMES[key][1]}
    # Groups of grammars that did not match are empty, so each field is the text of all its groups.
    places = [groups.get((key, "priority"), "") for key in "ab"]
    places += ["".join(groups.get((key, f), "") for key in keys) for f in PARSED_FIELDS]
    fields = _SEP + _SEP.join(places)
    # The ASCII classes are equivalent on pure-ASCII lines, which are nearly all lines, and several times faster.
    replaced = F.when(is_ascii(value), F.regexp_replace(source, _alternation(P.ASCII, keys), fields)).otherwise(
        F.regexp_replace(source, _alternation(P.UNICODE, keys), fields)
    )
    # Nothing else refers to the replaced text, so each line is matched once.
    return needs_escape, F.split(replaced, _SEP, -1)


def _field(name: str) -> Column:
    """One of the split fields as it stood in the line; an empty priority or pid means absent."""
    if name == "priority":
        text = F.concat(F.get("_f", F.lit(1)), F.get("_f", F.lit(2)))
    else:
        text = F.get("_f", F.lit(3 + PARSED_FIELDS.index(name)))
    text = F.when(F.col("_esc"), _unescape(text)).otherwise(text)
    return null_if_empty(text) if name in ("priority", "pid") else text


def parse_logs(lines: DataFrame, as_of=None, value_col: str = "value") -> DataFrame:
    """Parse a mixed table of lines: RFC 5424 first, then RFC 3164, then auth.log.

    Every input row yields one output row.  Unmatched lines keep format and
    severity label ``UNKNOWN`` with NULL fields.  ``raw`` is the line and
    ``parsed_at`` the run's ``as_of`` clock as naive ISO text.  Columns other
    than ``value_col`` pass through.

    One regex evaluation per line: the three grammars form one alternation
    (tried in precedence order) whose groups are written into a
    separator-joined string and split.
    """
    clock = config.as_of(as_of)
    value = F.col(value_col)
    keep = [c for c in lines.columns if c != value_col]
    needs_escape, fields = _split_fields(value, "abc")
    staged = lines.select(*keep, value.alias("raw"), needs_escape.alias("_esc"), fields.alias("_f"))

    fmt = F.lit("UNKNOWN")
    # The time is never empty, and neither is the priority of a grammar that has one.
    for place, name in zip((3, 2, 1), reversed(_NAMES)):
        fmt = F.when(F.get("_f", F.lit(place)) != "", F.lit(name)).otherwise(fmt)
    parsed = staged.select(
        *keep,
        "raw",
        fmt.alias("format"),
        *[_field(n).alias(n) for n in PARSED_FIELDS],
        try_bigint(_field("priority")).alias("_priority"),
    )
    parts = priority_parts(F.col("_priority"))
    is_auth = F.col("format") == F.lit("AUTH_LOG")
    return parsed.select(
        *keep,
        "raw",
        "format",
        *PARSED_FIELDS,
        parts["facility"].alias("facility"),
        F.when(is_auth, F.lit(config.DEFAULT_SEVERITY)).otherwise(parts["severity"]).cast("int").alias("severity"),
        F.when(is_auth, F.lit(config.DEFAULT_SEVERITY_LABEL))
        .when(F.col("format") == F.lit("UNKNOWN"), F.lit("UNKNOWN"))
        .otherwise(parts["severity_label"])
        .alias("severity_label"),
        F.lit(clock.iso_text).alias("parsed_at"),
    )
