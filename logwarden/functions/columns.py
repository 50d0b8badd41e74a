"""Column expressions shared by the operators.

All of them are native Spark expressions, so they stay inside whole-stage
code generation, and none depends on the session time zone: event times are
instants and every calendar field is taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions import patterns as P

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``str.strip`` semantics).

    The regex runs only on values that start or end with white space.
    """
    padded = F.substring(col, 1, 1).isin(P.WS_CHARS) | F.substring(col, -1, 1).isin(P.WS_CHARS)
    return F.when(padded, F.regexp_replace(col, f"^{P.WS}+|{P.WS}+$", "")).otherwise(col)


def split_ws(col: Column) -> Column:
    """Split on runs of Unicode white space, dropping empty parts (``str.split()`` semantics).

    White space is first mapped to plain spaces so the split needs no regex.
    """
    others = "".join(c for c in P.WS_CHARS if c != " ")
    spaced = F.translate(col, others, " " * len(others))
    return F.filter(F.split(spaced, " ", -1), lambda x: x != F.lit(""))


def is_ascii(text: Column) -> Column:
    """Whether the text is pure ASCII, as nearly all log text is."""
    return F.length(text) == F.octet_length(text)


def fold_case(col: Column) -> Column:
    """Lower-case text in which a letter equals an ASCII letter exactly when it
    matches it case-insensitively (the four non-ASCII folds are mapped first)."""
    return F.lower(F.when(is_ascii(col), col).otherwise(F.translate(col, P.ASCII_FOLDS_FROM, P.ASCII_FOLDS_TO)))


def round_half_up(col: Column, digits: int = 4) -> Column:
    """Round to ``digits`` decimals with ties going up: floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10**digits)
    return F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def epoch_second(ts: Column) -> Column:
    """Whole epoch second of an instant, rounded down (also before 1970)."""
    return F.unix_seconds(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0..23 of an instant in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of an instant in UTC."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad((F.pmod(secs, F.lit(3600)) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad(F.pmod(secs, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss)


def iso_to_timestamp(text: Column) -> Column:
    """Parse ISO-8601 date-time text to an instant; anything else gives NULL.

    Accepted: ``yyyy-MM-dd``, ``T`` or a space, ``HH:mm:ss``, an optional
    fraction (kept to microseconds) and an optional ``Z`` or ``+hh:mm`` zone.
    Text without a zone is UTC.  Impossible dates such as February 30 give NULL.
    """
    zoned = F.when(F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(text.rlike(P.ISO_DATETIME), zoned.try_cast("timestamp"))


def _decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit, with the ASCII digit of the same value."""
    import sys
    import unicodedata

    chars = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    return "".join(chars), "".join(str(unicodedata.decimal(c)) for c in chars)


_DIGITS_FROM, _DIGITS_TO = _decimal_digits()


def try_bigint(text: Column) -> Column:
    """Decimal digits of any script as a 64-bit integer, NULL when out of range."""
    return F.when(is_ascii(text), text).otherwise(F.translate(text, _DIGITS_FROM, _DIGITS_TO)).try_cast("bigint")


def null_if_empty(col: Column) -> Column:
    """The text, or NULL if it is empty; a costly ``col`` is computed once."""
    return F.nullif(col, F.lit(""))


def chosen(options: list[tuple[Column, Column]], item_type: T.DataType) -> Column:
    """The array of all values whose condition is true, in order.

    Unlike compacting an array of optional values, this is compiled with the rest of the row's work.
    """
    kind = T.ArrayType(item_type)
    none = F.array().cast(kind)
    return F.concat(none, *[F.when(condition, F.array(value).cast(kind)).otherwise(none) for condition, value in options])
