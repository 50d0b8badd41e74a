"""Frequency statistics: Shannon entropy of values per group, and value rarity.

Both start with a count per (group, value), which combines map-side, so a hot
group or value costs one row per map task.  Entropy then folds the counts
with the algebraic form ``H = log2(N) - sum(c * log2 c) / N``, whose sums
also combine map-side, so no task ever holds all values of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.columns import round_half_up


def value_entropy(df: DataFrame, value_col: str, group_cols: list[str] | None = None, digits: int = 4) -> DataFrame:
    """Shannon entropy in bits of whole values of ``value_col`` per group.

    NULL is a value like any other.  Output: the group columns, ``events``
    (rows) and ``entropy`` rounded half-up to ``digits`` decimals; a group
    with one distinct value has 0.0, and so does an empty input without groups.
    """
    group_cols = group_cols or []
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c").cast("double")
    folded = counts.groupBy(*group_cols).agg(
        F.sum("_c").alias("events"), F.sum(c * F.log2(c)).alias("_s")
    )
    n = F.col("events").cast("double")
    entropy = F.coalesce(F.greatest(F.log2(n) - F.col("_s") / n, F.lit(0.0)), F.lit(0.0))
    return folded.select(
        *group_cols,
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        (round_half_up(entropy, digits) + F.lit(0.0)).alias("entropy"),
    )


def value_rarity(df: DataFrame, value_col: str, digits: int = 4) -> DataFrame:
    """Rarity of each value: one minus its share of all rows, rounded half-up.

    NULL is its own value.  The population size is a scalar subquery, so it
    reaches every task as a constant rather than through a join.
    """
    counts = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("events"))
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    return counts.select(
        value_col,
        F.col("events").cast("long").alias("events"),
        round_half_up(F.lit(1.0) - F.col("events") / total, digits).alias("rarity"),
    )


def message_templates(events: DataFrame) -> DataFrame:
    """Messages grouped by template: each part with a digit becomes ``<*>``, white space a single space.

    ``events`` holds ``message, tags, hostname, timestamp``.  One row per template
    with its events, those no tag covers, distinct hosts, first and last time.
    """
    part = r"[^\p{IsWhite_Space}0-9]*+[0-9]\P{IsWhite_Space}*+"
    words = F.regexp_replace(F.regexp_replace("message", part, "<*>"), r"\p{IsWhite_Space}+", " ")
    return events.groupBy(F.trim(words).alias("template")).agg(
        F.count("*").alias("events"),
        F.count_if(F.size("tags") == 0).alias("untagged_events"),
        F.count_distinct("hostname").alias("hosts"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
