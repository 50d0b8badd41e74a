"""Per-event flags, per-address profiles and the model's feature vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden import config
from logwarden.functions.columns import utc_hour


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def event_flag_columns(
    night_start: int = config.NIGHT_START_HOUR, night_end: int = config.NIGHT_END_HOUR
) -> dict[str, Column]:
    hour = utc_hour(F.col("timestamp"))
    return {
        "brute_force_flag": _flag(F.array_contains(F.col("tags"), "brute_force")),
        "privilege_flag": _flag(F.array_contains(F.col("tags"), "privilege_esc")),
        "hour_of_day": hour,
        "is_night": _flag((hour >= night_start) | (hour <= night_end)),
        "has_ip": _flag(F.col("ip").isNotNull()),
    }


def event_features(
    events: DataFrame, night_start: int = config.NIGHT_START_HOUR, night_end: int = config.NIGHT_END_HOUR
) -> DataFrame:
    """Add 0/1 brute-force, privilege, night and address flags and the UTC hour of day.

    NULL tags give 0 flags.  Night is ``hour >= night_start`` or ``hour <= night_end``.
    """
    return events.withColumns(event_flag_columns(night_start, night_end))


def ip_profiles(features: DataFrame) -> DataFrame:
    """One row per address (NULL included): counts, mean severity, first/last seen, users and hosts.

    Expects the flag columns of :func:`event_features`.  Sets of users and
    hosts hold distinct non-NULL values sorted by code point.  All aggregates
    combine map-side, so a hot address costs one row per map task in the shuffle.
    """
    return features.groupBy("ip").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.sum(F.col("brute_force_flag").cast("long")).alias("brute_force_count"),
        F.sum(F.col("privilege_flag").cast("long")).alias("privilege_count"),
        F.avg("severity").alias("avg_severity"),
        F.max("timestamp").alias("last_seen"),
        F.min("timestamp").alias("first_seen"),
        F.sort_array(F.collect_set("user")).alias("users_seen"),
        F.sort_array(F.collect_set("hostname")).alias("hosts_seen"),
    )


def feature_vector(names: list[str] | None = None) -> Column:
    """The model's feature vector: each named column as a double, NULL or missing as 0."""
    names = names or config.FEATURE_NAMES
    return F.array(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in names])


def feature_matrix(events: DataFrame, names: list[str] | None = None, out: str = "features") -> DataFrame:
    """Add the nine-double feature vector; absent feature columns count as 0."""
    names = names or config.FEATURE_NAMES
    missing = [n for n in names if n not in events.columns]
    if missing:
        events = events.withColumns({n: F.lit(None).cast("double") for n in missing})
    return events.withColumn(out, feature_vector(names))
