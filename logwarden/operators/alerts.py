"""Alert records and the queries a security dashboard runs over them.

Rankings are top-k with a total order (count descending, then key by code
point), computed with Spark's distributed top-k (``TakeOrderedAndProject``)
after a map-side combined count, so no step sees more than k rows per task
plus one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden import config
from logwarden.functions.columns import utc_date, utc_text

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("final_score", T.DoubleType()),
        T.StructField("mitre_tags", T.ArrayType(T.StringType())),
    ]
)
RISK_NAMES = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def build_alerts(analyzed: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Flatten alerting events: event time, address, user, message, risk, score, MITRE ids in rule order."""
    return analyzed.filter(F.col("alert")).select(
        F.col(id_col),
        "timestamp",
        "ip",
        "user",
        "message",
        F.col("scores.risk_level").alias("risk_level"),
        F.col("scores.final_score").alias("final_score"),
        F.transform(F.col("sigma_alerts"), lambda h: h["mitre"]).alias("mitre_tags"),
    )


def _newest_first(id_col: str) -> list[Column]:
    return [F.col("timestamp").desc(), F.col(id_col).desc()]


def recent_alerts(
    alerts: DataFrame, limit: int = config.FEED_LIMIT, risk: str | None = None, id_col: str = "line_id"
) -> DataFrame:
    """The newest alerts (optionally of one risk level), formatted for a live feed.

    Newest is event time descending, then id descending.  Missing address or
    user reads ``N/A``; the time is UTC text to the second, the message cut to
    50 characters and MITRE ids joined by ``, ``.
    """
    if risk is not None:
        alerts = alerts.filter(F.col("risk_level") == F.lit(risk))
    top = alerts.orderBy(*_newest_first(id_col)).limit(limit)
    return top.select(
        F.col(id_col),
        "risk_level",
        "final_score",
        F.coalesce(F.col("ip"), F.lit("N/A")).alias("ip"),
        F.coalesce(F.col("user"), F.lit("N/A")).alias("user"),
        utc_text(F.col("timestamp")).alias("time_text"),
        F.substring(F.col("message"), 1, 50).alias("message_50"),
        F.array_join(F.col("mitre_tags"), ", ").alias("mitre"),
    )


def alert_counts(alerts: DataFrame) -> DataFrame:
    """One row: total alerts and alerts per risk level."""
    return alerts.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("risk_level") == F.lit(r)).alias(r.lower()) for r in RISK_NAMES],
    )


def top_by_count(df: DataFrame, key: str, k: int = config.TOP_K, count_name: str = "alerts") -> DataFrame:
    """Rank non-NULL keys by row count, ties by key; keep ranks 1..k."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
    # The window sees at most k rows, already in one partition after the limit.
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, count_name)


def top_alert_ips(alerts: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Addresses ranked by alert count; top k."""
    return top_by_count(alerts, "ip", k)


def top_alert_users(alerts: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """Users ranked by alert count; top k."""
    return top_by_count(alerts, "user", k)


def mitre_coverage(alerts: DataFrame) -> DataFrame:
    """Occurrences of each MITRE technique among alerts (an alert counts once per technique)."""
    return (
        alerts.select(F.explode(F.array_distinct(F.col("mitre_tags"))).alias("mitre"))
        .groupBy("mitre")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def brute_force_ip_alert_counts(alerts: DataFrame, k: int = config.TOP_K, technique: str = "T1110") -> DataFrame:
    """Which addresses are brute-forcing logins: ranked by alerts carrying exactly ``technique``."""
    return top_by_count(alerts.filter(F.array_contains(F.col("mitre_tags"), technique)), "ip", k)


def daily_alert_trend(alerts: DataFrame) -> DataFrame:
    """Alerts per UTC event date and risk level."""
    return alerts.groupBy(utc_date(F.col("timestamp")).alias("event_date"), "risk_level").agg(
        F.count(F.lit(1)).alias("alerts")
    )


def alert_statistics(alerts: DataFrame, k: int = config.TOP_K, feed_limit: int = 0, id_col: str = "line_id") -> DataFrame:
    """Dashboard statistics in one row: counts by risk, top addresses, top users, MITRE coverage.

    The parts are small aggregates stacked into one tall table and folded by
    a single global aggregate, so there is no join; empty input gives zeros
    and empty arrays.  With ``feed_limit > 0`` an ``alerts`` column also holds
    the newest ``feed_limit`` alert records, newest first.
    """
    item_type = T.StructType(alerts.schema.fields)

    def part(df: DataFrame, kind: str, key: str, n: str, rank) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(key).cast("string").alias("key"),
            F.col(n).cast("long").alias("n"),
            rank.cast("long").alias("rank"),
            F.lit(None).cast(item_type).alias("item"),
        )

    risk = part(alerts.groupBy("risk_level").agg(F.count(F.lit(1)).alias("n")), "risk", "risk_level", "n", F.lit(None))
    ips = part(top_alert_ips(alerts, k), "ip", "ip", "alerts", F.col("rank"))
    users = part(top_alert_users(alerts, k), "user", "user", "alerts", F.col("rank"))
    mitre = part(mitre_coverage(alerts), "mitre", "mitre", "occurrences", -F.col("occurrences"))
    tall = risk.unionByName(ips).unionByName(users).unionByName(mitre)
    if feed_limit > 0:
        newest = alerts.orderBy(*_newest_first(id_col)).limit(feed_limit)
        feed = newest.select(
            F.lit("feed").alias("kind"),
            F.lit(None).cast("string").alias("key"),
            F.lit(None).cast("long").alias("n"),
            F.lit(None).cast("long").alias("rank"),
            F.struct(*[F.col(c) for c in alerts.columns]).alias("item"),
        )
        tall = tall.unionByName(feed)

    def risk_sum(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.col("kind") == "risk") & cond, F.col("n"))), F.lit(0)).cast("long")

    def ranked(kind: str, name: str) -> Column:
        items = F.collect_list(
            F.when(F.col("kind") == kind, F.struct(F.col("rank").alias("o"), F.col("key").alias(name), F.col("n").alias("count")))
        )
        return F.transform(F.array_sort(items), lambda x: F.struct(x[name].alias(name), x["count"].alias("count")))

    out = [
        risk_sum(F.lit(True)).alias("total"),
        *[risk_sum(F.col("key") == F.lit(r)).alias(r.lower()) for r in RISK_NAMES],
        ranked("ip", "ip").alias("top_ips"),
        ranked("user", "user").alias("top_users"),
        ranked("mitre", "mitre").alias("mitre_coverage"),
    ]
    if feed_limit > 0:
        entries = F.collect_list(
            F.when(
                F.col("kind") == "feed",
                F.struct(F.col("item.timestamp").alias("t"), F.col(f"item.{id_col}").alias("i"), F.col("item").alias("a")),
            )
        )
        out.append(F.transform(F.reverse(F.array_sort(entries)), lambda x: x["a"]).alias("alerts"))
    return tall.agg(*out)


def host_alert_summary(analyzed: DataFrame) -> DataFrame:
    """Alerts per host and risk level, with the first and last alerting event time.

    ``analyzed`` are verdicts of :func:`logwarden.operators.scoring.analyze_events`;
    hosts are compared as exact text.  Ranks noisy or compromised hosts.
    """
    return (
        analyzed.filter(F.col("alert"))
        .groupBy("hostname", F.col("scores.risk_level").alias("risk_level"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("timestamp").alias("first_alert"),
            F.max("timestamp").alias("last_alert"),
        )
    )


def spraying_sources(hits: DataFrame) -> DataFrame:
    """Per address that triggered the spraying rule: hits, first and last hit, peak distinct users.

    ``hits`` are the events the rule fired on; pooled no-address hits are left out.
    """
    return (
        hits.filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("spray_hits"),
            F.min("timestamp").alias("first_hit"),
            F.max("timestamp").alias("last_hit"),
            F.max(F.col("distinct_users_5min").cast("long")).alias("peak_distinct_users"),
        )
    )


def night_logins_by_user(hits: DataFrame) -> DataFrame:
    """Per user with off-hours logins: count, distinct source addresses and latest login."""
    return (
        hits.filter(F.col("user").isNotNull())
        .groupBy("user")
        .agg(
            F.count(F.lit(1)).alias("night_logins"),
            F.count_distinct(F.col("ip")).alias("distinct_ips"),
            F.max("timestamp").alias("last_login"),
        )
    )


def tag_counts_by_host(events: DataFrame) -> DataFrame:
    """Tagged events per host and tag; an event counts once under each of its tags."""
    return (
        events.select("hostname", F.explode(F.array_distinct(F.col("tags"))).alias("tag"))
        .groupBy("hostname", "tag")
        .agg(F.count(F.lit(1)).alias("events"))
    )


__all__ = [
    "ALERT_SCHEMA",
    "alert_counts",
    "alert_statistics",
    "brute_force_ip_alert_counts",
    "build_alerts",
    "daily_alert_trend",
    "host_alert_summary",
    "mitre_coverage",
    "night_logins_by_user",
    "recent_alerts",
    "spraying_sources",
    "tag_counts_by_host",
    "top_alert_ips",
    "top_alert_users",
]
