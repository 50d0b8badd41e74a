"""Following an attack through the events: incidents, break-ins, escalations and login sessions.

Each of these relates events of one address or host over time.  A plain window
over the address would put all events of a busy one into one task.  Instead,
events collapse to one row per key and second where seconds are enough, frames
run per key and time bucket, and a small table of buckets carries what one
bucket needs from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden import config
from logwarden.functions.columns import epoch_second
from logwarden.session import materialize

BUCKET_SECONDS = 3600
#: Risk levels, the worst first.
RISKS = [name for name, _ in config.RISK_LEVELS] + [config.BELOW_RISK_LEVEL]


def _joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """A join on equal keys, nulls included, that keeps the left keys."""
    renamed = right.withColumnsRenamed({key: f"_r_{key}" for key in keys})
    same = [left[key].eqNullSafe(renamed[f"_r_{key}"]) for key in keys]
    return left.join(renamed, same, how).drop(*[f"_r_{key}" for key in keys])


def alert_incidents(alerts: DataFrame, gap_seconds: int = config.WINDOW_SECONDS) -> DataFrame:
    """Alerts of one origin grouped into incidents that end with a pause of more than ``gap_seconds``.

    The origin is the address or, without one, the host.  ``alerts`` holds
    ``timestamp, ip, hostname, user, risk_level, mitre_tags``.  One row per
    incident with its span, number of alerts, distinct users, worst risk level
    and MITRE ids.  ``gap_seconds`` is at least 1.

    Alerts of one second always share an incident, so each origin's seconds are
    grouped within their hour first.  An hour leaves at most a few groups,
    which are then stitched together across hours.
    """
    if gap_seconds < 1:
        raise ValueError("gap_seconds must be at least 1")
    key, gap = ["ip", "host"], gap_seconds * 1_000_000
    placed = alerts.select(
        "ip", F.when(F.col("ip").isNull(), F.col("hostname")).alias("host"), "user", "mitre_tags",
        F.unix_micros("timestamp").alias("at"), epoch_second(F.col("timestamp")).alias("second"),
        F.array_position(F.array(*map(F.lit, RISKS)), F.col("risk_level")).alias("risk"),
    )
    measures = [F.sum("n").alias("n"), F.min("risk").alias("risk"), F.min("first").alias("first"), F.max("last").alias("last")]
    # The rules give few different lists of ids.
    ids = F.array_distinct(F.flatten(F.collect_set("mitre_tags"))).alias("mitre_tags")
    seconds = placed.withColumns({"n": F.lit(1), "first": F.col("at"), "last": F.col("at")}).groupBy(*key, "second").agg(*measures, ids)

    def groups(rows: DataFrame, within: list[str]) -> Column:
        """The start of the group a row belongs to, by pauses since the row before."""
        order = Window.partitionBy(*within).orderBy("first")
        starts = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
        return starts, order

    hour = F.floor(F.col("second") / BUCKET_SECONDS)
    hourly = seconds.withColumn("hour", hour)
    starts, order = groups(hourly, [*key, "hour"])
    hourly = hourly.withColumn("starts", starts).withColumn("part", F.max(F.when(F.col("starts"), F.col("first"))).over(order))
    hourly = materialize(hourly.drop("starts"), "alert-seconds")
    parts = hourly.groupBy(*key, "part").agg(*measures, ids)
    starts, order = groups(parts, key)
    parts = parts.withColumn("starts", starts).withColumn("incident", F.max(F.when(F.col("starts"), F.col("first"))).over(order))
    parts = materialize(parts.drop("starts"), "alert-groups")

    users = placed.filter(F.col("user").isNotNull()).select(*key, "second", "user").distinct()
    users = _joined(users, hourly.select(*key, "second", "part"), [*key, "second"]).select(*key, "part", "user").distinct()
    users = _joined(users, parts.select(*key, "part", "incident"), [*key, "part"])
    users = users.groupBy(*key, "incident").agg(F.count_distinct("user").alias("distinct_users"))
    incidents = _joined(parts.groupBy(*key, "incident").agg(*measures, ids), users, [*key, "incident"], "left")
    return incidents.select(
        "ip",
        F.col("host").alias("hostname"),
        F.timestamp_micros("first").alias("first_alert"),
        F.timestamp_micros("last").alias("last_alert"),
        F.col("n").cast("long").alias("alerts"),
        F.coalesce("distinct_users", F.lit(0)).cast("long").alias("distinct_users"),
        F.get(F.array(*map(F.lit, RISKS)), (F.col("risk") - 1).cast("int")).alias("risk_level"),
        F.array_sort("mitre_tags").alias("mitre_tags"),
    )


def compromised_logins(logins: DataFrame, hits: DataFrame, window: int = config.WINDOW_SECONDS) -> DataFrame:
    """Logins whose address had brute-force ``hits`` up to ``window`` seconds before, with their number and the first.

    Both tables hold ``ip`` and ``timestamp``; the other columns of ``logins``
    pass through.  Seconds are whole, both ends count, and rows without an
    address take no part.  Hits are summed per address and second, then over the
    frame that ends at each second, so no login is paired with its hits.
    """
    per_second = hits.filter(F.col("ip").isNotNull()).groupBy("ip", epoch_second(F.col("timestamp")).alias("second")).agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first")
    )
    logins = logins.filter(F.col("ip").isNotNull()).withColumn("second", epoch_second(F.col("timestamp")))
    asked = logins.select("ip", "second").distinct().select("ip", "second", F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp").alias("first"))
    own = F.floor(F.col("second") / BUCKET_SECONDS)
    # A second also goes to the next hour if frames there reach back to it.
    placed = per_second.unionByName(asked).withColumn("own", own).withColumn(
        "hour", F.explode(F.sequence("own", F.floor((F.col("second") + window) / BUCKET_SECONDS)))
    )
    frame = Window.partitionBy("ip", "hour").orderBy("second").rangeBetween(-window, 0)
    framed = placed.withColumns({"brute_force_hits": F.sum("n").over(frame), "first_hit": F.min("first").over(frame)})
    found = framed.filter((F.col("hour") == F.col("own")) & (F.col("brute_force_hits") > 0))
    found = found.groupBy("ip", "second").agg(F.max("brute_force_hits").alias("brute_force_hits"), F.min("first_hit").alias("first_hit"))
    return logins.join(found, ["ip", "second"]).drop("second")


def next_escalations(logins: DataFrame, escalations: DataFrame) -> DataFrame:
    """Each login with the first privilege escalation on its host at or after it, or nulls.

    Both tables hold ``line_id, timestamp, hostname``, and ``escalations`` a
    ``message``.  The login's own event does not count; of escalations at one
    time the lowest ``line_id`` does.  Adds ``escalation_id, escalated_at,
    escalation_message``.

    Of each host's escalations at one time two are kept, since one may be the
    login itself.  A login looks for the next such moment in its own hour, then
    takes the first of the next hour that has one.
    """
    hour = F.floor(epoch_second(F.col("timestamp")) / BUCKET_SECONDS).alias("hour")
    same_time = Window.partitionBy("hostname", "timestamp").orderBy("line_id")
    kept = escalations.withColumn("nth", F.row_number().over(same_time)).filter("nth <= 2")
    event = F.struct("timestamp", "line_id", "message")
    moments = kept.groupBy("hostname", hour, "timestamp").agg(
        F.min(F.when(F.col("nth") == 1, event)).alias("one"), F.min(F.when(F.col("nth") == 2, event)).alias("two")
    )
    moments = moments.select("hostname", "hour", "timestamp", F.struct("one", "two").alias("moment"))

    # The first two moments of every hour, and of the hours after it.
    by_time = Window.partitionBy("hostname", "hour").orderBy("timestamp")
    early = moments.withColumn("nth", F.row_number().over(by_time)).filter("nth <= 2").groupBy("hostname", "hour").agg(
        F.array_sort(F.collect_list(F.struct("timestamp", "moment"))).alias("early")
    )
    hours = logins.select("hostname", hour).distinct().withColumn("early", F.lit(None).cast(early.schema["early"].dataType))
    hours = early.unionByName(hours).groupBy("hostname", "hour").agg(F.max("early").alias("early"))
    after = Window.partitionBy("hostname").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = hours.select("hostname", "hour", F.first("early", ignorenulls=True).over(after).alias("later"))

    # In one hour, the two next moments at or after each login.
    following = Window.partitionBy("hostname", "hour").orderBy("timestamp")
    chained = moments.withColumn("then", F.lead("moment").over(following)).select(
        "hostname", "hour", "timestamp", F.struct("moment", "then").alias("next")
    )
    named = logins.select("hostname", hour, "timestamp", F.struct(*logins.columns).alias("login"))
    reach = Window.partitionBy("hostname", "hour").orderBy("timestamp").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    both = named.unionByName(chained, allowMissingColumns=True).withColumn("next", F.first("next", ignorenulls=True).over(reach))
    found = _joined(both.filter(F.col("login").isNotNull()), hours, ["hostname", "hour"], "left")

    line, later = F.col("login.line_id"), F.col("later")
    candidates = []
    for moment in (F.col("next.moment"), F.col("next.then"), F.get(later, 0)["moment"], F.get(later, 1)["moment"]):
        candidates += [F.when(moment["one"]["line_id"] != line, moment["one"]), F.when(moment["two"]["line_id"] != line, moment["two"])]
    chosen = found.withColumn("chosen", F.coalesce(*candidates))
    return chosen.select(
        "login.*",
        F.col("chosen.line_id").alias("escalation_id"),
        F.col("chosen.timestamp").alias("escalated_at"),
        F.col("chosen.message").alias("escalation_message"),
    )


def login_sessions(events: DataFrame) -> DataFrame:
    """Sessions between a login and the next logout of one host, process and process id.

    ``events`` are cleaned events; those without a process id (null or ``-``)
    take no part.  At equal times logins come before logouts.  A login during an
    open session joins it, a logout without a session is ignored, and a session
    without a logout stays open (``closed_at`` null).

    How many logout times lie before an event numbers its session, so sessions
    are plain groups.  The count is the one within the event's hour plus that
    of all hours before.
    """
    series = ["hostname", "process", "pid"]
    tagged = lambda tag: F.coalesce(F.array_contains("tags", tag), F.lit(False))
    known = events.filter(F.col("pid").isNotNull() & (F.col("pid") != "-"))
    at = F.unix_micros("timestamp").alias("at")
    logouts = known.filter(tagged("logout")).select(*series, at).distinct()
    logins = known.filter(tagged("login_success")).groupBy(*series, at).agg(
        F.min(F.struct("line_id", "message")).alias("login"),
        F.min(F.when(F.col("ip").isNotNull(), F.struct("line_id", "ip"))).alias("source"),
    )
    hour = F.floor(F.col("at") / (BUCKET_SECONDS * 1_000_000))
    both = logins.withColumn("out", F.lit(0)).unionByName(logouts.withColumn("out", F.lit(1)), allowMissingColumns=True)
    both = both.withColumn("hour", hour)
    before = Window.partitionBy(*series, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    counted = both.withColumn("inside", F.coalesce(F.sum("out").over(before), F.lit(0)))
    hours = both.groupBy(*series, "hour").agg(F.sum("out").alias("outs"))
    earlier = Window.partitionBy(*series).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*series, "hour", F.coalesce(F.sum("outs").over(earlier), F.lit(0)).alias("earlier"))
    numbered = _joined(counted, hours, [*series, "hour"]).withColumn("session", F.col("inside") + F.col("earlier"))
    is_login = F.col("out") == 0
    sessions = numbered.groupBy(*series, "session").agg(
        F.min(F.when(is_login, F.struct("at", "login"))).alias("opened"),
        F.min(F.when(~is_login, F.col("at"))).alias("closed"),
        F.min(F.when(is_login & F.col("source").isNotNull(), F.struct("at", "source"))).alias("origin"),
    )
    return sessions.filter(F.col("opened").isNotNull()).select(
        *series,
        F.timestamp_micros("opened.at").alias("opened_at"),
        F.timestamp_micros("closed").alias("closed_at"),
        F.col("origin.source.ip").alias("ip"),
        F.col("opened.login.message").alias("login_message"),
    )
