"""Trailing per-address window features, safe for hot addresses.

For every event, the frame is all events of the same address (events without
an address form one pooled group unless ``pool_null_ip=False``) whose whole
epoch second lies from ``window`` seconds before the event's second up to
that second, both ends included; same-second events are always inside.

A plain ``Window.partitionBy("ip")`` puts each address in one task, and the
pooled no-address group alone can hold half of all events.  Instead:

1. Events are placed in time buckets of their address; each bucket also
   receives the previous ``window`` seconds, so its frames need no other bucket.
2. Distinct users become changes: in a bucket, every run of one user's
   occurrences, merged when gaps are at most ``window + 1`` seconds, adds
   +1 at its first second and -1 one window after its last, so the distinct
   count at a second is a prefix sum of changes.  A task sees the events of
   one user at one address in one bucket together, and no larger group.
3. Events and changes are reduced to one row per second (partial aggregation
   before the shuffle), over which the frames and prefix sums of a bucket run.
4. The per-second features join back to the events on ``(ip, second)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import WindowSpec

from logwarden import config
from logwarden.functions.columns import chosen, epoch_second

DEFAULT_BUCKET_SECONDS = 3600


def _key_filter(df: DataFrame, pool_null_ip: bool) -> DataFrame:
    return df if pool_null_ip else df.filter(F.col("ip").isNotNull())


def second_features(
    events: DataFrame,
    window: int = config.WINDOW_SECONDS,
    pool_null_ip: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    approx_users: bool = False,
    count_users: bool = True,
) -> DataFrame:
    """Window features per ``(ip, _sec)`` second that holds at least one event.

    Columns: ``ip, _sec, attempts_5min, distinct_users_5min`` (or
    ``distinct_users_5min_approx``), ``avg_severity_5min``.  Without
    ``count_users`` the distinct users are neither computed nor returned.
    """
    if bucket_seconds < 1 or window < 0:
        raise ValueError("bucket_seconds must be positive and window non-negative")
    ev = _key_filter(events, pool_null_ip).select(
        "ip", "user", F.col("severity").cast("long").alias("severity"), epoch_second(F.col("timestamp")).alias("_sec")
    )
    if not count_users and not approx_users:
        grid = ev.groupBy("ip", "_sec").agg(F.count(F.lit(1)).alias("n"), F.sum("severity").alias("sev"))
        return _framed(grid, window, bucket_seconds).select("ip", "_sec", "attempts_5min", "avg_severity_5min")
    if approx_users:
        # Sketch per second; the frame unions at most window + 1 sketches.
        grid = ev.groupBy("ip", "_sec").agg(
            F.count(F.lit(1)).alias("n"), F.sum("severity").alias("sev"), F.hll_sketch_agg("user").alias("sk")
        )
        estimate = F.hll_sketch_estimate(F.hll_union_agg("sk", True).over(_frame(window))).cast("long")
        users, name = estimate, "distinct_users_5min_approx"
    else:
        grid = _user_changes(_placed(ev, window, bucket_seconds), window).groupBy("ip", "_b", "_sec").agg(
            F.sum("n").alias("n"), F.sum("severity").alias("sev"), F.sum("d").alias("d")
        )
        users = F.sum("d").over(Window.partitionBy("ip", "_b").orderBy("_sec")).cast("long")
        name = "distinct_users_5min"
    return _framed(grid, window, bucket_seconds, {name: users}).select("ip", "_sec", "attempts_5min", name, "avg_severity_5min")


def _frame(window: int) -> WindowSpec:
    return Window.partitionBy("ip", "_b").orderBy("_sec").rangeBetween(-window, 0)


def _placed(rows: DataFrame, window: int, bucket_seconds: int) -> DataFrame:
    """The rows in the time bucket ``_b`` of their second and in every later one whose frames reach back to them."""
    buckets = F.sequence(F.floor(F.col("_sec") / bucket_seconds), F.floor((F.col("_sec") + window) / bucket_seconds))
    return rows.select("*", F.explode(buckets).alias("_b"))


def _user_changes(placed: DataFrame, window: int) -> DataFrame:
    """Every event, with ``d`` = 1 where its user enters the frame, and a row with ``d`` = -1 where a user leaves it."""
    span = window + 1
    # Events without a user have no runs to find, so they are dealt out by second.
    by_user = Window.partitionBy("ip", "_b", "user", F.when(F.col("user").isNull(), F.col("_sec"))).orderBy("_sec")
    sec, known = F.col("_sec"), F.col("user").isNotNull()
    runs = placed.withColumns({"_p": F.lag("_sec").over(by_user), "_q": F.lead("_sec").over(by_user)})
    enters = known & (F.col("_p").isNull() | (sec - F.col("_p") > span))
    leaves = known & (F.col("_q").isNull() | (F.col("_q") - sec > span))
    change = T.StructType([T.StructField(name, T.LongType()) for name in ("_sec", "n", "severity", "d")])
    row = lambda *values: F.struct(*[value.cast("long").alias(name) for value, name in zip(values, change.names)])
    rows = chosen(
        [(F.lit(True), row(sec, F.lit(1), F.col("severity"), enters)), (leaves, row(sec + span, F.lit(0), F.lit(0), F.lit(-1)))], change
    )
    return runs.select("ip", "_b", F.inline(rows))


def _framed(grid: DataFrame, window: int, bucket_seconds: int, more: dict[str, Column] | None = None) -> DataFrame:
    """Event count, mean severity and ``more`` of each second's trailing frame, for the seconds that hold events."""
    placed = grid if "_b" in grid.columns else _placed(grid, window, bucket_seconds)
    frame = _frame(window)
    framed = placed.withColumns({"attempts_5min": F.sum("n").over(frame).cast("long"), "_sum": F.sum("sev").over(frame), **(more or {})})
    return framed.filter((F.col("_b") == F.floor(F.col("_sec") / bucket_seconds)) & (F.col("n") > 0)).withColumn(
        "avg_severity_5min", (F.col("_sum") / F.col("attempts_5min")).cast("double")
    )


def _attach(events: DataFrame, feats: DataFrame, names: list[str]) -> DataFrame:
    ev = events.withColumn("_sec", epoch_second(F.col("timestamp")))
    f = feats.select(F.col("ip").alias("_fip"), F.col("_sec").alias("_fsec"), *names)
    joined = ev.join(f, F.col("ip").eqNullSafe(F.col("_fip")) & (F.col("_sec") == F.col("_fsec")), "left")
    return joined.drop("_fip", "_fsec", "_sec")


def window_features(
    events: DataFrame,
    window: int = config.WINDOW_SECONDS,
    pool_null_ip: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``attempts_5min``, ``distinct_users_5min`` (exact) and ``avg_severity_5min``.

    ``events`` needs ``ip``, ``user``, ``severity`` and ``timestamp``; every
    column passes through.  With ``pool_null_ip=False`` events without an
    address get NULL features and enter no frame.
    """
    feats = second_features(events, window, pool_null_ip, bucket_seconds)
    return _attach(events, feats, ["attempts_5min", "distinct_users_5min", "avg_severity_5min"])


def window_attempts(events: DataFrame, **kw) -> DataFrame:
    """Add ``attempts_5min``: all events of the address in the trailing frame."""
    feats = second_features(events, count_users=False, **kw)
    return _attach(events, feats, ["attempts_5min"])


def window_distinct_users(events: DataFrame, **kw) -> DataFrame:
    """Add ``distinct_users_5min``: distinct non-NULL users in the trailing frame, exactly."""
    feats = second_features(events, **kw)
    return _attach(events, feats, ["distinct_users_5min"])


def window_avg_severity(events: DataFrame, **kw) -> DataFrame:
    """Add ``avg_severity_5min``: mean severity of the trailing frame."""
    feats = second_features(events, count_users=False, **kw)
    return _attach(events, feats, ["avg_severity_5min"])


def approx_window_distinct_users(
    events: DataFrame,
    window: int = config.WINDOW_SECONDS,
    pool_null_ip: bool = True,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``distinct_users_5min_approx``, a HyperLogLog estimate of the distinct users.

    One sketch per address-second, unioned over the frame; cheaper in memory
    than the exact count when an address sees very many users.
    """
    feats = second_features(events, window, pool_null_ip, bucket_seconds, approx_users=True)
    return _attach(events, feats, ["distinct_users_5min_approx"])
