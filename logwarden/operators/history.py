"""Per-address history: lifetime brute-force counters and the last event times.

State is a table keyed by address (``ip, brute_force_count, event_times``).
A batch of events updates it with joins and aggregations; nothing is kept per
event in driver memory.  A NULL counter means the address has no counter,
a NULL list means it has no list.

Running counts "before each event" are prefix sums ordered by
``(timestamp, line_id)``.  To keep a hot address from landing in one task
they are computed per ``(ip, time bucket)`` and shifted by the totals of the
address's earlier buckets, which a small per-address window provides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden import config
from logwarden.functions.columns import epoch_second

RANK_BUCKET_SECONDS = 60
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("brute_force_count", T.LongType()),
        T.StructField("event_times", T.ArrayType(T.TimestampType())),
    ]
)


def _is_brute_force(tags: Column) -> Column:
    return F.coalesce(F.array_contains(tags, "brute_force"), F.lit(False))


def _addressed(events: DataFrame) -> DataFrame:
    return events.filter(F.col("ip").isNotNull())


def batch_brute_force_counts(events: DataFrame) -> DataFrame:
    """Brute-force events per non-NULL address of a batch (``ip, n``)."""
    return (
        _addressed(events)
        .filter(_is_brute_force(F.col("tags")))
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def update_brute_force_counts(prior: DataFrame, events: DataFrame) -> DataFrame:
    """New counters: prior counter (0 if none) plus the batch's brute-force events.

    One row per address that had a counter or has brute-force events now.
    """
    counters = prior.filter(F.col("brute_force_count").isNotNull()).select("ip", "brute_force_count")
    batch = batch_brute_force_counts(events)
    return counters.join(batch, "ip", "full").select(
        "ip", (F.coalesce(F.col("brute_force_count"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).cast("long").alias(
            "brute_force_count"
        )
    )


def lookup_brute_force_counts(prior: DataFrame, events: DataFrame) -> DataFrame:
    """The stored counter of every address seen in the events; unknown addresses get 0."""
    seen = _addressed(events).select("ip").distinct()
    return seen.join(prior.select("ip", "brute_force_count"), "ip", "left").select(
        "ip", F.coalesce(F.col("brute_force_count"), F.lit(0)).cast("long").alias("brute_force_count")
    )


def _batch_tail(events: DataFrame, keep: int, order_cols: list[str]) -> DataFrame:
    """Per address, the times of its last ``keep`` batch events in event order (``ip, batch_times``)."""
    newest = Window.partitionBy("ip").orderBy(*[F.col(c).desc() for c in order_cols])
    # row_number() <= keep is planned as a per-partition top-k before the shuffle.
    cols = list(dict.fromkeys([*order_cols, "timestamp"]))
    tail = _addressed(events).select("ip", *cols).withColumn("_r", F.row_number().over(newest)).filter(
        F.col("_r") <= keep
    )
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in cols])))
    return tail.groupBy("ip").agg(F.transform(ordered, lambda s: s["timestamp"]).alias("batch_times"))


def _last_n(arr: Column, n: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def recent_event_times(
    prior: DataFrame, events: DataFrame, keep: int = config.HISTORY_LENGTH, order_cols: list[str] | None = None
) -> DataFrame:
    """Each address's last ``keep`` event times: the stored list, then the batch in event order.

    The stored list is kept exactly as stored (order, repeats); batch events
    follow in ``order_cols`` order (default time, then line id).  One row per
    address with a stored list or a batch event.
    """
    order_cols = order_cols or ["timestamp", "line_id"]
    lists = prior.filter(F.col("event_times").isNotNull()).select("ip", "event_times")
    tail = _batch_tail(events, keep, order_cols)
    merged = F.concat(
        F.coalesce(F.col("event_times"), F.array().cast(T.ArrayType(T.TimestampType()))),
        F.coalesce(F.col("batch_times"), F.array().cast(T.ArrayType(T.TimestampType()))),
    )
    return lists.join(tail, "ip", "full").select("ip", _last_n(merged, keep).alias("event_times"))


def event_frequency(times: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Count, first and last retained entry (by position) of each address's list.

    ``times`` is a table of ``ip, event_times``; addresses of ``events``
    without a list (or with an empty one) get 0, NULL, NULL.
    """
    lists = times.select("ip", "event_times")
    if events is not None:
        seen = _addressed(events).select("ip").distinct()
        lists = lists.join(seen, "ip", "full")
    arr = F.coalesce(F.col("event_times"), F.array().cast(T.ArrayType(T.TimestampType())))
    return lists.select(
        "ip",
        F.size(arr).cast("long").alias("total_events"),
        F.get(arr, 0).alias("first_seen"),
        F.get(arr, F.size(arr) - 1).alias("last_seen"),
    )


def update_ip_history(
    prior: DataFrame, events: DataFrame, keep: int = config.HISTORY_LENGTH, order_cols: list[str] | None = None
) -> DataFrame:
    """Merge a batch into the history table; untouched addresses are copied unchanged.

    The counter stays NULL when it was NULL and the batch has no brute-force
    event for the address; the list stays NULL when it was NULL and the batch
    has no event for it.
    """
    order_cols = order_cols or ["timestamp", "line_id"]
    bf = batch_brute_force_counts(events)
    tail = _batch_tail(events, keep, order_cols)
    base = prior.select("ip", "brute_force_count", "event_times")
    joined = base.join(bf, "ip", "full").join(tail, "ip", "full")
    count = F.when(
        F.col("brute_force_count").isNull() & F.col("n").isNull(), F.lit(None).cast("long")
    ).otherwise(F.coalesce(F.col("brute_force_count"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0)))
    empty = F.array().cast(T.ArrayType(T.TimestampType()))
    times = F.when(F.col("event_times").isNull() & F.col("batch_times").isNull(), F.lit(None).cast(T.ArrayType(T.TimestampType()))).otherwise(
        _last_n(F.concat(F.coalesce(F.col("event_times"), empty), F.coalesce(F.col("batch_times"), empty)), keep)
    )
    return joined.select("ip", count.cast("long").alias("brute_force_count"), times.alias("event_times"))


def enrich_with_history(
    prior: DataFrame,
    events: DataFrame,
    keep: int = config.HISTORY_LENGTH,
    order_cols: list[str] | None = None,
    bucket_seconds: int = RANK_BUCKET_SECONDS,
) -> DataFrame:
    """Add the counter and retained-list length of each event's address as they stood just before it.

    ``brute_force_store_count`` = stored counter (0 if none) + earlier
    brute-force events of the address; ``total_events_seen`` = min(keep,
    stored list length + earlier events).  Earlier means smaller
    ``order_cols`` (default time, then line id).  Events without an address
    get NULLs.  Every input column passes through.
    """
    order_cols = order_cols or ["timestamp", "line_id"]
    bf = _is_brute_force(F.col("tags")).cast("long")
    bucket = F.floor(epoch_second(F.col(order_cols[0])) / F.lit(bucket_seconds))
    ev = events.withColumns({"_bf": bf, "_bk": bucket})
    addressed = ev.filter(F.col("ip").isNotNull())
    within = Window.partitionBy("ip", "_bk").orderBy(*order_cols)
    ranked = addressed.withColumns(
        {
            "_k": (F.row_number().over(within) - 1).cast("long"),
            "_kb": F.coalesce(F.sum("_bf").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        }
    )
    totals = addressed.groupBy(F.col("ip").alias("_oip"), F.col("_bk").alias("_obk")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_bf").alias("_nb")
    )
    earlier = Window.partitionBy("_oip").orderBy("_obk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_oip",
        "_obk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_nb").over(earlier), F.lit(0)).alias("_off_b"),
    )
    stored = prior.select(
        F.col("ip").alias("_pip"),
        F.coalesce(F.col("brute_force_count"), F.lit(0)).alias("_pb"),
        F.size(F.coalesce(F.col("event_times"), F.array().cast("array<timestamp>"))).alias("_pn"),
    )
    # The stored values join the small per-(ip, bucket) table, never the events
    # themselves, so the only per-event join is on (ip, bucket) and a hot
    # address spreads over its buckets.
    offsets = offsets.join(stored, F.col("_oip") == F.col("_pip"), "left")
    with_off = ranked.join(offsets, (F.col("ip") == F.col("_oip")) & (F.col("_bk") == F.col("_obk")), "left")
    enriched = with_off.withColumns(
        {
            "brute_force_store_count": (
                F.coalesce(F.col("_pb"), F.lit(0)) + F.col("_off_b") + F.col("_kb")
            ).cast("long"),
            "total_events_seen": F.least(
                F.lit(keep), F.coalesce(F.col("_pn"), F.lit(0)) + F.col("_off_n") + F.col("_k")
            ).cast("long"),
        }
    )
    no_ip = ev.filter(F.col("ip").isNull()).withColumns(
        {"brute_force_store_count": F.lit(None).cast("long"), "total_events_seen": F.lit(None).cast("long")}
    )
    cols = [*events.columns, "brute_force_store_count", "total_events_seen"]
    return enriched.select(*cols).unionByName(no_ip.select(*cols))
