"""Exact quantiles of every group, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import materialize

#: Widths of the ranges that narrow a quantile down, in units of the value: for microseconds an hour, then a second.
WIDTHS = (3_600_000_000, 1_000_000)


def group_quantiles(df: DataFrame, key: str, value: str, shares: dict[str, float], widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """``key`` and, for each named share, the smallest value that at least this share of the group's rows do not exceed.

    ``value`` is a whole number; rows where it is null do not count.  Null keys
    form a group.  Equal values are counted first.  Then the quantile's range is
    found among ranges of the first width, inside it among those of the next, and
    at last among single values, so each step ranks only the ranges of one range.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(key).alias("key"), F.col(value).alias("value")).agg(F.count("*").alias("n"))
    counts = materialize(counts, "value-counts")
    # A share of 0.99 is 99 in 100 here, not the binary fraction next to it.
    ranks = [
        F.struct(F.lit(name).alias("name"), F.ceil(F.col("total") * F.lit(str(share)).cast("decimal(9,6)")).cast("long").alias("rank"))
        for name, share in shares.items()
    ]
    wanted = counts.groupBy("key").agg(F.sum("n").alias("total")).select(F.col("key").alias("group"), F.inline(F.array(*ranks)))

    def narrowed(sizes: DataFrame) -> DataFrame:
        """The range that holds each wanted rank, and the rank inside it."""
        upto = sizes.withColumn("upto", F.sum("n").over(Window.partitionBy("group", "name").orderBy("low")))
        first = F.min(F.struct("low", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))).alias("at")
        return upto.filter(F.col("upto") >= F.col("rank")).groupBy("group", "name").agg(first).select("group", "name", "at.*")

    low = lambda width: F.floor(F.col("value") / width) * width if width > 1 else F.col("value")
    first, *finer = widths
    sizes = counts.groupBy("key", low(first).alias("low")).agg(F.sum("n").alias("n"))
    found = narrowed(sizes.join(wanted, sizes["key"].eqNullSafe(wanted["group"])).drop("key"))
    for outer, width in zip(widths, (*finer, 1)):
        ranges = found.withColumnRenamed("low", "outer")
        inside = counts.join(ranges, counts["key"].eqNullSafe(ranges["group"]) & (low(outer) == ranges["outer"]))
        found = narrowed(inside.groupBy("group", "name", "rank", low(width).alias("low")).agg(F.sum("n").alias("n")))
    return found.groupBy(F.col("group").alias(key)).agg(*[F.max(F.when(F.col("name") == name, F.col("low"))).alias(name) for name in shares])
