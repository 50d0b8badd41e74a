"""Per-address history kept as changes: each version holds only the addresses it changed.

A version is a micro-batch or a day.  The state as of any version is the newest
row of each address up to it, so writing costs what the new events cost, and no
past state is lost.  A repeated version replaces its own folder and is not
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden import config
from logwarden.operators.history import HISTORY_SCHEMA, update_ip_history

#: The version of the history that the first changes build on.
START = -1
STORED = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("version", T.LongType())])


def begin(prior: DataFrame, store: str) -> None:
    """Write the history that the store starts from."""
    prior.select(*HISTORY_SCHEMA.names).write.mode("overwrite").parquet(f"{store}/version={START}")


def changes(spark: SparkSession, store: str) -> DataFrame:
    """Every stored row with its ``version``, the starting history included."""
    return spark.read.schema(STORED).parquet(store)


def history_as_of(spark: SparkSession, store: str, version: int | None = None, addresses: DataFrame | None = None) -> DataFrame:
    """The history after ``version`` (the newest if none is named), of all addresses or those in ``addresses``."""
    rows = changes(spark, store)
    if version is not None:
        rows = rows.filter(F.col("version") <= version)
    if addresses is not None:
        rows = rows.join(addresses.select("ip"), "ip", "left_semi")
    newest = F.max_by(F.struct("brute_force_count", "event_times"), "version").alias("state")
    return rows.groupBy("ip").agg(newest).select("ip", "state.*")


def add_changes(
    events: DataFrame, store: str, version: int, keep: int = config.HISTORY_LENGTH, order_cols: list[str] | None = None
) -> DataFrame:
    """Write what ``events`` change as ``version`` and return the history of their addresses before them."""
    spark = events.sparkSession
    before = history_as_of(spark, store, version - 1, events.filter(F.col("ip").isNotNull()).select("ip").distinct())
    update_ip_history(before, events, keep, order_cols).write.mode("overwrite").parquet(f"{store}/version={version}")
    return before
