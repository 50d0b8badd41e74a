"""Sinks: event JSON lines, Parquet tables, the partitioned alert store and the report."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden import config
from logwarden.functions.columns import utc_date
from logwarden.operators.alerts import ALERT_SCHEMA, alert_statistics

ALERT_STORE_SCHEMA = T.StructType([*ALERT_SCHEMA.fields, T.StructField("event_date", T.DateType())])

MODEL_ALERT_SCHEMA = T.StructType([*ALERT_SCHEMA.fields[:5], T.StructField("anomaly_score", T.DoubleType()), *ALERT_SCHEMA.fields[5:]])


def write_events_json(events: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write events as gzipped JSON lines, one object per event, NULL fields as explicit ``null``.

    The default mode replaces an earlier run's output, so a rerun never duplicates.
    """
    events.write.mode(mode).option("ignoreNullFields", "false").option("compression", "gzip").json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet dataset (overwrite, never append)."""
    df.write.mode("overwrite").parquet(path)


def write_alerts(alerts: DataFrame, path: str, run: str | None = None) -> None:
    """Add the alerts of one run to the store, partitioned by run and UTC event date.

    A run never rewrites another's files.  A job that names its ``run``, such as
    by its scheduled date, can be repeated after a failure: it replaces what the
    failed attempt left.  Without a name every call adds its alerts.
    """
    dated = alerts.withColumn("event_date", utc_date(F.col("timestamp")))
    dated.write.mode("overwrite").partitionBy("event_date").parquet(f"{path}/run={quote(run or uuid.uuid4().hex, safe='')}")


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts of all runs, read with the store's declared schema."""
    return spark.read.schema(ALERT_STORE_SCHEMA).parquet(path).select(*ALERT_STORE_SCHEMA.names)


def read_model_alerts(spark: SparkSession, path: str) -> DataFrame:
    """A store of alerts that carry the model's anomaly score, read with its declared schema."""
    schema = T.StructType([*MODEL_ALERT_SCHEMA.fields, ALERT_STORE_SCHEMA["event_date"]])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def report(alerts: DataFrame, as_of=None, limit: int = config.REPORT_ALERT_LIMIT, id_col: str = "line_id") -> DataFrame:
    """One-row report: generation time, dashboard statistics and the newest ``limit`` alerts."""
    clock = config.as_of(as_of)
    folded = alert_statistics(alerts, feed_limit=limit, id_col=id_col)
    stat_cols = [c for c in folded.columns if c != "alerts"]
    return folded.select(
        F.lit(clock.iso_text).alias("generated_at"), F.struct(*stat_cols).alias("stats"), "alerts"
    )


def export_report(alerts: DataFrame, path: str, as_of=None, limit: int = config.REPORT_ALERT_LIMIT) -> None:
    """Write the report as one JSON document."""
    report(alerts, as_of, limit).coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
