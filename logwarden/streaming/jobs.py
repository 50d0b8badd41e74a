"""Structured Streaming forms of ingestion, per-address history and brute-force counters.

The stateless stages (parse, normalise, clean) are the batch operators applied
unchanged to a streaming DataFrame.  Progress is checkpointed with the query,
and a repeated micro-batch replaces what it wrote before, so a stopped query
restarted on the same checkpoint neither loses nor repeats input.

Every ``start_*`` function starts a query and returns it; the caller decides
the trigger (``available_now`` drains what is there and stops).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logwarden import config
from logwarden.operators import history as H
from logwarden.operators.normalize import clean_logs
from logwarden.plans import pipeline as PL
from logwarden.sources import history_store as HS
from logwarden.sources import logs as SRC

LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("collector", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
AGENT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("agent_host", T.StringType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def _writer(df: DataFrame, checkpoint: str, available_now: bool) -> DataStreamWriter:
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files arriving in ``path``, read with a declared schema."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(path)


# Ingestion -------------------------------------------------------------------------


def ingest_stream(lines: DataFrame, as_of=None, value_col: str = "value") -> DataFrame:
    """Any stream with a text column, parsed, normalised and cleaned as lines arrive (no watermark)."""
    return PL.clean_events(lines, as_of, value_col)


def start_ingest(lines: DataFrame, out: str, checkpoint: str, as_of=None, available_now: bool = True) -> StreamingQuery:
    """Append the cleaned events of a line stream to the Parquet event table at ``out``.

    The stream needs a text column ``value``; a ``line_id`` is kept if it has one.
    """
    events = ingest_stream(lines, as_of)
    events = events.select(*[c for c in ("line_id",) if c in events.columns], *SRC.EVENT_COLUMNS)
    return _writer(events, checkpoint, available_now).format("parquet").outputMode("append").start(out)


def start_agent_ingest(records: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append agent records, expanded into the 13 event fields, to the raw event table at ``out``."""
    events = SRC.read_events_json(records).select("record_id", *SRC.EVENT_COLUMNS)
    return _writer(events, checkpoint, available_now).format("parquet").outputMode("append").start(out)


def start_unique_agent_ingest(
    records: DataFrame, out: str, checkpoint: str, available_now: bool = True, resent_within: str | None = None
) -> StreamingQuery:
    """Append the cleaned events of agent records to the event table at ``out``, each ``record_id`` once.

    The query's state remembers the ids it has seen, also over restarts: all of
    them, or with ``resent_within`` (such as ``"7 days"`` of ``shipped_at``) those
    that may still be sent again.  For many ids, run it with Spark's RocksDB
    state store, which keeps them on disk.
    """
    if resent_within:
        once = records.withWatermark("shipped_at", resent_within).dropDuplicatesWithinWatermark(["record_id"])
    else:
        once = records.dropDuplicates(["record_id"])
    events = clean_logs(SRC.read_events_json(once)).select("record_id", *SRC.EVENT_COLUMNS)
    return _writer(events, checkpoint, available_now).format("parquet").outputMode("append").start(out)


# Text log files ---------------------------------------------------------------------


def _percent_decoded(text: Column) -> Column:
    # A plus is an ordinary character in file names.
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def read_log_files(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of text files below ``root``: ``source`` and ``value``.

    Files lie in one folder per log, named ``source=<name>`` with special
    characters percent-encoded, as Spark names the folders of a partitioned table.
    Folders and files may be added while the stream runs, whatever their dates;
    a file is read once and must be complete when it appears.  A line ends at LF,
    CR or CR LF.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    # The path is itself percent-encoded, so the name is encoded twice.
    name = F.regexp_replace(_percent_decoded(folder), "^source=", "")
    return reader.text(root).select(_percent_decoded(name).alias("source"), "value")


def start_log_file_ingest(files: DataFrame, out: str, checkpoint: str, as_of=None, available_now: bool = True) -> StreamingQuery:
    """Append the cleaned events of :func:`read_log_files`, with their ``source``, to the event table at ``out``."""
    events = ingest_stream(files, as_of).select("source", *SRC.EVENT_COLUMNS)
    return _writer(events, checkpoint, available_now).format("parquet").outputMode("append").start(out)


# Per-address history ------------------------------------------------------------------

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("brute_force_store_count", T.LongType()),
        T.StructField("total_events_seen", T.LongType()),
    ]
)


def start_history(
    events: DataFrame,
    prior: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    keep: int = config.HISTORY_LENGTH,
    order_cols: tuple[str, ...] = ("received_at", "line_id"),
) -> StreamingQuery:
    """Enrich events with their address's history as it stood before them, and carry the history on.

    Each micro-batch takes its events in ``order_cols`` order, reads the
    history of their addresses and writes ``out/events/batch=<id>`` and, as one
    version of ``out/history``, the addresses it changed (``prior`` is what the
    first one starts from).  A repeated micro-batch overwrites its own folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch_id:
            HS.begin(prior, f"{out}/history")
        arrived = batch.select(*dict.fromkeys(["line_id", "ip", "timestamp", "tags", *order_cols])).persist()
        before = HS.add_changes(arrived, f"{out}/history", batch_id, keep, list(order_cols))
        enriched = H.enrich_with_history(before, arrived, keep, list(order_cols))
        enriched.select(*ENRICHED_SCHEMA.names).write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
        arrived.unpersist()

    return _writer(events, checkpoint, available_now).foreachBatch(write).start()


def enriched_events(spark: SparkSession, out: str) -> DataFrame:
    """The events that :func:`start_history` has enriched so far."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/events").select(*ENRICHED_SCHEMA.names)


def current_history(spark: SparkSession, out: str) -> DataFrame:
    """The history after the last micro-batch of :func:`start_history`."""
    return HS.history_as_of(spark, f"{out}/history")


# Brute-force counters ---------------------------------------------------------------


def brute_force_count_stream(events: DataFrame) -> DataFrame:
    """Running brute-force event count per address (a keyed streaming aggregate)."""
    bf = F.coalesce(F.array_contains(F.col("tags"), "brute_force"), F.lit(False))
    return events.filter(F.col("ip").isNotNull() & bf).groupBy("ip").agg(F.count(F.lit(1)).alias("streamed"))


def start_brute_force_counts(events: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's changed counters to ``out/changes/batch=<id>``.

    Rewriting a batch's own folder on retry makes the sink idempotent; the
    current counter of an address is its row from the highest batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/changes/batch={batch_id}"
        )

    return _writer(brute_force_count_stream(events), checkpoint, available_now).outputMode("update").foreachBatch(write).start()


def current_brute_force_counts(spark: SparkSession, out: str, prior: DataFrame) -> DataFrame:
    """Counters now: stored counter plus the latest streamed count of each address."""
    changes = spark.read.parquet(f"{out}/changes")
    latest = changes.groupBy("ip").agg(F.max_by("streamed", "batch").alias("streamed"))
    counters = prior.filter(F.col("brute_force_count").isNotNull()).select("ip", "brute_force_count")
    return counters.join(latest, "ip", "full").select(
        "ip", (F.coalesce(F.col("brute_force_count"), F.lit(0)) + F.coalesce(F.col("streamed"), F.lit(0))).cast("long").alias(
            "brute_force_count"
        )
    )
