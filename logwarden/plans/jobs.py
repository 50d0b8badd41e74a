"""Batch jobs that read the input tables and write stores, each a function of ``(spark, folder)``.

Every job writes into a fresh folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``), never over data it reads, and returns the
stored result read back with its declared schema.  Library functions with
explicit paths (``run_*``) do the work; the ``(spark, folder)`` functions pick
the paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden import config
from logwarden.functions.columns import utc_date
from logwarden.operators import alerts as A
from logwarden.operators import anomaly as M
from logwarden.operators import features as FE
from logwarden.operators import history as H
from logwarden.operators import normalize as N
from logwarden.operators import quality as QL
from logwarden.operators import rules as R
from logwarden.operators import scoring as S
from logwarden.plans import pipeline as PL
from logwarden.plans.queries import AS_OF, DETECT_COLS, EVENT_OUT, _cleaned, _events, _featured, _history, _lines, _normalized, _table
from logwarden.session import input_partitions, materialize, new_output_dir
from logwarden.sources import history_store as HS
from logwarden.sources import logs as SRC
from logwarden.sources import sinks as SK
from logwarden.streaming import live

JSON_EVENT_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), *SRC.EVENT_SCHEMA.fields])
AGENT_FEATURE_COLUMNS = [
    "record_id", *SRC.EVENT_COLUMNS, "attempts_5min", "distinct_users_5min", "avg_severity_5min",
    "brute_force_flag", "privilege_flag", "hour_of_day", "is_night", "has_ip",
]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return SRC.spread(_table(spark, folder, "agent_events"), "record_id", input_partitions(spark))


# Raw-line audits -------------------------------------------------------------


def parse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per collector, source and parsed format, blank rows included."""
    return QL.parse_coverage(_lines(spark, folder), AS_OF)


def quarantine_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that yield no dated event, stored in their own folder for reprocessing."""
    out = new_output_dir(spark, "quarantine")
    QL.quarantine_log_lines(_lines(spark, folder), AS_OF).select("line_id", "received_at", "value", "reason").write.parquet(out)
    return spark.read.parquet(out)


# Event JSON --------------------------------------------------------------------


def read_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Agent records expanded into the 13 event fields (malformed bodies as NULLs)."""
    return SRC.read_events_json(_records(spark, folder)).select("record_id", *SRC.EVENT_COLUMNS)


def run_ingest(lines: DataFrame, out: str, as_of=None) -> None:
    """Parse and normalise every non-blank line and write the event table as JSON lines (replacing ``out``)."""
    SK.write_events_json(PL.normalized_lines(lines, as_of).select(*EVENT_OUT), out)


def ingest_raw_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The ingestion job: raw lines to the JSON event table, read back with its schema."""
    out = new_output_dir(spark, "events-json")
    run_ingest(_lines(spark, folder), out, AS_OF)
    return spark.read.schema(JSON_EVENT_SCHEMA).json(out)


def write_events_json(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised events written as JSON lines and read back unchanged."""
    out = new_output_dir(spark, "events-json")
    SK.write_events_json(_normalized(spark, folder).select(*EVENT_OUT), out)
    return spark.read.schema(JSON_EVENT_SCHEMA).json(out)


def rejected_agent_events(spark: SparkSession, folder: str) -> DataFrame:
    """Agent records the feature job drops, with the reason, stored in a quarantine folder."""
    out = new_output_dir(spark, "rejected")
    QL.rejected_agent_events(_records(spark, folder)).select("record_id", "reason", "body").write.parquet(out)
    return spark.read.parquet(out)


# Feature job over agent records ------------------------------------------------


def run_feature_etl(events: DataFrame, out: str, id_col: str = "record_id") -> DataFrame:
    """Clean events, add window features and flags, write ``features`` and ``ip_aggregates``.

    The profile is computed from the written features, not from a second
    read of the input.  Both outputs replace earlier runs.  Returns the
    features as stored.
    """
    cleaned = N.clean_logs(events)
    featured = PL.featured_events(materialize(cleaned, "clean-events"))
    SK.write_parquet(featured.select(id_col, *AGENT_FEATURE_COLUMNS[1:]), f"{out}/features")
    stored = events.sparkSession.read.parquet(f"{out}/features")
    SK.write_parquet(FE.ip_profiles(stored), f"{out}/ip_aggregates")
    return stored


def feature_etl(spark: SparkSession, folder: str) -> DataFrame:
    """The batch feature job over agent-shipped JSON records."""
    out = new_output_dir(spark, "feature-etl")
    events = SRC.read_events_json(_records(spark, folder))
    return run_feature_etl(events, out).select(*AGENT_FEATURE_COLUMNS)


def write_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address profiles written as an unpartitioned Parquet dataset."""
    out = new_output_dir(spark, "ip-profiles")
    cols = ["ip", "user", "hostname", "severity", "timestamp", "tags"]
    SK.write_parquet(FE.ip_profiles(FE.event_features(_cleaned(spark, folder, cols))), out)
    return spark.read.parquet(out)


# Alert store -------------------------------------------------------------------


def write_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts appended to a store partitioned by event date, read back with the declared schema."""
    out = new_output_dir(spark, "alerts")
    alerts = A.build_alerts(PL.analyzed_events(_featured(spark, folder), AS_OF))
    SK.write_alerts(alerts, out)
    return SK.read_alerts(spark, out)


def run_detection(lines: DataFrame, store: str, as_of=None, run: str | None = None) -> None:
    """End-to-end batch detection without a model: raw lines to alerts appended to ``store``.

    Window features are computed over all cleaned events before any filter.  A
    job that names its ``run`` can be repeated without storing alerts twice.
    """
    clock = config.as_of(as_of)
    cols = ["line_id", "ip", "user", "severity", "timestamp", "tags", "message"]
    events = materialize(N.clean_logs(PL.normalized_lines(lines, clock).select(*cols)), "events")
    alerts = A.build_alerts(PL.analyzed_events(PL.featured_events(events), clock))
    SK.write_alerts(alerts, store, run)


def run_model_detection(lines: DataFrame, model_dir: str, store: str, as_of=None) -> None:
    """End-to-end batch detection with the model saved under ``model_dir``: alerts of rules and model appended to ``store``.

    Nothing is trained.  If the model's tables are missing, the alerts are those
    of :func:`run_detection`, with an anomaly score of 0.
    """
    clock = config.as_of(as_of)
    cols = ["line_id", "ip", "user", "severity", "timestamp", "tags", "message"]
    events = materialize(N.clean_logs(PL.normalized_lines(lines, clock).select(*cols)), "events")
    verdicts = score_with_model(PL.featured_events(events), M.load_model(lines.sparkSession, model_dir))
    alerts = verdicts.filter("alert").withColumn("mitre_tags", F.transform("sigma_alerts", lambda h: h["mitre"]))
    SK.write_alerts(alerts.select(*SK.MODEL_ALERT_SCHEMA.names), store)


def run_joint_detection(events: DataFrame, store: str) -> None:
    """Rule hits over events of several sources together, appended to ``store``.

    ``events`` are cleaned events with ``source`` and ``event_id``.  Frames and
    groups hold all sources, so attempts spread over them add up.
    """
    featured = PL.featured_events(events.withColumn("tags", F.coalesce("tags", F.array().cast("array<string>"))))
    scored = S.classify_risk(S.fuse_scores(R.apply_rules(featured))).filter(F.size("sigma_alerts") > 0)
    SK.write_alerts(
        scored.select(
            "source", "event_id", "timestamp", "hostname", "ip", "user", "message", "attempts_5min", "risk_level", "final_score",
            F.transform("sigma_alerts", lambda h: h["mitre"]).alias("mitre_tags"),
        ),
        store,
    )


def detect_alerts_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The detection job: alerts it appends to a fresh store."""
    store = new_output_dir(spark, "alert-store")
    run_detection(_lines(spark, folder), store, AS_OF)
    return SK.read_alerts(spark, store).drop("event_date")


# History versions --------------------------------------------------------------


def run_daily_detection(events: DataFrame, root: str, as_of=None, merge_every: int = 7) -> str:
    """One detection run for each UTC day of ``received_at``, as a daily schedule would.  Returns the alert store."""
    spark, store = events.sparkSession, f"{root}/alerts"
    events.withColumn("_day", utc_date(F.col("received_at"))).write.mode("overwrite").partitionBy("_day").parquet(f"{root}/events-by-day")
    dated = spark.read.parquet(f"{root}/events-by-day")
    for day in sorted(r["_day"] for r in dated.select("_day").distinct().collect()):
        live.detect_day(dated.filter(F.col("_day") == F.lit(day)), day, store, as_of, merge_every)
    return store


def daily_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The alert store after a run for each day of arrivals: late lines have corrected earlier verdicts."""
    events = _cleaned(spark, folder, [*DETECT_COLS, "received_at"])
    return live.reported_alerts(spark, run_daily_detection(events, new_output_dir(spark, "daily-detection"), AS_OF))


def run_history_update(prior: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Write the merged history as a new version at ``out`` and return it.

    The prior version is only read, so a retried run starts again from it
    and cannot count a batch twice.
    """
    H.update_ip_history(prior, events).write.parquet(out)
    return prior.sparkSession.read.schema(H.HISTORY_SCHEMA).parquet(out)


def update_ip_history(spark: SparkSession, folder: str) -> DataFrame:
    """History table after merging the whole batch, stored as a new version."""
    events = _events(spark, folder, ["line_id", "ip", "timestamp", "tags"])
    return run_history_update(_history(spark, folder), events, new_output_dir(spark, "ip-history"))


def run_daily_rollforward(prior: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Apply the events one UTC day at a time, writing each day's state as a new version.

    The list of days is one small aggregate; each day reads the previous
    version and writes the next, as a daily batch would.
    """
    spark = prior.sparkSession
    # The events are laid out by day once, so each daily batch reads one partition.
    events.withColumn("_day", utc_date(F.col("timestamp"))).write.partitionBy("_day").parquet(f"{root}/events-by-day")
    dated = spark.read.parquet(f"{root}/events-by-day")
    days = [r["_day"] for r in dated.select("_day").distinct().orderBy("_day").collect()]
    state = prior.select("ip", "brute_force_count", "event_times")
    for day in days:
        batch = dated.filter(F.col("_day") == F.lit(day)).drop("_day")
        state = run_history_update(state, batch, f"{root}/state/{day.isoformat()}")
    return state


def daily_history_rollforward(spark: SparkSession, folder: str) -> DataFrame:
    """History rolled forward day by day; equals merging all events at once."""
    events = _events(spark, folder, ["line_id", "ip", "timestamp", "tags"])
    return run_daily_rollforward(_history(spark, folder), events, new_output_dir(spark, "ip-history-daily"))


def run_history_changes(prior: DataFrame, events: DataFrame, root: str) -> str:
    """Apply events day by day of arrival; each day writes only the addresses it changed.  Returns the history store.

    ``events`` hold ``received_at`` and ``line_id``, which order them.
    """
    spark, store = prior.sparkSession, f"{root}/history"
    events.withColumn("_day", F.unix_date(utc_date(F.col("received_at")))).write.partitionBy("_day").parquet(f"{root}/events-by-day")
    dated = spark.read.parquet(f"{root}/events-by-day")
    HS.begin(prior, store)
    # One small number per calendar day.
    for day in sorted(r["_day"] for r in dated.select("_day").distinct().collect()):
        HS.add_changes(dated.filter(F.col("_day") == day).drop("_day"), store, day, order_cols=["received_at", "line_id"])
    return store


def ip_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each day of arrivals changed in the per-address history."""
    events = _events(spark, folder, ["line_id", "ip", "timestamp", "tags", "received_at"])
    store = run_history_changes(_history(spark, folder), events, new_output_dir(spark, "ip-history-changes"))
    changed = HS.changes(spark, store).filter(F.col("version") > HS.START)
    return changed.select(F.date_from_unix_date(F.col("version").cast("int")).alias("change_date"), "ip", "brute_force_count", "event_times")


# Anomaly model -------------------------------------------------------------------


def _training_features(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(FE.feature_matrix(_featured(spark, folder)).select("line_id", "features"), "features")


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of each model feature over all events."""
    return M.fit_scaler(_training_features(spark, folder))


def run_training(features: DataFrame, model_dir: str, id_col: str = "line_id", **params) -> M.AnomalyModel:
    """Fit the scaler and forest on the feature vectors and save them as tables under ``model_dir``."""
    model = M.fit_isolation_forest(features, id_col=id_col, **params)
    M.save_model(features.sparkSession, model, model_dir)
    return model


def train_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the model; returns its parameters with node and flag counts."""
    features = _training_features(spark, folder)
    model_dir = new_output_dir(spark, "model")
    model = run_training(features, model_dir)
    scored = M.load_model(spark, model_dir).score(features)
    flagged = scored.filter(F.col("is_anomaly")).count()
    nodes = spark.read.schema(M.NODE_SCHEMA).parquet(f"{model_dir}/forest").count()
    params = spark.read.schema(M.PARAM_SCHEMA).parquet(f"{model_dir}/params")
    return params.select("*", F.lit(nodes).cast("long").alias("nodes"), F.lit(flagged).cast("long").alias("flagged_rows"))


def score_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every event scored by a forest trained on all events."""
    model = M.fit_isolation_forest(_training_features(spark, folder))
    return model.training_scores().select("line_id", "anomaly_score", "is_anomaly")


def model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from a model saved as tables and reloaded in a separate step."""
    features = _training_features(spark, folder)
    model_dir = new_output_dir(spark, "model")
    run_training(features, model_dir)
    return M.score_or_default(features, M.load_model(spark, model_dir)).select("line_id", "anomaly_score", "is_anomaly")


def score_with_model(featured: DataFrame, model: M.AnomalyModel | None) -> DataFrame:
    """Rule hits, anomaly score and fused risk of every featured event."""
    vectors = FE.feature_matrix(R.apply_rules(featured))
    scored = M.score_or_default(vectors, model)
    fused = S.classify_risk(S.fuse_scores(scored))
    return fused.withColumn("alert", F.col("final_score") >= F.lit(config.ALERT_THRESHOLD))


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Events scored with the saved model tables and fused with rule hits."""
    featured = materialize(_featured(spark, folder), "featured")
    features = FE.feature_matrix(featured).select("line_id", "features")
    model_dir = new_output_dir(spark, "model")
    run_training(features, model_dir)
    return score_with_model(featured, M.load_model(spark, model_dir)).select(
        "line_id", "anomaly_score", "is_anomaly", "sigma_score", "ml_score", "final_score", "risk_level", "alert"
    )


# Report ---------------------------------------------------------------------------


def alert_report(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard report: statistics and the newest 1,000 alerts as one JSON document, read back."""
    out = new_output_dir(spark, "report")
    alerts = materialize(A.build_alerts(PL.analyzed_events(_featured(spark, folder), AS_OF)), "alerts")
    SK.export_report(alerts, out, AS_OF)
    return spark.read.schema(SK.report(alerts, AS_OF).schema).json(out)
