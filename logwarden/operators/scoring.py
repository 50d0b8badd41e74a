"""Fusing rule hits and the anomaly score into one risk score, level and alert flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden import config
from logwarden.functions.columns import round_half_up
from logwarden.operators.rules import DEFAULT_RULES, Rule, apply_rules


def _weight(severity: Column, weights: dict[str, float], other: float) -> Column:
    expr = None
    for name, w in weights.items():
        expr = F.when(severity == F.lit(name), F.lit(w)) if expr is None else expr.when(severity == F.lit(name), F.lit(w))
    return expr.otherwise(F.lit(other))


def sigma_score(hits: Column, weights: dict[str, float] | None = None, other: float = config.LOW_WEIGHT) -> Column:
    """Largest weight among the hits' severities; 0.0 without hits."""
    weights = weights or config.SEVERITY_WEIGHTS
    return F.coalesce(F.array_max(F.transform(hits, lambda h: _weight(h["severity"], weights, other))), F.lit(0.0))


def ml_score(anomaly_score: Column) -> Column:
    """0.5 minus the anomaly score, clamped to [0, 1]; a NULL score counts as 0."""
    raw = F.lit(0.5) - F.coalesce(anomaly_score, F.lit(0.0))
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))


def risk_level(score: Column, levels=None, below: str = config.BELOW_RISK_LEVEL) -> Column:
    """Risk bucket of a final score; each bound belongs to the higher level."""
    levels = levels or config.RISK_LEVELS
    expr = None
    for name, bound in levels:
        cond = score >= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(below))


def fuse_scores(
    scored: DataFrame,
    hits_col: str = "sigma_alerts",
    anomaly_col: str | None = "anomaly_score",
    sigma_share: float = config.SIGMA_SHARE,
    ml_share: float = config.ML_SHARE,
    weights: dict[str, float] | None = None,
) -> DataFrame:
    """Add ``sigma_score``, ``ml_score`` and ``final_score``, each rounded half-up to 4 decimals.

    Without an anomaly column the anomaly score is 0, so ``ml_score`` is 0.5.
    """
    anomaly = F.col(anomaly_col) if anomaly_col and anomaly_col in scored.columns else F.lit(0.0)
    s = sigma_score(F.col(hits_col), weights)
    m = ml_score(anomaly)
    return scored.withColumns(
        {
            "sigma_score": round_half_up(s),
            "ml_score": round_half_up(m),
            "final_score": round_half_up(F.lit(sigma_share) * s + F.lit(ml_share) * m),
        }
    )


def classify_risk(scored: DataFrame, score_col: str = "final_score", out: str = "risk_level", levels=None) -> DataFrame:
    """Add the risk level of the final score: CRITICAL, HIGH, MEDIUM, LOW or INFO."""
    return scored.withColumn(out, risk_level(F.col(score_col), levels))


def analyze_events(
    featured: DataFrame,
    as_of=None,
    rules: list[Rule] | None = None,
    alert_threshold: float = config.ALERT_THRESHOLD,
) -> DataFrame:
    """Full verdict per event: rule hits, anomaly result, fused scores, risk level and alert flag.

    ``featured`` carries the window and event features.  When it already has
    ``anomaly_score`` and ``is_anomaly`` columns (from a model) they are used;
    otherwise the anomaly score is 0.0 and ``is_anomaly`` false.  Adds
    ``analyzed_at`` (the run's clock), ``sigma_alerts``, ``ml_result``,
    ``scores`` and ``alert``; every other column passes through.
    """
    clock = config.as_of(as_of)
    df = apply_rules(featured, rules or DEFAULT_RULES)
    has_model = "anomaly_score" in df.columns
    if not has_model:
        df = df.withColumns({"anomaly_score": F.lit(0.0), "is_anomaly": F.lit(False)})
    df = classify_risk(fuse_scores(df))
    out = df.withColumns(
        {
            "analyzed_at": F.lit(clock.moment).cast("timestamp"),
            "ml_result": F.struct(
                F.coalesce(F.col("anomaly_score"), F.lit(0.0)).cast("double").alias("anomaly_score"),
                F.coalesce(F.col("is_anomaly"), F.lit(False)).alias("is_anomaly"),
            ),
            "scores": F.struct(
                F.col("sigma_score").cast("double").alias("sigma_score"),
                F.col("ml_score").cast("double").alias("ml_score"),
                F.col("final_score").cast("double").alias("final_score"),
                F.col("risk_level").alias("risk_level"),
            ),
            "alert": F.col("final_score") >= F.lit(alert_threshold),
        }
    )
    return out.drop("anomaly_score", "is_anomaly", "sigma_score", "ml_score", "final_score", "risk_level")
