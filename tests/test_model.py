"""Isolation-forest properties: outliers score lowest, bounded flags, stable scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logwarden.operators import anomaly as M


def training_rows(spark, n=2000, outliers=10):
    rng = np.random.default_rng(7)
    normal = rng.normal(0, 1, size=(n, 9))
    # Made-up outliers planted far from the bulk of the rows.
    far = rng.normal(12, 1, size=(outliers, 9))
    data = [(i, [float(x) for x in row]) for i, row in enumerate(np.vstack([normal, far]))]
    return spark.createDataFrame(data, "line_id long, features array<double>")


def test_outliers_score_lowest_and_flags_bounded(spark):
    df = training_rows(spark)
    model = M.fit_isolation_forest(df)
    scored = model.score(df).toPandas().sort_values("anomaly_score")
    assert set(scored["line_id"].head(10)) == set(range(2000, 2010))
    # Rows strictly below the linearly interpolated 5% quantile: at most floor(0.05 (n - 1)) + 1.
    n = len(scored)
    assert scored["is_anomaly"].sum() <= int(0.05 * (n - 1)) + 1
    assert (scored["anomaly_score"] < 0).sum() <= scored["is_anomaly"].sum()


def test_scores_survive_repartition_and_save(spark, scratch_dir):
    df = training_rows(spark, n=600, outliers=5)
    model = M.fit_isolation_forest(df, trees=20)
    first = {r["line_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in model.score(df).collect()}
    again = {r["line_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in model.score(df.repartition(7)).collect()}
    assert first == again
    M.save_model(spark, model, f"{scratch_dir}/model")
    loaded = M.load_model(spark, f"{scratch_dir}/model")
    reloaded = {r["line_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in loaded.score(df).collect()}
    assert reloaded == first


def test_refit_is_deterministic(spark):
    df = training_rows(spark, n=400, outliers=4)
    a = M.fit_isolation_forest(df, trees=10)
    b = M.fit_isolation_forest(df.repartition(5), trees=10)
    # Scaler sums may differ in the last bit with the summation order; the trees may not.
    assert abs(a.params["offset"] - b.params["offset"]) < 1e-9
    na = a.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    nb = b.nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    structure = ["tree_id", "node_id", "feature", "left", "right", "size", "depth"]
    assert na[structure].equals(nb[structure])
    assert np.allclose(na["threshold"], nb["threshold"], atol=1e-9)


def test_missing_model_scores_zero(spark, scratch_dir):
    assert M.load_model(spark, f"{scratch_dir}/nothing") is None
    df = spark.createDataFrame([(1, [0.0] * 9)], "line_id long, features array<double>")
    row = M.score_or_default(df, None).first()
    assert (row["anomaly_score"], row["is_anomaly"]) == (0.0, False)


def test_equal_vectors_equal_scores(spark):
    df = training_rows(spark, n=300, outliers=3)
    dup = df.unionByName(df.withColumn("line_id", F.col("line_id") + 10_000))
    model = M.fit_isolation_forest(df, trees=10)
    got = {r["line_id"]: r["anomaly_score"] for r in model.score(dup).collect()}
    assert all(got[i] == got[i + 10_000] for i in range(303))


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1, [1.0] * 9), (2, [3.0] + [1.0] * 8)], "line_id long, features array<double>")
    rows = sorted(M.fit_scaler(df).collect(), key=lambda r: r["feature_index"])
    assert (rows[0]["mean"], rows[0]["scale"]) == (2.0, 1.0)
    assert rows[1]["scale"] == 1.0 and rows[1]["feature"] == "attempts_5min"


def test_training_scores_equal_rescoring(spark):
    df = training_rows(spark, n=500, outliers=5)
    model = M.fit_isolation_forest(df, trees=15)
    kept = {r["line_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in model.training_scores().collect()}
    fresh = {r["line_id"]: (r["anomaly_score"], r["is_anomaly"]) for r in model.score(df).collect()}
    assert kept == fresh


def test_percentile_equals_numpy(spark):
    values = [float(v) for v in np.random.default_rng(1).integers(0, 60, 501) / 7]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for share in (0.0, 0.05, 0.5, 1.0):
        assert M.exact_percentile(table, "v", share) == pytest.approx(np.percentile(values, 100 * share), abs=1e-12)


def test_filtered_verdicts_score_each_row_once(spark, capsys):
    df = training_rows(spark, n=300, outliers=3)
    model = M.fit_isolation_forest(df, trees=5)
    flagged = model.score(df).filter("is_anomaly AND anomaly_score < 0")
    capsys.readouterr()
    flagged.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython [score(") == 1
    assert flagged.count() > 0
