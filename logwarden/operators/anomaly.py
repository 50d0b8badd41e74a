"""Isolation-forest anomaly model (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

* The scaler is one aggregate: mean and population standard deviation per
  feature (a zero deviation scales by 1).
* Training never sees more than ``trees * sample`` rows: a pool is taken by
  seeded hash order with a distributed top-k, and each tree keeps the
  ``sample`` pool rows of smallest per-tree hash.  Trees grow in parallel,
  one ``applyInPandas`` group per tree, each with its own seeded generator,
  so a forest does not depend on partitioning or executor.
* A tree has at most ``2 * sample - 1`` nodes, so the forest is small enough
  to ship to every task; scoring is a vectorised NumPy traversal inside an
  Arrow-batched ``pandas_udf``.
* Path length is leaf depth plus ``c(leaf size)``; the raw score is
  ``-2 ** (-mean path / c(sample))``, and ``anomaly_score`` is raw minus the
  ``contamination`` quantile of raw over all training rows (negative means
  anomalous).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden import config
from logwarden.session import materialize
from logwarden.functions.columns import round_half_up, utc_date

EULER_GAMMA = 0.5772156649

SCALER_SCHEMA = T.StructType(
    [
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)
NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.LongType()),
        T.StructField("depth", T.IntegerType()),
    ]
)
PARAM_SCHEMA = T.StructType(
    [
        T.StructField("trees", T.IntegerType()),
        T.StructField("sample", T.IntegerType()),
        T.StructField("contamination", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("offset", T.DoubleType()),
        T.StructField("training_rows", T.LongType()),
    ]
)


def average_path(m: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of m points."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


# Scaler ---------------------------------------------------------------------


def _moments(df: DataFrame, features_col: str, width: int) -> DataFrame:
    """One row: row count, and mean and population deviation of each position."""
    x = F.col(features_col)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(x[i]).alias(f"m{i}") for i in range(width)],
        *[F.stddev_pop(x[i]).alias(f"s{i}") for i in range(width)],
    )


def fit_scaler(
    df: DataFrame, features_col: str = "features", names: list[str] | None = None, moments: DataFrame | None = None
) -> DataFrame:
    """Mean and population standard deviation of each vector position (one row per feature)."""
    names = names or config.FEATURE_NAMES
    stats = moments if moments is not None else _moments(df, features_col, len(names))
    rows = [
        F.struct(
            F.lit(i).alias("feature_index"),
            F.lit(n).alias("feature"),
            F.col(f"m{i}").cast("double").alias("mean"),
            F.when(F.coalesce(F.col(f"s{i}"), F.lit(0.0)) == 0.0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
        )
        for i, n in enumerate(names)
    ]
    return stats.select(F.inline(F.array(*rows)))


def scaler_arrays(scaler: DataFrame) -> tuple[list[float], list[float]]:
    """The scaler's means and scales in feature order (one small row per feature)."""
    rows = sorted(scaler.collect(), key=lambda r: r["feature_index"])
    return [float(r["mean"]) for r in rows], [float(r["scale"]) for r in rows]


def standardized(features: Column, means: list[float], scales: list[float]) -> Column:
    """(x - mean) / scale per position, with the scaler as literals."""
    m = F.array(*[F.lit(v) for v in means])
    s = F.array(*[F.lit(v) for v in scales])
    return F.transform(features, lambda v, i: (v - F.get(m, i)) / F.get(s, i))


# Forest ---------------------------------------------------------------------


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns (node_id, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        nid = len(nodes)
        nodes.append([nid, -1, 0.0, -1, -1, int(len(idx)), depth])
        if depth >= max_depth or len(idx) <= 1:
            return nid
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            return nid
        f = int(rng.choice(candidates))
        thr = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= thr
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[nid][1:5] = [f, thr, left, right]
        return nid

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _tree_grower(seed: int, sample: int, id_col: str, x_col: str):
    max_depth = int(math.ceil(math.log2(max(sample, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        pdf = pdf.sort_values([id_col]).reset_index(drop=True)
        x = np.stack(pdf[x_col].to_numpy()).astype(float)
        rng = np.random.default_rng([seed, tree_id])
        rows = _grow(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node_id", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree_id", tree_id)
        return out

    return grow


def exact_percentile(df: DataFrame, column: str, share: float) -> float:
    """The percentile with linear interpolation, without gathering the values in one task.

    Equal values are counted, the counts are dealt out by value range, and only
    the ranges that hold the two ranks to interpolate between are ranked.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n")).repartitionByRange("value")
    counts = materialize(counts.withColumn("part", F.spark_partition_id()), "value-counts")
    # One row for each range.
    parts = counts.groupBy("part").agg(F.sum("n").alias("n"), F.min("value").alias("least")).orderBy("least").collect()
    place = share * (sum(p.n for p in parts) - 1)
    found = []
    for rank in (math.floor(place), math.ceil(place)):
        before = 0
        for part in parts:
            if rank < before + part.n:
                break
            before += part.n
        upto = F.sum("n").over(Window.partitionBy("part").orderBy("value"))
        inside = counts.filter(F.col("part") == part.part).withColumn("upto", upto)
        found.append(inside.filter(F.col("upto") > rank - before).agg(F.min("value")).first()[0])
    return float(found[0] + (found[1] - found[0]) * (place - math.floor(place)))


@dataclass
class Forest:
    """A trained forest as dense per-tree node arrays, plus its scoring constants."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray
    sample: int
    max_depth: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, sample: int) -> Forest:
        trees = int(nodes["tree_id"].max()) + 1
        width = int(nodes["node_id"].max()) + 1
        feature = np.full((trees, width), -1, dtype=np.int64)
        threshold = np.zeros((trees, width))
        left = np.zeros((trees, width), dtype=np.int64)
        right = np.zeros((trees, width), dtype=np.int64)
        leaf_path = np.zeros((trees, width))
        t = nodes["tree_id"].to_numpy()
        n = nodes["node_id"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        threshold[t, n] = nodes["threshold"].to_numpy()
        left[t, n] = np.maximum(nodes["left"].to_numpy(), 0)
        right[t, n] = np.maximum(nodes["right"].to_numpy(), 0)
        leaf_path[t, n] = nodes["depth"].to_numpy() + np.array([average_path(s) for s in nodes["size"].to_numpy()])
        return cls(feature, threshold, left, right, leaf_path, sample, int(nodes["depth"].max()))

    def mean_path(self, x: np.ndarray) -> np.ndarray:
        values, starts = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
        total = np.zeros(len(x))
        for t in range(self.feature.shape[0]):
            # A leaf leads to itself, so all rows take the same number of steps without tests for leaves.
            leaf, own = self.feature[t] < 0, np.arange(self.feature.shape[1])
            feature, threshold = np.where(leaf, 0, self.feature[t]), self.threshold[t]
            following = np.stack([np.where(leaf, own, self.right[t]), np.where(leaf, own, self.left[t])], axis=1).ravel()
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.max_depth):
                go_left = values.take(starts + feature.take(node)) <= threshold.take(node)
                node = following.take(2 * node + go_left)
            total += self.leaf_path[t].take(node)
        return total / self.feature.shape[0]

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        return -np.power(2.0, -self.mean_path(x) / average_path(self.sample))


def raw_score_column(forest: Forest, features: Column, means: list[float], scales: list[float]) -> Column:
    """The forest's raw score of a feature vector column, standardised with the scaler (Arrow-batched)."""

    @F.pandas_udf(T.DoubleType())
    def score(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=float)
        x = np.stack(vectors.to_numpy()).astype(float)
        return pd.Series(forest.raw_scores((x - np.array(means)) / np.array(scales)))

    return score(features)


@dataclass
class AnomalyModel:
    """Scaler, forest and offset: everything scoring needs."""

    means: list[float]
    scales: list[float]
    forest: Forest
    nodes: pd.DataFrame
    params: dict

    def raw(self, features: Column) -> Column:
        return raw_score_column(self.forest, features, self.means, self.scales)

    training_raw: DataFrame | None = None

    def training_scores(self) -> DataFrame:
        """Scores of the training rows from the pass that set the offset."""
        diff = F.col("_raw") - F.lit(self.params["offset"])
        return self.training_raw.select(
            "*", round_half_up(diff).alias("anomaly_score"), (diff < F.lit(0.0)).alias("is_anomaly")
        ).drop("_raw")

    def score(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``anomaly_score`` (raw minus offset, rounded half-up) and ``is_anomaly``."""
        diff = self.raw(F.col(features_col)) - F.lit(self.params["offset"])
        # A filter on the verdict is not pushed through a generator, so the forest scores each row once.
        staged = df.withColumn("_diff", diff).select("*", F.explode(F.array("_diff")).alias("_d"))
        return staged.withColumns(
            {"anomaly_score": round_half_up(F.col("_d")), "is_anomaly": F.col("_d") < F.lit(0.0)}
        ).drop("_diff", "_d")


def fit_isolation_forest(
    df: DataFrame,
    id_col: str = "line_id",
    features_col: str = "features",
    trees: int = config.FOREST_TREES,
    sample: int = config.FOREST_SAMPLE,
    contamination: float = config.FOREST_CONTAMINATION,
    seed: int = config.FOREST_SEED,
    materialize_scores: bool = True,
) -> AnomalyModel:
    """Fit the scaler and the forest on ``df`` and set the offset from all its rows.

    The training rows' raw scores are kept (stored under the shared folder
    unless ``materialize_scores`` is false) so :meth:`AnomalyModel.training_scores`
    needs no second scoring pass.
    """
    # One aggregate gives the scaler and the training row count.
    moments = _moments(df, features_col, len(config.FEATURE_NAMES)).collect()
    stats = df.sparkSession.createDataFrame(moments, _moments(df, features_col, len(config.FEATURE_NAMES)).schema)
    means, scales = scaler_arrays(fit_scaler(df, features_col, moments=stats))
    x = standardized(F.col(features_col), means, scales)
    n = int(moments[0]["n"])
    if n < 2:
        raise ValueError("an isolation forest needs at least two training rows")
    psi = min(sample, n)
    pool = (
        df.select(F.col(id_col).alias("_id"), x.alias("_x"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("_h"))
        .orderBy("_h", "_id")
        .limit(min(n, trees * psi))
    )
    # The pool holds at most trees * sample rows, so every task may have a copy to draw its trees' rows from.
    rows, grow = pool.select("_id", "_x").toPandas(), _tree_grower(seed, psi, "_id", "_x")

    def grow_sampled(tree: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(tree["tree_id"].iloc[0])
        taken = np.random.default_rng([seed, tree_id, 1]).choice(len(rows), psi, replace=False)
        return grow(rows.iloc[taken].assign(tree_id=tree_id))

    numbers = df.sparkSession.range(trees).select(F.col("id").cast("int").alias("tree_id"))
    nodes = numbers.groupBy("tree_id").applyInPandas(grow_sampled, NODE_SCHEMA).toPandas()
    forest = Forest.from_nodes(nodes, psi)
    raw = raw_score_column(forest, F.col(features_col), means, scales)
    # One scoring pass over the training rows serves the offset and their scores.
    scored = df.select(F.col(id_col), raw.alias("_raw"))
    if materialize_scores:
        scored = materialize(scored, "raw-scores")
    offset = exact_percentile(scored, "_raw", contamination)
    params = {
        "trees": trees,
        "sample": psi,
        "contamination": contamination,
        "seed": seed,
        "offset": offset,
        "training_rows": n,
    }
    model = AnomalyModel(means, scales, forest, nodes, params)
    model.training_raw = scored
    return model


# Model tables ---------------------------------------------------------------------


def save_model(spark: SparkSession, model: AnomalyModel, path: str) -> None:
    """Write the scaler, tree-node and parameter tables under ``path``."""
    names = config.FEATURE_NAMES
    scaler = [(i, names[i], model.means[i], model.scales[i]) for i in range(len(model.means))]
    spark.createDataFrame(scaler, SCALER_SCHEMA).write.mode("overwrite").parquet(f"{path}/scaler")
    nodes = model.nodes.astype(
        {"tree_id": "int32", "node_id": "int32", "feature": "int32", "threshold": "float64",
         "left": "int32", "right": "int32", "size": "int64", "depth": "int32"}
    )
    spark.createDataFrame(nodes, NODE_SCHEMA).write.mode("overwrite").parquet(f"{path}/forest")
    p = model.params
    row = [(int(p["trees"]), int(p["sample"]), float(p["contamination"]), int(p["seed"]), float(p["offset"]), int(p["training_rows"]))]
    spark.createDataFrame(row, PARAM_SCHEMA).write.mode("overwrite").parquet(f"{path}/params")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def load_model(spark: SparkSession, path: str) -> AnomalyModel | None:
    """Read a saved model; ``None`` when the scaler or forest table is missing."""
    if not (_exists(spark, f"{path}/scaler") and _exists(spark, f"{path}/forest") and _exists(spark, f"{path}/params")):
        return None
    means, scales = scaler_arrays(spark.read.schema(SCALER_SCHEMA).parquet(f"{path}/scaler"))
    nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/forest").toPandas()
    params = spark.read.schema(PARAM_SCHEMA).parquet(f"{path}/params").first().asDict()
    forest = Forest.from_nodes(nodes, int(params["sample"]))
    return AnomalyModel(means, scales, forest, nodes, params)


def score_or_default(df: DataFrame, model: AnomalyModel | None, features_col: str = "features") -> DataFrame:
    """Score with the model, or give every row anomaly score 0.0 and no anomaly without one."""
    if model is None:
        return df.withColumns({"anomaly_score": F.lit(0.0), "is_anomaly": F.lit(False)})
    return model.score(df, features_col)


def score_drift(vectors: DataFrame, model: AnomalyModel | None) -> DataFrame:
    """Events, flagged events and their share per UTC day; a rising share says that the model needs retraining.

    ``vectors`` holds ``timestamp`` and ``features``.  Without a model nothing is flagged.
    """
    scored = score_or_default(vectors, model)
    flagged = F.count_if("is_anomaly")
    return scored.groupBy(utc_date(F.col("timestamp")).alias("event_date")).agg(
        F.count("*").alias("events"), flagged.alias("flagged"), (flagged / F.count("*")).alias("flagged_share")
    )


def explain_anomalies(vectors: DataFrame, model: AnomalyModel | None, id_col: str = "line_id", names: list[str] | None = None) -> DataFrame:
    """Each flagged event with the feature whose training mean would make it most normal.

    Returns the id, ``anomaly_score``, ``main_feature`` and ``score_without``, the
    score with that feature at its mean.  Ties go to the first feature.  Only
    flagged events are scored again.  Without a model there are no rows.
    """
    names = names or config.FEATURE_NAMES
    flagged = score_or_default(vectors, model).filter("is_anomaly").select(id_col, "anomaly_score", "features")
    if model is None:
        return flagged.select(id_col, "anomaly_score", F.lit("").alias("main_feature"), F.col("anomaly_score").alias("score_without"))
    means = F.array(*[F.lit(m) for m in model.means])
    replaced = F.transform("features", lambda x, at: F.struct(at.alias("at"), F.transform("features", lambda y, i: F.when(i == at, F.get(means, i)).otherwise(y)).alias("without")))
    variants = materialize(flagged, "flagged").select(id_col, "anomaly_score", F.inline(replaced))
    rescored = model.score(variants.withColumnRenamed("anomaly_score", "before"), "without")
    best = F.max(F.struct(F.col("anomaly_score").alias("score"), (-F.col("at")).alias("at"))).alias("best")
    return rescored.groupBy(id_col, F.col("before").alias("anomaly_score")).agg(best).select(
        id_col,
        "anomaly_score",
        F.get(F.array(*map(F.lit, names)), -F.col("best.at")).alias("main_feature"),
        F.col("best.score").alias("score_without"),
    )
