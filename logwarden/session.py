"""Session settings and the shared folder that jobs write their outputs to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", app: str = "logwarden", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the engine is tuned for.

    On a cluster, build the session with the cluster's own builder and set
    ``spark.checkpoint.dir`` to a shared folder; the engine only reads it.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def input_partitions(spark: SparkSession) -> int | None:
    """``spark.logwarden.inputPartitions``: into how many tasks to deal raw inputs that arrive in one split; unset, none are dealt."""
    asked = spark.conf.get("spark.logwarden.inputPartitions", None)
    return int(asked) if asked else None


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put their versioned outputs and lineage cuts there.  When nothing is
    configured and the session runs in local mode, a fresh local folder is
    registered as the checkpoint folder; a cluster session must configure it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logwarden-"))
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


#: Folders that :func:`materialize` has written in this process, oldest first.
_STAGED: list[str] = []


def staged_tables() -> list[str]:
    """The folders of all tables this process has staged and not released."""
    return list(_STAGED)


def release(docs: DataFrame, paths: list[str]) -> None:
    """Delete staged tables that nothing needs any more, unless ``docs`` still reads one of them."""
    spark = docs.sparkSession
    own = [path for path in paths if path in _STAGED]
    read = " ".join(docs.inputFiles()) if own else ""
    if any(path.rsplit("/", 1)[-1] in read for path in own):
        return
    for path in own:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _STAGED.remove(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage of a table that later stages read several times, so its
    upstream work runs once, while the Parquet read keeps column pruning and
    filter pushdown for every later reader.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    _STAGED.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
