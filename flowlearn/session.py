"""Session helpers: a configured local session and shared work folders.

Work that must survive lost executors (checkpoints, stored models, ledgers)
lives under the cluster's shared checkpoint folder, read from the session's
``spark.checkpoint.dir``.  Only when that is unset (a laptop or a test run) do we
create a private folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "flowlearn", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small runs: few shuffle partitions, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a fresh private one is set only for a local session without one.

    On a cluster a machine-local folder would lose checkpoints and stored models
    with the machine, so a missing setting is an error there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="flowlearn-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def _hadoop_path(spark: SparkSession, path: str):
    """The path and the filesystem that Spark itself uses for it (HDFS, an object store, a local disk)."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder with at least one visible file or folder in it."""
    folder, fs = _hadoop_path(spark, path)
    if not fs.exists(folder):
        return False
    return any(not f.getPath().getName().startswith((".", "_")) for f in fs.listStatus(folder))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run of a job."""
    path = os.path.join(checkpoint_root(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")
    folder, fs = _hadoop_path(spark, path)
    fs.mkdirs(folder)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a new folder below the shared checkpoint folder and returns the written table.

    Later steps read the files instead of repeating the work, and still find
    them after an executor is lost.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark, name), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
