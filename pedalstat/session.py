"""Session settings and the shared work folder for job outputs.

Jobs that must materialise data between actions (restartable loads, stream
sinks, outputs of query runs) write under the cluster's shared checkpoint
location, ``spark.checkpoint.dir``, so every executor sees the same files and a
lost executor loses nothing. Only a local-mode session without that setting
gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings the jobs assume: zone-free date handling, ANSI semantics (all
# conversions in this library use try_ forms), and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Add :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the master is local, a private folder is created
    and registered as the checkpoint directory; on a cluster the setting is
    required, since a machine-local folder would not be shared.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a shared folder; cluster jobs keep their work there"
        )
    root = tempfile.mkdtemp(prefix="pedalstat-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pedalstat/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def publish_folder(spark: SparkSession, staged: str, path: str) -> None:
    """Let a folder that the caller wrote appear under ``path`` all at once, by renaming it.

    Nothing may exist under ``path`` yet. Its parent folder is made if needed.
    """
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(to_path(path).getParent())
    if fs.exists(to_path(path)) or not fs.rename(to_path(staged), to_path(path)):
        raise RuntimeError(f"cannot publish {staged} as {path}")
