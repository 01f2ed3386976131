"""Spark session settings shared by jobs, the command line and tests.

The library never creates a session behind a caller's back: jobs take the
session they are given. ``build_session`` is a convenience for scripts and
tests that need one.
"""

from __future__ import annotations

import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes (turning
# a sort-merge join into a broadcast when one side turns out small), coalesces
# small shuffle partitions and splits skewed ones; ANSI mode makes bad casts
# and overflows loud, so the code uses try_* functions where the data may be
# dirty.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams here have no watermark, so their state grows with the keys seen
    # and belongs on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scale_conf(input_bytes: int, executor_cores: int, executors: int,
               target_partition_bytes: int = 256 << 20, carried_share: float = 0.05) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on the given cluster.

    Scan splits are ``target_partition_bytes``. The initial shuffle partition
    count gives that much data per reduce task when a shuffle carries
    ``carried_share`` of the input (the tidy columns are about a twentieth of
    the activity table, whose texts stay behind), but never fewer than three
    waves of the cluster's cores. AQE then coalesces small partitions and
    splits skewed ones.
    """
    cores = max(1, executor_cores * executors)
    partitions = max(3 * cores, int(input_bytes * carried_share // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "panelwright", extra: dict | None = None) -> SparkSession:
    """A session with the settings above, for scripts and tests.

    What was submitted (``spark-submit`` options, ``spark-defaults.conf``)
    stays as it is; arguments given here win over it. Without any master the
    session is local, with 8 shuffle partitions.
    """
    SparkContext._ensure_initialized()
    submitted = SparkConf()
    conf = {k: v for k, v in DEFAULT_CONF.items() if not submitted.contains(k)}
    if master is None and not submitted.contains("spark.master"):
        master = "local[*]"
        if not submitted.contains("spark.sql.shuffle.partitions"):
            shuffle_partitions = shuffle_partitions or 8
    if master:
        conf["spark.master"] = master
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return SparkSession.builder.appName(app_name).config(map=conf | (extra or {})).getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    This is ``spark.checkpoint.dir``, which on a cluster names storage that
    every executor and the driver can reach. When it is unset, a folder under
    the session's warehouse (also shared storage on a cluster) is used and
    recorded in the setting, so every later stage of the run agrees on it.
    Fails on a cluster whose warehouse is a folder of the local machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("/", "file:")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = f"{warehouse.rstrip('/')}/_panelwright_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_stages: list[str] = []      # folders that ``materialize`` made in this process


def materialize(df):
    """Computes ``df`` once and cuts its lineage.

    The rows are written as a Parquet table in a fresh folder under the shared
    checkpoint folder and read back: later stages that reuse the frame read
    the stored columns (compressed, column-pruned, with filters pushed into
    the scan) instead of recomputing it, their plans stay small, and the loss
    of the executors that computed it does not send the job back to the
    sources. ``remove_stages`` frees the space.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    _stages.append(path)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remove_stages(spark: SparkSession) -> None:
    """Removes the tables that ``materialize`` has stored in this process.

    Call it once every result that was computed from them is written.
    """
    while _stages:
        path = spark._jvm.org.apache.hadoop.fs.Path(_stages.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
