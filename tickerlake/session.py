"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Collection times are UTC instants and day keys are UTC days; without a
    pinned zone a news item collected at 01:30Z would fall on the previous
    day in a western session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session.  When none is configured, a local session gets a
    private folder; on a cluster that folder would be missing on the other
    machines, so this raises an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tickerlake-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder.

    Jobs that write lake tables and read them back use it as their lake root
    when the caller gives none.  Each call gets a new name, so runs never see
    each other's files.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/tickerlake-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def cluster_settings(shuffle_bytes: int, executor_cores: int = 4, target_partition_bytes: int = 256 << 20) -> dict:
    """Suggested session settings for jobs whose largest shuffle writes ``shuffle_bytes``.

    Take that size from an earlier or smaller run: it is usually far below the
    raw input, and partitions sized to the input make too many shuffle blocks.

    - Shuffle partitions are sized so one reduce partition holds about
      ``target_partition_bytes`` (adaptive execution then coalesces small
      ones and splits skewed ones).
    - Scans pack files into 256 MB splits.
    - Arrow batches for the HTML pass are capped at 256 pages, so a batch of
      large pages stays a few hundred megabytes in a Python worker.
    - Adaptive execution broadcasts a join side only when its measured
      size is under 64 MB, and splits skewed join and rebalance partitions.
    """
    partitions = max(executor_cores * 2, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
        "spark.sql.session.timeZone": "UTC",
    }
