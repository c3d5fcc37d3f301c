"""Spark session settings and the shared folder for checkpoints."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins from
# the real size of each shuffle (turning a small side into a broadcast only
# once its size is known), splits skewed join partitions, and coalesces small
# shuffle partitions.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "wrenchbay",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A session for running the jobs on one machine (tests, benchmarks)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SCAN_SIZE = "spark.sql.files.maxPartitionBytes"
_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def keep_tasks_small(spark: SparkSession) -> None:
    """Shuffle in more and smaller partitions and read files in smaller parts, unless the session already chose sizes.

    Keys and dates of the shop take about 25 times as much memory as in a
    shuffle, so tasks of Spark's usual 64 MB would need 2 GB each.  Tasks that
    read files count keys before they are shuffled, and different keys stay in
    their memory: the usual 128 MB of a file would need several GB.  Large
    tables are dealt to five times the session's shuffle partitions, as
    merging never makes a partition smaller; small ones are merged again.
    """
    if spark.conf.get(_MERGED_SIZE, None) in (None, "64MB", "67108864b"):
        spark.conf.set(_MERGED_SIZE, "8MB")
    if spark.conf.get(_SCAN_SIZE, None) in (None, "128MB", "134217728b"):
        spark.conf.set(_SCAN_SIZE, "16MB")
    if spark.conf.get(_FIRST_PARTITIONS, None) is None:
        spark.conf.set(_FIRST_PARTITIONS, str(5 * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only when the session has none (a local run or a test) is a fresh folder
    created and registered, so cluster runs always use the shared storage.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wrenchbay-checkpoint-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")
