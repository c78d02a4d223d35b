"""Spark session settings used by the jobs, the command line and the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every dinewise session gets.  AQE re-plans joins at runtime: it turns
# a sort-merge join into a broadcast join only when the measured shuffle output
# of one side is under the adaptive broadcast threshold, and it splits skewed
# partitions (one business holds a tenth of all reviews) into several tasks.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Extra settings for inputs of many terabytes.  Shuffles start with many
# partitions that adaptive execution coalesces towards the advisory size;
# file splits are 256 MB; a partition more than three times the median and
# over 512 MB counts as skewed and is split; joins are broadcast only when
# the measured (runtime) size of a side is under 64 MB, since static size
# estimates of filtered inputs can be far off.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.checkpoint.compress": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "dinewise",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    large_input: bool = False,
) -> SparkSession:
    """Create (or reuse) a session with the dinewise defaults.

    ``master`` and ``shuffle_partitions`` are left to the cluster when None;
    ``large_input`` adds :data:`LARGE_INPUT_CONF`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if large_input:
        conf.update(LARGE_INPUT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is always
    used.  A local run without it (tests, a laptop) gets ``fallback`` or a fresh
    folder under the system temp directory.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if fallback is None and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; a machine-local "
            "folder does not survive the loss of an executor"
        )
    target = fallback or tempfile.mkdtemp(prefix="dinewise-ckpt-")
    os.makedirs(target, exist_ok=True)
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables when the caller names none.

    ``spark.dinewise.output.dir`` when set, else the session's warehouse folder
    (shared storage on a cluster).
    """
    configured = spark.conf.get("spark.dinewise.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
