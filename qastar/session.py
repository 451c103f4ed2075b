"""Session settings the engine relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC calendar days, and adaptive execution so
# skewed join partitions (a prolific answerer, NULL user ids) are split and
# small shuffle sides become broadcasts at run time. Shuffled ids and dates
# compress to a small part of what a task holds when it sorts or groups them, and
# a task may hold several inputs at once, so each gets little.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


# Adaptive execution merges small shuffle partitions but never splits one that is read by an aggregation. So every
# shuffle starts with this many at least, and what a task holds does not grow with the tables.
LEAST_PARTITIONS = 400


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to ``spark`` and return it."""
    partitions = max(LEAST_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    first = {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}
    for key, value in (REQUIRED_CONF | first).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir``, or the directory set
    with ``SparkContext.setCheckpointDir``). Jobs that write tables or cut
    lineage need it; there is no fallback to a machine-local folder.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the shared folder."""
    return "/".join([shared_dir(spark), *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path inside the shared folder for one run of a job."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
