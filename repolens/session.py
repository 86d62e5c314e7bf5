"""Session settings the library relies on.

All month boundaries, date bounds and ISO-8601 texts are computed in UTC, so
every public job pins the session time zone before building its plan.
Scratch space for lineage cuts and staged writes comes from the cluster's
``spark.checkpoint.dir``; the library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job expects. Adaptive execution re-plans joins from
#: runtime sizes (broadcast only when the measured side is small), coalesces
#: small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


#: Settings suggested for large clusters (set them when the session is
#: built; the library does not force them). Input splits and post-shuffle
#: partitions of about 256 MB keep tasks in memory at any data size, and the
#: adaptive skew split turns a partition holding a hot key (a monorepo, a
#: bot, the unattributed group) into several tasks.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and enable adaptive execution."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def use_checkpoints(spark: SparkSession) -> SparkSession:
    """:func:`use_utc` for jobs that cut their lineage or write: also resolves the checkpoint folder."""
    use_utc(spark)
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making it the context's checkpoint directory.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. Where
    that is unset, a folder under the session's own ``spark.sql.warehouse.dir``
    serves, which all executors reach as they do the tables there.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
