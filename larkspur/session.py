"""Session and workspace helpers.

Jobs never pick a machine-local folder: anything they write (report answers,
stream state, cut lineage) goes under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Settings for a large cluster reading tens of terabytes. Input splits of
# 512 MB keep a 100 TB scan near 200,000 tasks; shuffles start with many
# partitions that adaptive execution coalesces to about 256 MB each and splits
# when skewed; broadcast joins are allowed only for sides Spark measures below
# 64 MB; streaming state lives in RocksDB so large key sets spill to local disk
# instead of executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "larkspur", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """A session with the settings the jobs assume.

    The session time zone is UTC because every timestamp in the inputs is a
    UTC wall-clock value. Adaptive execution stays on so that shuffle
    partitions are coalesced and skewed partitions split at run time. With
    ``cluster`` the :data:`CLUSTER_SETTINGS` partition sizing applies.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if cluster:
        settings.update(CLUSTER_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; the call and incident texts are UTC wall-clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/larkspur/{name}-{uuid.uuid4().hex[:12]}"
