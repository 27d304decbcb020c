"""Session settings and shared folders.

The library never picks a machine-local folder on its own: intermediate data
goes under the checkpoint folder the cluster names in ``spark.checkpoint.dir``
and published tables under the session's warehouse folder.  Only a local
session without a checkpoint folder gets one, inside the warehouse folder; on a
cluster a missing setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the warehouse jobs: adaptive execution for runtime
# re-planning (small dimensions become broadcasts, skewed join partitions are
# split, small shuffle partitions are coalesced) and UTC timestamps.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None,
    app_name: str = "starmart",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local session without one gets one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    target = configured or f"{warehouse_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return (sc.getCheckpointDir() or target).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small intermediate results that several later branches read,
    so the raw input is scanned once and a lost executor recovers from the
    checkpoint files rather than by recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
