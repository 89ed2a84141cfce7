"""Session helpers: UTC semantics, a reliable checkpoint folder, run folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Dates, weekdays and week starts in the jobs are defined in UTC, and
    ``to_date`` / ``date_trunc`` follow the session zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream state.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting (tests, a laptop) gets a fresh
    folder of its own, because there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="freightdesk-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor after this point re-reads the checkpoint instead of
    re-running the plan, and results that depend on partition layout (such as
    global row numbers) stay fixed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's state."""
    root = checkpoint_root(spark)
    return os.path.join(root, "freightdesk", purpose, uuid.uuid4().hex)


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "freightdesk", master: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE, no UI).

    Stream state (every delivered load id seen, every pool load listed) grows
    with the data, so it is kept in RocksDB on executor disk with snapshots in
    the checkpoint rather than in executor memory.  The provider is fixed when
    a stream's checkpoint is created.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    return spark
