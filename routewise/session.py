"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes.  AQE turns sort-merge joins into broadcast joins
# only after measuring the real size of a side, coalesces small shuffle
# partitions and splits skewed ones (a hot route or the anonymous user).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    # Scan splits and post-shuffle partitions sized to fit executor memory;
    # AQE merges smaller ones and splits skewed ones around these targets.
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (seen log ids, per-route counters) lives in RocksDB on
    # local disk with checkpointed changes, not in the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app: str = "routewise", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for scripts and tests."""
    b = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store); it is
    read from the session.  Only a local-mode session without the setting gets
    a fresh folder of its own, so tests and single-machine runs work too.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="routewise-")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The configured shared folder itself, without the part that Spark adds for each session.

    What is kept here is found again by later sessions.
    """
    own = shared_dir(spark)
    return (spark.conf.get("spark.checkpoint.dir", None) or own).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/routewise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage (reliable checkpoint in the shared folder).

    Later plans read the written rows instead of recomputing them, and a lost
    executor does not send a query back to the raw logs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
