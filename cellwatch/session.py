"""Session settings and the shared work folder.

Jobs need a folder that every executor can reach for checkpoints, stream
state and materialised tables. The cluster names it in
``spark.checkpoint.dir``; jobs read it from the session and never fall back
to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every cellwatch job relies on. Time zone: event times are UTC
# wall-clock text, and month keys and day windows must be UTC too.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stopTimeout": "120000",
    # Deduplication keeps every message identity: on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Settings that only take effect when the session is built.
BUILD_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "cellwatch",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or get) a session with cellwatch's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**BUILD_CONF, **JOB_CONF, **(extra_conf or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime settings jobs rely on (UTC, AQE, stop timeout)."""
    for k, v in JOB_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "checkpoints and materialised tables"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def remove_dir(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
