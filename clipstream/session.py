"""Spark session settings and the shared work folder.

``build_session`` is what the command-line jobs and tests use.  On a cluster
the session usually comes from the platform; the jobs only rely on a UTC
session time zone being irrelevant (every time conversion names its zone) and
on ``spark.checkpoint.dir`` naming shared storage for stream checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces shuffle
# partitions from runtime sizes, and splits skewed join partitions; the RocksDB
# state store keeps streaming dedup state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "clipstream",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: stream checkpoints and lineage cuts
    must live on storage every executor and a restarted driver can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode the driver is the only executor, so a folder on this
        # machine is shared storage.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clipstream-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs "
            "that write checkpoints"
        )
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def rewritten(df: DataFrame) -> DataFrame:
    """``df`` written below the checkpoint root as Parquet and read from there.

    For tables that many rounds of joins pass on.  A checkpoint keeps the
    estimated size of its rows, and a join's estimate is the product of its
    sides': after some twenty rounds that number alone fills the driver's
    memory.  Files have their true size.
    """
    path = fresh_work_dir(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
