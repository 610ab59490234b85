"""Spark session settings the jobs are written for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime statistics and splits skewed join partitions,
# which matters because one customer can hold a large share of all purchases.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running aggregates, de-duplication keys) in RocksDB:
    # off the JVM heap, with incremental checkpoints.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "comptoir",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write there.  When the setting is
    missing and Spark runs in local mode (a single machine, as in tests), a
    fresh local folder is created and registered; on a cluster a missing
    setting is an error, since a machine-local folder is not shared.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        sc = None
    if not path and sc is not None:
        path = sc.getCheckpointDir()
    if not path:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or sc is None:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="comptoir-checkpoints-")
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/comptoir/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint
    folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan once
    (``checkpoint()`` runs it a second time to write the files unless the
    data is cached) and stores it columnar and compressed.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
