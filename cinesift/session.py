"""Session settings and the shared working folder.

Spark decides partitioning and join strategy at run time (adaptive query
execution); the settings here only pin what the results depend on: UTC for
timestamps and ANSI mode so that bad casts fail loudly where the job asks for
strictness.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Building a plan makes hundreds of small Python-to-JVM calls; recording a
    # Python call site for each one roughly doubles the time to build a job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The record cleaning reads dozens of map keys in one projection.  Fused
    # into one generated method that exceeds HotSpot's 8000-byte limit for
    # JIT compilation, it would run interpreted (about 10x slower per key);
    # at this limit Spark generates code per operator for such plans instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state (per-film counts, first position per title id) grows
    # with the catalogue; RocksDB keeps it off the executor heap and
    # changelog checkpointing uploads only the changed keys each batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "cinesift", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the film jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, load progress and default table locations live here, so that
    every executor sees them and they survive the loss of any one machine.
    """
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints "
            "and job output")
    return found.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder of a named job, the same in every run.

    Sessions make a checkpoint folder of their own below the configured one, so
    the setting itself is used where there is one.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/cinesift/{job}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder."""
    return f"{shared_dir(spark)}/cinesift/{purpose}-{uuid.uuid4().hex}"
