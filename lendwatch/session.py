"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; callers may override any of them.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lendwatch", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or output tables without an explicit path
    put them below this folder, which on a cluster must be storage that all
    executors and the driver can reach."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by the cluster")
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "lendwatch", *parts])


def delivery_database(base: str) -> str:
    """Name of the database for the tables built from the inputs in ``base``,
    so that two deliveries do not replace each other's tables."""
    return f"lendwatch_{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: register the configured shared
    folder with the SparkContext when none is registered yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/rdd")
