"""Session construction and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every blotter job relies on: wall-clock timestamps are parsed
# and truncated in UTC so no daylight-saving gap can move them, and
# adaptive execution re-plans shuffles (coalescing, skew splitting) at
# run time.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings blotter depends on to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "blotter", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with blotter's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RUNTIME_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or keep state between runs place their
    files here.  The folder comes from ``spark.checkpoint.dir`` (or a
    checkpoint directory set on the SparkContext); blotter never invents
    a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; blotter needs a shared folder "
            "for its working tables and checkpoints")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A deterministic location under the checkpoint root for a job's tables."""
    return "/".join([checkpoint_root(spark), "blotter", *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the checkpoint root."""
    return work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")
