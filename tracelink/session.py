"""SparkSession settings the jobs are written for."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from measured shuffle sizes, splits skewed join partitions,
# and the session clock is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tracelink", **conf: str) -> SparkSession:
    """Return a session with RECOMMENDED_CONF applied (local master only when given)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure checkpoint() and the job stores have a folder.

    A configured ``spark.checkpoint.dir`` always wins. Only a local session
    without one gets a fresh private folder; a cluster session without one is
    an error, because executors cannot share a machine-local path.
    """
    current = checkpoint_dir(spark)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tracelink-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one job run."""
    import uuid

    base = ensure_checkpoint_dir(spark)
    base = base[len("file:"):] if base.startswith("file:") else base
    return os.path.join(base, "tracelink", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Cuts lineage (a lost executor recomputes from the copy, not from the
    sources) and is an optimizer boundary: later filters are not pushed into,
    and later projections not merged with, the expressions that produced it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df):
    """Write ``df`` as Parquet below the checkpoint folder and continue from the files.

    Unlike after ``materialize``, Spark plans later joins by the real size. A
    checkpoint keeps the estimate of the plan it replaces, which multiplies
    with every join and grows out of bounds in a loop.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
