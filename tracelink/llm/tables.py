"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tracelink.session import ensure_checkpoint_dir


#: Most bytes of rows that Python gets at once.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``; from now on the session hands rows to Python in batches of at most BATCH_BYTES.

    With Spark's own 64 MB, and 10,000 long texts at a time, each batch fills
    much of a small executor's memory: in Spark, in the Python worker, and
    once more as Python objects. A lower setting stays as it is.
    """
    conf = docs.sparkSession.conf
    if BATCH_BYTES < int(conf.get(_BATCH_SETTING, str(64 << 20)).rstrip("bB")):
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return docs


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path below the folder that the driver and all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the written files: a lost executor costs its own
    tasks only, and row numbers or random choices made so far stay fixed.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_bytes(path: str | None, default_name: str) -> bytes:
    """A vocabulary file, by default ``default_name`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default_name), "rb") as f:
        return f.read()
