"""Input tables: a folder holding ``<name>.parquet`` for each table."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelink.schemas import FEEDBACK_SCHEMA, INDEX_SCHEMA


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(path)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types (missing ones as NULL)."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema) if hasattr(T.StructType, "fromDDL") else _parse_ddl(df, schema)
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _parse_ddl(df: DataFrame, ddl: str):
    return df.sparkSession.createDataFrame([], ddl).schema


@dataclass(frozen=True)
class TableSet:
    """The four tables of one deployment, read from ``root/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def requests(self) -> DataFrame:
        return self.table("requests")

    def traces(self) -> DataFrame:
        return self.table("traces")

    def trace_index(self) -> DataFrame:
        return conform(self.table("trace_index"), INDEX_SCHEMA)

    def feedback(self) -> DataFrame:
        return conform(self.table("feedback"), FEEDBACK_SCHEMA)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that has fewer partitions than the cluster has cores.

    CPU-heavy row work (JSON parsing, fingerprints) on a table stored in a
    few large row groups would otherwise run on a few cores. At scale a scan
    already yields many partitions and this is a no-op.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
