"""Small file-system helpers over the Hadoop FileSystem API (local, HDFS or object stores)."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; an existing file is an error, never replaced."""
    fs = _fs(spark, path)
    out = fs.create(_path(spark, path), False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def claim(spark: SparkSession, path: str) -> bool:
    """Create a marker file; false if somebody else has it."""
    token = uuid.uuid4().hex
    if not exists(spark, path):
        try:
            write_text(spark, path, token)
        except Py4JJavaError:
            if not exists(spark, path):
                raise
    return read_text(spark, path) == token


def read_text(spark: SparkSession, path: str) -> str | None:
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly under ``path`` (empty when it does not exist)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isFile())
