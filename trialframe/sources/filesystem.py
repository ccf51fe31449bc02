"""Folder checks on the file system behind a path (local, HDFS or an object store),
through the Hadoop FileSystem of the Spark session."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def content_key(spark: SparkSession, folder: str) -> str:
    """A short key that changes when any file under ``folder`` is added, removed or rewritten.

    It covers each file's path, length and time of change; no file is opened.
    """
    fs, jpath = _fs(spark, folder)
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join([folder, *sorted(found)]).encode()).hexdigest()[:12]
