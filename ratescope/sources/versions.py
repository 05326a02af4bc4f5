"""Outputs that are replaced as a whole: each write is a new version, and a pointer file names the current one.

Readers follow the pointer, which is switched in one step when a version is complete, so they never see half of an
output, and one who has begun to read an older version can finish. Older versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

POINTER = "CURRENT"


def _storage(spark: SparkSession, folder: str):
    """Hadoop's classes, the file system of ``folder`` and its path."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    path = hadoop.fs.Path(folder)
    return hadoop, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the version that the pointer names, or None where nothing has been published."""
    hadoop, files, root = _storage(spark, folder)
    pointer = hadoop.fs.Path(root, POINTER)
    if not files.exists(pointer):
        return None
    stream = files.open(pointer)
    try:
        return f"{folder.rstrip('/')}/{stream.readUTF()}"
    finally:
        stream.close()


def publish_version(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new path below ``folder``, then make it the current version; returns the path.

    If ``write`` fails, the earlier version stays current.
    """
    hadoop, files, root = _storage(spark, folder)
    name = f"version-{uuid.uuid4().hex}"
    write(f"{folder.rstrip('/')}/{name}")
    new = hadoop.fs.Path(root, f".{POINTER}-{name}")
    stream = files.create(new, False)
    try:
        stream.writeUTF(name)
    finally:
        stream.close()
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = hadoop.fs.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(new), files.makeQualified(hadoop.fs.Path(root, POINTER)), options)
    return f"{folder.rstrip('/')}/{name}"
