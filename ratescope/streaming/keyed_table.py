"""A keyed table kept as numbered full versions in Parquet.

Each streaming micro-batch writes version ``<batch_id>`` of the table in one
overwrite; re-running a batch after a failure rewrites the same version, so
the table is idempotent per batch. Readers take the newest committed version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers with a completed write (a ``_SUCCESS`` marker), ascending."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_version(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``before`` if given), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{_PREFIX}{versions[-1]}")


def add_to_version(changes: DataFrame, table_dir: str, batch_id: int, keys: Sequence[str]) -> None:
    """Write version ``batch_id``: the version before it, with the values of ``changes`` added by key."""
    previous = read_version(changes.sparkSession, table_dir, before=batch_id)
    merged = changes
    if previous is not None:
        values = [F.sum(c).alias(c) for c in changes.columns if c not in keys]
        merged = previous.unionByName(changes).groupBy(*keys).agg(*values)
    merged.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{_PREFIX}{batch_id}")
