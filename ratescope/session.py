"""Session helpers: reliable checkpoint storage and per-run work folders.

Jobs cut lineage by writing tables as Parquet under the folder named by the
session's ``spark.checkpoint.dir`` so that a lost executor never forces a
re-read of the raw tables. A private folder is created only when the session
runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting it up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratescope-ckpt-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint storage for outputs of one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/ratescope-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "table", path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    The table goes to ``path`` when given (which must not exist yet) and
    otherwise to a fresh folder under the reliable checkpoint storage.

    Used before iterative work (model fitting, repeated aggregates) so each pass
    reads the small materialized table instead of recomputing from raw data,
    and a lost executor never forces a re-read of the raw tables. A write is
    one job (a checkpoint would run the plan twice or hold it in memory), the
    adaptive planner sizes the output files, and the read-back carries real
    size statistics for later join planning.
    """
    spark = df.sparkSession
    path = path or work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Allow Java code pages such as MS949 in CSV reads and writes (Spark 4 flag)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
