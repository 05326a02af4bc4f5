"""Rows that arrived in batches, each stored once, sorted by the month of the event.

A batch is compared with earlier ones by a 16-byte hash of the whole cleaned row (before district spaces are
removed), and only with the months that it has rows of, since equal rows have equal times. Files are sorted by month, so that
other months are skipped when they are read. A batch's rows are shuffled once, by their hash. It writes only the partition of its
own number; when it runs again after a failure, it replaces that and stores nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.functions.columns import short_row_key
from ratescope.operators.clean import fill_missing, parse_event_time
from ratescope.sources.tables import INCIDENT_SCHEMA

MONTH, BATCH, ROW_KEY = "event_month", "batch_id", "row_key"


def incident_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Incident files appended to a folder, as a stream."""
    reader = spark.readStream.schema(INCIDENT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def stored_rows(spark: SparkSession, folder: str) -> DataFrame | None:
    """All rows stored so far, or None before the first."""
    try:
        return spark.read.parquet(folder)
    except AnalysisException as error:  # an empty target has no files yet
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def store_new_rows(batch: DataFrame, batch_id: int, folder: str, columns: Sequence[str] | None = None) -> None:
    """Clean a raw batch and store its distinct rows that no earlier batch brought, or only some of their columns.

    Rows without a time form a month of their own (0).
    """
    cleaned = fill_missing(parse_event_time(batch))
    month = F.coalesce(12 * F.year("event_ts") + F.month("event_ts"), F.lit(0))
    rows = cleaned.select(month.alias(MONTH), short_row_key(cleaned.columns).alias(ROW_KEY), *(columns or cleaned.columns)).repartition(ROW_KEY)
    stored = stored_rows(batch.sparkSession, folder)
    if stored is not None:
        months = [r[0] for r in cleaned.select(month).distinct().collect()]
        earlier = stored.where(F.col(MONTH).isin(months) & (F.col(BATCH) < batch_id))
        rows = rows.join(earlier.select(ROW_KEY), ROW_KEY, "left_anti")
    (rows.dropDuplicates([ROW_KEY]).withColumn(BATCH, F.lit(batch_id)).sortWithinPartitions(BATCH, MONTH)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(folder))
