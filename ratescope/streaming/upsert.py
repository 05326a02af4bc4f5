"""Merge of raw incident batches into the clean incident table, in which repeated deliveries are stored once.

The table is keyed by the whole cleaned row. Driven by a file stream, progress is checkpointed and a
restarted job resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratescope.operators.clean import normalise_key_spaces
from ratescope.streaming.stored_rows import BATCH, MONTH, ROW_KEY, incident_stream, store_new_rows, stored_rows


def start_clean_upsert(spark: SparkSession, source_dir: str, checkpoint_dir: str, target_dir: str,
                       available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the merge job over incident files appended to ``source_dir``."""
    raw = incident_stream(spark, source_dir, max_files)
    writer = (raw.writeStream.foreachBatch(lambda batch, i: store_new_rows(batch, i, target_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean_table(spark: SparkSession, target_dir: str) -> DataFrame | None:
    """The merged clean incidents, with district spaces removed."""
    stored = stored_rows(spark, target_dir)
    if stored is None:
        return None
    return normalise_key_spaces(stored.drop(MONTH, BATCH, ROW_KEY))
