"""Running per-unit totals that stay exact under late, repeated and re-delivered rows.

Incident files appended to a folder are read as a stream. Each batch stores the rows that no earlier one
brought, with the few columns that the totals need, and adds their counts and sums to a versioned
keyed table. Rows of any age count. Batches are numbered by the stream's checkpoint, and a batch that runs again
replaces what it wrote before, so a restarted job neither loses nor counts anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratescope.operators.clean import normalise_key_spaces
from ratescope.operators.units import SUM_COLUMNS, UNIT_KEYS, unit_aggregates
from ratescope.streaming.keyed_table import add_to_version, read_version
from ratescope.streaming.stored_rows import BATCH, incident_stream, store_new_rows, stored_rows


def add_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Count a raw batch's new rows into the totals."""
    folder = f"{table_dir.rstrip('/')}/rows"
    store_new_rows(batch, batch_id, folder, [*UNIT_KEYS, *SUM_COLUMNS])
    stored = stored_rows(batch.sparkSession, folder)
    if stored is not None:
        new = normalise_key_spaces(stored.where(F.col(BATCH) == batch_id))
        add_to_version(unit_aggregates(new, shares={}), table_dir, batch_id, UNIT_KEYS)


def start_unit_totals(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str,
                      available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Start the job; with ``available_now`` it processes what is there and stops."""
    raw = incident_stream(spark, source_dir, max_files)
    writer = (raw.writeStream.foreachBatch(lambda batch, i: add_batch(batch, i, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_unit_totals(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Current per-unit totals (newest committed version of the keyed table)."""
    return read_version(spark, table_dir)
