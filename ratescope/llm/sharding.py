"""Weighted rendezvous sharding of records by their stable keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.session import materialize

BLOCK_ROWS = 1 << 14


def rendezvous_shard(key, weights: Sequence[float]):
    """Column: the shard whose draw for ``key`` is best.

    Every shard draws ``-weight / ln(u)`` with ``u`` hashed from the key and the
    shard number; the largest draw wins. A shard gets records in proportion to its
    weight, and adding a shard moves only the records that the new one wins.
    A null key draws like the text ``null``.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    key = F.coalesce(key.cast("string"), F.lit("null"))
    draws = []
    for shard, weight in enumerate(weights):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        draws.append(F.struct((F.lit(-float(weight)) / F.log(unit)).alias("draw"), F.lit(shard).alias("shard")))
    return F.greatest(*draws)["shard"] if len(draws) > 1 else F.lit(0)


def shard_records(df: DataFrame, key: str, shards: Sequence[float], columns: dict) -> DataFrame:
    """Assign rows to weighted shards and number them inside each shard without gaps.

    Returns ``key``, the given extra ``columns`` (name to expression), ``shard``,
    ``grown_shard`` (the shard when one more of average weight is added) and ``slot``.
    Repeated rows share a shard and get slots of their own; an empty table gives no
    rows. The narrow result is stored once, so that a row's place in its file numbers
    it: rows are counted by shard and file block, and a shard's slots continue from
    block to block. No task sees a whole shard.
    """
    grown = [*shards, sum(shards) / len(shards)]
    stored = materialize(df.select(
        F.col(key), *(c.alias(n) for n, c in columns.items()),
        rendezvous_shard(F.col(key), shards).alias("shard"),
        rendezvous_shard(F.col(key), grown).alias("grown_shard")), "shards")
    rows = stored.withColumns({
        "_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index"),
        "_block": F.floor(F.col("_metadata.row_index") / BLOCK_ROWS)})
    block = ["shard", "_file", "_block"]
    before = Window.partitionBy("shard").orderBy("_file", "_block").rowsBetween(
        Window.unboundedPreceding, -1)
    first = rows.groupBy(block).agg(F.count("*").alias("_n")).select(
        *block, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy(block).orderBy("_row")) - 1
    return (rows.withColumn("_inside", inside).join(first, block)
            .select(*stored.columns, (F.col("_first") + F.col("_inside")).alias("slot")))
