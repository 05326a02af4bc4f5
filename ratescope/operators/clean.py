"""Cleaning of raw event rows.

Order matters and is fixed: parse the time, zero-fill damage parts, remove
rows equal in every column, and only then delete spaces in the district name.
Removing spaces last keeps two reports that differ only in spacing as two
events, while reports that differ only by null against 0 damage become one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratescope.functions.columns import parse_local_timestamp, remove_spaces

DAMAGE_PARTS = ("damage_real", "damage_movable")


def parse_event_time(raw: DataFrame, source: str = "fire_dt", target: str = "event_ts") -> DataFrame:
    """Replace the text time column with a ``timestamp_ntz`` column placed first."""
    rest = [c for c in raw.columns if c != source]
    return raw.select(parse_local_timestamp(F.col(source)).alias(target), *rest)


def fill_missing(df: DataFrame, cols: Sequence[str] = DAMAGE_PARTS, value: int = 0) -> DataFrame:
    """Nulls in ``cols`` become ``value`` (missing damage parts mean zero)."""
    return df.fillna(value, subset=list(cols))


def normalise_key_spaces(df: DataFrame, col: str = "district") -> DataFrame:
    """Delete U+0020 spaces from ``col``; other white space and nulls are kept."""
    return df.withColumn(col, remove_spaces(F.col(col)))


def clean_events(raw: DataFrame, time_col: str = "fire_dt", fill_cols: Sequence[str] = DAMAGE_PARTS,
                 key_col: str = "district") -> DataFrame:
    """Clean raw incident rows: parse time, fill damage parts, dedup, normalise spaces.

    Rows are hash-partitioned on the whole row and the dedup aggregate then
    runs on the already-partitioned data, so the plan has one shuffle and no
    map-side partial aggregate: with duplicates around 1% a partial aggregate
    would hash every row without shrinking the shuffle. Spreading by the whole
    row means a unit holding many events causes no skew here.
    """
    parsed = parse_event_time(raw, time_col)
    filled = fill_missing(parsed, fill_cols)
    spread = filled.repartition(*filled.columns)
    return normalise_key_spaces(spread.dropDuplicates(), key_col)
