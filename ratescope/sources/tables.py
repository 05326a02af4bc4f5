"""Readers for the incident and population tables.

The incident table is read under a declared schema (no inference), so a
changed export fails loudly instead of silently truncating or retyping keys.
The wide population exports have one column per month; their month columns
are discovered by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("fire_dt", T.StringType()),
    ("province", T.StringType()),
    ("district", T.StringType()),
    ("fire_type", T.StringType()),
    ("cause_l", T.StringType()),
    ("cause_s", T.StringType()),
    ("casualties", T.LongType()),
    ("deaths", T.LongType()),
    ("injuries", T.LongType()),
    ("damage_total", T.LongType()),
    ("damage_real", T.LongType()),
    ("damage_movable", T.LongType()),
    ("place_l", T.StringType()),
    ("place_m", T.StringType()),
    ("place_s", T.StringType()),
]

INCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INCIDENT_COLUMNS])

INCIDENTS = "fire_incidents"
POPULATION_TABLES = ("resident_pop_2020_2022", "resident_pop_2023_2024")

# Marker in the name of every monthly resident-count column of a population export.
MONTH_MARKER = "_total_pop"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Raw incident rows under the declared schema."""
    return spark.read.schema(INCIDENT_SCHEMA).parquet(path)


def read_population(spark: SparkSession, path: str, label_col: str = "area_label",
                    marker: str = MONTH_MARKER) -> DataFrame:
    """A wide population export: the label column plus its month columns, all text.

    Columns other than the label and the month columns (for example household
    counts) are pruned before the scan.
    """
    df = spark.read.parquet(path)
    months = month_columns(df, marker)
    if label_col not in df.columns:
        raise ValueError(f"{path}: no label column {label_col!r}")
    return df.select(label_col, *months)


def month_columns(df: DataFrame, marker: str = MONTH_MARKER) -> list[str]:
    """Names of the columns whose name contains ``marker``, in table order."""
    months = [c for c in df.columns if marker in c]
    if not months:
        raise ValueError(f"no column name contains {marker!r}")
    return months


def read_study_tables(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[DataFrame]]:
    """The incident table and the population exports stored under ``base_dir``."""
    incidents = read_incidents(spark, table_path(base_dir, INCIDENTS))
    population = [read_population(spark, table_path(base_dir, t)) for t in POPULATION_TABLES]
    return incidents, population
