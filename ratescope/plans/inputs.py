"""Shared inputs of the study: clean events, exposure, unit and model tables.

Every query builds from the raw tables under a base folder, so its work grows
with the data. ``model_inputs`` optionally materializes the unit-level model
table in checkpoint storage before iterative fitting reads it many times.
"""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ratescope.operators import clean, exposure as exp_ops, units as unit_ops
from ratescope.session import materialize
from ratescope.sources.tables import (INCIDENTS, POPULATION_TABLES, read_incidents,
                                      read_population, table_path)


# Tables already materialized for a base folder, shared by every query run
# inside :func:`shared_tables` (the end-to-end report uses this). Each caller has its
# own, so two reports on one folder don't see each other's tables.
_SHARED: ContextVar[dict[str, dict[str, object]]] = ContextVar("shared_tables", default={})


@contextmanager
def shared_tables(base_dir: str, **tables):
    """Within the block, queries on ``base_dir`` reuse the given tables.

    Keys: ``clean``, ``units``, ``model`` (DataFrames) and ``study`` (fitted models).
    Threads see them only when they run in a copy of the caller's context.
    """
    token = _SHARED.set({**_SHARED.get(), base_dir: tables})
    try:
        yield
    finally:
        _SHARED.reset(token)


def shared(base_dir: str, name: str):
    return _SHARED.get().get(base_dir, {}).get(name)


def raw_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_incidents(spark, table_path(base_dir, INCIDENTS))


def population_exports(spark: SparkSession, base_dir: str) -> list[tuple[str, DataFrame]]:
    return [(t, read_population(spark, table_path(base_dir, t))) for t in POPULATION_TABLES]


def clean_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    if shared(base_dir, "clean") is not None:
        return shared(base_dir, "clean")
    return clean.clean_events(raw_incidents(spark, base_dir))


def exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return exp_ops.build_exposure(population_exports(spark, base_dir))


def units(spark: SparkSession, base_dir: str) -> DataFrame:
    """All unit-level columns: counts, sums, shares, exposure and rate."""
    if shared(base_dir, "units") is not None:
        return shared(base_dir, "units")
    return unit_ops.unit_table(clean_incidents(spark, base_dir), exposure(spark, base_dir))


def model_inputs(spark: SparkSession, base_dir: str, persist: bool = False) -> DataFrame:
    if shared(base_dir, "model") is not None:
        return shared(base_dir, "model")
    df = unit_ops.model_input(units(spark, base_dir))
    return materialize(df) if persist else df
