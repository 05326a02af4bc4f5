"""Compare two result tables key by key, column by column, within a tolerance.

One full outer join on the key, then the compared columns are unpivoted to
``(column, left, right)`` and counted in a single grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str],
              columns: Sequence[str] | None = None, tol: float = 1e-4) -> DataFrame:
    """Per compared column: units on both sides, on one side only, differing, and max |diff|.

    A value differs when both are present and ``|a - b| > tol``, or exactly one
    is null. ``columns`` defaults to the numeric columns common to both sides.
    """
    if columns is None:
        numeric = {"int", "bigint", "double", "float", "smallint", "tinyint"}
        rtypes = dict(right.dtypes)
        columns = [c for c, t in left.dtypes
                   if c not in keys and c in rtypes and (t in numeric or t.startswith("decimal"))
                   and (rtypes[c] in numeric or rtypes[c].startswith("decimal"))]
    lsel = left.select(*keys, F.lit(True).alias("_in_l"),
                       *[F.col(c).cast("double").alias(f"l_{c}") for c in columns])
    rsel = right.select(*keys, F.lit(True).alias("_in_r"),
                        *[F.col(c).cast("double").alias(f"r_{c}") for c in columns])
    cond = [lsel[k].eqNullSafe(rsel[k]) for k in keys]
    joined = lsel.join(rsel, cond, "full").select(
        F.coalesce(F.col("_in_l"), F.lit(False)).alias("in_l"),
        F.coalesce(F.col("_in_r"), F.lit(False)).alias("in_r"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"l_{c}").alias("a"),
                                     F.col(f"r_{c}").alias("b")) for c in columns])).alias("v"))
    a, b = F.col("v.a"), F.col("v.b")
    both = F.col("in_l") & F.col("in_r")
    differs = both & ((a.isNull() != b.isNull()) | (F.abs(a - b) > tol))
    out = joined.groupBy(F.col("v.column").alias("column")).agg(
        F.count_if(both).alias("n_both"),
        F.count_if(F.col("in_l") & ~F.col("in_r")).alias("n_left_only"),
        F.count_if(~F.col("in_l") & F.col("in_r")).alias("n_right_only"),
        F.count_if(differs).alias("n_diff"),
        F.max(F.when(both, F.abs(a - b))).alias("max_abs_diff"))
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column"))
    return out.orderBy(order)
