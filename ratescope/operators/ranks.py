"""Exact global ranks, order statistics and quantiles without a single-task window.

An ``orderBy`` window with no partition moves every row into one task. Here
the work is split into value ranges instead:

1. count rows per distinct value (partial aggregation, so a value shared by a
   third of all rows is one row per task after the map side);
2. take up to ``buckets - 1`` approximate quantile boundaries of the distinct
   values per group; these only balance the ranges, so results stay exact;
3. run the running-count window inside each (group, range) partition;
4. add each range's offset, computed from a table with one row per range and
   broadcast back (its size is groups x buckets, fixed by the caller).

Every routine works per group given by ``by`` (for example one group per
variable of a long table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratescope.session import materialize

DEFAULT_BUCKETS = 64
TIED_PIECE = 1 << 12
COMMON_VALUES = 1 << 8
_G = "_grp"


def present(col):
    """Not null and not NaN: the values that statistics are computed over."""
    return col.isNotNull() & ~F.isnan(col)


def _group_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_G, F.lit(0)), [_G]


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-null, non-NaN ``value`` within each group: ``(*by, value, t)``."""
    return (df.where(present(F.col(value))).groupBy(*by, value)
            .agg(F.count(F.lit(1)).alias("t")))


def running_counts(df: DataFrame, value: str, by: Sequence[str] = (),
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group and distinct value: ``t`` rows equal to it and ``cum`` rows <= it.

    Output columns: ``*by, value, t, cum``. Null values are left out.
    """
    counts, keys = _group_keys(value_counts(df, value, by), by)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*keys).agg(
        F.percentile_approx(value, probs, 10000).alias("_bounds"))
    below = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value)))
    counts = (counts.join(F.broadcast(bounds), keys)
              .withColumn("_bucket", below).drop("_bounds"))
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counts = counts.withColumn("_cum_in", F.sum("t").over(inside))
    ranges = counts.groupBy(*keys, "_bucket").agg(F.sum("t").alias("_range_n"))
    before = (Window.partitionBy(*keys).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.withColumn("_offset", F.coalesce(F.sum("_range_n").over(before), F.lit(0)))
    out = (counts.join(F.broadcast(ranges.select(*keys, "_bucket", "_offset")), [*keys, "_bucket"])
           .withColumn("cum", (F.col("_offset") + F.col("_cum_in")).cast("long")))
    return out.select(*keys, value, "t", "cum").drop(*([] if by else [_G]))


def midranks(df: DataFrame, value: str, by: Sequence[str] = (),
             buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group and distinct value: the average rank of its ties, ``rank = cum - (t-1)/2``."""
    rc = running_counts(df, value, by, buckets)
    return rc.withColumn("rank", F.col("cum") - (F.col("t") - 1) / 2.0)


def with_midrank(df: DataFrame, value: str, by: Sequence[str] = (), rank_col: str = "rank",
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``df`` with the average rank of ``value`` within its group (null value: null rank).

    Rows are joined with the ranks of the distinct values. The ``COMMON_VALUES`` most frequent ones are sent to
    the rows instead, so even a value that half of all rows hold is never gathered in one task. ``df`` is read
    several times and should be a stored table.
    """
    ranks = materialize(midranks(df, value, by, buckets).select(*by, value, "t", F.col("rank").alias(rank_col)), "ranks")
    keys = [*by, value]
    common = F.broadcast(ranks.orderBy(F.desc("t"), *keys).limit(COMMON_VALUES).drop("t"))
    known = present(F.col(value))
    rest = df.where(known).join(common, keys, "left_anti").join(ranks.drop("t"), keys, "left")
    without = df.where(~known).withColumn(rank_col, F.lit(None).cast("double"))
    return df.where(known).join(common, keys).unionByName(rest).unionByName(without).select(*df.columns, rank_col)


def tie_term(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n`` and ``T = sum(t^3 - t)`` over tie groups of the values."""
    counts = value_counts(df, value, by)
    t = F.col("t").cast("double")
    return counts.groupBy(*by).agg(F.sum("t").alias("n"), F.sum(t * t * t - t).alias("tie_t"))


def order_positions(df: DataFrame, value: str, by: Sequence[str] = (),
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per non-null value with its 1-based position ``i`` in ascending order.

    Tied values take consecutive positions. Output: ``*by, value, i, n``.
    """
    rc = running_counts(df, value, by, buckets)
    # A long run of ties is cut into pieces first, so no array is longer than a piece.
    first = F.col("cum") - F.col("t") + 1
    pieces = rc.select(*by, value, "cum", F.explode(F.sequence(first, F.col("cum"), F.lit(TIED_PIECE).cast("long"))).alias("_at"))
    pos = pieces.select(*by, value, F.explode(F.sequence("_at", F.least("cum", F.col("_at") + TIED_PIECE - 1))).alias("i"))
    sizes = rc.groupBy(*by).agg(F.sum("t").alias("n")) if by else None
    if sizes is None:
        total = rc.agg(F.sum("t").alias("n"))
        return pos.withColumn("_k", F.lit(0)).join(
            F.broadcast(total.withColumn("_k", F.lit(0))), "_k").drop("_k")
    return pos.join(F.broadcast(sizes), list(by))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Interpolated quantiles at position ``p * (n - 1)`` per group (as pandas and DuckDB).

    Output: ``*by, prob, quantile``. The requested order statistics are
    located in the running counts by a join against a table of
    groups x probabilities, so no group's values are gathered in one place.
    """
    rc, keys = _group_keys(running_counts(df, value, by, buckets), by)
    sizes = rc.groupBy(*keys).agg(F.sum("t").alias("_n"))
    h = F.col("prob") * (F.col("_n") - 1)
    wanted = (sizes.select(*keys, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs]))
                           .alias("prob"))
              .withColumn("_k_lo", F.floor(h).cast("long") + 1)
              .withColumn("_k_hi", F.least(F.ceil(h).cast("long") + 1, F.col("_n")))
              .withColumn("_frac", h - F.floor(h)))
    lo_hit = (F.col("cum") - F.col("t") < F.col("_k_lo")) & (F.col("_k_lo") <= F.col("cum"))
    hi_hit = (F.col("cum") - F.col("t") < F.col("_k_hi")) & (F.col("_k_hi") <= F.col("cum"))
    cond = [rc[k] == wanted[k] for k in keys]
    joined = rc.join(F.broadcast(wanted), cond + [lo_hit | hi_hit]).drop(*[wanted[k] for k in keys])
    v = F.col(value).cast("double")
    picked = joined.groupBy(*keys, "prob", "_frac").agg(
        F.max(F.when(lo_hit, v)).alias("_v_lo"), F.max(F.when(hi_hit, v)).alias("_v_hi"))
    q = F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))
    out = picked.select(*keys, "prob", q.alias("quantile"))
    return out if by else out.drop(_G)


def wide_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = (),
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles as named columns, one row per group, e.g. ``{"q1": .25, "median": .5}``."""
    long = exact_quantiles(df, value, list(probs.values()), by, buckets)
    cols = [F.max(F.when(F.col("prob") == F.lit(float(p)), F.col("quantile"))).alias(name)
            for name, p in probs.items()]
    if by:
        return long.groupBy(*by).agg(*cols)
    return long.agg(*cols)


def group_mode(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-null value per group, the smallest one on ties: ``*by, mode``."""
    counts = value_counts(df, value, by)
    best = F.max(F.struct(F.col("t"), (-F.col(value).cast("double")).alias("neg")))
    agg = counts.groupBy(*by).agg(best.alias("_best")) if by else counts.agg(best.alias("_best"))
    return agg.select(*by, (-F.col("_best.neg")).alias("mode"))


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Add each row's place (1 first) in the given order, which must tell all rows apart.

    Rows are sorted in ranges; only the number of rows of each range is summed up globally.
    """
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    dealt = materialize(dealt, "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.join(F.broadcast(sizes), "_range").withColumn(position, (inside + F.col("_before")).cast("int")).drop(
        "_range", "_before")
