"""Unit tables: counts, sums, rates and composition shares per unit.

A unit is a key pair such as ``(province, district)``. Counts, sums and all
shares come from ONE grouped aggregate over the clean events (partial
aggregation runs before the shuffle, so a unit holding a large share of all
events costs one pre-aggregated row per task, not a skewed partition). The
aggregate is then joined to the exposure table, which has one row per unit;
adaptive execution turns that join into a broadcast when the measured side is
small and keeps a sort-merge join otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratescope.functions.columns import in_months, indicator, rate_per, suffix_class
from ratescope.session import materialize, work_dir

log = logging.getLogger(__name__)

UNIT_KEYS = ("province", "district")
SUM_COLUMNS = ("deaths", "injuries", "damage_total")

# Category values behind the share features: major cause "careless", major place
# "residential" and "forest"; winter is December to February.
CARELESS = "부주의"
RESIDENTIAL = "주거"
FOREST = "임야"
WINTER_MONTHS = (12, 1, 2)

# District name suffixes: county (군), ward (구); any other name is a city.
COUNTY_SUFFIX = "군"
WARD_SUFFIX = "구"


def default_share_conditions() -> dict[str, Column]:
    """The four share features: careless, residential, winter and forest events."""
    return {
        "careless_share": F.col("cause_l") == F.lit(CARELESS),
        "residential_share": F.col("place_l") == F.lit(RESIDENTIAL),
        "winter_share": in_months(F.col("event_ts"), WINTER_MONTHS),
        "forest_share": F.col("place_l") == F.lit(FOREST),
    }


def unit_aggregates(events: DataFrame, keys: Sequence[str] = UNIT_KEYS,
                    sums: Sequence[str] = SUM_COLUMNS,
                    shares: Mapping[str, Column] | None = None) -> DataFrame:
    """Per unit in one pass: ``event_count``, sums (0 when all null) and shares.

    A share is the fraction of the unit's events meeting a predicate; a null
    category counts as a non-match and stays in the denominator. Null key parts
    form their own groups.
    """
    shares = default_share_conditions() if shares is None else shares
    aggs = [F.count(F.lit(1)).alias("event_count")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in sums]
    aggs += [F.avg(F.when(cond, 1.0).otherwise(0.0)).alias(name) for name, cond in shares.items()]
    return events.groupBy(*keys).agg(*aggs)


def attach_exposure(units: DataFrame, exposure: DataFrame, keys: Sequence[str] = UNIT_KEYS,
                    count_col: str = "event_count", scale: float = 100000.0,
                    digits: int | None = 2) -> DataFrame:
    """Left-join exposure on the full key and add ``rate_100k``.

    Keys must match exactly; a null key part never matches. The rate is null
    when exposure is missing or not positive.
    """
    joined = units.join(exposure, list(keys), "left")
    return joined.withColumn("rate_100k", rate_per(F.col(count_col), F.col("exposure"), scale, digits))


def require_unique(df: DataFrame, keys: Sequence[str] = UNIT_KEYS) -> DataFrame:
    """Return ``df``; raise an error that names a key if one occurs twice, since joins on it would repeat rows."""
    twice = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").first()
    if twice:
        raise ValueError(f"{dict(zip(keys, twice, strict=False))} occurs {twice['_n']} times")
    return df


def join_audit(df: DataFrame, value_col: str = "exposure", keys: Sequence[str] = UNIT_KEYS,
               carry: Sequence[str] = ("event_count",)) -> DataFrame:
    """Units left without a value after a join (expected to be empty)."""
    return df.where(F.col(value_col).isNull()).select(*keys, *carry)


def log_join_audit(df: DataFrame, value_col: str = "exposure", keys: Sequence[str] = UNIT_KEYS) -> int:
    """Count units without a value after the join; returns the count.

    All of them are written as Parquet under the checkpoint storage, and the log names the folder.
    """
    path = work_dir(df.sparkSession, "join-audit")
    n = materialize(join_audit(df, value_col, keys), path=path).count()
    if n:
        log.warning("%d units found no %s; they are listed in %s", n, value_col, path)
    return n


def add_region_classes(df: DataFrame, col: str = "district") -> DataFrame:
    """Add ``region_type`` (county/urban), ``region_cat`` (county/ward/city) and indicators."""
    name = F.col(col)
    region_cat = suffix_class(name, [(COUNTY_SUFFIX, "county"), (WARD_SUFFIX, "ward")], "city")
    region_type = suffix_class(name, [(COUNTY_SUFFIX, "county")], "urban")
    return df.withColumns({
        "region_type": region_type,
        "region_cat": region_cat,
        "is_county": indicator(region_cat == "county"),
        "is_city": indicator(region_cat == "city"),
    })


def region_type_of(col: Column) -> Column:
    """'county' when the name ends with the county suffix, else 'urban'; null stays null."""
    return suffix_class(col, [(COUNTY_SUFFIX, "county")], "urban")


RATE_COLUMNS = ["province", "district", "event_count", "deaths", "injuries", "damage_total",
                "exposure", "rate_100k"]
SHARE_COLUMNS = ["careless_share", "residential_share", "winter_share", "forest_share"]
MODEL_INPUT_COLUMNS = RATE_COLUMNS + SHARE_COLUMNS + [
    "region_type", "region_cat", "is_county", "is_city", "log_exposure"]


def unit_table(events: DataFrame, exposure: DataFrame) -> DataFrame:
    """Counts, sums, shares, exposure and rate for every unit with at least one event."""
    return attach_exposure(unit_aggregates(events), exposure)


def unit_rate_table(units: DataFrame) -> DataFrame:
    """The rate columns of a unit table."""
    return units.select(*RATE_COLUMNS)


def unit_share_features(units: DataFrame) -> DataFrame:
    """The share columns of a unit table, with the event count as ``n_events``."""
    return units.select("province", "district", F.col("event_count").alias("n_events"),
                        *SHARE_COLUMNS)


def model_input(units: DataFrame) -> DataFrame:
    """Units with positive exposure, region classes, indicators and log exposure."""
    usable = units.where(F.col("exposure").isNotNull() & (F.col("exposure") > 0))
    return add_region_classes(usable).withColumn("log_exposure", F.log(F.col("exposure"))) \
        .select(*MODEL_INPUT_COLUMNS)


def count_excluded(units: DataFrame) -> int:
    """Units excluded from modelling for null or non-positive exposure (logged)."""
    n = units.where(F.col("exposure").isNull() | (F.col("exposure") <= 0)).count()
    if n:
        log.warning("%d units excluded for null or non-positive exposure", n)
    return n
