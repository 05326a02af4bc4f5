"""Exposure (mean resident population) per unit from wide monthly exports.

Each export has one row per area label and one text column per month. The
exports are unpivoted to a long ``(unit, month, value)`` form, rows of one unit
within an export are summed month by month, and the exposure is the mean over
all present months of both exports. A unit absent from an export contributes
no months from it; a blank cell inside an export counts as zero.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratescope.functions.columns import parse_number, split_tokens, strip_code
from ratescope.sources.tables import MONTH_MARKER, month_columns

# Former province names and the current names that replace them (whole values).
PROVINCE_RENAMES: Mapping[str, str] = {
    "누리도": "누리특별자치도",
    "새봄도": "새봄특별자치도",
}
# Provinces without districts: their total row is the only area, under this district name.
PROMOTED_TOTALS: Mapping[str, str] = {"다온특별자치시": "다온"}
# Labels containing this marker are branch offices, not districts.
BRANCH_OFFICE_MARKER = "출장소"


def parse_area_labels(df: DataFrame, label_col: str = "area_label",
                      renames: Mapping[str, str] = PROVINCE_RENAMES,
                      promoted: Mapping[str, str] = PROMOTED_TOTALS,
                      exclude_marker: str = BRANCH_OFFICE_MARKER) -> DataFrame:
    """Labels to ``(province, district)``: strip the code, drop branch offices and totals.

    The first token is the province; the other tokens joined without a
    separator form the district. A one-token label is a province total and is
    dropped unless the province is in ``promoted``.
    """
    label = strip_code(F.col(label_col))
    tokens = split_tokens(label)
    n = F.size(tokens)
    province = F.get(tokens, 0)
    if renames:
        mapping = F.create_map(*[F.lit(x) for kv in renames.items() for x in kv])
        province = F.coalesce(F.element_at(mapping, province), province)
    promoted_map = F.create_map(*[F.lit(x) for kv in promoted.items() for x in kv]) if promoted else None
    district = F.when(n > 1, F.array_join(F.slice(tokens, 2, n - 1), ""))
    if promoted_map is not None:
        district = district.when(n == 1, F.element_at(promoted_map, province))
    others = [c for c in df.columns if c != label_col]
    parsed = df.select(province.alias("province"), district.alias("district"),
                       label.alias("_label"), *others)
    return (parsed.where(~F.col("_label").contains(exclude_marker) & F.col("district").isNotNull())
            .drop("_label"))


def long_monthly_counts(df: DataFrame, source: str, marker: str = MONTH_MARKER, blank: float | None = 0.0) -> DataFrame:
    """Wide per-unit month columns to ``(source, province, district, month, value)``.

    Values are parsed numbers (blank, null and bad text read as ``blank``), summed over
    rows of the same unit within this export. With ``blank`` None, a month in which none of a
    unit's rows has a number is null.
    """
    months = month_columns(df, marker)
    long = df.unpivot(["province", "district"], months, "month", "raw")
    return (long.groupBy("province", "district", "month")
            .agg(F.sum(parse_number(F.col("raw"), blank)).alias("value"))
            .withColumn("source", F.lit(source)))


def build_exposure(exports: Sequence[tuple[str, DataFrame]], label_col: str = "area_label",
                   renames: Mapping[str, str] = PROVINCE_RENAMES,
                   promoted: Mapping[str, str] = PROMOTED_TOTALS,
                   digits: int | None = 2) -> DataFrame:
    """One exposure per unit: mean of the present month values over all exports.

    ``exports`` holds ``(name, wide_dataframe)`` pairs. Output columns:
    ``province, district, exposure``.
    """
    mean = F.avg("value")
    exposure = F.round(mean, digits) if digits is not None else mean
    return monthly_residents(exports, label_col, renames, promoted).groupBy("province", "district").agg(
        exposure.alias("exposure"))


def monthly_residents(exports: Sequence[tuple[str, DataFrame]], label_col: str = "area_label",
                      renames: Mapping[str, str] = PROVINCE_RENAMES,
                      promoted: Mapping[str, str] = PROMOTED_TOTALS, blank: float | None = 0.0) -> DataFrame:
    """The residents of every unit in every month column of the exports that list it."""
    longs = [long_monthly_counts(parse_area_labels(df, label_col, renames, promoted), name, blank=blank)
             for name, df in exports]
    union = longs[0]
    for other in longs[1:]:
        union = union.unionByName(other)
    return union


def column_years(df: DataFrame, marker: str = MONTH_MARKER) -> list[int]:
    """The calendar year of each month column, as its name (``y2021m03_...``) gives it."""
    return [int(re.search(r"\d{4}", name)[0]) for name in month_columns(df, marker)]


def yearly_residents(exports: Sequence[tuple[str, DataFrame]], digits: int = 2) -> DataFrame:
    """``province, district, year, population`` for every unit and every year with month columns.

    The population is the sum over the year's months by the number of month columns of that
    year, the same for all units: a unit that existed for half a year has half its residents.
    """
    columns = Counter(year for _, df in exports for year in column_years(df))
    year = F.regexp_extract("month", r"(\d{4})", 1).cast("int")
    sums = [F.struct(F.lit(y).alias("year"), F.round(F.coalesce(F.sum(F.when(year == y, F.col("value"))), F.lit(0)) / n, digits)
                     .alias("population")) for y, n in sorted(columns.items())]
    wide = monthly_residents(exports).groupBy("province", "district").agg(F.array(*sums).alias("years"))
    return wide.select("province", "district", F.inline("years"))


def person_years(exports: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """The time that residents spent in each unit, with gaps in its monthly counts filled.

    A unit exists from its first to its last month with a count; units without any are left out. Counts missing in
    between lie on the straight line between their neighbours, so a gap adds its length times the mean of the two.
    Returns ``province, district, first_month, last_month, filled_months, person_years``; months are
    numbered through the years (``12 * year + month``).
    """
    year, month = (F.regexp_extract("month", r"(\d{4})\D?(\d{2})", i).cast("int") for i in (1, 2))
    known = (monthly_residents(exports, blank=None).where(F.col("value").isNotNull())
             .groupBy("province", "district", (12 * year + month).alias("at")).agg(F.avg("value").alias("value")))
    unit = Window.partitionBy("province", "district").orderBy("at")
    gap = F.coalesce(F.lead("at").over(unit) - F.col("at") - 1, F.lit(0))
    between = F.coalesce((F.col("value") + F.lead("value").over(unit)) / 2, F.lit(0.0))
    steps = known.withColumns({"gap": gap, "between": between})
    return steps.groupBy("province", "district").agg(
        F.min("at").alias("first_month"), F.max("at").alias("last_month"), F.sum("gap").cast("int").alias("filled_months"),
        (F.sum(F.col("value") + F.col("gap") * F.col("between")) / 12).alias("person_years"))


def population_cell_audit(exports: Sequence[tuple[str, DataFrame]],
                          marker: str = MONTH_MARKER) -> DataFrame:
    """Per export and month column: cells read as zero because blank, null or not a number."""
    from ratescope.functions.columns import is_number

    parts = []
    for name, df in exports:
        months = month_columns(df, marker)
        long = df.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(m).alias("column_name"), F.col(m).alias("raw")) for m in months
        ])).alias("cell")).select("table_name", "cell.column_name", "cell.raw")
        blank = F.col("raw").isNotNull() & (F.regexp_replace("raw", r"(?U)\s", "") == "")
        null = F.col("raw").isNull()
        bad = ~null & ~blank & ~is_number(F.col("raw"))
        parts.append(long.groupBy("table_name", "column_name").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(blank).alias("n_blank"),
            F.count_if(null).alias("n_null"),
            F.count_if(bad).alias("n_bad"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_zero_read", F.col("n_blank") + F.col("n_null") + F.col("n_bad"))
