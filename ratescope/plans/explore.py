"""Stage 2, explore: profiles of the raw and unit tables, frequency and share tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratescope.functions.columns import parse_local_timestamp
from ratescope.operators import funnel, profile, ranks, tables
from ratescope.operators.units import CARELESS, WINTER_MONTHS, region_type_of
from ratescope.plans import inputs
from ratescope.session import materialize

UNIT_KEYS = ["province", "district"]
# Unit-level variables profiled by the descriptive queries.
BASE_VARIABLES = ["event_count", "deaths", "injuries", "damage_total", "exposure", "rate_100k"]
SHARE_VARIABLES = ["careless_share", "residential_share", "winter_share"]
UNIT_VARIABLES = BASE_VARIABLES + SHARE_VARIABLES
# Minor causes counted as outdoor burning: rubbish burning and field or forest burning.
OUTDOOR_BURNING = ("쓰레기 소각", "논, 임야 태우기")


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw incident column with position, type and non-null count, plus the row count."""
    return profile.schema_profile(inputs.raw_incidents(spark, base_dir))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Present and missing values per raw incident column."""
    return profile.missing_profile(inputs.raw_incidents(spark, base_dir))


def distinct_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct provinces of the incidents and their number."""
    provinces = inputs.raw_incidents(spark, base_dir).where(F.col("province").isNotNull()) \
        .select("province").distinct()
    return provinces.withColumn("n_distinct", F.count(F.lit(1)).over(Window.partitionBy())) \
        .orderBy("province")


def incident_time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest incident time and the number of rows without a time."""
    raw = inputs.raw_incidents(spark, base_dir)
    ts = parse_local_timestamp(F.col("fire_dt"))
    return raw.agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
                   F.count_if(F.col("fire_dt").isNull()).alias("n_null_ts"))


def cause_frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events per major cause with percent and running totals."""
    return tables.frequency_table(inputs.clean_incidents(spark, base_dir), "cause_l")


def describe_unit_variables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, SD, min, quartiles and max of each unit variable."""
    return profile.describe(inputs.model_inputs(spark, base_dir, persist=True), BASE_VARIABLES)


def unit_skewness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bias-adjusted skewness of each unit variable."""
    return profile.sample_skewness(inputs.model_inputs(spark, base_dir, persist=True), BASE_VARIABLES)


def univariate_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kurtosis, CV, standard error, range, mode and tail quantiles per unit variable."""
    return profile.univariate_profile(inputs.model_inputs(spark, base_dir, persist=True), BASE_VARIABLES)


def rate_by_region_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, mean and median rate per region type."""
    s = profile.group_summary(inputs.model_inputs(spark, base_dir, persist=True), "region_type", "rate_100k")
    return s.select("region_type", F.col("n").alias("n_units"), F.col("mean").alias("mean_rate"),
                    F.col("median").alias("median_rate")).orderBy("region_type")


def count_dispersion_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample variance and their ratio for unit event counts."""
    return profile.dispersion_index(inputs.model_inputs(spark, base_dir, persist=True), "event_count")


def casualty_burden_by_region_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, events, median rate, deaths and injuries per region type, per 1,000 events."""
    model = inputs.model_inputs(spark, base_dir, persist=True)
    sums = model.groupBy("region_type").agg(
        F.count(F.lit(1)).alias("n_units"), F.sum("event_count").alias("events"),
        F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries"))
    med = ranks.wide_quantiles(model.select("region_type", F.col("rate_100k").alias("value")),
                               "value", {"median_rate": 0.5}, ["region_type"])

    def per(c: str):
        return F.when(F.col("events") > 0, 1000.0 * F.col(c) / F.col("events"))

    return sums.join(med, "region_type", "left").select(
        "region_type", "n_units", "events", "median_rate", "deaths", "injuries",
        per("deaths").alias("deaths_per_1000"), per("injuries").alias("injuries_per_1000")
    ).orderBy("region_type")


def cause_place_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events for every pair of major cause and major place, absent pairs as 0."""
    return tables.crosstab_long(inputs.clean_incidents(spark, base_dir), "cause_l", "place_l")


def cause_place_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells, row, column and grand totals of the cause by place table."""
    return tables.crosstab_margins(inputs.clean_incidents(spark, base_dir), "cause_l", "place_l")


def _careless_events(spark: SparkSession, base_dir: str, with_unknown: bool = False) -> DataFrame:
    """Careless events with a minor cause and their region type; those without a district only ``with_unknown``."""
    clean = inputs.clean_incidents(spark, base_dir)
    return (clean.where((F.col("cause_l") == F.lit(CARELESS)) & F.col("cause_s").isNotNull())
            .withColumn("region_type", region_type_of(F.col("district")))
            .where(F.lit(with_unknown) | F.col("region_type").isNotNull()))


def cause_share_by_region_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each region type, the percentage of careless events per minor cause."""
    counts = _careless_events(spark, base_dir).groupBy("region_type", "cause_s").agg(
        F.count(F.lit(1)).alias("n"))
    return tables.row_percent(counts, ["region_type"]).select("region_type", "cause_s", "n", "pct")


def cause_share_gap(spark: SparkSession, base_dir: str, top: int | None = 8) -> DataFrame:
    """County and urban percentages of the ``top`` most frequent minor causes (None: of all) and their gap."""
    counts = _careless_events(spark, base_dir, with_unknown=True).groupBy("region_type", "cause_s").agg(
        F.count(F.lit(1)).alias("n"))
    known = counts.where(F.col("region_type").isNotNull())
    pct = tables.row_percent(known, ["region_type"]).withColumn("pct", F.round("pct", 1))
    if top is not None:
        overall = counts.groupBy("cause_s").agg(F.sum("n").alias("total"))
        kept = overall.orderBy(F.desc("total"), F.asc("cause_s")).limit(top).select("cause_s")
        pct = pct.join(kept, "cause_s", "left_semi")
    wide = pct.groupBy("cause_s").agg(
        F.coalesce(F.max(F.when(F.col("region_type") == "county", F.col("pct"))), F.lit(0.0))
        .alias("county_pct"),
        F.coalesce(F.max(F.when(F.col("region_type") == "urban", F.col("pct"))), F.lit(0.0))
        .alias("urban_pct"))
    return wide.withColumn("gap_pp", F.round(F.col("county_pct") - F.col("urban_pct"), 1)) \
        .orderBy(F.desc("gap_pp"), "cause_s")


def locally_hidden_causes(spark: SparkSession, base_dir: str, top: int = 8) -> DataFrame:
    """All careless minor causes in counties and urban units, and those that a national top list hides.

    ``hidden`` marks causes among the ``top`` of either kind of region, but not of the whole country.
    """
    careless = inputs.clean_incidents(spark, base_dir).where(
        (F.col("cause_l") == F.lit(CARELESS)) & F.col("cause_s").isNotNull())
    kind = region_type_of(F.col("district"))
    counts = materialize(careless.groupBy("cause_s").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_if(kind == "county").alias("county"),
        F.count_if(kind == "urban").alias("urban")), "cause-counts")
    totals = counts.agg(F.sum("county").alias("county"), F.sum("urban").alias("urban")).first()
    out = counts
    for n, rank in (("n_events", "overall_rank"), ("county", "county_rank"), ("urban", "urban_rank")):
        ranked = ranks.with_position(counts.where(F.col(n) > 0).select("cause_s", n), [F.desc(n), F.asc("cause_s")], rank)
        out = out.join(ranked.select("cause_s", rank), "cause_s", "left")

    def percent(n):
        return F.round(100.0 * F.col(n) / F.lit(totals[n] or 1), 1)

    local = F.least("county_rank", "urban_rank") <= top
    return out.select("cause_s", "n_events", percent("county").alias("county_pct"), percent("urban").alias("urban_pct"),
                      F.round(percent("county") - percent("urban"), 1).alias("gap_pp"),
                      "overall_rank", "county_rank", "urban_rank",
                      ((F.col("overall_rank") > top) & F.coalesce(local, F.lit(False))).alias("hidden"))


def outdoor_burning_share_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of careless events from outdoor burning by region type, and county/urban ratio."""
    ev = _careless_events(spark, base_dir)
    by = ev.groupBy("region_type").agg(
        F.count(F.lit(1)).alias("n_careless"),
        F.count_if(F.col("cause_s").isin(*OUTDOOR_BURNING)).alias("n_outdoor")
    ).withColumn("pct", 100.0 * F.col("n_outdoor") / F.col("n_careless"))
    ratio = by.agg(
        (F.max(F.when(F.col("region_type") == "county", F.col("pct")))
         / F.max(F.when(F.col("region_type") == "urban", F.col("pct")))).alias("pct")
    ).select(F.lit("ratio").alias("region_type"), F.lit(None).cast("long").alias("n_careless"),
             F.lit(None).cast("long").alias("n_outdoor"), "pct")
    return by.unionByName(ratio)


def pooled_careless_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-weighted careless share beside the mean of unit shares, overall and by type."""
    model = inputs.model_inputs(spark, base_dir, persist=True)
    careless_n = F.col("careless_share") * F.col("event_count")
    aggs = [F.count(F.lit(1)).alias("n_units"),
            (F.sum(careless_n) / F.sum("event_count")).alias("pooled_share"),
            F.avg("careless_share").alias("mean_unit_share")]
    overall = model.agg(*aggs).select(F.lit("all").alias("group"), "*")
    typed = model.groupBy(F.col("region_type").alias("group")).agg(*aggs)
    return overall.unionByName(typed)


def largest_event_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unit, the fraction of its total damage owed to its single largest event."""
    clean = inputs.clean_incidents(spark, base_dir)
    per = clean.groupBy(*UNIT_KEYS).agg(
        F.coalesce(F.sum("damage_total"), F.lit(0)).alias("total_damage"),
        F.max("damage_total").alias("max_damage"))
    return per.withColumn("share", F.when(F.col("total_damage") != 0,
                                          F.col("max_damage") / F.col("total_damage")))


def unit_rate_midrank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units ranked by rate per 100,000, ties sharing their average rank."""
    model = inputs.model_inputs(spark, base_dir, persist=True).where(F.col("rate_100k").isNotNull())
    ranked = ranks.with_midrank(model.select(*UNIT_KEYS, "rate_100k"), "rate_100k")
    return ranked.select(*UNIT_KEYS, "rate_100k", "rank")


def top_causes(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` most frequent minor causes over all clean events."""
    clean = inputs.clean_incidents(spark, base_dir).where(F.col("cause_s").isNotNull())
    counts = clean.groupBy("cause_s").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("cause_s")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "cause_s", "n")


def extreme_units(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The five lowest and five highest units of each unit variable."""
    out = profile.extremes(inputs.model_inputs(spark, base_dir, persist=True), UNIT_VARIABLES, UNIT_KEYS, k)
    return out.select("variable", "side", "position", *UNIT_KEYS, "value")


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units strictly beyond 1.5 IQR outside the quartiles, per variable, with counts."""
    return profile.iqr_outliers(inputs.model_inputs(spark, base_dir, persist=True), UNIT_VARIABLES, UNIT_KEYS)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot data per unit variable: quartiles, whiskers and outlier count."""
    out = profile.box_summary(inputs.model_inputs(spark, base_dir, persist=True), UNIT_VARIABLES)
    return out.select("variable", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def rate_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Bin counts of unit rates per 100,000 in equal-width bins."""
    return profile.histogram(inputs.model_inputs(spark, base_dir, persist=True), "rate_100k", bins)


def region_class_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units per region class with percent and running totals."""
    return tables.frequency_table(inputs.model_inputs(spark, base_dir, persist=True), "region_cat") \
        .select("region_cat", "n", "pct", "cum_n", "cum_pct")


def monthly_unit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events per model unit and calendar month, absent months as zero.

    The clean events are read ONCE: they are grouped by unit and month (a
    null month keeps units whose events all lack a time) and that grouped
    table, bounded by units x months whatever the event volume, is
    materialized. The month span, the set of model units (units with events
    and positive exposure) and the counts all come from it. The unit x month
    grid is generated per unit with ``sequence`` and left-joined to the
    counts, so no cross join is planned.
    """
    clean = inputs.clean_incidents(spark, base_dir)
    month = F.trunc(F.col("event_ts").cast("date"), "month")
    grouped = materialize(clean.groupBy(*UNIT_KEYS, month.alias("month"))
                          .agg(F.count(F.lit(1)).alias("n_events")))
    monthly = grouped.where(F.col("month").isNotNull())
    span = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).first()
    exposed = inputs.exposure(spark, base_dir).where(F.col("exposure") > 0).select(*UNIT_KEYS)
    units = grouped.select(*UNIT_KEYS).distinct().join(exposed, UNIT_KEYS, "left_semi")
    if span is None or span["a"] is None:
        return units.select(*UNIT_KEYS, F.lit(None).cast("date").alias("month"),
                            F.lit(0).cast("long").alias("n_events"),
                            F.lit(None).cast("boolean").alias("winter")).limit(0)
    grid = units.select(*UNIT_KEYS, F.explode(F.sequence(F.lit(span["a"]), F.lit(span["b"]),
                                                         F.expr("interval 1 month")))
                        .alias("month"))
    return grid.join(monthly, [*UNIT_KEYS, "month"], "left").select(
        *UNIT_KEYS, "month", F.coalesce(F.col("n_events"), F.lit(0)).cast("long").alias("n_events"),
        F.month("month").isin(*WINTER_MONTHS).alias("winter"))


def approx_event_damage_quantiles(spark: SparkSession, base_dir: str,
                                  probs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-event damage by region type (rank error <= n / accuracy).

    ``percentile_approx`` keeps a mergeable sketch per task, so the skewed
    urban group is summarised without gathering its rows.
    """
    clean = inputs.clean_incidents(spark, base_dir).withColumn(
        "region_type", region_type_of(F.col("district"))).where(F.col("region_type").isNotNull())
    agg = clean.groupBy("region_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("damage_total", list(probs), accuracy).alias("_q"))
    return agg.select("region_type", F.posexplode("_q").alias("_i", "value"), "n").select(
        "region_type", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1)
        .alias("prob"), "n", F.col("value").cast("long").alias("value"))


def rate_funnel_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funnel-plot limits of unit rates per 100,000 against exposure, with outside flags.

    A model-free screen next to the model B priority lists: units whose rate
    lies outside the overdispersion-widened 95% or 99.8% limits around the
    pooled rate.
    """
    model = inputs.model_inputs(spark, base_dir, persist=True)
    return funnel.funnel_limits(model).withColumnRenamed("rate", "rate_100k") \
        .orderBy("province", "district")
