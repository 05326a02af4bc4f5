"""Stage 4, model: Poisson and NB2 fits with exposure offset, diagnostics, priorities.

Specifications (all with offset log_exposure): ``base`` = careless, residential
and winter shares; ``A`` = base + forest share; ``B`` = base + county indicator
(used for the priority lists); ``C`` = base + city and county indicators with
ward as the base level (used for the headline rate ratios).

Each query materializes the unit-level model table once, then fits on it; a
fit reads that small table once per Newton iteration.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratescope.functions.distributions import chi2_sf, norm_two_sided
from ratescope.functions.columns import short_row_key
from ratescope.functions.special import lgamma
from ratescope.operators import glm, ranks, units
from ratescope.operators.collinearity import DependentPredictors
from ratescope.operators.factor_levels import level_rate_ratios
from ratescope.plans import inputs
from ratescope.session import materialize

Y = "event_count"
OFFSET = "log_exposure"
BASE = ["careless_share", "residential_share", "winter_share"]
SPECS: dict[str, list[str]] = {
    "base": BASE,
    "A": BASE + ["forest_share"],
    "B": BASE + ["is_county"],
    "C": BASE + ["is_city", "is_county"],
}
UNIT_KEYS = ["province", "district"]
_log = logging.getLogger(__name__)


class Study:
    """Model table of one base folder with the fits made on it, each made once."""

    def __new__(cls, spark: SparkSession, base_dir: str, model: DataFrame | None = None):
        existing = inputs.shared(base_dir, "study")
        if existing is not None and model is None:
            return existing
        return super().__new__(cls)

    def __init__(self, spark: SparkSession, base_dir: str, model: DataFrame | None = None):
        if getattr(self, "_fits", None) is not None:
            return
        self.spark = spark
        self.model = model if model is not None else inputs.model_inputs(spark, base_dir,
                                                                         persist=True)
        self._fits: dict[tuple[str, str], glm.CountFit] = {}

    def fits(self, specs: list[str], family: str = "negbin") -> dict[str, glm.CountFit]:
        """Fits of several specs; missing ones are fitted together, one aggregate per step."""
        missing = [s for s in specs if (s, family) not in self._fits]
        if missing:
            xs = {s: ([] if s == "null" else SPECS[s]) for s in missing}
            fitter = glm.fit_negbin_many if family == "negbin" else glm.fit_poisson_many
            for name, fit in fitter(self.model, Y, xs, OFFSET).items():
                self._fits[(name, family)] = fit
        return {s: self._fits[(s, family)] for s in specs}

    def fit(self, spec: str, family: str = "negbin") -> glm.CountFit:
        return self.fits([spec], family)[spec]

    def scored(self, spec: str = "B") -> DataFrame:
        return glm.score(self.model, self.fit(spec))


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def poisson_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Poisson regression of unit counts on the three shares with log-exposure offset."""
    st = Study(spark, base_dir)
    fit = st.fit("base", "poisson")
    gof = glm.goodness_of_fit(st.model, fit)
    rows = [(*r, gof["deviance_df"], gof["pearson_df"], fit.aic) for r in fit.coefficient_rows()]
    return _rows(spark, rows, "term string, estimate double, std_error double, z double, "
                 "p_value double, ci_low double, ci_high double, deviance_df double, "
                 "pearson_df double, aic double")


def negbin_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base NB2 regression: coefficient table including alpha."""
    st = Study(spark, base_dir)
    return glm.coefficient_table(spark, st.fit("base"))


def goodness_of_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deviance and Pearson chi-square over residual df for the Poisson and NB2 fits."""
    st = Study(spark, base_dir)
    rows = []
    for model, family in (("poisson", "poisson"), ("negbin", "negbin")):
        g = glm.goodness_of_fit(st.model, st.fit("base", family))
        rows.append((model, g["n"], g["p"], g["deviance"], g["pearson"], g["deviance_df"],
                     g["pearson_df"]))
    return _rows(spark, rows, "model string, n bigint, p bigint, deviance double, pearson double, "
                 "deviance_df double, pearson_df double")


def select_by_aic(spark: SparkSession, base_dir: str) -> DataFrame:
    """AIC of the Poisson and NB2 fits; the lower is chosen, Poisson winning a tie."""
    st = Study(spark, base_dir)
    pois, nb = st.fit("base", "poisson"), st.fit("base", "negbin")
    pick_pois = pois.aic <= nb.aic
    rows = [("poisson", pois.loglik, pois.k, pois.aic, pick_pois),
            ("negbin", nb.loglik, nb.k, nb.aic, not pick_pois)]
    return _rows(spark, rows, "model string, loglik double, k bigint, aic double, chosen boolean")


def pseudo_r2(spark: SparkSession, base_dir: str) -> DataFrame:
    """McFadden pseudo R-squared and LR test of each NB2 spec against intercept-only NB2."""
    st = Study(spark, base_dir)
    st.fits([*SPECS, "null"])
    null = st.fit("null")
    rows = []
    for spec, xs in SPECS.items():
        f = st.fit(spec)
        lr = 2.0 * (f.loglik - null.loglik)
        rows.append((spec, f.loglik, null.loglik, 1.0 - f.loglik / null.loglik, lr, len(xs),
                     chi2_sf(lr, len(xs))))
    return _rows(spark, rows, "spec string, loglik double, loglik_null double, pseudo_r2 double, "
                 "lr double, lr_df bigint, p_value double")


def rate_ratio_step(spark: SparkSession, base_dir: str, step: float = 0.1) -> DataFrame:
    """Rate ratio for a rise of ten percentage points in each share (base NB2)."""
    fit = Study(spark, base_dir).fit("base")
    rows = []
    for term in BASE:
        est, se = fit.estimate(term)
        rows.append((term, est, math.exp(est * step), math.exp((est - glm.Z95 * se) * step),
                     math.exp((est + glm.Z95 * se) * step)))
    return _rows(spark, rows, "term string, estimate double, rate_ratio double, ci_low double, "
                 "ci_high double")


def rate_ratio_sd(spark: SparkSession, base_dir: str, step: float = 0.1) -> DataFrame:
    """Rate ratio per standard deviation of each share and the 0.1 step in SDs."""
    st = Study(spark, base_dir)
    fit = st.fit("base")
    sds = st.model.agg(*[F.stddev_samp(c).alias(c) for c in BASE]).first()
    rows = []
    for term in BASE:
        est, _ = fit.estimate(term)
        sd = sds[term]
        rows.append((term, sd, math.exp(est * sd), step / sd if sd else None))
    return _rows(spark, rows, "term string, sd double, rate_ratio_sd double, step_in_sd double")


SCORE_COLUMNS = [*UNIT_KEYS, Y, "predicted", "pearson_resid", "deviance_resid", "excess"]


def scored_unit_table(st: Study, spec: str = "B", out_dir: str | None = None) -> DataFrame:
    """Write the units scored under ``spec`` as a Parquet table and return it as read back.

    The table goes to ``out_dir`` (a fresh folder under checkpoint storage when
    not given); later steps read the written scores, never the fit again.
    """
    return materialize(st.scored(spec).select(*SCORE_COLUMNS), f"scored-units-{spec}", out_dir)


def unit_scores(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every unit under model B: expected count, Pearson and deviance residuals, excess.

    The scored unit table is written to ``out_dir`` and returned as read back.
    """
    return scored_unit_table(Study(spark, base_dir), "B", out_dir)


def residual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, SD, range and count beyond +-3 of model B Pearson residuals, and the floor."""
    st = Study(spark, base_dir)
    alpha = st.fit("B").alpha or 0.0
    r = F.col("pearson_resid")
    out = st.scored("B").agg(F.count(r).alias("n"), F.avg(r).alias("mean"),
                             F.stddev_samp(r).alias("sd"), F.min(r).alias("min"),
                             F.max(r).alias("max"), F.count_if(F.abs(r) > 3).alias("n_beyond"))
    floor = -1.0 / math.sqrt(alpha) if alpha > 0 else None
    return out.withColumn("floor", F.lit(floor).cast("double"))


def residual_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region class: count, mean and median Pearson residual under base, B and C."""
    st = Study(spark, base_dir)
    st.fits(["base", "B", "C"])
    parts = []
    for spec in ("base", "B", "C"):
        s = st.scored(spec).select(F.lit(spec).alias("spec"), "region_cat",
                                   F.col("pearson_resid").alias("value"))
        stats = s.groupBy("spec", "region_cat").agg(F.count(F.lit(1)).alias("n_units"),
                                                    F.avg("value").alias("mean_resid"))
        med = ranks.wide_quantiles(s, "value", {"median_resid": 0.5}, ["spec", "region_cat"])
        parts.append(stats.join(med, ["spec", "region_cat"], "left"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy("spec", "region_cat")


def residual_vs_fitted(spark: SparkSession, base_dir: str, bins: int = 10) -> DataFrame:
    """Level and spread of model B Pearson residuals in equal-width bins of ln(predicted)."""
    s = Study(spark, base_dir).scored("B").select(F.log("predicted").alias("lp"),
                                                  F.col("pearson_resid").alias("r"))
    rng = s.agg(F.min("lp").alias("_lo"), F.max("lp").alias("_hi"))
    j = s.withColumn("_k", F.lit(0)).join(F.broadcast(rng.withColumn("_k", F.lit(0))), "_k")
    pos = F.when(F.col("_hi") > F.col("_lo"),
                 F.floor((F.col("lp") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins) + 1
                 ).otherwise(F.lit(1))
    stats = j.withColumn("bin", F.least(pos, F.lit(bins)).cast("int")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n_units"), F.avg("r").alias("mean_resid"),
        F.stddev_samp("r").alias("sd_resid"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    grid = rng.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(stats, "bin", "left").select(
        F.col("bin").cast("int"), (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("_lo") + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("n_units"), F.lit(0)).cast("long").alias("n_units"), "mean_resid",
        F.when(F.col("n_units") >= 2, F.col("sd_resid")).alias("sd_resid")).orderBy("bin")


def coefficient_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each coefficient across the base, A, B and C specs, with its change from the last."""
    st = Study(spark, base_dir)
    st.fits(list(SPECS))
    rows, last = [], {}
    for spec in SPECS:
        f = st.fit(spec)
        for term in [*f.terms, "alpha"]:
            est, se = f.estimate(term)
            rows.append((spec, term, est, se, est - last[term] if term in last else None))
            last[term] = est
    return _rows(spark, rows, "spec string, term string, estimate double, std_error double, "
                 "change double")


def priority_lists(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` scored units with the largest Pearson residual and those with the largest excess."""
    scored = scored.select(*UNIT_KEYS, Y, "predicted", "pearson_resid", "excess")
    parts = []
    for name, col in (("residual", "pearson_resid"), ("excess", "excess")):
        order = [F.desc(col), *[F.asc(c) for c in UNIT_KEYS]]
        top = scored.where(F.col(col).isNotNull()).orderBy(*order).limit(k)
        parts.append(top.select(F.lit(name).alias("list"),
                                F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                                *UNIT_KEYS, Y, "predicted", "pearson_resid", "excess"))
    return parts[0].unionByName(parts[1])


def priority_units(spark: SparkSession, base_dir: str, k: int = 10,
                   out_dir: str | None = None) -> DataFrame:
    """Model B: the ``k`` units with the largest Pearson residual and with the largest excess.

    The model is fitted on units with positive exposure only; the scored unit
    table is written to ``out_dir`` first and both lists are read from it.
    """
    st = Study(spark, base_dir)
    return priority_lists(scored_unit_table(st, "B", out_dir), k).orderBy("list", "rank")


def bottom_units_by_residual(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Model B: the ``k`` units with the lowest Pearson residual."""
    scored = Study(spark, base_dir).scored("B")
    order = [F.asc("pearson_resid"), *[F.asc(c) for c in UNIT_KEYS]]
    top = scored.where(F.col("pearson_resid").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *UNIT_KEYS, Y, "predicted", "pearson_resid")


def priority_overlap(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Units in both model B top-``k`` lists, with their rank in each."""
    lists = priority_lists(Study(spark, base_dir).scored("B"), k)
    res = lists.where(F.col("list") == "residual").select(*UNIT_KEYS,
                                                          F.col("rank").alias("residual_rank"))
    exc = lists.where(F.col("list") == "excess").select(*UNIT_KEYS, F.col("rank").alias("excess_rank"))
    return res.join(exc, UNIT_KEYS).orderBy("residual_rank")


def _level_rows(fit: glm.CountFit, levels: dict[str, str]) -> list[tuple]:
    rows = []
    for level, term in levels.items():
        est, se = fit.estimate(term)
        z = est / se if se > 0 else None
        rows.append((level, est, math.exp(est), math.exp(est - glm.Z95 * se),
                     math.exp(est + glm.Z95 * se), norm_two_sided(z)))
    return rows


def region_type_rate_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model C: adjusted rate ratios of city and county against ward, with intervals."""
    fit = Study(spark, base_dir).fit("C")
    return _rows(spark, _level_rows(fit, {"city": "is_city", "county": "is_county"}),
                 "level string, estimate double, rate_ratio double, ci_low double, ci_high double, "
                 "p_value double")


def casualty_rate_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths and injuries per event in cities and counties against wards, adjusted for the make-up of events.

    An outcome without a finite fit, such as one that never occurs in one kind of region, has null values.
    """
    model = inputs.model_inputs(spark, base_dir, persist=True).withColumn("log_events", F.log(Y))
    levels, rows = {"city": "is_city", "county": "is_county"}, []
    for outcome in ("deaths", "injuries"):
        seen = dict(model.groupBy("region_cat").agg(F.sum(outcome)).collect())
        fit = None
        if all(seen.get(level) for level in ("ward", *levels)):
            try:
                fit = glm.fit_negbin(model, outcome, SPECS["C"], "log_events")
            except (RuntimeError, DependentPredictors, np.linalg.LinAlgError) as error:
                _log.warning("%s: %s", outcome, error)
        found = _level_rows(fit, levels) if fit else [(level, *[None] * 5) for level in levels]
        rows += [(outcome, level, *values, fit and float(fit.alpha)) for level, _, *values in found]
    return _rows(spark, rows, "outcome string, level string, rate_ratio double, ci_low double, ci_high double, "
                 "p_value double, alpha double")


def county_rate_ratio_model_b(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model B: adjusted rate ratio of county against urban units, with alpha."""
    fit = Study(spark, base_dir).fit("B")
    (_, est, rr, lo, hi, p), = _level_rows(fit, {"county": "is_county"})
    return _rows(spark, [(est, rr, lo, hi, p, fit.alpha)],
                 "estimate double, rate_ratio double, ci_low double, ci_high double, "
                 "p_value double, alpha double")


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """AIC, alpha and class bias of Pearson residuals for the base, A and B specs."""
    st = Study(spark, base_dir)
    st.fits(["base", "A", "B"])
    parts = []
    for spec in ("base", "A", "B"):
        f = st.fit(spec)
        s = st.scored(spec).select("region_type", F.col("pearson_resid").alias("value"))
        stats = s.groupBy("region_type").agg(F.count(F.lit(1)).alias("n_units"),
                                             F.avg("value").alias("mean_resid"))
        med = ranks.wide_quantiles(s, "value", {"median_resid": 0.5}, ["region_type"])
        parts.append(stats.join(med, "region_type", "left").select(
            F.lit(spec).alias("spec"), "region_type", F.lit(f.aic).alias("aic"),
            F.lit(float(f.alpha)).alias("alpha"), "n_units", "mean_resid", "median_resid"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).orderBy("spec", "region_type")


def province_rate_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """NB2 rate ratio of each province against the province with the most residents.

    The base specification's three shares stay in the model, so each ratio is
    the province's rate relative to the base province for units of the same
    composition; the offset is log exposure, as in every model here.
    """
    st = Study(spark, base_dir)
    out = level_rate_ratios(st.model, Y, BASE, OFFSET, "province")
    return out.withColumnRenamed("level", "province").withColumnRenamed("n", "n_units") \
        .orderBy(F.desc("is_base"), "province")


def fit_convergence_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model of the study fitted twice: does each fit reach its maximum, and do both give the same estimates?

    The first fit uses Newton's method from the Poisson estimates, the second a quasi-Newton search that starts without
    effects and with alpha 1. A spec without a single finite maximum keeps its row, with null results.
    """
    model = inputs.model_inputs(spark, base_dir, persist=True)
    usable = not model.isEmpty()
    rows = []
    for family, specs in (("poisson", {"poisson": BASE}), ("negbin", SPECS)):
        fit = glm.fit_poisson_many if family == "poisson" else glm.fit_negbin_many
        again = {} if family == "poisson" else {"start_alpha": 1.0}
        first = fit(model, Y, specs, OFFSET, max_iter=500, strict=False) if usable else {}
        second = fit(model, Y, specs, OFFSET, max_iter=500, strict=False, solver=glm.QuasiNewton, **again) if usable else {}
        for spec in specs:
            one, two = first.get(spec), second.get(spec)
            if not (one and one.converged and two.converged):
                rows.append((spec, one.n if one else 0, None, None, None, False, False))
                continue
            apart = np.abs(np.append(one.beta, one.alpha or 0.0) - np.append(two.beta, two.alpha or 0.0)).max()
            rows.append((spec, one.n, float(one.loglik), float(one.aic), None if family == "poisson" else float(one.alpha), True,
                         bool(apart < 1e-4)))
    return _rows(spark, rows, "spec string, n_units bigint, loglik double, aic double, alpha double, converged boolean, agree boolean")


def two_program_check(spark: SparkSession, base_dir: str, places: int = 4) -> DataFrame:
    """Do the unit tables of both analysis programs lead to the same estimates, up to ``places`` decimals?

    The first program counts events with a time only and rounds the shares, exact halves to the even digit. The second
    counts events once that are equal in every column after spaces are deleted, and keeps the shares as they are.
    Where a fit has no single finite maximum, its estimates are null and nothing agrees.
    """
    events = materialize(inputs.clean_incidents(spark, base_dir), "both-programs")
    residents = materialize(inputs.exposure(spark, base_dir), "exposure")
    timed = events.withColumn("timed", F.col("event_ts").isNotNull().cast("long"))
    first = units.unit_aggregates(timed, sums=[*units.SUM_COLUMNS, "timed"]).withColumn("event_count", F.col("timed"))
    first = first.withColumns({share: F.bround(share, places) for share in units.SHARE_COLUMNS})
    estimates = []
    # Only what the unit table needs is shuffled, with a hash of the whole row.
    needed = [*UNIT_KEYS, "event_ts", "cause_l", "place_l", *units.SUM_COLUMNS]
    once = events.select(*needed, short_row_key(events.columns).alias("row_key")).repartition("row_key").dropDuplicates(["row_key"])
    for table in (first, units.unit_aggregates(once)):
        model = materialize(units.model_input(units.attach_exposure(table, residents)), "program-units")
        fits = {} if model.isEmpty() else glm.fit_negbin_many(model, Y, SPECS, OFFSET, strict=False)
        estimates.append({(spec, term): float(value) for spec, fit in fits.items() if fit.converged
                          for term, value in zip(["intercept", *SPECS[spec], "alpha"], [*fit.beta, fit.alpha], strict=True)})
    rows = []
    for spec, xs in SPECS.items():
        for term in ("intercept", *xs, "alpha"):
            one, two = (e.get((spec, term)) for e in estimates)
            rows.append((spec, term, one, two, one is not None and two is not None and abs(one - two) <= 10.0**-places))
    return _rows(spark, rows, "spec string, term string, first_estimate double, second_estimate double, agree boolean")


def held_out_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each NB2 model predicts a province from the units of all others.

    All fits run side by side: a province's own predictors are missing in the columns of its fit, which leaves its
    units out. ``log_score`` is the log probability of the province's counts, ``total_score`` that of all provinces; higher
    is better. Without a single finite maximum, a fit predicts nothing, and its model has no total.
    """
    model = inputs.model_inputs(spark, base_dir, persist=True)
    provinces = [r[0] for r in model.select("province").distinct().orderBy("province").collect()]
    xs = sorted({x for cols in SPECS.values() for x in cols})
    others = {f"{x}_{i}": F.when(F.col("province") != p, F.col(x)) for i, p in enumerate(provinces) for x in xs}
    specs = {f"{spec} {i}": [f"{x}_{i}" for x in cols] for spec, cols in SPECS.items() for i in range(len(provinces))}
    fits = glm.fit_negbin_many(model.withColumns(others), Y, specs, OFFSET, strict=False) if provinces else {}
    rows = []
    for name, fit in fits.items():
        spec, i = name.split(" ")
        known = dict(zip(SPECS[spec], fit.beta[1:].tolist(), strict=True)) if fit.converged else None
        rows.append((spec, provinces[int(i)], float(fit.beta[0]) if known else None, *((known or {}).get(x, 0.0) for x in xs),
                     float(fit.alpha) if known else None))
    coefficients = _rows(spark, rows, "spec string, province string, b double, " + ", ".join(f"b_{x} double" for x in xs) + ", alpha double")

    y, mu, r = F.col(Y).cast("double"), F.col("mu"), 1.0 / F.col("alpha")
    poisson = y * F.log(mu) - mu - lgamma(y + 1.0)
    negbin = lgamma(y + r) - lgamma(r) - lgamma(y + 1.0) + y * F.log(mu / (mu + r)) - r * F.log1p(mu / r)
    eta = sum((F.col(f"b_{x}") * F.col(x) for x in xs), F.col("b") + F.col(OFFSET))
    scored = model.join(F.broadcast(coefficients), "province").withColumn("mu", F.exp(eta)).withColumn(
        "log_p", F.when(F.col("alpha") > 0, negbin).when(F.col("alpha") == 0, poisson))
    found = scored.groupBy("spec", "province").agg(F.count("*").alias("n_units"), F.sum(Y).alias("observed"), F.sum("mu").alias("predicted"),
                                                   F.sum("log_p").alias("log_score"))
    whole = Window.partitionBy("spec")
    total = F.when(F.count("log_score").over(whole) == F.count("*").over(whole), F.sum("log_score").over(whole))
    return found.withColumn("total_score", total)
