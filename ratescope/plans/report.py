"""Stage 5, report: run every stage once and publish each study table.

The clean events and the unit table are materialized once, every model spec
is fitted once and shared by the queries that need it, and each result table
is written as Parquet under the report folder, several tables at a time. The returned
index lists every published table with its row count and location.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratescope.operators import units as unit_ops
from ratescope.plans import audits, explore, inference, inputs, io, models, periods, prepare, targets, typology
from ratescope.session import materialize, work_dir

_UNIT_QUERIES = {
    "describe_unit_variables": explore.describe_unit_variables,
    "unit_skewness": explore.unit_skewness,
    "univariate_profile": explore.univariate_profile,
    "rate_by_region_type": explore.rate_by_region_type,
    "count_dispersion_index": explore.count_dispersion_index,
    "casualty_burden_by_region_type": explore.casualty_burden_by_region_type,
    "pooled_careless_share": explore.pooled_careless_share,
    "unit_rate_midrank": explore.unit_rate_midrank,
    "extreme_units": explore.extreme_units,
    "iqr_outliers": explore.iqr_outliers,
    "box_summary": explore.box_summary,
    "rate_histogram": explore.rate_histogram,
    "region_class_frequency": explore.region_class_frequency,
    "rate_funnel_limits": explore.rate_funnel_limits,
    "top_units_by_rate": prepare.top_units_by_rate,
    "mann_whitney_rate": inference.mann_whitney_rate,
    "rank_sum_scores": inference.rank_sum_scores,
    "kruskal_wallis_province": inference.kruskal_wallis_province,
    "spearman_matrix": inference.spearman_matrix,
    "variance_inflation": inference.variance_inflation,
    "ols_rate_on_shares": inference.ols_rate_on_shares,
    "shapiro_wilk": inference.shapiro_wilk,
    "edf_normality": inference.edf_normality,
    "normal_qq": inference.normal_qq,
}
_MODEL_QUERIES = ["poisson_fit", "negbin_fit", "goodness_of_fit", "select_by_aic", "pseudo_r2",
                  "rate_ratio_step", "rate_ratio_sd", "unit_scores", "residual_summary",
                  "residual_bias", "residual_vs_fitted", "coefficient_drift", "priority_units",
                  "bottom_units_by_residual", "priority_overlap", "region_type_rate_ratios",
                  "county_rate_ratio_model_b", "compare_models", "province_rate_ratios"]
_EVENT_QUERIES = {
    "cause_frequency_table": explore.cause_frequency_table,
    "cause_place_crosstab": explore.cause_place_crosstab,
    "cause_place_margins": explore.cause_place_margins,
    "cause_share_by_region_type": explore.cause_share_by_region_type,
    "cause_share_gap": explore.cause_share_gap,
    "outdoor_burning_share_ratio": explore.outdoor_burning_share_ratio,
    "largest_event_share": explore.largest_event_share,
    "top_causes": explore.top_causes,
    "chi_square_cause_place": inference.chi_square_cause_place,
    "association_measures": inference.association_measures,
    "approx_event_damage_quantiles": explore.approx_event_damage_quantiles,
}
_FURTHER_QUERIES = {
    "prepare": [audits.unit_merge_audit, io.unit_table_from_handoff, targets.rejected_incidents],
    "explore": [periods.annual_unit_rates, periods.person_year_rates, explore.locally_hidden_causes, audits.rate_gap_by_cause, audits.burning_season,
                targets.campaign_targets, typology.unit_typology],
    "test": [targets.province_post_hoc],
    "model": [periods.excess_persistence, targets.unit_excess_by_month, models.casualty_rate_ratios, models.fit_convergence_audit,
              models.held_out_provinces, models.two_program_check],
}


_STAGES = {prepare.__name__: "prepare", explore.__name__: "explore", inference.__name__: "test"}


def study_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                 parallel: int = 8) -> DataFrame:
    """Run prepare, explore, test, model and report stages; publish every table.

    Shared inputs are materialized and every model spec is fitted first; the
    tables, each a small independent job over those inputs, are then written
    by up to ``parallel`` driver threads at once so that their jobs run side
    by side on the executors instead of one after another.

    Returns ``(stage, table_name, n_rows, path)``, one row per published table.
    """
    out_dir = (out_dir or work_dir(spark, "study-report")).rstrip("/")
    clean = materialize(inputs.clean_incidents(spark, base_dir), path=f"{out_dir}/clean_incidents")
    units = materialize(unit_ops.unit_table(clean, inputs.exposure(spark, base_dir)), "report-units")
    model = materialize(unit_ops.model_input(units), path=f"{out_dir}/model_input_table")
    unit_ops.log_join_audit(units)
    unit_ops.count_excluded(units)
    study = models.Study(spark, base_dir, model)
    study.fits([*models.SPECS, "null"])
    study.fits(["base"], "poisson")

    def publish(stage: str, name: str, build: Callable[[], DataFrame] | None) -> tuple:
        path = f"{out_dir}/{name}"
        if build:
            build().write.parquet(path)
        return stage, name, spark.read.parquet(path).count(), path

    with inputs.shared_tables(base_dir, clean=clean, units=units, model=model, study=study):
        tasks = [
            ("prepare", "clean_incidents", None),  # written above, like the model table
            ("prepare", "build_exposure", lambda: inputs.exposure(spark, base_dir)),
            ("prepare", "unit_rate_table", lambda: unit_ops.unit_rate_table(units)),
            ("prepare", "unit_share_features", lambda: unit_ops.unit_share_features(units)),
            ("prepare", "model_input_table", None),
            ("prepare", "join_audit", lambda: unit_ops.join_audit(units)),
            ("prepare", "population_cell_audit",
             lambda: prepare.population_cell_audit(spark, base_dir)),
        ]
        for name in ("schema_profile", "missing_profile", "distinct_provinces",
                     "incident_time_range", "monthly_unit_counts"):
            tasks.append(("explore", name, partial(getattr(explore, name), spark, base_dir)))
        for name, fn in (_EVENT_QUERIES | _UNIT_QUERIES).items():
            tasks.append((_STAGES[fn.__module__], name, partial(fn, spark, base_dir)))
        for name in _MODEL_QUERIES:
            tasks.append(("model", name, partial(getattr(models, name), spark, base_dir)))
        for stage, queries in _FURTHER_QUERIES.items():
            tasks += [(stage, fn.__name__, partial(fn, spark, base_dir)) for fn in queries]
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            index = list(pool.map(lambda context, task: context.run(publish, *task),
                                  [copy_context() for _ in tasks], tasks))
    return spark.createDataFrame(index, "stage string, table_name string, n_rows bigint, path string")
