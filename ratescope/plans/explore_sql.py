"""DuckDB SQL stating what the explore queries return (over the raw table views)."""

from ratescope.plans.prepare_sql import CLEAN_INCIDENTS_CTE, UNITS_CTE

_BASE = ["event_count", "deaths", "injuries", "damage_total", "exposure", "rate_100k"]
_ALL = _BASE + ["careless_share", "residential_share", "winter_share"]


def _long(cols: list[str]) -> str:
    """Long (province, district, variable, value) form of model_input for ``cols``."""
    parts = [f"SELECT province, district, '{c}' AS variable, {i} AS var_order, "
             f"CAST({c} AS DOUBLE) AS value FROM model_input WHERE {c} IS NOT NULL"
             for i, c in enumerate(cols)]
    return "long AS (" + " UNION ALL ".join(parts) + ")"


_CARELESS_CTE = """careless AS (
  SELECT *, CASE WHEN suffix(district, '군') THEN 'county' ELSE 'urban' END AS region_type
  FROM clean WHERE cause_l = '부주의' AND cause_s IS NOT NULL AND district IS NOT NULL
)"""

DISTINCT_PROVINCES_SQL = """
SELECT province, count(*) OVER () AS n_distinct
FROM (SELECT DISTINCT province FROM fire_incidents WHERE province IS NOT NULL)
ORDER BY province"""

INCIDENT_TIME_RANGE_SQL = """
SELECT min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE fire_dt IS NULL) AS n_null_ts
FROM (SELECT fire_dt, CASE WHEN regexp_full_match(fire_dt, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
      THEN try_strptime(fire_dt, '%Y-%m-%d %H:%M:%S') END AS ts FROM fire_incidents)"""

CAUSE_FREQUENCY_TABLE_SQL = f"""WITH {CLEAN_INCIDENTS_CTE},
counts AS (SELECT cause_l, count(*) AS n FROM clean GROUP BY cause_l)
SELECT cause_l, n, 100.0 * n / sum(n) OVER () AS pct,
       CAST(sum(n) OVER (ORDER BY cause_l NULLS FIRST) AS BIGINT) AS cum_n,
       100.0 * sum(n) OVER (ORDER BY cause_l NULLS FIRST) / sum(n) OVER () AS cum_pct
FROM counts ORDER BY cause_l NULLS FIRST"""

DESCRIBE_UNIT_VARIABLES_SQL = f"""WITH {UNITS_CTE}, {_long(_BASE)}
SELECT variable, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long GROUP BY variable, var_order ORDER BY var_order"""

UNIT_SKEWNESS_SQL = f"""WITH {UNITS_CTE}, {_long(_BASE)}
SELECT variable, count(*) AS n,
       CASE WHEN count(*) >= 3 AND stddev_samp(value) > 0 THEN skewness(value) END AS skewness
FROM long GROUP BY variable, var_order ORDER BY var_order"""

UNIVARIATE_PROFILE_SQL = f"""WITH {UNITS_CTE}, {_long(_BASE)},
modes AS (
  SELECT variable, arg_min(value, (-t, value)) AS mode
  FROM (SELECT variable, value, count(*) AS t FROM long GROUP BY variable, value)
  GROUP BY variable
)
SELECT l.variable, count(*) AS n,
       CASE WHEN count(*) >= 4 AND stddev_samp(value) > 0 THEN kurtosis(value) END AS kurtosis,
       CASE WHEN avg(value) <> 0 THEN 100 * stddev_samp(value) / avg(value) END AS cv,
       stddev_samp(value) / sqrt(count(*)) AS std_err, max(value) - min(value) AS range,
       any_value(m.mode) AS mode,
       quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05,
       quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM long l JOIN modes m USING (variable) GROUP BY l.variable, var_order ORDER BY var_order"""

RATE_BY_REGION_TYPE_SQL = f"""WITH {UNITS_CTE}
SELECT region_type, count(*) AS n_units, avg(rate_100k) AS mean_rate,
       quantile_cont(rate_100k, 0.5) AS median_rate
FROM model_input GROUP BY region_type ORDER BY region_type"""

COUNT_DISPERSION_INDEX_SQL = f"""WITH {UNITS_CTE}
SELECT count(*) AS n, avg(event_count) AS mean, var_samp(event_count) AS variance,
       CASE WHEN avg(event_count) <> 0 THEN var_samp(event_count) / avg(event_count) END AS ratio
FROM model_input"""

CASUALTY_BURDEN_BY_REGION_TYPE_SQL = f"""WITH {UNITS_CTE}
SELECT region_type, count(*) AS n_units, CAST(sum(event_count) AS BIGINT) AS events,
       quantile_cont(rate_100k, 0.5) AS median_rate, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(sum(injuries) AS BIGINT) AS injuries,
       1000.0 * sum(deaths) / sum(event_count) AS deaths_per_1000,
       1000.0 * sum(injuries) / sum(event_count) AS injuries_per_1000
FROM model_input GROUP BY region_type ORDER BY region_type"""

CAUSE_PLACE_CROSSTAB_SQL = f"""WITH {CLEAN_INCIDENTS_CTE},
cells AS (SELECT cause_l, place_l, count(*) AS n FROM clean
          WHERE cause_l IS NOT NULL AND place_l IS NOT NULL GROUP BY ALL)
SELECT g.cause_l, g.place_l, CAST(coalesce(x.n, 0) AS BIGINT) AS n
FROM (SELECT r.cause_l, c.place_l FROM (SELECT DISTINCT cause_l FROM cells) r
      CROSS JOIN (SELECT DISTINCT place_l FROM cells) c) g
LEFT JOIN cells x ON x.cause_l = g.cause_l AND x.place_l = g.place_l"""

CAUSE_PLACE_MARGINS_SQL = f"""WITH {CLEAN_INCIDENTS_CTE},
pairs AS (SELECT cause_l, place_l FROM clean WHERE cause_l IS NOT NULL AND place_l IS NOT NULL)
SELECT 'cell' AS level, cause_l, place_l, count(*) AS n FROM pairs GROUP BY cause_l, place_l
UNION ALL SELECT 'row', cause_l, NULL, count(*) FROM pairs GROUP BY cause_l
UNION ALL SELECT 'col', NULL, place_l, count(*) FROM pairs GROUP BY place_l
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM pairs"""

CAUSE_SHARE_BY_REGION_TYPE_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}, {_CARELESS_CTE}
SELECT region_type, cause_s, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY region_type) AS pct
FROM careless GROUP BY region_type, cause_s"""

CAUSE_SHARE_GAP_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}, {_CARELESS_CTE},
counts AS (SELECT region_type, cause_s, count(*) AS n FROM careless GROUP BY ALL),
pct AS (SELECT *, round(100.0 * n / sum(n) OVER (PARTITION BY region_type), 1) AS pct FROM counts),
kept AS (SELECT cause_s FROM clean WHERE cause_l = '부주의' AND cause_s IS NOT NULL GROUP BY cause_s ORDER BY count(*) DESC, cause_s LIMIT 8)
SELECT k.cause_s,
       coalesce(max(pct) FILTER (WHERE region_type = 'county'), 0) AS county_pct,
       coalesce(max(pct) FILTER (WHERE region_type = 'urban'), 0) AS urban_pct,
       round(coalesce(max(pct) FILTER (WHERE region_type = 'county'), 0)
             - coalesce(max(pct) FILTER (WHERE region_type = 'urban'), 0), 1) AS gap_pp
FROM kept k LEFT JOIN pct p USING (cause_s) GROUP BY k.cause_s"""

OUTDOOR_BURNING_SHARE_RATIO_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}, {_CARELESS_CTE},
by_type AS (
  SELECT region_type, count(*) AS n_careless,
         count(*) FILTER (WHERE cause_s IN ('쓰레기 소각', '논, 임야 태우기')) AS n_outdoor,
         100.0 * count(*) FILTER (WHERE cause_s IN ('쓰레기 소각', '논, 임야 태우기')) / count(*) AS pct
  FROM careless GROUP BY region_type
)
SELECT * FROM by_type
UNION ALL
SELECT 'ratio', NULL, NULL,
       max(pct) FILTER (WHERE region_type = 'county') / max(pct) FILTER (WHERE region_type = 'urban')
FROM by_type"""

POOLED_CARELESS_SHARE_SQL = f"""WITH {UNITS_CTE}
SELECT 'all' AS "group", count(*) AS n_units,
       sum(careless_share * event_count) / sum(event_count) AS pooled_share,
       avg(careless_share) AS mean_unit_share FROM model_input
UNION ALL
SELECT region_type, count(*), sum(careless_share * event_count) / sum(event_count),
       avg(careless_share) FROM model_input GROUP BY region_type"""

LARGEST_EVENT_SHARE_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}
SELECT province, district, CAST(coalesce(sum(damage_total), 0) AS BIGINT) AS total_damage,
       max(damage_total) AS max_damage,
       CASE WHEN coalesce(sum(damage_total), 0) <> 0 THEN max(damage_total) / sum(damage_total) END
         AS share
FROM clean GROUP BY province, district"""

UNIT_RATE_MIDRANK_SQL = f"""WITH {UNITS_CTE}
SELECT province, district, rate_100k,
       (rank() OVER w + count(*) OVER (PARTITION BY rate_100k) - 1 + rank() OVER w) / 2.0 AS rank
FROM model_input WHERE rate_100k IS NOT NULL WINDOW w AS (ORDER BY rate_100k)"""

TOP_CAUSES_SQL = f"""WITH {CLEAN_INCIDENTS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cause_s) AS INTEGER) AS rank, cause_s,
       count(*) AS n
FROM clean WHERE cause_s IS NOT NULL GROUP BY cause_s ORDER BY count(*) DESC, cause_s LIMIT 8"""

EXTREME_UNITS_SQL = f"""WITH {UNITS_CTE}, {_long(_ALL)}
SELECT variable, side, CAST(position AS INTEGER) AS position, province, district, value FROM (
  SELECT variable, 'low' AS side,
         row_number() OVER (PARTITION BY variable ORDER BY value, province, district) AS position,
         province, district, value FROM long
  UNION ALL
  SELECT variable, 'high',
         row_number() OVER (PARTITION BY variable ORDER BY value DESC, province, district),
         province, district, value FROM long
) WHERE position <= 5"""

_FENCES = """fences AS (
  SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3,
         quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo,
         quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi
  FROM long GROUP BY variable
)"""

IQR_OUTLIERS_SQL = f"""WITH {UNITS_CTE}, {_long(_ALL)}, {_FENCES},
flagged AS (
  SELECT l.variable, province, district, value, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side
  FROM long l JOIN fences f USING (variable) WHERE value < lo OR value > hi
)
SELECT *, count(*) OVER (PARTITION BY variable) AS n_outliers FROM flagged"""

BOX_SUMMARY_SQL = f"""WITH {UNITS_CTE}, {_long(_ALL)}, {_FENCES}
SELECT l.variable, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(value) FILTER (WHERE value >= lo AND value <= hi) AS whisker_low,
       max(value) FILTER (WHERE value >= lo AND value <= hi) AS whisker_high,
       count(*) FILTER (WHERE value < lo OR value > hi) AS n_outliers
FROM long l JOIN fences f USING (variable) GROUP BY l.variable, var_order ORDER BY var_order"""

RATE_HISTOGRAM_SQL = f"""WITH {UNITS_CTE},
r AS (SELECT min(rate_100k) AS lo, max(rate_100k) AS hi FROM model_input WHERE rate_100k IS NOT NULL),
b AS (
  SELECT CAST(least(CASE WHEN hi > lo THEN floor((rate_100k - lo) / (hi - lo) * 20) + 1 ELSE 1 END, 20)
              AS INTEGER) AS bin
  FROM model_input, r WHERE rate_100k IS NOT NULL
)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * (hi - lo) / 20 AS lo,
       lo + g.bin * (hi - lo) / 20 AS hi, CAST(count(b.bin) AS BIGINT) AS n
FROM r, range(1, 21) g(bin) LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo, hi ORDER BY g.bin"""

REGION_CLASS_FREQUENCY_SQL = f"""WITH {UNITS_CTE},
counts AS (SELECT region_cat, count(*) AS n FROM model_input GROUP BY region_cat)
SELECT region_cat, n, 100.0 * n / sum(n) OVER () AS pct,
       CAST(sum(n) OVER (ORDER BY region_cat NULLS FIRST) AS BIGINT) AS cum_n,
       100.0 * sum(n) OVER (ORDER BY region_cat NULLS FIRST) / sum(n) OVER () AS cum_pct
FROM counts ORDER BY region_cat NULLS FIRST"""

MONTHLY_UNIT_COUNTS_SQL = f"""WITH {UNITS_CTE},
ev AS (SELECT province, district, CAST(date_trunc('month', event_ts) AS DATE) AS month
       FROM clean WHERE event_ts IS NOT NULL),
span AS (SELECT min(month) AS a, max(month) AS b FROM ev),
months AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
counts AS (SELECT province, district, month, count(*) AS n FROM ev GROUP BY ALL)
SELECT u.province, u.district, m.month, CAST(coalesce(c.n, 0) AS BIGINT) AS n_events,
       month(m.month) IN (12, 1, 2) AS winter
FROM model_input u CROSS JOIN months m
LEFT JOIN counts c ON c.province = u.province AND c.district = u.district AND c.month = m.month"""

RATE_FUNNEL_LIMITS_SQL = f"""WITH {UNITS_CTE},
u AS (SELECT province, district, event_count, exposure FROM model_input
      WHERE event_count IS NOT NULL AND exposure > 0),
p AS (SELECT sum(CAST(event_count AS DOUBLE)) / sum(exposure) AS p0 FROM u),
z AS (SELECT u.*, p0, p0 * exposure AS expected,
             (event_count - p0 * exposure) / sqrt(p0 * exposure) AS z_score FROM u, p),
d AS (SELECT greatest(avg(z_score * z_score), 1.0) AS phi FROM z),
l AS (SELECT z.*, phi, 100000.0 * event_count / exposure AS rate_100k, p0 * 100000.0 AS centre,
             sqrt(phi * p0 / exposure) * 100000.0 AS half FROM z, d)
SELECT province, district, event_count, exposure, rate_100k, expected, z_score, phi,
       greatest(centre - 1.959964 * half, 0.0) AS lo95, centre + 1.959964 * half AS hi95,
       greatest(centre - 3.090232 * half, 0.0) AS lo998, centre + 3.090232 * half AS hi998,
       rate_100k < greatest(centre - 1.959964 * half, 0.0) OR rate_100k > centre + 1.959964 * half
         AS outside95,
       rate_100k < greatest(centre - 3.090232 * half, 0.0) OR rate_100k > centre + 3.090232 * half
         AS outside998
FROM l ORDER BY province, district"""
