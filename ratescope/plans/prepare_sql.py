"""DuckDB SQL stating what the preparation queries return.

The views ``fire_incidents``, ``resident_pop_2020_2022`` and
``resident_pop_2023_2024`` hold the raw tables. The tests run each statement
and compare it with the Spark query of the same name. Later statements build
on the common table expressions defined here.
"""

# Unicode white space in RE2 (DuckDB): ASCII space class plus separators (U+3000 included).
_WS = r"[\s\p{Z}]"

CLEAN_INCIDENTS_CTE = """
parsed AS (
  SELECT try_strptime(fire_dt, '%Y-%m-%d %H:%M:%S') AS event_ts,
         province, district, fire_type, cause_l, cause_s, casualties, deaths, injuries,
         damage_total, coalesce(damage_real, 0) AS damage_real,
         coalesce(damage_movable, 0) AS damage_movable, place_l, place_m, place_s
  FROM fire_incidents
  WHERE fire_dt IS NULL OR regexp_full_match(fire_dt, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
  UNION ALL
  SELECT NULL, province, district, fire_type, cause_l, cause_s, casualties, deaths, injuries,
         damage_total, coalesce(damage_real, 0), coalesce(damage_movable, 0),
         place_l, place_m, place_s
  FROM fire_incidents
  WHERE fire_dt IS NOT NULL
    AND NOT regexp_full_match(fire_dt, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
),
deduped AS (SELECT DISTINCT * FROM parsed),
clean AS (
  SELECT event_ts, province, replace(district, ' ', '') AS district, fire_type, cause_l,
         cause_s, casualties, deaths, injuries, damage_total, damage_real, damage_movable,
         place_l, place_m, place_s
  FROM deduped
)"""

CLEAN_INCIDENTS_SQL = f"WITH {CLEAN_INCIDENTS_CTE} SELECT * FROM clean"


def _population_cte(table: str) -> str:
    return f"""
lab_{table} AS (
  SELECT regexp_replace(regexp_replace(area_label, '{_WS}*\\(\\d+\\){_WS}*$', ''),
                        '^{_WS}+|{_WS}+$', '', 'g') AS label, COLUMNS('_total_pop')
  FROM {table}
),
tok_{table} AS (
  SELECT regexp_split_to_array(label, '{_WS}+') AS tokens, * EXCLUDE (label)
  FROM lab_{table} WHERE NOT contains(label, '출장소')
),
unit_{table} AS (
  SELECT CASE tokens[1] WHEN '누리도' THEN '누리특별자치도' WHEN '새봄도' THEN '새봄특별자치도'
              ELSE tokens[1] END AS province,
         CASE WHEN len(tokens) > 1 THEN array_to_string(tokens[2:], '')
              WHEN tokens[1] = '다온특별자치시' THEN '다온' END AS district,
         * EXCLUDE (tokens)
  FROM tok_{table}
),
long_{table} AS (
  SELECT province, district, month, raw
  FROM (SELECT * FROM unit_{table} WHERE district IS NOT NULL)
  UNPIVOT INCLUDE NULLS (raw FOR month IN (COLUMNS('_total_pop')))
),
num_{table} AS (
  SELECT province, district, month,
         sum(CASE WHEN v IS NULL OR isnan(v) OR isinf(v) THEN 0 ELSE v END) AS value
  FROM (SELECT *, try_cast(replace(raw, ',', '') AS DOUBLE) AS v FROM long_{table})
  GROUP BY province, district, month
)"""


EXPOSURE_CTE = (
    _population_cte("resident_pop_2020_2022") + "," + _population_cte("resident_pop_2023_2024")
    + """,
exposure AS (
  SELECT province, district, round(avg(value), 2) AS exposure FROM (
    SELECT * FROM num_resident_pop_2020_2022 UNION ALL SELECT * FROM num_resident_pop_2023_2024
  ) GROUP BY province, district
)""")

BUILD_EXPOSURE_SQL = f"WITH {EXPOSURE_CTE} SELECT * FROM exposure"

UNITS_CTE = CLEAN_INCIDENTS_CTE + "," + EXPOSURE_CTE + """,
unit_agg AS (
  SELECT province, district, count(*) AS event_count,
         CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
         CAST(coalesce(sum(injuries), 0) AS BIGINT) AS injuries,
         CAST(coalesce(sum(damage_total), 0) AS BIGINT) AS damage_total,
         avg(CASE WHEN cause_l = '부주의' THEN 1.0 ELSE 0.0 END) AS careless_share,
         avg(CASE WHEN place_l = '주거' THEN 1.0 ELSE 0.0 END) AS residential_share,
         avg(CASE WHEN month(event_ts) IN (12, 1, 2) THEN 1.0 ELSE 0.0 END) AS winter_share,
         avg(CASE WHEN place_l = '임야' THEN 1.0 ELSE 0.0 END) AS forest_share
  FROM clean GROUP BY province, district
),
units AS (
  SELECT u.*, e.exposure,
         CASE WHEN e.exposure > 0 THEN round(u.event_count / e.exposure * 100000, 2) END AS rate_100k
  FROM unit_agg u LEFT JOIN exposure e ON u.province = e.province AND u.district = e.district
),
model_input AS (
  SELECT province, district, event_count, deaths, injuries, damage_total, exposure, rate_100k,
         careless_share, residential_share, winter_share, forest_share,
         CASE WHEN district IS NULL THEN NULL WHEN suffix(district, '군') THEN 'county'
              ELSE 'urban' END AS region_type,
         CASE WHEN district IS NULL THEN NULL WHEN suffix(district, '군') THEN 'county'
              WHEN suffix(district, '구') THEN 'ward' ELSE 'city' END AS region_cat,
         CASE WHEN suffix(district, '군') THEN 1 ELSE 0 END AS is_county,
         CASE WHEN district IS NOT NULL AND NOT suffix(district, '군')
                   AND NOT suffix(district, '구') THEN 1 ELSE 0 END AS is_city,
         ln(exposure) AS log_exposure
  FROM units WHERE exposure IS NOT NULL AND exposure > 0
)"""

UNIT_RATE_TABLE_SQL = f"""WITH {UNITS_CTE}
SELECT province, district, event_count, deaths, injuries, damage_total, exposure, rate_100k
FROM units"""

UNIT_SHARE_FEATURES_SQL = f"""WITH {UNITS_CTE}
SELECT province, district, event_count AS n_events, careless_share, residential_share,
       winter_share, forest_share FROM units"""

MODEL_INPUT_TABLE_SQL = f"WITH {UNITS_CTE} SELECT * FROM model_input"

JOIN_AUDIT_SQL = f"""WITH {UNITS_CTE}
SELECT province, district, event_count FROM units WHERE exposure IS NULL"""

TOP_UNITS_BY_RATE_SQL = f"""WITH {UNITS_CTE}
SELECT CAST(row_number() OVER (ORDER BY rate_100k DESC, province, district) AS INTEGER) AS rank,
       province, district, rate_100k, event_count, exposure
FROM model_input WHERE rate_100k IS NOT NULL
ORDER BY rate_100k DESC, province, district LIMIT 10"""
