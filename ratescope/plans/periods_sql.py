"""DuckDB SQL stating what the person-year query returns, over the views of the preparation statements."""

from ratescope.plans.prepare_sql import UNITS_CTE

# Every month of a unit's life is written out here, and each gap is filled month by month.
PERSON_YEAR_RATES_SQL = f"""WITH {UNITS_CTE},
cells AS (
  SELECT province, district, month, try_cast(replace(raw, ',', '') AS DOUBLE) AS v FROM long_resident_pop_2020_2022
  UNION ALL
  SELECT province, district, month, try_cast(replace(raw, ',', '') AS DOUBLE) FROM long_resident_pop_2023_2024
),
known AS (
  SELECT province, district, CAST(month[2:5] AS INTEGER) * 12 + CAST(month[7:8] AS INTEGER) AS month_no, sum(v) AS value
  FROM cells WHERE v IS NOT NULL GROUP BY 1, 2, 3
),
life AS (SELECT province, district, min(month_no) AS a, max(month_no) AS b FROM known GROUP BY 1, 2),
months AS (SELECT province, district, unnest(generate_series(a, b)) AS month_no FROM life),
filled AS (
  SELECT m.province, m.district, k.value IS NULL AS gap,
         coalesce(k.value, p.value + (n.value - p.value) * (m.month_no - p.month_no) / (n.month_no - p.month_no)) AS value
  FROM months m LEFT JOIN known k USING (province, district, month_no)
  ASOF JOIN known p ON m.province = p.province AND m.district = p.district AND m.month_no >= p.month_no
  ASOF JOIN known n ON m.province = n.province AND m.district = n.district AND m.month_no <= n.month_no
),
lived AS (
  SELECT province, district, CAST(count_if(gap) AS INTEGER) AS filled_months, sum(value) / 12 AS person_years
  FROM filled GROUP BY 1, 2
),
counted AS (
  SELECT l.province, l.district, count(*) AS n
  FROM life l JOIN clean c ON l.province = c.province AND l.district = c.district
   AND year(event_ts) * 12 + month(event_ts) BETWEEN a AND b
  GROUP BY 1, 2
)
SELECT l.*, coalesce(n, 0) AS event_count,
       CASE WHEN person_years > 0 THEN coalesce(n, 0) / person_years * 100000 END AS rate, rate_100k / 5 AS study_rate
FROM lived l LEFT JOIN counted USING (province, district) LEFT JOIN units USING (province, district)"""
