"""DuckDB SQL stating what the rank-score and spearman-free test queries return."""

from ratescope.plans.prepare_sql import UNITS_CTE

RANK_SUM_SCORES_SQL = f"""WITH {UNITS_CTE},
r AS (
  SELECT region_type, rate_100k,
         (rank() OVER w + rank() OVER w + count(*) OVER (PARTITION BY rate_100k) - 1) / 2.0 AS rk
  FROM model_input WHERE rate_100k IS NOT NULL AND region_type IS NOT NULL
  WINDOW w AS (ORDER BY rate_100k)
),
ties AS (SELECT sum(t * t * t - t) AS tt, sum(t) AS big_n
         FROM (SELECT count(*)::DOUBLE AS t FROM r GROUP BY rate_100k))
SELECT region_type, count(*) AS n, sum(rk) AS rank_sum,
       count(*) * (any_value(big_n) + 1) / 2.0 AS expected,
       sqrt(count(*) * (any_value(big_n) - count(*)) / 12.0
            * (any_value(big_n) + 1 - any_value(tt) / (any_value(big_n) * (any_value(big_n) - 1)))) AS sd,
       sum(rk) / count(*) AS mean_rank
FROM r, ties GROUP BY region_type ORDER BY region_type"""
