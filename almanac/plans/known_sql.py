"""Reference SQL (DuckDB dialect): every analysis time picks the latest delivery of each day anew."""

from __future__ import annotations

from almanac.plans.climate_sql import MAX, MIN, VALID_DATE, E, M, N, mean
from almanac.plans.load_sql import CLASSIFIED_LINES_CTE, family_rows_cte

ANNUAL_STATS_AS_KNOWN = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte("temperature")},
times AS (SELECT DISTINCT date_trunc('month', delivered_at) + INTERVAL 1 MONTH AS as_of FROM deliveries),
known AS (
    SELECT as_of, r.*, ({M} + {N} + {E}) / 3.0 AS daily_mean
    FROM times JOIN temperature_rows r ON delivered_at <= as_of WHERE {VALID_DATE}
    QUALIFY row_number() OVER (PARTITION BY as_of, site_id, year, month, day, weather_station_type
                               ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
),
stats AS (
    SELECT as_of, site_id, weather_station_type, year, count(*) AS days, count(daily_mean) AS mean_days,
           {mean("daily_mean")} AS annual_mean, max({MAX}) AS highest_max, min({MIN}) AS lowest_min
    FROM known GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN abs(annual_mean) < 1e-9 THEN 0.0 ELSE annual_mean END AS annual_mean) FROM stats
"""
