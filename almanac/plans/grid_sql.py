"""Reference SQL (DuckDB dialect): every grid point against every site."""

from __future__ import annotations

from almanac.plans.climate_sql import mean, with_current
from almanac.plans.weather_sql import TEMPERATURES_CTE

_KM = (
    "2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(i) - radians(latitude)) / 2), 2)"
    " + cos(radians(latitude)) * cos(radians(i)) * pow(sin((radians(j) - radians(longitude)) / 2), 2))))"
)

GRIDDED_DAILY_TEMPERATURE = with_current("temperature") + f""", {TEMPERATURES_CTE},
site_days AS (SELECT site_id, obs_date, {mean("mean_temp")} AS v FROM temperatures WHERE mean_temp IS NOT NULL GROUP BY ALL),
near AS (
    SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, site_id, 1 / pow(greatest({_KM}, 1), 2) AS w
    FROM range(-89, 90) a(i), range(-180, 180) b(j), sites
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND {_KM} <= 300
),
points AS (
    SELECT i, j, obs_date, v, w, sum(w) OVER p AS sw, sum(w * v) OVER p AS swv
    FROM site_days JOIN near USING (site_id) WINDOW p AS (PARTITION BY i, j, obs_date)
),
grid AS (
    SELECT i AS latitude, j AS longitude, obs_date, count(*) AS sites, sum(w * v) / sum(w) AS mean_temp,
           sum(w * abs(v - (swv - w * v) / (sw - w))) / sum(w) AS left_out_error
    FROM points GROUP BY ALL HAVING count(*) >= 3
)
SELECT * REPLACE (CASE WHEN abs(mean_temp) < 1e-9 THEN 0.0 ELSE mean_temp END AS mean_temp,
                  CASE WHEN abs(left_out_error) < 1e-9 THEN 0.0 ELSE left_out_error END AS left_out_error) FROM grid
"""
