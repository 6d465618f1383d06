"""Reference SQL (DuckDB dialect) for the site-level queries.

The nearest-neighbour statement compares every pair of sites: it is the
brute-force statement of the answer that the grid search must reproduce.
"""

from __future__ import annotations

from almanac.plans.climate_sql import mean, with_current
from almanac.plans.load_sql import CLASSIFIED_LINES_CTE, family_rows_cte

_HAVERSINE = (
    "2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)"
    " + cos(radians(a.latitude)) * cos(radians(b.latitude))"
    " * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))"
)

_NEAREST = f"""
nearest AS (
    SELECT site_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance_km FROM (
        SELECT a.site_id, b.site_id AS neighbour_id, {_HAVERSINE} AS distance_km,
               row_number() OVER (PARTITION BY a.site_id ORDER BY {_HAVERSINE}, b.site_id) AS rank
        FROM sites a JOIN sites b ON a.site_id <> b.site_id)
    WHERE rank <= 3
)"""

NEAREST_SITES = f"WITH {_NEAREST} SELECT * FROM nearest"

NEIGHBOUR_CONSISTENCY_CHECK = with_current("temperature") + f""", {_NEAREST},
site_days AS (
    SELECT site_id, obs_date, {mean("daily_mean")} AS site_mean
    FROM current_temperature WHERE daily_mean IS NOT NULL GROUP BY ALL
),
pairs AS (
    SELECT s.site_id, s.obs_date, s.site_mean, CAST(count(*) AS INTEGER) AS neighbours_used,
           {mean("t.site_mean")} AS neighbour_mean
    FROM site_days s JOIN nearest n ON s.site_id = n.site_id
    JOIN site_days t ON t.site_id = n.neighbour_id AND t.obs_date = s.obs_date
    GROUP BY s.site_id, s.obs_date, s.site_mean
)
SELECT site_id, obs_date, site_mean, neighbour_mean, neighbours_used, site_mean - neighbour_mean AS diff
FROM pairs WHERE neighbours_used >= 2 AND abs(site_mean - neighbour_mean) > 8.0
"""

SITE_CATALOG = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte("temperature")}, {family_rows_cte("pressure")},
spans AS (
    SELECT site_id, count(*) AS kept_rows, min(year) AS first_year, max(year) AS last_year
    FROM (SELECT site_id, year FROM temperature_rows UNION ALL SELECT site_id, year FROM pressure_rows)
    GROUP BY site_id
),
clean AS (
    SELECT *, regexp_replace(trim(nfc_normalize(site_name)), '\\s+', ' ', 'g') AS clean_name FROM sites
)
SELECT c.site_id, c.site_code, c.clean_name AS site_name, lower(c.clean_name) AS name_key, c.latitude,
       c.longitude, c.elevation_m, CAST(coalesce(s.kept_rows, 0) AS BIGINT) AS kept_rows, s.first_year, s.last_year
FROM clean c LEFT JOIN spans s ON c.site_id = s.site_id
"""
