"""Reference SQL (DuckDB dialect) for the climate analyses.

Built on the line rules of :mod:`almanac.plans.load_sql`.  The current
series is the latest delivery per (site, date, station type); dates that are
not real Gregorian dates are dropped.  Means are exact DECIMAL sums divided
by counts, as in the Spark plans.
"""

from __future__ import annotations

from almanac.plans.load_sql import CLASSIFIED_LINES_CTE, family_rows_cte
from almanac.sources import schemas as S


def mean(x: str) -> str:
    return f"CASE WHEN count({x}) > 0 THEN CAST(sum(CAST({x} AS DECIMAL(38,12))) AS DOUBLE) / count({x}) END"


def exact_sum(x: str) -> str:
    return f"CAST(sum(CAST({x} AS DECIMAL(38,12))) AS DOUBLE)"


VALID_DATE = (
    "(month BETWEEN 1 AND 12 AND day >= 1 AND day <= CASE WHEN month = 2 THEN "
    "CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 29 ELSE 28 END "
    "WHEN month IN (4, 6, 9, 11) THEN 30 ELSE 31 END)"
)

M, N, E = (f'"{c}"' for c in S.TEMPERATURE_MEASURES[:3])
MAX, MIN = (f'"{c}"' for c in S.TEMPERATURE_MEASURES[3:5])


def current_cte(family: str) -> str:
    """CTEs ``<family>_rows`` and ``current_<family>`` (dated, with daily_mean for temperature)."""
    daily = f", CASE WHEN {M} IS NOT NULL AND {N} IS NOT NULL AND {E} IS NOT NULL THEN ({M} + {N} + {E}) / 3.0 END AS daily_mean" if family == "temperature" else ""
    return f"""{family_rows_cte(family)},
current_{family}_all AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY site_id, year, month, day, weather_station_type
                                       ORDER BY delivered_at DESC, file_id DESC, line_no DESC) AS rn
          FROM {family}_rows)
    WHERE rn = 1
),
current_{family} AS (
    SELECT *, make_date(year, month, day) AS obs_date{daily}
    FROM current_{family}_all WHERE {VALID_DATE}
)"""


def with_current(*families: str) -> str:
    return "WITH " + CLASSIFIED_LINES_CTE + ", " + ", ".join(current_cte(f) for f in families) + "\n"


_T = with_current("temperature")
_P = with_current("pressure")
_TP = with_current("temperature", "pressure")

YEARLY_NOON_MEAN_BY_STATION = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte("temperature")}
SELECT site_id, year, weather_station_type, count(*) AS observations, count({N}) AS noon_rows,
       {mean(N)} AS noon_mean
FROM temperature_rows GROUP BY ALL
"""

DAILY_MEAN_TEMPERATURE = _T + f"""
SELECT site_id, weather_station_type, obs_date, daily_mean, {MAX} AS day_max, {MIN} AS day_min
FROM current_temperature
"""

MONTHLY_TEMPERATURE_STATS = _T + f"""
SELECT site_id, weather_station_type, year, month, count(*) AS days, count(daily_mean) AS mean_days,
       {mean("daily_mean")} AS monthly_mean, max({MAX}) AS highest_max, min({MIN}) AS lowest_min
FROM current_temperature GROUP BY ALL
"""

ANNUAL_TEMPERATURE_STATS = _T + f"""
SELECT site_id, weather_station_type, year, count(*) AS days, count(daily_mean) AS mean_days,
       {mean("daily_mean")} AS annual_mean, max({MAX}) AS highest_max, min({MIN}) AS lowest_min
FROM current_temperature GROUP BY ALL
"""

MONTHLY_PRESSURE_STATS = _P + f"""
SELECT site_id, weather_station_type, year, month, air_pressure_unit, count(*) AS readings,
       {mean("reading")} AS mean_pressure, min(reading) AS min_pressure, max(reading) AS max_pressure
FROM (SELECT site_id, weather_station_type, year, month, air_pressure_unit,
             unnest([air_pressure_morning, air_pressure_noon, air_pressure_evening]) AS reading
      FROM current_pressure WHERE air_pressure_unit IS NOT NULL)
WHERE reading IS NOT NULL GROUP BY ALL
"""

MONTHLY_CLIMATOLOGY = _T + f"""
SELECT site_id, month, count(*) AS days, count(DISTINCT year) AS years, {mean("daily_mean")} AS normal_mean
FROM current_temperature WHERE year BETWEEN 1961 AND 1990 AND daily_mean IS NOT NULL GROUP BY ALL
"""

DAILY_ANOMALIES = _T + f"""
, normals AS (
    SELECT site_id, month, {mean("daily_mean")} AS normal_mean
    FROM current_temperature WHERE year BETWEEN 1961 AND 1990 AND daily_mean IS NOT NULL GROUP BY ALL
)
SELECT c.site_id, c.weather_station_type, c.obs_date, c.daily_mean, n.normal_mean,
       c.daily_mean - n.normal_mean AS anomaly
FROM current_temperature c JOIN normals n ON c.site_id = n.site_id AND c.month = n.month
WHERE c.daily_mean IS NOT NULL
"""

ROLLING_MEAN_TEMPERATURE = _T + f"""
SELECT a.site_id, a.weather_station_type, a.obs_date, CAST(count(*) AS INTEGER) AS window_days,
       {exact_sum("b.daily_mean")} / count(*) AS rolling_mean
FROM current_temperature a JOIN current_temperature b
  ON a.site_id = b.site_id AND a.weather_station_type IS NOT DISTINCT FROM b.weather_station_type
 AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
WHERE a.daily_mean IS NOT NULL AND b.daily_mean IS NOT NULL
GROUP BY ALL
"""

RECORD_EXTREMES_BY_CALENDAR_DAY = _T + f"""
SELECT site_id, month, day, max({MAX}) AS record_max, min(year) FILTER (WHERE {MAX} = mx) AS record_max_year,
       min({MIN}) AS record_min, min(year) FILTER (WHERE {MIN} = mn) AS record_min_year
FROM (SELECT *, max({MAX}) OVER w AS mx, min({MIN}) OVER w AS mn
      FROM current_temperature WINDOW w AS (PARTITION BY site_id, month, day))
WHERE {MAX} IS NOT NULL OR {MIN} IS NOT NULL
GROUP BY ALL
"""

_WELL_COVERED = f"""
, covered AS (
    SELECT site_id, year, {mean("daily_mean")} AS annual_mean, count(*) AS mean_days
    FROM current_temperature WHERE daily_mean IS NOT NULL GROUP BY ALL HAVING count(*) >= 300
)
"""

WARMEST_YEARS_TOP_K = _T + _WELL_COVERED + """
SELECT site_id, CAST(rank AS INTEGER) AS rank, year, annual_mean, mean_days FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY annual_mean DESC, year ASC) AS rank FROM covered)
WHERE rank <= 5
"""

DECADAL_TREND = _T + _WELL_COVERED + """
SELECT site_id, CAST(count(*) AS INTEGER) AS years, min(year) AS first_year, max(year) AS last_year,
       10 * regr_slope(annual_mean, year) AS slope_per_decade, regr_intercept(annual_mean, year) AS intercept
FROM covered GROUP BY site_id HAVING count(*) >= 10
"""

WARM_SPELLS = _T + f"""
SELECT site_id, weather_station_type, min(obs_date) AS start_date, max(obs_date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, max({MAX}) AS peak_max
FROM (SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY site_id, weather_station_type ORDER BY obs_date) AS INTEGER) AS run
      FROM current_temperature WHERE {MAX} >= 25.0)
GROUP BY site_id, weather_station_type, run HAVING count(*) >= 3
"""

FROST_DAYS_PER_YEAR = _T + f"""
SELECT site_id, weather_station_type, year, count({MIN}) AS min_days,
       count(*) FILTER (WHERE {MIN} < 0.0) AS frost_days, count({MAX}) AS max_days,
       count(*) FILTER (WHERE {MAX} < 0.0) AS ice_days
FROM current_temperature WHERE {MIN} IS NOT NULL OR {MAX} IS NOT NULL GROUP BY ALL
"""

GROWING_DEGREE_DAYS = _T + f"""
SELECT site_id, weather_station_type, year, count(*) AS mean_days,
       {exact_sum("greatest(daily_mean - 5.0, 0.0)")} AS gdd
FROM current_temperature WHERE daily_mean IS NOT NULL GROUP BY ALL
"""

FIRST_AUTUMN_FROST = _T + f"""
SELECT site_id, weather_station_type, year, min(obs_date) FILTER (WHERE {MIN} < 0.0) AS first_frost,
       count(*) AS days_checked
FROM current_temperature WHERE month >= 7 AND {MIN} IS NOT NULL GROUP BY ALL
"""

DIURNAL_RANGE_STATS = _T + f"""
SELECT site_id, weather_station_type, year, month, count(*) AS range_days, {mean("r")} AS mean_range,
       min(r) AS min_range, max(r) AS max_range
FROM (SELECT *, {MAX} - {MIN} AS r FROM current_temperature) WHERE r IS NOT NULL GROUP BY ALL
"""

TEMPERATURE_HISTOGRAM = _T + """
SELECT site_id, year - (year % 10) AS decade, CAST(2 * floor(daily_mean / 2) AS DOUBLE) AS bin_low, count(*) AS days
FROM current_temperature WHERE daily_mean IS NOT NULL GROUP BY ALL
"""

DAY_TO_DAY_JUMPS = _T + f"""
SELECT a.site_id, a.weather_station_type, a.obs_date, a.{N} AS noon, b.{N} AS previous_noon,
       a.{N} - b.{N} AS jump
FROM current_temperature a JOIN current_temperature b
  ON a.site_id = b.site_id AND a.weather_station_type IS NOT DISTINCT FROM b.weather_station_type
 AND b.obs_date = a.obs_date - 1
WHERE a.{N} IS NOT NULL AND b.{N} IS NOT NULL AND abs(a.{N} - b.{N}) > 15.0
"""

MANUAL_VS_AUTOMATIC = _T + f"""
SELECT m.site_id, m.year, m.month, count(*) AS paired_days,
       {mean(f"a.{N} - m.{N}")} AS mean_noon_diff,
       {mean(f"a.{MAX} - m.{MAX}")} AS mean_max_diff,
       {mean(f"a.{MIN} - m.{MIN}")} AS mean_min_diff,
       max(abs(a.{N} - m.{N})) AS max_abs_noon_diff
FROM current_temperature m JOIN current_temperature a
  ON m.site_id = a.site_id AND m.obs_date = a.obs_date
 AND m.year = a.year AND m.month = a.month AND m.day = a.day
WHERE m.weather_station_type = 'manual' AND a.weather_station_type = 'automatic'
GROUP BY ALL
"""

FILL_SHORT_GAPS = _T + f"""
, pairs AS (
    SELECT site_id, weather_station_type, obs_date AS a_date, {N} AS a_noon,
           lead(obs_date) OVER w AS b_date, lead({N}) OVER w AS b_noon
    FROM current_temperature WHERE {N} IS NOT NULL
    WINDOW w AS (PARTITION BY site_id, weather_station_type ORDER BY obs_date)
)
SELECT site_id, weather_station_type, CAST(d AS DATE) AS obs_date,
       a_noon + (b_noon - a_noon) * (CAST(d AS DATE) - a_date) / (b_date - a_date) AS noon_filled,
       CAST(b_date - a_date - 1 AS INTEGER) AS gap_days
FROM pairs, generate_series(a_date + 1, b_date - 1, INTERVAL 1 DAY) AS g(d)
WHERE b_date - a_date - 1 BETWEEN 1 AND 3
"""

SITE_YEARLY_COMPLETENESS = _TP + """
SELECT family, site_id, weather_station_type, year, CAST(count(DISTINCT obs_date) AS INTEGER) AS days_present,
       CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS days_in_year,
       count(DISTINCT obs_date) / (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END) AS completeness
FROM (SELECT 'temperature' AS family, site_id, weather_station_type, year, obs_date FROM current_temperature
      UNION ALL
      SELECT 'pressure', site_id, weather_station_type, year, obs_date FROM current_pressure)
GROUP BY family, site_id, weather_station_type, year
"""

_HPA = "CASE air_pressure_unit WHEN 'hPa' THEN {x} WHEN 'mm Hg' THEN {x} * 1.333224 END"

PRESSURE_DROP_DAYS = _P + f"""
SELECT site_id, weather_station_type, obs_date, morning_hpa, evening_hpa, evening_hpa - morning_hpa AS drop_hpa
FROM (SELECT *, {_HPA.format(x="air_pressure_morning")} AS morning_hpa,
                {_HPA.format(x="air_pressure_evening")} AS evening_hpa FROM current_pressure)
WHERE morning_hpa IS NOT NULL AND evening_hpa IS NOT NULL AND evening_hpa - morning_hpa <= -10.0
"""

APPROX_DISTINCT_DAYS_EXACT = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte("temperature")}
SELECT site_id, count(*) AS rows, count(DISTINCT make_date(year, month, day)) AS approx_days
FROM temperature_rows WHERE {VALID_DATE} GROUP BY site_id
"""



def _upsert(family: str) -> str:
    cols = ", ".join(f'"{c}"' for c in ["site_id"] + S.body_columns(family) + ["file_id", "line_no", "delivered_at"])
    return with_current(family) + f"SELECT {cols} FROM current_{family}_all"


UPSERT_TEMPERATURE_REVISIONS = _upsert("temperature")
UPSERT_PRESSURE_REVISIONS = _upsert("pressure")

TEMPERATURE_PRESSURE_CORRELATION = _TP + f"""
, pressure_days AS (
    SELECT site_id, weather_station_type, obs_date,
           (coalesce({_HPA.format(x="air_pressure_morning")}, 0) + coalesce({_HPA.format(x="air_pressure_noon")}, 0)
            + coalesce({_HPA.format(x="air_pressure_evening")}, 0))
           / nullif((CASE WHEN {_HPA.format(x="air_pressure_morning")} IS NOT NULL THEN 1 ELSE 0 END
                   + CASE WHEN {_HPA.format(x="air_pressure_noon")} IS NOT NULL THEN 1 ELSE 0 END
                   + CASE WHEN {_HPA.format(x="air_pressure_evening")} IS NOT NULL THEN 1 ELSE 0 END), 0) AS pressure
    FROM current_pressure
)
SELECT t.site_id, t.month, count(*) AS pairs, corr(t.daily_mean, p.pressure) AS r
FROM current_temperature t JOIN pressure_days p
  ON t.site_id = p.site_id AND t.obs_date = p.obs_date
 AND t.weather_station_type IS NOT DISTINCT FROM p.weather_station_type
WHERE t.daily_mean IS NOT NULL AND p.pressure IS NOT NULL
GROUP BY t.site_id, t.month HAVING count(*) >= 30
"""

_PRESSURE_DAYS = f"""
, pressure_days AS (
    SELECT site_id, weather_station_type, obs_date, month,
           (coalesce({_HPA.format(x="air_pressure_morning")}, 0) + coalesce({_HPA.format(x="air_pressure_noon")}, 0)
            + coalesce({_HPA.format(x="air_pressure_evening")}, 0))
           / nullif((CASE WHEN {_HPA.format(x="air_pressure_morning")} IS NOT NULL THEN 1 ELSE 0 END
                   + CASE WHEN {_HPA.format(x="air_pressure_noon")} IS NOT NULL THEN 1 ELSE 0 END
                   + CASE WHEN {_HPA.format(x="air_pressure_evening")} IS NOT NULL THEN 1 ELSE 0 END), 0) AS pressure_hpa
    FROM current_pressure
)
"""

PRESSURE_ANOMALIES = _P + _PRESSURE_DAYS + f"""
, normals AS (SELECT site_id, month, {mean("pressure_hpa")} AS normal_hpa FROM pressure_days
              WHERE pressure_hpa IS NOT NULL GROUP BY site_id, month)
SELECT d.site_id, d.weather_station_type, d.obs_date, d.pressure_hpa, n.normal_hpa, d.pressure_hpa - n.normal_hpa AS anomaly_hpa
FROM pressure_days d JOIN normals n ON d.site_id = n.site_id AND d.month = n.month
WHERE d.pressure_hpa IS NOT NULL
"""

STATION_PAIR_BIAS = _T + f"""
SELECT m.site_id, m.month, count(*) AS paired_days,
       {mean(f"a.{N} - m.{N}")} AS noon_bias,
       {mean(f"a.{MAX} - m.{MAX}")} AS max_bias,
       {mean(f"a.{MIN} - m.{MIN}")} AS min_bias
FROM current_temperature m JOIN current_temperature a
  ON m.site_id = a.site_id AND m.obs_date = a.obs_date AND m.month = a.month
WHERE m.weather_station_type = 'manual' AND a.weather_station_type = 'automatic'
GROUP BY m.site_id, m.month
"""
