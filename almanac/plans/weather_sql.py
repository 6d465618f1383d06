"""Reference SQL (DuckDB dialect) for the daily weather table and what is built on it."""

from __future__ import annotations

from almanac.plans.climate_sql import mean, with_current
from almanac.sources import schemas as S

TIMES = ("morning", "noon", "evening")
HPA_PER_INCH = "29.69 * 1.333224"


def _within(value: str, low: float, high: float) -> str:
    return f"CASE WHEN {value} BETWEEN {low} AND {high} THEN {value} END"


# Current pressure rows by time of day: barometer b, its temperature t, stored reduced pressure r; and the factor c.
_READINGS = "readings AS (\n" + " UNION ALL ".join(
    f"SELECT site_id, year, month, day, weather_station_type, '{t}' AS time_of_day, {_within(f'barometer_obs_{t}', 22, 28)} AS b, "
    f"{_within(f'barometer_temperature_obs_{t}', -60, 50)} AS t, {_within(f'air_pressure_reduced_to_0_degC_{t}', 22, 28)} AS r "
    "FROM current_pressure_all"
    for t in TIMES
) + "),\nfactor AS (SELECT median((b - r) / (b * t)) AS c FROM readings WHERE b IS NOT NULL AND r IS NOT NULL AND t <> 0)\n"

REDUCE_EARLY_BAROMETER = with_current("pressure") + "," + _READINGS + f"""
SELECT site_id, year, month, day, weather_station_type, time_of_day, b AS barometer, t AS barometer_temperature,
       b * (1 - c * t) AS reduced, b * (1 - c * t) * {HPA_PER_INCH} AS reduced_hpa
FROM readings, factor WHERE b IS NOT NULL AND t IS NOT NULL AND r IS NULL
"""


def _hpa(t: str) -> str:
    air, unit = f"air_pressure_{t}", "air_pressure_unit"
    b, w, r = f"barometer_obs_{t}", f"barometer_temperature_obs_{t}", f"air_pressure_reduced_to_0_degC_{t}"
    return (
        f"coalesce(CASE WHEN {unit} = 'hPa' AND {air} BETWEEN 870 AND 1085 THEN {air} "
        f"WHEN {unit} = 'mm Hg' AND {air} BETWEEN 650 AND 815 THEN {air} * 1.333224 END, "
        f"CASE WHEN {r} BETWEEN 22 AND 28 THEN {r} * {HPA_PER_INCH} END, "
        f"CASE WHEN {b} BETWEEN 22 AND 28 AND {w} BETWEEN -60 AND 50 THEN {b} * (1 - (SELECT c FROM factor) * {w}) * {HPA_PER_INCH} END) AS {t}_hpa"
    )


_TEMPS = ", ".join(
    f"{_within(chr(34) + c + chr(34), -60, 50)} AS {n}_temp" for c, n in zip(S.TEMPERATURE_MEASURES, ("morning", "noon", "evening", "max", "min"))
)
TEMPERATURES_CTE = f"""temperatures AS (
    SELECT *, (morning_temp + noon_temp + evening_temp) / 3.0 AS mean_temp
    FROM (SELECT site_id, weather_station_type, year, month, obs_date, {_TEMPS} FROM current_temperature)
)"""

DAILY_WEATHER = with_current("temperature", "pressure") + "," + _READINGS + f""", {TEMPERATURES_CTE},
pressures AS (SELECT site_id, weather_station_type, obs_date, {', '.join(map(_hpa, TIMES))} FROM current_pressure)
SELECT coalesce(t.site_id, p.site_id) AS site_id, coalesce(t.weather_station_type, p.weather_station_type) AS weather_station_type,
       coalesce(t.obs_date, p.obs_date) AS obs_date, morning_temp, noon_temp, evening_temp, max_temp, min_temp, mean_temp,
       morning_hpa, noon_hpa, evening_hpa
FROM temperatures t FULL JOIN pressures p
  ON t.site_id = p.site_id AND t.obs_date = p.obs_date AND coalesce(t.weather_station_type, '') = coalesce(p.weather_station_type, '')
"""

NETWORK_TEMPERATURE_INDEX = with_current("temperature") + f""", {TEMPERATURES_CTE},
normals AS (SELECT site_id, month, {mean('mean_temp')} AS normal FROM temperatures WHERE year BETWEEN 1961 AND 1990 GROUP BY ALL),
months AS (SELECT site_id, year, month, {mean('mean_temp')} AS level FROM temperatures GROUP BY ALL),
placed AS (
    SELECT year, month, site_id, floor(latitude / 5) AS i, floor(longitude / 5) AS j, level - normal AS a
    FROM months JOIN normals USING (site_id, month) JOIN sites USING (site_id)
    WHERE latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180 AND level - normal IS NOT NULL
),
areas AS (SELECT year, month, i, j, count(*) AS n, avg(a) AS a FROM placed GROUP BY ALL),
index AS (
    SELECT year, month, CAST(sum(n) AS BIGINT) AS sites, count(*) AS cells,
           sum(a * cos(radians(i * 5 + 2.5))) / sum(cos(radians(i * 5 + 2.5))) AS anomaly
    FROM areas GROUP BY ALL
)
SELECT year, month, sites, cells, CASE WHEN abs(anomaly) < 1e-9 THEN 0.0 ELSE anomaly END AS anomaly FROM index
"""
