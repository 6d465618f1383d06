"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from __future__ import annotations

from almanac.plans.climate_sql import VALID_DATE
from almanac.plans.load_sql import CLASSIFIED_LINES_CTE, family_rows_cte
from almanac.sources import schemas as S

_BOTH = f"WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte('temperature')}, {family_rows_cte('pressure')}\n"


def _q(cols) -> str:
    return ", ".join(f'"{c}"' for c in cols)


def _kept_both(cols: str) -> str:
    return (
        f"(SELECT 'temperature' AS family, {cols} FROM temperature_rows "
        f"UNION ALL SELECT 'pressure' AS family, {cols} FROM pressure_rows)"
    )


TOKENIZE_LINES = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_id, line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position, unnest(tokens) AS token
FROM classified WHERE value IS NOT NULL AND trimmed <> ''
"""

LINE_OUTCOMES = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_id, line_no, site_id, layout, family, CAST(token_count AS INTEGER) AS token_count, outcome
FROM classified
"""

QUARANTINE_REJECTED_LINES = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_id, line_no, site_id, layout, family, outcome AS reason, value
FROM classified WHERE outcome <> 'kept'
"""

VALIDATE_DELIVERIES = """
WITH stored AS (SELECT file_id, count(DISTINCT line_no) AS n FROM obs_lines GROUP BY file_id),
files AS (
    SELECT d.file_id, d.site_id, d.layout, d.declared_lines, CAST(coalesce(s.n, 0) AS BIGINT) AS stored_lines,
           l.layout IS NULL AS unknown
    FROM deliveries d LEFT JOIN layouts l ON d.layout = l.layout LEFT JOIN stored s ON d.file_id = s.file_id
)
SELECT file_id, site_id, layout, problem, declared_lines, stored_lines FROM (
    SELECT *, 'unknown_layout' AS problem FROM files WHERE unknown
    UNION ALL SELECT *, 'empty_file' FROM files WHERE stored_lines = 0
    UNION ALL SELECT *, 'line_count_mismatch' FROM files
              WHERE declared_lines IS NOT NULL AND declared_lines <> stored_lines)
"""

LATE_LANDED_LINES = """
WITH lines AS (SELECT DISTINCT file_id, line_no, received_at FROM obs_lines),
d AS (SELECT l.file_id, dl.site_id, epoch_us(l.received_at) - epoch_us(dl.delivered_at) AS us
      FROM lines l JOIN deliveries dl ON l.file_id = dl.file_id)
SELECT file_id, site_id, count(*) FILTER (WHERE us > 3600000000) AS late_lines,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY file_id, site_id HAVING count(*) FILTER (WHERE us > 3600000000) > 0
"""

_TM = _q(S.TEMPERATURE_MEASURES)
_PM = _q(S.PRESSURE_MEASURES)

DUPLICATE_DAYS = _BOTH + f"""
SELECT family, site_id, year, month, day, weather_station_type, count(*) AS rows,
       count(DISTINCT file_id) AS files, count(DISTINCT m) AS variants
FROM (SELECT 'temperature' AS family, site_id, year, month, day, weather_station_type, file_id,
             CAST(row({_TM}) AS VARCHAR) AS m FROM temperature_rows
      UNION ALL
      SELECT 'pressure', site_id, year, month, day, weather_station_type, file_id,
             CAST(row({_PM}) AS VARCHAR) FROM pressure_rows)
GROUP BY family, site_id, year, month, day, weather_station_type HAVING count(*) >= 2
"""

IMPOSSIBLE_DATES = _BOTH + f"""
SELECT file_id, line_no, family, site_id, year, month, day
FROM {_kept_both("file_id, line_no, site_id, year, month, day")} WHERE NOT {VALID_DATE}
"""

OUT_OF_ERA_LINES = _BOTH + f"""
SELECT file_id, line_no, site_id, layout, year, first_year, last_year
FROM {_kept_both("file_id, line_no, site_id, layout, year, first_year, last_year")}
WHERE year < first_year OR year > last_year
"""

MISSING_DAY_RUNS = _BOTH + f"""
, dates AS (
    SELECT DISTINCT family, site_id, weather_station_type, make_date(year, month, day) AS d
    FROM {_kept_both("site_id, weather_station_type, year, month, day")} WHERE {VALID_DATE}
), nexts AS (
    SELECT *, lead(d) OVER (PARTITION BY family, site_id, weather_station_type ORDER BY d) AS nd FROM dates
)
SELECT family, site_id, weather_station_type, d + 1 AS gap_start, nd - 1 AS gap_end,
       CAST(nd - d - 1 AS INTEGER) AS days
FROM nexts WHERE nd - d > 1
"""

ERA_COVERAGE = f"""
WITH {CLASSIFIED_LINES_CTE},
known AS (SELECT d.file_id, d.site_id, d.layout FROM deliveries d JOIN layouts l ON d.layout = l.layout),
per_file AS (SELECT site_id, layout, count(*) AS files FROM known GROUP BY ALL),
per_line AS (
    SELECT site_id, layout, count(*) FILTER (WHERE outcome = 'kept') AS kept_rows,
           count(*) FILTER (WHERE outcome <> 'kept') AS rejected_lines,
           min(TRY_CAST(tokens[1] AS INTEGER)) FILTER (WHERE outcome = 'kept') AS min_year,
           max(TRY_CAST(tokens[1] AS INTEGER)) FILTER (WHERE outcome = 'kept') AS max_year
    FROM classified WHERE family IS NOT NULL GROUP BY ALL
)
SELECT f.site_id, f.layout, f.files, CAST(coalesce(p.kept_rows, 0) AS BIGINT) AS kept_rows,
       CAST(coalesce(p.rejected_lines, 0) AS BIGINT) AS rejected_lines, p.min_year, p.max_year
FROM per_file f LEFT JOIN per_line p ON f.site_id = p.site_id AND f.layout = p.layout
"""


def _cells(family: str) -> str:
    parts = [
        f"SELECT layout, year, '{m}' AS measure, \"{m}\" IS NULL AS missing FROM {family}_rows "
        f"WHERE list_contains(fields, '{m}')"
        for m in S.measure_columns(family)
    ]
    return " UNION ALL ".join(parts)


MISSING_VALUE_RATES = _BOTH + f"""
SELECT layout, year, measure, count(*) AS rows, count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE missing) / count(*) AS missing_share
FROM ({_cells("temperature")} UNION ALL {_cells("pressure")})
GROUP BY layout, year, measure
"""

_MX, _MN, _EST = (f'"{c}"' for c in S.TEMPERATURE_MEASURES[3:])
_R = [f'"{c}"' for c in S.TEMPERATURE_MEASURES[:3]]

RANGE_CONSISTENCY_VIOLATIONS = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte('temperature')}
SELECT file_id, line_no, site_id, year, month, day, rule FROM (
    SELECT *, 'min_above_max' AS rule FROM temperature_rows WHERE {_MN} > {_MX}
    UNION ALL SELECT *, 'reading_above_max' FROM temperature_rows WHERE {" OR ".join(f"{r} > {_MX}" for r in _R)}
    UNION ALL SELECT *, 'reading_below_min' FROM temperature_rows WHERE {" OR ".join(f"{r} < {_MN}" for r in _R)}
    UNION ALL SELECT *, 'mean_outside_range' FROM temperature_rows WHERE {_EST} < {_MN} OR {_EST} > {_MX})
"""


def _time_of_day(name: str) -> str:
    for part in ("morning", "noon", "evening"):
        if part in name:
            return part
    return "day"


def _unit(name: str) -> str:
    if name.startswith("air_pressure_reduced") or name.startswith("barometer_obs_"):
        return "barometer_obs_unit"
    if name.startswith("air_pressure_"):
        return "air_pressure_unit"
    return "'deg C'"


def _long(family: str) -> str:
    parts = [
        f"SELECT file_id, line_no, '{m}' AS measure, site_id, year, month, day, weather_station_type, "
        f"'{_time_of_day(m)}' AS time_of_day, \"{m}\" AS value, {_unit(m)} AS unit "
        f"FROM {family}_rows WHERE \"{m}\" IS NOT NULL"
        for m in S.measure_columns(family)
    ]
    return " UNION ALL ".join(parts)


OBSERVATIONS_LONG = _BOTH + f"SELECT * FROM ({_long('temperature')} UNION ALL {_long('pressure')})"

_HPA = (
    "CASE {u} WHEN 'hPa' THEN {v} WHEN 'mm Hg' THEN {v} * 1.333224 "
    "WHEN 'Swedish inches (29.69 mm)' THEN {v} * 29.69 * 1.333224 END"
)


def _hpa_parts() -> str:
    kinds = [("air_pressure", "air_pressure_{}"), ("barometer", "barometer_obs_{}"), ("reduced", "air_pressure_reduced_to_0_degC_{}")]
    parts = []
    for kind, pattern in kinds:
        for tod in ("morning", "noon", "evening"):
            col = pattern.format(tod)
            unit = _unit(col)
            parts.append(
                f"SELECT file_id, line_no, '{kind}' AS kind, '{tod}' AS time_of_day, site_id, year, month, day, "
                f'weather_station_type, "{col}" AS value, {unit} AS unit, '
                f'{_HPA.format(u=unit, v=chr(34) + col + chr(34))} AS hpa FROM pressure_rows WHERE "{col}" IS NOT NULL'
            )
    return " UNION ALL ".join(parts)


PRESSURE_READINGS_HPA = f"WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte('pressure')}\nSELECT * FROM ({_hpa_parts()})"

IMPLAUSIBLE_VALUES = _BOTH + f"""
SELECT file_id, line_no, site_id, measure, value, unit FROM ({_long('temperature')} UNION ALL {_long('pressure')})
WHERE (unit = 'deg C' AND (value < -60 OR value > 50))
   OR (unit = 'hPa' AND (value < 870 OR value > 1085))
   OR (unit = 'mm Hg' AND (value < 650 OR value > 815))
   OR (unit = 'Swedish inches (29.69 mm)' AND (value < 22 OR value > 28))
"""



def _revision_parts() -> str:
    parts = []
    for m in S.TEMPERATURE_MEASURES:
        parts.append(
            f"SELECT site_id, year, month, day, weather_station_type, file_id, line_no, '{m}' AS measure, "
            f'lag("{m}") OVER w AS old_value, "{m}" AS new_value, row_number() OVER w AS n FROM temperature_rows '
            "WINDOW w AS (PARTITION BY site_id, year, month, day, weather_station_type "
            "ORDER BY delivered_at, file_id, line_no)"
        )
    return " UNION ALL ".join(parts)


REVISION_CHANGES = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte('temperature')}
SELECT site_id, year, month, day, weather_station_type, file_id, line_no, measure, old_value, new_value
FROM ({_revision_parts()}) WHERE n > 1 AND old_value IS DISTINCT FROM new_value
"""
