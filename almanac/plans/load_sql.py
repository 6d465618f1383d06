"""Reference SQL (DuckDB dialect) for the line rules and the loads.

These statements state, independently of the Spark plans, what the loads
return; the tests run them in DuckDB over the same tables (registered as
views ``obs_lines``, ``deliveries`` and ``layouts``) and compare.  DuckDB
lists are 1-based, so token ``i`` (0-based) is ``tokens[i + 1]``.
"""

from __future__ import annotations

from almanac.functions.lines import FINITE_DECIMAL
from almanac.sources import schemas as S

# Every distinct line with its declared layout, tokens, token count and outcome.
CLASSIFIED_LINES_CTE = r"""
lines AS (
    SELECT file_id, line_no, any_value(site_id) AS site_id, any_value(value) AS value,
           any_value(received_at) AS received_at
    FROM obs_lines GROUP BY file_id, line_no
),
files AS (
    SELECT d.file_id, d.delivered_at, d.layout, l.family, l.first_year, l.last_year, l.width,
           l.fields, l.station_type, l.air_pressure_unit, l.barometer_obs_unit,
           l.barometer_temperature_obs_unit
    FROM deliveries d LEFT JOIN layouts l ON d.layout = l.layout
),
trimmed AS (
    SELECT li.*, f.* EXCLUDE (file_id),
           regexp_replace(li.value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
    FROM lines li LEFT JOIN files f ON li.file_id = f.file_id
),
tokenized AS (
    SELECT *, string_split_regex(trimmed, '[ \t\n\x0B\f\r]+') AS tokens FROM trimmed
),
classified AS (
    SELECT *,
        CASE WHEN family IS NULL THEN 'unknown_layout'
             WHEN value IS NULL OR trimmed = '' THEN 'blank_line'
             WHEN len(tokens) < width THEN 'short_line'
             WHEN tokens[1] = 'NaN' OR tokens[2] = 'NaN' OR tokens[3] = 'NaN' THEN 'missing_key'
             WHEN NOT (regexp_full_match(tokens[1], '[0-9]{1,4}')
                       AND regexp_full_match(tokens[2], '[0-9]{1,4}')
                       AND regexp_full_match(tokens[3], '[0-9]{1,4}')) THEN 'bad_key'
             ELSE 'kept' END AS outcome,
        CASE WHEN value IS NULL OR trimmed = '' THEN 0 ELSE len(tokens) END AS token_count
    FROM tokenized
)
"""

_FINITE = FINITE_DECIMAL.strip("^$")


def _measure(name: str, typed: bool) -> str:
    tok = f"tokens[list_position(fields, '{name}') + 3]"
    if typed:
        return f"CASE WHEN regexp_full_match({tok}, '{_FINITE}') THEN CAST({tok} AS DOUBLE) END"
    return f"coalesce({tok}, 'NaN')"


def _key(index: int, typed: bool) -> str:
    return f"CAST(tokens[{index + 1}] AS INTEGER)" if typed else f"tokens[{index + 1}]"


def _body(family: str, typed: bool) -> str:
    cols = []
    for name in S.body_columns(family):
        if name in S.KEYS:
            expr = _key(S.KEYS.index(name), typed)
        elif name == S.STATION:
            expr = "station_type" if typed else "coalesce(station_type, 'NaN')"
        elif name in S.UNIT_LABELS:
            expr = name if typed else f"coalesce({name}, 'NaN')"
        else:
            expr = _measure(name, typed)
        cols.append(f'{expr} AS "{name}"')
    return ",\n       ".join(cols)


def family_rows_cte(family: str, typed: bool = True, name: str | None = None) -> str:
    """CTE ``<name>`` holding the kept rows of a family with line identity,
    table columns, and the layout attributes after them."""
    name = name or f"{family}_rows"
    return (
        f"{name} AS (\n SELECT file_id, line_no, site_id,\n       {_body(family, typed)},\n"
        f"       delivered_at, layout, fields, first_year, last_year\n"
        f" FROM classified WHERE family = '{family}' AND outcome = 'kept'\n)"
    )


def _load(family: str, typed: bool) -> str:
    cols = ", ".join(f'"{c}"' for c in S.table_columns(family))
    return f"WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte(family, typed)}\nSELECT {cols} FROM {family}_rows"


# Kept typed rows of the temperature load, in table column order.
LOAD_TEMPERATURE = _load("temperature", True)
# Kept typed rows of the pressure load.
LOAD_PRESSURE = _load("pressure", True)
# Kept rows of the temperature load in the all-string form.
LOAD_TEMPERATURE_TEXT = _load("temperature", False)
# Kept rows of the pressure load in the all-string form.
LOAD_PRESSURE_TEXT = _load("pressure", False)

# One report row per table, for a load that wrote every kept row.
LOAD_ALL_REPORT = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT CASE family WHEN 'temperature' THEN '{S.TEMPERATURE_TABLE}' ELSE '{S.PRESSURE_TABLE}' END AS table_name,
       CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE outcome <> 'kept') AS BIGINT) AS rows_rejected,
       CAST(count(*) FILTER (WHERE outcome = 'kept') AS BIGINT) AS rows_kept,
       CAST(count(*) FILTER (WHERE outcome = 'kept') AS BIGINT) AS rows_written,
       true AS ok
FROM classified WHERE family IS NOT NULL GROUP BY family
"""

# Lines that abort a temperature load in fail mode.
STRICT_LOAD_TEMPERATURE = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT file_id, line_no, outcome AS reason FROM classified
WHERE family = 'temperature' AND outcome IN ('blank_line', 'short_line', 'bad_key')
"""

# Published temperature rows of the years 1961 to 1990.
READ_TEMPERATURE_YEARS = LOAD_TEMPERATURE + " WHERE year BETWEEN 1961 AND 1990"

# Kept temperature rows with their decade.
PUBLISH_BY_DECADE = (
    f"WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte('temperature')}\n"
    f"SELECT {', '.join(chr(34) + c + chr(34) for c in S.table_columns('temperature'))}, "
    "CAST(year - year % 10 AS INTEGER) AS decade FROM temperature_rows"
)

# Rows per (table, year, month) partition after both loads.
PARTITION_ROW_COUNTS = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte('temperature')}, {family_rows_cte('pressure')}
SELECT '{S.TEMPERATURE_TABLE}' AS table_name, year, month, count(*) AS rows FROM temperature_rows GROUP BY year, month
UNION ALL
SELECT '{S.PRESSURE_TABLE}', year, month, count(*) FROM pressure_rows GROUP BY year, month
"""

# Typed rows of the files that declared temperature_1859_1960.
READ_TEMPERATURE_ERA = LOAD_TEMPERATURE + " WHERE layout = 'temperature_1859_1960'"
# Typed rows of the files that declared pressure_1859_1861.
READ_PRESSURE_ERA = LOAD_PRESSURE + " WHERE layout = 'pressure_1859_1861'"
