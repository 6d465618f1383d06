"""Reference SQL (DuckDB dialect) for revisions, withdrawals and refused files."""

from __future__ import annotations

from almanac.operators.revisions import current_columns
from almanac.plans.climate_sql import current_cte
from almanac.plans.load_sql import CLASSIFIED_LINES_CTE, family_rows_cte
from almanac.sources import schemas as S

_DAY = "site_id, layout, year, month, day"


def _changes(family: str) -> str:
    """One row per revised day, file and measure: whether any and this measure differ, and by how much."""
    measures = S.measure_columns(family)
    names = ", ".join(f'"{m}"' for m in measures)
    differs = " OR ".join(f'"{m}" IS DISTINCT FROM lag("{m}") OVER w' for m in measures)
    each = ", ".join(f"{{'measure': '{m}', 'old': lag(\"{m}\") OVER w, 'new': \"{m}\"}}" for m in measures)
    return f"""SELECT site_id, file_id, layout, fields, any_changed, unnest(cells) AS c FROM (
    SELECT site_id, file_id, layout, fields, row_number() OVER w AS n, {differs} AS any_changed, [{each}] AS cells
    FROM (SELECT {_DAY}, file_id, delivered_at, fields, {names},
                 row_number() OVER (PARTITION BY file_id, year, month, day ORDER BY line_no DESC) AS version FROM {family}_rows)
    WHERE version = 1 WINDOW w AS (PARTITION BY {_DAY} ORDER BY delivered_at, file_id)
) WHERE n > 1"""


DELIVERY_REVISION_STATS = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte('temperature')}, {family_rows_cte('pressure')},
changes AS ({_changes('temperature')} UNION ALL {_changes('pressure')})
SELECT site_id, file_id, layout, c.measure AS measure, count(*) AS revised_days, count(*) FILTER (WHERE any_changed) AS changed_days,
       count(*) FILTER (WHERE c.old IS DISTINCT FROM c.new) AS measure_changed_days,
       avg(abs(c.new - c.old)) FILTER (WHERE c.old <> c.new) AS mean_abs_change,
       max(abs(c.new - c.old)) FILTER (WHERE c.old <> c.new) AS max_abs_change
FROM changes WHERE list_contains(fields, c.measure) GROUP BY ALL
"""

_KEY = "site_id, year, month, day, weather_station_type"
_VALUES = "struct_pack(" + ", ".join(f'v{i} := "{m}"' for i, m in enumerate(S.TEMPERATURE_MEASURES)) + ")"
_BODY = ", ".join(f'"{c}"' for c in S.body_columns("temperature"))

TEMPERATURE_REVISION_HISTORY = f"""
WITH {CLASSIFIED_LINES_CTE}, {family_rows_cte('temperature')},
states AS (
    SELECT * FROM temperature_rows
    QUALIFY row_number() OVER (PARTITION BY {_KEY}, delivered_at ORDER BY file_id DESC, line_no DESC) = 1
),
starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY {_KEY} ORDER BY delivered_at)
    QUALIFY row_number() OVER w = 1 OR lag({_VALUES}) OVER w IS DISTINCT FROM {_VALUES}
)
SELECT site_id, {_BODY}, CAST(row_number() OVER w AS INTEGER) AS revision, delivered_at AS valid_from,
       lead(delivered_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY {_KEY} ORDER BY delivered_at)
"""

# Current temperature rows as if each site's last temperature file had never been delivered.
WITHDRAW_LAST_FILES = f"""
WITH deliveries AS (
    SELECT * FROM main.deliveries WHERE file_id NOT IN (
        SELECT max_by(file_id, (delivered_at, file_id)) FROM main.deliveries JOIN layouts USING (layout)
        WHERE family = 'temperature' GROUP BY site_id)
), {CLASSIFIED_LINES_CTE}, {current_cte('temperature')}
SELECT {', '.join(f'"{c}"' for c in current_columns('temperature'))} FROM current_temperature_all
"""

RECOVER_REFUSED_FILES = f"""
WITH found AS (
    SELECT file_id, d.site_id, d.layout AS declared_layout,
           (SELECT CASE WHEN count(*) = 1 THEN min(n.layout) END FROM layouts n WHERE contains(d.path, '/' || n.layout || '/')) AS recovered_layout
    FROM main.deliveries d WHERE d.layout IS NULL OR d.layout NOT IN (SELECT layout FROM layouts)
),
deliveries AS (SELECT d.* REPLACE (f.recovered_layout AS layout) FROM main.deliveries d JOIN found f ON d.file_id = f.file_id),
{CLASSIFIED_LINES_CTE}
SELECT f.file_id, f.site_id, declared_layout, recovered_layout, count(c.line_no) AS landed_lines,
       count(*) FILTER (WHERE c.outcome = 'kept') AS loaded_rows
FROM found f LEFT JOIN classified c ON f.file_id = c.file_id GROUP BY ALL
"""
