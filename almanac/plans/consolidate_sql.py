"""Reference SQL (DuckDB dialect) for the clean archive."""

from __future__ import annotations

from almanac.functions.lines import FINITE_DECIMAL
from almanac.plans.load_sql import CLASSIFIED_LINES_CTE

_FINITE = FINITE_DECIMAL.removeprefix("^").removesuffix(r"\z")

CONSOLIDATE_ARCHIVE = f"""
WITH {CLASSIFIED_LINES_CTE},
kept AS (
    SELECT *, CAST(tokens[1] AS INTEGER) AS y, CAST(tokens[2] AS INTEGER) AS m, CAST(tokens[3] AS INTEGER) AS d
    FROM classified WHERE outcome = 'kept'
),
current AS (
    SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY family, site_id, y, m, d, station_type
                                                  ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT site_id, layout, row_number() OVER (PARTITION BY site_id, layout ORDER BY y, m, d) AS line_no,
       concat_ws(' ', y, m, d, array_to_string(list_transform(tokens[4:3 + len(fields)],
           lambda t: CASE WHEN regexp_full_match(t, '{_FINITE}') THEN t ELSE 'NaN' END), ' ')) AS value
FROM current
"""
