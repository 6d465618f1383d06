"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from __future__ import annotations

from almanac.plans.load_sql import CLASSIFIED_LINES_CTE

# Each landed line once.
STREAM_DEDUP_LANDED_LINES = "SELECT DISTINCT file_id, site_id, line_no, value, received_at FROM obs_lines"

# Distinct lines per landing hour (UTC), family and outcome.
STREAM_REJECT_COUNTS = f"""
WITH {CLASSIFIED_LINES_CTE}
SELECT date_trunc('hour', received_at) AS window_start, family, outcome, count(*) AS lines
FROM classified GROUP BY ALL
"""

# Final completion state of every delivery with a declared line count.
STREAM_FILE_COMPLETION = """
WITH lines AS (SELECT DISTINCT file_id, line_no, received_at FROM obs_lines),
files AS (SELECT file_id, declared_lines FROM deliveries WHERE declared_lines > 0),
per_time AS (SELECT file_id, received_at, count(*) AS n FROM lines GROUP BY ALL),
running AS (
    SELECT p.*, f.declared_lines,
           sum(n) OVER (PARTITION BY p.file_id ORDER BY received_at ROWS UNBOUNDED PRECEDING) AS so_far
    FROM per_time p JOIN files f ON p.file_id = f.file_id
),
done AS (
    SELECT file_id, sum(n) AS landed, min(received_at) FILTER (WHERE so_far >= declared_lines) AS completed_at
    FROM running GROUP BY file_id
)
SELECT f.file_id, f.declared_lines, CAST(coalesce(d.landed, 0) AS BIGINT) AS landed,
       coalesce(d.landed, 0) >= f.declared_lines AS complete, d.completed_at
FROM files f LEFT JOIN done d ON f.file_id = d.file_id
"""
