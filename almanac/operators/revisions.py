"""Keep one current row per natural key: a later delivery replaces an earlier one.

The winner of each key is chosen with a single aggregate,
``max(struct(delivered_at, file_id, line_no, <row>))``, which Spark computes
partially on the map side.  A key delivered thousands of times therefore
shuffles one row per map task, not every copy, so hot keys cannot overload
a reducer.  Because the winner is a pure maximum, merging deliveries in any
order or grouping gives the same result, and re-merging changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.sources import schemas as S

# Natural key of a daily row; NULL station types compare equal in grouping.
NATURAL_KEY = ["site_id", "year", "month", "day", S.STATION]
# Later delivery wins; ties go to the larger file_id, then the larger line_no.
RECENCY = ["delivered_at", "file_id", "line_no"]


def latest_per_key(rows: DataFrame, key: list[str] = NATURAL_KEY, order: list[str] = RECENCY) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    All other columns are copied from the winning row, NULLs included.
    """
    payload = [c for c in rows.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + payload])


def current_columns(family: str) -> list[str]:
    """Column order of a current table: the body, then the winning line."""
    return ["site_id"] + S.body_columns(family) + ["file_id", "line_no", "delivered_at"]


def current_rows(kept_with_delivery: DataFrame, family: str) -> DataFrame:
    """Current rows of a family from kept rows that carry ``delivered_at``."""
    return latest_per_key(kept_with_delivery).select(*current_columns(family))


def merge(existing: DataFrame, updates: DataFrame, family: str) -> DataFrame:
    """Merge ``updates`` into an ``existing`` current table (same columns)."""
    cols = current_columns(family)
    return current_rows(existing.select(*cols).unionByName(updates.select(*cols)), family)
