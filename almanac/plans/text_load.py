"""Loads from plain text files: one path (or directory) of lines per layout.

This is the archive's original delivery shape -- each era arrives as its own
whitespace-delimited text source.  Paths are keyed by layout name and an
unknown or missing name raises before any Spark job starts.  The eras are
read, stacked with a union by name, and parsed by the same single projection
as the landed-lines load (see :mod:`almanac.operators.parse`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions import lines as L
from almanac.operators import conform, parse
from almanac.operators.joins import broadcast_if_small
from almanac.plans import load
from almanac.sources import schemas as S
from almanac.sources import tables


def union_eras(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name, keeping duplicates."""
    return conform.union_eras(frames)


def check_paths(paths: dict[str, str], layout_names: list[str]) -> None:
    """Raise unless every layout has a path and every key names a layout."""
    unknown = sorted(set(paths) - set(layout_names))
    if unknown:
        raise KeyError(f"unknown layouts: {unknown}")
    empty = sorted(name for name in layout_names if not paths.get(name))
    if empty:
        raise ValueError(f"no path for layouts: {empty}")


def read_era_sources(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read each era's text path, tag it with its layout name and stack them."""
    return union_eras(
        [tables.with_literal_layout(tables.text_scan(spark, path).select("value"), name) for name, path in sorted(paths.items())]
    )


def with_layout(lines: DataFrame, layouts: DataFrame, family: str) -> DataFrame:
    """Attach the attributes of each line's layout (restricted to ``family``).

    Lines naming a layout outside the family get ``family`` NULL, so they are
    classified ``unknown_layout`` and never kept.
    """
    attrs = parse.with_positions(layouts.where(F.col("family") == family)).select(
        *parse.LAYOUT_ATTRS, *parse.POSITION_ATTRS
    )
    return lines.join(broadcast_if_small(attrs), "layout", "left")


def parse_text_lines(
    lines: DataFrame, layouts: DataFrame, family: str, ids: list[str], typed: bool = True
) -> DataFrame:
    """Classify and bind text lines that carry a ``layout`` column.

    Returns the table columns of ``family`` (with ``ids`` in front), then
    ``layout`` and ``_outcome``.
    """
    classified = parse.classify(with_layout(lines, layouts, family))
    return parse.bind_rows(classified, family, typed, keep=["layout", parse.OUTCOME], ids=ids)


def kept_text_rows(
    lines: DataFrame, layouts: DataFrame, family: str, ids: list[str], typed: bool = True
) -> DataFrame:
    classified = parse.classify(with_layout(lines, layouts, family))
    return parse.bind_kept(classified, family, typed, keep=["layout"], ids=ids)


def read_layout(
    spark: SparkSession, path: str, layout: str, layouts: DataFrame, typed: bool = True
) -> DataFrame:
    """Read one era's text source into rows of its family's table.

    There is no line identity in a bare text file, so the rows carry only
    the table body (day, measures, labels, year, month).
    """
    found = layouts.where(F.col("layout") == layout).select("family").limit(1).collect()
    if not found:
        raise KeyError(f"unknown layout {layout!r}")
    lines = tables.with_literal_layout(tables.text_scan(spark, path), layout)
    return kept_text_rows(lines, layouts, found[0]["family"], ids=[], typed=typed).drop("layout")


def load_text(
    spark: SparkSession,
    paths: dict[str, str],
    layouts: DataFrame,
    family: str,
    name: str | None = None,
    location: str | None = None,
    typed: bool = True,
) -> DataFrame:
    """Load one text path per layout into a published table; returns the load's report.

    Every layout of the family needs a path that exists; this is checked before
    anything is written.  Text files name no files or line numbers, so the table
    has the day's columns only.  By default it is the family's text table, which
    stands beside the one loaded from landed lines.
    """
    # a dozen rows: the archive's eras
    known = [r["layout"] for r in layouts.where(F.col("family") == family).select("layout").collect()]
    check_paths(paths, known)
    schema = T.StructType([f for f in S.table_schema(family, typed).fields if f.name not in S.LINE_ID])
    rows = parse_text_lines(read_era_sources(spark, paths), layouts, family, ids=[], typed=typed).drop("layout")
    report, _ = load.publish_classified(rows, name or f"{S.table_name(family)}_from_text", schema, location)
    return report


def outcome_counts(classified: DataFrame, family: Column | str) -> DataFrame:
    """Lines per (family, outcome), with every reason listed even at zero, plus
    the outcome ``read`` holding all lines."""
    fam = F.col(family) if isinstance(family, str) else family
    outcomes = [L.KEPT, *L.LINE_REASONS]
    per_outcome = [
        F.sum(F.when(F.col(parse.OUTCOME) == F.lit(o), 1).otherwise(0)).cast("long").alias(o) for o in outcomes
    ]
    wide = classified.groupBy(fam.alias("family")).agg(F.count(F.lit(1)).alias("read"), *per_outcome)
    stack = ", ".join(f"'{o}', `{o}`" for o in ["read", *outcomes])
    return wide.selectExpr("family", f"stack({len(outcomes) + 1}, {stack}) AS (outcome, lines)")
