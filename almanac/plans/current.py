"""Current (revision-resolved) daily series and their publication.

A site may deliver the same days again; a later delivery revises the values.
The current series keeps, per site, date and station type, the row of the
latest delivery.  ``merge_into_table`` maintains such a table incrementally.
The table is kept in buckets of sites and years (see
:mod:`almanac.sources.buckets`): a merge rewrites only those in which a row
changes, and readers see the table before or after it, never half-written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from almanac.operators import parse, revisions
from almanac.operators.joins import broadcast_if_small
from almanac.plans.incremental import archive_key
from almanac.plans.load import Inputs, files_of, kept_of_both, kept_rows
from almanac.session import ensure_checkpoint_dir
from almanac.sources import catalog
from almanac.sources import schemas as S
from almanac.sources.buckets import BucketedTable

CURRENT_TABLES = {
    "temperature": f"{S.DATABASE}.current_temperature",
    "pressure": f"{S.DATABASE}.current_pressure",
}
# One site's year is a few hundred rows, and a delivery touches the years that it covers.
BUCKET_BY = ("site_id", "year")


def kept_with_delivery(inputs: Inputs, family: str) -> DataFrame:
    """Kept typed rows of a family, each with its file's ``delivered_at``."""
    return kept_rows(inputs, family, keep=["delivered_at"])


def landed_with_delivery(inputs: Inputs, family: str, measures: list[str] | None = None) -> DataFrame:
    """Like :func:`kept_with_delivery`, but a line that landed twice may give two equal rows.

    The latest row of a day is the same with and without copies, and leaving them
    in saves a shuffle of all lines.
    """
    lines = inputs.obs_lines.select("file_id", "line_no", "site_id", "value")
    classified = parse.classify(parse.lines_with_layout(lines, files_of(inputs, family), once=False))
    body = None if measures is None else [*S.KEYS, S.STATION, *measures]
    return parse.bind_kept(classified, family, keep=["delivered_at"], body=body)


def current_of(inputs: Inputs, family: str, measures: list[str] | None = None) -> DataFrame:
    """Current rows of a family, with all its columns or only the named ``measures``.

    A winning row is chosen whole, so columns that aren't named here are parsed,
    sorted and shuffled even if nothing reads them.
    """
    if measures is not None:
        return revisions.latest_per_key(landed_with_delivery(inputs, family, measures))
    return revisions.current_rows(landed_with_delivery(inputs, family), family)


def current_of_both(inputs: Inputs, columns: list[str]) -> DataFrame:
    """Current rows of both families, with their ``family`` and ``columns``, from one scan."""
    return revisions.latest_per_key(kept_of_both(inputs, columns, keep=["delivered_at"], once=False), key=["family", *revisions.NATURAL_KEY])


def upsert_revisions(spark: SparkSession, root: str, family: str, name: str | None = None) -> DataFrame:
    """Merge the kept rows of ``root`` into the family's current table, by default
    the published one.

    New keys are inserted and older rows replaced by later deliveries, whatever
    folders the deliveries came from and in whatever order; a rerun changes
    nothing.  Returns the table after the merge.
    """
    return merge_into_table(spark, kept_with_delivery(Inputs.read(spark, root), family), family, name)


def upsert_temperature_revisions(spark: SparkSession, root: str) -> DataFrame:
    """One current temperature row per site, day and station type, merged into
    the current table of this archive alone."""
    return upsert_revisions(spark, root, "temperature", f"{CURRENT_TABLES['temperature']}_{archive_key(root)}")


def upsert_pressure_revisions(spark: SparkSession, root: str) -> DataFrame:
    """One current pressure row per site, day and station type, merged into
    the current table of this archive alone."""
    return upsert_revisions(spark, root, "pressure", f"{CURRENT_TABLES['pressure']}_{archive_key(root)}")


def current_table(spark: SparkSession, family: str, name: str | None = None, location: str | None = None) -> BucketedTable:
    """A family's current table, by default the published one; it need not exist yet."""
    name = name or CURRENT_TABLES[family]
    types = {f.name: f for f in [*S.table_schema(family).fields, T.StructField("delivered_at", T.TimestampType())]}
    schema = T.StructType([types[c] for c in revisions.current_columns(family)])
    ensure_checkpoint_dir(spark)
    return BucketedTable(spark, name, schema, BUCKET_BY, location or catalog.default_location(spark, name))


def withdrawn_files(table: BucketedTable) -> DataFrame:
    """``file_id`` of the deliveries that were taken out of a current table for good."""
    log = catalog.read_parquet_or_empty(table.spark, os.path.join(table.location, "withdrawn"), T.StructType([T.StructField("file_id", T.LongType())]))
    return log.distinct()


def merge_into_table(
    spark: SparkSession, updates: DataFrame, family: str, name: str | None = None, location: str | None = None
) -> DataFrame:
    """Merge ``updates`` into a current table; returns the table after the merge.

    New keys are inserted and older rows replaced; rerunning the same merge
    changes nothing.  Rows of withdrawn deliveries stay out.  The table is what
    its folder holds, also in a session whose catalog has no entry for it.
    """
    table = current_table(spark, family, name, location)
    rows = updates.join(broadcast_if_small(withdrawn_files(table)), "file_id", "left_anti")
    table.upsert(revisions.current_rows(rows, family), revisions.NATURAL_KEY, revisions.RECENCY)
    return table.read()
