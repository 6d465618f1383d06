"""Maintenance of the published tables: pruned reads, partition sizes,
compaction, alternative layouts and reloads of selected months.

Rewrites of a whole table never expose a half-written one: a new copy is written
to a new folder beside the old one, and the catalog is then pointed at it in one
metadata operation.  The old copy is left in place for readers that are
still scanning it (and for the operator to remove later).  Reloads of months
replace these months' files in place.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions import lines as L
from almanac.operators import parse
from almanac.plans import load
from almanac.plans.load import Inputs
from almanac.sources import catalog
from almanac.sources import schemas as S

log = logging.getLogger(__name__)


def read_years(spark: SparkSession, first_year: int, last_year: int, name: str = S.TEMPERATURE_TABLE) -> DataFrame:
    """Rows of a published table with ``first_year <= year <= last_year``.

    The predicate is on the partition column, so only those partitions'
    folders are listed and scanned (``PartitionFilters`` in the plan).
    """
    if first_year > last_year:
        raise ValueError("first_year must not exceed last_year")
    year = F.col("year").cast("int")
    return catalog.read_table(spark, name).where((year >= first_year) & (year <= last_year))


def read_temperature_years(
    spark: SparkSession, root: str, first_year: int = 1961, last_year: int = 1990, location: str | None = None
) -> DataFrame:
    """Load the temperature table, then read back the chosen years only."""
    load.load_family(spark, root, "temperature", location)
    return read_years(spark, first_year, last_year)


def partition_sizes(spark: SparkSession, names: tuple[str, ...] = (S.TEMPERATURE_TABLE, S.PRESSURE_TABLE)) -> DataFrame:
    """Rows per (year, month) partition of each published table.

    Only the partition columns are read, so the scan touches file metadata
    and partition values, not the measures.
    """
    frames = [
        catalog.read_table(spark, name)
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "year", "month", "rows")
        for name in names
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Load both tables, then count rows per year/month partition."""
    load.load_all(spark, root)
    return partition_sizes(spark)


def compact_table(
    spark: SparkSession,
    name: str = S.TEMPERATURE_TABLE,
    partition_by: list[str] = S.PARTITION_BY,
) -> DataFrame:
    """Rewrite a partitioned table so each partition holds few files.

    Rows are routed to their partition with a rebalance, so one task writes
    each partition (adaptive execution splits only partitions that are far
    larger than the rest, which then get several files of bounded size).
    The compacted copy is written to a new folder and the table switched to
    it in one catalog operation, so readers never see a partition missing
    or doubled.
    """
    table = catalog.read_table(spark, name)
    catalog.publish(catalog.partitioned(table, partition_by), name, table.schema, partition_by)
    return catalog.read_table(spark, name)


def compact_published_files(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Load the temperature table, then compact its partitions."""
    load.load_family(spark, root, "temperature", location)
    return compact_table(spark, S.TEMPERATURE_TABLE)


DECADE_TABLE = f"{S.DATABASE}.air_temperature_by_decade"


def decade(year: Column) -> Column:
    return (year - F.pmod(year, F.lit(10))).cast("int")


def publish_by_decade(
    spark: SparkSession, root: str, location: str | None = None, name: str = DECADE_TABLE
) -> DataFrame:
    """Publish the kept temperature rows partitioned by decade only (full overwrite)."""
    location = location or catalog.default_location(spark, name)
    rows = load.kept_rows(Inputs.read(spark, root), "temperature").withColumn("decade", decade(F.col("year")))
    catalog.create_database(spark)
    catalog.overwrite_table(catalog.partitioned(rows, ["decade"]), name, location, partition_by=["decade"])
    return catalog.read_table(spark, name)


def _in_months(months: list[tuple[int, int]]) -> Column:
    pairs = [F.struct(F.lit(y).alias("y"), F.lit(m).alias("m")) for y, m in months]
    return F.struct(F.col("year").alias("y"), F.col("month").alias("m")).isin(*pairs)


def reload_months(
    spark: SparkSession, root: str, months: list[tuple[int, int]], name: str = S.TEMPERATURE_TABLE
) -> DataFrame:
    """Replace the chosen (year, month) partitions of the published temperature
    table with what the current input gives for them; other partitions are
    left exactly as they were, whatever the session's overwrite mode.  A query
    that is scanning a chosen month meanwhile may miss its files and has to be
    repeated.

    Returns a one-row report: lines read and kept for those months and rows
    written to them.
    """
    if not catalog.table_exists(spark, name):
        raise ValueError(f"{name} does not exist; run a full load first")
    months = sorted(set((int(y), int(m)) for y, m in months))
    # the lines are parsed once: they are counted as the new rows are written
    kept = F.col(parse.OUTCOME) == L.KEPT
    of_month = {(y, m): f"kept_{i}" for i, (y, m) in enumerate(months)}
    observation = Observation("reload_months")
    rows = load.family_rows(Inputs.read(spark, root), "temperature").observe(
        observation,
        F.count_if(_in_months(months)).alias("rows_read"),
        *[F.count_if(kept & (F.col("year") == y) & (F.col("month") == m)).alias(alias) for (y, m), alias in of_month.items()],
    )
    table_cols = catalog.read_table(spark, name).columns
    # months with new rows: replaced by a dynamic partition overwrite
    with catalog.metrics_survive_empty_input(spark):
        catalog.overwrite_partitions(spark, rows.where(kept & _in_months(months)).select(*table_cols), name)
    metrics = observation.get
    kept_in = {month: int(metrics.get(alias) or 0) for month, alias in of_month.items()}
    counts = (int(metrics.get("rows_read") or 0), sum(kept_in.values()))
    # selected months without any kept line must end up empty
    body = [f for f in catalog.read_table(spark, name).schema.fields if f.name not in S.PARTITION_BY]
    for y, m in months:
        if not kept_in[y, m]:
            empty = spark.createDataFrame([], T.StructType(body))
            empty.createOrReplaceTempView("_almanac_empty_month")
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (year={y}, month={m}) SELECT * FROM _almanac_empty_month"
            )
    spark.catalog.refreshTable(name)
    written = catalog.read_table(spark, name).where(_in_months(months)).count()
    log.info("%s: reloaded %d months; read %d, kept %d, written %d", name, len(months), counts[0], counts[1], written)
    return spark.createDataFrame(
        [(name, *counts, written)],
        "table_name string, rows_read bigint, rows_kept bigint, rows_written bigint",
    )


# Months reloaded by the registered query: two winters of the long record.
DEFAULT_RELOAD_MONTHS = [(1900, 1), (1900, 2), (1995, 12), (2016, 1)]

RELOADED_TABLE = f"{S.DATABASE}.air_temperature_by_month"


def reload_selected_months(
    spark: SparkSession, root: str, months: list[tuple[int, int]] | None = None, location: str | None = None
) -> DataFrame:
    """Full load into a table of its own, then reload the chosen months there; returns the whole table.

    Months are replaced in place, which readers of the common table must not meet.
    """
    rows = load.family_rows(Inputs.read(spark, root), "temperature")
    load.publish_classified(rows, RELOADED_TABLE, S.table_schema("temperature"), location)
    reload_months(spark, root, months or DEFAULT_RELOAD_MONTHS, RELOADED_TABLE)
    return catalog.read_table(spark, RELOADED_TABLE)


def load_and_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Load both tables, then recompute and compare their line counts."""
    load.load_all(spark, root)
    return load.reconcile_load_counts(spark, root)
