"""Publishing to external, partitioned Parquet tables in the session catalog.

A full load replaces the whole table: every partition of an earlier load
disappears, whatever overwrite mode the session is set to.  Tables are
external (they live at a caller-chosen location), so dropping one never
deletes data that another job may still read.
"""

from __future__ import annotations

import contextlib
import os
import threading
import uuid
from collections.abc import Iterator
from itertools import dropwhile, islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from almanac.sources import schemas as S

MAX_RECORDS_PER_FILE = 5_000_000

# Tables are declared and switched one at a time: that needs a setting of the
# session, and columns and files have to come from the same load.
_SWITCHING = threading.RLock()

# Adaptive rule that would drop an empty write stage along with its metrics.
_EMPTY_RELATION_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


def default_location(spark: SparkSession, name: str) -> str:
    """Location under the session's (shared) warehouse directory for ``db.table``."""
    database, table = name.split(".")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(warehouse, f"{database}.db", table)


def fresh_location(spark: SparkSession, name: str) -> str:
    """A folder of its own beside the table's default location, for one complete write."""
    return f"{default_location(spark, name)}.v{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, database: str = S.DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    partition_by: list[str] = S.PARTITION_BY,
) -> None:
    """Declare an external Parquet table at ``location`` if absent.

    Partitions are looked up at the location, not kept in the catalog: those
    that are there belong to the table, and one change of the location switches
    them all.
    """
    create_database(spark, name.split(".")[0])
    parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
    with _SWITCHING, session_conf(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING PARQUET {parts}LOCATION '{location}'")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any storage that Spark can reach."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Make a catalog that keeps this table's partitions list those found at its location.

    Other tables look for them at every read.
    """
    if _described(spark, name).get("Partition Provider") == "Catalog" and path_exists(spark, table_location(spark, name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def _is_declared_as(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str]) -> bool:
    """Whether a table has these columns and partitions, and looks for the latter at its location.

    Only the catalog is asked; the table's files aren't listed.
    """
    rows = [(r["col_name"], r["data_type"]) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()]
    columns = list(takewhile(lambda r: r[0] and not r[0].startswith("# "), rows))
    parts = dropwhile(lambda r: r[0] != "# Partition Information", rows)
    parts = [column for column, _ in takewhile(lambda r: r[0], islice(parts, 2, None))]
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    order = [c for c in schema.names if c not in partition_by] + partition_by
    return columns == [(c, types[c]) for c in order] and parts == partition_by and ("Partition Provider", "Catalog") not in rows


def switch_table(spark: SparkSession, name: str, schema: T.StructType, location: str, partition_by: list[str]) -> None:
    """Make the files at ``location`` the table ``name``.

    The catalog changes the location in one operation, so readers find the old
    table or the new one, and of two loads at once the later one stays.  Only a
    table whose columns change is dropped and declared anew.  Another session may
    do that just before the location changes, so the columns are looked at again,
    up to three times.
    """
    with _SWITCHING:
        for _ in range(3):
            if table_exists(spark, name) and not _is_declared_as(spark, name, schema, partition_by):
                spark.sql(f"DROP TABLE IF EXISTS {name}")
            create_external_table(spark, name, schema, location, partition_by)
            # this also makes the session forget the files of the earlier location
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            if _is_declared_as(spark, name, schema, partition_by):
                break


def publish(df: DataFrame, name: str, schema: T.StructType, partition_by: list[str] = S.PARTITION_BY) -> str:
    """Write ``df`` to a fresh folder, then make it the table ``name``; returns the folder.

    Nothing else writes to that folder, so loads may run at the same time, and
    one that fails leaves the table as it was.  Earlier folders stay for
    readers that are still scanning them.
    """
    location = fresh_location(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(location)
    switch_table(df.sparkSession, name, schema, location, partition_by)
    return location


def publish_flat(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder, make it the unpartitioned table ``name`` and return what was written."""
    spark = df.sparkSession
    location = fresh_location(spark, name)
    df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(location)
    written = spark.read.parquet(location)
    switch_table(spark, name, written.schema, location, [])
    return written


def partitioned(df: DataFrame, partition_by: list[str] = S.PARTITION_BY) -> DataFrame:
    """Route rows to their partition before the write.

    A rebalance on the partition columns lets adaptive execution merge small
    partitions and split a partition that holds far more rows than the rest,
    so each directory gets few files and no task writes a skewed share.
    """
    return df.hint("rebalance", *partition_by)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set one session setting for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


@contextlib.contextmanager
def metrics_survive_empty_input(spark: SparkSession) -> Iterator[None]:
    """Keep observed metrics even when every input row is filtered out."""
    key = "spark.sql.adaptive.optimizer.excludedRules"
    before = spark.conf.get(key, None)
    rules = [r for r in (before or "").split(",") if r]
    if _EMPTY_RELATION_RULE not in rules:
        spark.conf.set(key, ",".join(rules + [_EMPTY_RELATION_RULE]))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def overwrite_table(
    df: DataFrame,
    name: str,
    location: str,
    partition_by: list[str] = S.PARTITION_BY,
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
) -> None:
    """Replace the whole external table ``name`` at ``location`` with ``df``.

    Static overwrite: partitions absent from ``df`` are removed too, so a
    rerun on the same input gives the same table, whatever the session's mode.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("maxRecordsPerFile", max_records_per_file)
    writer.partitionBy(*partition_by).parquet(location)
    switch_table(df.sparkSession, name, df.schema, location, partition_by)


def overwrite_partitions(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace only the partitions that ``df`` has rows for (dynamic overwrite).

    The session's overwrite mode is set to dynamic for this write only and
    restored afterwards; ``df`` must have the table's column order.
    """
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.write.insertInto(name, overwrite=True)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a published table back through the catalog."""
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def check_location(location: str, inputs: list[str]) -> None:
    """Refuse an output location that overlaps an input path."""
    out = os.path.normpath(location.rstrip("/"))
    for path in inputs:
        src = os.path.normpath(path.rstrip("/"))
        if out == src or out.startswith(src + os.sep) or src.startswith(out + os.sep):
            raise ValueError(f"output location {location} overlaps input {path}")


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a catalog table, as a URI."""
    return _described(spark, name)["Location"]


def qualified(path: str) -> str:
    """A local path as the ``file:`` URI the catalog reports; URIs unchanged."""
    return path if "://" in path or path.startswith("file:") else "file:" + os.path.abspath(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet at ``path`` (any Hadoop URI) with ``schema``; empty when the path
    does not exist yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
