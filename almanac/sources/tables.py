"""Readers for the raw archive: landed lines, delivery manifests, layouts, sites.

All readers apply a declared schema, so a file with an unexpected type fails
loudly instead of being inferred differently from run to run, and Parquet
scans still get column pruning and filter pushdown from Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.sources import schemas


def _table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; columns come back in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_obs_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw landed lines, one row per landed copy (copies are identical rows)."""
    return read_parquet(spark, _table_path(root, "obs_lines"), schemas.OBS_LINES)


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivery manifest: one row per delivered text file."""
    return read_parquet(spark, _table_path(root, "deliveries"), schemas.DELIVERIES)


def read_layouts(spark: SparkSession, root: str) -> DataFrame:
    """The archive's format eras, one row per layout."""
    return read_parquet(spark, _table_path(root, "layouts"), schemas.LAYOUTS)


def read_sites(spark: SparkSession, root: str) -> DataFrame:
    """Site directory."""
    return read_parquet(spark, _table_path(root, "sites"), schemas.SITES)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory (any Hadoop URI), one row per line.

    The result has a single column ``value``; a partition directory such as
    ``layout=<name>/`` under ``path`` adds a string column of that name.
    """
    return spark.read.text(path)


def read_text_by_layout(spark: SparkSession, root: str) -> DataFrame:
    """Read text lines stored under ``root/layout=<name>/`` in one scan.

    Returns ``value`` and the string column ``layout`` taken from the directory
    name (declared, so a layout name that looks like a number stays a string).
    """
    schema = T.StructType(
        [T.StructField("value", T.StringType()), T.StructField("layout", T.StringType())]
    )
    return spark.read.schema(schema).text(root)


def with_literal_layout(lines: DataFrame, layout: str) -> DataFrame:
    """Tag lines read from one era's path with that era's layout name."""
    return lines.withColumn("layout", F.lit(layout))
