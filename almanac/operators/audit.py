"""Row accounting for loads: lines read, rejected, kept and written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions import lines as L

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_rejected", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


class IntegrityError(RuntimeError):
    """Raised when the rows kept by a load differ from the rows it wrote."""


def count_rows(df: DataFrame) -> DataFrame:
    """Global row count as a one-row DataFrame (partial + final aggregate)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def outcome_metrics(outcome: Column) -> list[Column]:
    """Aggregates that count lines read, rejected, kept and per reject reason."""
    metrics = [
        F.count(F.lit(1)).alias("rows_read"),
        F.sum(F.when(outcome != F.lit(L.KEPT), 1).otherwise(0)).alias("rows_rejected"),
        F.sum(F.when(outcome == F.lit(L.KEPT), 1).otherwise(0)).alias("rows_kept"),
    ]
    metrics += [F.sum(F.when(outcome == F.lit(r), 1).otherwise(0)).alias(r) for r in L.LINE_REASONS]
    return metrics


def is_consistent(read: Column, rejected: Column, kept: Column, written: Column) -> Column:
    return F.coalesce((read == rejected + kept) & (kept == written), F.lit(False))


def report(
    spark: SparkSession, table_name: str, read: int, rejected: int, kept: int, written: int
) -> DataFrame:
    """One report row for a load."""
    ok = read == rejected + kept and kept == written
    return spark.createDataFrame([(table_name, read, rejected, kept, written, ok)], REPORT_SCHEMA)


def reconcile(counts: DataFrame, written: DataFrame) -> DataFrame:
    """Compare recomputed line counts with rows found in the published tables.

    ``counts`` has ``table_name, rows_read, rows_rejected, rows_kept`` and
    ``written`` has ``table_name, rows_written``; both have one row per table.
    """
    joined = counts.join(written, "table_name", "full")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in REPORT_SCHEMA.names[1:5]]
    out = joined.select("table_name", *filled)
    return out.withColumn(
        "ok", is_consistent(F.col("rows_read"), F.col("rows_rejected"), F.col("rows_kept"), F.col("rows_written"))
    )
