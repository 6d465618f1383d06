"""Predecessor of each row in a per-key order, without holding a key in one task.

A window ``lag`` partitioned by key sorts all rows of a key in one task.
Here rows are range-partitioned on (key, order) instead, so a key with very
many rows spans several contiguous ranges.  Within a range the predecessor
is a plain ``lag``; the first row of a range takes the last row of the
nearest non-empty earlier range (one row per range, so that step is tiny).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from almanac.session import ensure_checkpoint_dir


def with_previous(
    rows: DataFrame, key: list[str], order: list[str], values: list[str], ranges: int | None = None
) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values`` (from the previous row of the
    same key in ``order``) and ``has_prev``; keys compare NULLs as equal."""
    spark = rows.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [*key, *order]
    # written out, as both uses below must see the same ranges
    ensure_checkpoint_dir(spark)
    ranged = rows.repartitionByRange(n, *sort).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range").orderBy(*sort)
    same_key = [F.lag(k).over(within).eqNullSafe(F.col(k)) for k in key]
    local = ranged.select(
        "*",
        F.lag(F.lit(1)).over(within).isNotNull().alias("_has_local"),
        *[c.alias(f"_same_{i}") for i, c in enumerate(same_key)],
        *[F.lag(v).over(within).alias(f"_lag_{v}") for v in values],
    )
    local_prev = F.col("_has_local")
    for i in range(len(key)):
        local_prev = local_prev & F.coalesce(F.col(f"_same_{i}"), F.lit(False))

    # last row of every non-empty range, and for each range the last row of
    # the nearest non-empty range before it (one row per range: tiny)
    fields = list(dict.fromkeys(sort + values))
    last = ranged.groupBy("_range").agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_last"))
    before = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_before")).where(
        F.col("_before").isNotNull()
    )
    joined = local.join(F.broadcast(before), "_range", "left")
    from_boundary = ~F.col("_has_local") & F.col("_before").isNotNull()
    for k in key:
        from_boundary = from_boundary & F.col(f"_before.{k}").eqNullSafe(F.col(k))
    from_boundary = F.coalesce(from_boundary, F.lit(False))
    out = joined.select(
        *rows.columns,
        (local_prev | from_boundary).alias("has_prev"),
        *[
            F.when(local_prev, F.col(f"_lag_{v}")).when(from_boundary, F.col(f"_before.{v}")).alias(f"prev_{v}")
            for v in values
        ],
    )
    return out
