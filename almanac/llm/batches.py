"""Size of the batches in which texts reach Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = "8m"


def bound_batches(spark: SparkSession) -> None:
    """Let a batch hold at most eight megabytes, or one row if that is larger.

    Spark's default of 64 MB suits numbers.  A worker holds several copies of a
    batch of texts, and an executor has a worker for each Python step of each
    of its tasks.  The setting holds for the session's later queries too.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
