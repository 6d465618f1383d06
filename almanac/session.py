"""Session settings the jobs rely on, and a local session for tests and timing.

On a cluster the caller owns the session; the jobs only read from it (the
warehouse directory, the shared checkpoint directory).  ``local_session``
builds an equivalent single-machine session with its warehouse and
checkpoint folders under one fresh scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: UTC timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one only when none is set.

    ``spark.checkpoint.dir`` (or a folder already set on the context) wins;
    otherwise a folder under the session's warehouse directory -- shared
    storage on a cluster -- is used.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from Parquet files in the checkpoint folder.

    Unlike a checkpoint these are compressed by column, and readers take only the
    columns that they need.
    """
    path = os.path.join(ensure_checkpoint_dir(df.sparkSession), "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    scratch: str | None = None,
    app_name: str = "almanac",
) -> SparkSession:
    """A local session with the recommended settings and a private scratch folder."""
    scratch = scratch or tempfile.mkdtemp(prefix="almanac-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    # Small inputs on one machine: keep post-shuffle partitions small enough
    # that every core gets work (cluster sessions keep their own sizes).
    builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2m").config(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k"
    )
    # A local file system lists a few thousand partition folders faster on
    # the driver than through a Spark job with one task per folder.
    builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    return spark
