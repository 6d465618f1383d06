"""Structured Streaming jobs over landed lines.

``obs_lines`` is read as a file stream, a bounded number of files at a time;
deliveries and layouts are static tables joined to each micro-batch (broadcast
when proven small).  Every job runs with the ``availableNow`` trigger: it
processes what has landed, in as many micro-batches as needed, and stops; a
restart resumes after the last completed one.

A line may land twice, and lines may land in any order and years late, so no
watermark decides what is a copy.  For jobs that may handle a line only once,
Spark's state store keeps the key of every line that has landed, on the executors'
disks (RocksDB) with its changes in the checkpoint.  A micro-batch so costs what its own lines cost, however many came
before.  What a job writes can be repeated:

* logs have a folder for each micro-batch, and a replayed one replaces its own;
* the load compares the first micro-batch of a run, which may be a replay that
  stopped half-way, with its table, and appends all others as they come;
* the current table is a maximum by delivery, which copies don't change;
* the file completion logs a bit for each line, which copies set again.

The state is dealt over ``spark.sql.shuffle.partitions`` as they are when a job
first starts; later runs keep that number.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions import lines as L
from almanac.operators import parse
from almanac.operators.joins import broadcast_if_small
from almanac.plans.current import current_table, merge_into_table
from almanac.plans.incremental import append_missing, append_rows
from almanac.plans.load import Inputs, files_of
from almanac.session import ensure_checkpoint_dir, stored
from almanac.sources import catalog
from almanac.sources import schemas as S

FILES_PER_TRIGGER = 200
LINE_KEY = ["file_id", "line_no"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def source_key(root: str) -> str:
    """Short name of an input folder, the same from whatever directory it is used."""
    return hashlib.sha1(catalog.qualified(root).encode()).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """Stable folder for a job's checkpoint and output, keyed by its source."""
    return os.path.join(ensure_checkpoint_dir(spark), "line-streams", job, source_key(root))


def stream_obs_lines(spark: SparkSession, root: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Landed lines as a stream, with the declared schema."""
    # a pattern that matches only the table, be it one file or a folder of them
    path = f"{root.rstrip('/')}/obs_lines.parque[t]"
    return spark.readStream.schema(S.OBS_LINES).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _run(
    spark: SparkSession, root: str, base: str, handle: Callable[[DataFrame, int], None], files_per_trigger: int, once: bool = True
) -> None:
    """Handle what has landed, one micro-batch after the other; ``once`` leaves out lines that landed before.

    A handler of such a stream may run only one action on its micro-batch.
    """

    def adaptive(batch: DataFrame, epoch: int) -> None:
        # a stream's own session has this off, and then drops the rebalance before a partitioned write:
        # each task would write a file to every partition
        with catalog.session_conf(batch.sparkSession, "spark.sql.adaptive.enabled", "true"):
            handle(batch, epoch)

    lines = stream_obs_lines(spark, root, files_per_trigger)
    writer = (lines.dropDuplicates(LINE_KEY) if once else lines).writeStream.foreachBatch(adaptive)
    with catalog.session_conf(spark, "spark.sql.streaming.stateStore.providerClass", STATE_STORE), catalog.session_conf(
        spark, "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true"
    ):
        query = writer.option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _log_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch", T.LongType())])


def log_lines(batch: DataFrame, epoch: int, log_dir: str, columns: T.StructType) -> DataFrame:
    """Store a micro-batch's lines in a folder of its own; returns them, read back."""
    own = os.path.join(log_dir, f"batch={epoch}")
    batch.select(*columns.names).write.mode("overwrite").parquet(own)
    return batch.sparkSession.read.schema(columns).parquet(own)


def _classified(lines: DataFrame, inputs: Inputs, family: str | None) -> DataFrame:
    files = files_of(inputs, family).select("file_id", "delivered_at", *parse.LAYOUT_ATTRS, *parse.POSITION_ATTRS)
    return parse.classify(lines.join(broadcast_if_small(files), "file_id", "left" if family is None else "inner"))


def stream_dedup_landed_lines(
    spark: SparkSession, root: str, out_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Each landed line once: the distinct rows of obs_lines, via a stream."""
    base = out_dir or job_dir(spark, "dedup_landed_lines", root)
    data = os.path.join(base, "data")
    _run(spark, root, base, lambda batch, epoch: log_lines(batch, epoch, data, S.OBS_LINES) and None, files_per_trigger)
    return catalog.read_parquet_or_empty(spark, data, _log_schema(S.OBS_LINES)).select(*S.OBS_LINES.names)


def stream_load_lines(
    spark: SparkSession, root: str, out_dir: str | None = None, name: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Streaming temperature load: landed lines are parsed by the load's rules and
    appended to ``name``, a table partitioned by year and month.

    By default each archive has a streamed table of its own.
    """
    base = out_dir or job_dir(spark, "load_lines", root)
    name = name or f"{S.TEMPERATURE_TABLE}_stream_{source_key(base)}"
    inputs = Inputs.read(spark, root)
    catalog.create_external_table(spark, name, S.table_schema("temperature"), os.path.join(base, "table"))

    first = []

    def append(batch: DataFrame, epoch: int) -> None:
        rows = parse.bind_kept(_classified(batch.select(*LINE_KEY, "site_id", "value"), inputs, "temperature"), "temperature")
        (append_rows if first else append_missing)(spark, rows, name)
        first.append(epoch)

    _run(spark, root, base, append, files_per_trigger)
    return catalog.read_table(spark, name).select(*S.table_columns("temperature"))


COUNTS = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("family", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("lines", T.LongType()),
    ]
)


def stream_reject_counts(
    spark: SparkSession, root: str, out_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Kept and rejected lines per landing hour, family and outcome.

    Each micro-batch stores the counts of its new lines, and the result adds
    them up, so a late line counts in its own hour however late it is.
    """
    base = out_dir or job_dir(spark, "reject_counts", root)
    counts_dir, inputs = os.path.join(base, "counts"), Inputs.read(spark, root)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    by = [hour.alias("window_start"), "family", F.col(parse.OUTCOME).alias("outcome")]

    def count(batch: DataFrame, epoch: int) -> None:
        new = log_lines(batch, epoch, os.path.join(base, "lines"), S.OBS_LINES)
        counts = _classified(new, inputs, None).groupBy(*by).agg(F.count(F.lit(1)).alias("lines"))
        counts.write.mode("overwrite").parquet(os.path.join(counts_dir, f"batch={epoch}"))

    _run(spark, root, base, count, files_per_trigger)
    counted = catalog.read_parquet_or_empty(spark, counts_dir, _log_schema(COUNTS))
    return counted.groupBy("window_start", "family", "outcome").agg(F.sum("lines").alias("lines"))


def stream_current_upsert(
    spark: SparkSession, root: str, name: str | None = None, out_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Keep a current temperature table up to date as revised lines land.

    Each micro-batch's kept rows are merged into the table (latest delivery
    wins).  The merge is an idempotent maximum, so neither copies nor a
    replayed batch change anything, and it reads and writes only the buckets
    of the sites and years that the batch holds.
    """
    base = out_dir or job_dir(spark, "current_upsert", root)
    name = name or f"{S.DATABASE}.current_temperature_stream_{source_key(base)}"
    table, inputs = os.path.join(base, "table"), Inputs.read(spark, root)

    def merge(batch: DataFrame, epoch: int) -> None:
        lines = batch.select(*LINE_KEY, "site_id", "value")
        rows = parse.bind_kept(_classified(lines, inputs, "temperature"), "temperature", keep=["delivered_at"])
        merge_into_table(spark, rows, "temperature", name, table)

    _run(spark, root, base, merge, files_per_trigger, once=False)
    return current_table(spark, "temperature", name, table).read()


# Bucket widths in microseconds, coarse to fine: hour, minute, second, ms, us.
TIME_LEVELS = (3_600_000_000, 60_000_000, 1_000_000, 1_000, 1)


def kth_landing_time(landings: DataFrame, targets: DataFrame) -> DataFrame:
    """Per file, the earliest time by which ``k`` lines had landed.

    ``landings`` holds ``file_id, received_at, lines`` (counts of distinct
    lines per landing time); ``targets`` holds ``file_id, k``.  The time is
    found level by level: the landings are bucketed by hour and a running
    sum over a file's hours finds the hour in which the count reaches ``k``;
    only that hour is then bucketed by minute, and so on down to the
    microsecond.  Each window therefore spans at most the hours of the
    delivery period, or 1,000 buckets, however many lines one file has.
    Files whose landings never reach ``k`` get no row.
    """
    data = landings.select("file_id", F.unix_micros("received_at").alias("us"), "lines")
    state = targets.select("file_id", F.col("k").cast("long").alias("k"), F.lit(None).cast("long").alias("lo"))
    parent = None
    for unit in TIME_LEVELS:
        scoped = data.join(broadcast_if_small(state), "file_id")
        if parent is not None:
            scoped = scoped.where((F.col("us") >= F.col("lo")) & (F.col("us") < F.col("lo") + F.lit(parent)))
        per = scoped.groupBy("file_id", "k", F.floor(F.col("us") / F.lit(unit)).alias("bucket")).agg(
            F.sum("lines").alias("n")
        )
        running = Window.partitionBy("file_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        per = per.withColumn("_total", F.sum("n").over(running))
        first = per.where(F.col("_total") >= F.col("k")).groupBy("file_id", "k").agg(
            F.min(F.struct("bucket", (F.col("_total") - F.col("n")).alias("before"))).alias("hit")
        )
        state = first.select(
            "file_id",
            (F.col("k") - F.col("hit.before")).alias("k"),
            (F.col("hit.bucket") * F.lit(unit)).alias("lo"),
        )
        parent = unit
    return state.select("file_id", F.timestamp_micros("lo").alias("completed_at"))


def completion_from_landings(landings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery with a declared line count: distinct lines landed so far,
    whether the file is complete, and when it completed.

    ``landings`` holds counts of distinct lines per (file_id, received_at);
    ``completed_at`` is the earliest landing time at which the lines landed
    at or before it reach the declared count (see :func:`kth_landing_time`).
    """
    files = deliveries.where(F.col("declared_lines") > 0).select("file_id", "declared_lines")
    landed = landings.groupBy("file_id").agg(F.sum("lines").alias("landed"))
    done = kth_landing_time(landings, files.select("file_id", F.col("declared_lines").alias("k")))
    out = files.join(landed, "file_id", "left").join(done, "file_id", "left")
    out = out.withColumn("landed", F.coalesce(F.col("landed"), F.lit(0)).cast("long"))
    return out.select(
        "file_id",
        "declared_lines",
        "landed",
        (F.col("landed") >= F.col("declared_lines")).alias("complete"),
        "completed_at",
    )


SLOTS = 256  # files are dealt to so many parts of the log
LANDED = T.StructType(
    [
        *[f for f in S.OBS_LINES.fields if f.name in ("file_id", "received_at")],
        T.StructField("word", T.IntegerType()),
        T.StructField("bits", T.LongType()),
    ]
)
COMPLETED = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("declared_lines", T.LongType()),
        T.StructField("landed", T.LongType()),
        T.StructField("complete", T.BooleanType()),
        T.StructField("completed_at", T.TimestampType()),
    ]
)


def landed_words(lines: DataFrame) -> DataFrame:
    """Which lines of a file landed when, as one bit for each line number.

    A line that landed twice sets the same bit again, so copies need no other
    treatment, be they in this micro-batch or in an earlier one.
    """
    return lines.groupBy("file_id", "received_at", L.line_word(F.col("line_no")).alias("word")).agg(L.line_bits(F.col("line_no")).alias("bits"))


def landings_of(words: DataFrame) -> DataFrame:
    """Number of distinct lines per file and landing time, from logged words of any micro-batches."""
    merged = words.groupBy("file_id", "received_at", "word").agg(F.bit_or("bits").alias("bits"))
    return merged.groupBy("file_id", "received_at").agg(F.sum(F.bit_count("bits")).alias("lines"))


def stream_file_completion(
    spark: SparkSession, root: str, out_dir: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Detect, as lines land, when each delivered file is complete.

    Each micro-batch logs which lines landed when, then publishes the files
    that completed in it (a folder for each batch, so a replay replaces its own).
    The log is parted by file, and a micro-batch reads only the parts of its own
    files.  Returns the state of every delivery with a declared line count.
    """
    # a folder of its own: a job that kept another kind of log here can't be continued, and is done anew
    base = os.path.join(out_dir or job_dir(spark, "file_completion", root), "by_line")
    landed_dir, completed_dir = os.path.join(base, "landed"), os.path.join(base, "completed")
    deliveries = Inputs.read(spark, root).deliveries
    log_schema = T.StructType([*LANDED.fields, T.StructField("batch", T.LongType()), T.StructField("slot", T.IntegerType())])

    def logged() -> DataFrame:
        return catalog.read_parquet_or_empty(spark, landed_dir, log_schema)

    def record(batch: DataFrame, epoch: int) -> None:
        own = os.path.join(landed_dir, f"batch={epoch}")
        slot = F.pmod(F.xxhash64("file_id"), F.lit(SLOTS)).cast("int")
        words = landed_words(batch).withColumn("slot", slot)
        words.hint("rebalance", "slot").write.mode("overwrite").partitionBy("slot").parquet(own)
        touched = stored(logged().where(F.col("batch") == epoch).select("file_id", "slot").distinct())
        slots = [r[0] for r in touched.select("slot").distinct().collect()]
        before = catalog.read_parquet_or_empty(spark, completed_dir, _log_schema(COMPLETED)).where(F.col("batch") < epoch)
        open_files = stored(deliveries.join(touched, "file_id", "left_semi").join(before.select("file_id"), "file_id", "left_anti"))
        known = logged().where(F.col("slot").isin(slots) & (F.col("batch") <= epoch)).join(open_files, "file_id", "left_semi")
        state = completion_from_landings(stored(landings_of(known)), open_files)
        state.where("complete").write.mode("overwrite").parquet(os.path.join(completed_dir, f"batch={epoch}"))

    _run(spark, root, base, record, files_per_trigger, once=False)
    return completion_from_landings(stored(landings_of(logged())), deliveries)
