"""Incremental temperature loads: ingestion of what is new, and a resumable load.

Both use the full load's line rules and typed columns, and both decide by line
what is still to be loaded, because files turn up late and lines land late for
files loaded before.  Both can be repeated after a failure at any point:

* the ingest appends the kept lines that the table doesn't hold, so an append
  that stopped half-way is completed by the next run;
* the resumable load writes each batch of files to a folder of its own and
  records them in a commit log afterwards; readers see committed batches only,
  so a batch becomes visible all at once or not at all.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import os
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.operators import parse
from almanac.operators.joins import broadcast_if_small
from almanac.plans.load import Inputs, files_of, kept_rows
from almanac.sources import catalog
from almanac.sources import schemas as S

log = logging.getLogger(__name__)

FAMILY = "temperature"
LINE_KEY = ["file_id", "line_no"]


def append_rows(spark: SparkSession, rows: DataFrame, name: str) -> int:
    """Append ``rows`` to the partitioned table ``name``; returns how many."""
    appended = Observation("appended")
    columns = catalog.read_table(spark, name).columns
    with catalog.metrics_survive_empty_input(spark):
        catalog.partitioned(rows.select(*columns)).observe(appended, F.count(F.lit(1)).alias("rows")).write.insertInto(name)
    catalog.recover_partitions(spark, name)
    return int(appended.get.get("rows") or 0)


def append_missing(spark: SparkSession, rows: DataFrame, name: str) -> int:
    """Append those ``rows`` whose line the table ``name`` doesn't hold; returns how many."""
    held = catalog.read_table(spark, name).select(*LINE_KEY)
    return append_rows(spark, rows.join(held, LINE_KEY, "left_anti"), name)


def ingest(spark: SparkSession, root: str, location: str | None = None, name: str = S.TEMPERATURE_TABLE) -> int:
    """Append every kept line that the table doesn't hold yet; returns how many.

    The table is created when the catalog has none: at ``location``, with the
    rows that are already there, or in a fresh folder.
    """
    if not catalog.table_exists(spark, name):
        location = location or catalog.fresh_location(spark, name)
        catalog.create_external_table(spark, name, S.table_schema(FAMILY), location)
    appended = append_missing(spark, kept_rows(Inputs.read(spark, root), FAMILY), name)
    log.info("%s: appended %d rows", name, appended)
    return appended


def archive_key(root: str) -> str:
    """Short name of an input folder, the same from whatever directory it is used."""
    return hashlib.sha1(catalog.qualified(root).encode()).hexdigest()[:16]


def ingest_new_deliveries(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """One incremental run into the archive's own ingested table; returns the whole table."""
    name = f"{S.TEMPERATURE_TABLE}_ingested_{archive_key(location or root)}"
    ingest(spark, root, location, name)
    return catalog.read_table(spark, name)


# ------------------------------------------------------------ resumable load

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)
LATE = "late lines"
# A file is hardly read by more than one task, and all cores should share the lines of a batch.
STAGED_LINES_PER_FILE = 250_000


def commits(spark: SparkSession, location: str) -> DataFrame:
    """One row for each file and batch that has been committed."""
    return catalog.read_parquet_or_empty(spark, os.path.join(location, "_commits"), COMMIT_SCHEMA)


def read_committed(spark: SparkSession, location: str) -> DataFrame:
    """The resumable table: rows of committed batches only."""
    schema = S.table_schema(FAMILY)
    paths = [r["data_path"] for r in commits(spark, location).select("data_path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*sorted(paths))


def _kept_of_files(inputs: Inputs, files: DataFrame) -> DataFrame:
    lines = inputs.obs_lines.select("file_id", "line_no", "site_id", "value")
    return parse.bind_kept(parse.classify(parse.lines_with_layout(lines, files)), FAMILY)


def _by_batch(inputs: Inputs, files: DataFrame, location: str) -> DataFrame:
    """The lines of ``files`` in a folder for each batch, so that all batches together scan the archive once."""
    path = os.path.join(location, "staged", uuid.uuid4().hex)
    lines = inputs.obs_lines.join(broadcast_if_small(files.select("file_id", "batch")), "file_id")
    dealt = lines.select(*S.OBS_LINES.names, "batch").hint("rebalance", "batch")
    dealt.write.option("maxRecordsPerFile", STAGED_LINES_PER_FILE).partitionBy("batch").parquet(path)
    return files.sparkSession.read.schema(T.StructType([*S.OBS_LINES.fields, T.StructField("batch", T.StringType())])).parquet(path)


def _commit(spark: SparkSession, location: str, batch: str, rows: DataFrame, files: DataFrame) -> None:
    """Write a batch to a new folder, then record its files in one file of the log.

    A batch has few lines of each month but lines of most months since 1756, so it
    isn't parted into a folder for each: rows are sorted by month, and readers skip
    the parts of a file that hold others.
    """
    data_path = os.path.join(location, "data", uuid.uuid4().hex)
    catalog.partitioned(rows).sortWithinPartitions(*S.PARTITION_BY).write.parquet(data_path)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = files.select(F.lit(batch).alias("batch"), F.lit(data_path).alias("data_path"), "file_id", F.lit(now).alias("committed_at"))
    record.coalesce(1).write.mode("append").parquet(os.path.join(location, "_commits"))
    log.info("committed batch %s", batch)


def resumable_load(spark: SparkSession, root: str, location: str, max_batches: int | None = None) -> DataFrame:
    """Load temperature files batch by batch in delivery order.

    A batch is the files delivered in one month that no commit names, so a
    file added to a month loaded before makes a batch of its own.  When the
    job stops -- for any reason, or after ``max_batches`` batches -- a later
    call continues after the last commit.  Lines that landed since their file
    was committed are one last batch.  Returns the rows of all commits.
    """
    inputs = Inputs.read(spark, root)
    month = F.date_format(F.date_trunc("month", F.col("delivered_at")), "yyyy-MM")
    files = files_of(inputs, FAMILY).withColumn("batch", F.coalesce(month, F.lit("unknown")))
    done = commits(spark, location).select("file_id").distinct()
    had_commits = not done.isEmpty()
    pending = files.join(done, "file_id", "left_anti")
    # one row per month of the delivery period: bounded by the calendar
    batches = [r["batch"] for r in pending.select("batch").distinct().orderBy("batch").collect()]
    if len(batches) > 1:
        inputs = replace(inputs, obs_lines=_by_batch(inputs, pending, location))
    for batch in batches[:max_batches]:
        # looked up anew: the plan above would read the log as it was
        chosen = files.where(F.col("batch") == batch).join(commits(spark, location).select("file_id").distinct(), "file_id", "left_anti")
        lines = inputs.obs_lines.where(F.col("batch") == batch) if len(batches) > 1 else inputs.obs_lines
        _commit(spark, location, batch, _kept_of_files(replace(inputs, obs_lines=lines), chosen), chosen)
    if had_commits and (max_batches is None or len(batches) < max_batches):
        late = _kept_of_files(Inputs.read(spark, root), files).join(read_committed(spark, location).select(*LINE_KEY), LINE_KEY, "left_anti")
        touched = late.select("file_id").distinct()
        if not touched.isEmpty():
            _commit(spark, location, LATE, late, touched)
    return read_committed(spark, location)


def resume_load_after_stop(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Run (or continue) the resumable temperature load to completion."""
    location = location or os.path.join(catalog.default_location(spark, f"{S.TEMPERATURE_TABLE}_resumable"), archive_key(root))
    return resumable_load(spark, root, location)
