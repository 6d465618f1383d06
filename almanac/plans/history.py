"""What later deliveries did to the days of earlier ones, and how to undo it.

Sites deliver days again, sometimes by mistake, and some files name no known
layout.  These jobs report revisions, keep the full history of every day, take
deliveries back out of the tables, and load refused files whose path tells
their layout.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators import daily, parse
from almanac.operators.joins import broadcast_if_small
from almanac.operators.revisions import NATURAL_KEY, current_columns, current_rows, latest_per_key
from almanac.plans import load
from almanac.plans.current import CURRENT_TABLES, current_table, kept_with_delivery, upsert_revisions, withdrawn_files
from almanac.plans.incremental import append_missing, archive_key
from almanac.plans.load import Inputs, files_of, kept_of_both, kept_rows
from almanac.sources import catalog
from almanac.sources import schemas as S
from almanac.sources.buckets import BucketedTable

HISTORY_TABLE = f"{S.DATABASE}.temperature_history"


def delivery_revision_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per file and measure: how many days the file revised, and by how much.

    A file's version of a day is its last line for it.  It is compared with
    that of the latest earlier file of the same site and layout.
    """
    inputs = Inputs.read(spark, root)
    measures = parse.ALL_MEASURES
    day = ["site_id", "layout", *S.KEYS]
    # a line that landed twice changes no version, and a day has one version a file at most:
    # dealt by day, rows stay where they are for both steps
    rows = kept_of_both(inputs, measures, keep=["layout", "delivered_at"], once=False).drop("family", S.STATION).repartition(*day)
    versions = latest_per_key(rows, key=[*day, "delivered_at", "file_id"], order=["line_no"])
    before = F.lag(F.struct(*measures)).over(Window.partitionBy(*day).orderBy("delivered_at", "file_id"))
    # the version before always has a struct, so NULL means that there is none
    revised = versions.withColumn("_before", before).where("_before is not null")
    differs = {m: ~F.col(m).eqNullSafe(F.col(f"_before.{m}")) for m in measures}
    any_differs = F.greatest(*differs.values())
    totals = []
    for m in measures:
        change = F.when(differs[m], F.abs(F.col(m) - F.col(f"_before.{m}")))
        totals.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.count_if(differs[m]).alias("measure_changed_days"),
                daily.mean(change).alias("mean_abs_change"),
                F.max(change).alias("max_abs_change"),
            )
        )
    files = revised.groupBy("site_id", "file_id", "layout").agg(
        F.count(F.lit(1)).alias("revised_days"), F.count_if(any_differs).alias("changed_days"), F.array(*totals).alias("_measures")
    )
    fields = broadcast_if_small(inputs.layouts.select("layout", "fields"))
    listed = F.filter("_measures", lambda m: F.array_contains(F.col("fields"), m["measure"]))
    out = files.join(fields, "layout").select("site_id", "file_id", "layout", "revised_days", "changed_days", F.inline(listed))
    return out.select(
        "site_id", "file_id", "layout", "measure", "revised_days", "changed_days", "measure_changed_days", "mean_abs_change", "max_abs_change"
    )


def revision_history(kept: DataFrame, measures: list[str]) -> DataFrame:
    """Periods in which each day's values stayed the same: key, ``measures``, ``revision``,
    ``valid_from`` and ``valid_to`` (NULL for the values that still hold).

    ``kept`` has the rows of all deliveries with their ``delivered_at``.  Windows
    run over one row per day and time of delivery.
    """
    states = latest_per_key(kept, key=[*NATURAL_KEY, "delivered_at"], order=["file_id", "line_no"])
    order = Window.partitionBy(*NATURAL_KEY).orderBy("delivered_at")
    values = F.struct(*measures)
    before = F.lag(values).over(order)
    # the row before always has a struct, so NULL means that there is none
    starts = states.withColumn("_starts", before.isNull() | ~before.eqNullSafe(values)).where("_starts")
    return starts.select(
        *NATURAL_KEY,
        *measures,
        F.row_number().over(order).cast("int").alias("revision"),
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(order).alias("valid_to"),
    )


def temperature_revision_history(spark: SparkSession, root: str, name: str = HISTORY_TABLE) -> DataFrame:
    """Publish the full history of every temperature day (full overwrite) and return it."""
    kept = kept_with_delivery(Inputs.read(spark, root), "temperature")
    history = revision_history(kept, S.TEMPERATURE_MEASURES)
    return catalog.publish_flat(
        history.select("site_id", *S.body_columns("temperature"), "revision", "valid_from", "valid_to"), name
    )


# ------------------------------------------------------------- withdrawals


def surplus_rows(table: DataFrame, withdrawn: DataFrame, remaining: DataFrame) -> DataFrame:
    """Rows of ``table`` that only withdrawn deliveries account for, each as often as it is too many.

    For tables whose rows don't say which file they came from.  All three have
    the same columns.  A row that a withdrawn delivery has too may stay as often
    as the remaining deliveries have it, so a second withdrawal takes nothing more.
    """
    tags = {"_held": table, "_due": remaining, "_gone": withdrawn}
    counted = [
        rows.select(*table.columns, *[F.lit(int(tag == own)).alias(tag) for tag in tags]) for own, rows in tags.items()
    ]
    both = counted[0].unionByName(counted[1]).unionByName(counted[2])
    totals = both.groupBy(*table.columns).agg(*[F.sum(tag).alias(tag) for tag in tags])
    many = totals.where("_gone > 0 and _held > _due")
    return many.select(*table.columns, F.explode(F.expr("sequence(1, _held - _due)")).alias("_nth")).drop("_nth")


def withdraw_from_current(inputs: Inputs, files: DataFrame, table: BucketedTable, family: str) -> None:
    """Take deliveries out of a current table, now and in every later merge.

    Their ids are noted beside the table first, so a withdrawal that stopped is
    completed by the next one.
    """
    spark = files.sparkSession
    version, folders = table.last()
    if not folders:
        return
    known = withdrawn_files(table)
    new = files.select("file_id").where("file_id is not null").distinct().join(known, "file_id", "left_anti")
    new.coalesce(1).write.mode("append").parquet(os.path.join(table.location, "withdrawn"))
    gone = broadcast_if_small(withdrawn_files(table))
    lost = table.read().join(gone, "file_id", "left_semi").select(*NATURAL_KEY, table.bucket(len(folders)).alias("_bucket")).checkpoint()
    touched = sorted(r[0] for r in lost.select("_bucket").distinct().collect())
    if not touched:
        return
    # only the lines of sites that lose a day are parsed again
    sites = broadcast_if_small(lost.select("site_id").distinct())
    others = inputs.deliveries.join(sites, "site_id", "left_semi").join(gone, "file_id", "left_anti").select(*inputs.deliveries.columns)
    days = lost.select(*[F.col(c).alias(f"_{c}") for c in NATURAL_KEY])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in NATURAL_KEY]
    remaining = kept_with_delivery(replace(inputs, deliveries=others), family)
    fallback = current_rows(remaining.join(days, same, "left_semi"), family)
    stay = table.read(touched).join(gone, "file_id", "left_anti").select(*current_columns(family))
    table.write(stay.unionByName(fallback), touched, version)


def withdraw_from_loaded(inputs: Inputs, files: DataFrame, name: str, family: str) -> None:
    """Take the rows of deliveries out of a published table."""
    table = catalog.read_table(files.sparkSession, name)
    if "file_id" in table.columns:
        if table.join(files, "file_id", "left_semi").isEmpty():
            return
        left = table.join(files, "file_id", "left_anti")
    else:
        kept = kept_rows(inputs, family, typed=table.schema["year"].dataType.typeName() != "string")
        own, others = (kept.join(files, "file_id", how).select(*table.columns) for how in ("left_semi", "left_anti"))
        surplus = surplus_rows(table, own, others).checkpoint()
        if surplus.isEmpty():
            return
        left = table.exceptAll(surplus)
    catalog.publish(catalog.partitioned(left.select(*table.columns)), name, table.schema)


def withdraw(inputs: Inputs, files: DataFrame, family: str, current: str | None = None, loaded: str | None = None) -> None:
    """Take the deliveries in ``files`` (column ``file_id``) out of a family's tables.

    In the ``current`` table a day that came from one of them falls back to the
    latest row of the deliveries never withdrawn, or goes when none has it.  The
    ``loaded`` table loses their rows.  A table that doesn't exist is passed over.
    Both change at once for their readers, and a repeated run changes nothing.
    """
    spark = files.sparkSession
    files = broadcast_if_small(files.select("file_id").distinct())
    withdraw_from_current(inputs, files, current_table(spark, family, current), family)
    loaded = loaded or S.table_name(family)
    if catalog.table_exists(spark, loaded):
        withdraw_from_loaded(inputs, files, loaded, family)


def last_temperature_files(inputs: Inputs) -> DataFrame:
    """Each site's last delivered file with a temperature layout."""
    last = F.max_by("file_id", F.struct("delivered_at", "file_id"))
    return files_of(inputs, "temperature").groupBy("site_id").agg(last.alias("file_id"))


def withdraw_deliveries(spark: SparkSession, root: str, file_ids: list[int] | None = None) -> DataFrame:
    """Bring this archive's own current table up to date, withdraw deliveries from it
    and from the published tables, and return it.

    By default each site's last temperature file is withdrawn.  Files withdrawn
    by earlier runs stay out.
    """
    inputs = Inputs.read(spark, root)
    files = last_temperature_files(inputs) if file_ids is None else spark.createDataFrame([(i,) for i in file_ids], "file_id long")
    for family in S.FAMILIES:
        name = f"{CURRENT_TABLES[family]}_{archive_key(root)}_less"
        if family == "temperature" or file_ids is not None:
            upsert_revisions(spark, root, family, name)
            withdraw(inputs, files, family, name)
    return current_table(spark, "temperature", f"{CURRENT_TABLES['temperature']}_{archive_key(root)}_less").read()


# ------------------------------------------------------------ refused files


def recovered_layouts(inputs: Inputs) -> DataFrame:
    """Refused files with the layout whose name is a folder of their path.

    ``recovered_layout`` is NULL when no layout's name is one, or several are.
    """
    refused = files_of(inputs).where(F.col("family").isNull()).select("file_id", "site_id", F.col("path"))
    declared = inputs.deliveries.select("file_id", F.col("layout").alias("declared_layout"))
    parts = F.split("path", "/")
    folders = F.array_distinct(F.slice(parts, 2, F.greatest(F.size(parts) - 2, F.lit(0))))
    names = broadcast_if_small(inputs.layouts.select(F.col("layout").alias("folder")))
    found = refused.select("file_id", F.explode(folders).alias("folder")).join(names, "folder")
    one = found.groupBy("file_id").agg(F.min("folder").alias("recovered_layout"), F.count(F.lit(1)).alias("_n")).where("_n = 1").drop("_n")
    return refused.drop("path").join(declared, "file_id").join(one, "file_id", "left")


def recover_refused(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append the lines of refused files to the published tables by their recovered layout.

    Files without one stay listed as refused.  Lines that a table holds already
    are not added again.  Returns one row a refused file.
    """
    files = recovered_layouts(inputs)
    recovered = files.where(F.col("recovered_layout").isNotNull())
    named = inputs.deliveries.drop("layout").join(recovered.select("file_id", F.col("recovered_layout").alias("layout")), "file_id")
    found = Inputs(inputs.obs_lines, named.select(*inputs.deliveries.columns), inputs.layouts)
    still = files.where(F.col("recovered_layout").isNull()).select("file_id")
    for family in S.FAMILIES:
        append_missing(spark, kept_rows(found, family), S.table_name(family))
        catalog.publish_flat(load.refused_files(inputs).join(still, "file_id", "left_semi"), load.refused_table(family))
    loaded = kept_of_both(found).groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
    lines = inputs.obs_lines.join(broadcast_if_small(files.select("file_id")), "file_id", "left_semi")
    landed = lines.groupBy("file_id").agg(F.count_distinct("line_no").alias("landed_lines"))
    return files.join(landed, "file_id", "left").join(loaded, "file_id", "left").select(
        "file_id",
        "site_id",
        "declared_layout",
        "recovered_layout",
        F.coalesce("landed_lines", F.lit(0)).cast("long").alias("landed_lines"),
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
    )


def recover_refused_files(spark: SparkSession, root: str) -> DataFrame:
    """Load both tables, then the refused files whose path tells their layout."""
    load.load_all(spark, root)
    return recover_refused(spark, Inputs.read(spark, root))
