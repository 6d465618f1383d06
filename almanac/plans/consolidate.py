"""The archive written anew as clean text: each day's current line once, a file for each site and format era."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions import lines as L
from almanac.operators import parse
from almanac.operators.revisions import NATURAL_KEY, RECENCY, latest_per_key
from almanac.plans.incremental import archive_key
from almanac.plans.load import Inputs, kept_of_both
from almanac.session import stored
from almanac.sources import catalog
from almanac.sources import schemas as S


def clean_lines(inputs: Inputs) -> DataFrame:
    """``site_id, layout, line_no, value``: every current row as a line of its file's layout.

    Measures are the tokens as delivered; what isn't a finite number is the mark
    for a missing one.
    """
    # the latest line of a day is the same with and without landed copies
    kept = kept_of_both(inputs, keep=["layout", "delivered_at", "fields", parse.TOKENS], once=False)
    own = F.slice(parse.TOKENS, L.FIRST_MEASURE + 1, F.size("fields"))
    measures = F.transform(own, lambda t: F.when(t.rlike(L.FINITE_DECIMAL), t).otherwise(F.lit(L.MISSING)))
    value = F.concat_ws(" ", *[F.col(k).cast("string") for k in ("year", "month", "day")], F.array_join(measures, " "))
    current = latest_per_key(kept.select("family", *NATURAL_KEY, *RECENCY, "layout", value.alias("value")), key=["family", *NATURAL_KEY])
    # a site has one line a day in each layout
    order = Window.partitionBy("site_id", "layout").orderBy("year", "month", "day")
    return current.select("site_id", "layout", F.row_number().over(order).cast("long").alias("line_no"), "value")


def write_archive(lines: DataFrame, location: str) -> None:
    """Write lines in order, one file for each site in its layout's folder (full overwrite)."""
    ordered = lines.repartition("layout", "site_id").sortWithinPartitions("layout", "site_id", "line_no")
    ordered.select("value", "layout", "site_id").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("layout", "site_id").text(location)


def consolidate_archive(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Write the clean archive and return its lines.

    The folder of a layout can be given to the loads from text.
    """
    location = location or os.path.join(catalog.default_location(spark, f"{S.DATABASE}.clean_archive"), archive_key(root))
    catalog.check_location(location, [root])
    lines = stored(clean_lines(Inputs.read(spark, root)))
    write_archive(lines, location)
    return lines
