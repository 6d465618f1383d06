"""Site-level work: nearest neighbours, neighbour checks and the site catalog.

Nearest neighbours are found without pairing every site with every other.
Sites are bucketed in a latitude/longitude grid; each site looks only at
the 3 x 3 block of cells around its own.  The search is exact: a site is
settled at a level when its k-th candidate is closer than the nearest point
outside the searched block (a great-circle bound), otherwise it moves on to
the next, coarser level.  The first level is the coarsest without crowded
cells, so most sites are settled at once; the coarsest covers the whole
sphere, so every site is settled.  Sites sharing exact coordinates are thinned first
to the k+1 smallest ids per location, which are the only ones any site
can rank.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.geo import EARTH_RADIUS_KM, haversine_km
from almanac.operators import daily
from almanac.operators.joins import broadcast_if_small
from almanac.plans.current import current_of
from almanac.plans.load import Inputs, kept_of_both
from almanac.session import ensure_checkpoint_dir
from almanac.sources import catalog, tables
from almanac.sources import schemas as S

# Grid cell sizes in degrees, fine to coarse; each divides 180 and 360.
GRID_LEVELS = (0.004, 0.02, 0.1, 0.5, 2.0, 10.0, 45.0, 180.0)
CROWD = 256  # sites a cell of the first level may hold
OFFSETS = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]


def _cells(df: DataFrame, size: float, lat: str, lon: str, prefix: str) -> DataFrame:
    ncols = int(round(360 / size))
    i = F.floor((F.col(lat) + 90.0) / size).cast("long")
    j = F.pmod(F.floor((F.col(lon) + 180.0) / size).cast("long"), F.lit(ncols))
    return df.withColumn(f"{prefix}i", i).withColumn(f"{prefix}j", j)


def _covered_km(size: float) -> Column:
    """Great-circle distance from a query site to the nearest point outside
    its 3 x 3 block of cells (infinite when the block covers the sphere)."""
    lat, qi, qj = F.col("q_lat"), F.col("qi"), F.col("qj")
    top = (qi + 2) * size - 90.0
    bottom = (qi - 1) * size - 90.0
    inf = F.lit(float("inf"))
    north = F.when(top >= 90.0, inf).otherwise(F.radians(top - lat) * EARTH_RADIUS_KM)
    south = F.when(bottom <= -90.0, inf).otherwise(F.radians(lat - bottom) * EARTH_RADIUS_KM)
    if 3 * size >= 360.0:
        return F.least(north, south)
    lon = F.col("q_lon") + 180.0
    east = (qj + 2) * size - lon
    west = lon - (qj - 1) * size
    gap = F.radians(F.least(F.least(east, west), F.lit(90.0)))
    across = F.asin(F.least(F.lit(1.0), F.cos(F.radians(lat)) * F.sin(gap))) * EARTH_RADIUS_KM
    return F.least(north, south, across)


def _locations(sites: DataFrame, keep: int) -> DataFrame:
    """At most ``keep`` smallest site ids per exact location.

    Spark applies the limit on the rank before the shuffle too, so a location
    shared by very many sites sends only a few of each task's rows.
    """
    loc = ["latitude", "longitude"]
    rank = F.row_number().over(Window.partitionBy(*loc).orderBy("site_id"))
    return sites.select("site_id", *loc, rank.alias("_rank")).where(F.col("_rank") <= keep).drop("_rank")


def _first_level(points: DataFrame) -> int:
    """The coarsest level at which no cell holds more than ``CROWD`` sites."""
    sizes = F.explode(F.array(*[F.lit(s) for s in GRID_LEVELS])).alias("size")
    cell = [F.floor((F.col("latitude") + 90.0) / F.col("size")), F.floor((F.col("longitude") + 180.0) / F.col("size"))]
    held = points.select("latitude", "longitude", sizes).groupBy("size", *[c.alias(n) for c, n in zip(cell, "ij")]).count()
    crowded = held.where(F.col("count") > CROWD).agg(F.min("size")).first()[0]
    free = [level for level, size in enumerate(GRID_LEVELS) if crowded is None or size < crowded]
    return free[-1] if free else 0


def nearest_neighbours(sites: DataFrame, k: int = 3) -> DataFrame:
    """``site_id, rank, neighbour_id, distance_km`` for the k nearest other sites."""
    spark = sites.sparkSession
    ensure_checkpoint_dir(spark)
    points = _locations(sites, k + 1).checkpoint()
    pending = sites.select(
        F.col("site_id").alias("q_id"), F.col("latitude").alias("q_lat"), F.col("longitude").alias("q_lon")
    )
    settled: list[DataFrame] = []
    for size in GRID_LEVELS[_first_level(points) :]:
        last = size == GRID_LEVELS[-1]
        ncols = int(round(360 / size))
        q = _cells(pending, size, "q_lat", "q_lon", "q")
        p = _cells(points, size, "latitude", "longitude", "p")
        offsets = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a, b in OFFSETS])
        probes = q.select("*", F.explode(offsets).alias("o")).select(
            "*",
            (F.col("qi") + F.col("o.di")).alias("pi"),
            F.pmod(F.col("qj") + F.col("o.dj"), F.lit(ncols)).alias("pj"),
        )
        pairs = (
            probes.join(p, ["pi", "pj"])
            .where(F.col("site_id") != F.col("q_id"))
            .select("q_id", "qi", "qj", "q_lat", "q_lon", F.col("site_id").alias("neighbour_id"), "latitude", "longitude")
            .dropDuplicates(["q_id", "neighbour_id"])
            .withColumn("distance_km", haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("latitude"), F.col("longitude")))
        )
        w = Window.partitionBy("q_id").orderBy("distance_km", "neighbour_id")
        top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        top = top.withColumn("_covered", _covered_km(size)).checkpoint()
        state = top.groupBy("q_id").agg(
            F.count(F.lit(1)).alias("_n"), F.max("distance_km").alias("_dk"), F.min("_covered").alias("_cov")
        )
        if last:
            done = pending.select("q_id")
        else:
            done = state.where((F.col("_n") == k) & (F.col("_dk") < F.col("_cov"))).select("q_id")
        settled.append(top.join(done, "q_id", "left_semi").select("q_id", "rank", "neighbour_id", "distance_km"))
        if last:
            break
        pending = pending.join(done, "q_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    out = settled[0]
    for frame in settled[1:]:
        out = out.unionByName(frame)
    return out.select(
        F.col("q_id").alias("site_id"), F.col("rank").cast("int"), "neighbour_id", "distance_km"
    )


def nearest_sites(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three nearest other sites of each site by great-circle distance."""
    return nearest_neighbours(tables.read_sites(spark, root), k)


def site_day_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of a site's non-NULL daily means per date, over station types."""
    cur = daily.with_daily_mean(current_of(Inputs.read(spark, root), "temperature"))
    days = cur.where(F.col("daily_mean").isNotNull())
    return days.groupBy("site_id", "obs_date").agg(daily.mean(F.col("daily_mean")).alias("site_mean"))


def neighbour_consistency_check(spark: SparkSession, root: str, limit: float = 8.0, min_neighbours: int = 2) -> DataFrame:
    """Site-days whose mean differs by more than ``limit`` from nearby sites' mean.

    Neighbour means are joined on (neighbour, date), so the work is hashed
    by date as well as site and no task holds a whole site's history.
    """
    means = site_day_means(spark, root)
    near = broadcast_if_small(nearest_sites(spark, root).select("site_id", "neighbour_id"))
    theirs = means.select(F.col("site_id").alias("neighbour_id"), "obs_date", F.col("site_mean").alias("_their"))
    joined = means.join(near, "site_id").join(theirs, ["neighbour_id", "obs_date"])
    agg = joined.groupBy("site_id", "obs_date", "site_mean").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours_used"), daily.mean(F.col("_their")).alias("neighbour_mean")
    )
    out = agg.where(F.col("neighbours_used") >= min_neighbours).withColumn(
        "diff", F.col("site_mean") - F.col("neighbour_mean")
    )
    return out.where(F.abs(F.col("diff")) > limit).select(
        "site_id", "obs_date", "site_mean", "neighbour_mean", "neighbours_used", "diff"
    )


def _clean_name(names: pd.Series) -> pd.Series:
    """Unicode NFC, outer white space removed, inner white space runs collapsed."""
    return names.map(lambda s: None if s is None else " ".join(unicodedata.normalize("NFC", s).split()))


def clean_name(col: Column) -> Column:
    """Arrow-batched cleaning of a site-name column (see :func:`_clean_name`)."""
    return F.pandas_udf(_clean_name, "string")(col)

SITE_CATALOG_TABLE = f"{S.DATABASE}.site_catalog"


def site_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Clean site directory with the span of kept observations per site."""
    spans = kept_of_both(Inputs.read(spark, root)).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("kept_rows"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    sites = tables.read_sites(spark, root).withColumn("site_name", clean_name(F.col("site_name")))
    out = sites.join(spans, "site_id", "left")
    return out.select(
        "site_id",
        "site_code",
        "site_name",
        F.lower(F.col("site_name")).alias("name_key"),
        "latitude",
        "longitude",
        "elevation_m",
        F.coalesce(F.col("kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
        "first_year",
        "last_year",
    )


def publish_site_catalog(
    spark: SparkSession, root: str, location: str | None = None, name: str = SITE_CATALOG_TABLE
) -> DataFrame:
    """Write the site catalog as a table (full overwrite) and read it back."""
    location = location or catalog.default_location(spark, name)
    catalog.create_database(spark)
    site_catalog(spark, root).write.format("parquet").mode("overwrite").option("path", location).saveAsTable(name)
    return catalog.read_table(spark, name)

