"""Keyed tables in hash buckets, so that a change rewrites only the buckets it touches.

A table's folder holds ``data``, with a folder for each change and in it one for
each bucket that the change wrote, and ``manifest``, which lists for every
version the folder of each bucket.  Data files are never changed: a change
writes new folders and then one manifest file, which makes it visible as a
whole.  A job that stops before that leaves the last version as it was.

In the catalog the table is a view over the folders of its last version, so SQL
readers need to know none of this.  A table has one writer at a time; a writer
that finds a newer version than the one it started from raises
:class:`ChangedMeanwhile`.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.sources import catalog

BUCKET = "bucket"
MANIFEST = T.StructType(
    [
        T.StructField("written_at", T.TimestampType()),
        T.StructField("folders", T.ArrayType(T.StringType())),
        T.StructField("version", T.LongType()),
    ]
)
ROWS_PER_BUCKET = 2_000_000
LEAST_BUCKETS = 16


class ChangedMeanwhile(RuntimeError):
    """Another job changed the table while a change was being prepared; nothing was changed."""


@dataclass(frozen=True)
class BucketedTable:
    """``schema`` names the columns; rows with equal ``bucket_by`` columns share a bucket."""

    spark: SparkSession
    name: str
    schema: T.StructType
    bucket_by: tuple[str, ...]
    location: str

    def last(self) -> tuple[int, list[str | None]]:
        """Number of the last version and the folder of each bucket; (0, []) before the first."""
        manifest = catalog.read_parquet_or_empty(self.spark, os.path.join(self.location, "manifest"), MANIFEST)
        number = manifest.agg(F.max("version")).first()[0]
        if number is None:
            return 0, []
        return number, manifest.where(F.col("version") == number).agg(F.max_by("folders", "written_at")).first()[0]

    def bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(buckets)).cast("int")

    def read(self, only: list[int] | None = None) -> DataFrame:
        """The last version, or only those of its buckets."""
        folders = self.last()[1]
        return self._rows(folders if only is None else [folders[i] for i in only])

    def _rows(self, folders: list[str | None]) -> DataFrame:
        found = [os.path.join(self.location, f) for f in folders if f]
        return self.spark.read.schema(self.schema).parquet(*found) if found else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, only: list[int] | None = None, since: int | None = None) -> None:
        """Make ``rows`` the contents of the buckets ``only``, or of the whole table.

        ``since`` is the version that ``rows`` were made from.  A whole table's
        number of buckets follows from its number of rows.
        """
        number, folders = self.last()
        if only is None:
            # a table that is written anew may come from a long plan: it runs once
            rows = rows.select(*self.schema.names).checkpoint()
            folders = [None] * max(LEAST_BUCKETS, -(-rows.count() // ROWS_PER_BUCKET))
            only = list(range(len(folders)))
        change = f"data/{uuid.uuid4().hex[:12]}"
        dealt = rows.select(*self.schema.names, self.bucket(len(folders)).alias(BUCKET))
        path = os.path.join(self.location, change)
        dealt.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(path)
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)
        filled = {r[0] for r in written.select(BUCKET).distinct().collect()}
        for i in only:
            folders[i] = f"{change}/{BUCKET}={i}" if i in filled else None
        if self.last()[0] != (number if since is None else since):
            raise ChangedMeanwhile(f"{self.name} has a newer version")
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(now, folders, number + 1)], MANIFEST)
        row.coalesce(1).write.mode("append").partitionBy("version").parquet(os.path.join(self.location, "manifest"))
        self.declare(folders)

    def declare(self, folders: list[str | None] | None = None) -> None:
        """Point the catalog's view at the last version's folders."""
        folders = [f for f in (self.last()[1] if folders is None else folders) if f]
        columns = ", ".join(f"`{c}`" for c in self.schema.names)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in self.schema.fields)
        source = f"SELECT {columns} FROM parquet.`{self.location}/{{{','.join(folders)}}}`" if folders else f"SELECT {nothing} WHERE false"
        catalog.create_database(self.spark, self.name.split(".")[0])
        if catalog.table_exists(self.spark, self.name):
            self.spark.sql(f"ALTER VIEW {self.name} AS {source}")
        else:
            self.spark.sql(f"CREATE VIEW {self.name} AS {source}")

    def upsert(self, rows: DataFrame, key: list[str], order: list[str]) -> None:
        """Insert ``rows`` (one a key) with new keys, and replace stored rows that have a smaller ``order``.

        Only buckets in which this changes a row are written; a repeated run writes none.
        """
        number, folders = self.last()
        if not folders:
            return self.write(rows)
        dealt = rows.select(*self.schema.names, self.bucket(len(folders)).alias(BUCKET)).checkpoint()
        touched = [r[0] for r in dealt.select(BUCKET).distinct().collect()]
        stored = self._rows([folders[i] for i in touched])
        held = stored.select(*[F.col(c).alias(f"_{c}") for c in key], F.struct(*order).alias("_order"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        new = dealt.join(held, [*same, F.col("_order") >= F.struct(*order)], "left_anti").checkpoint()
        changed = sorted(r[0] for r in new.select(BUCKET).distinct().collect())
        if changed:
            replaced = new.select(*[F.col(c).alias(f"_{c}") for c in key])
            stay = self._rows([folders[i] for i in changed]).join(replaced, same, "left_anti")
            self.write(stay.unionByName(new.drop(BUCKET)), changed, number)
        elif not catalog.table_exists(self.spark, self.name):
            self.declare(folders)
