"""Exact duplicates by deterministic block naming.

Two texts are equal when they are identical after every run of white space
(space, tab to carriage return) becomes one space.  A normalised text is cut
into blocks of a fixed size and equal blocks get the same integer name; then
adjacent names are paired and the pairs named in the same way, until one name
is left for the whole document.  That name and the number of blocks identify
the text exactly.

Names have to be the same all over the corpus without shipping the blocks
back to their documents.  A block's name is therefore its 64-bit bucket and
its place among the sorted distinct blocks of that bucket.  The distinct
blocks are shuffled once to find buckets that several blocks share; only those
need places other than 0.  No two different blocks ever share a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.llm.spread import spread_join
from almanac.session import ensure_checkpoint_dir

BLOCK_CHARS = 4096
BUCKET_BITS = 64


def normalised(text: Column) -> Column:
    """White-space runs as one space; null counts as empty.

    Single spaces, by far the most common run, are left alone by the pattern.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def _bucket(part: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(part), 64 - bits) if bits < 64 else F.xxhash64(part)


def _places(parts: DataFrame, bits: int) -> Column | None:
    """Map from each part that shares its bucket to its place in the bucket; None when none does.

    Buckets are shared by about n^2 / 2^65 pairs of n distinct parts: some
    twenty for the 25 billion blocks of 100 TB, so the map stays tiny.
    """
    distinct = parts.select(_bucket(F.col("part"), bits).alias("bucket"), "part").distinct()
    shared = distinct.groupBy("bucket").count().where("count > 1").select("bucket").checkpoint()
    if shared.isEmpty():
        return None
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("part")) - 1
    ranked = distinct.join(shared, "bucket", "left_semi").select("part", place.alias("place")).checkpoint()
    return ranked.agg(F.map_from_entries(F.collect_list(F.struct("part", "place")))).scalar()


def _with_names(docs: DataFrame, parts: Column, bits: int) -> DataFrame:
    """``docs`` with ``_names``, the names of the array ``parts``."""
    places = _places(docs.select(F.explode(parts).alias("part")), bits)
    if places is None:
        return docs.withColumn("_names", F.transform(parts, lambda p: F.struct(_bucket(p, bits).alias("bucket"), F.lit(0).alias("place"))))
    place = lambda p: F.coalesce(F.try_element_at("_places", p), F.lit(0))
    names = F.transform(parts, lambda p: F.struct(_bucket(p, bits).alias("bucket"), place(p).alias("place")))
    return docs.withColumn("_places", places).withColumn("_names", names).drop("_places")


def _pairs(names: Column) -> Column:
    """Adjacent names two by two; the last of an odd number stands alone."""
    starts = F.sequence(F.lit(1), F.size(names), F.lit(2))
    return F.transform(starts, lambda i: F.struct(F.element_at(names, i).alias("left"), F.try_element_at(names, i + 1).alias("right")))


def identify(docs: DataFrame, text: str = "text", block_chars: int = BLOCK_CHARS, bits: int = BUCKET_BITS) -> DataFrame:
    """``docs`` without its text, plus ``_row``, ``text_sha256`` and ``identity``.

    Equal normalised texts, and only they, have equal ``identity``.  The result
    is checkpointed: ``_row`` numbers the rows and stays as it is.  ``bits``
    narrows the buckets, which only tests have a use for.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    norm = normalised(F.col(text))
    # an empty text has one empty block
    blocks = F.when(F.length("_norm") <= block_chars, F.array("_norm")).otherwise(
        F.regexp_extract_all("_norm", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    named = (
        _with_names(docs.withColumn("_norm", norm), blocks, bits)
        .withColumn("text_sha256", F.sha2("_norm", 256))
        .withColumn("_blocks", F.size("_names"))
        .withColumn("_row", F.monotonically_increasing_id())
        .drop(text, "_norm")
        .checkpoint()
    )
    done, longer = named.where("_blocks = 1"), named.where("_blocks > 1")
    while not longer.isEmpty():
        paired = _with_names(longer.withColumnRenamed("_names", "_last"), _pairs(F.col("_last")), bits).drop("_last").checkpoint()
        done = done.unionByName(paired.where(F.size("_names") == 1))
        longer = paired.where(F.size("_names") > 1)
    name = F.struct("_blocks", F.col("_names")[0]["bucket"].alias("bucket"), F.col("_names")[0]["place"].alias("place"))
    return done.withColumn("identity", name).drop("_names", "_blocks")


def exact_groups(docs: DataFrame, text: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the smallest id stays; rows with a null id come
    last, and of rows that repeat an id with the same text one stays.  An empty
    table gives an empty result.
    """
    rows = identify(docs.select(id_col, text), text, **options)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    groups = rows.groupBy("identity").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    out = spread_join(rows, groups, ["identity"], F.col("_row"))
    alone = F.col("first").isNull()
    return out.select(
        id_col,
        F.when(alone, F.col(id_col)).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("first.row") == F.col("_row"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    found = exact_groups(docs, text, id_col)
    gone = found.where("not kept").groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha")).agg(F.count(F.lit(1)).alias("_gone"))
    kept = found.where("kept and group_size > 1").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"), F.lit(True).alias("_kept"))
    marks = gone.join(kept, (gone._id.eqNullSafe(kept._id)) & (gone._sha == kept._sha), "left").select(gone._id, gone._sha, "_kept").checkpoint()
    sha = F.sha2(normalised(F.col(text)), 256)
    same = lambda m: F.col(id_col).eqNullSafe(m._id) & (F.col("_own") == m._sha)
    marked = docs.withColumn("_own", sha)
    whole = marked.join(marks, same(marks), "left_anti")
    # rows that repeat both id and text: one of them is the row that stays
    repeated = marks.where("_kept")
    once = marked.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, "_own"])
    return whole.unionByName(once).drop("_own")


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of the equal text that stays and the size of its group."""
    return exact_groups(spark.read.parquet(f"{root}/documents.parquet"))
