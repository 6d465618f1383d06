"""Near duplicates by SimHash fingerprints, with pigeonring filtering.

A fingerprint has 64 bits; a bit is set when more than half of the hashes of
the text's word shingles have it set.  Texts are linked when their
fingerprints differ in at most ``max_bits`` bits, and groups are the connected
components of those links.

Finding the links: cut the 64 bits into ``max_bits + 2`` segments laid in a
ring.  If two fingerprints differ in at most d bits, then from some segment on
every chain of l consecutive segments differs in at most l * d / segments bits
(the pigeonring principle).  So the first segment of that chain is equal and
so is one of the next few; those two segments are the key under which
candidates meet, the rest of the chain is checked next, and the full Hamming
distance last.

Copies with one fingerprint are one candidate.  Within a key the links found
form a spanning forest, never all pairs.  A key with very many fingerprints is
cut into blocks, and every two blocks meet in a task of their own, so no task
holds more than two blocks and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.batches import bound_batches
from almanac.operators.components import connected_components
from almanac.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 4096  # fingerprints of one key that are compared in one piece
PIECE = 1 << 16  # shingles whose bits are counted at a time


def shingle_hashes(text: str, words: int) -> Iterator[int]:
    """XXH64 of each shingle: bytes lower-cased and split at ASCII white space."""
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return iter(())
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(tokens)) - 1 :].tolist()
    return (xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends))


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    hashes, total, set_bits = shingle_hashes(text or "", words), 0, np.zeros(64, np.int64)
    while (piece := np.fromiter((h for _, h in zip(range(PIECE), hashes)), np.uint64)).size:
        bits = np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
        total += piece.size
    bits = np.packbits(set_bits * 2 > total, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column, a batch of rows at a time."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return of(text)


def _segments(max_bits: int) -> list[int]:
    """Masks of the ring's segments, from the lowest bits up."""
    n = max_bits + 2
    cuts = [64 * i // n for i in range(n + 1)]
    return [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chain(start: int, max_bits: int) -> list[tuple[np.uint64, int]]:
    """Mask and budget of each chain from segment ``start``, the shortest first."""
    ring, out, mask = _segments(max_bits), [], 0
    for length in range(1, len(ring) + 1):
        mask |= ring[(start + length - 1) % len(ring)]
        out.append((np.uint64(mask), length * max_bits // len(ring)))
    return out


def spanning_links(prints: np.ndarray, chain: list[tuple[np.uint64, int]]) -> list[tuple[int, int]]:
    """Links that join every fingerprint to those it reaches through the chain's checks."""
    left, links = prints, []
    while left.size > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and left.size:
            near, diff = np.arange(left.size), left ^ reached.pop()
            for mask, budget in chain:
                near = near[np.bitwise_count(diff[near] & mask) <= budget]
            hits = left[near]
            reached.extend(hits)
            links.extend((int(root), int(hit)) for hit in hits)
            left = np.delete(left, near)
    return links


def _link_sorted(max_bits: int):
    """For ``mapInArrow``: links within each run of equal (start, next, key, lo, hi)."""
    chains = [_chain(i, max_bits) for i in range(max_bits + 2)]
    names = ["start", "next", "key", "lo", "hi"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            keys = np.stack([rows[n].to_numpy() for n in names])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            held = rows.slice(edges[-1])
            yield from _pairs(rows, keys, edges)
        if held is not None and held.num_rows:
            keys = np.stack([held[n].to_numpy() for n in names])
            yield from _pairs(held, keys, [0, held.num_rows])

    def _pairs(rows, keys, edges):
        prints, found = rows["fp"].to_numpy().view(np.uint64), []
        for a, b in zip(edges, edges[1:]):
            found += spanning_links(prints[a:b], chains[keys[0, a]])
        if found:
            ends = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return link


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fp``) that connect
    exactly those with a path of steps of at most ``max_bits`` differing bits."""
    ring = _segments(max_bits)
    n, reach = len(ring), max_bits // 2 + 1
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("start"), F.lit(j).alias("next"), F.col("fp").bitwiseAND(F.lit(_signed(ring[i] | ring[(i + j) % n]))).alias("key"))
            for i in range(n)
            for j in range(1, reach + 1)
        ]
    )
    keyed = prints.select("fp", F.explode(keys).alias("k")).select("fp", "k.*")
    on = ["start", "next", "key"]
    blocks = keyed.groupBy(*on).count().where("count > 1").select(*on, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = (
        keyed.join(blocks, on)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(*on, F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "fp")
    )
    dealt = met.repartition(*on, "lo", "hi").sortWithinPartitions(*on, "lo", "hi")
    return dealt.mapInArrow(_link_sorted(max_bits), "a long, b long")


def near_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text", id_col: str = "doc_id", also: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``: its id, ``fp`` and ``component_id``, the
    smallest id that it reaches through links, and the columns named in ``also``.

    Texts without words (null, empty, white space) have fingerprint 0 and are
    linked like any other.  A null id is never a component's name unless all
    its ids are null.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("_id"), fingerprint(F.col(text), words).alias("fp"), *also).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("_id").alias("first")).checkpoint()
    joined = connected_components(close_fingerprints(distinct.select("fp"), max_bits))
    placed = distinct.join(joined.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    names = placed.join(smallest, "component").select("fp", "component_id").checkpoint()
    return prints.join(names, "fp").select(F.col("_id").alias(id_col), "fp", "component_id", *also)


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with the document of the smallest id of each near-duplicate group.

    Rows with a null id are kept: nothing tells them from each other.  Of rows that
    share an id only those whose own text is a near copy go.
    """
    hashed = docs.withColumn("_text_hash", F.xxhash64(text))
    gone = near_groups(hashed, words, max_bits, text, id_col, ("_text_hash",)).where(F.col(id_col) != F.col("component_id"))
    row = [id_col, "_text_hash"]
    return hashed.join(gone.select(row).distinct().checkpoint(), row, "left_anti").select(docs.columns)


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and its near-duplicate group."""
    groups = near_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
