"""Bounded samples of labelled documents for models that are fitted on the Spark driver."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from almanac.session import ensure_checkpoint_dir


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def collect_labelled(docs: DataFrame, labels: DataFrame, label: str, features: Column, documents: int, size: int, id_col: str = "doc_id") -> list[Row]:
    """``_label`` and binary ``_features`` of labelled documents, in the order of the hash of their id.

    At most ``documents`` ids are taken, and of these as many as have together
    at most ``size`` bytes of features (the first one always).  Null labels are
    left out; of several for one id the highest counts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = F.xxhash64(id_col)
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~held_out(F.col(id_col)))
    picked = usable.groupBy(id_col).agg(F.max(label).alias("_label")).orderBy(order, id_col).limit(documents)
    # at most `documents` ids are sent to the executors
    rows = docs.join(F.broadcast(picked), id_col).select(order.alias("_order"), "_label", features.alias("_features")).checkpoint()
    sizes = sorted(tuple(r) for r in rows.select("_order", F.length("_features")).collect())
    fitting = [key for i, ((key, _), total) in enumerate(zip(sizes, accumulate(n for _, n in sizes))) if not i or total <= size]
    found = rows.where(F.col("_order") <= fitting[-1]).collect() if fitting else []
    return sorted(found, key=lambda r: (r["_order"], r["_features"]))
