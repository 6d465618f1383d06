"""Joins whose left side may hold a very large share of its rows under one key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32


def spread_join(rows: DataFrame, groups: DataFrame, keys: list[str], by: Column, how: str = "left", salts: int = SALTS) -> DataFrame:
    """``rows`` joined to ``groups`` (one row a key), each key's rows dealt over ``salts`` tasks.

    ``groups`` is repeated ``salts`` times, so it should be the narrow side:
    counts or decisions, not texts.  ``by`` is a value that differs within a
    key, such as a document id.
    """
    dealt = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)).cast("int"))
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [*keys, "_salt"], how).drop("_salt")
