"""DataFrame -> DataFrame operators that shape parsed rows into a table.

The loads bind, pad, tag and order columns in one projection
(:func:`almanac.operators.parse.bound_columns`); these operators expose the
same steps one at a time for frames built elsewhere, for example columns
already split from a text source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions import lines as L


def bind_fields(tokens: Column, names: list[str], first: int = 0) -> list[Column]:
    """Name tokens by position: ``names[i]`` is token ``first + i`` (NULL when
    the line is too short); surplus tokens are ignored."""
    return [L.token_at(tokens, first + i).alias(name) for i, name in enumerate(names)]


def default_fields(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Give each listed column its default where it is NULL (or add it when absent)."""
    cols = []
    for name in df.columns:
        if name in defaults:
            cols.append(F.coalesce(F.col(name), F.lit(defaults[name])).alias(name))
        else:
            cols.append(F.col(name))
    missing = [F.lit(v).alias(k) for k, v in defaults.items() if k not in df.columns]
    return df.select(*cols, *missing)


def tag_station(df: DataFrame, station: str | None) -> DataFrame:
    """Add the source's station type as ``weather_station_type``."""
    return df.withColumn("weather_station_type", F.lit(station).cast("string"))


def tag_units(df: DataFrame, labels: dict[str, str | None]) -> DataFrame:
    """Add the source's unit labels as constant string columns."""
    return df.withColumns({name: F.lit(label).cast("string") for name, label in labels.items()})


def pad_columns(df: DataFrame, schema: T.StructType, filler: object = None) -> DataFrame:
    """Widen ``df`` to ``schema``: absent columns become ``filler`` (cast to the
    column's type); present columns are kept, never overwritten."""
    present = set(df.columns)
    extra = [F.lit(filler).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in present]
    return df.select("*", *extra)


def order_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project the columns of ``schema`` in its order; fails if one is absent."""
    absent = [n for n in schema.names if n not in df.columns]
    if absent:
        raise ValueError(f"columns missing: {absent}")
    return df.select(*schema.names)


def empty_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn exactly the empty string into NULL in the listed columns."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def drop_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or floating-point NaN) in any listed column
    (every column when none are listed)."""
    return df.na.drop(how="any", subset=columns)


def is_present_key(col: Column) -> Column:
    """A key is present when it is not NULL, not empty and not ``NaN``."""
    text = col.cast("string")
    return F.coalesce(col.isNotNull() & ~text.isin("", L.MISSING), F.lit(False))


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose listed key columns are all present (see :func:`is_present_key`)."""
    return df.where(reduce(lambda a, b: a & b, [is_present_key(F.col(k)) for k in keys]))


def union_eras(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """UNION ALL by column name, keeping duplicates."""
    if not frames:
        raise ValueError("no frame to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)
