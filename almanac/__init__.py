"""almanac: load archives of daily weather observations kept as raw text lines
into clean, partitioned Parquet tables, and analyse them, on Apache Spark."""

__version__ = "0.1.0"
