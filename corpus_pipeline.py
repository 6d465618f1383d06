"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage works on all that the one before it kept.  The results between them
are Parquet tables under the session's checkpoint folder, so a lost executor
costs at most the stage that was running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from almanac.llm import bpe, exact_dedup, mixing, quality, simhash
from almanac.session import ensure_checkpoint_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose quality score is accepted; the score is learned from ``labels``."""
    return quality.drop_poor(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents balanced between domains, languages and sources.

    As many tokens as came in: what large sources give up goes to small ones,
    whose documents are taken up to four times.
    """
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Ids of the byte-level BPE vocabulary, one array a document."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root`` and return the last one's result."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
