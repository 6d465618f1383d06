"""Secrets in texts: fixed patterns, and random-looking strings found by two Markov models.

The patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Secrets of no known shape are found by how they are
spelt: one character Markov model is trained on random strings and one on
ordinary identifiers, and a string is taken for a secret when the first makes
it likelier than the second by a set margin.  All of it is Spark expressions;
what reaches the driver is one weight for each pair of characters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds of span, in the order in which spans of equal start are listed, and their patterns.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
MIN_ASSIGNED = 8

# Strings that the models judge, and the characters they know.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
WORD = r"[A-Za-z0-9+/_=-]{8,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MARGIN = 8.0  # of the log-likelihood ratio, in nats

SPANS = "array<struct<start: int, end: int>>"


def find_spans(text: Column, pattern: str, keep: Callable[[Column], Column] = lambda match: F.lit(True)) -> Column:
    """Leftmost non-overlapping matches that ``keep`` accepts, as ``(start, end)``
    from 0, end exclusive, in code points.

    Spark has no function for the places of all matches.  Splitting at the
    pattern gives what lies between them, and the lengths of both give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("text"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(keep(piece["text"]), F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.expr(f"cast(array() as {SPANS})")
    matches = F.filter(pieces, lambda p: p["text"].isNotNull())
    spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, PATTERNS["assign"], 1)


def pattern_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind of pattern; assigned values under eight characters don't count."""
    long_enough = lambda match: F.length(assigned_value(match)) >= MIN_ASSIGNED
    return {
        "assign": find_spans(text, PATTERNS["assign"], long_enough),
        "access": find_spans(text, PATTERNS["access"]),
        "hex": find_spans(text, PATTERNS["hex"]),
    }


def labelled_strings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Distinct strings of the corpus to train on: ``value, is_random``.

    Random ones are the values that the patterns find.  Ordinary ones are all
    other words of eight characters and more, so also dates, order numbers and
    names with versions: digits alone don't make a secret.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(F.regexp_extract_all(whole, F.lit(PATTERNS["assign"]), F.lit(1)), lambda v: F.length(v) >= MIN_ASSIGNED)
    others = [F.regexp_extract_all(whole, F.lit(PATTERNS[kind]), F.lit(0)) for kind in ("access", "hex")]
    label = lambda values, is_random: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(is_random).alias("is_random")))
    found = docs.select(F.concat(assigned, *others).alias("_random"), F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)).alias("_words"))
    ordinary = F.filter("_words", lambda w: ~F.exists("_random", lambda r: F.contains(w, r)))
    both = F.concat(label(F.col("_random"), True), label(ordinary, False))
    return found.select(F.explode(both).alias("s")).select("s.*").distinct()


def _code(char: Column) -> Column:
    return F.instr(F.lit(ALPHABET), char)


def _steps(value: Column) -> Column:
    """Codes of a string's pairs of adjacent characters, from 0."""
    n = len(ALPHABET) + 1
    pair = lambda i: _code(F.substring(value, i, F.lit(1))) * n + _code(F.substring(value, i + 1, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), pair)


def train(samples: DataFrame) -> np.ndarray:
    """For each pair of characters, how much likelier the step is in a random
    string than in an ordinary one (log ratio, with add-one smoothing).

    ``samples`` has ``value`` and ``is_random``; null values and those of one
    character are left out.  Without samples every weight is 0.
    """
    n = len(ALPHABET) + 1
    counts = np.ones((2, n, n))
    steps = samples.where(F.length("value") > 1).select("is_random", F.explode(_steps(F.col("value"))).alias("step"))
    for row in steps.groupBy("is_random", "step").count().collect():  # at most two for each pair of the alphabet
        counts[int(row["is_random"]), row["step"] // n, row["step"] % n] += row["count"]
    chance = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (chance[1] - chance[0]).ravel()


def randomness(value: Column, weights: np.ndarray) -> Column:
    """Log-likelihood ratio of a string of two characters or more."""
    table = F.lit(weights)
    return F.aggregate(_steps(value), F.lit(0.0), lambda total, step: total + F.get(table, step))


def scan(docs: DataFrame, weights: np.ndarray, text: str = "text", margin: float = MARGIN) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(start, order, kind, end)`` sorted by start.

    Strings that the models add have kind ``random``; one that touches a span
    of the patterns is left out, as it is already listed.  Null texts count as
    empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs
    for kind, spans in pattern_spans(whole).items():
        found = found.withColumn(f"_{kind}", spans)
    listed = F.concat(*[F.col(f"_{kind}") for kind in PATTERNS])
    apart = lambda s: ~F.exists("_listed", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    unusual = find_spans(whole, CANDIDATE, lambda match: randomness(match, weights) > margin)
    found = found.withColumn("_listed", listed).withColumn("_random", F.filter(unusual, apart))
    kinds = [*PATTERNS, "random"]

    def named(order: int, kind: str) -> Column:
        span = lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end"))
        return F.transform(f"_{kind}", span)

    every = F.concat(*[named(i, kind) for i, kind in enumerate(kinds)])
    return found.withColumn("secrets", F.sort_array(every)).drop("_listed", *[f"_{kind}" for kind in kinds])


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of those, and all spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = scan(docs, train(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *[count(kind) for kind in PATTERNS], F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans")
    )
