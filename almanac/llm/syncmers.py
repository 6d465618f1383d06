"""Document fingerprints from closed syncmers.

A k-mer of a text's bytes is a closed syncmer when the smallest of its inner
substrings is the first or the last.  That depends on the k-mer alone, not on
what surrounds it, so an unchanged passage keeps all its syncmers however the
rest of the text is edited.  They serve as anchors: a fingerprint holds those
with the smallest hashes, each with its place in the text, and two texts are as
alike as the share of anchors that both have in the same order.  Words put in,
left out or changed move what follows them, but don't change its order.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

INNER = 8  # bytes of an inner substring; the code below reads them as one integer
WINDOW = 8  # inner substrings of a k-mer, a power of two
K = INNER + WINDOW - 1
ANCHORS = 64  # in a fingerprint, at most
PIECE = 1 << 20  # bytes looked at in one go

ANCHOR = np.dtype([("hash", ">u4"), ("place", ">u4")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def syncmers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and 32-bit hashes of the closed syncmers of some bytes."""
    if data.size < K:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    inner, bits = data.astype(np.uint64), 8
    for width in (1, 2, 4):
        inner = (inner[:-width] << np.uint64(bits)) | inner[width:]
        bits *= 2
    inner = _mix(inner)
    least, width = inner, 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    first, last = inner[: least.size], inner[WINDOW - 1 :]
    places = np.flatnonzero((first == least) | (last == least))
    # the first and the last inner substring together hold all bytes of the k-mer
    return places, (_mix(first[places] ^ _mix(last[places] + np.uint64(1))) >> np.uint64(32)).astype(np.uint32)


def _smallest(places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors with the smallest hashes, each at its first place."""
    order = np.argsort(hashes, kind="stable")
    hashes, places = hashes[order], places[order]
    new = np.ones(hashes.size, bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return places[new][:ANCHORS], hashes[new][:ANCHORS]


def fingerprint_text(text: str | None) -> str:
    """Hexadecimal digits, 16 an anchor.  A text too short for syncmers, null and
    empty ones too, has one anchor made of all its bytes."""
    raw = (text or "").encode("utf-8", "replace")
    data = np.frombuffer(raw, np.uint8)
    places, hashes = np.zeros(0, np.int64), np.zeros(0, np.uint32)
    for start in range(0, data.size, PIECE):
        more, found = syncmers(data[start : start + PIECE + K - 1])
        places, hashes = _smallest(np.concatenate([places, more + start]), np.concatenate([hashes, found]))
    if not hashes.size:
        places, hashes = np.zeros(1, np.int64), np.array([xxhash.xxh32_intdigest(raw)], np.uint32)
    anchors = np.empty(hashes.size, ANCHOR)
    anchors["hash"], anchors["place"] = hashes, np.minimum(places, 2**32 - 1)
    return anchors.tobytes().hex()


def _longest_rise(places: list[int]) -> int:
    """Length of the longest strictly increasing subsequence."""
    ends: list[int] = []  # smallest last place of a rise of each length
    for place in places:
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def compare(a: str | None, b: str | None) -> float:
    """Likeness of two fingerprints, from 0 to 1; 0 if one is null."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ANCHOR) for x in (a, b))
    # the smallest anchors of both texts together are a fair sample of all they have
    sample = np.union1d(a["hash"], b["hash"])[:ANCHORS]
    both, in_a, in_b = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    kept = both <= sample[-1]
    if not kept.any():
        return 0.0
    order = np.argsort(a["place"][in_a[kept]])
    return _longest_rise(b["place"][in_b[kept]][order].tolist()) / sample.size


def fingerprint(text: Column) -> Column:
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t) for t in texts], dtype=object)

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([compare(x, y) for x, y in zip(left, right)], dtype="float64")

    return of(a, b)
