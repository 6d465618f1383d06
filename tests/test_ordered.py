"""Predecessors in a per-key order, across range boundaries, against brute force."""

from __future__ import annotations

import random

from almanac.operators.ordered import with_previous


def test_previous_row_matches_brute_force(spark):
    rng = random.Random(5)
    # made-up rows: one hot key with many rows, NULL keys, and many small keys
    rows = [(1, "hot", rng.randrange(50), i, float(i)) for i in range(400)]
    rows += [(2, None, rng.randrange(5), i, None if i % 3 == 0 else float(i)) for i in range(30)]
    rows += [(k, "a", rng.randrange(3), i, float(k * 10 + i)) for k in range(3, 40) for i in range(rng.randrange(1, 4))]
    df = spark.createDataFrame(rows, "k1 int, k2 string, t int, n int, v double")
    got = with_previous(df, ["k1", "k2"], ["t", "n"], ["v", "n"], ranges=7).collect()
    ordered = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or "", r[2], r[3]))
    expected = {}
    prev = None
    for r in ordered:
        same = prev is not None and prev[0] == r[0] and prev[1] == r[1]
        expected[(r[0], r[1], r[2], r[3])] = (same, prev[4] if same else None, prev[3] if same else None)
        prev = r
    assert len(got) == len(rows)
    for r in got:
        assert (r["has_prev"], r["prev_v"], r["prev_n"]) == expected[(r["k1"], r["k2"], r["t"], r["n"])]
