"""Exact and near duplicates against brute force on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
import xxhash

from almanac.llm import exact_dedup, simhash
from almanac.operators import components

SCHEMA = "doc_id long, text string, lang string, _row string"


def odd_texts(seed: int) -> list[tuple]:
    """Made-up texts: copies up to white space, prefixes of each other, null and empty ones."""
    rng = random.Random(seed)
    base = ["", None, " ", "\t\n", "a", "a b", "a  b", "a\x0bb", "a b", "ab" * 40, "ab" * 41, "é" * 33 + "\U0001f600" * 9]
    base += ["".join(rng.choice("ab \n") for _ in range(rng.randrange(70))) for _ in range(60)]
    texts = [rng.choice(base) for _ in range(160)]
    return [(i if i % 17 else None, t, "en", "x") for i, t in enumerate(texts)] + [(3, texts[3], "en", "x")]


@pytest.mark.parametrize("bits", [3, 64])
def test_exact_groups_match_brute_force_even_when_buckets_are_shared(spark, bits):
    rows = odd_texts(bits)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    got = exact_dedup.exact_groups(spark.createDataFrame(rows, SCHEMA), block_chars=7, bits=bits).collect()
    want = []
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids)) for i in ids]
    key = lambda r: tuple((v is None, v or 0) for v in r)
    assert sorted([(r.doc_id, r.keep_id, r.group_size) for r in got], key=key) == sorted(want, key=key)
    assert sum(r.kept for r in got) == len(groups)


def test_dropping_exact_copies_leaves_one_row_of_each_text(spark):
    docs = spark.createDataFrame(odd_texts(1), SCHEMA)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    assert sorted(norm(r.text) for r in left.collect()) == sorted({norm(r[1]) for r in odd_texts(1)})


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_groups(none).count() == 0
    assert exact_dedup.drop_exact_copies(none).count() == 0
    assert simhash.near_groups(none).count() == 0
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def roots(nodes, links):
    """Smallest member of each node's component, by plain union."""
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200), (300, 300)]
    got = components.connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()
    links = [pair for pair in links if pair[0] != pair[1]]
    want = roots({n for pair in links for n in pair}, links)
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def plain_simhash(text: str | None) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_counts_repeated_shingles_and_short_texts():
    for text in [None, "", " \t", "One", "One two", "a B c", "É A b c d", "x y z " * 50, "a b c d e f g"]:
        assert simhash.simhash(text) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("max_bits, block", [(0, 4096), (1, 4096), (2, 8), (3, 4096), (3, 8), (5, 8)])
def test_close_fingerprints_lose_no_link(spark, max_bits, block):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0, 2**64 - 1}
    for p in list(prints)[:30]:
        for _ in range(12):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randrange(1, max_bits + 3)))
            prints.add(p)
    signed = lambda p: p - 2**64 if p >> 63 else p
    links = [(signed(p), signed(q)) for p in prints for q in prints if p < q and (p ^ q).bit_count() <= max_bits]
    df = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    found = simhash.close_fingerprints(df, max_bits, block)
    got = roots({signed(p) for p in prints}, [(r.a, r.b) for r in found.collect()])
    assert got == roots({signed(p) for p in prints}, links)


def test_near_copies_keep_the_smallest_id(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "en", "x"), (2, text.upper(), "de", "y"), (9, "quite another text of a few words", "en", "x"), (7, None, "en", "x"), (6, "", "en", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id: r.component_id for r in simhash.near_groups(docs).collect()} == {5: 2, 2: 2, 9: 9, 7: 6, 6: 6}
    assert sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect()) == [2, 6, 9]


def test_a_repeated_id_loses_only_its_near_copy(spark):
    # made-up texts; id 2 stands for a near copy of 1 and for a text of its own
    words = [f"word{i}" for i in range(400)]
    copy, other = " ".join([*words[:-1], "end"]), " ".join(f"other{i}" for i in range(400))
    docs = spark.createDataFrame([(1, " ".join(words)), (2, copy), (2, other)], "doc_id long, text string")
    kept = simhash.drop_near_copies(docs, max_bits=6).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, " ".join(words)), (2, other)]
