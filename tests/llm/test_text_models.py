"""Mixing, quality scores, tokens and fingerprints on small made-up tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from almanac.llm import bpe, mixing, quality, syncmers

F = mixing.F


def fill(budget: float, children: list[tuple[float, float]]) -> list[float]:
    """Shares of (capacity, weight) children: give by weight, then give what is left over again."""
    got = [0.0] * len(children)
    for _ in range(200):
        open_ = [i for i, (c, _) in enumerate(children) if got[i] < c - 1e-9]
        left = budget - sum(got)
        if not open_ or left < 1e-9:
            break
        total = sum(children[i][1] for i in open_)
        for i in open_:
            got[i] = min(children[i][0], got[i] + left * children[i][1] / total)
    return got


def test_budgets_go_to_siblings_before_ancestors(spark):
    rng = random.Random(3)
    leaves = [(d, lang, s, float(rng.choice([0, 5, 50, 500]))) for d in ("a", "b", None) for lang in ("x", "y") for s in ("p", "q", "r") if rng.random() < 0.9]
    weights = {"domain": {"a": 3.0}, "lang": {"x": 0.5}, "source": {"q": 4.0}}
    weigh = lambda level, value: weights[level].get(value, 1.0)
    schema = "domain string, lang string, source string, capacity double"
    for budget in (10.0, 300.0, 900.0, 1e6):
        want = {}

        def down(rows, depth, share):
            if depth == 3:
                want[tuple(rows[0][:3])] = share
                return
            groups = defaultdict(list)
            for row in rows:
                groups[row[depth]].append(row)
            parts = list(groups.items())
            shares = fill(share, [(sum(r[3] for r in rows), weigh(mixing.LEVELS[depth], value)) for value, rows in parts])
            for (_, rows), part in zip(parts, shares):
                down(rows, depth + 1, part)

        down(leaves, 0, budget)
        got = mixing.share_budget(spark.createDataFrame(leaves, schema), budget, weights).collect()
        assert {(r.domain, r.lang, r.source): pytest.approx(r.budget, abs=1e-6) for r in got} == want


def test_epochs_are_whole_and_the_last_is_the_shortest_prefix(spark):
    rng = random.Random(4)
    docs = [(i, rng.choice(["a", "b"]), "x", rng.choice(["p", "q", None]), rng.randrange(0, 9), "kept") for i in range(400)]
    df = spark.createDataFrame(docs, "doc_id long, domain string, lang string, source string, tokens long, epochs string")
    plan = mixing.plan_epochs(df, {"domain": {"a": 5.0}}, budget_share=1.0, max_epochs=3)
    taken = mixing.take_epochs(df, plan).collect()
    assert taken[0].epochs == "kept"
    size = {d[0]: d[4] for d in docs}
    leaf = {d[0]: (d[1], d[3]) for d in docs}
    total = defaultdict(int)
    by_epoch = defaultdict(set)
    for r in taken:
        total[leaf[r.doc_id]] += r.tokens
        by_epoch[leaf[r.doc_id], r.epoch].add(r.doc_id)
    assert len(taken) == sum(map(len, by_epoch.values()))
    for p in plan.collect():
        key = (p.domain, p.source)
        everything = {i for i in leaf if leaf[i] == key}
        assert all(by_epoch[key, e] == everything for e in range(1, p.epochs + 1))
        last = by_epoch[key, p.epochs + 1]
        assert p.budget - 1e-6 <= total[key] < p.budget + max(size.values())
        assert last != everything or not last
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


def test_mixing_is_repeatable(spark):
    docs = spark.createDataFrame([(i, "a b c", "en", f"src{i % 3}", 5) for i in range(90)], "doc_id long, text string, lang string, source string, n_chars long")
    ids = lambda df: sorted(r.doc_id for r in mixing.mix(df, budget_share=0.5, max_epochs=1).collect())
    assert ids(docs) == ids(docs.repartition(7)) and 45 <= len(ids(docs)) <= 60


def test_mix_reaches_its_weights_and_keeps_clashing_columns(spark):
    rng = random.Random(8)
    schema = "doc_id long, text string, lang string, source string, domain string, epoch string, tokens string"
    docs = [(i, "w " * rng.randrange(1, 40), rng.choice(["en", "de", "fr", "es"]), "big" if i % 3 else f"s{i % 13}", "mine", f"e{i}", None) for i in range(3000)]
    df = spark.createDataFrame(docs, schema)
    taken = mixing.mix(df)
    assert taken.columns == df.columns and {(r.domain, r.epoch) for r in taken.collect()} <= {("mine", d[5]) for d in docs}
    share = defaultdict(float)
    for r in taken.collect():
        for key in ("bulk" if r.source == "big" else "curated", (r.source == "big", r.lang)):
            share[key] += r.text.count("w")
    total = share["bulk"] + share["curated"]
    assert abs(total / sum(d[1].count("w") for d in docs) - 1) < 0.02 and abs(share["bulk"] / total - 0.4) < 0.01
    for lang, weight in mixing.WEIGHTS["lang"].items():  # four epochs suffice for every language but English
        assert lang == "en" or abs(share[True, lang] / share["bulk"] - weight / 10) < 0.02
    named = spark.createDataFrame([("big", "curated"), ("s1", "bulk"), (None, "bulk")], "source string, domain string")
    assert sum(r.text.count("w") for r in mixing.mix(df, named).collect() if r.source == "s1") > 0


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(0)
    counts, labels = np.array([1, 3, 2]), np.array([1.0, 0.0, 1.0])
    features = rng.normal(size=(6, quality.N_FEATURES))
    model = quality.fit(features, counts, labels, steps=3, width=4)
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model.forward(features, counts)["score"], 1 - s)))
    grads = model.gradients(counts, labels, model.forward(features, counts))
    for name, value in model.weights.items():
        at = tuple(0 for _ in np.shape(value))
        kept, step = np.array(value, float), 1e-5
        ends = []
        for sign in (1, -1):
            moved = kept.copy()
            moved[at] += sign * step
            model.weights[name] = moved
            ends.append(loss())
        model.weights[name] = kept
        assert (ends[0] - ends[1]) / (2 * step) == pytest.approx(np.asarray(grads[name])[at], abs=1e-6), name


def test_quality_is_learned_from_documents_whose_junk_is_a_part(spark):
    # made-up prose; poor documents have a run of junk somewhere in good text
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n)) + ".\n"
    junk = lambda: rng.choice([" ".join(w + "$$$" for w in prose(90).split()), " ".join([word()] * 90), " | ".join(prose(90).split())])
    docs, labels = [(-1, "", "x"), (-2, None, "x")], [(5, None), (None, 1)]
    for i in range(500):
        good = rng.random() < 0.6
        docs.append((i, prose(rng.randrange(5, 300)) + ("" if good else junk()) + prose(rng.randrange(100)), "x"))
        labels.append((i, int(good)))
    df = spark.createDataFrame(docs, "doc_id long, text string, score string")
    model = quality.train(df, spark.createDataFrame(labels, "doc_id long, quality int"))
    truth = dict(labels)
    rows = df.select("doc_id", quality.held_out(F.col("doc_id")).alias("h"), quality.quality(F.col("text"), model).alias("s")).collect()
    held = [r for r in rows if r.h and r.doc_id >= 0]
    assert len(rows) == 502 and all(0 <= r.s <= 1 for r in rows)
    assert np.mean([(r.s >= 0.5) == bool(truth[r.doc_id]) for r in held]) > 0.95
    assert quality.drop_poor(df.limit(0), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def odd_texts() -> list[str | None]:
    """Made-up texts with every kind of white space, marks, numerals and scripts."""
    rng = random.Random(6)
    chars = "ab'sdtlrevm0 1²½ \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 　​-_#é́ßあ中\U0001f600٣\x00"
    return [None, "", " ", "it's  we'll 'S", "a" * 3000] + ["".join(rng.choice(chars) for _ in range(rng.randrange(40))) for _ in range(400)]


def test_tokens_equal_those_of_the_whole_text(spark, monkeypatch):
    ranks, texts = bpe.read_ranks(), odd_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, texts[3], "x")], "doc_id long, text string, ids string")
    coded = bpe.decode(bpe.encode(df.repartition(3), ranks), ranks).collect()
    whole = bpe._encoder(ranks)
    assert len(coded) == len(texts) + 2
    for r in coded:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert r.ids == whole.encode_ordinary(text), repr(text)
        assert bytes(r.decoded) == text.encode()
    at_once = bpe.encode(df.repartition(3), ranks, decoded=True)
    by_text = lambda rows: sorted((r.doc_id or -1, r.ids, bytes(r.decoded)) for r in rows)
    assert by_text(at_once.collect()) == by_text(coded)
    assert bpe.encode(df.limit(0), ranks).count() == 0
    nothing = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert [(r.ids, bytes(r.decoded)) for r in bpe.encode(nothing, ranks, decoded=True).collect()] == [([], b"")]
    assert [r.ids for r in bpe.encode(nothing, ranks).collect()] == [[]]


def test_both_patterns_split_latin_texts_alike():
    random = np.random.default_rng(5)
    for chars in ([chr(i) for i in range(256)], list(" \n'strevdml1a\xa0\x1c\x85")):
        for _ in range(3000):
            text = "".join(random.choice(chars, 30))
            assert bpe.split_words(text) == bpe.WORDS.findall(text), repr(text)


def test_token_digests_are_those_of_the_ids(spark, tmp_path):
    ranks, texts = bpe.read_ranks(), ["", None, "one", "some words, and \u00fcber \u4e2d"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in bpe.round_trip(spark, str(tmp_path)).collect():
        ids = bpe._encoder(ranks).encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_blocks_end_at_their_size(monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 10)
    monkeypatch.setattr(bpe.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 2})())
    texts = ["a b c", "d e f g", "h" * 30, "", None, "b"]
    batches = [pa.record_batch([pa.array(range(6)), pa.array(texts)], ["doc_id", "text"])] * 2
    blocks = list(bpe._split_blocks(iter(batches)))
    docs = [bpe._unpacked(b["doc"][0].as_py()).to_pylist() for b in blocks]
    assert sum(docs, []) == [*range(6)] * 2 and docs[0] == [0, 1] and docs[1] == [2]
    assert len({b["block"][0].as_py() for b in blocks}) == len(blocks)


def plain_syncmers(data: bytes) -> list[int]:
    """Places of k-mers whose smallest inner substring, by hash, lies at an edge."""
    inner = [int(syncmers._mix(np.array([int.from_bytes(data[i : i + syncmers.INNER], "big")], np.uint64))[0]) for i in range(len(data) - syncmers.INNER + 1)]
    windows = [inner[i : i + syncmers.WINDOW] for i in range(len(inner) - syncmers.WINDOW + 1)]
    return [i for i, w in enumerate(windows) if min(w) in (w[0], w[-1])]


def test_syncmers_and_likeness(monkeypatch):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    for data in [b"", b"a" * 40, text(14).encode()[:14], text(300).encode()]:
        assert syncmers.syncmers(np.frombuffer(data, np.uint8))[0].tolist() == plain_syncmers(data)
    print_of = syncmers.fingerprint_text
    assert print_of(None) == print_of("") != print_of("a")
    base, other = text(3000), text(3000)
    whole = print_of(base)
    monkeypatch.setattr(syncmers, "PIECE", 100)
    assert print_of(base) == whole
    assert syncmers.compare(whole, whole) == 1 and syncmers.compare(whole, print_of(other)) < 0.05
    assert 0.3 < syncmers.compare(whole, print_of(base[:2000] + other[:1000])) < 0.7
    assert syncmers.compare(whole, print_of("moved by a heading\n" + base)) > 0.9
    assert syncmers.compare(None, whole) == 0


def test_likeness_stands_words_changed_throughout_a_text():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 10)))
    words = [word() for _ in range(2000)]
    longer = [w + " " + word() if i % 50 == 0 else w for i, w in enumerate(words)]
    mixed = [word() if i % 50 == 0 else w for i, w in enumerate(words) if i % 50 != 25]
    whole, *edited = (syncmers.fingerprint_text(" ".join(w)) for w in (words, longer, mixed))
    assert all(syncmers.compare(whole, e) == syncmers.compare(e, whole) > 0.7 for e in edited)
    halves = syncmers.fingerprint_text(" ".join(words[1000:] + words[:1000]))
    assert 0.3 < syncmers.compare(whole, halves) < 0.8
