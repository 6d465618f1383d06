"""Toxicity scores on held-out made-up texts, and their features against plain Python."""

from __future__ import annotations

import random

import numpy as np

from almanac.llm import toxicity

MEAN, PLAIN = ["blorgh", "snarfle", "grumph"], [f"word{i}" for i in range(300)]


def _text(rng, toxic):
    words = [rng.choice(PLAIN) for _ in range(rng.randint(5, 200))]
    if toxic:
        words[rng.randrange(len(words))] = rng.choice(MEAN).upper()
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, _text(rng, i % 4 == 0), i % 4 == 0) for i in range(1200)]
    odd = [(5000, None), (5001, ""), (5002, "!?"), (5003, "word1 " * 250_000 + "grumph"), (4, rows[4][1]), (None, "word2")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(i, t, 0.5) for i, t in odd], "doc_id long, text string, score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(toxic)) for i, _, toxic in rows] + [(3, None), (None, 1), (5000, 0)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = toxicity.score_toxicity(spark, str(tmp_path)).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    truth = {i: int(toxic) for i, _, toxic in rows}
    held = [(truth[r.doc_id], r.predicted) for r in got if r.held_out and r.doc_id in truth]
    toxic, clean = ([p for t, p in held if t == label] for label in (1, 0))
    assert len(held) > 150 and np.mean(toxic) > 0.95 and np.mean(clean) < 0.02
    by_id = {r.doc_id: r for r in got}
    assert by_id[5000].score == by_id[5001].score == by_id[5002].score < 0.5 < by_id[5003].score


def test_no_labels_give_no_opinion(spark, tmp_path):
    spark.createDataFrame([(1, "a b")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [r.score for r in toxicity.score_toxicity(spark, str(tmp_path)).collect()] == [0.5]


def test_long_texts_have_the_features_of_their_whole(monkeypatch):
    text = " ".join(random.Random(2).choices(PLAIN, k=1000))
    whole = toxicity.features(text)
    for piece in (1, 2, 7, 999):
        monkeypatch.setattr(toxicity, "PIECE", piece)
        assert (toxicity.features(text) == whole).all()
    assert len(toxicity.features("One two")) == 3 and len(toxicity.features("a b a b a b")) == len(toxicity.features("A b a b"))
