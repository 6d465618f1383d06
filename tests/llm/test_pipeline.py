"""The whole corpus pipeline on small made-up tables with copies, junk, nulls and nothing at all."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from almanac.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, root, docs, labels):
    # one source, so that the mix has nothing to balance
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root)


def test_documents_go_in_and_tokens_come_out(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghilmnoprstuy") for _ in range(rng.randrange(2, 9))) for _ in range(800)]
    good = lambda: " ".join(rng.choice(words) for _ in range(120)).capitalize() + "."
    junk = lambda: "".join(rng.choice("#$%&*|<>{}=0123456789") for _ in range(700))
    docs = [(i, junk() if i % 4 == 0 else good()) for i in range(600)]
    labels = [(i, int(i % 4 != 0), None) for i, _ in docs]
    copied, near = docs[1][1], docs[2][1]
    docs += [(1000, copied), (1001, copied.replace(" ", " \n ")), (1002, near + " also"), (1003, None), (1004, ""), (3, docs[3][1])]
    root = _write(spark, tmp_path, docs, labels)
    out = corpus_pipeline.run(spark, root).collect()
    ids = {r.doc_id for r in out}
    clean = {i for i, _ in docs[:600] if i % 4}
    assert len(clean - ids) <= 0.01 * len(clean) and len(ids & {i for i, _ in docs[:600] if i % 4 == 0}) <= 5
    assert 1 in ids and 2 in ids and not ids & {1000, 1001}
    texts, ranks = dict(docs), bpe.read_ranks()
    decoded = bpe.decode(spark.createDataFrame([r for r in out if r.doc_id in (1, 2, 5)], "doc_id long, ids array<int>"), ranks).collect()
    assert all(bytes(r.decoded).decode() == texts[r.doc_id] for r in decoded)


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    assert os.environ["TOKENIZER_DIR"]
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [], [])).count() == 0
