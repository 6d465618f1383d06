"""Chats, URLs, secrets and licences on small made-up rows, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import string
import time

from almanac.llm import chat, licenses, secrets, url_filter


def test_chats_come_back_as_they_went_in(spark):
    # made-up turns, some of control strings of this and other templates
    rng = random.Random(5)
    odd = ["", None, "~", "~1", "<s>[assistant] x</s>", "</s>[INST] ok [/INST]", "<t>", "a] b", "é\U0001f600<", "line\nline", "]", "<"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "a]<b"]), rng.choice(odd), "x") for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(None, 1, "assistant", "alone", "x"), (70, 1, "user", "said twice", "x"), (70, 1, "user", "said twice", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    out = chat.format_conversations(df).withColumn("turns", chat.read_turns(chat.F.col("formatted")))
    got = {r.conv_id: r for r in out.withColumn("loss", chat.read_loss_text(chat.F.col("formatted"), chat.F.col("loss_spans"))).collect()}
    want = {}
    esc = lambda s: (s or "").replace("~", "~0").replace("<", "~1")
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, r[1], esc(r[2]).replace("]", "~2"), esc(r[3]))):
        want.setdefault(c, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    for c, turns in want.items():
        assert got[c].loss == "".join(text for role, text in turns if role == "assistant")
        merged = sum(1 for i, (role, _) in enumerate(turns) if i == 0 or turns[i - 1][0] != role)
        assert got[c].formatted.count("<s>[") == got[c].formatted.count("</s>") == merged
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_chat_digests_of_long_conversations(spark):
    # made-up turns; every conversation is as long as ten of the one before
    rng, rows, took = random.Random(6), [], []
    for conv, n in enumerate((1, 400, 4000)):
        rows.append([(conv, t, rng.choice(["user", "assistant"]), rng.choice(["a<b~", "", None, "é" * 20, "x" * 90])) for t in range(n)])
    for turns in rows:
        df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").coalesce(1)
        chat.conversation_digests(df).collect()
        start = time.monotonic()
        got = chat.conversation_digests(df).first()
        took.append(time.monotonic() - start)
        said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
        loss = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        want = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert (got.n_turns, got.turns_sha256, got.loss_chars, got.loss_sha256) == want
    assert took[2] < 30 * took[1] + 5


def test_url_parts_and_rules(spark):
    urls = {
        "https://WWW.Example.NET/en/1?x#y": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://a.net/": ("a.net", "/", "net/", "block"),
        "http://a.anet/": ("a.anet", "/", None, "allow"),
        "https://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "x://b.org/fr/?q=://c.net/": ("b.org", "/fr/", "org/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "<p>", "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    out = url_filter.filter_urls(pages, spark.createDataFrame([], "a string, b string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in out} == dict(enumerate(urls.values()))


def test_decisions_reach_aliases_and_allow_wins(spark):
    # made-up chains of redirects: 0-1-2 holds a blocked page, 3-4-5 a blocked and an allowed one
    urls = ["http://x.de/1", "http://x.de/2", "http://bad.net/", "http://y.de/1", "http://bad.net/y", "http://ok.org/fr/", "http://z.de/"]
    links = [(urls[0], urls[1]), (urls[1], urls[2]), (urls[3], urls[4]), (urls[4], urls[5]), (urls[6], None)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)] + [(0, urls[0])], "page_id long, url string")
    out = url_filter.filter_urls(pages, spark.createDataFrame(links, "a string, b string")).collect()
    assert sorted((r.page_id, r.verdict, r.decided_by) for r in out) == [
        (0, "block", "alias"), (0, "block", "alias"), (1, "block", "alias"), (2, "block", "rule"),
        (3, "allow", "alias"), (4, "block", "rule"), (5, "allow", "rule"), (6, "allow", "default"),
    ]  # fmt: a row a page


def test_canonical_links_are_read_from_pages(spark):
    html = """<LINK href='https://www.a.de/x/' rel="canonical"><meta http-equiv=refresh content="0; url=http://b.de/y.html">"""
    pages = spark.createDataFrame([("http://m.c.de/z?ref=1&p=2#t", html), (None, html), ("http://d.de/", None)], "url string, html string")
    got = {(r.a, r.b) for r in url_filter.page_links(pages).collect()}
    assert got == {("http://m.c.de/z?ref=1&p=2#t", b) for b in ("c.de/z?p=2", "a.de/x", "b.de/y")} | {("http://d.de/", "d.de")}


def test_redirects_to_blocked_addresses_that_are_no_pages(spark):
    # made-up pages; none of the targets is a page itself
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = {
        ("http://a.de/1", refresh("https://bad.net/")): "block",
        ("http://b.de/1", '<link rel="canonical" href="http://www.bad.net/x/">'): "block",
        ("http://example.com/old", refresh("/de/")): "block",
        ("http://example.com/en/old", refresh("../de/./new?x=1")): "block",
        ("http://c.de/1", refresh("//bad.net/y")): "block",
        ("http://d.de/1", '<base href="http://example.com/de/">' + refresh("z")): "block",
        ("http://e.de/1", refresh("/fr/?u=http://bad.net/")): "allow",
        ("no address", refresh("http://bad.net/z")): "block",
        ("no address either", None): "allow",
    }
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_filter.filter_urls(df, url_filter.page_links(df)).collect()}
    assert got == dict(enumerate(pages.values()))
    links = spark.createDataFrame([("http://a.de/1", "http://bad.net/")], "a string, b string")
    assert url_filter.filter_urls(df.where("page_id = 0"), links).first().verdict == "block"


def test_relative_targets_resolve_like_in_browsers(spark):
    base, F = "http://a/b/c/d;p?q", url_filter.F
    want = {
        "g": "http://a/b/c/g", "./g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g#s": "http://a/b/c/g#s",
        ".": "http://a/b/c/", "..": "http://a/b/", "../../g": "http://a/g", "../../../g": "http://a/g", "mailto:x": None, "": None, "g?y=./x": "http://a/b/c/g?y=./x",
    }
    df = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r.t: r.full for r in df.select("t", url_filter.resolve(F.lit(base), F.col("t")).alias("full")).collect()} == want


def plain_spans(text: str) -> list[tuple]:
    rules = [
        (r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8, re.I | re.A),
        ("AKIA[A-Z0-9]+", 0, 16, 0),
        ("[0-9a-f]+", 0, 32, 0),
    ]
    kinds = ["assign", "access", "hex"]
    spans = [(m.start(), i, kinds[i], m.end()) for i, (p, g, n, flags) in enumerate(rules) for m in re.finditer(p, text, flags) if len(m[g]) >= n]
    return sorted(spans)


def test_secret_patterns_match_a_plain_scan(spark):
    # made-up credentials in made-up texts
    rng = random.Random(9)
    pick = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    parts = lambda: rng.choice([
        "token: secret: " + pick(string.ascii_letters, 9), "PassWord = '" + pick(string.ascii_letters, rng.randrange(5, 12)), "apikey=api_key=abc",
        pick("0123456789abcdef", rng.randrange(28, 40)), "AKIA" + pick(string.ascii_uppercase, rng.randrange(9, 15)), "AKIAAKIA" + pick("AKI", 9),
        " é\U0001f600 ", "\n", "words of text ", "token", "=", ":", '"',
    ])
    texts = ["", None] + ["".join(parts() for _ in range(rng.randrange(1, 12))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = secrets.train(secrets.labelled_strings(df))
    for r in secrets.scan(df, weights).collect():
        base = [tuple(s) for s in r.secrets if s.kind != "random"]
        assert base == plain_spans(r.text or ""), r.text
        for s in r.secrets:
            assert s.kind != "random" or not any(b[0] < s.end and s.start < b[3] for b in base)


def test_models_tell_random_strings_from_identifiers_they_have_not_seen(spark):
    rng = random.Random(2)
    words = "get set user name value total count index table column order parse load write stream batch line of the and with from".split()
    name = lambda: "_".join(rng.choice(words) for _ in range(5)) if rng.random() < 0.5 else "".join(rng.choice(words).title() for _ in range(5))
    noise = lambda: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(24))
    samples = [(name(), False) for _ in range(1500)] + [(noise(), True) for _ in range(1500)] + [(None, True), ("", False), ("a", True)]
    weights = secrets.train(spark.createDataFrame(samples, "value string, is_random boolean"))
    held_out = [(name(), False) for _ in range(200)] + [(noise(), True) for _ in range(200)]
    df = spark.createDataFrame(held_out, "value string, is_random boolean").where("length(value) >= 16")
    right = df.where((secrets.randomness(secrets.F.col("value"), weights) > secrets.MARGIN) == secrets.F.col("is_random")).count()
    assert right >= 0.97 * df.count()


def test_ordinary_strings_with_digits_are_no_secrets(spark):
    # made-up dates, order numbers, card-like numbers and versioned names, and made-up secrets
    rng = random.Random(12)
    digits = lambda n: "".join(rng.choice(string.digits) for _ in range(n))
    words = "release order invoice report archive batch station daily backup module client server".split()
    ordinary = lambda: rng.choice([
        f"{rng.choice(words)}-20{digits(2)}-0{rng.randrange(1, 10)}-1{rng.randrange(10)}", f"ORD-20{digits(2)}-{digits(8)}", digits(16),
        f"{rng.choice(words)}_{rng.choice(words)}_v{digits(1)}_{digits(2)}", f"{rng.choice(words)}/20{digits(2)}/{rng.choice(words)}/{digits(3)}",
    ])
    secret = lambda: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(28))
    texts = [f"see {ordinary()} and {ordinary()} of the {rng.choice(words)} " + (f"password = {secret()}" if i % 3 == 0 else "") for i in range(900)]
    weights = secrets.train(secrets.labelled_strings(spark.createDataFrame([(t,) for t in [*texts, None]], "text string")))
    held_out = [(ordinary(), False) for _ in range(400)] + [(secret(), True) for _ in range(400)]
    judged = secrets.randomness(secrets.F.col("value"), weights) > secrets.MARGIN
    rows = spark.createDataFrame([r for r in held_out if len(r[0]) >= 16], "value string, is_random boolean").select("is_random", judged.alias("found")).collect()
    taken, missed = (sum(r.found != r.is_random for r in rows if r.is_random == kind) / sum(r.is_random == kind for r in rows) for kind in (False, True))
    assert taken < 0.01 and missed < 0.03


def test_licence_rules(spark):
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not\n# use this file except in compliance with the License.\n'
    )
    apache_law = (
        "# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\n#\n# Unless required by applicable law or agreed to in writing, software\n"
        '# distributed under the License is distributed on an "AS IS" BASIS,\n# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\n'
    )
    gpl = (
        " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
        " * the Free Software Foundation; either version 2 of the License, or\n * (at your option) any later version.\n"
    )
    texts = {
        apache: [("Apache-2.0", "notice")],
        "# " + apache + apache_law: [("Apache-2.0", "header")],
        gpl: [("GPL-2-or-later", "header")],
        gpl.replace("Foundation; either version 2", "Foundation, either version 3"): [("GPL-3-or-later", "header")],
        "Some words.\nReleased under the MIT License.": [("MIT", "notice")],
        "x\nLicensed under CC BY-NC 4.0. More. This work is licensed under the GNU General Public License, version 3.": [("GPL-3", "notice"), ("CC-BY-NC-4.0", "notice")],
        "The licence is under review.": [],
        "": [],
        None: [],
        "Redistributions in binary form must reproduce nothing.": [],
        licenses.SENTENCES["bsd-binary"] + ". " + licenses.SENTENCES["bsd-source"]: [],
        licenses.SENTENCES["bsd-source"] + ". Also:\n" + licenses.SENTENCES["bsd-binary"].replace(" and", "\n  and") + ".": [("BSD-2-Clause", "text")],
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. " + licenses.SENTENCES["apache-law"] + ".": [("Apache-2.0", "header")],
    }
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: [tuple(x) for x in r.licences] for r in licenses.scan(df).collect()} == dict(enumerate(texts.values()))


def test_common_licences_have_rules_and_longer_ones_win(spark):
    source, binary, endorse = (licenses.SENTENCES[f"bsd-{part}"] + ".\n" for part in ("source", "binary", "endorse"))
    endorse = "3. Neither the name of Example Inc. nor the names of its contributors may " + endorse
    advert = "All advertising materials mentioning features or use of this software must display the following acknowledgement: by X.\n"
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} version {} of the License, or (at your option) any later version."
    title = "        GNU GENERAL PUBLIC LICENSE\n           Version 2, June 1991\n\n Copyright (C) 1989, 1991\n\n"
    gpl_2 = "This program is free software; " + gnu.format("General Public License", "; either", "2")
    texts = {
        source + binary + endorse: [("BSD-3-Clause", "text")],
        source + binary + "Other.\n" + source + binary + endorse: [("BSD-2-Clause", "text"), ("BSD-3-Clause", "text")],
        source + binary + endorse + source + binary: [("BSD-2-Clause", "text"), ("BSD-3-Clause", "text")],
        source + binary + advert + endorse: [("BSD-4-Clause", "text")],
        "This library is free software; " + gnu.format("Lesser General Public License", "; either", "2.1"): [("LGPL-2.1-or-later", "header")],
        "It is free software: " + gnu.format("Affero General Public License", ", either", "3"): [("AGPL-3-or-later", "header")],
        gpl_2 + "\n" + "This library is free software; " + gnu.format("Lesser General Public License", "; either", "3"): [("GPL-2-or-later", "header"), ("LGPL-3-or-later", "header")],
        title + gpl_2: [("GPL-2", "text")],
        title + gpl_2 + "\n" + gpl_2: [("GPL-2", "text"), ("GPL-2-or-later", "header")],
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed": [("MPL-2.0", "header")],
        licenses.SENTENCES["isc-grant"] + ".": [("ISC", "text")],
        "To the extent possible under law, A. Author has waived all copyright and related or neighboring rights to This Work.": [("CC0-1.0", "notice")],
        "This is free and unencumbered software released into the public domain.": [("Unlicense", "text")],
        "This project is licensed under the MIT License - see the LICENSE file for details.": [("MIT", "notice")],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": [("CC-BY-SA-4.0", "notice")],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: sorted(tuple(x) for x in r.licences) for r in licenses.scan(df).collect()}
    assert got == dict(enumerate(texts.values()))


def test_every_known_sentence_is_found(spark):
    known = {k: s for k, (s, _) in licenses.known_sentences().items()}
    df = spark.createDataFrame(list(known.items()), "key string, text string")
    found = {r.key: r.sentence_ids for r in df.withColumn("sentence_ids", licenses.sentence_ids(licenses.F.col("text"))).collect()}
    assert {k: [known[i] for i in ids] for k, ids in found.items()} == {k: [s] for k, s in known.items()}
