"""Licences named or quoted in texts, by rules over known sentences.

A text is cut into sentences and each is normalised: lower case, and every run
of other characters than letters and digits as one space.  Sentences known from
licence texts and notices get their identifiers; the document then is a short
sequence of identifiers, and a licence is found where the sequence holds those
of one of its rules in order.  Full licence texts thus differ from a mention,
and a clause that several licences share decides nothing by itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Creative Commons licences by short name, as their notices spell them out.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# The GNU licences: name, versions, and the date in the title of each version's text.
GNU = {
    "GPL": ("General Public License", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    "LGPL": ("Lesser General Public License", {"2.1": "February 1999", "3": "29 June 2007"}),
    "LGPL-old": ("Library General Public License", {"2": "June 1991"}),
    "AGPL": ("Affero General Public License", {"3": "19 November 2007"}),
}
# Licences named in one line, "licensed under ..." or "released under ...".
NAMED = {
    "Apache-2.0": ("the Apache License 2.0", "the Apache 2.0 License", "the Apache-2.0 License"),
    "MIT": ("the MIT License", "the terms of the MIT License", "an MIT License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License 2.0", "the Mozilla Public License, version 2.0", "the MPL 2.0 License"),
    "Unlicense": ("the Unlicense", "the Unlicense License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal License"),
}

# Known sentences by identifier; {v} stands for each version listed under VERSIONS.
# One that ends in "..." may go on in any way.
SENTENCES = {
    "apache-notice-{v}": "Licensed under the Apache License, Version {v}",
    "apache-file-{v}": 'under the Apache License, Version {v} (the "License")',
    "apache-title": "Apache License Version 2.0, January 2004 ...",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-law": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied'
    ),
    "gpl-notice-{v}": "This work is licensed under the GNU General Public License, version {v}",
    "or-later-{v}": "either version {v} of the License, or (at your option) any later version",
    "or-later-short-{v}": "either version {v}, or (at your option) any later version",
    "only-{v}": "version {v} of the License",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-reserve": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-advert": "All advertising materials mentioning features or use of this software must display the following acknowledgement ...",
    "bsd-endorse": "be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-old": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    # the full stop of "v. 2.0" ends the sentence
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v",
    "mpl-title": "Mozilla Public License Version 2.0",
    "mpl-file-{v}": 'subject to the Mozilla Public License Version {v} (the "License")',
    "epl-{v}": "made available under the terms of the Eclipse Public License {v} ...",
    "epl-v-{v}": "made available under the terms of the Eclipse Public License v{v} ...",
    "boost": "Distributed under the Boost Software License, Version 1.0",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions ..."
    ),
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-waiver": "has waived all copyright and related or neighboring rights to ...",
    "cc0-text": (
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of "
        "Affirmer's Copyright and Related Rights ..."
    ),
}
VERSIONS = {
    "apache-notice": ("1.1", "2.0"),
    "apache-file": ("1.1", "2.0"),
    "gpl-notice": ("1", "2", "3"),
    "or-later": ("1", "2", "2.1", "3"),
    "or-later-short": ("1", "2", "2.1", "3"),
    "only": ("1", "2", "2.1", "3"),
    "mpl-file": ("1.0", "1.1"),
    "epl": ("1.0", "2.0"),
    "epl-v": ("1.0", "2.0"),
}

# Licences, kind of evidence and the sentences that show it in order; {v} as above.
# Sentences joined by a comma follow each other with no known one between them.
# Of the rules that fit, one whose sentences are all in a longer one's is not listed,
# unless it is another licence's and also fits what the longer one leaves.
RULES = [
    ("Apache-{v}", "header", ("apache-notice-{v}", "apache-comply", "apache-law")),
    ("Apache-{v}", "header", ("apache-file-{v}", "apache-comply", "apache-law")),
    ("Apache-{v}", "notice", ("apache-notice-{v}",)),
    ("Apache-{v}", "notice", ("apache-file-{v}",)),
    ("Apache-2.0", "text", ("apache-title",)),
    ("GPL-{v}", "notice", ("gpl-notice-{v}",)),
    ("MIT", "text", ("mit-reserve",)),
    ("MIT", "notice", ("mit-notice",)),
    ("MIT", "notice", ("mit-licensed",)),
    ("BSD-2-Clause", "text", ("bsd-source", "bsd-binary")),
    ("BSD-3-Clause", "text", ("bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-4-Clause", "text", ("bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse")),
    ("ISC", "text", ("isc-grant",)),
    ("ISC", "text", ("isc-grant-old",)),
    ("0BSD", "text", ("0bsd-grant",)),
    ("MPL-2.0", "header", ("mpl-form",)),
    ("MPL-2.0", "text", ("mpl-title", "mpl-form")),
    ("MPL-{v}", "header", ("mpl-file-{v}",)),
    ("EPL-{v}", "header", ("epl-{v}",)),
    ("EPL-{v}", "header", ("epl-v-{v}",)),
    ("BSL-1.0", "header", ("boost",)),
    ("BSL-1.0", "text", ("boost-title",)),
    ("Zlib", "text", ("zlib-grant",)),
    ("Unlicense", "text", ("unlicense",)),
    ("CC0-1.0", "notice", ("cc0-waiver",)),
    ("CC0-1.0", "text", ("cc0-text",)),
]

for _short, _long in COMMONS.items():
    _key = f"cc-{_short.lower()}"
    SENTENCES[f"{_key}-notice-{{v}}"] = f"Licensed under CC {_short} {{v}}"
    SENTENCES[f"{_key}-named-{{v}}"] = f"licensed under a Creative Commons {_long} {{v}} ..."
    for _kind in ("notice", "named"):
        VERSIONS[f"{_key}-{_kind}"] = ("2.0", "2.5", "3.0", "4.0")
        RULES.append((f"CC-{_short}-{{v}}", "notice", (f"{_key}-{_kind}-{{v}}",)))

for _short, (_long, _titles) in GNU.items():
    _key, _name = _short.lower(), _short.removesuffix("-old")
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_long}"
    SENTENCES[f"{_key}-terms"] = f"{_terms} as published by the Free Software Foundation"
    for _v, _date in _titles.items():
        SENTENCES[f"{_key}-program-{_v}"] = f"{_terms} as published by the Free Software Foundation, either version {_v} of the License, or (at your option) any later version"
        SENTENCES[f"{_key}-only-{_v}"] = f"{_terms} version {_v} as published by the Free Software Foundation"
        SENTENCES[f"{_key}-title-{_v}"] = f"GNU {_long} Version {_v}, {_date}"
        SENTENCES[f"{_key}-named-{_v}"] = f"under the GNU {_long} v{_v} ..."
        SENTENCES[f"{_key}-later-{_v}"] = f"under the GNU {_long} v{_v} or later ..."
        _later = [f"{_key}-program-{_v}", f"{_key}-terms,or-later-{_v}", f"{_key}-terms,or-later-short-{_v}"]
        # the text of a licence ends with the header it proposes
        RULES += [(f"{_name}-{_v}", "text", (f"{_key}-title-{_v}", _ids)) for _ids in _later]
        RULES += [(f"{_name}-{_v}-or-later", "header", (_ids,)) for _ids in _later]
        RULES += [(f"{_name}-{_v}", "header", (_ids,)) for _ids in (f"{_key}-only-{_v}", f"{_key}-terms,only-{_v}")]
        RULES += [(f"{_name}-{_v}", "text", (f"{_key}-title-{_v}",)), (f"{_name}-{_v}", "notice", (f"{_key}-named-{_v}",))]
        RULES.append((f"{_name}-{_v}-or-later", "notice", (f"{_key}-later-{_v}",)))

for _name, _forms in NAMED.items():
    for _i, _form in enumerate(_forms):
        for _verb in ("licensed", "released"):
            SENTENCES[f"{_name.lower()}-{_verb}-{_i}"] = f"{_verb} under {_form} ..."
            RULES.append((_name, "notice", (f"{_name.lower()}-{_verb}-{_i}",)))

# A sentence ends at its full stop, semicolon, question or exclamation mark before white space, or at an empty line.
SENTENCE_END = r"[.!?;]+(?:\s+|$)|\n\s*\n"
# Every known sentence has one of these.
LIKELY = r"licen[cs]e|copyright|compliance|permission|public\s+domain|later\W+version|advertising|neighboring|under\s+(?:cc|the\s+unlicense)"


def _versions(name: str) -> tuple[str, ...]:
    return VERSIONS[name.split(",")[-1].removesuffix("-{v}")] if "{v}" in name else ("",)


def known_sentences() -> dict[str, tuple[str, bool]]:
    """Normalised sentence of each identifier, versions written out, and whether it may
    go on; the longest first, as some end like others."""
    plain = lambda s: re.sub("[^a-z0-9]+", " ", s.lower()).strip()
    known = {key.replace("{v}", v): (plain(s.replace("{v}", v)), s.endswith("...")) for key, s in SENTENCES.items() for v in _versions(key)}
    return dict(sorted(known.items(), key=lambda item: -len(item[1][0])))


def licence_rules() -> list[tuple[str, str, tuple[str, ...]]]:
    """Licence, evidence and sentence identifiers of each rule, the longest first."""
    out = [(name.replace("{v}", v), kind, tuple(i.replace("{v}", v) for i in ids)) for name, kind, ids in RULES for v in _versions(ids[0])]
    return sorted(out, key=lambda rule: -len(rule[2]))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence is known by its end: what stands before it without a full stop,
    such as a comment mark, a heading or a file name, is passed over.  Line
    breaks inside a sentence make no difference.
    """
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), SENTENCE_END)
    # only these need normalising
    likely = F.filter(parts, lambda p: p.rlike(LIKELY))
    plain = F.transform(likely, lambda p: F.concat(F.lit(" "), F.trim(F.regexp_replace(p, "[^a-z0-9]+", " ")), F.lit(" ")))
    fits = lambda p, s, goes_on: (F.contains if goes_on else F.endswith)(p, F.lit(f" {s} "))
    which = lambda p: F.coalesce(*[F.when(fits(p, *known), F.lit(key)) for key, known in known_sentences().items()])
    return F.filter(F.transform(plain, which), lambda i: i.isNotNull())


def find_rules(ids: Column) -> Column:
    """``(licence, evidence)`` of each rule whose sentences stand in ``ids`` in order, others between them or not."""
    line, rules = F.concat(F.lit(","), F.array_join(ids, ","), F.lit(",")), licence_rules()
    holds = lambda line, found: line.rlike(",(?:.*,)?".join(["", *map(re.escape, found)]) + ",")
    out = []
    for i, (name, kind, found) in enumerate(rules):
        longer = [rule for rule in rules[:i] if set(found) < set(rule[2])]
        rest = line
        for first, *more in [map(re.escape, ids_of) for other, _, ids_of in longer if other != name]:
            # a longer rule's sentences are taken out from the last place where they can begin
            gap = f"(?:,(?!{first},)[^,]+)*?,"
            rest = F.regexp_replace(rest, f",{first}{gap}{gap.join(more)}(?=,)", "")
        fits = holds(rest, found)
        for other, _, ids_of in longer:
            if other == name:
                fits = fits & ~holds(line, ids_of)
        out.append(F.when(fits, F.struct(F.lit(name).alias("licence"), F.lit(kind).alias("evidence"))))
    return F.when(F.size(ids) > 0, F.array_distinct(F.array_compact(F.array(*out)))).otherwise(
        F.expr("cast(array() as array<struct<licence: string, evidence: string>>)")
    )


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``sentence_ids`` and ``licences``; both are empty for a text without any, null or empty."""
    return docs.withColumn("sentence_ids", sentence_ids(F.col(text))).withColumn("licences", find_rules(F.col("sentence_ids")))


def find_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licences it names or quotes and the sentences that show them."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return scan(docs.select("doc_id", "text")).select("doc_id", "licences", "sentence_ids")
