"""URL filters whose decisions reach every alias of a page.

Rules name a host suffix and a path prefix; of the rules that fit a URL the
longest decides.  A URL that no rule fits may still be an alias of one that a
rule decides: links between aliases (redirects, and links from a page to its
canonical address) join URLs into components, and a component's decision is
``allow`` if a rule allows one of its members, else ``block`` if a rule blocks
one.  A URL that nothing decides is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.spread import spread_join
from almanac.operators.components import connected_components

# Verdict, host suffix and path prefix of the standing rules.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

# Parts of an address that name no other page: tracking parameters and the usual front hosts.
TRACKING = r"(?:utm_\w+|ref|fbclid|gclid)=[^&]*"
FRONTS = r"^(?:www|m|amp)\."

LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def decide(host: Column, path: Column, rules=RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null.

    Length is that of host and path together; of equally long rules ``allow``
    comes first.
    """
    order = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0]))
    fits = lambda h, p: ((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p))
    found = [F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in order]
    return F.coalesce(*found) if len(found) > 1 else found[0]


def canonical(url: Column) -> Column:
    """The address that variants of a URL share: no scheme, front host, fragment,
    tracking parameters, closing slash or ``.html``."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^{TRACKING}$")), "&")
    page = F.regexp_replace(path(url), r"(?:/|/index\.html?|\.html?)$", "")
    return F.concat(F.regexp_replace(host(url), FRONTS, ""), page, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` segments carried out."""
    up = lambda done: F.when(F.size(done) > 1, F.slice(done, F.lit(1), F.size(done) - 1)).otherwise(done)
    step = lambda done, part: F.when(part == "..", up(done)).when(part == ".", done).otherwise(F.concat(done, F.array(part)))
    parts = F.split(path, "/")
    kept = F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), F.slice(parts, 1, 1), step)
    plain = F.concat(F.array_join(kept, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), plain).otherwise(path)


def resolve(base: Column, target: Column) -> Column:
    """The full address of a link's target on the page ``base``; null for an empty
    target, one that is no web page (``mailto:``), or a relative one without a full base."""
    part = lambda full, pattern: F.regexp_extract(full, pattern, 1)
    tidy = lambda full: F.concat(
        part(full, "^([^:/?#]+://[^/?#]*)"), _once(path(full), _without_dots), part(full, r"(?s)^[^?#]*(.*)$")
    )
    return _once(_joined(base, target), tidy)


def _joined(base: Column, target: Column) -> Column:
    scheme, site = F.regexp_extract(base, "^([^:/?#]+:)//", 1), F.regexp_extract(base, "^([^:/?#]+://[^/?#]*)", 1)
    file, folder = F.concat(site, path(base)), F.concat(site, F.regexp_extract(path(base), "(?s)^(.*/)", 1))
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (site == ""), None)
        .when(F.startswith(target, F.lit("//")), F.concat(scheme, target))
        .when(F.startswith(target, F.lit("/")), F.concat(site, target))
        .when(F.startswith(target, F.lit("?")), F.concat(file, target))
        .when(F.startswith(target, F.lit("#")), base)
        .otherwise(F.concat(F.when(folder == site, F.concat(site, F.lit("/"))).otherwise(folder), target))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Links ``a, b`` between aliases: a URL and its canonical form, and the
    canonical forms of the targets of a page's canonical link and refresh, where
    it has them.  ``target`` is such a target's full address, null for the URL's own form.
    """
    url, html = F.col("url"), F.coalesce("html", F.lit(""))
    base = F.coalesce(resolve(url, F.regexp_extract(html, BASE, 1)), url)
    found = F.filter(F.array(F.regexp_extract(html, LINK, 1), F.regexp_extract(html, REFRESH, 1)), lambda t: t != "")
    # most pages have no such link, and then their base is not looked for
    targets = F.when(F.size(found) > 0, _once(base, lambda base: F.transform(found, lambda t: resolve(base, t))))
    ends = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.array_compact(targets), F.array().cast("array<string>")))
    links = pages.where(url.isNotNull()).select(url.alias("a"), F.explode(ends).alias("target"))
    # an address without a host has no other form
    return links.select("a", canonical(F.coalesce("target", "a")).alias("b"), "target").where("b <> ''")


def filter_urls(pages: DataFrame, links: DataFrame, rules=RULES, id_col: str = "page_id") -> DataFrame:
    """One row per row of ``pages``: id, ``host, path, rule, verdict`` and ``decided_by``.

    ``links`` has the aliases, ``a`` and ``b``; the rules judge both, whether they are
    rows of ``pages`` or not.  Where ``b`` is a shortened form, the column ``target``
    may hold the full address to judge.  ``decided_by`` is ``rule``,
    ``alias`` or ``default``.  A null URL, or one without ``://``, has an empty
    host and path and is allowed unless an alias decides.  Repeated rows are each returned.
    """
    judged = pages.select(
        F.col(id_col), "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")
    ).withColumn("own", decide(F.col("host"), F.col("path"), rules))
    members = connected_components(links)
    ruling = lambda url: decide(host(url), path(url), rules).getField("verdict").alias("verdict")
    # a shortened form has no scheme, but its query may hold another page's address
    ruled = members.where(F.col("node").rlike("^[^/?#]*://")).select("component", ruling(F.col("node")))
    # allow sorts before block, so the smallest verdict is the one that takes precedence
    if "target" in links.columns:
        aimed = links.where("target is not null").select(F.col("b").alias("node"), ruling(F.col("target")))
        aimed = aimed.where("verdict is not null").groupBy("node").agg(F.min("verdict").alias("verdict"))
        ruled = ruled.union(members.join(aimed, "node").select("component", "verdict"))
    decided = ruled.where("verdict is not null").groupBy("component").agg(F.min("verdict").alias("alias_verdict"))
    aliases = members.join(decided, "component").select(F.col("node").alias("url"), "alias_verdict")
    out = spread_join(judged, aliases, ["url"], F.col(id_col))
    verdict = F.coalesce("own.verdict", "alias_verdict", F.lit("allow"))
    by = F.when(F.col("own").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias").otherwise("default")
    return out.select(id_col, "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"), by.alias("decided_by"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL by the standing rules and by its aliases."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return filter_urls(pages, page_links(pages))
