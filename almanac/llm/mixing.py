"""Mixing sources to target weights by hierarchical budgeting.

Documents are the leaves' contents of a tree such as domain, language, source.
A budget of tokens flows down the tree: each node shares its budget among its
children by their weights.  A child that cannot use its share, because its
documents are too few even when repeated, takes what it can; the rest goes to
its siblings by weight, and only what all of them cannot use is left to the
siblings of their parent.  A map from source to domain can be given; without one,
sources that hold more than a tenth of all tokens are the domain ``bulk`` and all
others ``curated``.

A leaf fills its budget from epochs.  An epoch is all its documents in a
seeded order of their ids; whole epochs come first, then the shortest prefix of
the next one that holds the tokens still missing.  The prefix is found from
sums over slices of the order, then over slices of the one in which it ends, so
no task sorts a source, and it is stated as a threshold, so the texts themselves
are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.joins import broadcast_if_small
from almanac.session import ensure_checkpoint_dir

LEVELS = ("domain", "lang", "source")
SLICE_BITS = (12, 24)  # leading bits of the order's hash, coarse to fine
BULK_SHARE = 0.1

# Standing weights; children not named here weigh 1.
WEIGHTS = {"domain": {"bulk": 0.4, "curated": 0.6}, "lang": {"en": 6.0, "de": 1.5, "fr": 1.5, "es": 1.0}}


def count_tokens(text: Column) -> Column:
    """White-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    named = [F.when(F.col(level) == value, F.lit(float(w))) for value, w in weights.get(level, {}).items()]
    return F.coalesce(*named, F.lit(1.0))


def share_budget(leaves: DataFrame, budget: float, weights: dict[str, dict[str, float]], levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """``leaves`` (one row a leaf, with ``capacity`` in tokens) plus its ``budget``.

    Among siblings with weight w and capacity c each gets min(c, w * x), with one
    x for all that spends the parent's budget.  Sorted by c / w, those that fall
    short come first, so x is the largest of the values that assume that all
    before a sibling fall short.
    """
    above = leaves.select(*levels, "capacity", F.lit(float(budget)).alias("budget"))
    for depth, level in enumerate(levels, 1):
        parent, node = [F.lit("root"), *levels[: depth - 1]], list(levels[:depth])
        nodes = above.groupBy(*node).agg(F.sum("capacity").alias("_c"), F.first("budget").alias("_b")).withColumn("_w", _weight(level, weights))
        siblings = Window.partitionBy(*parent)
        order = siblings.orderBy(F.col("_c") / F.col("_w"), level)
        short = F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, -1))
        weight = F.sum("_w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        nodes = nodes.withColumn("_x", (F.col("_b") - F.coalesce(short, F.lit(0.0))) / weight)
        share = F.least(F.col("_c"), F.col("_w") * F.max("_x").over(siblings))
        nodes = nodes.select(*[F.col(n).alias(f"_{n}") for n in node], share.alias("_share"))
        same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in node]
        above = above.join(nodes, same).select(*levels, "capacity", F.col("_share").alias("budget"))
    return above


def _order(seed: int, epoch: Column, id_col: str) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col(id_col))


def plan_epochs(
    docs: DataFrame, weights=WEIGHTS, budget_share: float = 1.0, max_epochs: int = 4, seed: int = 17, levels: tuple[str, ...] = LEVELS, id_col: str = "doc_id"
) -> DataFrame:
    """One row a leaf: its ``tokens``, ``budget``, whole ``epochs`` and the last
    place in order, ``cut``, that the next epoch is taken up to (null: not at all).

    ``docs`` has the ``levels``, an id and ``tokens``.  The budget is ``budget_share``
    of all tokens.  A null level is a node of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(*levels, F.col(id_col), "tokens").checkpoint()
    leaves = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    sized = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    shares = share_budget(sized, total * budget_share, weights, levels)
    tokens = F.col("capacity") / max_epochs
    # a share short of whole epochs by rounding only counts as whole
    whole = F.when(tokens > 0, F.floor(F.col("budget") / tokens + 1e-9)).otherwise(0)
    plan = shares.select(
        *[F.col(n).alias(f"_{n}") for n in levels], tokens.cast("long").alias("_tokens"), "budget", whole.cast("int").alias("epochs")
    ).withColumn("missing", F.ceil(F.col("budget") - F.col("epochs") * F.col("_tokens") - 1e-6)).checkpoint()
    same = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in levels]

    leaf = [f"_{n}" for n in levels]
    place = F.struct(_order(seed, F.col("epochs") + 1, id_col).alias("hash"), F.col(id_col).alias("id"))
    inside = rows.join(broadcast_if_small(plan.where("missing > 0")), same).select(*leaf, "missing", "tokens", place.alias("place"), F.lit(0).cast("long").alias("before"))
    ends = [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in leaf]
    for bits in SLICE_BITS:
        sliced = inside.withColumn("slice", F.shiftright("place.hash", 64 - bits))
        slices = sliced.groupBy(*leaf, "missing", "before", "slice").agg(F.sum("tokens").alias("in_slice"))
        before = F.col("before") + F.sum("in_slice").over(Window.partitionBy(*leaf).orderBy("slice")) - F.col("in_slice")
        last = slices.withColumn("upto", before).where("upto < missing and upto + in_slice >= missing")
        last = last.select(*[F.col(n).alias(f"_{n}") for n in leaf], F.col("slice").alias("_slice"), "upto")
        # only the slice in which the prefix ends is looked at further, in the end row by row
        inside = sliced.join(broadcast_if_small(last), [*ends, F.col("slice") == F.col("_slice")])
        inside = inside.select(*leaf, "missing", "tokens", "place", F.col("upto").alias("before"))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    cuts = inside.select(*leaf, "missing", "place", upto.alias("upto")).where("upto >= missing").groupBy(*leaf).agg(F.min("place").alias("cut"))
    cuts = cuts.select(*[F.col(n).alias(f"_{n}") for n in leaf], "cut")
    return plan.join(cuts, ends, "left").select(*[F.col(f"_{n}").alias(n) for n in levels], F.col("_tokens").alias("tokens"), "budget", "epochs", "cut").checkpoint()


def take_epochs(docs: DataFrame, plan: DataFrame, seed: int = 17, levels: tuple[str, ...] = LEVELS, id_col: str = "doc_id") -> DataFrame:
    """``docs``, each row as often as the plan takes it, plus ``epoch`` from 1.

    Rows that repeat an id have the same place and are taken together.
    """
    leaf = plan.select(*[F.col(n).alias(f"_{n}") for n in levels], F.col("epochs").alias("_epochs"), F.col("cut").alias("_cut"))
    place = F.struct(_order(seed, F.col("_epochs") + 1, id_col).alias("hash"), F.col(id_col).alias("id"))
    times = F.col("_epochs") + F.when(place <= F.col("_cut"), 1).otherwise(0)
    taken = docs.join(broadcast_if_small(leaf), [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in levels]).withColumn("_times", times)
    return taken.where("_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*docs.columns, "epoch")


def domains_by_size(counted: DataFrame, share: float = BULK_SHARE) -> DataFrame:
    """``source, domain`` of sources with ``tokens``: ``bulk`` for those with more than ``share`` of all."""
    sources = counted.groupBy("source").agg(F.sum("tokens").alias("_tokens"))
    total = counted.agg(F.sum("tokens")).first()[0] or 0
    return sources.select("source", F.when(F.col("_tokens") > share * total, "bulk").otherwise("curated").alias("domain"))


def with_domain(rows: DataFrame, domains: DataFrame) -> DataFrame:
    """``rows`` with the ``domain`` of their source; sources that aren't listed are ``curated``."""
    listed = domains.select(F.col("source").alias("_source"), F.col("domain").alias("_domain"))
    met = rows.join(broadcast_if_small(listed), F.col("source").eqNullSafe(F.col("_source")), "left")
    return met.select(*rows.columns, F.coalesce("_domain", F.lit("curated")).alias("domain"))


def _planned(docs: DataFrame, domains: DataFrame | None, text: str, options: dict) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's place and tokens, the map to domains, and the plan."""
    ensure_checkpoint_dir(docs.sparkSession)
    counted = docs.select("doc_id", "lang", "source", count_tokens(F.col(text)).alias("tokens")).checkpoint()
    domains = domains_by_size(counted).checkpoint() if domains is None else domains
    tree = with_domain(counted, domains)
    return tree, domains, plan_epochs(tree, **options)


def mix(docs: DataFrame, domains: DataFrame | None = None, text: str = "text", **options) -> DataFrame:
    """``docs`` mixed to the standing weights, with the columns they had, whatever these are called.

    ``domains`` has a row for each ``source`` with its ``domain``.  Documents
    that are taken several times are so many rows.
    """
    _, domains, plan = _planned(docs, domains, text, options)
    rows = with_domain(docs.select(F.struct("*").alias("_row"), "doc_id", "lang", "source"), domains)
    return take_epochs(rows, plan).select("_row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document taken for the mix, once an epoch, with its place in the tree and its tokens."""
    tree, _, plan = _planned(spark.read.parquet(f"{root}/documents.parquet"), None, "text", {})
    return take_epochs(tree.select("doc_id", *LEVELS, "tokens"), plan)
