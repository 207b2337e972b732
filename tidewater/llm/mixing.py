"""Draws a training mixture from a tree of sources by target weights.

The token budget flows down the tree (say domain, language, source).  Each
node shares its budget among its children by weight; a child that cannot use
its share, because its texts run out after ``max_epochs`` passes, leaves the
rest to its siblings, and only what a whole branch cannot use goes back to the
branch's own siblings.  Each leaf then takes whole passes over its documents
and, for what is left, the start of one more pass in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

BUCKET_BITS = 12  # a leaf's random order is summed up in this many buckets (as a power of two)
BROADCAST_LEAVES = 100_000
_JOIN = "\u0001"


def word_count(text: Column) -> Column:
    """Number of space-separated words; 0 for null or blank text."""
    words = F.array_remove(F.split(F.translate(text, "\n\t\r", "   "), " "), "")
    return F.when(text.isNull(), 0).otherwise(F.size(words)).cast("long")


def _levels(levels: list[str]) -> list[Column]:
    return [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("(none)")).alias(f"_l{i}") for i, c in enumerate(levels)]


def _draw(row_id: str, seed: int, epoch: Column) -> Column:
    """A document's place in the random order of one pass, from 0 to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.col(f"`{row_id}`"), F.lit(seed), epoch), 1)


def _share(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``_budget`` among the nodes of each parent by ``_weight``, none above its ``_cap``."""
    family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    by_need = family.orderBy(F.col("_cap") / F.col("_weight"), *[c for c in nodes.columns if c.startswith("_l")])
    before = F.coalesce(F.sum("_cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ahead = F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    # Tokens for each unit of weight once the neediest are full: the highest such level holds for all.
    return (nodes.withColumn("_level", (F.col("_budget") - before) / ahead)
            .withColumn("_level", F.max("_level").over(family))
            .withColumn("_budget", F.greatest(F.lit(0.0), F.least("_cap", F.col("_level") * F.col("_weight"))))
            .drop("_level"))


def leaf_budgets(leaves: DataFrame, depth: int, weights: dict[tuple[str, ...], float],
                 total: float, max_epochs: int) -> DataFrame:
    """Budget of every leaf; ``leaves`` has ``_l0``... and ``_tokens``."""
    names = [f"_l{i}" for i in range(depth)]
    given = [F.lit(x) for path, w in weights.items() for x in (_JOIN.join(path), float(w))]
    leaves = leaves.withColumn("_cap", F.col("_tokens") * F.lit(float(max_epochs)))
    for i in range(depth):  # a node of weight 0 takes nothing, whatever it holds
        path = F.concat_ws(_JOIN, *names[:i + 1])
        weight = F.coalesce(F.create_map(*given)[path], F.lit(1.0)) if given else F.lit(1.0)
        leaves = leaves.withColumn(f"_w{i}", F.when(weight > 0, weight).otherwise(1.0)).withColumn(
            "_cap", F.when(weight > 0, F.col("_cap")).otherwise(0.0))
    nodes = None
    for i in range(depth):
        level = leaves.groupBy(*names[:i + 1]).agg(F.sum("_cap").alias("_cap"), F.first(f"_w{i}").alias("_weight"))
        level = level.join(nodes, names[:i]) if i else level.withColumn("_budget", F.lit(float(total)))
        nodes = _share(level, names[:i]).select(*names[:i + 1], "_budget")
    return leaves.select(*names, "_tokens").join(nodes, names)


def mix_sources(docs: DataFrame, levels: list[str], tokens: Column, row_id: str = "doc_id",
                weights: dict[tuple[str, ...], float] | None = None, total: int | None = None,
                share: float = 1.0, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """Rows of ``docs`` drawn to the target weights, with the pass they belong to as ``epoch`` (from 1).

    ``levels``: the tree's columns, from the root down; null is a value of its
    own.  ``weights``: by path, such as ``("web", "en")``; 1 where none is
    given, 0 to leave a branch out.  ``tokens``: length of a row's text.
    ``total``: tokens to draw, by default ``share`` of all there are.  A leaf
    never exceeds its budget, and misses it by less than its next document.
    A leaf without tokens gives no rows.  Rows that share an id are drawn
    together.  The same rows and ``seed`` always give the same mixture.
    """
    # Under names of their own, the columns cannot clash with those added here.
    kept = [c for c in docs.columns if c != "epoch"]
    plain = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    docs = docs.select("*", tokens).toDF(*plain.values(), "tokens")
    levels, row_id, tokens = [plain[c] for c in levels], plain[row_id], F.col("tokens")
    names = [f"_l{i}" for i in range(len(levels))]
    slim = stored(docs.select(*_levels(levels), F.col(f"`{row_id}`"), F.coalesce(tokens, F.lit(0)).cast("long").alias("_n")), "mixing")
    leaves = slim.groupBy(*names).agg(F.sum("_n").alias("_tokens"))
    wanted = total if total is not None else share * (leaves.agg(F.sum("_tokens")).first()[0] or 0)
    leaves = stored(
        leaf_budgets(leaves, len(levels), weights or {}, wanted, max_epochs).where("_tokens > 0")
        .withColumn("_full", F.floor(F.col("_budget") / F.col("_tokens") + F.lit(1e-9)))
        .withColumn("_rest", F.col("_budget") - F.col("_full") * F.col("_tokens")), "mixing")
    few = leaves.count() <= BROADCAST_LEAVES
    small = F.broadcast if few else (lambda df: df)

    # Where each leaf's last, partial pass ends: first among buckets of its
    # random order, then within the one bucket where the budget runs out.
    drawn = (slim.join(small(leaves.select(*names, "_full", "_rest")), names)
             .withColumn("_draw", _draw(row_id, seed, F.col("_full") + 1))
             .withColumn("_bucket", F.shiftright("_draw", 63 - BUCKET_BITS)))
    leaf = Window.partitionBy(*names)
    buckets = (drawn.groupBy(*names, "_bucket").agg(F.sum("_n").alias("_sum"), F.first("_rest").alias("_rest"))
               .withColumn("_upto", F.sum("_sum").over(leaf.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))))
    last = (buckets.where(F.col("_upto") > F.col("_rest")).groupBy(*names)
            .agg(F.min(F.struct("_bucket", (F.col("_upto") - F.col("_sum")).alias("_before"))).alias("_b"))
            .select(*names, "_b.*"))
    within = (drawn.join(small(last), [*names, "_bucket"])
              .withColumn("_upto", F.col("_before") + F.sum("_n").over(leaf.orderBy("_draw")))
              .groupBy(*names).agg(F.max(F.when(F.col("_upto") <= F.col("_rest"), F.col("_draw"))).alias("_cut")))
    ends = (leaves.select(*names, "_full").join(last.select(*names, "_bucket"), names, "left").join(within, names, "left")
            .withColumn("_cut", F.coalesce("_cut", F.shiftleft(F.col("_bucket"), 63 - BUCKET_BITS) - 1, F.lit(2**63 - 1)))
            .drop("_bucket"))
    ends = stored(ends, "mixing")

    columns = [F.col(plain[c]).alias(c) for c in kept]
    return (docs.select("*", *_levels(levels)).join(small(ends), names)
            .withColumn("_times", F.col("_full") + (_draw(row_id, seed, F.col("_full") + 1) <= F.col("_cut")).cast("int"))
            .where("_times > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))).alias("epoch")))
