"""Merkle manifest of a dataset: one root digest, and for each row the proof that it belongs to it.

The rows of a group (a source, say) stand in the order of their ids and form a tree: every
run of ``fanout`` neighbours gets one digest, and so on up to one for the group.  The
groups' digests form a tree of the same kind.  A level is one aggregation: conditional
aggregates spread the children of each parent into columns, one for each place in the run.
All columns hashed together are the parent; all but a child's own are its siblings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

#: Steps from a leaf to the root: at each, the joined digests of the siblings to the left and to the right.
PROOF = "array<struct<before: binary, after: binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, ``:`` and itself, a null as ``-``."""
    text = [c.cast("string") for c in columns]
    part = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*part), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _numbered(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Nodes with their place ``at`` in their ``group`` (from 0) and its size ``n``.

    Ranges of one order over all groups are numbered apart, so a large group is
    spread over many tasks; only one row for each group and range is put together."""
    keys = [F.col("group"), *order]
    ranged = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id())
    ranged = stored(ranged, "manifest").withColumn("_range", F.shiftright("_at", 33))
    group = Window.partitionBy("group")
    before = F.sum("_n").over(group.orderBy("_range")) - F.col("_n")
    runs = (ranged.groupBy("group", "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
            .select(F.col("group").alias("_g"), F.col("_range").alias("_r"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("n")))
    return (ranged.join(runs, F.col("group").eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")))
            .withColumn("at", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_g", "_r", "_shift"))


def _tree(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """The pivoted parents of every level, leaves first, and the groups that are one node before each level.

    ``nodes``: ``group``, ``at``, ``n``, ``digest``, and ``leaf`` with what the leaves carry."""
    levels, whole = [], [nodes.where("n = 1")]
    size = nodes.agg(F.max("n")).first()[0] or 0
    while size > 1:
        carried = ["digest", *(["leaf"] if "leaf" in nodes.columns else [])]
        child = lambda i: F.max(F.when(F.pmod("at", F.lit(fanout)) == i, F.struct(*carried)))
        parents = stored(nodes.where("n > 1").groupBy("group", "n", F.expr(f"at div {fanout} AS at"))
                         .agg(*[child(i).alias(f"c{i}") for i in range(fanout)]), "manifest")
        joined = F.concat(*[F.coalesce(_hex(F.col(f"c{i}.digest")), F.lit("")) for i in range(fanout)])
        nodes = parents.select("group", "at", F.expr(f"(n + {fanout - 1}) div {fanout} AS n"), F.unhex(F.sha2(joined, 256)).alias("digest"))
        levels.append(parents)
        whole.append(nodes.where("n = 1"))
        size = -(-size // fanout)
    return levels, whole


def _proofs(levels: list[DataFrame], whole: list[DataFrame], outer: DataFrame | None, fanout: int) -> DataFrame:
    """Every leaf's ``proof`` and the digest ``top`` of its group; ``outer`` has the steps above each group."""
    def started(nodes: DataFrame) -> DataFrame:
        nodes = nodes.withColumn("top", F.col("digest"))
        if outer is None:
            return nodes.withColumn("proof", F.array().cast(PROOF))
        return nodes.join(outer, F.col("group").eqNullSafe(F.col("_group"))).drop("_group")

    def siblings(i: int) -> Column:
        side = lambda some: F.concat(F.lit(b""), *[F.coalesce(F.col(f"c{j}.digest"), F.lit(b"")) for j in some])
        return F.struct(side(range(i)).alias("before"), side(range(i + 1, fanout)).alias("after"))

    above = None
    for parents, tops in zip(reversed(levels), reversed(whole[1:])):
        tops = started(tops).select("group", "at", "top", "proof")
        above = tops if above is None else above.select(tops.columns).unionAll(tops)
        children = F.array(*[F.when(F.col(f"c{i}").isNotNull(), F.struct(F.lit(i).alias("slot"), F.col(f"c{i}").alias("node"), siblings(i).alias("step")))
                             for i in range(fanout)])
        met = above.select(F.col("group").alias("_group"), F.col("at").alias("_at"), "top", "proof").join(
            parents, F.col("group").eqNullSafe(F.col("_group")) & (F.col("at") == F.col("_at")))
        above = (met.select("group", "at", "top", "proof", F.explode(F.filter(children, lambda c: c.isNotNull())).alias("c"))
                 .select("group", (F.col("at") * fanout + F.col("c.slot")).alias("at"), "top", F.concat(F.array("c.step"), "proof").alias("proof"), "c.node.*"))
    alone = started(whole[0])
    return alone if above is None else above.unionAll(alone.select(above.columns))


def build_manifest(table: DataFrame, columns: list[str], row_id: str = "doc_id", group: str = "source", fanout: int = 3) -> DataFrame:
    """Manifest of ``table``: for each row its id, the digests ``leaf`` (of ``columns``),
    ``subroot`` (of its group) and ``root`` (of the dataset) in lowercase hex, and its ``proof``.

    Within a group, rows stand by id (nulls first), and rows that repeat an id by their
    digest; a null group is one of its own and comes first.  An empty table has an empty manifest.
    """
    named = lambda c: F.col(f"`{c}`")
    leaves = table.select(named(group).alias("group"), F.struct(named(row_id).alias("id")).alias("leaf"), F.unhex(row_digest(*map(named, columns))).alias("digest"))
    levels, whole = _tree(_numbered(leaves, [F.col("leaf.id"), F.col("digest")]), fanout)
    tops = reduce(DataFrame.unionAll, [x.select("group", "digest") for x in whole])
    tops = tops.select(F.lit(0).alias("group"), F.struct(F.col("group").alias("id")).alias("leaf"), "digest")
    upper = _proofs(*_tree(_numbered(tops, [F.col("leaf.id")]), fanout), None, fanout)
    outer = stored(upper.select(F.col("leaf.id").alias("_group"), "proof", F.col("top").alias("root")), "manifest")
    root = outer.select(_hex(F.col("root"))).first()
    found = _proofs(levels, whole, outer.drop("root"), fanout)
    return found.select(F.col("leaf.id").alias(row_id), _hex(F.col("digest")).alias("leaf"), _hex(F.col("top")).alias("subroot"),
                        F.lit(root[0] if root else None).cast("string").alias("root"), "proof")


def verify(table: DataFrame, manifest: DataFrame, columns: list[str], row_id: str = "doc_id") -> DataFrame:
    """The manifest's row for each row of ``table``, with ``folded_root``, the root that follows from the
    row as it now is, and ``verified``: whether that is the manifest's.

    Rows are matched by id, a null id too.  A row that the manifest lacks is not verified.  Where rows
    repeat an id, the manifest's first of them counts, so only equal ones can be verified.
    """
    named = F.col(f"`{row_id}`")
    now = table.select(named.alias("_id"), row_digest(*[F.col(f"`{c}`") for c in columns]).alias("_now"))
    first = manifest.groupBy(row_id).agg(F.min_by(F.struct("leaf", "subroot", "root", "proof"), "leaf").alias("_m"))
    folded = F.aggregate("proof", F.col("_now"), lambda digest, step: F.sha2(F.concat(_hex(step["before"]), digest, _hex(step["after"])), 256))
    return (now.join(first, F.col("_id").eqNullSafe(named), "left").select(F.col("_id").alias(row_id), "_m.*", "_now")
            .withColumn("folded_root", folded).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("_now"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings' digests in a proof, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), ""), 256)
