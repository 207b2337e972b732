"""Judges web addresses by rules and, where none fits, by the links between hosts.

Trust flows from allowed hosts along links, and distrust from blocked hosts
against them: a page that links to a blocked host is suspect itself.  Both also pass
between a host and the domain above it, but not on to the domain's other hosts.  Both are
personalised PageRanks over host pairs, computed by joins and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

DAMPING = 0.85
ROUNDS = 12
SAVED_EVERY = 4  # rounds between two saved tables
RAISED = "/"  # never part of a host
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule ``(verdict, host, path)`` that fits, as a struct, or null.
    A rule fits its host and all subdomains if the path begins with its own."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, of, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(of + start).alias("rule"))).otherwise(found)
    return found


def public_suffixes(spark: SparkSession) -> set[str]:
    """The rules of the Public Suffix List that comes with Spark, such as ``co.uk``, ``*.ck`` and ``!www.ck``."""
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.resourceToString("/mozilla/public-suffix-list.txt", jvm.java.nio.charset.StandardCharsets.UTF_8)
    return {line.split()[0] for line in text.splitlines() if line.strip() and not line.startswith("//")}


def _parents(pairs: DataFrame) -> DataFrame:
    """Each host (``a``) and the domain above it (``b``), such as blog.site.org and site.org, where one owner holds both."""
    rules = public_suffixes(pairs.sparkSession)
    owned = F.udf(lambda b: b not in rules and ("*." + b.partition(".")[2] not in rules or "!" + b in rules), "boolean")
    above = lambda host: F.regexp_extract(host, r"^[^.]+\.([^.]+\..+)$", 1).alias("b")
    up = pairs.select(F.col("host").alias("a"), above("host")).where("b <> ''").distinct().where(owned("b"))
    higher = up.select(F.col("b").alias("a"), above("b")).where("b <> ''").distinct().where(owned("b"))
    return up.union(higher).distinct()


def host_scores(links: DataFrame, seeds: DataFrame, parents: DataFrame | None = None) -> DataFrame:
    """``trust`` and ``distrust`` of every host that either reaches.

    ``links``: ``a`` links to ``b``.  ``seeds``: ``host``, ``kind`` (allow or block) and ``share``, its part of the restarts.
    ``parents``: ``b`` is the domain above ``a``.
    """
    links = links.where("a <> b AND a <> '' AND b <> ''").distinct()
    both = (links.withColumn("kind", F.lit("allow"))
            .union(links.select("b", "a", F.lit("block"))))
    if parents is not None:
        # What rises to a domain is held under a name of its own, from which nothing leads down again.
        raised = lambda c: F.concat(F.lit(RAISED), c)
        ties = parents.select(F.col("b").alias("a"), F.col("a").alias("b")).union(parents.select("a", raised("b"))).union(parents.select(raised("a"), raised("b")))
        both = both.union(ties.select("a", "b", F.explode(F.array(F.lit("allow"), F.lit("block")))))
    out = Window.partitionBy("kind", "a")
    edges = stored(both.withColumn("part", DAMPING / F.count(F.lit(1)).over(out)), "hosts")
    seeds = stored(seeds.groupBy("kind", "host").agg(F.sum("share").alias("share")), "hosts")
    restart = seeds.select("kind", "host", (F.col("share") * (1 - DAMPING)).alias("score"))
    scores = seeds.withColumnRenamed("share", "score")
    for i in range(1, ROUNDS + 1):
        sent = (scores.withColumnRenamed("host", "a").join(edges, ["kind", "a"])
                .select("kind", F.col("b").alias("host"), (F.col("score") * F.col("part")).alias("score")))
        scores = sent.union(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % SAVED_EVERY == 0:
            scores = stored(scores, "hosts")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0))
    return scores.groupBy(F.ltrim("host", F.lit(RAISED)).alias("host")).agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]], url: str = "url", html: str = "html",
                row_id: str = "page_id", most_distrust: float = 1.0, least_distrust: float = 0.00001) -> DataFrame:
    """For each page: its id, ``host``, ``path``, the ``rule`` that fits (or null) and a ``verdict``.

    Where no rule fits, the page's host is blocked if its distrust exceeds
    ``most_distrust`` times its trust, both taken relative to the host's size as seeds of
    either kind hold equal weight in all, and also exceeds ``least_distrust`` times
    the average weight of a host with blocked pages, so that a trace does not block a host without trust.  A host that nothing reaches, or an address without a
    host, is allowed.  Repeated rows get the same verdict.
    """
    at = pages.select(F.col(f"`{row_id}`"), F.col(f"`{url}`").alias("_url"), F.col(f"`{html}`").alias("_html"))
    at = at.select(row_id, host_of(F.col("_url")).alias("host"), path_of(F.col("_url")).alias("path"), "_html")
    at = at.withColumn("_rule", match_rule(F.col("host"), F.col("path"), rules))
    by_host = stored(at.where("host <> ''").groupBy("host", F.col("_rule.verdict").alias("kind")).agg(F.count(F.lit(1)).alias("n")), "hosts")
    all_ = Window.partitionBy("kind")
    seeds = by_host.where("kind IS NOT NULL").select("host", "kind", (F.col("n") / F.sum("n").over(all_)).alias("share"))
    linked = at.where("host <> ''").select(F.col("host").alias("a"), F.explode(F.array_distinct(
        F.regexp_extract_all("_html", F.lit(_LINK), F.lit(1)))).alias("b")).select("a", F.translate("b", UPPER, LOWER).alias("b")).distinct()
    scores = host_scores(linked, seeds, _parents(by_host))
    floor = least_distrust / max(1, by_host.where("kind = 'block'").count())
    bad = F.coalesce(F.col("distrust") > F.greatest(F.lit(floor), most_distrust * F.col("trust")), F.lit(False))
    return (at.drop("_html").join(scores, "host", "left")
            .select(row_id, "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))
