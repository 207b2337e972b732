"""Links documents whose word shingles overlap, exactly, and groups them.

The sets of shingles form a metric space under the Jaccard distance.

1. *Pivots* are the sets of a single shingle.  A document is nearest to the
   pivots it holds, and ties go to the rarest.  Two documents within the
   threshold need not have the same nearest pivot, so each is copied to the
   regions of as many further pivots as the triangle inequality leaves open:
   for a similarity of 0.9, a tenth of its shingles.  In the region of the
   rarest pivot that both hold, all rarer shingles of either set them apart;
   where these are too many, the two are not compared.
2. Within a region documents act as pivots in turn: one is compared with all
   others, then four more, and so on, until every pair that is not yet known
   to be connected has been decided.  Copies of one text are settled
   by the first comparison, so their number is not squared.
3. This runs twice: on short signatures that bound the distance from below,
   and then, for the few documents left, on the whole sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.passages import NO_ID, sorted_groups
from tidewater.llm.store import stored
from tidewater.llm.textbytes import LOWER, frees_memory, mix, prefix_hashes, slices, span_hashes, words

COUNTERS = 1 << 20  # for how common shingles are; sharing a counter only costs time
CHUNKS = 16
SIGNATURE_BITS = 1024  # at least; a large set has about one bit for each shingle
SKETCH = [f"s{i}" for i in range(8)]  # the signature folded to 512 bits, carried by every member of a region
SPREAD = 16


def _fold(hashes: list[np.ndarray]) -> np.ndarray:
    out = np.full(len(hashes[0]), len(hashes), np.uint64)
    for h in hashes:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + h)
    return out


def _signatures(found: np.ndarray, row: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row ``width`` bits (a power of two), packed, that tell whether an odd number of
    its fingerprints fall on them; and the byte offsets of the rows."""
    ends = np.concatenate([[0], np.cumsum(width)])
    at = ends[row] + (found & (width[row] - 1).astype(np.uint64)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=ends[-1]) & 1).astype(np.uint8)), ends // 8


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words as fingerprints, by row and then value, and each row's number of them.
    A row with fewer words has them all as its one shingle."""
    data = LOWER[data]
    start, end, row = words(data, offsets)
    word = span_hashes(prefix_hashes(data), start, end)
    last = max(0, len(word) - size + 1)
    whole = row[:last] == row[size - 1:]
    found = [_fold([word[i:i + last][whole] for i in range(size)])]
    rows = [row[:last][whole]]
    count = np.bincount(row, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        found.append(_fold([word[first[short] + i] for i in range(n)]))
        rows.append(short)
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((found, rows))
    found, rows = found[order], rows[order]
    new = np.append(True, (found[1:] != found[:-1]) | (rows[1:] != rows[:-1]))[:len(found)]
    return found[new], np.bincount(rows[new], minlength=len(offsets) - 1)


def _enough(both: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (a + b - both)


def _same_enough_signatures(a, b, n_a, n_b, percent):
    """Whether the sets may be linked: each bit that differs stands for a shingle that only one has."""
    def bits_apart(x: bytes, y: bytes) -> int:
        size = min(len(x), len(y)) // 8  # the longer one is folded to the length of the other
        x, y = (np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, size)) for s in (x, y))
        return int(np.bitwise_count(x ^ y).sum())

    apart = np.array([bits_apart(x, y) for x, y in zip(a, b)], np.int64)
    return _enough((n_a + n_b - apart) // 2, n_a, n_b, percent)


def _same_enough_sets(a, b, n_a, n_b, percent):
    both = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in zip(a, b)]
    return _enough(np.array(both, np.int64), n_a, n_b, percent)


def _may_link(percent: int) -> str:
    """Condition on two members of a region.  Their sketches differ in at most as many bits
    as their sets do in shingles, and in the first region that they share none has a shingle
    ``before`` it that the other has too.  So it only rules out pairs that cannot be linked."""
    apart = " + ".join(f"bit_count({b}_a ^ {b}_b)" for b in SKETCH)
    return (f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) AND "
            f"{100 + percent} * coalesce(before_a + before_b, 0) <= {100 - percent} * (n_a + n_b) AND "
            f"{100 + percent} * (n_a + n_b - ({apart})) >= {2 * percent} * (n_a + n_b)")


def _with_facts(pairs: DataFrame, facts: DataFrame) -> DataFrame:
    """``fact_a`` and ``fact_b`` beside each pair.  Only the facts that the pairs name are moved; those
    of a document with many partners go to up to ``SPREAD`` places."""
    pairs = pairs.withColumn("place", F.pmod(F.xxhash64("_id_b"), F.lit(SPREAD)))
    wanted = pairs.select("_id_a", "place").distinct()
    fact = lambda s: facts.select(F.col("_id").alias(f"_id_{s}"), F.col("fact").alias(f"fact_{s}"))
    return pairs.join(fact("b"), "_id_b").join(wanted.join(fact("a"), "_id_a"), ["_id_a", "place"])


def _join_regions(members: DataFrame, facts: DataFrame, test: Callable, percent: int) -> DataFrame:
    """Smallest document ``comp`` that each document of a region is connected
    with, by pairs that pass ``test`` on their ``fact``.  ``members``: region, ``_id``, ``n``, the sketch
    and ``before``, the number of its shingles that are rarer than the region's (null: not known)."""
    # First the documents found in the most regions: an original comes before its edited copies.
    order = Window.partitionBy("region").orderBy(F.desc("regions"), "_id")
    members = members.join(members.groupBy("_id").agg(F.count(F.lit(1)).alias("regions")), "_id")
    members = members.withColumn("rank", F.row_number().over(order) - 1).withColumn("comp", F.col("_id"))
    members = stored(members.drop("regions"), "regions")
    comps = members.select("_id", "comp").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                a, b = (batch.column(c).to_pylist() for c in ("fact_a", "fact_b"))
                n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                linked = pa.array(test(a, b, n_a, n_b, percent))
                yield batch.select(["comp_a", "comp_b"]).filter(linked)

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("region", *[F.col(c).alias(f"{c}_{name}") for c in ("_id", "n", "comp", "rank", "before", *SKETCH)])

    done, more = 0, 1
    while not members.isEmpty():
        pivots = members.where(F.col("rank").between(done, done + more - 1))
        near = F.expr(f"rank_a < rank_b AND comp_a <> comp_b AND {_may_link(percent)}")
        a, b = side(pivots, "a"), side(members, "b")
        pairs = stored(a.join(b, (a.region == b.region) & near).select("_id_a", "_id_b", "n_a", "n_b", "comp_a", "comp_b").distinct(), "pairs")
        links = stored(_with_facts(pairs, facts).select("fact_a", "fact_b", "n_a", "n_b", "comp_a", "comp_b")
                       .mapInArrow(compare, "comp_a long, comp_b long").distinct().toDF("a", "b"), "links")
        if not links.isEmpty():
            lower = connected_components(links).toDF("comp", "_lower")
            renew = lambda rows: rows.join(lower, "comp", "left").withColumn("comp", F.coalesce("_lower", "comp")).drop("_lower")
            comps = stored(renew(comps).select("_id", "comp"), "links")
            members = renew(members)
        done, more = done + more, more * 4
        # Regions whose documents are all connected, or have all been pivots, are closed.
        open_ = (members.groupBy("region").agg(F.min("comp").alias("x"), F.max("comp").alias("y"), F.max("rank").alias("z"))
                 .where(f"x < y AND z > {done}").select("region"))
        members = stored(members.join(open_, "region", "left_semi"), "regions")
    return comps


def group_similar(docs: DataFrame, text: str = "text", row_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links; two are linked when the shingles
    they share are at least ``percent`` percent of all that either has.

    Shingles are ``size`` words in a row, split at ASCII white space, with A-Z
    lower-cased.  Returns for each row its id, ``n_shingles`` and ``component_id``,
    the smallest id in its group.  A null or blank text has no shingles and is linked
    with nothing.  Rows that share an id (or have none) are one document with the links of each.
    """
    rows = docs.select(F.coalesce(F.col(f"`{row_id}`").cast("long"), F.lit(NO_ID)).alias("_id"), F.col(f"`{text}`").alias("_text"))
    spark = docs.sparkSession

    def each_slice(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in slices(batch.column(1)):
                found, count = shingle_sets(data, offsets, size)
                yield ids[first:first + len(count)], found, count

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, count in each_slice(batches):
            row = np.repeat(np.arange(len(count)), count)
            ends = np.concatenate([[0], np.cumsum(count)])
            total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)]) for x in (found, mix(found))]
            width = 2 ** np.ceil(np.log2(np.maximum(count, SIGNATURE_BITS))).astype(np.int64)
            packed, at = _signatures(found, row, width)
            sketch = _signatures(found, row, np.full(len(count), 64 * len(SKETCH)))[0].view(np.int64).reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(count), *(pa.array((t[ends[1:]] - t[ends[:-1]]).view(np.int64)) for t in total),
                *map(pa.array, sketch.T.copy()), pa.array([packed[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())], ["_id", "n", "f1", "f2", *SKETCH, "fact"])

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for _, found, _ in each_slice(batches):
            counts += np.bincount((found % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, CHUNKS)])], ["chunk", "counts"])

    def add_up(key, table):
        total = sum(np.frombuffer(c.as_py(), np.int32).astype(np.int64) for c in table.column("counts"))
        return pa.table({"chunk": [key[0].as_py()], "counts": [total.tobytes()]}, pa.schema([("chunk", pa.int32()), ("counts", pa.binary())]))

    summed = rows.mapInArrow(frees_memory(count_all), "chunk int, counts binary").groupBy("chunk").applyInArrow(add_up, "chunk int, counts binary")
    common = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(summed.collect(), key=lambda r: r.chunk)] or [np.zeros(COUNTERS, np.int64)])
    common = spark.sparkContext.broadcast(common)  # 8 MB, whatever the size of the corpus

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, count in each_slice(batches):
            row = np.repeat(np.arange(len(count)), count)
            found_in = found[np.lexsort((found, common.value[(found % np.uint64(COUNTERS)).astype(np.int64)], row))]
            open_ = count - -(-count * percent // 100) + 1
            first = np.cumsum(count) - count
            before = np.arange(len(found)) - first[row]
            near = before < open_[row]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found))])
            content = (total[first + count] - total[first]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                found_in[near].view(np.int64), content[row[near]], ids[row[near]], before[near].astype(np.int32))], ["region", "f2", "_id", "before"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One member for each different set, from regions that have several (or may go on in the next partition).
        Regions are named by their members, so that those with the same ones become one."""
        held, opening = None, True

        def members(region, content, ids, before, edge):
            same = region[1:] == region[:-1]
            first = np.append(True, ~(same & (content[1:] == content[:-1])))
            starts = np.flatnonzero(np.append(True, ~same))
            group = np.cumsum(np.append(True, ~same)) - 1
            several = np.bincount(group, first) > 1
            name = mix(np.add.reduceat(np.where(first, mix(content.view(np.uint64)), np.uint64(0)), starts)).view(np.int64)
            if edge:
                several[[0, -1]] = True
                name[[0, -1]] = region[[0, -1]]
            keep = first & several[group]
            return pa.RecordBatch.from_arrays([pa.array(name[group][keep]), pa.array(ids[keep]), pa.array(before[keep])], ["region", "_id", "before"])

        for part in sorted_groups(batches):
            if held is not None:
                yield members(*held, opening)
                opening = False
            held = part
        if held is not None:
            yield members(*held, True)

    facts = stored(rows.mapInArrow(frees_memory(describe), ", ".join(f"{c} long" for c in ("_id", "n", "f1", "f2", *SKETCH)) + ", fact binary"), "shingles")
    equal = ["n", "f1", "f2"]
    firsts = facts.where("n > 0").groupBy(*equal).agg(F.min("_id").alias("_first"))
    first_of = stored(facts.join(firsts, equal, "left").groupBy("_id").agg(F.min(F.coalesce("_first", "_id")).alias("_first")), "shingles")
    order = ["region", "f2", "_id"]
    members = (rows.mapInArrow(frees_memory(regions), "region long, f2 long, _id long, before int").repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(shared, "region long, _id long, before int")
               .join(first_of, "_id").groupBy("region", F.col("_first").alias("_id")).agg(F.min("before").alias("before")))
    facts_of = stored(facts.groupBy("_id").agg(F.max(F.struct("n", *SKETCH, "fact")).alias("m"), (F.min("f2") == F.max("f2")).alias("one_text"))
                      .select("_id", "m.*", "one_text"), "shingles")
    members = members.join(facts_of.drop("fact"), "_id").withColumn("before", F.when(F.col("one_text"), F.col("before")))
    members = stored(members.drop("one_text"), "regions")
    near = _join_regions(members, facts_of, _same_enough_signatures, percent)
    near = stored(near.join(near.groupBy("comp").count().where("count > 1"), "comp").select("_id", "comp"), "regions")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, found, count in each_slice(batches):
            parts = np.split(found, np.cumsum(count)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([p.tobytes() for p in parts], pa.binary())], ["_id", "fact"])

    sets = stored(rows.join(near.select("_id"), "_id", "left_semi").dropDuplicates(["_id"]).mapInArrow(frees_memory(whole_sets), "_id long, fact binary"), "shingles")
    # Only documents that the signatures connect can be linked.
    together = members.join(near, "_id").select(F.xxhash64("region", "comp").alias("region"), "_id", "n", "before", *SKETCH)
    comps = _join_regions(together, sets, _same_enough_sets, percent)
    groups = (first_of.join(comps.withColumnRenamed("_id", "_first"), "_first", "left")
              .select("_id", F.coalesce("comp", "_first").alias("_group")))
    found = facts.select("_id", "n").join(groups, "_id")
    return found.select(F.nullif("_id", F.lit(NO_ID)).alias(row_id), F.col("n").alias("n_shingles"), F.nullif("_group", F.lit(NO_ID)).alias("component_id"))


def drop_similar(docs: DataFrame, text: str = "text", row_id: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group, the one with the smallest id; no id counts as the smallest."""
    groups = group_similar(docs, text, row_id, size, percent)
    gone = groups.where(~F.col(f"`{row_id}`").eqNullSafe(F.col("component_id"))).select(F.col(f"`{row_id}`")).distinct()
    return docs.join(gone, row_id, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
