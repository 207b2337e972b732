"""Removes passages that already stand earlier in the corpus, byte by byte.

A suffix array over every byte would be a hundred times the corpus.  Sorted
here are only the suffixes at anchors: of the 40-byte pieces in each string of
``length`` bytes, the one with the smallest hash.  Equal strings have equal
anchors, so any repeated string is found through one.  A suffix is held as two
tokens, fingerprints of the anchor and of the bytes around it.

Sampled splitters deal the suffixes out by these tokens and then by place, so
that a passage with very many copies is cut over several partitions; within a
partition neighbours are compared.  Most repeats have equal surroundings and
are settled at once.  Where surroundings differ, at the ends of a passage,
every string of ``length`` bytes there is compared by itself in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored, widened
from tidewater.llm.textbytes import prefix_hashes, slices, span_hashes

PIECE = 40  # bytes of an anchor
SLICE_BYTES = 600_000
_PLACE_BITS = np.uint64(28)
NO_ID = -2**63


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """For each anchor: its row, the bounds in that row of the strings that
    share it, and its two tokens."""
    piece = min(PIECE, length)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - piece + 1)
    hashes = span_hashes(prefix, at, at + piece)
    packed = (hashes >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64)
    anchor = (_sliding_min(packed, length - piece + 1) & np.uint64((1 << 28) - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    start = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[row + 1])  # strings that end in their row
    if not len(start):
        return none, none, none, none, none
    anchor, row = anchor[start], row[start]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
    first = start[new]
    stop = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1] + length
    return (row[new], first - offsets[row[new]], stop - offsets[row[new]],
            hashes[anchor[new]].view(np.int64), span_hashes(prefix, first, stop).view(np.int64))


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns of sorted batches as arrays, each time up to the last change of the first one."""
    rest = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns)]
        change = np.flatnonzero(columns[0][1:] != columns[0][:-1])
        cut = change[-1] + 1 if len(change) else 0
        if cut:
            yield tuple(c[:cut] for c in columns)
        rest = [c[cut:] for c in columns]
    if rest is not None and len(rest[0]):
        yield tuple(rest)


def _settle_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats with equal surroundings are removed whole; the first of each is
    kept for closer comparison where the same anchor has other surroundings."""
    held = None

    def rows(key, around, doc, start, stop, edge):
        same = (key[1:] == key[:-1])
        first = np.append(True, ~(same & (around[1:] == around[:-1])))
        origin = np.flatnonzero(first)[np.cumsum(first) - 1]
        repeat = (doc != doc[origin]) | (start != start[origin])
        group = np.cumsum(np.append(True, ~same)) - 1
        several = np.bincount(group, first) > 1
        if edge:  # the anchor may go on in the neighbouring partition
            several[[0, -1]] = True
        unclear = first & several[group]
        out = repeat | unclear
        return pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (doc, start, stop, unclear)], ["_id", "start", "stop", "unclear"])

    opening = True
    for part in sorted_groups(batches):
        if held is not None:
            yield rows(*held, opening)
            opening = False
        held = part
    if held is not None:
        yield rows(*held, True)


def _settle_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All but the first of equal strings, and each partition's first and last
    row (``edge`` 1 and 2) with its fingerprint, to be compared across partitions."""
    part, last = TaskContext.get().partitionId(), None
    names = ["_id", "start", "edge", "key", "part"]

    def out(doc, start, edge, key):
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(np.full(len(doc), edge, np.int32)), pa.array(key),
                                           pa.array(np.full(len(doc), part, np.int32))], names)

    for batch in batches:
        key, doc, start = (c.to_numpy() for c in batch.columns)
        if not len(key):
            continue
        if last is None:
            yield out(doc[:1], start[:1], 1, key[:1])
            last = key[0], doc[0], start[0]
        before = [np.append(np.array([x], y.dtype), y[:-1]) for x, y in zip(last, (key, doc, start))]
        repeat = (key == before[0]) & ((doc != before[1]) | (start != before[2]))
        yield out(doc[repeat], start[repeat], 0, key[repeat])
        last = key[-1], doc[-1], start[-1]
    if last is not None:
        yield out(*(np.array([x]) for x in last[1:]), 2, np.array([last[0]]))


def remove_repeated_passages(docs: DataFrame, text: str = "text", row_id: str = "doc_id", length: int = 100) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts
    earlier: in a document with a smaller id, or further up in the same one.

    Strings are judged on the texts as given, as UTF-8, and never run over
    the end of a document.  Returns the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate stretches removed), ``kept`` (what is left, as bytes) and ``kept_sha256``.
    A null text counts as empty, and a null id as the smallest.  Rows that share an
    id are documents of their own, in the order of their text's digest.
    """
    named, body = F.col(f"`{row_id}`").alias("id"), F.col(f"`{text}`").alias("text")
    if docs.groupBy(named).count().where("count > 1").isEmpty():
        return _cut_repeats(docs.select(named, body), length).withColumnRenamed("id", row_id)
    order = ["given", F.sha2("text", 256)]
    rows = stored(docs.select(named.alias("given"), body).repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("id", F.monotonically_increasing_id()), "passages")
    found = _cut_repeats(rows.select("id", "text"), length).join(rows.select("id", "given"), "id")
    return found.select(F.col("given").alias(row_id), *[c for c in found.columns if c not in ("id", "given")])


def _cut_repeats(docs: DataFrame, length: int, text: str = "text", row_id: str = "id") -> DataFrame:
    """:func:`remove_repeated_passages` for rows whose ids are all different."""
    rows = docs.select(F.coalesce(F.col(f"`{row_id}`").cast("long"), F.lit(NO_ID)).alias("_id"), F.col(f"`{text}`").alias("_text"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in slices(batch.column(1), SLICE_BYTES):
                row, start, stop, key, around = _anchors(data, offsets, length)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    key, around, ids[first + row], start.astype(np.int32), stop.astype(np.int32))], ["key", "around", "_id", "start", "stop"])

    order = ["key", "around", "_id", "start"]
    found = (rows.mapInArrow(suffixes, "key long, around long, _id long, start int, stop int")
             .repartitionByRange(*order).sortWithinPartitions(*order))
    found = stored(found.mapInArrow(_settle_suffixes, "_id long, start int, stop int, unclear boolean"), "passages")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0).to_numpy(), batch.column(2)
            for i in range(batch.num_rows):
                data = np.frombuffer((batch.column(1)[i].as_py() or "").encode(), np.uint8)
                prefix = prefix_hashes(data)
                start = np.concatenate([np.arange(p["start"], min(p["stop"], len(data)) - length + 1) for p in parts[i].as_py()])
                yield pa.RecordBatch.from_arrays([
                    pa.array(span_hashes(prefix, start, start + length).view(np.int64)),
                    pa.array(np.full(len(start), ids[i])), pa.array(start.astype(np.int32))], ["key", "_id", "start"])

    unclear = found.where("unclear").groupBy("_id").agg(F.collect_list(F.struct("start", "stop")).alias("parts"))
    order = ["key", "_id", "start"]
    compared = stored(rows.join(unclear, "_id").select("_id", "_text", "parts")
                      .mapInArrow(strings, "key long, _id long, start int").repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInArrow(_settle_strings, "_id long, start int, edge int, key long, part int"), "passages")
    # One row for each partition on either side.
    ends = compared.where("edge = 2").select("key", F.col("part").alias("_before"), F.col("_id").alias("_other"), F.col("start").alias("_start"))
    carried = (compared.where("edge = 1").join(F.broadcast(ends), "key")
               .where("_before < part AND (_other <> _id OR _start <> start)").select("_id", "start").distinct())
    repeats = (found.where("NOT unclear").select("_id", "start", "stop")
               .union(compared.where("edge = 0").select("_id", "start", F.col("start") + length))
               .union(carried.select("_id", "start", F.col("start") + length))
               .groupBy("_id").agg(F.collect_list(F.struct("start", "stop")).alias("parts")))
    both = docs.select(F.col(f"`{row_id}`"), F.coalesce(F.col(f"`{row_id}`").cast("long"), F.lit(NO_ID)).alias("_id"),
                       F.col(f"`{text}`").alias("_text")).join(repeats, "_id", "left").drop("_id")
    schema = widened(both.select(row_id).schema, "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                parts, lists = batch.column(2), []
                bounds = parts.flatten()
                starts, stops = bounds.field("start").to_numpy(), bounds.field("stop").to_numpy()
                sizes, next_ = parts.value_lengths().fill_null(0).to_numpy(), 0
                for t, n in zip(batch.column(1).to_pylist(), sizes.tolist()):
                    data = np.frombuffer((t or "").encode(), np.uint8)
                    if not n:
                        kept, removed, spans = data.tobytes(), 0, 0
                    else:
                        depth = np.zeros(len(data) + 1, np.int64)
                        np.add.at(depth, np.minimum(starts[next_:next_ + n], len(data)), 1)
                        np.add.at(depth, np.minimum(stops[next_:next_ + n], len(data)), -1)
                        gone = np.cumsum(depth)[:-1] > 0
                        kept, removed = data[~gone].tobytes(), int(gone.sum())
                        spans = int((gone & ~np.append(False, gone[:-1])).sum())
                        next_ += n
                    lists.append((len(data), removed, spans, kept, hashlib.sha256(kept).hexdigest()))
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, f.type) for x, f in zip(
                    zip(*lists), pa.schema([("a", pa.int64()), ("b", pa.int64()), ("c", pa.int64()), ("d", pa.binary()), ("e", pa.string())])))], schema.names)

    return both.mapInArrow(cut, schema)
