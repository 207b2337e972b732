"""Deletes blocks of lines that an earlier document already has.

Any such block is covered by short runs: from each line, the fewest lines
that hold enough characters, counted forwards and backwards.  Each run leads to
the earliest document that holds it, its *partner*, so a run in very many documents costs one
row for each.  The runs that a document shares with one partner are then aligned by patience
diff.  Aligned runs are the blocks that stand in the same order in both; the others
were moved or repeated, and are deleted as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored

STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
BLOCKS = "array<struct<from: int, to: int, partner: long, moved: boolean>>"


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Positions of matching lines, rising in both lists."""
    found, open_ = [], [(0, len(a), 0, len(b))]
    while open_:
        a0, a1, b0, b1 = open_.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: i for i, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        once = [(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in place]
        ends, tops, before = [], [], [-1] * len(once)  # longest run that rises in b
        for k, (_, j) in enumerate(once):
            at = bisect_left(ends, j)
            before[k] = tops[at - 1] if at else -1
            ends[at:at + 1], tops[at:at + 1] = [j], [k]
        k, chain = tops[-1] if tops else -1, []
        while k >= 0:
            chain.append(once[k])
            k = before[k]
        for i, j in chain:  # from the last to the first
            found.append((i, j))
            open_.append((i + 1, a1, j + 1, b1))
            a1, b1 = i, j
        if chain:
            open_.append((a0, a1, b0, b1))
    return sorted(found)


def _runs(lines: np.ndarray, sizes: np.ndarray, count: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Shortest runs of at least ``least`` characters that begin or end at each line: row, first and last line, fingerprint.

    ``lines``: fingerprints of the lines of all rows, one after the other; ``count``: lines in each row.
    """
    at, row = np.arange(len(lines)), np.repeat(np.arange(len(count)), count)
    begin = (np.cumsum(count) - count)[row]
    upto = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    ahead = np.maximum(np.searchsorted(upto, upto[:-1] + least) - 1, at)
    back = np.minimum(np.searchsorted(upto, upto[1:] - least, side="right") - 1, at)
    forwards = ahead < begin + count[row]
    backwards = (back >= begin) & (ahead[back] != at)  # the others are there already
    first, last = np.concatenate([at[forwards], back[backwards]]), np.concatenate([ahead[forwards], at[backwards]])
    powers = lambda x: np.cumprod(np.full(len(lines), x, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lines.view(np.uint64) * powers(STEP))])
    name = (total[last + 1] - total[first]) * powers(pow(STEP, -1, 1 << 64))[first]
    return row[first], first - begin[first], last - begin[first], name.view(np.int64)


def _blocks(hits: list[dict]) -> list[dict]:
    """The lines of one document that ``hits`` cover, as blocks that do not overlap."""
    in_order = set()
    for partner in {h["partner"] for h in hits}:
        here = sorted((h for h in hits if h["partner"] == partner), key=lambda h: (h["from"], h["to"]))
        there = sorted({(h["at"], h["to"] - h["from"], h["run"]) for h in here})
        in_order |= {(here[j]["from"], here[j]["to"]) for _, j in align([run for *_, run in there], [h["run"] for h in here])}
    blocks, upto = [], -1
    for h in sorted(hits, key=lambda h: (h["from"], h["to"])):
        begin, moved = max(h["from"], upto + 1), (h["from"], h["to"]) not in in_order
        if begin > h["to"]:
            continue
        last = blocks[-1] if blocks else None
        if last and (last["to"] + 1, last["partner"], last["moved"]) == (begin, h["partner"], moved):
            last["to"] = h["to"]
        else:
            blocks.append({"from": begin, "to": h["to"], "partner": h["partner"], "moved": moved})
        upto = h["to"]
    return blocks


def delete_shared_blocks(docs: DataFrame, text: str = "text", row_id: str = "doc_id", least_chars: int = 40) -> DataFrame:
    """Delete from each document the blocks of lines that it shares with an earlier one (smaller id).

    A block is a run of lines that stand together in both documents, wherever and however often, with at
    least ``least_chars`` characters.  Blocks are judged on the texts as
    given.  Returns the id, ``n_lines``, ``n_deleted``, ``kept`` (the
    text that is left) and ``blocks``: the first and last line of what was deleted (from 0), the earliest document
    that has it (``partner``), and whether it stands elsewhere in the order there (``moved``).  A null text has no lines; rows that share an id are not compared.
    """
    whole = docs.select(F.col(f"`{row_id}`"), F.col(f"`{row_id}`").cast("long").alias("_id"), F.col(f"`{text}`").alias("_text"))
    whole = whole.withColumn("_version", F.xxhash64("_text"))  # rows that share an id can differ
    lines = F.split("_text", "\n")
    lined = whole.where("_id IS NOT NULL AND _text IS NOT NULL").select(
        "_id", "_version", F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"), F.transform(lines, F.length).alias("sizes"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column("lines").value_lengths().to_numpy().astype(np.int64)
            row, first, last, run = _runs(batch.column("lines").flatten().to_numpy(), batch.column("sizes").flatten().to_numpy(), count, least_chars)
            ids, versions = (batch.column(c).to_numpy()[row] for c in ("_id", "_version"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, versions, run, first.astype(np.int32), last.astype(np.int32))],
                                             ["_id", "_version", "run", "from", "to"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("partner", pa.int64()), ("moved", pa.bool_())]))
            blocks = pa.array((_blocks(hits.as_py()) for hits in batch.column("hits")), kind)
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_version"), blocks], ["_id", "_version", "_gone"])

    runs = stored(lined.mapInArrow(cut, "_id long, _version long, run long, from int, to int"), "lines")
    place = F.struct(F.col("_id").alias("partner"), F.col("from").alias("at"))
    earliest = runs.groupBy("run").agg(F.min(place).alias("first"), F.max("_id").alias("newest")).where("first.partner < newest")
    earliest = stored(earliest.select("run", "first.*"), "lines")  # as a table of its own, so that the join can split a very common run
    hit = F.struct("from", "to", "run", "partner", "at")
    gone = (runs.join(earliest, "run").where("partner < _id").groupBy("_id", "_version").agg(F.collect_set(hit).alias("hits"))
            .mapInArrow(merge, f"_id long, _version long, _gone {BLOCKS}"))
    kept = F.filter(lines, lambda x, i: ~F.exists("_gone", lambda b: i.between(b["from"], b["to"])))
    deleted = F.aggregate("_gone", F.lit(0), lambda n, b: n + b["to"] - b["from"] + 1)
    return whole.join(gone, ["_id", "_version"], "left").select(
        F.col(f"`{row_id}`"), F.when(F.col("_text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(deleted).cast("long").alias("n_deleted"),
        F.when(F.col("_gone").isNull(), F.coalesce("_text", F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("kept"),
        F.coalesce("_gone", F.array().cast(BLOCKS)).alias("blocks"))
