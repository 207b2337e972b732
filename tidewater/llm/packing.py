"""Packs documents into training sequences of bounded length, in their order.

The documents of an input partition form one stream of tokens.  A dynamic
program chooses where to cut it so that the padding and the harm done by the
cuts are least together: a cut between documents is free, one between
sentences costs little and one inside a sentence costs more.  The best earlier
cut for each position is the minimum over a sliding window, held in a monotone
queue, so the work grows with the number of possible cuts.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import widened
from tidewater.llm.textbytes import frees_memory
from tidewater.llm.wordtokens import word_tokenizer

SENTENCE_CUT = 1.0  # cost of a cut, in tokens of padding
INNER_CUT = 3.0
CUTS_INSIDE = 256  # cuts to choose from in a stretch of one sequence without a sentence end
STREAM_TOKENS = 500_000  # tokens planned together


def possible_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, from 0 on, and what each cut costs."""
    ends = np.union1d(np.union1d(doc_ends, sentence_ends), [0])
    gaps = np.diff(ends)
    extra = (gaps - 1) // step
    inner = np.repeat(ends[:-1], extra) + step * (np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    cuts = np.union1d(ends, inner)
    cost = np.full(len(cuts), INNER_CUT)
    cost[np.searchsorted(cuts, sentence_ends)] = SENTENCE_CUT
    cost[np.searchsorted(cuts, doc_ends)] = 0.0
    cost[0] = 0.0
    return cuts, cost


def best_cuts(cuts: np.ndarray, cost: np.ndarray, length: int) -> list[int]:
    """The cuts, first and last included, with the least padding plus cost.
    What follows the last cut but one is not padded."""
    at, extra = cuts.tolist(), cost.tolist()
    least = [0.0] * len(at)
    before = [0] * len(at)
    window = deque([(0.0, 0, 0)])  # (cost up to the cut + its position, position, index), rising
    for j in range(1, len(at)):
        here = at[j]
        while window[0][1] < here - length:
            window.popleft()
        reach, _, before[j] = window[0]
        value = reach + length + extra[j]  # cost up to this cut, plus its position
        least[j] = value - here
        while window and window[-1][0] >= value:
            window.pop()
        window.append((value, here, j))
    first = int(np.searchsorted(cuts, at[-1] - length))
    before[-1] = min(range(first, len(at) - 1), key=least.__getitem__)
    found, j = [at[-1]], len(at) - 1
    while j:
        j = before[j]
        found.append(at[j])
    return found[::-1]


def _halves(start: int, end: int) -> list[int]:
    """Cuts of a short last stretch into powers of two, which need no padding."""
    cuts, left = [], end - start
    while left:
        size = 1 << (left.bit_length() - 1)
        start, left = start + size, left - size
        cuts.append(start)
    return cuts


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", row_id: str = "doc_id",
                   length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``length`` tokens (a power of two).

    ``tokenizer``: path of a vocabulary file that drops white space, readable
    on every machine.  Each document's ids are followed by ``end_id``; a null
    or empty text has that id alone.  Returns one row for each piece of a document:
    the id, ``start`` (the document's ids before it), ``doc_tokens``, the
    piece's ``ids``, and its place ``offset`` in ``sequence_id``.  Pieces of a
    sequence follow one another without a gap.  Sequences are to be padded to
    ``length``; the last tokens of a partition go to sequences of shorter
    powers of two, which need none.  Rows that repeat an id are packed apart.
    """
    rows = docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`").cast("string").alias("_text"))
    schema = widened(rows.select(row_id).schema, "start long, doc_tokens long, ids array<int>, sequence_id long, offset long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        stops = np.array([i for t, i in words.model.get_vocab().items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")])
        stop = np.zeros(words.model.get_vocab_size() + 1, bool)
        stop[stops] = True
        sequence = TaskContext.get().partitionId() << 33
        # Documents not yet packed whole: ids, tokens packed so far, and the stream of the rest.
        names, held, done = [], [], 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence, names, held, done
            sizes = np.array([len(x) for x in held])
            stream = np.concatenate(held)
            ends = np.cumsum(sizes)
            inside = np.flatnonzero(stop[stream[done:]]) + 1
            cuts, cost = possible_cuts(ends - done, inside, max(1, length // CUTS_INSIDE))
            edges = best_cuts(cuts, cost, length)
            if last:
                edges = edges[:-1] + _halves(edges[-2], edges[-1])
            else:
                edges = edges[:-1] if len(edges) > 2 else edges  # the last stretch goes on with what follows
            edges = np.array(edges) + done
            upto = edges[-1]
            cut = np.union1d(edges, ends[(ends > done) & (ends < upto)])
            first, size = cut[:-1], np.diff(cut)
            doc = np.searchsorted(ends, first, side="right")
            seq = np.searchsorted(edges, first, side="right") - 1
            out = pa.RecordBatch.from_arrays([
                pa.array([names[i] for i in doc], id_type), pa.array(first - (ends - sizes)[doc]), pa.array(sizes[doc]),
                pa.ListArray.from_arrays(pa.array((cut - done).astype(np.int32)), pa.array(stream[done:upto].astype(np.int32))),
                pa.array(sequence + seq), pa.array(first - edges[seq])], schema.names)
            sequence += len(edges) - 1
            keep = int(np.searchsorted(ends, upto, side="right"))
            done = int(upto - (ends[keep - 1] if keep else 0))
            names, held = names[keep:], held[keep:]
            return out

        waiting = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            ids_of = batch.column(0)
            for first, ids, offsets in words.encode(batch.column(1)):
                for i in range(len(offsets) - 1):
                    held.append(np.append(ids[offsets[i]:offsets[i + 1]], np.uint32(end_id)))
                names += ids_of[first:first + len(offsets) - 1].to_pylist()
                waiting += len(ids) + len(offsets) - 1
                if waiting >= STREAM_TOKENS:
                    yield flush(False)
                    waiting = sum(map(len, held)) - done
        if held:
            yield flush(True)

    return rows.mapInArrow(frees_memory(pack), schema)


def ids_checksum(pieces: DataFrame, ids: str = "ids", to: str = "ids_crc32") -> DataFrame:
    """``pieces`` with the CRC-32 of each ``ids`` array, as little-endian 32-bit numbers, in its place."""
    rest = [c for c in pieces.columns if c != ids]
    schema = widened(pieces.select(*rest).schema, f"{to} long")

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            values = column.values.to_numpy().astype("<u4")
            at = column.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(sums, pa.int64())], schema.names)

    return pieces.mapInArrow(checksum, schema)
