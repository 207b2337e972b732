"""Exact best matches by inner product, found in three phases with a uniform threshold.

The dimensions are dealt to a few lists: in each, a vector has a local score, and its
score is the sum of these.  First, every task gathers the leaders of its lists and their
scores; the k-th best of a query over all tasks is a score that its results must reach.
Then that cutoff goes to all tasks: a sum can only reach it if one of m local scores
reaches an m-th of it, so only entries above that share are looked at.  Last, their other
local scores are added, and those that reach the cutoff are merged.  No entry below the
cutoff ever leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

QUERY_BYTES = 32 << 20  # queries sent to all tasks at once
ROW_TILE, QUERY_TILE = 2048, 1024
FOUND = "query long, id long, score long"


def _grid(ids: pa.Array, vectors: pa.ListArray, dim: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number components of the usable vectors with ``dim`` components."""
    sizes = np.diff(vectors.offsets.to_numpy())
    fits = (sizes == dim) & vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
    rows = pa.array(np.flatnonzero(fits))
    values = vectors.take(rows).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dim)
    good = np.isfinite(values).all(1)
    return ids.take(rows).cast(pa.int64()).to_numpy()[good], np.floor(scale * values[good])


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type that holds every inner product of rows of ``a`` and ``b`` exactly."""
    most = a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64


def _leading(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` entries of each query with the largest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])[:len(query)])
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    keep = order[rank < k]
    return query[rank < k], ids[keep], score[keep]


def _local_scores(rows: np.ndarray, queries: np.ndarray, lists: int) -> list[np.ndarray]:
    """One matrix (queries x rows) for each list of dimensions."""
    return [queries[:, part] @ rows[:, part].T for part in np.array_split(np.arange(rows.shape[1]), lists) if len(part)]


def _phase(points: DataFrame, asked, scale: float, k: int, lists: int, cutoff=None) -> DataFrame:
    """Best ``k`` entries of each task for each query: among the leaders of its lists
    or, given ``cutoff``, among all that reach it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = asked.value
        least = cutoff.value if cutoff else None
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            ids, rows = _grid(batch.column(0), batch.column(1), queries.shape[1], scale)
            kind = _exact_type(rows, queries)
            for r in range(0, len(ids), ROW_TILE):
                some, tile, fresh = ids[r:r + ROW_TILE], rows[r:r + ROW_TILE].astype(kind), []
                for q in range(0, len(names), QUERY_TILE):
                    local = _local_scores(tile, queries[q:q + QUERY_TILE].astype(kind), lists)
                    if least:
                        share = np.floor(least[0][q:q + QUERY_TILE, None] / len(local))
                        at, to = np.nonzero(reduce(np.logical_or, [x >= share for x in local]))
                    else:
                        take = min(k + 1, len(some))
                        leaders = [np.argpartition(-x, take - 1, axis=1)[:, :take] for x in local]
                        to = np.sort(np.concatenate(leaders, 1), axis=1)
                        new = np.append(np.ones((len(to), 1), bool), to[:, 1:] != to[:, :-1], axis=1)
                        at, to = np.nonzero(new)[0], to[new]
                    score = sum(x[at, to] for x in local).astype(np.int64)
                    at = at + q
                    good = some[to] != names[at]
                    if least:
                        good &= (score > least[0][at]) | (score == least[0][at]) & (some[to] <= least[1][at])
                    fresh.append(_leading(at[good], some[to[good]], score[good], k))
                best = _leading(*(np.concatenate(x) for x in zip(best, *fresh)), k)
        yield pa.RecordBatch.from_arrays([pa.array(names[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query", "id", "score"])

    return points.mapInArrow(work, FOUND)


def best_matches(table: DataFrame, queries: DataFrame, vector: str = "embedding", row_id: str = "vec_id",
                 k: int = 20, scale: float = 64, lists: int = 2) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``table`` with the largest inner
    product of ``floor(scale * component)``, its own id left out: ``query_id``, ``rank``
    from 1, the id, and ``score`` (long).  Ties go to the smaller id; nothing is approximate.

    Rows without an id, and vectors that are null, empty or hold null or non-finite
    components take no part; vectors meet only those of their length.  Rows of ``table``
    that repeat an id count each; queries that repeat one are asked once.  Scores must fit
    64 bits.  Queries go to the tasks in blocks of ``QUERY_BYTES``, each of which reads
    the table twice where it lies.
    """
    spark = table.sparkSession
    pick = lambda df: df.select(F.col(f"`{row_id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
    points = pick(table)
    asked = stored(pick(queries).where("id IS NOT NULL AND size(v) > 0").where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
                   .groupBy("id").agg(F.min("v").alias("v")), "queries")
    found = spark.createDataFrame([], FOUND)
    for dim, n in asked.groupBy(F.size("v")).count().collect():
        blocks = -(-n * dim * 8 // QUERY_BYTES)
        for b in range(blocks):
            block = asked.where((F.size("v") == dim) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == b)).toArrow().combine_chunks()
            if not block.num_rows:
                continue
            names, values = _grid(*(block.column(c).combine_chunks() for c in ("id", "v")), dim, scale)
            sent = spark.sparkContext.broadcast((names, values))
            order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
            last = (_phase(points, sent, scale, k, lists).withColumn("rank", F.row_number().over(order))
                    .where(F.col("rank") == k).select("query", "id", "score").toArrow())
            cut_score, cut_id = np.full(len(names), -np.inf), np.full(len(names), np.iinfo(np.int64).max)
            at = np.argsort(names)
            at = at[np.searchsorted(names, last.column("query").to_numpy(), sorter=at)]
            cut_score[at], cut_id[at] = last.column("score").to_numpy(), last.column("id").to_numpy()
            cutoff = spark.sparkContext.broadcast((cut_score, cut_id))
            found = found.unionAll(stored(_phase(points, sent, scale, k, lists, cutoff), "matches"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(row_id), "score"))
