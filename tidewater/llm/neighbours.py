"""Approximate nearest neighbours by largest inner product.

Distinct vectors are dealt out to shards of bounded size.  Each shard gets a
hierarchical navigable small-world graph, saved as flat arrays: vectors in
order of their level, so that each level is a prefix, and per level one row of
neighbour numbers for each vector.  Queries go to the tasks that hold shards, walk every
shard's graph, and the shards' best are merged, first within a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

SHARD_ROWS = 8192
QUERY_BLOCK = 512
QUERY_BYTES = 32 << 20  # queries sent to all tasks at once
DEGREE = 32  # neighbours of a vector
WIDTH = 64  # candidates kept while building
SEARCH_WIDTH = 160  # and while searching
STEP = 4  # candidates followed at a time
LEVEL_SHARE = 16  # one vector in so many also stands on the next level


def _walk(vectors, links, queries, entry, width):
    """Best ``width`` vectors found for each query (-1: none) and their inner products, best first."""
    n, b = len(links), len(queries)
    ids = np.full((b, width), -1)
    near = np.full((b, width), -np.inf, np.float32)
    ids[:, 0] = entry
    near[:, 0] = np.einsum("bd,bd->b", queries, vectors[entry])
    seen = np.zeros((b, n + 1), bool)  # the last column stands for "no neighbour"
    seen[np.arange(b), entry] = seen[:, n] = True
    followed = np.zeros((b, width), bool)
    while True:
        waiting = np.where(followed | (ids < 0), -np.inf, near)
        best = np.argpartition(-waiting, min(STEP, width - 1), axis=1)[:, :STEP]
        active = np.flatnonzero(np.take_along_axis(waiting, best, 1).max(1) > -np.inf)
        if not len(active):
            return ids, near
        best = best[active]
        good = np.take_along_axis(waiting[active], best, 1) > -np.inf
        followed[active[:, None], best] |= good
        new = links[np.take_along_axis(ids[active], best, 1)]
        new = np.sort(np.where(good[:, :, None] & (new >= 0), new, n).reshape(len(active), -1), axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        new = np.where(seen[active[:, None], new], n, new)
        seen[active[:, None], new] = True
        score = np.where(new < n, np.einsum("bd,bkd->bk", queries[active], vectors[np.minimum(new, n - 1)]), -np.inf)
        every = np.concatenate([near[active], score], 1)
        order = np.argsort(-every, axis=1)[:, :width]
        near[active] = np.take_along_axis(every, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], np.where(new < n, new, -1)], 1), order, 1)
        followed[active] = np.take_along_axis(np.concatenate([followed[active], np.zeros(new.shape, bool)], 1), order, 1)


def _spread(vectors, ids, near, degree):
    """Choose neighbours from candidates (best first) that are closer to the vector
    than to each other, then fill up with the nearest of the rest."""
    there = vectors[np.maximum(ids, 0)]
    between = np.matmul(there, there.transpose(0, 2, 1))
    chosen = np.zeros(ids.shape, bool)
    closest = np.full(ids.shape, -np.inf, np.float32)  # of each candidate to one chosen
    for c in range(ids.shape[1]):
        take = (ids[:, c] >= 0) & (near[:, c] > closest[:, c]) & (chosen.sum(1) < degree)
        chosen[:, c] = take
        closest = np.where(take[:, None], np.maximum(closest, between[:, c]), closest)
    order = np.argsort(np.where(ids < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(ids, order, 1)


def _pad(ids, near, width):
    more = width - ids.shape[1]
    return (ids, near) if more <= 0 else (np.pad(ids, ((0, 0), (0, more)), constant_values=-1), np.pad(near, ((0, 0), (0, more)), constant_values=-np.inf))


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours on each level, from the top; level ``i`` holds the first ``len(result[i])`` vectors."""
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LEVEL_SHARE:
        sizes.append(sizes[-1] // LEVEL_SHARE)
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, DEGREE), -1)
        done = 0
        while done < size:
            end = min(size, max(2 * done, 128), done + 512)
            block = vectors[done:end]
            inner = block @ block.T
            np.fill_diagonal(inner, -np.inf)
            order = np.argsort(-inner, axis=1)[:, :min(WIDTH // 2, len(block) - 1)]
            ids, near = order + done, np.take_along_axis(inner, order, 1)
            if done:
                entry = descend(vectors, levels, block)
                older, score = _walk(vectors, links[:done], block, np.minimum(entry, done - 1), WIDTH)
                ids, near = np.concatenate([ids, older], 1), np.concatenate([near, score], 1)
                order = np.argsort(-near, axis=1)[:, :WIDTH]
                ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            if ids.shape[1]:
                found = _spread(vectors, ids, near, DEGREE // 2)
                links[done:end, :found.shape[1]] = found
                # Let each new neighbour know; if it has too many then, it chooses again.
                source, to = np.repeat(np.arange(done, end), found.shape[1]), found.ravel()
                source, to = source[to >= 0], to[to >= 0]
                score = np.einsum("bd,bd->b", vectors[source], vectors[to])
                order = np.lexsort((-score, to))
                source, to = source[order], to[order]
                target, first = np.unique(to, return_index=True)
                rank = np.arange(len(to)) - np.repeat(first, np.diff(np.append(first, len(to))))
                keep = rank < DEGREE
                told = np.full((len(target), DEGREE), -1)
                told[np.searchsorted(target, to[keep]), rank[keep]] = source[keep]
                told = np.where((told[:, :, None] == links[target][:, None, :]).any(2), -1, told)
                every = np.concatenate([links[target], told], 1)
                score = np.where(every >= 0, np.einsum("bd,bkd->bk", vectors[target], vectors[np.maximum(every, 0)]), -np.inf)
                order = np.argsort(-score, axis=1)
                links[target] = _spread(vectors, np.take_along_axis(every, order, 1), np.take_along_axis(score, order, 1), DEGREE)
            done = end
        levels.append(links)
    return levels


def descend(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where to enter the level below the given ones."""
    entry = np.zeros(len(queries), np.int64)
    for links in levels:
        entry = _walk(vectors, links, queries, entry, 8)[0][:, 0]
    return entry


def _best(query, ids, score, k):
    """The ``k`` best different results of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.append(True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]) | (score[1:] != score[:-1]))[:len(query)]
    query, ids, score = query[new], ids[new], score[new]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], score[rank < k]


def _search(graphs: DataFrame, asked, k: int) -> DataFrame:
    """Best ``k`` of each task's shards for each query of the broadcast ``asked``.  A task
    loads a shard once, and merges the results of its shards before it hands them on."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries = asked.value
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda c: batch.column(c)[i]
                raw = np.frombuffer(get("vectors").as_buffer(), np.float64).reshape(-1, queries.shape[1])
                norm = (raw ** 2).sum(1)
                long = np.concatenate([raw, np.sqrt(np.maximum(norm.max() - norm, 0))[:, None]], 1).astype(np.float32)
                levels = [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, DEGREE) for x in get("levels")]
                ids = get("ids").values  # for each vector, the rows that have it
                first, every = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
                fresh = [best]
                for q in range(0, len(names), QUERY_BLOCK):
                    at = queries[q:q + QUERY_BLOCK]
                    ask = np.concatenate([at, np.zeros((len(at), 1))], 1).astype(np.float32)
                    found, _ = _walk(long, levels[-1], ask, descend(long, levels[:-1], ask), SEARCH_WIDTH)
                    query, near = np.nonzero(found >= 0)
                    node = found[query, near]
                    score = np.einsum("bd,bd->b", at[query], raw[node])
                    count = first[node + 1] - first[node]
                    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[node], count)
                    query, score, row = np.repeat(query + q, count), np.repeat(score, count), every[place]
                    other = row != names[query]
                    fresh.append(_best(query[other], row[other], score[other], k))
                best = _best(*(np.concatenate(x) for x in zip(*fresh)), k)
        yield pa.RecordBatch.from_arrays([pa.array(names[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "id", "score"])

    return graphs.mapInArrow(work, "query_id long, id long, score double")


def nearest_neighbours(table: DataFrame, queries: DataFrame, vector: str = "embedding", row_id: str = "vec_id", k: int = 20) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``table`` with the largest inner
    product, itself left out: ``query_id``, ``rank`` from 1, the id, and ``score``
    in double precision.  Ties go to the smaller id.

    Null, zero and non-finite vectors take no part, and vectors are compared only with those
    of their length.  Equal vectors are indexed once, so any number of them can be found.  Queries that
    repeat an id are asked once.
    """
    values = F.col(f"`{vector}`").cast("array<double>")
    usable = lambda df: (df.select(F.col(f"`{row_id}`").alias("_id"), values.alias("v")).where("_id IS NOT NULL AND size(v) > 0")
                         .where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)))
    first = lambda ids: F.slice(F.sort_array(F.array_distinct(ids)), 1, k + 1)  # no query needs more of equal vectors
    points = (usable(table).groupBy("v", F.pmod(F.xxhash64("_id"), F.lit(64))).agg(first(F.collect_list("_id")).alias("ids"))
              .groupBy("v").agg(first(F.flatten(F.collect_list("ids"))).alias("ids")))
    points = stored(points, "vectors")
    shards = max(1, -(-points.count() // SHARD_ROWS))
    points = points.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards))).withColumn("dim", F.size("v"))
    layout = "dim int, shard long, vectors binary, ids array<array<long>>, levels array<binary>"

    def index(table):
        raw = np.stack(table.column("v").to_numpy())
        order = np.argsort(raw @ np.random.default_rng(1).normal(size=raw.shape[1]) % 1e-3, kind="stable")  # random, but repeatable
        raw = raw[order]
        norm = (raw ** 2).sum(1)
        # One more coordinate makes all vectors equally long: then the largest inner product is also the nearest.
        long = np.concatenate([raw, np.sqrt(np.maximum(norm.max() - norm, 0))[:, None]], 1).astype(np.float32)
        levels = build_graph(long)
        return pa.table({"dim": pa.array([raw.shape[1]], pa.int32()), "shard": table.column("shard")[:1], "vectors": [raw.tobytes()],
                         "ids": pa.array([table.column("ids").take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "levels": pa.array([[x.astype(np.int32).tobytes() for x in levels]], pa.list_(pa.binary()))})

    # A fixed number of partitions, which is not merged: one shard is the most that a task has to build at a time.
    graphs = stored(points.repartition(shards, "dim", "shard").groupBy("dim", "shard").applyInArrow(index, layout), "graphs")
    asked = stored(usable(queries).groupBy("_id").agg(F.min("v").alias("v")), "vectors")
    found = table.sparkSession.createDataFrame([], "query_id long, id long, score double")
    for dim, n in asked.groupBy(F.size("v")).count().collect():
        blocks = -(-n * dim * 8 // QUERY_BYTES)
        for b in range(blocks):
            block = asked.where((F.size("v") == dim) & (F.pmod(F.xxhash64("_id"), F.lit(blocks)) == b)).toArrow()
            if block.num_rows:
                at = block.column("v").combine_chunks().flatten().to_numpy().reshape(-1, dim)
                sent = table.sparkSession.sparkContext.broadcast((block.column("_id").to_numpy(), at))
                found = found.unionAll(stored(_search(graphs.where(F.col("dim") == dim), sent, k), "neighbours"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(row_id), "score")
