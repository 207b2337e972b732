"""Exact duplicates by sorting on content.

Sampled splitters deal the rows out by the leading characters of their text,
so equal texts end up next to each other in one sorted order, and each row is
compared in full with the one before it.  The digest and the id are part of
the order: a text with very many copies is cut over several partitions, and
only the runs at partition edges are then joined up by digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored, widened

LEAD = 24  # characters of the text that the splitters see


def _content_runs(docs: DataFrame, text: str, row_id: str, keep: str,
                  normalise: Callable[[Column], Column] | None, carry: list[str]) -> DataFrame:
    """``carry`` of every row in content order with ``_digest``, its partition
    ``_part``, the number ``_run`` of its run of equal texts there, and
    ``_head``: whether it is the first, and so the preferred one, of the run."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    content = F.coalesce(normalise(content), F.lit("")) if normalise else content
    best_first = F.desc_nulls_last if keep == "largest" else F.asc_nulls_last
    rows = (docs.select(*[F.col(f"`{c}`") for c in carry], content.alias("_content"))
            .withColumn("_digest", F.unhex(F.sha2("_content", 256))))
    order = [F.substring("_content", 1, LEAD), F.col("_digest"), best_first(f"`{row_id}`")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = widened(rows.drop("_content").schema, "_part int, _run long, _head boolean")
    names = schema.names

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, run, last = TaskContext.get().partitionId(), -1, None
        for batch in batches:
            if not batch.num_rows:
                continue
            content = batch.column("_content")
            head = np.ones(len(content), bool)
            head[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
            head[0] = content[0].as_py() != last
            last = content[-1].as_py()
            runs = run + np.cumsum(head)
            run = int(runs[-1])
            kept = [batch.column(i) for i, c in enumerate(batch.schema.names) if c != "_content"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(np.full(len(head), part, np.int32)), pa.array(runs), pa.array(head)], names)

    return rows.mapInArrow(mark, schema)


def _edges(runs: DataFrame) -> DataFrame:
    """First and last run of each partition: at most two rows for each."""
    ends = runs.groupBy("_part").agg(F.max("_run").alias("_end"))
    return (runs.join(F.broadcast(ends), "_part")
            .where("_run = 0 OR _run = _end").drop("_end"))


def find_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id", keep: str = "smallest",
                normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """Group rows whose text is equal after ``normalise`` (default: unchanged).

    Returns one row for each row of ``docs``: its id, ``keep_id`` (the id of the row
    that stays: the ``smallest`` or ``largest``), ``group_size``, ``kept``
    and ``digest`` (SHA-256 of the normalised UTF-8 text).  A null text
    counts as empty; a null id is preferred last; of rows that repeat both id
    and text exactly one is kept.
    """
    runs = stored(_content_runs(docs, text, row_id, keep, normalise, [row_id]), "copies")
    run = Window.partitionBy("_part", "_run")
    best = F.max if keep == "largest" else F.min
    found = (runs.withColumn("_n", F.count(F.lit(1)).over(run))
             .withColumn("_best", best(f"`{row_id}`").over(run)))
    at_edges = (_edges(found.where("_head")).groupBy("_digest")
                .agg(F.sum("_n").alias("_all"), best("_best").alias("_of_all"),
                     F.min("_part").alias("_first"), F.count(F.lit(1)).alias("_parts")).where("_parts > 1"))
    # At most two rows for each partition, so the broadcast stays small.
    found = found.join(F.broadcast(at_edges), "_digest", "left")
    return found.select(
        F.col(f"`{row_id}`"), F.coalesce("_of_all", "_best").alias("keep_id"),
        F.coalesce("_all", "_n").alias("group_size"),
        (F.col("_head") & (F.coalesce("_first", "_part") == F.col("_part"))).alias("kept"),
        F.lower(F.hex("_digest")).alias("digest"))


def drop_copies(docs: DataFrame, text: str = "text", row_id: str = "doc_id", keep: str = "smallest",
                normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """``docs`` with one row left of each group that :func:`find_copies` finds."""
    # Under names of their own, the columns cannot clash with those added here.
    columns, docs = docs.columns, docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    text, row_id = (f"c{columns.index(c)}" for c in (text, row_id))
    heads = stored(_content_runs(docs, text, row_id, keep, normalise, docs.columns).where("_head"), "copies")
    firsts = (_edges(heads.select("_part", "_run", "_digest")).groupBy("_digest")
              .agg(F.min("_part").alias("_first"), F.count(F.lit(1)).alias("_parts")).where("_parts > 1"))
    return (heads.join(F.broadcast(firsts), "_digest", "left")
            .where(F.coalesce("_first", "_part") == F.col("_part"))
            .select(*docs.columns).toDF(*columns))
