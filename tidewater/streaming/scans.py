"""One result per row on a stream: running aggregates, jumps, counts of words.

Every micro-batch runs through the same bucketed scan as a whole table
(:mod:`tidewater.operators.scan`), so a key with a large share of the rows is
spread over many tasks.  What came before is one saved row for each key: its
running values, put in front of the key's new rows as if they were a first
row.  Batches must bring each key's rows in order, as a keyed topic
partition does.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.running import valid_readings
from tidewater.operators.scan import (
    DEFAULT_ROWS_PER_BUCKET, ScanBounds, int_div, running_aggregates, running_top_values, scan_bounds, with_previous,
)
from tidewater.streaming.runner import read_carried, save_carried, with_trigger, write_batch


@dataclass(frozen=True)
class RowScan:
    """What to keep for each key and what to report for each row.

    ``values`` maps a name to ``(kind, value of one row)``; kinds are those of
    :func:`running_aggregates` that can go on from a saved value (``sum``, ``max``, ``first``), ``top`` for the ``k``
    largest, and ``previous``, which shows a row the value of the one before it.
    ``then`` holds more of the first sort, whose values may use the running ``values``.
    ``report`` turns rows with all of these into results.
    ``expires`` names a time (of a saved row and of a new one alike) and how long after it a saved row still counts.
    """
    values: dict[str, tuple[str, Column]]
    report: Callable[[DataFrame], DataFrame]
    then: dict[str, tuple[str, Column]] = field(default_factory=dict)
    keys: tuple[str, ...] = ("id",)
    order: tuple[str, ...] = ("seq",)
    rows: Callable[[DataFrame], DataFrame] = valid_readings
    k: int = 3
    expires: tuple[str, int] | None = None

    def own_values(self, batch: DataFrame) -> DataFrame:
        """The rows of a batch, each with its own value in ``_name``."""
        own = {f"_{name}": F.array(value) if kind == "top" else value for name, (kind, value) in self.values.items()}
        return self.rows(batch).withColumns(own).withColumn("_old", F.lit(False))

    def scan(self, rows: DataFrame, bounds: ScanBounds) -> DataFrame:
        """``rows`` with the running values of their ``_name`` columns."""
        named = lambda kinds: [(name, kind, F.col(f"_{name}")) for name, (kind, _) in kinds.items()]
        plain = [spec for spec in named(self.values) if spec[1] not in ("top", "previous")]
        if plain:
            rows = running_aggregates(rows, self.keys, self.order, plain, bounds=bounds)
        for name, kind, value in named(self.values):
            if kind == "previous":
                rows = with_previous(rows, self.keys, self.order, value, name, bounds=bounds)
            elif kind == "top":  # a saved row stands for several values
                each = rows.withColumn("_one", F.explode(value))
                rows = running_top_values(each, self.keys, self.order, "_one", self.k, name, bounds=bounds)
        if self.then:
            saved = lambda name, value: F.when(F.col("_old"), F.col(f"_{name}")).otherwise(value) if f"_{name}" in rows.columns else value
            rows = rows.withColumns({f"_{name}": saved(name, value) for name, (_, value) in self.then.items()})
            rows = running_aggregates(rows, self.keys, self.order, named(self.then), bounds=bounds)
        return rows

    def last_values(self, scanned: DataFrame) -> DataFrame:
        """One row for each key, to put in front of its next rows."""
        kept = [F.col(f"_{name}" if kind == "previous" else name).alias(f"_{name}") for name, (kind, _) in (self.values | self.then).items()]
        last = F.max_by(F.struct(*self.order, *kept), F.struct(*self.order))
        return scanned.groupBy(*self.keys).agg(last.alias("_last")).select(*self.keys, "_last.*")


def record_scan(stream: DataFrame, scan: RowScan, path: str, state: str, checkpoint: str, trigger: str | None = None,
                rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> StreamingQuery:
    """Run ``scan`` over ``stream``, with each batch's results in their own folder
    under ``path`` (see :func:`write_batch`) and the saved rows under ``state``."""

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows, keys, untouched = scan.own_values(batch), list(scan.keys), None
        bounds = scan_bounds(rows, scan.order[0], rows_per_bucket)
        newest = rows.agg(F.max(scan.expires[0])).first()[0] if scan.expires else None
        if batch_id:
            schema = scan.last_values(scan.scan(rows, ScanBounds(None, None, 0))).schema
            saved = read_carried(batch.sparkSession, state, schema, batch_id)
            touched = rows.select(*keys).distinct()
            untouched = saved.join(touched, keys, "left_anti")
            before = saved.join(touched, keys, "left_semi").withColumn("_old", F.lit(True))
            rows = rows.unionByName(before, allowMissingColumns=True)
        scanned = scan.scan(rows, bounds).persist()
        try:
            write_batch(scan.report(scanned.where("NOT _old")), path, batch_id)
            after = scan.last_values(scanned)
            after = after.unionByName(untouched) if untouched is not None else after
            if newest is not None:  # later rows are no earlier than this, so what is too old for it can go
                after = after.where(F.col(scan.expires[0]) > newest - scan.expires[1])
            save_carried(after, state, batch_id)
        finally:
            scanned.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run_batch)
    return with_trigger(writer, trigger).start()


def read_results(stream: DataFrame, scan: RowScan, path: str) -> DataFrame:
    """All results that :func:`record_scan` has written for ``stream``."""
    empty = stream.sparkSession.createDataFrame([], stream.schema)
    schema = scan.report(scan.scan(scan.own_values(empty), ScanBounds(None, None, 0))).schema
    return stream.sparkSession.read.schema(schema).parquet(path).select(schema.names)


def running_scan(kind: str, k: int = 3) -> RowScan:
    """Running aggregate per sensor with the columns of its batch form in :mod:`tidewater.operators.running`:
    ``sum``, ``max``, ``max_by``, ``reduce``, ``total``, ``avg``, ``top_k`` or ``histogram``."""
    level, total = F.col("vc"), ("sum", F.col("vc").cast("bigint"))
    one, first_ts = ("sum", F.lit(1).cast("bigint")), ("first", F.col("ts"))
    if kind == "sum":
        return RowScan({"vc_sum": total, "first_ts": first_ts}, lambda r: r.select("seq", "id", F.col("first_ts").alias("ts"), "vc_sum"))
    if kind == "max":
        return RowScan({"vc_max": ("max", level), "first_ts": first_ts}, lambda r: r.select("seq", "id", F.col("first_ts").alias("ts"), "vc_max"))
    if kind == "max_by":
        best = F.struct("vc", (-F.col("seq")).alias("neg_seq"), F.col("seq").alias("max_seq"), "ts")
        return RowScan({"best": ("max", best)}, lambda r: r.select("seq", "id", "best.max_seq", "best.ts", "best.vc"))
    if kind == "reduce":
        return RowScan({"vc_sum": total}, lambda r: r.select("seq", "id", "ts", "vc_sum"))
    if kind == "total":
        return RowScan({"total": total}, lambda r: r.select("seq", "id", "total"))
    if kind == "avg":
        return RowScan({"s": total, "c": one}, lambda r: r.select(
            "seq", "id", int_div(F.col("s"), F.col("c")).cast("double").alias("avg_trunc"), (F.col("s") / F.col("c")).cast("double").alias("avg")))
    if kind == "top_k":
        return RowScan({"top": ("top", level)}, lambda r: r.select("seq", "id", "top"), k=k)
    if kind == "histogram":
        return RowScan({"vc_count": one}, lambda r: r.select("seq", "id", "vc", "vc_count"), keys=("id", "vc"))
    raise ValueError(f"unknown running aggregate {kind!r}")


def jump_scan(limit: int = 10, ttl_seconds: float | None = None, time_col: str = "arrival_time") -> RowScan:
    """Readings that differ from their sensor's previous one by more than ``limit``.  With ``ttl_seconds``
    the previous level counts only if it arrived less than that before, and is 0 otherwise; sensors
    silent for that long are forgotten.  Arrival times must not fall from one batch to the next then."""
    arrived = F.unix_micros(time_col) if ttl_seconds is not None else F.lit(0).cast("bigint")

    def report(rows: DataFrame) -> DataFrame:
        fresh = F.lit(True) if ttl_seconds is None else F.col("_last.t") - F.col("last.t") < int(ttl_seconds * 1_000_000)
        before = F.when(fresh, F.coalesce("last.vc", F.lit(0))).otherwise(0)
        jump = F.abs(F.col("vc").cast("bigint") - F.col("prev_vc").cast("bigint")) > limit
        return rows.withColumn("prev_vc", F.coalesce(before, F.lit(0)).cast("int")).where(jump).select("seq", "id", "vc", "prev_vc")

    return RowScan({"last": ("previous", F.struct("vc", arrived.alias("t")))}, report,
                   expires=None if ttl_seconds is None else ("_last.t", int(ttl_seconds * 1_000_000)))


def word_scan() -> RowScan:
    """The count of each word so far at every occurrence, for tokens ``seq, pos, word``."""
    return RowScan({"cnt": ("sum", F.lit(1).cast("bigint"))}, lambda r: r.select("seq", "pos", "word", "cnt"),
                   keys=("word",), order=("seq", "pos"), rows=lambda tokens: tokens)


def count_window_scan(n: int = 5) -> RowScan:
    """Every ``n`` consecutive readings of a sensor with their summed level, once there are ``n``.

    The sum is what the running total has gained since the window was opened."""
    level = F.col("vc").cast("bigint")
    opening = F.when((F.col("r") - 1) % n == 0, F.struct("r", F.col("seq").alias("first_seq"), (F.col("total") - level).alias("before")))

    def report(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("r") % n == 0).select(
            "id", int_div(F.col("r") - 1, F.lit(n)).alias("window_no"), "opened.first_seq", F.col("seq").alias("last_seq"),
            (F.col("total") - F.col("opened.before")).alias("vc_sum"))

    return RowScan({"r": ("sum", F.lit(1).cast("bigint")), "total": ("sum", level)}, report, then={"opened": ("max", opening)})
