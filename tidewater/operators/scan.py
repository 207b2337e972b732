"""Ordered per-key scans that stay parallel when one key is hot.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` sends every
row of a key to one task.  When one sensor (or word, or product) holds a large
share of the data that task becomes the whole job.  The scans here split the
order column into contiguous ranges ("buckets") sized from the data:

1. inside each ``(key, bucket)`` the window runs as usual, so a hot key is
   spread over as many tasks as it has buckets;
2. a per-``(key, bucket)`` summary (one row per group, from a partial
   aggregation) is scanned over the buckets of each key to get the value
   carried into every bucket from the ones before it;
3. the carry is joined back on ``(key, bucket)`` and combined with the
   in-bucket result.

Steps 1 and 3 share one hash exchange of the rows on ``(key, bucket)`` and one
sort; only the small summary moves a second time.  The exchange has a partition
for every ``ROWS_PER_TASK`` rows, so what a task sorts in memory stays the same
when the table grows.  Bucket bounds are measured once when
the scan is built (count and range, plus approximate quantiles when more
than one bucket is needed) and enter the plan as constants, so retried tasks
recompute the same buckets.  Input that fits one bucket skips steps 2 and 3.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"

# Rows per bucket over all keys: the most rows one key can put in one task.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Rows over all keys and buckets that a task gets on average.
ROWS_PER_TASK = 250_000


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def _spec(cols: Sequence[str]):
    return Window.partitionBy(*cols) if cols else Window


@dataclass(frozen=True)
class ScanBounds:
    """How to cut an order column into buckets: its range, its row count and,
    for more than one bucket, the split points (ascending)."""
    lo: int | None
    hi: int | None
    n: int
    splits: tuple[float, ...] = ()

    @property
    def single(self) -> bool:
        return len(self.splits) == 0

    @property
    def tasks(self) -> int:
        """Partitions for the measured rows, with about ``ROWS_PER_TASK`` in each."""
        return max(1, -(-self.n // ROWS_PER_TASK))


def scan_bounds(df: DataFrame, on: str | Column, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                balance: str = "quantile", weight: Column | None = None) -> ScanBounds:
    """Measure ``on`` once: count, range and, when more than one bucket is
    needed, split points at approximate quantiles (or equal widths with
    ``balance="width"``).  Bounds measured on a table also serve any subset
    of its rows: buckets stay contiguous ranges of the order.  ``weight``
    counts each row as that many scanned rows (for a scan over rows that
    each expand into several, measured before the expansion)."""
    on_col = (F.col(on) if isinstance(on, str) else on).cast("bigint")
    count = F.count(on_col) if weight is None else F.sum(F.when(on_col.isNotNull(), weight))
    stats = df.agg(F.min(on_col).alias("lo"), F.max(on_col).alias("hi"),
                   F.coalesce(count, F.lit(0)).alias("n")).first()
    n = int(stats.n or 0)
    n_buckets = max(1, -(-n // rows_per_bucket))
    if n_buckets == 1 or stats.lo == stats.hi:
        return ScanBounds(stats.lo, stats.hi, n)
    lo, hi = int(stats.lo), int(stats.hi)
    if balance == "quantile":
        probe = df.select(on_col.cast("double").alias("_bkey"))
        probs = [i / n_buckets for i in range(1, n_buckets)]
        points = probe.approxQuantile("_bkey", probs, min(0.01, 0.25 / n_buckets))
    else:
        width = (hi - lo) / n_buckets
        points = [lo + width * i for i in range(1, n_buckets)]
    return ScanBounds(lo, hi, n, tuple(sorted(set(points))))


def _apply_bounds(df: DataFrame, on_col: Column, bounds: ScanBounds) -> DataFrame:
    """Add ``_bucket`` by binary search of ``on_col`` over the split points
    (Spark ML's ``Bucketizer``, evaluated in the JVM)."""
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *bounds.splits, float("inf")]
    probe = df.withColumn("_bkey", on_col.cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_bkey", outputCol="_bidx",
                          handleInvalid="keep").transform(probe)
    return bucketed.withColumn(BUCKET, F.col("_bidx").cast("bigint")).drop("_bkey", "_bidx")


class Scan:
    """Bucketed ordered scan of ``df`` per ``keys`` in ``order``.

    ``bucket_on`` (default: the first order column) must be an integer
    column that never decreases along ``order``.  ``keys`` may be empty for a
    scan over the whole table.

    The bucket bounds come from the data when the scan is built: one small
    aggregation (count, min, max of ``bucket_on``) decides how many buckets
    are needed, and when there is more than one, approximate quantiles place
    the bounds so that each bucket holds about ``rows_per_bucket`` rows even
    if arrivals come in bursts (``balance="width"`` uses equal-width ranges
    instead and skips the quantile pass).  Any bounds give the same results,
    since buckets are only contiguous ranges of the order; the bounds decide
    how evenly the work spreads.  When everything fits in one bucket
    (``single``) the scan is a plain per-key window and the carry step is
    skipped.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 bucket_on: str | Column | None = None,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, balance: str = "quantile",
                 bounds: ScanBounds | None = None):
        if df.isStreaming:
            raise TypeError("ordered scans need the whole input; on a stream use the forms in "
                            "tidewater.streaming (scans, lateness, alerts) or run the scan "
                            "inside foreachBatch")
        self.keys = list(keys)
        self.order = list(order)
        on = bucket_on if bucket_on is not None else self.order[0]
        on_col = (F.col(on) if isinstance(on, str) else on).cast("bigint")
        if bounds is None:
            bounds = scan_bounds(df, on_col, rows_per_bucket, balance)
        self.bounds = bounds
        self.single = bounds.single
        if self.single:
            self.df = df.withColumn(BUCKET, F.lit(0).cast("bigint"))
            self.part = list(self.keys)
        else:
            self.df = _apply_bounds(df, on_col, bounds)
            self.part = self.keys + [BUCKET]

    # Windows inside one (key, bucket) group (one key when ``single``).
    @property
    def within(self):
        return _spec(self.part).orderBy(*self.order)

    @property
    def upto(self):
        return self.within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def before(self):
        return self.within.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def whole_key(self):
        """All rows of the key, in order (for ``single`` scans)."""
        return _spec(self.keys).orderBy(*self.order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)

    # Windows over the per-(key, bucket) summary table.
    @property
    def buckets(self):
        return _spec(self.keys).orderBy(BUCKET)

    @property
    def earlier_buckets(self):
        return self.buckets.rowsBetween(Window.unboundedPreceding, -1)

    def summarize(self, *aggs: Column, source: DataFrame | None = None) -> DataFrame:
        return (source if source is not None else self.df).groupBy(*self.keys, BUCKET).agg(*aggs)

    @property
    def rows(self) -> DataFrame:
        """The rows for the windows inside the groups.  With more than one bucket they are
        dealt out here: adaptive execution would merge small partitions into ever larger ones."""
        if self.single:
            return self.df
        return self.df.repartition(self.bounds.tasks, *self.part)

    def attach(self, carry: DataFrame, df: DataFrame | None = None) -> DataFrame:
        return (df if df is not None else self.rows).join(carry, on=self.keys + [BUCKET], how="left")

    def last_in_order(self, value: Column) -> Column:
        """Aggregate: ``value`` at the last row in scan order of a group.  The fields of a
        struct are picked one by one: Spark aggregates plain values without sorting the rows."""
        order = F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        kind = self.df.select(value.alias("v")).schema["v"].dataType
        if not isinstance(kind, StructType):
            return F.max_by(value, order)
        fields = F.struct(*[F.max_by(value[name], order).alias(name) for name in kind.names])
        return F.when(F.max_by(value.isNotNull(), order), fields)


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       specs: Sequence[tuple[str, str, Column]],
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       bucket_on: str | Column | None = None,
                       bounds: ScanBounds | None = None, one_exchange: bool = False) -> DataFrame:
    """Add running aggregates per key in ``order``, up to and including each row.

    ``specs`` holds ``(name, kind, value)`` with kind ``sum``, ``count``,
    ``max``, ``min``, ``first`` or ``total``; ``max``/``min`` accept structs,
    which gives arg-max style results, ``first`` is the value at the key's
    first row and ``total`` the sum over all the key's rows.  Sums and counts
    come out as BIGINT.

    ``one_exchange`` summarizes the buckets after the rows are dealt out, not before.  It suits
    structs, for which Spark sorts what it aggregates, if the values use every column of ``df``:
    then both steps share the exchange.
    """
    scan = Scan(df, keys, order, bucket_on, rows_per_bucket, bounds=bounds)
    if scan.single:
        out = scan.df
        for name, kind, value in specs:
            if kind in ("sum", "count"):
                agg = F.sum(value) if kind == "sum" else F.count(value)
                out = out.withColumn(name, agg.over(scan.upto).cast("bigint"))
            elif kind in ("max", "min"):
                out = out.withColumn(name, (F.max if kind == "max" else F.min)(value).over(scan.upto))
            elif kind == "first":
                out = out.withColumn(name, F.first(value).over(scan.whole_key))
            elif kind == "total":
                out = out.withColumn(name, F.sum(value).over(scan.whole_key).cast("bigint"))
            else:
                raise ValueError(f"unknown running aggregate kind {kind!r}")
        return out.drop(BUCKET)
    scan_order = F.col(scan.order[0]) if len(scan.order) == 1 else F.struct(*scan.order)
    summary_aggs, carry_cols = [], []
    for name, kind, value in specs:
        part_name, carry_name = f"_p_{name}", f"_c_{name}"
        if kind in ("sum", "count"):
            agg = F.sum(value) if kind == "sum" else F.count(value)
            summary_aggs.append(agg.cast("bigint").alias(part_name))
            carry_cols.append(F.sum(part_name).over(scan.earlier_buckets).alias(carry_name))
        elif kind in ("max", "min"):
            agg = F.max(value) if kind == "max" else F.min(value)
            summary_aggs.append(agg.alias(part_name))
            win = F.max if kind == "max" else F.min
            carry_cols.append(win(part_name).over(scan.earlier_buckets).alias(carry_name))
        elif kind == "first":
            summary_aggs.append(F.struct(F.min_by(value, scan_order).alias("v")).alias(part_name))
            whole = scan.buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            carry_cols.append(F.first(part_name).over(whole).alias(carry_name))
        elif kind == "total":
            summary_aggs.append(F.sum(value).cast("bigint").alias(part_name))
            whole = scan.buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            carry_cols.append(F.sum(part_name).over(whole).alias(carry_name))
        else:
            raise ValueError(f"unknown running aggregate kind {kind!r}")
    summary = scan.summarize(*summary_aggs, source=scan.rows if one_exchange else None)
    carry = summary.select(*scan.keys, BUCKET, *carry_cols)
    local = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
    # The windows come before the join, which then needs no sort of its own.
    out = scan.attach(carry, scan.rows.withColumns(
        {f"_l_{name}": local[kind](value).over(scan.upto) for name, kind, value in specs if kind in local}))
    for name, kind, _ in specs:
        carry_col, cur = F.col(f"_c_{name}"), F.col(f"_l_{name}")
        if kind in ("sum", "count"):
            out = out.withColumn(name, F.coalesce(carry_col, F.lit(0)) + cur.cast("bigint"))
        elif kind == "max":
            out = out.withColumn(name, F.greatest(carry_col, cur))
        elif kind == "first":
            out = out.withColumn(name, carry_col["v"])
        elif kind == "total":
            out = out.withColumn(name, carry_col.cast("bigint"))
        else:
            out = out.withColumn(name, F.least(carry_col, cur))
    drop = [BUCKET] + [f"{part}{n}" for n, _, _ in specs for part in ("_c_", "_l_")]
    return out.drop(*drop)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  value: Column, name: str,
                  rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                  bucket_on: str | Column | None = None,
                  bounds: ScanBounds | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the key's previous row in ``order`` (null
    for the first row).  ``value`` may be a struct."""
    scan = Scan(df, keys, order, bucket_on, rows_per_bucket, bounds=bounds)
    wrapped = F.struct(value.alias("v"))
    if scan.single:
        return scan.df.withColumn(name, F.lag(wrapped).over(scan.within)["v"]).drop(BUCKET)
    summary = scan.summarize(F.struct(scan.last_in_order(value).alias("v")).alias("_last"))
    carry = summary.select(*scan.keys, BUCKET, F.lag("_last").over(scan.buckets).alias("_carry"))
    out = scan.attach(carry, scan.rows.withColumn("_before", F.lag(wrapped).over(scan.within)))
    return out.withColumn(name, F.coalesce("_before", "_carry")["v"]).drop("_before", "_carry", BUCKET)


def chained_top(df: DataFrame, upto, row_window, value: str, k: int,
                prefix: str = "_m") -> tuple[DataFrame, list[str]]:
    """The k largest values so far (duplicates kept) as columns m1 >= ... >= mk.

    m1 is the running maximum; m(j+1) is the running maximum of
    ``least(value, previous row's mj)``, null while that previous mj is null.
    Each level is one more window over the same partitioning, so no shuffle is
    added and no growing list is kept per row.
    """
    names = [f"{prefix}{j}" for j in range(1, k + 1)]
    out = df.withColumn(names[0], F.max(value).over(upto))
    for j in range(1, k):
        prev = F.lag(names[j - 1]).over(row_window)
        cand = F.when(prev.isNull(), F.lit(None)).otherwise(F.least(F.col(value), prev))
        out = out.withColumn(f"{prefix}c{j}", cand)
        out = out.withColumn(names[j], F.max(f"{prefix}c{j}").over(upto)).drop(f"{prefix}c{j}")
    return out, names


def running_top_values(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       value: str, k: int, name: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                       bounds: ScanBounds | None = None) -> DataFrame:
    """Add ``name``: array of the k largest ``value`` so far per key, descending."""
    scan = Scan(df, keys, order, None, rows_per_bucket, bounds=bounds)
    win, mcols = chained_top(scan.rows, scan.upto, scan.within, value, k)
    local = F.filter(F.array(*[F.col(c) for c in mcols]), lambda x: x.isNotNull())
    win = win.withColumn("_local", local).drop(*mcols)
    if scan.single:
        return win.withColumnRenamed("_local", name).drop(BUCKET)
    # Top k of each (key, bucket): the in-bucket result at its last row.
    last = F.max_by("_local", F.col(scan.order[0]) if len(scan.order) == 1 else F.struct(*scan.order))
    summary = scan.summarize(last.alias("_bt"), source=win)
    # Prefix top k over earlier buckets: explode the <= k values per bucket and
    # run the same chained maxima over the small table.
    exploded = summary.select(*scan.keys, BUCKET, F.posexplode("_bt").alias("_i", "_v"))
    ex_spec = _spec(scan.keys).orderBy(BUCKET, "_i")
    ex_upto = ex_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ex, ecols = chained_top(exploded, ex_upto, ex_spec, "_v", k, prefix="_e")
    incl = ex.groupBy(*scan.keys, BUCKET).agg(
        F.max_by(F.array(*[F.col(c) for c in ecols]), F.col("_i")).alias("_incl"))
    carry = incl.select(*scan.keys, BUCKET, F.lag("_incl").over(scan.buckets).alias("_carry"))
    out = scan.attach(carry, win)
    merged = F.concat(F.coalesce(F.filter("_carry", lambda x: x.isNotNull()),
                                 F.array().cast(f"array<{df.schema[value].dataType.simpleString()}>")),
                      F.col("_local"))
    return (out.withColumn(name, F.slice(F.sort_array(merged, asc=False), 1, k))
            .drop("_local", "_carry", BUCKET))
