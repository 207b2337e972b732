"""The change log as a whole: versions of every row, altered fields, lost changes.

A row's changes are ordered by their source position.  A row that changes all
the time would put its whole history into one task, so the log is cut into
stretches of ``stretch`` bytes within each log file; a stretch can only hold so
many changes.  What a change needs from its neighbours is taken within the stretch,
and one summary row for each stretch hands it across.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.cdc import POSITION, _envelopes

STRETCH_BYTES = 1 << 26
FIELDS = ("name", "description", "age")


def distinct_changes(messages: DataFrame, value: str = "value") -> DataFrame:
    """Each change once: ``id``, its position, ``op``, ``changed_at`` (epoch
    milliseconds), the images ``before`` and ``after`` (null where missing) and
    ``copies``, the number of messages that brought it.  Changes without an id are skipped."""
    image = lambda side: F.when(F.col(f"_e.{side}").isNotNull(), F.struct(*[F.col(f"_e.{side}.{c}").alias(c) for c in FIELDS])).alias(side)
    place = [F.col(f"_e.source.{c}").alias(f"source_{c}") for c in ("file", "pos", "row")]
    changes = _envelopes(messages, value, ()).where("_img.id IS NOT NULL").select(
        F.col("_img.id").alias("id"), *place, F.struct(F.col("_e.op").alias("op"), F.col("_e.source.ts_ms").alias("changed_at"), image("before"), image("after")).alias("c"))
    return changes.groupBy("id", *POSITION).agg(F.min("c").alias("c"), F.count(F.lit(1)).alias("copies")).select("id", *POSITION, "c.*", "copies")


def along_log(changes: DataFrame, specs: Sequence[tuple[str, str, Column]], stretch: int = STRETCH_BYTES) -> DataFrame:
    """Add columns that depend on the other changes of an id.  ``specs`` holds
    ``(name, kind, value)``: ``value`` of the ``previous`` or ``next`` change (null at
    the ends), or the number of changes up to this one for which it is true (``count``)."""
    rows = (changes.withColumn("_file", F.coalesce("source_file", F.lit("")))
            .withColumn("_stretch", F.coalesce(F.expr(f"source_pos div {stretch}"), F.lit(-1))))
    keys = ["id", "_file", "_stretch"]
    within = Window.partitionBy(*keys).orderBy(*POSITION)
    across = Window.partitionBy("id").orderBy("_file", "_stretch")
    summary, carried, columns = [], [], {}
    for name, kind, value in specs:
        held, place = F.struct(value.alias("v")), F.struct(*POSITION)
        if kind == "count":
            summary.append(F.count(F.when(value, 1)).alias(name))
            carried.append((F.sum(name).over(across) - F.col(name)).alias(f"_{name}"))
            columns[name] = F.col(f"_{name}") + F.count(F.when(value, 1)).over(within)
        else:
            shift, edge = (F.lag, F.max_by) if kind == "previous" else (F.lead, F.min_by)
            summary.append(edge(held, place).alias(name))
            carried.append(shift(name).over(across).alias(f"_{name}"))
            columns[name] = F.coalesce(shift(held).over(within), F.col(f"_{name}"))["v"]
    met = rows.join(rows.groupBy(*keys).agg(*summary).select(*keys, *carried), keys)
    return met.withColumns(columns).drop("_file", "_stretch", *[f"_{name}" for name, _, _ in specs])


def history(changes: DataFrame, stretch: int = STRETCH_BYTES) -> DataFrame:
    """Every version a row has had and the time it held: from the change that
    made it to the next change of the same id, whatever that did."""
    found = along_log(changes, [("version_no", "count", F.col("op") != "d"), ("valid_to", "next", F.col("changed_at"))], stretch)
    return found.where("op <> 'd'").select("id", "version_no", "op", "after.*", F.col("changed_at").alias("valid_from"), "valid_to")


def log_gaps(changes: DataFrame, stretch: int = STRETCH_BYTES) -> DataFrame:
    """For each id the number of ``changes``, ``repeats`` of their messages, ``gaps`` and ``first_gap_at``.

    A gap is a change whose image before differs from what the change before it
    left: something between them is missing from the log.  Snapshot reads start afresh."""
    left = F.when(F.col("op") != "d", F.col("after"))
    found = along_log(changes, [("_left", "previous", left)], stretch)
    gap = (F.col("op") != "r") & ~F.col("before").eqNullSafe(F.col("_left"))
    return found.groupBy("id").agg(
        F.count(F.lit(1)).alias("changes"), F.sum(F.col("copies") - 1).alias("repeats"), F.count(F.when(gap, 1)).alias("gaps"),
        F.min_by("changed_at", F.when(gap, F.struct(*POSITION))).alias("first_gap_at"))


def altered_fields(changes: DataFrame) -> DataFrame:
    """One row for each field that a change altered, with its old and new value as text."""
    field = lambda c: F.struct(F.lit(c).alias("field"), F.col(f"before.{c}").cast("string").alias("old_value"), F.col(f"after.{c}").cast("string").alias("new_value"))
    return (changes.select("id", *POSITION, "op", "changed_at", F.inline(F.array(*map(field, FIELDS))))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("id", *POSITION, "field", "op", "changed_at", "old_value", "new_value"))
