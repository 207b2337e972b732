"""Row-wise projections, filters, labels and routes over sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import wrap_int32

EVEN_PREFIX = "偶数"  # "even"
ODD_PREFIX = "奇数"   # "odd"


def map_project(readings: DataFrame, value: str = "vc", order: str = "seq") -> DataFrame:
    """Double each level (32-bit, wrapping like Java); null stays null."""
    return readings.select(order, wrap_int32(F.col(value).cast("bigint") * 2).alias("vc_doubled"))


def filter_predicate(readings: DataFrame, value: str = "vc", order: str = "seq") -> DataFrame:
    """Readings whose level is even."""
    return readings.where(F.col(value).isNotNull() & (F.col(value) % 2 == 0)).select(order, value)


def filter_by_key(readings: DataFrame, key_value: str = "s1", key: str = "id") -> DataFrame:
    """Readings of one sensor; the comparison is exact and null never matches."""
    return readings.where(F.col(key) == F.lit(key_value))


def label_parity(readings: DataFrame, value: str = "vc", order: str = "seq") -> DataFrame:
    """Prefix each level with the even or odd label; null levels are dropped."""
    v = F.col(value)
    label = F.concat(F.when(v % 2 == 0, F.lit(EVEN_PREFIX)).otherwise(F.lit(ODD_PREFIX)),
                     v.cast("string"))
    return readings.where(v.isNotNull()).select(order, label.alias("label"))


def route(readings: DataFrame, routes: tuple[str, ...] = ("s1", "s2"), key: str = "id",
          default: str = "main") -> DataFrame:
    """Add ``route``: the first of ``routes`` equal to the key, else ``default``."""
    expr = F.lit(default)
    for name in reversed(routes):
        expr = F.when(F.col(key) == F.lit(name), F.lit(name)).otherwise(expr)
    return readings.withColumn("route", expr)


def write_routes(routed: DataFrame, path: str, fmt: str = "parquet",
                 mode: str = "overwrite") -> None:
    """Write each route to its own folder ``path/route=<name>`` in one pass."""
    routed.write.mode(mode).partitionBy("route").format(fmt).save(path)


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge inputs of one schema, keeping every row and duplicate."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def connect_as_text(numbers: DataFrame, number_col: str, texts: DataFrame,
                    text_col: str) -> DataFrame:
    """Merge a number stream and a text stream into one ``value`` text stream:
    numbers rendered in base 10 (nulls dropped), texts unchanged."""
    left = numbers.where(F.col(number_col).isNotNull()).select(
        F.col(number_col).cast("string").alias("value"))
    return left.unionByName(texts.select(F.col(text_col).alias("value")))
