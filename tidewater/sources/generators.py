"""Generated rows: numbered text lines and rule-based tables.

Values come from ``spark.range`` and seeded hashes of the row's position, so
they do not depend on partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered_rows(spark: SparkSession, n: int, start: int = 0,
                  prefix: str = "Number:") -> DataFrame:
    """``n`` rows ``value = prefix || i`` for i from ``start``."""
    return spark.range(start, start + n).select(F.concat(F.lit(prefix), F.col("id").cast("string"))
                                                .alias("value"))


def hashed_int(position, seed: int, column: str, lo: int, hi: int):
    """A value in ``[lo, hi]`` drawn from a seeded hash of ``position``."""
    h = F.xxhash64(position, F.lit(seed), F.lit(column))
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def generated_table(spark: SparkSession, n: int, seed: int = 42, first: int = 1) -> DataFrame:
    """Rows ``(id INT 1-10, ts BIGINT first..first+n-1, vc INT 1-100)``."""
    ts = F.col("id")
    return spark.range(first, first + n).select(
        hashed_int(ts, seed, "id", 1, 10).alias("id"),
        ts.alias("ts"),
        hashed_int(ts, seed, "vc", 1, 100).alias("vc"))


def rate_numbers(spark: SparkSession, rows_per_second: int = 2, start: int = 0,
                 prefix: str = "Number:") -> DataFrame:
    """Unbounded stream of numbered text rows at a fixed rate."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.concat(F.lit(prefix), (F.col("value") + start).cast("string")).alias("value"))
