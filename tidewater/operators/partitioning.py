"""Redistributing rows: by key, at random (retry-stable) or round-robin.

Each function returns the rows with ``partition_no``, the partition that
holds the row after the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, n: int = 4, key: str = "id") -> DataFrame:
    """Hash-partition on ``key``: equal keys (null included) share a partition."""
    return df.repartition(n, F.col(key)).withColumn("partition_no", F.spark_partition_id())


def partition_random(df: DataFrame, n: int = 4, seed: int = 42, row_id: str = "seq") -> DataFrame:
    """Spread rows evenly by a seeded hash of the row id.  The assignment
    depends only on the row and the seed, so a retried task sends every row
    to the same partition again, and a hot key is spread like any other."""
    return (df.repartition(n, F.xxhash64(F.col(row_id), F.lit(seed)))
            .withColumn("partition_no", F.spark_partition_id()))


def partition_rebalance(df: DataFrame, n: int = 4) -> DataFrame:
    """Round-robin: partition sizes differ by at most one per input partition."""
    return df.repartition(n).withColumn("partition_no", F.spark_partition_id())
