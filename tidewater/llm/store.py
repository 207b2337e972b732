"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewater.session import run_dir


def widened(schema: StructType, more: str) -> StructType:
    """``schema`` followed by the columns that ``more`` declares."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Cuts the lineage: later steps neither recompute ``df`` nor depend on the
    executors that made it.  Each call writes to a new folder, which can be
    removed once the results that read it have been saved.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
