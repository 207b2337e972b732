"""Helpers for tests: chunked inputs for streams and small frames."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq


def write_chunks(pdf, folder, n_chunks, schema=None, first=0):
    """Write ``pdf`` (already in arrival order) as ``n_chunks`` Parquet files
    with modification times whole seconds apart, so a file stream reads them in
    order.  ``first`` puts them after that many chunks written before."""
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-len(pdf) // n_chunks))
    now = int(time.time()) - 10_000 + 10 * first
    paths = []
    for i in range(n_chunks):
        part = pdf.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


def arrow_schema(spark_schema):
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(spark_schema)
