import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    # Tests set their own shared folder only when the session names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidewater-test-"))
    yield session


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    root = data_root()
    for name in ("readings", "sensor_lines", "word_lines", "cdc_envelopes",
                 "thresholds", "marks", "probes"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def normalize(rows):
    def cell(x):
        if isinstance(x, list):
            return tuple(cell(v) for v in x)
        if isinstance(x, dict):
            return tuple(sorted(x.items()))
        return x
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)
