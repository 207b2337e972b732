"""Every job with expected-result SQL returns exactly the SQL's rows on the whole
sample tables (order-insensitive), and a non-empty result."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import data_root, normalize
from tidewater.plans import (
    cdc_jobs, join_jobs, report_jobs, sensor_jobs, sql_jobs, stream_jobs, text_jobs, window_jobs,
)

MODULES = [sensor_jobs, window_jobs, join_jobs, text_jobs, sql_jobs, cdc_jobs, report_jobs, stream_jobs]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_")]


def _as_text(df):
    """Timestamps rendered as text, so instants beyond year 9999 compare too."""
    cols = [F.date_format(c.name, "yyyy-MM-dd HH:mm:ss").alias(c.name)
            if isinstance(c.dataType, T.TimestampType) else F.col(c.name) for c in df.schema]
    return df.select(*cols)


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_sql(spark, duck, module, name):
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    got_df = _as_text(job(spark, data_root()))
    got = normalize(got_df.collect())
    rel = duck.sql(sql)
    exprs = [f"strftime(\"{c}\", '%Y-%m-%d %H:%M:%S') AS \"{c}\"" if str(t).startswith("TIMESTAMP")
             else f'"{c}"' for c, t in zip(rel.columns, rel.types)]
    want = normalize(duck.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall())
    want = normalize([tuple(v.lstrip("+") if isinstance(v, str) else v for v in r) for r in want])
    got = normalize([tuple(v.lstrip("+") if isinstance(v, str) else v for v in r) for r in got])
    assert got, "empty result"
    assert got == want
