"""Change envelopes: cleaning, unwrapping, flat JSON and reduction."""

import json

from tests.conftest import normalize
from tidewater.operators import cdc


def envelope(op, before, after, pos, row=0, file="mysql-bin.000089"):
    img = lambda v: None if v is None else {"id": v[0], "name": v[1], "description": v[2], "age": v[3]}
    return json.dumps({"before": img(before), "after": img(after),
                       "source": {"version": "1", "connector": "mysql", "name": "n", "ts_ms": 0,
                                  "snapshot": "false", "db": "test", "sequence": None,
                                  "table": "products", "server_id": 1, "gtid": None, "file": file,
                                  "pos": pos, "row": row, "thread": None, "query": None},
                       "op": op, "ts_ms": 1, "transaction": None}, separators=(",", ":"))


def messages(spark, values):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                                 "partition_id int, record_offset long, value string")


CREATE = envelope("c", None, (39, "m", "girl", 20), 6265)
UPDATE = envelope("u", (39, "m", "girl", 20), (39, "m", "girl", 30), 6826)
DELETE = envelope("d", (39, "m", "girl", 30), None, 7122)


def test_flat_json_fixture(spark):
    df = messages(spark, [CREATE, UPDATE, DELETE, None])
    got = [r.value for r in cdc.flat_json(cdc.unwrap(df)).orderBy("record_offset").collect()]
    assert got == ['{"age":20,"description":"girl","id":39,"name":"m","op":"c"}',
                   '{"age":30,"description":"girl","id":39,"name":"m","op":"u"}',
                   '{"age":30,"description":"girl","id":39,"name":"m","op":"d"}']


def test_junk_is_dropped(spark):
    # Made-up broken messages: truncated JSON, arrays, blank and 'null' texts.
    junk = [None, "", "   ", "null", " null\t", "NULL", CREATE[:40], "[1,2]", '"text"',
            envelope("x", None, (1, "a", "b", 1), 1), envelope("c", None, None, 2)]
    df = messages(spark, junk)
    kept = [r.value for r in cdc.drop_tombstones(df).collect()]
    assert None not in kept and "NULL" in kept and "null" not in kept and len(kept) == 6
    assert cdc.unwrap(df).count() == 0


def test_reduce_ignores_replays_and_order(spark):
    # Replayed create arrives after the delete; the delete must win.
    df = messages(spark, [UPDATE, CREATE, DELETE, CREATE, UPDATE,
                          envelope("r", None, (40, None, "x", None), 4),
                          envelope("c", None, (41, "n", None, 5), 8000, row=1)])
    latest = cdc.latest_per_key(cdc.unwrap(df))
    assert normalize(latest.select("id", "op").collect()) == [(39, "d"), (40, "r"), (41, "c")]
    assert normalize(cdc.live_rows(latest).collect()) == [(41, "n", None, 5, "c")]
    assert [r.id for r in cdc.live_rows(latest, include_snapshot=True).collect()].count(40) == 1
    assert normalize(cdc.present_rows(latest).collect()) == [(40, None, "x"), (41, "n", None)]
    msgs = dict((r.key, r.value) for r in cdc.upsert_messages(latest).collect())
    assert msgs['{"id":39}'] is None
    assert msgs['{"id":40}'] == '{"id":40,"name":null,"description":"x"}'
