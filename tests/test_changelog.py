"""Version history and lost changes, with one busy product over several stretches of the log."""

import random

import pytest

from tests.conftest import data_root, normalize
from tests.test_cdc import envelope, messages
from tidewater.operators import cdc, changelog
from tidewater.sources.tables import read_table


@pytest.mark.parametrize("stretch", [1 << 26, 40])
def test_busy_product(spark, stretch):
    draw = random.Random(1)
    rows, image = [], None  # made-up changes of one product
    for i in range(60):
        op = "c" if image is None else draw.choice("uuud")
        after = None if op == "d" else (7, f"n{i}", None, i)
        lost = i in (20, 41)
        rows.append((op, image, after, 10 * (i % 30), f"bin.{i // 30}", lost))
        image = after
    kept = [envelope(op, b, a, pos, file=f) for op, b, a, pos, f, lost in rows if not lost]
    sent = kept + draw.sample(kept, 9)
    draw.shuffle(sent)
    changes = changelog.distinct_changes(messages(spark, [*sent, envelope("r", None, (8, "x", "y", 1), 4), None, "junk"]))
    got = changelog.history(changes, stretch).where("id = 7").orderBy("version_no").collect()
    alive = [r for r in rows if not r[5]]
    assert [(r.version_no, r.op, r.age) for r in got] == [(n, r[0], r[2][3]) for n, r in enumerate((r for r in alive if r[0] != "d"), 1)]
    assert [r.version_no for r in got if r.valid_to is None] == ([len(got)] if alive[-1][0] != "d" else [])
    check = {r.id: r for r in changelog.log_gaps(changes, stretch).collect()}
    assert (check[7].changes, check[7].repeats, check[7].gaps) == (58, 9, 2) and check[8].gaps == 0


def test_open_versions_are_the_mirror(spark):
    log = read_table(spark, data_root("sf0.001"), "cdc_envelopes")
    open_ = changelog.history(changelog.distinct_changes(log), 2000).where("valid_to IS NULL")
    mirror = cdc.present_rows(cdc.latest_per_key(cdc.unwrap(log)))
    assert normalize(open_.select("id", "name", "description").collect()) == normalize(mirror.collect())
