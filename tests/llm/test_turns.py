"""Repairs of conversations against a search through all edits.  The chat turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from tidewater.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, `first` int"
SPACES = " \t\n\x0b\x0c\r"


def plain(rows):
    """The report on one conversation, from its rows in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        ends = text.rstrip(SPACES)[-1:]
        faults.append("blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, shape, inserted):
        """Cost, audit and repaired lines from row ``i`` on; ``shape``: the last role's initial."""
        ways = [(0, "", ())] if i == len(rows) and shape in ("", "a") else []
        for role in ("user", "assistant"):
            if (shape, role[0]) in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
                if inserted < 3:
                    c, a, t = best(i, role[0], inserted + 1)
                    ways.append((c + 2, "I" + a, (f"{role}:", *t)))
                if i < len(rows) and faults[i] not in ("blank", "duplicate"):
                    c, a, t = best(i + 1, role[0], 0)
                    ways.append((c + 2 + (faults[i] == "truncated"), "R" + a, (f"{role}:{rows[i][2]}", *t)))
        if i < len(rows):
            _, role, text = rows[i]
            c, a, t = best(i + 1, shape, 0)
            ways.append((c + 3, "D" + a, t))
            if faults[i] not in ("blank", "duplicate") and (shape, role[:1]) in (("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")):
                c, a, t = best(i + 1, role[0], 0)
                ways.append((c + (faults[i] == "truncated"), "K" + a, (f"{role}:{text}", *t)))
        return min(ways, default=(10 ** 6, "", ()))

    cost, audit, lines = best(0, "", 0)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def odd_conversations(n):
    draw = random.Random(n)
    rows = []
    for conv in range(n):
        roles = draw.choice([["user"], ["user", "assistant"], ["system", "user", "assistant"], ["user", "assistant", "tool", ""]])
        for turn in range(draw.randint(1, 12)):
            role = draw.choice(roles) if draw.random() < 0.5 else ("user", "assistant")[turn % 2]
            text = draw.choice(["Yes.", "No!", " ", "", "and then", "Why? \n", "é", f"{turn}."])
            rows += [(conv, draw.choice([turn, turn, turn, None, turn + 3]), role, text)] * draw.choice([1, 1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("chunk_turns", [1, 3, 1 << 16])
def test_equals_search_through_all_edits(spark, chunk_turns):
    rows = odd_conversations(120)
    rows += [(1000, i, "user", f"{i}.") for i in range(60)]  # long runs that no chunk can decide alone
    rows += [(1001, i, "tool", f"{i}.") for i in range(60)] + [(1002, i, "user", ".") for i in range(40)]
    rows += [(None, 1, "user", "Yes."), (None, 2, "assistant", "No.")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(7)
    got = turns.describe_repairs(turns.plan_repairs(table, chunk_turns=chunk_turns)).collect()
    talks = {}
    for conv, *row in rows:
        talks.setdefault(conv, []).append(tuple(row))
    start = lambda text: (text[:64], hashlib.sha256(b"").digest())
    order = lambda r: (r[0] is not None, r[0] or 0, r[1], start(r[2]))
    want = {conv: plain(sorted(said, key=order)) for conv, said in talks.items()}
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[1:] == want[r.conversation], (r.conversation, talks[r.conversation])


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", " "), (1, 3, "user", "Thanks."), (2, 0, "user", None)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = turns.repaired_turns(turns.plan_repairs(table)).orderBy("conversation", "place", "step")
    assert [(r.role, r.text) for r in got.collect()] == [("system", "Be kind."), ("user", ""), ("assistant", "Hello."), ("user", "Thanks."), ("assistant", "")]
    empty = turns.plan_repairs(table.limit(0))
    assert turns.describe_repairs(empty).count() == turns.repaired_turns(empty).count() == 0
