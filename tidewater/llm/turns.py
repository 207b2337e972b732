"""Repairs the structure of conversations with the fewest and cheapest edits.

A repaired conversation is empty, or has user and assistant in turn, after at most one
system turn.  The cheapest edits are a shortest path: after each turn the conversation is
in one of four states, and the cost of finishing from each state follows from the costs
one turn later.  Long conversations are cut into chunks that work in parallel.  What
follows a chunk is not known yet, so it starts from speculative cost vectors: from every one
that can occur.  Most of them soon differ by a constant only, and then what follows no longer
matters.  Passes over the chunks, one small row for each, hand vectors on to those that are
still open, over twice as many chunks each time.  With the costs stitched together, every chunk
traces the cheapest edits forward.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.manifest import row_digest
from tidewater.llm.store import stored, widened

CHUNK_TURNS = 1 << 16
SPACE = " \t\n\x0b\x0c\r"

DELETE, REROLE, INSERT, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn is free
START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn so far
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
CLOSING = (0, 2 * INSERT, INSERT, 0)  # cost of finishing when no turn is left
KINDS = "suaoSUAOd"  # initial of a turn's role, o for others; upper case if truncated; d: has to be deleted


def _written(state: int) -> str:
    """The role that an inserted or changed turn can have here."""
    return "a" if state == USER else "u"


def _costs_before(kind: str, after: tuple[int, ...]) -> list[int]:
    if kind == "d":
        return [DELETE + x for x in after]
    cut = TRUNCATED * kind.isupper()
    least = []
    for state in range(4):
        ways = [DELETE + after[state], REROLE + cut + after[NEXT[state, _written(state)]]]
        if (to := NEXT.get((state, kind.lower()))) is not None:
            ways.append(cut + after[to])
        least.append(min(ways))
    for _ in range(3):
        least = [min(x, INSERT + least[NEXT[state, _written(state)]]) for state, x in enumerate(least)]
    return least


def _edits(kind: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The cheapest edits at one turn, of equal ones the first in the order delete, insert, keep, rerole,
    and the state after it: ``D``, ``K``, a capital for a changed role, a small letter for a turn inserted before."""
    if kind == "d":
        return "D", state
    costs, cut, made = _costs_before(kind, after), TRUNCATED * kind.isupper(), ""
    while True:
        role = _written(state)
        if costs[state] == DELETE + after[state]:
            return made + "D", state
        if costs[state] == INSERT + costs[NEXT[state, role]]:
            made, state = made + role, NEXT[state, role]
            continue
        to = NEXT.get((state, kind.lower()))
        if to is not None and costs[state] == cut + after[to]:
            return made + "K", to
        return made + role.upper(), NEXT[state, role]


@cache
def _tables() -> tuple[np.ndarray, list[list[list[tuple[str, int]]]]]:
    """All cost vectors that can occur, up to a constant, are numbered from ``CLOSING`` = 0 on.  For each kind of
    turn and number of the vector after it: the number of the vector before it, and the edits for each state."""
    vectors, before = [CLOSING], []
    for v in vectors:
        row = []
        for kind in KINDS:
            costs = _costs_before(kind, v)
            level = tuple(x - min(costs) for x in costs)
            if level not in vectors:
                vectors.append(level)
            row.append(vectors.index(level))
        before.append(row)
    return np.array(before).T, [[[_edits(kind, v, state) for state in range(4)] for v in vectors] for kind in KINDS]


def _back(kinds: str) -> list[int]:
    """For every vector that may follow the chunk the one before it."""
    before, _ = _tables()
    at = np.arange(before.shape[1])
    for i, kind in enumerate(reversed(kinds)):
        at = before[KINDS.index(kind)][at]
        if i % 16 == 15 and (at == at[0]).all():  # they differ by constants only: one stands for all
            one, row = int(at[0]), before.tolist()
            for k in kinds[len(kinds) - i - 2::-1] if i + 1 < len(kinds) else "":
                one = row[KINDS.index(k)][one]
            return [one] * len(at)
    return at.tolist()


def _forward(kinds: str, after: int, state: int, last: bool) -> tuple[list[str], int]:
    """Edits at each turn of a chunk, and the state it ends in."""
    before, edits = _tables()
    rows, numbers, follows = before.tolist(), [KINDS.index(k) for k in kinds], []
    for k in reversed(numbers):
        follows.append(after)
        after = rows[k][after]
    made = []
    for k, v in zip(numbers, reversed(follows)):
        some, state = edits[k][v][state]
        made.append(some)
    while last and state in (SYSTEM, USER):
        made[-1] += _written(state)
        state = NEXT[state, _written(state)]
    return made, state


def _handed_on(chunks: DataFrame, steps: str, forward: bool) -> DataFrame:
    """``chunks`` with ``steps``, what each makes of every input, followed through all chunks before it (or,
    not ``forward``, after it), until none depends on the input any more.  The conversation's first (last) chunk does not."""
    order = Window.partitionBy("conversation").orderBy(F.asc("first") if forward else F.desc("first"))
    reach = 1
    while not chunks.where(F.size(F.array_distinct(steps)) > 1).isEmpty():
        earlier = F.lag(steps, reach).over(order)
        joined = F.transform("_earlier", lambda x: F.get(F.col(steps), x))
        chunks = stored(chunks.withColumn("_earlier", earlier).withColumn(steps, F.coalesce(joined, steps)).drop("_earlier"), "turns")
        reach *= 2
    return chunks


def _mapped(chunks: DataFrame, name: str, work) -> DataFrame:
    """``chunks`` with an array column ``name`` of ``work(row)``."""
    schema = widened(chunks.schema, f"{name} array<int>")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([work(r) for r in batch.to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, made], schema.names)

    return stored(chunks.mapInArrow(each, schema), "turns")


def _stitched(chunks: DataFrame) -> DataFrame:
    """The vector after each chunk of the conversations that have several, and the state before it."""
    order = Window.partitionBy("conversation").orderBy("first")
    ends = (F.lag("first").over(order).isNull().alias("opens"), F.lead("first").over(order).isNull().alias("closes"))
    chunks = stored(chunks.select("conversation", "first", "kinds", *ends).where("NOT (opens AND closes)"), "turns")
    if chunks.isEmpty():
        return chunks.select("first", F.lit(0).alias("after"), F.lit(START).alias("state"))

    def back(row: dict) -> list[int]:
        made = _back(row["kinds"])
        return [made[0]] * len(made) if row["closes"] else made

    known = _handed_on(_mapped(chunks, "back", back), "back", forward=False)
    known = known.withColumn("after", F.coalesce(F.get(F.lead("back").over(order), F.lit(0)), F.lit(0))).drop("back")

    def states(row: dict) -> list[int]:
        made = [_forward(row["kinds"], row["after"], s, False)[1] for s in ([START] if row["opens"] else range(4))]
        return made * (4 // len(made))

    known = _handed_on(_mapped(known, "states", states), "states", forward=True)
    return known.select("first", "after", F.coalesce(F.get(F.lag("states").over(order), F.lit(0)), F.lit(START)).alias("state"))


def plan_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                 chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """What to do with every turn: ``conversation``, ``place`` (rising along it), ``turn``, ``role``, ``text``,
    ``copies``, ``fault`` and ``edits``.

    Turns stand by ``turn`` (nulls first), those of one number by role, then text.  Rows that are equal in all four
    columns make one row here; ``copies`` counts them, and all but the first are deleted.  A null role or text is
    empty; a null conversation is one of its own.  ``fault``: ``blank`` (white space only), ``duplicate`` (role and text stood
    earlier), ``truncated`` (does not end in ``.``, ``!`` or ``?``) or null.  Blank and duplicate turns are deleted.
    ``edits``: ``D`` deletes the turn, ``K`` keeps it, ``U`` and ``A`` make it one of the user or assistant, and a
    ``u`` or ``a`` before or after that inserts an empty turn there.  Of equally cheap plans the first in the order
    delete, insert, keep, rerole is taken.
    """
    value = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))
    rows = (turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"), value(role).alias("role"), value(text).alias("text"))
            .groupBy("conversation", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies")))
    rows = rows.withColumn("said", F.unhex(row_digest(F.col("conversation"), F.col("role"), F.col("text"))))
    order = ["conversation", "turn", "role", F.substring("text", 1, 64), "said"]
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")

    ends = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    kept = rows.select("conversation", "place", "said", ends.alias("ends"), F.substring("role", 1, 1).alias("initial"))
    heard = kept.where("ends <> ''").groupBy("said").agg(F.min("place").alias("heard"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    fault = (F.when(F.col("ends") == "", "blank").when(F.col("place") > F.col("heard"), "duplicate")
             .when(~F.col("ends").isin(".", "!", "?"), "truncated"))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    kept = kept.join(heard, "said", "left").withColumn("fault", fault).select("conversation", "place", "fault", kind.alias("kind"))
    in_task = F.col("place").bitwiseAND((1 << 33) - 1)
    chunks = (kept.groupBy("conversation", F.shiftright("place", 33).alias("_task"), F.floor(in_task / chunk_turns).alias("_chunk"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "kind", "fault"))).alias("turns")))
    chunks = stored(chunks.select("conversation", F.col("turns")[0]["place"].alias("first"), F.array_join("turns.kind", "").alias("kinds"),
                                  F.col("turns.place").alias("places"), F.col("turns.fault").alias("faults")), "turns")
    follows = F.lead("first").over(Window.partitionBy("conversation").orderBy("first"))
    asked = chunks.withColumn("last", follows.isNull()).join(_stitched(chunks), "first", "left").select(
        "kinds", "places", "faults", F.coalesce("after", F.lit(0)).alias("after"), F.coalesce("state", F.lit(START)).alias("state"), "last")

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            get = lambda c: batch.column(batch.schema.get_field_index(c))
            made = [e for row in zip(*(get(c).to_pylist() for c in ("kinds", "after", "state", "last"))) for e in _forward(*row)[0]]
            yield pa.RecordBatch.from_arrays([get("places").flatten(), get("faults").flatten(), pa.array(made, pa.string())], ["place", "fault", "edits"])

    edits = asked.mapInArrow(trace, "place long, fault string, edits string")
    return rows.join(edits, "place").select("conversation", "place", "turn", "role", "text", "copies", "fault", "edits")


def repaired_turns(plan: DataFrame) -> DataFrame:
    """The repaired conversations: ``conversation``, ``role``, ``text``, and ``place`` and ``step``, which order them."""
    steps = plan.where("edits <> 'D'").select("*", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit NOT IN ('', 'D')")
    old = F.col("edit").isin("K", "U", "A")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    return steps.select("conversation", "place", "step", role.alias("role"), F.when(old, F.col("text")).otherwise("").alias("text"))


def describe_repairs(plan: DataFrame) -> DataFrame:
    """One row for each conversation: ``gaps`` in its turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal``
    neighbours, the ``cost`` of the edits, their initials in order (``audit``) and ``repaired_sha256`` of the repaired
    ``role:text`` lines.  Turns stream by in order, so a long conversation is never held in memory."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = widened(plan.select("conversation").schema, ", ".join(f"{c} long" for c in counts) + ", audit string, repaired_sha256 string")
    rows = plan.withColumn("text", F.when(F.col("edits") != "D", F.col("text"))).repartition("conversation").sortWithinPartitions("conversation", "place")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now = [], None

        def close() -> None:
            turns = now["turns"]
            now["gaps"] = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            done.append([now["id"], *(now[c] for c in counts), "".join(now["audit"]), now["hash"].hexdigest()])

        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conversation"] != now["id"]:
                    if now:
                        close()
                    now = {"id": row["conversation"], "turns": None, "role": None, "audit": [], "hash": hashlib.sha256(), "lines": 0} | dict.fromkeys(counts, 0)
                turn, copies, edits, fault = row["turn"], row["copies"], row["edits"], row["fault"]
                if turn is not None:
                    low, high, n = now["turns"] or (turn, None, 0)
                    now["turns"] = (low, turn, n + (turn != high))
                initial = row["role"][:1]
                now["illegal"] += copies - 1 + (now["role"] is not None and now["role"] + initial not in ("su", "ua", "au"))
                now["role"] = initial
                if fault:
                    now[fault] += copies if fault == "blank" else 1
                if fault != "blank":
                    now["duplicate"] += copies - 1
                for edit in edits:
                    now["cost"] += 0 if edit == "K" else DELETE if edit == "D" else INSERT if edit.islower() else REROLE
                    now["cost"] += TRUNCATED * (fault == "truncated" and edit in "KUA")
                    now["audit"].append("I" if edit.islower() else edit if edit in "DK" else "R")
                    if edit != "D":
                        role = row["role"] if edit == "K" else "user" if edit in "uU" else "assistant"
                        line = role + ":" + ("" if edit.islower() else row["text"])
                        now["hash"].update(("\n" * (now["lines"] > 0) + line).encode())
                        now["lines"] += 1
                    if edit in "DKUA" and copies > 1:
                        now["audit"].append("D" * (copies - 1))
                        now["cost"] += DELETE * (copies - 1)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*done)) or [[]] * len(types), types)], schema.names)
            done.clear()
        if now:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], schema.names)

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in schema.fields]
    return rows.mapInArrow(describe, schema)
