"""Finds personal data in texts by expanding from anchors.

One Aho-Corasick pass over a text stops at anchors only: at-signs, digits,
plus signs, URL schemes and words that announce an account.  From each anchor
a small parser walks to the boundaries of the candidate and validates it.

Kinds: ``email``, ``ip``, ``card`` (Luhn), ``phone``, ``address`` (a link that
names a person: ``mailto:``, ``tel:``, or a web address with a login or a
profile path) and ``account`` (an identifier announced by a cue such as
``account no.`` or ``IBAN``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import widened

KINDS = ("email", "ip", "card", "phone", "address", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"
ROWS_AT_A_TIME = 500

CUES = ("account", "iban", "ssn", "passport", "user id", "username", "customer id",
        "konto", "compte", "cuenta", "usuario")
SCHEMES = ("http://", "https://", "ftp://", "mailto:", "tel:", "sip:")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LINK = re.compile(r"[^\s<>\"']+")
_PROFILE = re.compile(r"^[^/?#]*@|/(?:~|@|users?/|profiles?/|people/)[A-Za-z0-9]", re.I)
_ACCOUNT = re.compile(r"(?:\s?(?:no\.?|number|nr\.?|id))?\s?[:#=]\s?([A-Za-z0-9][A-Za-z0-9._-]{3,40}[A-Za-z0-9])", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _iban(text: str) -> bool:
    turned = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


@cache
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word in ("@", "+", *"0123456789"):
        found.add_word(word, (word if word in "@+" else "digit", 1))
    for kind, names in (("scheme", SCHEMES), ("cue", CUES)):
        for name in names:
            for form in {name, name.upper(), name.capitalize(), name.title()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of everything found, by start, then kind as in
    ``KINDS``; positions count code points and ``end`` is exclusive.  Spans of
    one kind never overlap: the leftmost candidate wins, and a candidate that
    fails its validation is passed over whole."""
    found = []
    done = dict.fromkeys((*KINDS, "dotted"), 0)  # where each kind's search goes on
    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            if at >= done["dotted"]:
                done["dotted"] = _DOTTED.match(text, at).end()
                parts = text[at:done["dotted"]].split(".")
                start = at
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i:i + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                        found.append((start, "ip", end))
                    start = end + 1
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((at, "card", m.end()))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                found.append((start, "email", m.end()))
        elif anchor == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append((at, "phone", m.end()))
        elif anchor == "scheme":
            if at >= done["address"] and (m := _LINK.match(text, last + 1)):
                end = last + 1 + len(m[0].rstrip(".,;:!?)"))
                done["address"] = m.end()
                if end > last + 1 and (text[last] == ":" or _PROFILE.search(text, last + 1, end)):
                    found.append((at, "address", end))
        elif at >= done["account"] and not (at and text[at - 1].isalnum()) and (m := _ACCOUNT.match(text, last + 1)):
            name = m[1]
            done["account"] = m.end()
            if any(c.isdigit() for c in name) and (text[at:last + 1].lower() != "iban" or name.isalnum() and name.isascii() and _iban(name)):
                found.append((m.start(1), "account", m.end(1)))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def find_personal_data(docs: DataFrame, text: str = "text", to: str = "spans") -> DataFrame:
    """``docs`` without ``text``, and with the spans found in it as column ``to``
    (replacing a column of that name).

    A null or empty text has no spans.  Rows are handled one by one, so
    repeated rows, extra columns and nulls elsewhere pass through unchanged.
    """
    rest = [c for c in docs.columns if c not in (text, to)]
    slim = docs.select(*[F.col(f"`{c}`") for c in (*rest, text)])
    schema = widened(slim.select(*[F.col(f"`{c}`") for c in rest]).schema, f"{to} {SPANS}")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(at, ROWS_AT_A_TIME)
                spans = [[{"kind": k, "start": a, "end": b} for a, k, b in find_spans(t or "")]
                         for t in batch.column(len(rest)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(spans, kind)], [*rest, to])

    return slim.mapInArrow(scan, schema)


def describe_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
