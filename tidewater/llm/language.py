"""Labels the languages of texts, also where one text mixes several.

Every word is scored by its character sequences for each language whose
training texts use the word's script.  The most likely sequence of labels is
then found with a price on each switch (Viterbi), which turns the noisy word
scores into spans of one language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import widened
from tidewater.llm.textbytes import LOWER, frees_memory, mix, slices

# First code points of Unicode ranges, and the script that each begins.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "indic"), (0x0E00, "thai"),
    (0x0E80, "asian"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
)
SCRIPT_STARTS = np.array([s for s, _ in SCRIPTS])
SCRIPT_NAMES = sorted({n for _, n in SCRIPTS})
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(n) for _, n in SCRIPTS])

FEATURES = 1 << 17
LENGTHS = (2, 3, 4)  # bytes in a character sequence; a word's edges count as a space
SWITCH_PRICE = 12.0
SCRIPT_SHARE = 0.01  # a language is a candidate for a script that holds this share of its words
SLICE_BYTES = 3_000_000
SCORED_WORDS = 8192  # distinct words scored at a time; each takes some 1 KB
RETURNED_ROWS = 1000  # texts in a batch of results

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-likelihoods by character sequence and language
    scripts: np.ndarray  # by script and language: whether it is a candidate


def _letter_runs(data: np.ndarray, offsets: np.ndarray):
    """Distinct words of a slice, and which of them stands where."""
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a row that begins inside a run
    first[cuts] = last[cuts] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    size = end - start
    edges = np.concatenate([[0], np.cumsum(size)])
    letters = LOWER[data][inside[1:-1]]
    spelled = pa.BinaryArray.from_buffers(pa.binary(), len(start), [
        None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(letters)]).dictionary_encode()
    return start, end, spelled.dictionary, spelled.indices.to_numpy()


def _sequences(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the character sequences in each word, and each word's first one."""
    n = len(words)
    at = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + n + 1].astype(np.int64)
    size = np.diff(at)
    base = at[:-1] + 2 * np.arange(n)  # each word gets a space before and after it
    spaced = np.full(at[-1] - at[0] + 2 * n + 4, 32, np.uint8)
    spaced[np.arange(at[-1] - at[0]) + np.repeat(2 * np.arange(n) + 1, size)] = np.frombuffer(words.buffers()[2], np.uint8)[at[0]:at[-1]]
    base -= at[0]
    counts = np.stack([np.maximum(size + 3 - k, 0) for k in LENGTHS], 1)
    starts = np.concatenate([[0], np.cumsum(counts.ravel())])
    out = np.empty(starts[-1], np.int64)
    for j, k in enumerate(LENGTHS):
        code = np.zeros(len(spaced) - k + 1, np.uint64)
        for b in range(k):
            code = (code << np.uint64(8)) | spaced[b:b + len(code)]
        code = (mix(code + np.uint64(k << 40)) & np.uint64(FEATURES - 1)).astype(np.int64)
        within = np.arange(counts[:, j].sum()) - np.repeat(np.cumsum(counts[:, j]) - counts[:, j], counts[:, j])
        out[np.repeat(starts[j:-1:len(LENGTHS)], counts[:, j]) + within] = code[np.repeat(base, counts[:, j]) + within]
    return out, starts[::len(LENGTHS)]


def _scripts(words: pa.BinaryArray) -> np.ndarray:
    """Script of each word's first letter outside ASCII, or else Latin."""
    n = len(words)
    at = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + n + 1]
    data = np.concatenate([np.frombuffer(words.buffers()[2], np.uint8)[:at[-1]], np.zeros(4, np.uint8)]).astype(np.int64)
    lead = np.flatnonzero(data[:-4] >= 0xC0)
    point = np.where(data[lead] < 0xE0, (data[lead] & 31) << 6 | data[lead + 1] & 63,
                     np.where(data[lead] < 0xF0, (data[lead] & 15) << 12 | (data[lead + 1] & 63) << 6 | data[lead + 2] & 63, 0x1F000))
    script = np.full(n, SCRIPT_NAMES.index("latin"))
    word = np.searchsorted(at, lead, side="right") - 1
    script[word[::-1]] = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, point, side="right") - 1][::-1]
    return script


def _scores(words: pa.BinaryArray, model: LanguageModel) -> np.ndarray:
    """How well each word fits each language by its character sequences."""
    scores = np.empty((len(words), len(model.languages)), np.float32)
    for i in range(0, len(words), SCORED_WORDS):
        codes, at = _sequences(words.slice(i, SCORED_WORDS))
        scores[i:i + SCORED_WORDS] = np.add.reduceat(model.weights[codes], at[:-1], axis=0)
    return scores


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 4000) -> LanguageModel:
    """Learn the languages in ``lang`` from about ``rows_per_language`` texts of each.

    The sample is picked by a hash of the text, so it does not depend on how
    the table is stored.  Rows with a null or empty text or language teach
    nothing; without any labelled row the model knows no language.
    """
    rows = docs.select(F.col(f"`{text}`").alias("_text"), F.col(f"`{lang}`").cast("string").alias("_lang")).where(
        "_lang IS NOT NULL AND length(_text) > 0")
    sizes = {r[0]: r[1] for r in rows.groupBy("_lang").count().collect()}  # one row for each language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / sizes[k])])[F.col("_lang")]
    sample = rows.where(F.pmod(F.xxhash64("_text"), F.lit(1_000_000)) < share * 1_000_000).coalesce(8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = np.zeros((len(languages), FEATURES), np.int64)
        scripts = np.zeros((len(languages), len(SCRIPT_NAMES)), np.int64)
        for batch in batches:
            of_row = np.array([languages.index(x) for x in batch.column("_lang").to_pylist()])
            for first, data, offsets in slices(batch.column("_text")):
                start, _, words, word = _letter_runs(data, offsets)
                if not len(words):
                    continue
                row = of_row[first + np.searchsorted(offsets, start, side="right") - 1]
                codes, at = _sequences(words)
                for k in np.unique(row):
                    times = np.bincount(word[row == k], minlength=len(words))
                    features[k] += np.bincount(codes, np.repeat(times, np.diff(at)), FEATURES).astype(np.int64)
                    scripts[k] += np.bincount(_scripts(words), times, len(SCRIPT_NAMES)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([features.tobytes()]), pa.array([scripts.tobytes()])], ["features", "scripts"])

    features = np.zeros((len(languages), FEATURES))
    scripts = np.zeros((len(languages), len(SCRIPT_NAMES)))
    for row in sample.mapInArrow(frees_memory(count), "features binary, scripts binary").toLocalIterator():  # at most 8 rows
        features += np.frombuffer(row.features, np.int64).reshape(features.shape)
        scripts += np.frombuffer(row.scripts, np.int64).reshape(scripts.shape)
    likely = np.log((features + 0.5) / (features.sum(1, keepdims=True) + 0.5 * FEATURES))
    likely = (likely - likely.mean(0)) / len(LENGTHS)  # sequences overlap, so each counts in part
    return LanguageModel(languages, likely.T.astype(np.float32).copy(), (scripts >= SCRIPT_SHARE * scripts.sum(1, keepdims=True)).T & (scripts.T > 0))


def _best_labels(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Most likely label of every word; ``counts``: words of each text, which
    stand one after the other.  All texts advance together, word by word."""
    labels = np.zeros(len(scores), np.int64)
    order = np.argsort(-counts, kind="stable")
    start = (np.cumsum(counts) - counts)[order]
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")  # texts with a word t
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1])
    back = []
    last = np.zeros(len(counts), np.int64)
    for t, n in enumerate(running.tolist()):
        value = value[:n]
        best = value.argmax(1)
        switched = value[np.arange(n), best] - SWITCH_PRICE
        stay = value >= switched[:, None]
        back.append(np.where(stay, own, best[:, None]).astype(np.uint8))
        value = np.where(stay, value, switched[:, None]) + scores[start[:n] + t]
        over = running[t + 1] if t + 1 < len(running) else 0
        last[over:n] = value[over:n].argmax(1)
    for t in range(len(running) - 1, -1, -1):
        n = running[t]
        labels[start[:n] + t] = last[:n]
        last[:n] = back[t][np.arange(n), last[:n]]
    return labels


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_spans``.

    ``lang_pred`` is the language that holds most of the text's letters, and
    ``lang_score`` the share it holds, not counting scripts that no language of the
    model uses; ``und`` and 0 if the text is null, has
    no letter, or the model knows no language.  ``lang_spans`` lists language,
    start and end (code points) of each stretch in order.  Columns of those
    names are replaced; repeated rows get the same labels.
    """
    new = ["lang_pred", "lang_score", "lang_spans"]
    rest = [c for c in docs.columns if c not in new]
    slim = docs.select(*[F.col(f"`{c}`") for c in rest])
    schema = widened(slim.schema, "lang_pred string, lang_score double, lang_spans array<struct<lang:string,start:int,end:int>>")
    arrow = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    which = rest.index(text)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure, parts = ["und"] * batch.num_rows, np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            for first, data, offsets in slices(batch.column(which), SLICE_BYTES) if model.languages else ():
                start, end, words, word = _letter_runs(data, offsets)
                if not len(words):
                    continue
                scores = _scores(words, model)
                allowed = model.scripts[_scripts(words)]
                known = allowed.any(1)
                scores = np.where(allowed, scores, np.float32(-30))
                scores[~known] = 0  # no language here writes this script: no evidence
                row = np.searchsorted(offsets, start, side="right") - 1
                labels = _best_labels(scores[word], np.bincount(row, minlength=len(offsets) - 1))
                held = np.bincount(row * len(model.languages) + labels, end - start, (len(offsets) - 1) * len(model.languages)).reshape(-1, len(model.languages))
                backed = np.bincount(row * len(model.languages) + labels, (end - start) * known[word], held.size).reshape(held.shape)
                total = held.sum(1)
                point = np.zeros(len(data) + 1, np.int32)
                np.cumsum((data & 0xC0) != 0x80, out=point[1:])
                opens = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (labels[1:] != labels[:-1])))
                closes = np.append(opens[1:], len(row)) - 1
                for a, b in zip(opens.tolist(), closes.tolist()):
                    r = row[a]
                    parts[first + r].append({"lang": model.languages[labels[a]], "start": int(point[start[a]] - point[offsets[r]]),
                                             "end": int(point[end[b]] - point[offsets[r]])})
                ascii_letters = np.bincount(row, ((data[start] < 128) | (data[end - 1] < 128)), len(offsets) - 1) > 0
                for r in np.flatnonzero(total):
                    if ascii_letters[r] or any(map(str.isalpha, batch.column(which)[first + int(r)].as_py())):
                        found[first + r], sure[first + r] = model.languages[held[r].argmax()], backed[r, held[r].argmax()] / total[r]
                    else:
                        parts[first + r] = []
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(found), pa.array(sure), pa.array(parts, arrow)], schema.names)
            for i in range(0, batch.num_rows, RETURNED_ROWS):
                yield out.slice(i, RETURNED_ROWS)

    return slim.mapInArrow(frees_memory(label), schema)
