"""Document operators against brute-force versions, on small rows built here.

All texts are made up for the tests, personal data and card numbers included.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.llm import exact, jobs, language, mixing, packing, personal

ODD = [(1, None), (2, ""), (3, "a b c"), (3, "a b c"), (4, "a b c"), (None, "x"), (5, " "), (6, "é\u0000ü 漢字"), (7, "word " * 9000)]


def frame(spark, rows, schema="doc_id long, text string, _part string, epoch int, spans int"):
    width = len(schema.split(","))
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema).repartition(3, F.rand(1))


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_split_over_partitions(spark, keep):
    rows = [(i, "same" if i % 3 else f"text {i % 40}") for i in range(400)] + [(400, None), (401, "")]
    got = exact.find_copies(frame(spark, rows, "doc_id long, text string"), keep=keep).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    want = {i: (max(g) if keep == "largest" else min(g), len(g), hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g}
    assert len(got) == len(rows)
    assert {r.doc_id: (r.keep_id, r.group_size, r.digest) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_drop_copies_keeps_one_of_each(spark):
    df = frame(spark, ODD, "doc_id long, text string, _part string, _run int, _content int, _digest int")
    got = exact.drop_copies(df)
    assert got.columns == df.columns
    assert sorted((r.text or "" for r in got.collect())) == sorted({t or "" for _, t in ODD})
    assert exact.drop_copies(df.limit(0)).count() == exact.find_copies(df.limit(0)).count() == 0


def test_copies_after_normalising(spark):
    df = frame(spark, [(1, "A b"), (2, "a B"), (3, "c")], "doc_id long, text string")
    assert {r.doc_id for r in exact.drop_copies(df, normalise=F.lower).collect()} == {1, 3}


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(text):
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])


def base_spans(text):
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            n = sum(c.isdigit() for c in m[0])
            if (kind == "email" or kind == "ip" and max(map(int, m[0].split("."))) <= 255
                    or kind == "card" and 14 <= n <= 19 and luhn(m[0]) % 10 == 0 or kind == "phone" and 10 <= n <= 15):
                yield m.start(), kind, m.end()


def test_personal_data_equals_plain_patterns():
    draw = random.Random(5)
    parts = ["a", "b.", "@", "@x.org", ".", "-", "+", "1", "255", "256", "1.2.3.4", " ", "é", "4111 1111 1111 1111", "+1 (555) 010-9999",
             "0", "007", "http://", "account: ", "\n", "me@mail.example.com"]
    order = list(BASE)
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        found = [s for s in personal.find_spans(text) if s[1] in BASE]
        assert found == sorted(base_spans(text), key=lambda s: (s[0], order.index(s[1]))), text


def test_personal_data_found_by_cues():
    text = "See https://x.example/users/jo42, mailto:jo@x.example; account no: AB-12345. Visit http://x.example/news. IBAN: GB82WEST12345698765432"
    found = [(kind, text[a:b]) for a, kind, b in personal.find_spans(text)]
    assert ("address", "https://x.example/users/jo42") in found and ("address", "mailto:jo@x.example") in found
    assert ("account", "AB-12345") in found and ("account", "GB82WEST12345698765432") in found
    assert not any("news" in part for _, part in found)


def test_personal_data_on_odd_rows(spark):
    df = frame(spark, ODD)
    got = personal.find_personal_data(df)
    assert got.columns == ["doc_id", "_part", "epoch", "spans"] and got.count() == len(ODD)
    assert got.where("size(spans) > 0").count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_round_trip(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = dict(enumerate([None, "", "Don't STOP. É́ é, x;y 'S q ,̸ a<|endoftext|>b", "İ.Σ! 12,5\tA-b", "word " * 700,
                            *(f"Sentence {i} is here. Another, {i * i}!" * (i % 9) for i in range(60))]))
    model = Tokenizer.from_file(vocabulary)
    want = {i: [*model.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    pieces = packing.pack_documents(frame(spark, texts.items(), "doc_id long, text string").coalesce(2), vocabulary, length=64)
    rows = packing.ids_checksum(pieces.withColumn("copy", F.col("ids"))).collect()
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.doc_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.copy))
        got[r.doc_id] += r.copy
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.copy)))
    assert got == want
    used = 0
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at and size > 0
            at += size
        assert at <= 64
        used += 64 if at & (at - 1) else at
    assert used <= 1.1 * sum(map(len, want.values()))  # a cut inside a sentence costs a third of so short a sequence


def test_new_words_of_letters_are_not_tokenized_one_by_one(vocabulary):
    import pyarrow as pa

    from tidewater.llm.wordtokens import WordTokenizer

    class Counting:
        sent = 0

        def __getattr__(self, name):
            return getattr(model, name)

        def encode_batch_fast(self, texts, **options):
            self.sent += len(texts)
            return model.encode_batch_fast(texts, **options)

    words = WordTokenizer(vocabulary)
    model, words.model = words.model, Counting()
    texts = [" ".join(f"{a}{b}{c}" for b in "aeiouäöüéèßœ" for c in "bdfgklmnprst") for a in ("st", "É", "gr", "ñ")]
    (_, ids, ends), = words.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [model.encode(t, add_special_tokens=False).ids for t in texts]
    assert words.model.sent < 10  # for some 600 different words


def test_packing_cuts_are_the_cheapest():
    import numpy as np

    draw = random.Random(3)
    for _ in range(60):
        ends = sorted(draw.sample(range(1, 60), 12))
        cuts, cost = packing.possible_cuts(np.array(ends[3::4]), np.array(ends), 5)
        best = {0: 0.0}
        for b, c in zip(cuts[1:], cost[1:]):
            best[b] = min(best[a] + 16 - (b - a) + c for a in cuts if b - 16 <= a < b)
        edges = packing.best_cuts(cuts, cost, 16)
        price = dict(zip(cuts, cost))
        assert max(b - a for a, b in zip(edges, edges[1:])) <= 16
        assert sum(16 - (b - a) + price[b] for a, b in zip(edges, edges[1:-1])) == min(best[a] for a in cuts[:-1] if a >= cuts[-1] - 16)


def test_packing_leaves_little_padding(spark):
    lengths = jobs.pack_sequences(spark, data_root()).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    held = sum(r.n for r in lengths)
    assert sum(r.n if r.n & (r.n - 1) == 0 else 4096 for r in lengths) < 1.005 * held


def test_packing_no_rows(spark, vocabulary):
    assert packing.pack_documents(frame(spark, ODD).limit(0), vocabulary).count() == 0


def test_language_on_held_out_rows(spark):
    got = jobs.identify_languages(spark, data_root()).join(spark.read.parquet(f"{data_root()}/documents.parquet"), "doc_id")
    assert got.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_spans_and_odd_rows(spark):
    english, german = "the house of the river and the water ", "das haus und der fluss nicht mit wasser "
    greek = "το σπίτι και το ποτάμι "
    train = frame(spark, [(1, english * 9), (2, german * 9), (3, greek * 9)], "doc_id long, text string").withColumn(
        "lang", F.element_at(F.array(F.lit("en"), F.lit("de"), F.lit("el")), F.col("doc_id").cast("int")))
    model = language.fit_languages(train)
    rows = [*ODD, (10, english * 2 + german * 4), (11, "12 !!"), (12, greek), (13, "★ ☃")]
    got = {r.doc_id: r for r in language.label_languages(frame(spark, rows), model).collect()}
    assert [s.lang for s in got[10].lang_spans] == ["en", "de"] and got[10].lang_pred == "de"
    assert got[10].lang_spans[1].start == len(english) * 2 and 0 < got[10].lang_score < 1
    assert got[12].lang_pred == "el"
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {1, 2, 5, 11, 13}
    empty = language.fit_languages(train.limit(0))
    assert {r.lang_pred for r in language.label_languages(frame(spark, rows), empty).collect()} == {"und"}


def budgets(tree, budget, epochs):
    """Shares of a nested dict of (weight, tokens or subtree), one step at a time."""
    cap = lambda x: x * epochs if isinstance(x, (int, float)) else sum(cap(v) for _, v in x.values())
    share, open_ = {}, dict(tree)
    while open_:
        level = budget / sum(w for w, _ in open_.values())
        full = {k: cap(v) for k, (w, v) in open_.items() if cap(v) <= level * w}
        share |= full or {k: level * w for k, (w, _) in open_.items()}
        budget -= sum(full.values())
        open_ = {k: v for k, v in open_.items() if k not in full} if full else {}
    return {(k, *rest): b for k, (_, v) in tree.items() for rest, b in (
        [((), share[k])] if isinstance(v, (int, float)) else budgets(v, share[k], epochs).items())}


def test_mixture_budgets_and_draw(spark):
    sizes = {("web", "en", "a"): 900, ("web", "en", "b"): 20, ("web", "de", "c"): 30, ("book", "en", "d"): 200, ("book", "fr", "e"): 5}
    weights = {("web",): 3.0, ("web", "en", "b"): 2.0, ("book", "fr"): 4.0}
    rows = [(1000 * k + i, *path, 7 + i % 5) for k, (path, n) in enumerate(sizes.items()) for i in range(n)]
    df = frame(spark, rows, "doc_id long, domain string, lang string, source string, words long")
    got = mixing.mix_sources(df, ["domain", "lang", "source"], F.col("words"), weights=weights, total=5000, max_epochs=2).collect()
    tree = {}
    tokens = {p: sum(r[4] for r in rows if r[1:4] == p) for p in sizes}
    for (d, l, s), n in tokens.items():
        branch = tree.setdefault(d, (weights.get((d,), 1.0), {}))[1].setdefault(l, (weights.get((d, l), 1.0), {}))[1]
        branch[s] = (weights.get((d, l, s), 1.0), n)
    want = budgets(tree, 5000.0, 2)
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got) and max(r.epoch for r in got) == 2
    for path, budget in want.items():
        taken = sum(r.words for r in got if (r.domain, r.lang, r.source) == path)
        assert budget - 12 < taken <= budget + 1e-6, path


def test_mixture_odd_rows(spark):
    df = frame(spark, ODD)
    got = mixing.mix_sources(df, ["_part"], mixing.word_count(F.col("text")))
    assert got.columns == ["doc_id", "text", "_part", "spans", "epoch"]
    assert got.count() == len(ODD)
    assert mixing.mix_sources(df.limit(0), ["_part"], F.lit(1)).count() == 0
    assert mixing.mix_sources(df, ["_part"], F.lit(1), weights={("(none)",): 0.0}).count() == 0


def test_word_count(spark):
    texts = [None, "", " ", "a", " a  b\nc\t", "\n\n"]
    got = frame(spark, enumerate(texts), "doc_id long, text string").select("doc_id", mixing.word_count(F.col("text")).alias("n"))
    assert {r.doc_id: r.n for r in got.collect()} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 3, 5: 0}


def test_any_column_names_are_welcome(spark):
    rows = [(i, f"text {i} of me@mail.example.com", "en", 1, 2, 3, "t", 5) for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, _l0 int, _full int, _cut int, _text string, tokens int")
    mixed = mixing.mix_sources(df, ["lang"], F.length("text"))
    assert mixed.columns == [*df.columns, "epoch"] and mixed.count() == 20
    found = personal.find_personal_data(df)
    assert found.columns == [*[c for c in df.columns if c != "text"], "spans"] and found.where("size(spans) = 1 AND _text = 't'").count() == 20


def test_unknown_scripts_are_no_evidence(spark):
    text = {"en": "the words of this language are here", "de": "die Wörter dieser Sprache sind hier"}
    rows = [(i, text[lang], lang) for i in range(40) for lang in text]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "это русский текст"), (2, text["en"])], "doc_id long, text string")
    got = {r.doc_id: r.lang_score for r in language.label_languages(asked, model).collect()}
    assert got[1] == 0 and got[2] > 0.9


def test_words_are_scored_a_few_at_a_time():
    words = pa.array([f"{i * 7919:x}word".encode() for i in range(100_000)], pa.binary())
    weights = np.random.default_rng(1).random((language.FEATURES, 3), np.float32)
    model = language.LanguageModel(["a", "b", "c"], weights, np.ones((len(language.SCRIPT_NAMES), 3), bool))
    tracemalloc.start()
    scores = language._scores(words, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000  # the sequences of all words together take over 100 MB
    for i in (0, 8191, 8192, 99_999):
        codes, _ = language._sequences(words.slice(i, 1))
        assert np.allclose(scores[i], weights[codes].sum(0))
