"""Page verdicts and shared lines against plain versions on small rows made up here."""

import difflib
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm.hosts import host_scores, judge_pages
from tidewater.llm.jobs import URL_RULES
from tidewater.llm.lines import align, delete_shared_blocks


def test_rules_and_addresses(spark):
    urls = {
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"), "HTTPS://WWW.Example.com/en/?x": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/x#y": ("a.www.example.com", "/en/x", "www.example.com/en/", "allow"), "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://example.com": ("example.com", "", None, None), "http://x.com/a://b": ("x.com", "/a://b", "com/", "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "//a.com/": ("", "", None, "allow"), "http://notnet/es/": ("notnet", "/es/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string").withColumn("host", F.lit("x"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages, URL_RULES).collect()}
    for i, want in enumerate(urls.values()):
        assert got[i][:3] == want[:3] and want[3] in (None, got[i][3])
    assert judge_pages(pages.limit(0), URL_RULES).count() == 0


def test_verdicts_follow_links(spark):
    link = '<a href="http://{}/x">'
    pages = [(1, "http://good.com/", link.format("near.org")), (2, "http://bad.net/fr/", ""), (3, "http://farm.org/", link.format("bad.net") * 3),
             (4, "http://near.org/", ""), (5, "http://alone.org/", "")]
    got = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES).collect()}
    assert got == {1: "allow", 2: "block", 3: "block", 4: "allow", 5: "allow"}


def test_distrust_stays_with_the_owner_of_a_domain(spark):
    rules = [("block", "shop.example.net", "/fr/"), ("block", "site.org", "/x/"), ("block", "github.io", "/x/"), ("block", "co.uk", "/x/")]
    want = {"http://shop.example.net/fr/": "block", "http://shop.example.net/": "block", "http://news.example.net/": "allow", "http://example.net/": "block",
            "http://site.org/x/": "block", "http://blog.site.org/": "block", "http://github.io/x/": "block", "http://me.github.io/": "allow",
            "http://one.co.uk/x/": "block", "http://two.co.uk/": "allow"}
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(want)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_pages(pages, rules).collect()}
    assert {u: got[i] for i, u in enumerate(want)} == want


def test_a_trace_of_distrust_does_not_block(spark):
    link = '<a href="http://{}/x">'
    farm = [(i, f"http://h{i}.org/", link.format("bad.net")) for i in range(1, 201)]
    readers = [(i, f"http://h{i}.org/", link.format("h1.org")) for i in range(201, 401)]
    pages = spark.createDataFrame([(0, "http://bad.net/fr/", ""), *farm, *readers], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_pages(pages, URL_RULES).collect()}
    assert got == {i: "block" if i <= 200 else "allow" for i in range(401)}


def test_scores_equal_plain_iteration(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("a", "b")]
    seeds = [("a", "allow", 1.0), ("c", "block", 1.0)]
    got = {r.host: (r.trust, r.distrust) for r in host_scores(spark.createDataFrame(links, "a string, b string"), spark.createDataFrame(seeds, "host string, kind string, share double")).collect()}
    for k, (seed, turned) in enumerate((("a", False), ("c", True))):
        edges = {(y, x) if turned else (x, y) for x, y in links}
        score = {seed: 1.0}
        for _ in range(12):
            new = {seed: 0.15}
            for x, y in edges:
                new[y] = new.get(y, 0) + 0.85 * score.get(x, 0) / sum(e[0] == x for e in edges)
            score = new
        assert {h: s[k] for h, s in got.items() if s[k]} == pytest.approx({h: s for h, s in score.items() if s})


def test_alignment_is_common_and_rising():
    draw = random.Random(4)
    for _ in range(300):
        a = draw.choices(range(30), k=draw.randint(0, 25))
        b = [x for x in a if draw.random() < 0.8] + draw.choices(range(30), k=3)
        found = align(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(found, found[1:]))
    plain = difflib.SequenceMatcher(None, "abcdef", "abXdef", autojunk=False)
    assert len(align([*b"abcdef"], [*b"abXdef"])) == sum(m.size for m in plain.get_matching_blocks())


def test_shared_blocks_are_deleted(spark):
    shared = ["A line that several documents have.", "And the one that follows it there."]
    rows = [(1, "\n".join(["first", *shared, "end"])), (2, "\n".join([*shared, "own text", "x"])), (3, "\n".join(["y", shared[1], "z", shared[0]])),
            (4, "own text\nfirst"), (5, None), (6, ""), (6, ""), (None, shared[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit(1))
    got = {r.doc_id: (r.n_lines, r.n_deleted, r.kept) for r in delete_shared_blocks(docs).collect()}
    assert got == {1: (4, 0, rows[0][1]), 2: (4, 2, "own text\nx"), 3: (4, 0, rows[2][1]), 4: (2, 0, rows[3][1]), 5: (0, 0, ""), 6: (1, 0, ""), None: (1, 0, shared[0])}
    assert delete_shared_blocks(docs.limit(0)).count() == 0


def shared_by_search(texts, least):
    """Lines of each text that lie in a run of ``least`` characters which an earlier text has."""
    gone = {}
    for i, text in texts.items():
        lines, gone[i] = text.split("\n"), set()
        earlier = [f"\n{t}\n" for j, t in texts.items() if j < i]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(map(len, lines[a:b])) >= least and any("\n" + "\n".join(lines[a:b]) + "\n" in t for t in earlier):
                    gone[i] |= set(range(a, b))
    return {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in texts.items()}


def test_block_whose_lines_were_each_known_singly(spark):
    menu = ["Home and news", "Shop and offers", "Help and contact"]
    texts = {i: f"{line}\nown {i}" for i, line in enumerate(menu)} | {5: "\n".join(["five", *menu]), 6: "\n".join([*menu, "six"])}
    got = {r.doc_id: r.kept for r in delete_shared_blocks(spark.createDataFrame(texts.items(), "doc_id long, text string")).collect()}
    assert got == texts | {6: "six"}


def test_blocks_name_their_partner_and_order(spark):
    one, two, three = (f"Passage number {i}, long enough to stand alone here." for i in "123")
    rows = [(1, f"{one}\na\n{two}"), (2, f"b\n{three}"), (3, f"{two}\nc\n{three}\n{one}"), (4, f"{one}\nd\n{two}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [tuple(b) for b in r.blocks] for r in delete_shared_blocks(docs).collect()}
    assert got[1] == got[2] == [] and got[4] == [(0, 0, 1, False), (2, 2, 1, False)]
    assert [b[:3] for b in got[3]] == [(0, 0, 1), (2, 2, 2), (3, 3, 1)]
    assert sorted(b[3] for b in got[3]) == [False, False, True]  # one of the two passages from document 1 has moved


def test_passage_that_stands_twice_in_one_document(spark):
    twice = "A line of more than forty characters stands here twice."
    rows = [(1, f"a\n{twice}\nb\n{twice}\nc"), (2, f"d\n{twice}\ne"), (3, f"f\n{twice}\ng\n{twice}\nh")]
    got = {r.doc_id: r.kept for r in delete_shared_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "d\ne", 3: "f\ng\nh"}


def test_deleted_lines_equal_plain_search(spark):
    draw = random.Random(8)
    words = ["", "a", "bcd", "efghij", "klmnopqrstuv"]
    texts = {i: "\n".join(draw.choices(words, k=draw.randint(1, 12))) for i in range(150)}
    docs = spark.createDataFrame(texts.items(), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_lines - r.n_deleted, r.kept) for r in delete_shared_blocks(docs, least_chars=20).collect()}
    want = shared_by_search(texts, 20)
    assert {i: k for i, (_, k) in got.items()} == want
    assert all(n == (len(want[i].split("\n")) if n else 0) for i, (n, _) in got.items())
