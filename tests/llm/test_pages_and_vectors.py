"""Operators on pages and vectors, on small rows made up for the tests."""

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import main_text, similar_vectors, warc

PAGE = """<body><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1>
<p>First <b>paragraph</b>,<br>two lines.<p>Second.</p><aside>Buy!</aside></article><script>x = "<p>";</script>
<div class=comments><article>Me too.</article></div><footer>&copy; Us</footer>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>unclosed <")], "page_id long, html string")
    found = {r.page_id: r.text for r in main_text.extract(rows, main_text.learn_weights(rows)).collect()}
    assert found[1] == "A & B\nFirst paragraph, two lines.\nSecond." and found[2] == found[3] == ""


SENTENCE = "A sentence that is long enough to be part of a story, and ends."


@pytest.mark.parametrize("around", ["<form method=post>", '<div class="no-sidebar">', '<div class="has-sidebar">', '<div class="layout sidebar-left">', "<form><div class=sidebar>"])
@pytest.mark.parametrize("inner", ["<div>", "<article>"])
def test_elements_around_the_whole_page_do_not_hide_its_text(around, inner):
    end = inner.replace("<", "</")
    page = f"<body>{around}<div class=menu><a href=/>Home</a></div>{inner}<h1>Title</h1><p>{SENTENCE}</p><p>{SENTENCE}</p>{end}<div class=footer>Us</div>"
    assert main_text.main_text(page) == f"Title\n{SENTENCE}\n{SENTENCE}"


def test_comments_stay_out_even_if_longer_than_the_article():
    posts = f"<article><p>{SENTENCE}</p></article>" * 9
    assert main_text.main_text(f"<article><p>{SENTENCE} 1.</p></article><div class=comments>{posts}</div>") == f"{SENTENCE} 1."


@pytest.mark.parametrize("start", ["<head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title><style>p {}</style>", "<head><title>T</title></head><body>"])
@pytest.mark.parametrize("icon", ["", "<svg/>", '<svg class="a>b" />', "<svg><title>Icon</title><path/></svg>"])
def test_open_heads_and_empty_icons_do_not_swallow_the_text(start, icon):
    page = f"<html>{start}<article><p>{icon}{SENTENCE}</p><p>{SENTENCE}</p></article>"
    assert main_text.main_text(page) == f"{SENTENCE}\n{SENTENCE}"


def test_minimum_cut_equals_trying_all_labellings():
    draw = np.random.default_rng(1)
    for _ in range(200):
        n = int(draw.integers(1, 9))
        costs = draw.normal(0, 2, n).round(2).tolist()
        edges = {(int(a), int(b)): float(w) for a, b, w in zip(draw.integers(0, n, 12), draw.integers(0, n, 12), draw.random(12).round(2)) if a < b}

        def price(side) -> float:
            return sum(max(-c, 0) if s else max(c, 0) for c, s in zip(costs, side)) + sum(w for (a, b), w in edges.items() if side[a] != side[b])

        best = min(price([k >> i & 1 for i in range(n)]) for k in range(1 << n))
        assert price(main_text.minimum_cut(costs, edges)) == pytest.approx(best)


def test_archives_give_back_every_page(spark):
    pages = {1: "x" * 200, 2: "x" * 200, 3: "short", 4: "short", 5: None, 6: "é" * 100_000, 7: "\r\n\r\n" * 40}
    rows = spark.createDataFrame([(k, f"http://a/{k}" if k % 2 else None, v) for k, v in pages.items()], "page_id long, url string, html string")
    found = {r.record_id: r for r in warc.read(spark, warc.write(rows, "page_id", "url", "html", "2026-01-01T00:00:00Z")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {k: ("revisit", 1) if k == 2 else ("response", None) for k in pages}
    for k, html in pages.items():
        body = (html or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert k == 2 or bytes(found[k].payload) == body


def test_damaged_records_are_refused():
    good = warc.record(1, None, b"body", hashlib.sha256(b"body").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert warc.parse(good)["payload"] == b"body"
    for bad in (good[:-1], good.replace(b"body", b"b0dy")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {k: draw.normal(size=64).round(1).tolist() for k in range(300)}
    vectors |= {k: vectors[0] for k in range(300, 320)}
    odd = [(1000, None), (1001, [None] * 64), (1002, [float("nan")] * 64), (1003, [])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = similar_vectors.top_k(rows, F.col("vec_id") % 50 == 0, 5)
    whole = {k: np.floor(np.array(v) * 256) for k, v in vectors.items()}
    want = set()
    for q in range(0, 320, 50):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:5]
        want |= {(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want
    assert similar_vectors.top_k(rows.limit(0), F.lit(True), 5).count() == 0


def test_broken_markup_takes_time_in_proportion_to_its_length():
    for broken in ("<a ", "<div>x", "</b><i>", "<p>x<b>"):
        started = time.process_time()
        main_text.main_text(broken * (1_000_000 // len(broken)))
        assert time.process_time() - started < 30, broken


def test_titles_in_page_headers_stay():
    page = '<article><h1 class="page-header">A title</h1><p>Some text that goes on for a while, and ends here.</p></article>'
    assert main_text.main_text(page).startswith("A title\n")
