"""Main text of web pages: every block of the article, nothing around it.  All pages here are made up."""

from __future__ import annotations

import random

import pytest

from cloakwork.llm.main_text import extract_main_text, main_text

PROSE = "Long prose, with commas, goes on for a while, so that it counts as a paragraph of the text."


@pytest.mark.parametrize("page, want", [
    (None, ""), ("", ""), ("  \n", ""), ("plain &amp; simple", "plain & simple"), ("<nav><a>Menu</a></nav>", ""),
    ("<article><h1>T</h1></article><footer>f</footer>", "T"),
    ("<nav><a href=x>menu<article><h1>A</h1><p>B, c.</p></article>", "A\n\nB, c."),
    ("<article><header><h1>T</h1><p>By me</p></header><p>Text.</p><footer>tags</footer></article>", "T\n\nText."),
    ("<main><section><h2>A</h2><p>One, two.</section><section><h2>B</h2><p>Three, four.</section></main>", "A\n\nOne, two.\n\nB\n\nThree, four."),
    ("<body><p>a<!-- <p>b</p> --> c<br>d<script>'</p>'</script> &eacute;&nbsp;&#33;<p title='x > y'>e", "a c d é !\n\ne"),
    (f"<div><div class='cookie-notice'><p>{PROSE}</div><div class='entry-content'><h1>T</h1><p>{PROSE}<ul><li>x<li>y</ul><p>z</div>"
     f"<div class=sidebar><p>{PROSE}</div><div id=comments><article class=comment><p>{PROSE}</p></article></div></div>",
     f"T\n\n{PROSE}\n\nx\n\ny\n\nz"),
    (f"<body class='has-sidebar'><h1>T</h1><div><p>{PROSE}<p>{PROSE}</div><div><p>{PROSE}</div><div><a href=x>{PROSE}</a></div>",
     "T" + f"\n\n{PROSE}" * 3),
])
def test_article_without_what_surrounds_it(page, want):
    assert main_text(page) == want


def test_random_articles_come_back_whole(spark):
    rng = random.Random(3)
    words = ["Wort", "été", "a,", "&lt;b&gt;", "AT&amp;T", "x<br>y", "<b>bold", "<a href='/x'>link</a>", "日本、", "end."]
    plain = {"&lt;b&gt;": "<b>", "AT&amp;T": "AT&T", "x<br>y": "x y", "<b>bold": "bold", "<a href='/x'>link</a>": "link"}
    rows, want = [], []
    for i in range(200):
        blocks = [rng.choices(words, k=rng.randint(1, 60)) for _ in range(rng.randint(1, 9))]
        body = "".join(f"<p>{rng.choice([' ', chr(10)]).join(b)}{rng.choice(['</p>', ''])}" for b in blocks)
        rows.append((i, f"https://example.org/{i}", f"<head><title>t</title><style>p{{}}</style></head><body><header>H</header><nav><a>n</a></nav>"
                     f"<article>{body}</article><aside><p>{PROSE}</aside><footer>f</footer>", "x"))
        want.append("\n\n".join(" ".join(plain.get(w, w) for w in b) for b in blocks))
    pages = spark.createDataFrame([*rows, (200, None, None, "x")], "page_id long, url string, html string, text string").repartition(3)
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert got == dict(enumerate([*want, ""]))
    assert extract_main_text(pages.limit(0)).count() == 0


def test_markup_without_end_is_read_in_linear_time():
    assert main_text("<p>a" + "<!--" * 200_000) == "a"
    assert main_text("<p>a" + "<b x='" * 200_000).startswith("a")
    assert main_text("<div>" * 5_000 + "deep") == "deep"
    assert main_text("<p>a<button>" * 20_000).startswith("a")
