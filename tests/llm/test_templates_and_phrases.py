"""Main text of made-up pages, and fingerprints of edited texts."""

import random

import numpy as np

from userlake.llm.phrases import fingerprint, likeness, phrase_names
from userlake.llm.templates import extract_main_text


def page(i, article):
    return (
        f"<html><head><title>t{i}</title><style>p{{}}</style></head><body><nav><a>Home</a></nav><header>Site</header>"
        f"<div class='ad'>Buy {i}</div><article><h1>Head&amp;line {i}</h1><div>Follow us all</div><p>{article}<p>Second <b>bo</b>ld"
        "<script>x('</p>')</script></article><div id='comments'>me too</div><footer>&copy; us</footer>"
    )


def test_article_without_template_and_marked_parts(spark):
    rows = [(i, f"http://a.example/{i}", page(i, f"text\n\t {i}"), "clash") for i in range(6)]
    rows += [(7, "http://b.example/", page(7, "alone"), ""), (8, None, None, ""), (9, "x", "", ""), (10, "x", "plain <b", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    for in_memory in (1000, 0):
        got = {r.page_id: r.text for r in extract_main_text(pages, in_memory=in_memory).collect()}
        assert all(got[i] == f"Head&line {i} text {i} Second bold" for i in range(6))
        assert got[7] == "Head&line 7 Follow us all alone Second bold"
        assert (got[8], got[9]) == ("", "")
        assert extract_main_text(pages.limit(0), in_memory=in_memory).count() == 0


def test_copies_of_a_page_keep_a_body_in_a_div(spark):
    html = "<body><div>Site</div><{0}><h1>Head</h1><div>Whole <p>story</div></{0}></body>"
    rows = [(i, f"http://{tag}.example/?from={i}", html.format(tag)) for tag in ("article", "main") for i in range(6)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["Head Whole story"] * 12


def test_deep_nesting_and_names_that_only_contain_a_mark(spark):
    article = "<article><h1>Head</h1><p class='share-price'>Up</p><section id='related-work'>Work</section>{}</article><div class='nav-menu'>x</div>"
    html = [article.format("<b>" * 1200 + "deep"), article.format("<div>" * 100_000 + "deep" + "</div>" * 100_000 + " end")]
    rows = [(i, f"http://a.example/{i}", h) for i, h in enumerate(html)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "Head Up Work deep", 1: "Head Up Work deep end"}


def test_equal_passages_share_phrases_at_any_offset():
    rng = random.Random(1)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(4000))
    a, b = phrase_names([passage, "xyz" * 11 + passage])
    assert len(np.intersect1d(a, b)) >= 0.97 * len(a)


def test_likeness_of_edited_and_odd_texts(spark):
    rng = random.Random(2)
    text = lambda: "".join(rng.choice("abcdefgh ") for _ in range(3000))
    a, b = text(), text()
    rows = [(1, a, a), (2, a, a[:2250] + b[:750]), (3, a, b), (4, None, ""), (5, "", "a"), (6, "a" * 100_000, "a" * 100_000)]
    df = spark.createDataFrame(rows, "i long, x string, y string").select("i", likeness(fingerprint("x"), fingerprint("y")).alias("s"))
    got = dict(df.collect())
    assert got[1] == got[4] == got[6] == 1 and got[5] == 0 and 0.4 < got[2] < 0.8 and got[3] < 0.05
