"""Web pages and their urls, made up here."""

from __future__ import annotations

import re

import pytest

from lectern.llm import html_text, urls

PARAGRAPH = "<p>A paragraph of the article, with enough words to stand out.</p>"
TEXT = re.sub("<.*?>", "", PARAGRAPH)


def test_no_article_is_lost_to_the_name_of_what_holds_it():
    """Class names that only contain a mark, and a marked element around an article."""
    for name in ("page has-sidebar", "content-with-ads", "noSidebar", "sidebar"):
        assert html_text.main_text(f'<div class="{name}"><div class=sidebar>Aside.</div><article>{PARAGRAPH}</article></div>') == TEXT
    article = f"<article>{PARAGRAPH}<section class=related-work>Related work.</section><div class=share-prices>Prices.</div><div class='site-ads left'>Buy!</div></article>"
    assert html_text.main_text(article) == f"{TEXT} Related work. Prices."


def test_stretches_of_text_decide(monkeypatch):
    """Pages with and without an article element have no text if no stretch is found."""
    pages = [f"<nav>Menu</nav><{tag}><h1>Title</h1>{PARAGRAPH * 3}</{tag}>" for tag in ("article", "main", "div")]
    assert [html_text.main_text(p) for p in pages] == [f"Title {TEXT} {TEXT} {TEXT}"] * 3
    monkeypatch.setattr(html_text, "stretches", lambda lengths: [])
    assert [html_text.main_text(p) for p in pages] == [""] * 3


def test_stretches_widen_to_the_element_around_them():
    """An article without an element of its own, cut by adverts and ending in links, beside a menu and an imprint."""
    ads, menu = "<div class=ad>Buy!</div>" * 5, "<div>" + "".join(f"<div><a href=/{i}>Menu {i}</a></div>" for i in range(5)) + "</div>"
    page = f"{menu}<div id=text><h1><a href=/>Title</a></h1>{ads}{PARAGRAPH * 4}{ads}<p>End.</p><p><a href=/x>Source</a></p></div>{menu}<div>Imprint</div>"
    assert html_text.main_text(page) == f"Title {TEXT} {TEXT} {TEXT} {TEXT} End. Source"


def test_surges_and_dives():
    assert html_text.stretches([0, 0, 5, 0, 0, 7, 0, 0, 0, 1, 0]) == [(12, 2, 6), (1, 9, 10)]
    assert html_text.stretches([]) == [] and html_text.stretches([3]) == [(3, 0, 1)]


def test_page_tables(spark):
    schema = "page_id long, url string, html string, text long, n_chars string"
    rows = [(1, None, f"<p>{TEXT}", 5, "x"), (1, None, None, None, None), (None, "u", "", 5, "x")]
    got = html_text.extract_text(spark.createDataFrame(rows, schema))
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got.collect()) == [(0, "", 0), (1, "", 0), (1, TEXT, len(TEXT))]
    assert html_text.extract_text(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("depth", [0, 3, 9])
def test_clean_pages_beside_a_blocked_section(spark, depth):
    """However deep the blocked section lies, its sisters are allowed; so are hosts without a blocked url."""
    way = "/".join(f"d{i}" for i in range(depth))
    way = f"{way}/" if way else ""
    rows = [(f"http://a.net/{way}{part}/{i}", part) for part in ("spam", "good", "fine") for i in range(10)] + [("http://b.net/spam/1", "good")]
    pages = spark.createDataFrame([(u, part, "old", 1) for u, part in rows], "url string, part string, host string, verdict int")
    got = urls.judge_urls(pages, (("block", f"a.net/{way}spam/"), ("allow", "c.net/"))).collect()
    assert len(got) == 31 and {(r.part, r.verdict) for r in got} == {("spam", "block"), ("good", "allow"), ("fine", "allow")}
    assert urls.judge_urls(pages.limit(0)).count() == 0
