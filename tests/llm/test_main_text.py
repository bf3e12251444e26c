"""Main text of made-up pages."""

import pytest

from tickstream.llm.main_text import extract_main_text, labelled_tree, main_text, page_blocks
from tickstream.sources.tables import read_table

STORY = " ".join(["The river rose again in spring and the old bridge had to be closed."] * 3)
PAGES = {
    f"<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>{STORY}<p>{STORY}</article>"
    "<footer>All rights</footer>": f"A & B {STORY} {STORY}",
    f"<div class='sidebar'><p>{STORY}</p></div><main><p>{STORY}</p><ul><li>one<li>two</ul></main>"
    f"<section id=comments><p>{STORY}</p></section>": f"{STORY} one two",
    f"<article><p>{STORY}</p><script>var t='</p>';</script><aside>{STORY}</aside>"
    f"<p>x&nbsp;y\n\n <b>z</b></p></article>": f"{STORY} x y z",
    f"<title>Title</title><meta charset=utf-8><p>{STORY}<p>{STORY}": f"{STORY} {STORY}",
    f"<html><head><title>Title</title><style>p {{}}</style><body><article>{STORY}</article>": STORY,
    f'<article class="post category-social tag-search"><p>{STORY}</article>'
    f'<article class="comment"><p>{STORY}</article>': STORY,
    f"<article><p>{STORY}</p><p>so <math><mi>x</mi> = 2</math> holds</article>": f"{STORY} so x = 2 holds",
    f"<div class=ad>{STORY}</div><article>Short one.</article>": "Short one.",
    "": "", "<p>": "", "<script>a": "",
}
# The markup of these pages says nothing: only words, links and neighbours tell.
PLAIN = {
    f"<div>Daily Echo</div><div><a href=1>World news</a></div><div><a href=2>Sport</a></div><div>Floods at the bridge"
    f"</div><div>{STORY}</div><div>It rained.</div><div>{STORY}</div><div><a href=3>More</a></div><div>Echo 2026</div>":
        f"Floods at the bridge {STORY} It rained. {STORY}",
    f"<div><a href=1>Home</a></div><div>{STORY}</div><div><a href=2>{STORY}</a></div><div>{STORY}</div>"
    "<div><a href=3>Next page</a></div><div>Terms of use</div>": f"{STORY} {STORY}",
    "<div>Menu</div><div>Log in</div><div>Contact us</div>": "",
}


def test_main_text_of_pages():
    tree = labelled_tree()
    assert {html: main_text(html, tree) for html in PAGES} == PAGES


def test_pages_that_name_nothing():
    tree = labelled_tree()
    assert {html: main_text(html, tree) for html in PLAIN} == PLAIN


def test_the_tree_asks_about_words_links_and_neighbours():
    asked, parts = set(), [labelled_tree()]
    while parts:
        part = parts.pop()
        if isinstance(part, tuple):
            asked.add(part[0])
            parts += part[2:]
    own_words, own_links, around = {0}, {1}, {2, 3, 4, 5}
    assert asked >= own_words | own_links and asked & around


def test_articles_of_stored_pages(sf001, spark):
    """In the given pages the main text is that of the article element."""
    tree, pages = labelled_tree(), read_table(spark, sf001, "pages").select("html").collect()
    for (html,) in pages:
        article = html[html.index("<article"):html.index("</article>")]
        assert main_text(html, tree) == " ".join(block.text for block in page_blocks(article))


@pytest.mark.parametrize("html", ["<div>" * 20_000 + "x", "<" * 100_000, "&" * 100_000])
def test_odd_markup_is_read(html):
    main_text(html, labelled_tree())


def test_table_of_pages(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, "u", next(iter(PAGES)), "x"), (1, "u", next(iter(PAGES)), "x"), (None, None, None, None)]
    found = extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(row["n_chars"] for row in found) == [0] + [len(next(iter(PAGES.values())))] * 2
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
