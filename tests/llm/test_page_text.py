"""Main text of web pages that the tests write themselves."""

from __future__ import annotations

import time

from topupflow.llm.page_text import extract_text, page_text

PROSE = "This is what the page is about, and it goes on for as long as it takes to say all of that in one paragraph."


def test_only_the_article_is_kept():
    page = f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style><script>var t = "<p>{PROSE}</p>";</script></head>
      <body class="with-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
      <div class="cookie-notice">{PROSE}</div><article><h1>A &amp; B</h1><p><b>{PROSE}<br>
      <p>No.</p><p><a title="a > b" href="x">Source</a></p><div class="ad">{PROSE}</div><p>xyz | xyz</p></article>
      <aside>{PROSE}</aside><section id="comments"><article><p>{PROSE}</p></article></section>
      <form><p>{PROSE}</p></form><footer>&copy; Site</footer>"""
    assert page_text(page) == f"A & B\n{PROSE}\nNo.\nSource\nxyz | xyz"


def test_short_blocks_follow_their_neighbours():
    page = f"<div><a href=a>One</a> <a href=b>Two</a></div><div>Menu</div><p>x<p>x<p>Title</p><p>{PROSE}</p><p>End.</p>"
    assert page_text(page).splitlines()[-3:] == ["Title", PROSE, "End."]
    assert "Menu" not in page_text(page) and "One" not in page_text(page)


def test_text_without_any_decided_block_is_kept():
    assert page_text("a &lt; b <i>or</i> 1 < 2\n\n<p> c") == "a < b or 1 < 2\nc"


def test_broken_markup_takes_time_in_proportion_to_its_length():
    began = time.process_time()
    for piece in ("<p ", "<!--", "<a b='", "<div>", "</p>", "<div></p>", "<script>", "&", "<", "<p>x", "<a b='>"):
        page_text(piece * 20_000)
    assert time.process_time() - began < 20


def test_pages_of_a_table(spark):
    rows = [(1, None, None), (2, "u", ""), (3, "u", f"<nav>Menu</nav><p>{PROSE} é€😀"), (3, "u", "<nav>Menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as text")
    found = sorted(map(tuple, extract_text(pages).fillna("", ["url"]).collect()))
    assert found == [(1, "", "", 0), (2, "u", "", 0), (3, "u", "", 0), (3, "u", f"{PROSE} é€😀", len(PROSE) + 4)]
    assert extract_text(pages.limit(0)).count() == 0
