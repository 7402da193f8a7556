from __future__ import annotations

import pytest

from tillroll.llm.page_text import classify, extract, grow, main_text
import numpy as np

#: Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "</p><article>";</script></head>
<body class="with-sidebar"><header><h1>Site name</h1><nav><ul><li><a href="/a>b">Home<li><a href="/c">News</a></ul></nav></header>
<div class="cookie-notice">We use cookies on this site for many long and tedious reasons that nobody reads.</div>
<article><header><h1>Title &amp; more</h1></header><!-- <p>hidden</p> --><p>First <b>bold</b>&nbsp;part,<br>second &lt;line&gt;
with   white space.<p>Short.<ul><li>One<li>Two</ul><aside>Also read this other story</aside><form>Name <input name="x"> send it</form>
<p><a href="/x">A link of its own</a></p><section id="comments"><p>I am a reader and I strongly disagree with all of the above, every word.</p></section></article>
<footer>&copy; Everyone, all rights reserved by somebody</footer></body></html>"""
BLOG = "<div class='menu'><a href=1>Home</a> <a href=2>About</a></div><div><h2>A day out</h2><p>{0}</p><p>{0}</p></div><div class=\"comments\"><p>{1}</p></div>".format("We walked along the river for many hours and saw a lot of boats. " * 5, "I was there too and it rained all day long. " * 6)


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Title & more\nFirst bold part,\nsecond <line> with white space.\nShort.\nOne\nTwo\nA link of its own"


def test_page_without_article_element():
    lines = main_text(BLOG).split("\n")
    assert lines[0] == "A day out" and len(lines) == 3 and all("river" in line for line in lines[1:])


@pytest.mark.parametrize("name", ["has-sidebar", "sidebar-right", "side", "header-fixed", "widget area"])
@pytest.mark.parametrize("element", ["article", "main"])
def test_wrapper_named_after_the_layout(name, element):
    article = f"<{element}><h1>Title</h1><p>{'A long story. ' * 9}</p><div class='share'>Send it to friends</div></{element}>"
    rest = "<div class='sidebar'><article><p>Another story in short</p></article></div><div class='comments'><article><p>I liked it</p></article></div>"
    expected = "Title\n" + ("A long story. " * 9).strip()
    for page in (article + rest, f"<div class='{name}'>{article}{rest}</div>", f"<div class='{name}'><nav>Home</nav><div id='{name}'>{article}</div></div>"):
        assert main_text(f"<html><body>{page}<footer>Imprint</footer></body></html>") == expected
    assert main_text(f"<aside class='{name}'>{article}</aside>") == ""


@pytest.mark.parametrize("wrapper", ["<div class='ads-enabled'>", "<div class='comments-open'>", "<div id='promo-layout'>", "<form id='page' action='/'>", "<div><form><div class='related'>"])
@pytest.mark.parametrize("element", ["article", "main"])
def test_wrapper_named_after_comments_or_adverts(wrapper, element):
    """Made-up pages. The reader's comments are articles too."""
    story = ("A long story. " * 9).strip()
    page = f"<nav><a href='/'>Home</a></nav><{element}><h1>Title</h1><p>{story}</p></{element}><div class='comments'><article><p>I liked it</p></article><article><p>So did I</p></article></div>"
    assert main_text(f"<html><body>{wrapper}{page}</body></html>") == f"Title\n{story}"


def test_comments_that_are_articles_do_not_replace_the_story():
    story = ("A long story. " * 19).strip()
    page = f"<div><h1>The title of it</h1><p>{story}</p></div><div class='comments'><article><p>{'I liked it. ' * 9}</p></article></div>"
    assert main_text(page) == main_text(f"<body><form action='/'>{page}</form></body>") == f"The title of it\n{story}"


def test_short_page_keeps_its_heading():
    text = "The office is closed on Monday and opens again on Tuesday at nine"
    assert main_text(f"<h1>Opening hours</h1><p>{text}</p>") == f"Opening hours\n{text}"
    assert main_text(f"<nav><a href='/'>Home</a></nav><h1>Opening hours</h1><p>{text}</p>") == f"Opening hours\n{text}"


def test_formulas_stay_in_their_sentence():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow><annotation encoding='tex'>E = mc^2</annotation></semantics></math>"
    assert main_text(f"<article><p>So {formula} holds.</p></article>") == "So E=mc2 holds."


def test_article_in_a_wrapper_within_main():
    assert main_text("<main><p>Start</p><div class='has-sidebar side'><article><p>One two three</p></article></div></main>") == "Start\nOne two three"


@pytest.mark.parametrize("page", [None, "", "<", "<p", "<!-- open", "<script>never closed <p>x</p>", "</div></p>", "<article>", "&am"])
def test_odd_pages(page):
    assert main_text(page) == ""


def test_unclosed_article_and_long_page():
    assert main_text("<article><p>Cut off in the mid") == "Cut off in the mid"
    assert main_text("<article>" + "<p>one two</p>" * 50_000).count("\n") == 49_999


def test_tree_fits_its_table():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 5, (80, 3)).astype(float)
    y = (x[:, 0] > 2) & (x[:, 2] < 3)
    assert all(classify(grow(x, y), row) == bool(label) for row, label in zip(x, y))


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 5), (1, "u", PAGE, 5), (None, None, None, None), (3, "v", "<article>é𝒳</article>", 1)], "page_id long, url string, html string, n_chars int")
    got = extract(pages).collect()
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in got] == [(1, "u", main_text(PAGE), len(main_text(PAGE)))] * 2 + [(None, None, "", 0), (3, "v", "é𝒳", 2)]
    assert extract(pages.limit(0)).collect() == []
