import itertools
import random

from scorelab.llm.main_text import PageBlocks, extract_pages, main_text, minimum_cut
from scorelab.sources.tables import read_table


def test_cut_costs_least_of_all_labellings():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(side):
            return (sum(max(0, s) if not x else max(0, -s) for s, x in zip(scores, side))
                    + sum(c for a, b, c in edges if side[a] != side[b]))
        assert abs(cost(minimum_cut(scores, edges))
                   - min(map(cost, itertools.product((False, True), repeat=n)))) < 1e-6


# a made-up page with every kind of boilerplate
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="post"><header><a href="/">Site name</a><p>All the news of the town, every day.</p></header>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">Sports</a></ul></nav>
<div id="cookie-notice">We use cookies. By reading on you agree to that and to everything else.</div>
%s<h1>A fine &amp; long day</h1><p>The <b>first</b>\n paragraph&nbsp;says a lot about the town,<br>and more.
<p>Short.<p>With <a href="/x">a link</a> in it.</p>
<div class="ad">Buy this now! It is cheap, and it is the best that there is for you.</div>
<table><tr><td>One</td><td>two</td></tr></table><p>Last words of the article, which end here.</p>%s
<aside><p>Related: the weather of yesterday was also quite long to tell about.</p></aside>
<section class="comments"><p>I read this with great pleasure, thank you so much for it.</p></section>
<form><label>Your mail address please, so that we can write to you.</label></form>
<footer>&copy; The site. All rights reserved by the site and its owners."""
TEXT = ("A fine & long day\nThe first paragraph says a lot about the town, and more.\nShort.\nWith a link in it.\n"
        "One two\nLast words of the article, which end here.")


def test_every_kind_of_boilerplate_goes():
    assert main_text(PAGE % ("<article>", "</article>")) == TEXT
    assert main_text(PAGE % ("<div class='content'>", "</div>")) == TEXT


def test_wrappers_with_telling_names_keep_their_article():
    # made-up pages
    paragraphs = "<p>The first paragraph says a lot about the town.</p><p>The second says more.</p>"
    text = "The first paragraph says a lot about the town.\nThe second says more."
    for start in ("<div class='layout has-sidebar'>", "<main class='with-sidebar'>", "<div class='single comments-open'>",
                  "<article class='post tag-search category-legal'>", "<div class='content sidebar-right'>"):
        assert main_text(f"<body><nav><a href='/'>Home</a></nav>{start}{paragraphs}") == text, start
    for header in ("<header>", "<header class='entry-header'>", "<div class='post-header'>"):
        page = f"<article>{header}<h1>A long day</h1></{header[1:7].split()[0]}>{paragraphs}</article>"
        assert main_text(page) == "A long day\n" + text, header
    for start in ("<form id='page'>", "<div class='sidebar-page'>"):  # they hold nearly the whole page
        comments = "<div class='comment-list'><article id='c1'><p>I read this with pleasure.</p></article></div>"
        article = f"<div class='content'><h1>A long day</h1>{paragraphs}</div>"
        assert main_text(start + article + comments) == "A long day\n" + text, start


def test_long_comments_below_a_short_article():
    comment = "<article class='comment-body'><p>I read this with great pleasure, and so did all of my friends.</p></article>"
    page = f"<main><article><h1>News</h1><p>It rained.</p></article><section id='comments'>{comment * 30}</section></main>"
    assert main_text(page) == "News\nIt rained."


def test_elements_without_end_tags():
    article = "<article><p>The first paragraph says a lot about the town.</p><p>The second says more.</p></article>"
    text = "The first paragraph says a lot about the town.\nThe second says more."
    for items in ("<dl>" + "<dt>Term<dd>What it means" * 60 + "</dl>", "<ul>" + "<li><p>Some words" * 60 + "</ul>",
                  "<ul><li>" * 60 + "Deep down" + "</section>" * 60, "<div>" * 60 + "Deep down"):  # made-up sidebars
        assert main_text(f"<body><aside>{items}</aside>{article}") == text
    page = PageBlocks()
    page.feed("<dl><dt>a<dd><div><p>b<ul><li>c<li>d</ul><dt>e<p>f<dd>g")
    assert [x[0] for x in page.open] == ["", "dl", "dd"]


def test_articles_of_the_pages_table(spark, sf0001):
    for row in extract_pages(read_table(spark, sf0001, "pages")).limit(50).collect():
        assert row.text and row.n_chars == len(row.text) and "©" not in row.text


def test_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, None, None, "x"), (1, "u", "", "x"), (None, "u", "plain words of no element at all, but many.", "x"),
         (2, "u", "<p>" * 20000 + "<article>" + "<p>So it goes on and on." * 20000, "x"), (3, "u", "<!-- never closed", "x"),
         (4, "u", "<article><p>cut off in the mid&ampdle <a hre", "x")], "page_id long, url string, html string, text string")
    found = {(r.page_id, r.url): r.text for r in extract_pages(pages).collect()}
    assert found[1, None] == found[1, "u"] == found[3, "u"] == ""
    assert found[None, "u"].startswith("plain") and found[2, "u"].count("\n") == 19999
    assert found[4, "u"].startswith("cut off")
    assert extract_pages(pages.limit(0)).count() == 0
