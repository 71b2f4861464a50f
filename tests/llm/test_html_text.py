"""Main text of made-up pages, whole and broken."""

import pytest

from hourlyframe.llm.html_text import main_text, with_main_text

LONG = "A sentence of the article that goes on for a while, as articles do, and says little. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>Site | Title</title><style>p {{ color: red }}</style><script>if (a < b) x = "</p>";</script></head>
<body class="page sidebar-left"><header><a href="/">Home</a></header><nav><ul><li><a href=1>One</a></li><li><a href=2>Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies. {LONG}</div>
%s
<aside>See also {LONG}</aside><form><label>Search</label><input name=q><select><option>x</select></form>
<div id="comments"><p>First! {LONG}</p><article>Nested comment {LONG}</article></div><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("body", [
    "<article><header><h1>Head &amp; tail</h1></header><p>Short.</p><p>%s</p><div class='ad'>Buy!</div><p>Caf&eacute;&nbsp;<b>bo</b>ld<br>x&#33;</p></article>",
    "<div class=wrap><div class=content><h1>Head &amp; tail</h1><p>Short.<p>%s<ul class=share-buttons><li>Tweet</ul><p>Café <i>bo</i>ld<p>x!</div></div>",
    "<main><h1>Head &amp;\n tail</h1><!-- <p>no</p> --><p>Short.</p>%s<section><noscript>no</noscript><p>Café bold</p>\t\n<p>x!</p></section></main>",
])
def test_article_without_what_surrounds_it(body):
    assert main_text(PAGE % (body % LONG)) == f"Head & tail Short. {LONG.strip()} Café bold x!"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), (" \n", ""), ("<p>", ""), ("<nav>a</nav>", ""), ("plain", "plain"), ("a < b & c", "a < b & c"), ("<article>one</arti", "one"),
    ("<article>one <b", "one"), ("<p>x</div></p>y", "x y"), ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"), ("<p>&lt;b&gt; &#x41;", "<b> A"),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("body", [
    "<div class='with-sidebar'><article><p>%s</p><p>End.</p></article></div>",
    "<div class='with-sidebar'><div><p>%s</p><p>End.</p></div></div>",
    "<div class='with-sidebar'><article><p>%s</p><p>End.</p></article><div class=related><article>Another %s</article></div></div>",
])
def test_a_label_around_the_article_does_not_hide_it(body):
    assert main_text(body.replace("%s", LONG)) == f"{LONG.strip()} End."
    assert main_text(PAGE % body.replace("%s", LONG * 3)) == f"{(LONG * 3).strip()} End."


def test_a_sidebar_with_more_text_than_the_article_stays_out():
    article = f"<h1>Head</h1><p>{LONG}</p>"
    for tag in ("div", "main"):
        assert main_text(f"<{tag}>{article}</{tag}><div class=sidebar><p>{LONG}</p><p>{LONG}</p></div>") == f"Head {LONG.strip()}"


def test_parts_of_an_article_stay_whatever_their_labels_sound_like():
    body = f"<article><p>{LONG}</p><h2 id=social-impact>Social impact</h2><p>{LONG}</p><section id=related-work><h2>Related work</h2><p>{LONG}</p></section></article>"
    long = LONG.strip()
    assert main_text(PAGE % body) == f"{long} Social impact {long} Related work {long}"


def test_a_page_inside_one_form():
    article = f"<h1>Head</h1><p>{LONG}</p><form class=signup><p>Your address</p><input name=a></form><p>End.</p>"
    for tag in ("div", "article"):
        page = f"<form id=aspnetForm><input type=hidden name=state><nav>Menu</nav><{tag}>{article}</{tag}><footer>&copy;</footer></form>"
        assert main_text(page) == f"Head {LONG.strip()} End."


def test_inline_elements_never_cut_a_sentence():
    body = ("<article><p>%s</p><p>It is un<span class='notice'>believ</span>able, <a class=popup href=x>see</a> <em id=comment-1>this</em>"
            "<script>x()</script>.</p><p><a class=share>Tweet</a> <a class=share>Post</a></p></article>")
    assert main_text(PAGE % (body % LONG)) == f"{LONG.strip()} It is unbelievable, see this."


def test_a_topic_is_no_list_of_comments():
    topic = f"<section id=comments-on-method><h2>Comments on method</h2><p>{LONG}</p></section>"
    readers = f"<div class='comments-area wp-comments'><div class=comment-body>{LONG}</div></div>"
    assert main_text(PAGE % f"<article><p>{LONG}</p>{topic}{readers}</article>") == f"{LONG.strip()} Comments on method {LONG.strip()}"


def test_the_region_holds_the_whole_cluster():
    body = f"<div><div class=a><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div class=b><p>{LONG}</p></div></div>"
    assert main_text(PAGE % body) == " ".join([LONG.strip()] * 5)


def test_table_with_nulls_repeats_and_a_clashing_column(spark):
    long_page = "<article>" + "<p>word</p>" * 20_000 + "</article>"
    rows = [(1, None, 0), (1, None, 0), (None, "<p>x</p>", 1), (2, long_page, 2)]
    df = spark.createDataFrame(rows, "page_id long, html string, text int")
    got = with_main_text(df, "html")
    assert got.columns == df.columns
    assert sorted(r.text for r in got.collect()) == ["", "", " ".join(["word"] * 20_000), "x"]
    assert with_main_text(df.where("false"), "html").count() == 0
