"""Main text of made-up pages: what stays, what goes, and how the pages of a host help each other."""

import pytest

from rarewatch.llm.markup import Page
from rarewatch.llm.page_text import best_container, extract_text, main_text

LONG = "A sentence of the article that is long enough to count as prose. " * 4


def text_of(html):
    return main_text(Page(html).blocks, None)


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("only text &amp; a <b>bold</b>ened word\n here", "only text & a boldened word here"),
    ("<article><h1>T</h1><p>a&nbsp; b<br>c<p>d &lt;e&gt; &#233;</article>", "T\na b c\nd <e> é"),
    ("<article><p>a</p>loose<div>inner</div>tail</article>", "a\nloose\ninner\ntail"),
    ("<article><p>x < y and <1 &amp;amp; z</p></article>", "x < y and <1 &amp; z"),
    ("<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</td><td>d</td></table></article>", "one\ntwo\na b\nc d"),
    ("<article><!-- <p>no</p> --><script>if (a<b) '</p>'</script><style>p{}</style><p>yes</article>", "yes"),
    ("<article><p>yes</p><!-- never closed <p>no", "yes"),
    ('<article><p title="a>b">yes</p><p title="broken>two</p></article>', "yes\ntwo"),
    ("<ARTICLE><P CLASS=ad>no</P><P>yes</ARTICLE>", "yes"),
    ("</p></div><article><b>a<p>b</b></i></p>c</article>", "a\nb\nc"),
])
def test_markup(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize("junk", [
    "<nav><p>J</p></nav>", "<header><h1>Site</h1>J</header>", "<footer>J</footer>", "<aside>J</aside>", "<form><p>J</p></form>",
    '<div class="left-sidebar"><p>J</p></div>', '<div id="cookieNotice">J</div>', '<div class="ad ad-3">J</div>',
    '<div role="navigation">J</div>', '<div style="display: none">J</div>', "<p hidden>J</p>", "<button>J</button>",
    '<section id="comments"><p>J</p></section>', '<ul class="breadcrumbs"><li>J</ul>', '<div class="related-posts">J</div>',
])
def test_everything_else_goes(junk):
    outside = f'<html><body class="has-sidebar">{junk}<article class="comments-open"><h1>T</h1><p>{LONG}</p></article></body></html>'
    assert text_of(outside) == f"T\n{LONG.strip()}"
    if "header" not in junk:
        inside = f"<article><h1>T</h1>{junk}<p>{LONG}</p></article>"
        assert text_of(inside) == f"T\n{LONG.strip()}"


def test_header_of_an_article_keeps_its_headline():
    assert text_of(f"<article><header><h1>T</h1><p>By J</p></header><p>{LONG}</p></article>") == f"T\n{LONG.strip()}"


def test_pages_without_an_article_element():
    page = f'<body><div id="x"><a href=/>J</a></div><div class="c-1"><h1>T</h1><div><p>{LONG}</p><p>{LONG}</p></div></div><div>J</div></body>'
    blocks = Page(page).blocks
    assert best_container(blocks) == "/body/div.c-#"
    assert main_text(blocks, None) == f"T\n{LONG.strip()}\n{LONG.strip()}"


def test_host_decides_for_pages_that_cannot(spark):
    def page(text):
        return f'<body><div class="top"><p>Welcome to this site. {LONG[:60]}</p></div><div class="text-7"><p>{text}</p></div></body>'

    rows = [(i, f"http://Site.example:80/{i}", page(LONG * 3), 1) for i in range(5)]
    rows += [(5, "https://site.example/short", page("Brief.")), (6, None, page("Brief.")), (7, "http://other.example/", None),
             (8, "not a url", ""), (9, "http://site.example/x", "<p>Another layout</p>"), (9, "http://site.example/x", "<p>Another layout</p>")]
    table = spark.createDataFrame([(*r[:3], "extra") for r in rows], "page_id long, url string, html string, path string")
    got = [(r.page_id, r.text, r.n_chars) for r in extract_text(table).orderBy("page_id").collect()]
    top = f"Welcome to this site. {LONG[:60]}".strip()
    expected = [(i, (LONG * 3).strip()) for i in range(5)] + [
        (5, "Brief."), (6, top if len(top) > 60 else None), (7, ""), (8, ""), (9, "Another layout"), (9, "Another layout")]
    assert got == [(i, t, len(t)) for i, t in expected]
    assert extract_text(table.limit(0)).count() == 0


def test_deep_and_long_pages(spark):
    assert text_of("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert len(text_of("<article>" + "<p>word &amp; word</p>" * 50_000)) == 50_000 * 12 - 1
