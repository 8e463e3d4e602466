"""Test main text extraction. All pages, including their notices and comments, are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import queries
from tabwright.llm.html_extraction import extract_main_text
from tabwright.llm.html_layout import PageLayout
from tabwright.llm.tables import TABLES
from tests.llm.support import generate_text, stored
from tests.support import values


def extract_text(page):
    return PageLayout(page).text((), ())


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("<button>all there is", ""),
        ("a < b &amp;&nbsp;\n c&#233;", "a < b & cé"),
        (
            "<P>o<b>n</B>e<p>two<br>three</i><ul><li>x<li>y</ul>z",
            "one\ntwo\nthree\nx\ny\nz",
        ),
        (
            "<title>t</title><script>a='</p>'</script><!-- <p>c --><p title='>'>kept<style>s",
            "kept",
        ),
        ('<p>a<span class="top-ad"><span>b</span>c</span>d<i hidden>e</i>', "ad"),
        (
            '<div class="read has-sidebar"><p>kept</p><div id=comments><p>mine</div></div>',
            "kept",
        ),
        (
            "<header>s</header>x<article><header><h1>h</h1></header>a<aside>b</article>",
            "h\na",
        ),
        (
            "<form><nav>n</nav><main><p>kept</p><form>search</form></main></form>",
            "kept",
        ),
        ("<aside><article>a teaser</article></aside><div><p>kept</div>", "kept"),
        (
            "<div><a>one</a> | <a>two</a></div><div><p>a story<p><a>link</a></div>",
            "a story\nlink",
        ),
    ],
)
def test_strips_markup_and_tagged_boilerplate(page, text):
    assert extract_text(page) == text


def test_parses_deeply_nested_and_unclosed_markup_in_linear_time():
    assert extract_text("<div><b>x" * 30_000 + "</i>" * 30_000) == "\n".join(
        "x" * 30_000
    )
    assert (
        extract_text("kept" + "<a b='" * 50_000)
        == extract_text("kept" + "<!--" * 50_000)
        == "kept"
    )


HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <a> </a> <b> <li> <article> <main> <nav> <br> <!-- x &".split()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "\n"])).map("".join))
def test_normalizes_whitespace_in_malformed_html(page):
    text = extract_text(page)
    assert text == "\n".join(
        " ".join(line.split()) for line in text.split("\n") if line
    )


def test_removes_per_host_boilerplate_and_keeps_duplicate_articles(spark):
    def make_page(page_id, article_id):
        promotion = f"<div><div>Offer {page_id % 4} of the week</div></div>"
        article = f"<div><p>{generate_text(article_id)}<p>{make_quote(article_id)}<div>Tell a friend</div></div>"
        return f'<div data-n="{page_id}">Our  site</div>{promotion}{article}<div>Imprint</div>'

    def make_quote(article_id):
        return (
            "A saying that some stories share."
            if article_id % 3 == 0
            else f"Moral {article_id}."
        )

    rows = [
        (n, f"https://User@Big.example:80/{n}", make_page(n, min(n, 20)))
        for n in range(60)
    ]
    rows += [(n, "http://mirror.example/a", make_page(0, 1)) for n in range(60, 70)]
    rows += [
        (70, None, make_page(0, 1)),
        (71, "no url", make_page(0, 1)),
        (72, "//big.example", None),
    ]
    pages_df = spark.createDataFrame(rows, TABLES["pages"])
    actual = values(extract_main_text(pages_df), "page_id", "text")
    article_texts = [
        f"{generate_text(min(n, 20))}\n{make_quote(min(n, 20))}" for n in range(60)
    ]
    full_page_text = (
        f"Our site\nOffer 0 of the week\n{article_texts[1]}\nTell a friend\nImprint"
    )
    assert actual == list(enumerate([*article_texts, *[full_page_text] * 12, ""]))


def test_page_texts_query_returns_exact_article_text(spark, data_dir):
    expected = []
    for page in stored(data_dir, "pages").itertuples():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert values(queries.page_texts(spark, data_dir)) == sorted(expected)
