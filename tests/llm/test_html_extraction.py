"""Tests for HTML text extraction and cross-page template detection. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offblock import scratch
from offblock.llm import queries
from offblock.llm.html_extraction import extract_text
from offblock.llm.html_page import Page
from tests.llm import support

PAGE_SCHEMA = "page_id long, url string, html string"

SINGLE_PAGE_CASES = {
    "": "",
    "plain  text": "plain text",
    "<p>a<b>b</b>\n c</p><p> </p><div>d<br>e</div>f": "ab c\nd\ne\nf",
    "<P>&lt;p&gt; &amp;amp; &#233;&#x1F642;&nbsp;&bogus; 1 < 2": "<p> &amp; é🙂 &bogus; 1 < 2",
    '<title>t</title><script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->yes': "yes",
    '<p title="a > b" data-x=\'<p>\'>yes<img src=x/><p hidden>no<p style="display: none">no': "yes",
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>": "a\nb\nc\nd\ne\nf",
    "<header>no</header><nav>no</nav><p>yes</p><aside>no</aside><form>no</form><footer>no": "yes",
    '<div class="x cookie-banner">no</div><div id=userComments>no</div><p class=load>yes': "yes",
    '<div class="has-sidebar"><p>yes <span class=ad><span>no</span> no</span>too</div>': "yes too",
    "<p>no<article><header><h1>T</h1></header>yes<article>no</article></article>": "T\nyes",
    "<article><h2>no</h2></article><article><h1>T</h1><a href=/>yes</a></article>": "T\nyes",
    "<p>a long story that is not marked<article><a>no</a>": "a long story that is not marked",
    "<form><div class=sidebar-layout><p>no</p><main>yes</main></div></form>": "yes",
    "<p>yes</p><section id=comments><article>no</article></section>": "yes",
    "<div><a href=/a>Home</a> | <a href=/b>News</a></div><p>see <a>this</a> too": "see this too",
    "<p><b>open<p>still</b> here</i></div> and<p>cut <a href='": "open\nstill here and\ncut",
    "<pre><span class=comment># yes</span></pre><h2 id=cookies>Cookies</h2>": "# yes\nCookies",
}


@pytest.mark.parametrize(("source", "text"), SINGLE_PAGE_CASES.items())
def test_extracts_text_from_single_page(source, text):
    assert Page(source).text() == text


def test_handles_large_deeply_nested_and_malformed_pages():
    assert Page("<div><b>" * 30_000 + "deep" + "</i>" * 30_000).text() == "deep"
    assert Page("<p>" + "word " * 500_000).text() == ("word " * 500_000).strip()
    assert Page("a&#" + "9" * 10_000 + ";" + "<a x='" * 50_000).text() == "a\ufffd"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a> </a> <nav> <article> </div> <!-- < > & ' x".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = Page(" ".join(fragments)).text()
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def site(host: str, bodies: list[str]) -> list[tuple]:
    return [
        (page_id, f"https://{host}/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_removes_only_boilerplate_shared_by_most_pages_of_host(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", broadcast_limit)
    layout = "<div class=x{0}><p>Welcome</p><i>back</i></div><p>Story {0}</p>{1}<p>Goodbye</p>"
    quotes = ["<p>Quote</p>" if n < 4 else "" for n in range(10)]
    article = "<article><p>Story {}<p>Follow us</article>"
    sites = {
        "a.test": ([layout.format(*args) for args in enumerate(quotes)], None),
        "lone.test": ([layout.format(0, "")], ["Welcome\nback\nStory 0\nGoodbye"]),
        "copies.test": (["<p>Same"] * 20 + ["<p>Other"], ["Same"] * 20 + ["Other"]),
        "long.test": (
            [article.format(n) for n in range(6)],
            [f"Story {n}" for n in range(6)],
        ),
        "few.test": (
            [article.format(n) for n in "abc"],
            [f"Story {n}\nFollow us" for n in "abc"],
        ),
    }
    stories = [
        f"Story {n}\nQuote" if quote else f"Story {n}" for n, quote in enumerate(quotes)
    ]
    pages = [page for host, (bodies, _) in sites.items() for page in site(host, bodies)]
    expected = [
        page
        for host, (_, texts) in sites.items()
        for page in site(host, texts or stories)
    ]
    actual = (
        extract_text(spark.createDataFrame(pages, PAGE_SCHEMA)).drop("html").collect()
    )
    assert sorted(actual) == sorted(expected)


def test_handles_nulls_duplicate_rows_and_colliding_columns(spark):
    pages = [(None, None, None), (1, "http://a.test", ""), (1, "http://a.test", "")]
    pages += [(2, url, f"<p>Kept</p><p>{url}") for url in (None, "", "no host", "://")]
    pages_df = support.with_colliding_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    rows = extract_text(pages_df).collect()
    expected = ["", "", "", "Kept", "Kept\n://", "Kept\nNone", "Kept\nno host"]
    assert sorted(row.text for row in rows) == expected
    support.assert_colliding_columns_unchanged(rows)


def test_empty_input_returns_no_rows(spark):
    assert extract_text(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []


def test_query_extracts_exact_article_text(spark, medium_dataset):
    def extract_article(source: str) -> str:
        body = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", body)
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (
            row["page_id"],
            row["url"],
            extract_article(row["html"]),
            len(extract_article(row["html"])),
        )
        for row in support.table_rows(medium_dataset, "pages")
    ]
    assert sorted(queries.page_texts(spark, medium_dataset).collect()) == sorted(
        expected
    )
