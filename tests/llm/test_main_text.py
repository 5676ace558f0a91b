import html
import random
import re

import pytest

from clickwarden.llm.corpus import read_table
from clickwarden.llm.main_text import extract_main_text, page_texts
from tests.llm.texts import collect_sorted_by_id, words

BOILERPLATE_HTML = (
    '<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><!-- <p>no</p> -->'
    '<script>s = "<p>no</p>"</script><style>p {}</style><div class="cookie-notice">Accept</div>'
    '<form><label>Name</label><input></form><aside>Aside</aside><p style="display: none">Hidden</p>'
)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    BOILERPLATE_HTML: "",
    "bare  text": "bare text",
    "<p>a &amp; b&#233;&nbsp;\n <b>c</b>d<br>e<p><i>open<p>next</i></p>": "a & bé cd e\nopen\nnext",
    "<ul><li>one<li>two</ul></span></div><table><tr><td>x<td>y</table>": "one\ntwo\nx\ny",
    '<div class="has-sidebar"><p>kept</p><![if odd]><![ broken]></div>': "kept",
    '<div><a href="/a">Only</a> <a href="/b">links</a></div><div>The text</div>': "The text",
    f"{BOILERPLATE_HTML}<article><header><h1>Title</h1></header><div><p>A body much longer than it</p>"
    '<div class="ad">Buy</div></div><section id="comments"><p>First!</section></article>': (
        "Title\nA body much longer than it"
    ),
    f'<form><div class="sidebar-left">{BOILERPLATE_HTML}<main>Wrapped</main></div></form>': "Wrapped",
    '<div class="post comments-open"><h1>Title</h1><p>Its body<p class="comment">No</div>': (
        "Title\nIts body"
    ),
    "<P title='a > b' CLASS=lead>1 < 2<!-->, <svg/>3</P><SCRIPT>a<b</SCRIPT ><p id=ad>no": (
        "1 < 2, 3"
    ),
    f"&#{'0' * 9000}65;&#{'9' * 9000};": "A\ufffd",
    **{
        "cut off" + unclosed_tag * 50_000: "cut off"
        for unclosed_tag in ("<a ", '<a b="', "<!--", "<script>")
    },
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>line" * 20_000: "\n".join(["line"] * 20_000),
}


def extract_texts(spark, pages):
    rows = [
        (page_id, url, page, "clash", 0) for page_id, (url, page) in enumerate(pages)
    ]
    pages_df = spark.createDataFrame(
        rows, "id long, url string, html string, text string, host int"
    )
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    return [row.text for row in collect_sorted_by_id(result_df)]


def make_templated_page(article, teaser):
    """Build a page whose tag and class names do not distinguish content from boilerplate."""
    return (
        f'<div class="x{len(article)}"><div class="left"><p>{article}</p><p class="z">Follow us</p>'
        f'</div></div><div class="y"><div class="right"><p>{teaser}</p></div></div>'
    )


@pytest.mark.parametrize("url", [None, "not a url", "https://{}.example/"])
def test_extracts_text_without_host_consensus(spark, url):
    pages = [(url and url.format(i), page) for i, page in enumerate(SINGLE_PAGE_CASES)]
    assert extract_texts(spark, pages) == list(SINGLE_PAGE_CASES.values())


def test_host_consensus_overrides_page_heuristic_and_removes_boilerplate(spark):
    rng = random.Random(1)
    articles = [" ".join(words(rng, 80)) for _ in range(5)]
    teaser = " ".join(words(rng, 20))
    pages = [
        ("http://Host.example/a?b", make_templated_page(text, teaser))
        for text in articles
    ]
    pages += [
        (f"//{name}.example", make_templated_page("Short.", teaser))
        for name in ("host", "lone")
    ]
    pages += [("https://host.example/other", "<main>Another template</main>")]
    assert extract_texts(spark, pages) == [
        *articles,
        "Short.",
        teaser,
        "Another template",
    ]


def make_single_class_page(*paragraphs):
    body = "".join(f"<p class=t>{paragraph}</p>" for paragraph in paragraphs)
    return "https://a.example/", f"<article><h1>T</h1>{body}</article>"


def test_removes_boilerplate_but_keeps_body_with_same_dom_path(spark):
    pages = [
        make_single_class_page("Follow us", f"Body {n}", "Licensed under X")
        for n in range(3)
    ]
    assert extract_texts(spark, pages) == [f"T\nBody {n}" for n in range(3)]


def test_removes_boilerplate_when_one_page_has_different_text(spark):
    pages = [
        make_single_class_page(f"Body {n}", f"Licensed under {name}")
        for n, name in enumerate("XXXY")
    ]
    expected = ["T\nBody 0", "T\nBody 1", "T\nBody 2", "T\nBody 3\nLicensed under Y"]
    assert extract_texts(spark, pages) == expected


def test_boilerplate_threshold_counts_pages_not_occurrences(spark):
    bodies = [[f"Body {n}", *["Refrain"] * (5 if n < 3 else 0)] for n in range(7)]
    pages = [make_single_class_page(*body) for body in bodies]
    assert extract_texts(spark, pages) == ["\n".join(["T", *body]) for body in bodies]


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    page = (
        "https://a.example/",
        '<main><p class="lead">Lead</p><p class="rest">Rest</p></main>',
    )
    assert extract_texts(spark, [page] * 5) == ["Lead\nRest"] * 5
    assert extract_texts(spark, []) == []


def test_extracted_text_matches_article_elements_on_sample_data(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(block) for block in blocks if block)

    pages = collect_sorted_by_id(read_table(spark, sample_dir, "pages"))
    expected = [
        (*page[:2], text := extract_article_text(page.html), len(text))
        for page in pages
    ]
    assert collect_sorted_by_id(page_texts(spark, sample_dir)) == expected
