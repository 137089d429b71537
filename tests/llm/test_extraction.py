"""Tests for main-text extraction, using synthetic sites and the sample pages' article elements."""

import html
import re
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.llm import queries
from millwright.llm.extraction import longest_common_subsequence, extract_main_text
from millwright.llm.html_lines import LineRole, extract_lines
from tests.llm.corpus import make_df, sort_rows, random_text, read_rows, collect_tuples

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_plain_page(site, *paragraphs):
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    blocks = [f"Welcome to {site}", "Shop", *paragraphs, "Shop", f"Imprint of {site}"]
    return "".join(f"<div>{block}</div>" for block in blocks)


def extract_non_boilerplate_text(page):
    return [text for text, role in extract_lines(page) if role != LineRole.FURNITURE]


@settings(deadline=None, max_examples=300)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2, st.sampled_from([1, 3, 64]))
def test_lcs_is_common_subsequence_of_maximum_length(left, right, strip_lines):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(max(row[-1], prev_row[i + 1], prev_row[i] + (item == candidate)))
    with patch("millwright.llm.extraction._STRIP_LINES", strip_lines):
        positions = longest_common_subsequence(left, right)
        right_iter = iter(right)
    assert len(positions) == row[-1] and positions == sorted(set(positions))
    assert all(left[i] in right_iter for i in positions)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- --> p a li nav script & &#0; &#xD800; ' x".split()
        )
    )
)
def test_parses_malformed_html(fragments):
    assert all(
        text.encode() and text == text.strip()
        for text, _ in extract_lines("".join(fragments))
    )


def test_removes_marked_up_boilerplate_and_keeps_article():
    page = """<title>T</title><script>"</p>"</script><body class="has-sidebar"><header>Site</header>
        <div id="cookieNotice">We use cookies</div><div class="page with-sidebar"><p>Stray words
        <article class="post tag-social"><header><h1>The  title</h1>By someone</header>
        <p class="ad-slot">Buy<p>Caf&eacute; &lt;b&gt;\n<b>bo</b>ld<span class="share">Tweet</span>
        <br>Next<ul><li>One<li><a href="/2">Two</a></ul><p hidden>No<aside>More</aside>
        <form title="a>b">Mail</form><svg/>
        <section class="comments"><article><p>First!</article></section></article></div>
        <footer>End"""
    assert extract_non_boilerplate_text(page) == [
        "The title",
        "Café <b> bold",
        "Next",
        "One",
        "Two",
    ]
    assert extract_non_boilerplate_text(
        "<form><nav>Menu</nav><article><p>Wrapped</article></form>"
    ) == ["Wrapped"]
    assert extract_non_boilerplate_text(
        '<div><a href="/">Home</a> | <a href="/b">Blog</a></div>Just text'
    ) == ["Just text"]
    assert extract_non_boilerplate_text("<nav>Menu</nav><footer>End</footer>") == []


def test_locates_article_by_title_without_semantic_markup():
    page = """<div><h1>Site</h1></div><table><tr><td>Teaser<td><div><div><h1>Title</h1>Lead</div>
        <div><p>{}</div><div><p>The second part</div></div><div><p>A reader writes</div></table>"""
    expected = ["Title", "Lead", random_text(1, 20), "The second part"]
    assert extract_non_boilerplate_text(page.format(expected[2])) == expected
    assert "The second part" in extract_non_boilerplate_text(page.format(""))


def test_diffing_detects_templates_without_semantic_markup(spark):
    rows, expected = [], []

    def add_page(url, page, expected_text):
        expected.append((len(rows), expected_text))
        rows.append((len(rows), url, page))

    for i in range(90):
        section = ("blog", "shop", "wiki")[i % 3]
        add_page(
            f"https://Big.example/{section}/{i}?x",
            make_plain_page(section, random_text(i, 9)),
            random_text(i, 9),
        )
    for i in range(20):
        add_page(
            f"http://big.example:80/blog/copy{i}/",
            make_plain_page("blog", "Copied"),
            "Copied",
        )
    for timestamp in ("9:00", "9:05"):
        add_page(
            f"http://big.example/shop/5{timestamp}",
            make_plain_page("shop", "News", timestamp),
            f"News\n{timestamp}",
        )
    long_page_lines = [f"Line {i}" for i in range(30_000)]
    add_page(
        "http://big.example/wiki/long",
        make_plain_page("wiki", *long_page_lines),
        "\n".join(long_page_lines),
    )
    full_text = "Welcome to blog\nShop\nAlone\nShop\nImprint of blog"
    for url in ("http://small.example/blog/1", None, "no url"):
        add_page(url, make_plain_page("blog", "Alone"), full_text)
    add_page("http://other.example/1", None, "")
    add_page("http://other.example/2", "", "")
    rows, expected = [*rows, rows[0], (None, *rows[1][1:])], [
        *expected,
        expected[0],
        (None, expected[1][1]),
    ]

    extra_cols = dict.fromkeys(["text", "_page", "_key", "host"], F.lit(1))
    extracted = extract_main_text(
        make_df(spark, rows, PAGE_SCHEMA).withColumns(extra_cols)
    )
    assert extracted.columns == [*PAGE_SCHEMA.names, *extra_cols, "n_shared"]
    assert collect_tuples(extracted, "page_id", "text") == sort_rows(expected)


def test_each_page_version_is_diffed_against_different_url_path(spark):
    rows = [
        (i, f"http://a.example/news?visit={i}", make_plain_page("a", f"At {i}"))
        for i in range(40)
    ]
    rows.append((40, "http://a.example/other", make_plain_page("a", "At 40")))
    actual = collect_tuples(
        extract_main_text(make_df(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert actual == [(i, f"At {i}") for i in range(41)]


def test_detects_template_despite_blank_and_unrelated_pages(spark):
    page_one, page_two, page_three = (
        make_plain_page("a", text) for text in ("One", "Two", "Three")
    )
    pages = [None, page_one, "", page_two, page_three, "<div>Not found</div>"]
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    actual = collect_tuples(
        extract_main_text(make_df(spark, rows, PAGE_SCHEMA)), "page_id", "text"
    )
    assert actual == list(enumerate(["", "One", "", "Two", "Three", "Not found"]))


def test_markup_overrides_diffing_unless_disabled(spark):
    page = '<div class="ad">Ad {0}</div><article><p>Story {0}<p>Quote</p><div>Print</div></article>'
    pages = make_df(
        spark,
        [(i, f"http://a.example/{i}", page.format(i)) for i in range(2)],
        PAGE_SCHEMA,
    )
    assert collect_tuples(extract_main_text(pages), "page_id", "text", "n_shared")[
        0
    ] == (0, "Story 0\nQuote", 2)
    assert collect_tuples(
        extract_main_text(pages, use_markup=False), "page_id", "text"
    )[1] == (1, "Ad 1\nStory 1")


def test_main_text_matches_article_elements_on_sample_data(spark, medium_folder):
    expected = []
    for page_id, url, page in read_rows(medium_folder, "pages", *PAGE_SCHEMA.names):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>.*</article>", page)[0])
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    actual = collect_tuples(
        queries.main_texts(spark, medium_folder), "page_id", "url", "text", "n_chars"
    )
    assert actual == sort_rows(expected)


def test_empty_table(spark):
    assert (
        extract_main_text(make_df(spark, [], PAGE_SCHEMA)).select("text").collect()
        == []
    )
