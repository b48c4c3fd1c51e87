"""Tests for main text extraction, using synthetic web pages."""

from __future__ import annotations

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from luxfield.llm import queries
from luxfield.llm.html_lines import extract_text_lines
from luxfield.llm.page_differencing import longest_common_subsequence, extract_main_text
from tests.llm.corpora import table

PAGES_SCHEMA = "page_id long, url string, html string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=14)


def make_non_semantic_page(section, *paragraphs):
    """Build a page with no semantic markup to distinguish boilerplate from main content."""
    lines = [
        "Home",
        f"All about {section}",
        *paragraphs,
        "Write to us",
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def texts(spark, rows):
    return [
        row.text
        for row in extract_main_text(table(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id", "text")
        .collect()
    ]


@given(SEQUENCES, SEQUENCES)
def test_longest_common_subsequence_matches_reference(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[pos] in right_iter for pos in positions
    )
    assert len(positions) == lcs_length(0, 0)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a  <b>b</b>c\n d<p>&lt;e&gt; &amp;amp; &#233;<br>1 < 2",
            ["a bc d", "<e> &amp; é", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><a title="a>b">link</a><style>p{}',
            ["link"],
        ),
        (
            "<header>h</header><nav><ul><li>a<li>b</ul></nav>story<aside>s</aside><form>f</form><footer>f",
            ["story"],
        ),
        (
            "<p>teaser<article><header><h1>T</h1></header>a<div class='ad top'>x</div>b</article>more",
            ["T", "a", "b"],
        ),
        (
            '<main><p>a</p><section id="comments"><article>first!</article></section></main>',
            ["a"],
        ),
        (
            '<div class="has-sidebar shadow"><p>a<button>x</button> b<p hidden>c</div></span>d<svg/>e',
            ["a b", "de"],
        ),
        (
            "<ul><li><a href=x>Next</a> <a href=y>Last</a></ul><h1><a href=z>T</a></h1>b <a href=z>c</a>",
            ["T", "b c"],
        ),
        ("<div " + "<" * 100_000, []),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=[
        "blocks",
        "raw text",
        "furniture",
        "article",
        "comments",
        "hints",
        "links",
        "unclosed",
        "deep",
    ],
)
def test_extracts_text_lines_from_html(page, expected):
    assert [line for line, _ in extract_text_lines(page)] == expected


def test_removes_boilerplate_shared_with_nearest_pages(spark):
    sections = enumerate(["cats"] * 15 + ["dogs"] * 15)
    rows = [
        (
            i,
            f"https://a.example/{section}/{i}",
            make_non_semantic_page(section, f"Story {i}", "Home"),
        )
        for i, section in sections
    ]
    rows[4] = (
        4,
        rows[4][1],
        make_non_semantic_page("cats", "Write to us", "Story 4", "Home"),
    )
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        assert texts(spark, rows) == [
            "Write to us\nStory 4" if i == 4 else f"Story {i}" for i in range(30)
        ]
    finally:
        spark.conf.unset(config_key)


def test_boilerplate_detection_ignores_duplicates_other_hosts_and_article_paragraphs(
    spark,
):
    body = "A story that is long enough to matter"
    other_body = "Another story, also of some length"
    article_template = (
        "<article><p>Quoted by both</p><p>{}</p><div>Print this</div></article>"
    )
    rows = [
        (1, "http://a.example/x?feed", make_non_semantic_page("x", body)),
        (2, "http://A.example/x", make_non_semantic_page("x", body)),
        (3, "http://a.example/y", make_non_semantic_page("x", other_body)),
        (4, "http://b.example/y", make_non_semantic_page("x", body)),
        (5, "http://c.example/1", article_template.format(body)),
        (6, "http://c.example/2", article_template.format(other_body)),
    ]
    full_text = f"Home\nAll about x\n{body}\nWrite to us\nAll rights reserved"
    assert texts(spark, rows) == [
        body,
        body,
        other_body,
        full_text,
        f"Quoted by both\n{body}",
        f"Quoted by both\n{other_body}",
    ]


def test_strips_short_page_boilerplate_and_preserves_near_duplicate_content(spark):
    body = " ".join(["A long story."] * 30)
    rows = [
        (1, "http://a.example/1", make_non_semantic_page("x", "Hi")),
        (2, "http://a.example/2", make_non_semantic_page("x", body)),
        (3, "http://b.example/1", f"<div>{body}</div><div>Monday</div>"),
        (4, "http://b.example/2", f"<div>{body}</div><div>Friday</div>"),
    ]
    assert texts(spark, rows) == ["Hi", body, f"{body}\nMonday", f"{body}\nFriday"]


def test_handles_nulls_duplicates_and_very_long_pages(spark):
    paragraphs = [f"Paragraph {i}" for i in range(60_000)]
    rows = [
        (None, "http://a.example/0", "<p>no id"),
        (1, None, "<p>no url"),
        (2, "http://b.example/", None),
        *[(3, "http://a.example/3", make_non_semantic_page("x", "A repeated row"))] * 2,
        (4, "http://a.example/4", make_non_semantic_page("x", *paragraphs)),
    ]
    assert texts(spark, rows) == [
        "no id",
        "no url",
        "",
        "A repeated row",
        "A repeated row",
        "\n".join(paragraphs),
    ]


def test_empty_table(spark):
    assert texts(spark, []) == []


def test_query_on_sample_data(spark, sample_dir):
    expected = {}
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page.html)[1].replace("<b>", ""),
        )
        expected[page.page_id] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
    actual = queries.html_extraction(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
