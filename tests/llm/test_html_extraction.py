"""Test main-text extraction on synthetic sites with known article text."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundloom.llm import queries
from fundloom.llm.html_extraction import extract_main_text
from fundloom.llm.html_tokens import Kind, tokenise
from fundloom.llm.page_layout import Layout
from fundloom.sources.parquet import literal_table
from tests.llm.texts import generate_text, read_sample_rows
from tests.support import assert_rows_equal, sample_dir


def assert_extracted(spark, cases):
    """Assert that each ``(page_id, url, html, expected_text)`` case yields its expected text."""
    pages_df = literal_table(
        spark, [case[:3] for case in cases], "page_id long, url string, html string"
    )
    pages_df = pages_df.repartition(3).withColumns(
        {name: F.lit("mine") for name in ("text", "host", "roles", "page")}
    )
    assert_rows_equal(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in cases],
    )


def unlabelled_page(number):
    """Return a page with no semantic tags or classes, and its expected text.

    On every fifth page, the sidebar is longer than the article.
    """
    paragraphs = [generate_text(100 * number + n, 4) for n in range(2 + number % 3)]
    sidebar = generate_text(100 * number + 10, 40 if number % 5 == 0 else 1)
    comment_texts = [
        generate_text(100 * number + 20 + n, 3) for n in range(number % 4 * 2)
    ]
    comments = (
        f"<div class=k><h4>u{number}.{n}</h4><p>{text}</div>"
        for n, text in enumerate(comment_texts)
    )
    page = (
        f"<div>The Daily Sample<ul><li><a href=/a>Home</a><li><a href=/b>Topic {number}</a></ul></div>"
        f"<div><div><h2>Story {number}</h2><p>{'<p>'.join(paragraphs)}<p>Thanks for reading us.</div>"
        f"<div>{sidebar}</div></div>"
        f"<div>{''.join(comments)}</div><div>All rights reserved.</div>"
    )
    return page, "\n\n".join([f"Story {number}", *paragraphs])


def test_extracts_articles_from_sample_pages(spark):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = read_sample_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_main_text(spark, sample_dir("sf0.01")), expected)


def test_site_template_finds_article_when_single_page_extraction_fails(spark):
    assert all(
        Layout(tokenise(page), {}).main_text(None) != text
        for page, text in map(unlabelled_page, range(20))
    )
    assert_extracted(
        spark,
        [(n, f"https://Daily.example:{n}/s", *unlabelled_page(n)) for n in range(20)],
    )


def test_duplicated_article_is_not_treated_as_template(spark):
    def make_case(page_id, host, article_id):
        paragraphs = [
            generate_text(10 * article_id + n, 3) for n in range(2 + article_id)
        ]
        page = f"<nav>{page_id}</nav><article><p>{'<p>'.join(paragraphs)}<p>Seen {page_id}</article>"
        return (
            page_id,
            f"http://{host}/{page_id}",
            page,
            "\n\n".join([*paragraphs, f"Seen {page_id}"]),
        )

    duplicate_cases = [make_case(n, "a.example", 0) for n in range(6)]
    mixed_cases = [make_case(n, "b.example", max(n - 12, 0)) for n in range(6, 16)]
    assert_extracted(spark, duplicate_cases + mixed_cases)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 5000)
    duplicate_case = (4, "http://c.example/", "<p>Twice &amp; again", "Twice & again")
    cases = [
        (1, "http://c.example/", None, ""),
        (2, None, "Only text", "Only text"),
        (None, "::", "", ""),
    ]
    cases += [duplicate_case] * 3
    assert_extracted(spark, [*cases, (5, "x", "<div>" * 5000 + long_text, long_text)])
    assert_extracted(spark, [])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a<b>b</b>\n c<br>d&nbsp;&lt;e&gt; &#233;</p><p> </p>tail",
            "ab c d <e> é\n\ntail",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c --><p>x<svg><title>i</svg>y",
            "xy",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1></header><p>Body</article>",
            "Head\n\nBody",
        ),
        (
            "<main><p>Text<div class='topAd'>Buy</div><form>Name<button>Go</button></form><p hidden>No<p>A",
            "Text\n\nA",
        ),
        (
            "<form><div class='has-sidebar'><h1>Head</h1><div><p>Longer body</div><aside>Side",
            "Head\n\nLonger body",
        ),
        (
            "<article><p>Short</article><div id=comments><article><p>A far longer comment</article></div>",
            "Short",
        ),
        (
            "<div><p>A long list<ul><li>1<li>2</ul><table><tr><td>a<td>b</table>",
            "A long list\n\n1\n\n2\n\na\n\nb",
        ),
        (
            "<article class=social><h1>Head</h1><p>Body</article><div id=replies>A far longer reply",
            "Head\n\nBody",
        ),
        ("<nav>Menu</nav><footer>Foot</footer>", ""),
        ("<p>1 < 2 <![odd[ x ]]>R&D</p><a href='cut", "1 < 2 R&D"),
    ],
)
def test_extracts_single_page_without_template(page, text):
    assert Layout(tokenise(page), {}).main_text(None) == text


def test_interleaved_or_reordered_classes_are_invalid():
    def find_invalid_classes(letters, classes):
        page = tokenise("".join(f"{letter}<hr>" for letter in letters))
        roles = [
            role
            for role, kind in zip(page.roles, page.kinds, strict=True)
            if kind == Kind.TEXT
        ]
        return Layout(
            page,
            {
                role: classes[letter]
                for role, letter in zip(roles, letters, strict=True)
            },
        ).invalid

    classes = {"a": 1, "b": 1, "x": 2, "y": 2}
    assert [
        find_invalid_classes(letters, classes)
        for letters in ("axyxyb", "axby", "axyyxb")
    ] == [set(), {2}, {2}]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <script> </script> <svg> <![ <!-- &# < x".split()
        )
    )
)
def test_tokens_are_balanced_for_arbitrary_markup(fragments):
    page = tokenise("".join(fragments))
    assert page.kinds.count(Kind.END) == sum(kind >= Kind.BLOCK for kind in page.kinds)
    Layout(page, {role: role % 3 for role in page.roles}).main_text(None)
