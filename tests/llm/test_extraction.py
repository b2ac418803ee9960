"""Tests for main text extraction using markup heuristics and per-host template detection."""

from __future__ import annotations

import html
import re

import pytest

from changeledger.llm.dom import parse_page
from changeledger.llm.extraction import extract_main_text
from changeledger.llm.queries import main_texts
from changeledger.llm.wrappers import extract_articles
from tests.comparing import to_multiset, index_by_key
from tests.llm.corpora import (
    create_df,
    generate_prose,
    read_rows,
    add_conflicting_columns,
)


def generate_paragraphs(n: int) -> list[str]:
    return [generate_prose(100 * n + index, 30) for index in range(2 + n % 4)]


def article(n: int) -> str:
    return "\n\n".join([f"Story {n}", *generate_paragraphs(n)])


def unmarked_page(n: int) -> str:
    """Build a page with no semantic markup, synthetic comments, and legal boilerplate longer than the article."""
    article_html = "".join(
        f"<p>{paragraph}</p>"
        for paragraph in [*generate_paragraphs(n), "Tell a friend about this story."]
    )
    comments_html = "".join(
        f"<div class=r><p>Reader {n}{k}</p><p>{generate_prose(-10 * n - k, 10)}</p></div>"
        for k in range(n % 7)
    )
    return (
        f"<div class=a><a href=/>Start</a> <a href=/{n}>{generate_prose(n, 3)}</a></div>"
        + ("<div class=b>We are closed on Monday.</div>" if n % 2 else "")
        + f"<div class=c><div class=d><h1>Story {n}</h1><div class=e>{article_html}<div class=f>Print</div></div>"
        + f"<div class=g>{comments_html}</div></div><div class=h><p>{generate_prose(7_000 + n, 10)}</p></div></div>"
        + f"<div class=i><p>{generate_prose(9_999, 300)}</p></div>"
    )


def parse_and_extract(*pages: str) -> list[str]:
    return extract_articles([parse_page(page) for page in pages])


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp; b&nbsp;&#233;\n  <b>c</b>d<br>e<p>f", "a & b é cd e\n\nf"),
        (
            "<title>t</title><style>p{}</style><script>x='<p>s</p>'</script><!-- c --><p>text",
            "text",
        ),
        (
            "<nav>n</nav><header>h</header><p>text<aside>a</aside><form>f</form><footer>f",
            "text",
        ),
        (
            "<article><header><h1>Head</h1>by me</header><p>text</p><div id=comments>long remark</div>",
            "Head\n\ntext",
        ),
        (
            "<p>a <span class='top-ad'>buy <span>now</span></span>b<p hidden>h<p style='display: none'>n",
            "a b",
        ),
        (
            "<form class=has-sidebar><h1>Head</h1><p>text</p><button>Go</button></form>",
            "Head\n\ntext",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<br><br>e<table><tr><td>f<td>g</table>",
            "\n\n".join("abcdefg"),
        ),
        (
            "<title>Head</title><div class=post-header><h1>Head</h1></div><p>some text",
            "Head\n\nsome text",
        ),
        (
            "<article><p>text<h2>2 Comments</h2><p>a remark<p>another remark</article>",
            "text",
        ),
        (
            "<div class=c1><h1>Head</h1><div>one</div><div>two</div></div><div class=c2>x",
            "Head\n\none\n\ntwo",
        ),
        ("</div></p><![bogus]>just text</b>", "just text"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(page, expected):
    assert parse_and_extract(page) == [expected]


def test_detecting_non_semantic_template_requires_multiple_pages():
    assert parse_and_extract(unmarked_page(0)) != [article(0)]
    assert parse_and_extract(*map(unmarked_page, range(8))) == list(
        map(article, range(8))
    )


def test_detects_template_without_class_attributes():
    assert parse_and_extract(
        *(re.sub(" class=.", "", unmarked_page(n)) for n in range(8))
    ) == list(map(article, range(8)))


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_boilerplate():
    texts = [[*generate_paragraphs(3), f"Edition {n // 2}."] for n in range(12)]
    pages = ["<article><p>" + "<p>".join(blocks) + "</article>" for blocks in texts]
    assert parse_and_extract(*pages) == ["\n\n".join(blocks) for blocks in texts]


def test_supports_multiple_templates_per_host():
    table_layout_pages = [
        f"<table><tr><td>Our shop<td><h1>Story {n}</h1><p>{'<p>'.join(generate_paragraphs(n))}</table>"
        for n in (8, 9)
    ]
    assert parse_and_extract(
        *map(unmarked_page, range(8)), *table_layout_pages
    ) == list(map(article, range(10)))


def test_detects_template_in_each_cohort_of_large_host(spark, tiny_slices):
    pages = [
        {"page_id": n, "url": f"https://News.example:80/{n}", "html": unmarked_page(n)}
        for n in range(200)
    ]
    result_df = extract_main_text(create_df(spark, "pages", pages), cohort_pages=25)
    assert index_by_key(result_df, "page_id", "text") == {
        n: article(n) for n in range(200)
    }


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = {
        row["page_id"]: extract_expected_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    actual = index_by_key(main_texts(spark, sample_dir), "page_id", "text", "n_chars")
    assert actual == {page_id: (text, len(text)) for page_id, text in expected.items()}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = [f"Paragraph {n}." for n in range(20_000)]
    rows = [
        (None, None, None),
        (1, "no url", ""),
        *20 * [(2, "http://a.example", "<p>same")],
    ]
    rows.append(
        (
            3,
            "http://b.example",
            "".join(
                f"<p class={'abc'[n % 3]}>{text}" for n, text in enumerate(paragraphs)
            ),
        )
    )
    pages_df = create_df(
        spark, "pages", [dict(zip(("page_id", "url", "html"), row)) for row in rows]
    )
    assert to_multiset(
        extract_main_text(add_conflicting_columns(pages_df), cohort_pages=3),
        "page_id",
        "text",
    ) == {
        (None, ""): 1,
        (1, ""): 1,
        (2, "same"): 20,
        (3, "\n\n".join(paragraphs)): 1,
    }
    assert extract_main_text(create_df(spark, "pages", [])).isEmpty()
