"""Tests for main text extraction from HTML. All pages and URLs here are synthetic."""

import html
import re

import pytest

from matchlake.llm.extraction import extract_main_text, select_content_paths
from matchlake.llm.page_layout import PageLayout
from matchlake.llm.queries import page_main_texts
from tests.llm.texts import generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_df, read_rows


def pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )


def own_text(page: str) -> str:
    layout = PageLayout(page)
    return layout.text_at(layout.best_path())


def make_non_semantic_page(class_suffix: int, article: str, comments: str) -> str:
    return f'<div class="s{class_suffix} body"><p>{article}</div><div class="talk"><p>{comments}</div>'


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><h1>A</h1><p>b <b>c</b>d\n e<br>f<p>g</article>", "A\nb cd e\nf\ng"),
        (
            "<P>1 &lt; 2 &amp;amp; 3 < 4&nbsp;&#x41;&#0000000066;",
            "1 < 2 &amp; 3 < 4 AB",
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            "<head><title>no</title><body><ul><li>a<li>b</ul><dl><dt>c<dd>d</dl>",
            "a\nb\nc\nd",
        ),
        ("<main><p>a<table><tr><td>b<td>c<tr><td>d</table></main>", "a\nb\nc\nd"),
        (
            "<article><p>a<span class='ad'>no</span> b<form>no</form><p hidden>no</article>",
            "a b",
        ),
        ("<article><p>a</p><div id=comments><p>no no no no</div></article>", "a"),
        ("<article><h2 id='related-work'>a</h2><p><a href=/x>b</a></article>", "a\nb"),
        (
            "<form><div class='has-sidebar'><main><p>a</main><aside>no</aside></div></form>",
            "a",
        ),
        ("<div><a>n</a> <a>o</a> <a>no</a></div><p>a</i></p></span>b", "a\nb"),
        ("<nav>no</nav><article></article><footer>no</footer>", ""),
        ("<p>a<!-- never closed", "a"),
        ("<p>a<a href='never closed", "a"),
    ],
)
def test_extracts_main_text_from_single_page(page, text):
    assert own_text(page) == text


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<p><i>", "</b>", "<a b='c'>"])
def test_parses_deeply_nested_or_unmatched_tags_in_linear_time(opening):
    assert own_text(opening * 50_000 + "</a>" * 50_000 + "end") == "end"


def test_host_content_path_takes_precedence_over_long_comments(spark):
    rows = [
        (
            n,
            f"https://a.example/{n}",
            make_non_semantic_page(n, generate_text(n), "short"),
        )
        for n in range(6)
    ]
    comment_heavy_page = make_non_semantic_page(99, "brief", generate_text("talk"))
    rows += [
        (6, "http://user@A.example:80/x", comment_heavy_page),
        (7, "https://b.example/", comment_heavy_page),
        (8, "https://a.example/other", "<section><p>another template</section>"),
    ]
    assert collect_rows(select_content_paths(pages(spark, rows))) == [
        ("a.example", ["body>div.body.s#"])
    ]
    texts = dict(collect_rows(extract_main_text(pages(spark, rows)), "page_id", "text"))
    assert texts == {n: generate_text(n) for n in range(6)} | {
        6: "brief",
        7: generate_text("talk"),
        8: "another template",
    }


def test_tied_paths_are_ordered_by_name(spark):
    rows = [
        (n, "//a.example", f"<{tag}>text") for n, tag in enumerate(["main", "div"] * 2)
    ]
    assert collect_rows(select_content_paths(pages(spark, rows)), "paths") == [
        (["body>div", "body>main"],)
    ]


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 300_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "%%", "<p>a"),
        (3, "x", f"<p>{long_text}"),
    ]
    rows += [(4, "https://a.example", "<p>b")] * 2
    assert_same_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"),
        [(1, ""), (2, ""), (None, "a"), (3, long_text), (4, "b"), (4, "b")],
    )
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_data(spark, small_data):
    expected = []
    for page in read_rows(small_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, small_data).drop("path"), expected)
