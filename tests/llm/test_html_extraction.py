"""Test that article text is extracted from the surrounding page boilerplate. All pages are synthetic."""

from __future__ import annotations

import html
import re
import time
from collections import defaultdict

import pytest

from tests.helpers import make_df, rows_of
from tests.llm.helpers import prose, read_sample_rows, with_conflicting_columns
from trigraph.llm import queries
from trigraph.llm._markup import Page
from trigraph.llm.html_extraction import infer_templates, extract_main_text


def make_pages_df(spark, rows):
    return make_df(
        spark,
        [(page_id, *row) for page_id, row in enumerate(rows)],
        "page_id bigint, url string, html string",
    )


def extract_texts(pages_df, templates_df=None):
    return [
        text
        for _, text in rows_of(
            extract_main_text(pages_df, templates_df).select("page_id", "text")
        )
    ]


def unlabeled_page(number):
    """Return ``(html, article_text)`` for a page with no markup hints. Page 0's teaser is longer than its article."""
    paragraphs = [
        prose(f"{number}/{i}", 60 if number else 12) for i in range(2 + number % 3)
    ]
    ad_html = "<div class=q>Buy two and get three</div>" * (number % 2)
    page_html = (
        f"<div class=k>The Daily Example</div><div class=w><div class=x><p>{'<p>'.join(paragraphs)}{ad_html}"
        f"<div class=y>Reprints are forbidden</div></div><div class=z>{prose(-number, 40)}</div></div>"
    )
    return page_html, "\n".join(paragraphs)


@pytest.mark.parametrize("limits", ["usual", "tight_limits"])
def test_template_alone_separates_article_from_boilerplate(spark, request, limits):
    if limits != "usual":
        request.getfixturevalue(limits)
    html_pages, articles = zip(*map(unlabeled_page, range(14)))
    pages_df = make_pages_df(
        spark,
        [
            (f"http://news.test/{number}", page_html)
            for number, page_html in enumerate(html_pages)
        ],
    )
    templates_df = infer_templates(pages_df.repartition(3))
    assert extract_texts(pages_df, templates_df) == list(articles)
    assert not set(extract_texts(pages_df, templates_df.limit(0))) & set(articles)
    # Expect a root class for the page layout and two nested classes: the repeated paragraph and the optional ad.
    classes = templates_df.groupBy("class", "parent", "pages").count().collect()
    assert sorted((row["count"], row.pages, row.parent is None) for row in classes) == [
        (2, 14, False),
        (3, 7, False),
        (14, 14, True),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div>{other}</div><div>{headline}{lead}{body}</div><div>{other}</div>",
        "<table><tr><td>{other}<td>{headline}{lead}{body}<tr><td>{other}</table>",
        "<div class=a>{headline}<div class=b>{lead}</div><div class=c>{body}</div></div><div class=d>{other}</div>",
        "<div class=a>{headline}{lead}{body}</div><div class=b>"
        + "<div><p>{other}</p></div>" * 9
        + "</div>",
        "<div class='page has-sidebar'><article><div class=post-header>{headline}<p>By me</div>{lead}{body}</article>",
    ],
)
def test_extracts_articles_from_various_layouts(spark, layout):
    articles = [
        [prose(f"{number}/{num_words}", num_words) for num_words in (5, 20, 80)]
        for number in range(6)
    ]
    html_pages = [
        layout.format(
            headline=f"<h1>{title}</h1>",
            lead=f"<p>{lead}</p>",
            body=f"<p>{body}</p>",
            other=prose(lead, 25),
        )
        for title, lead, body in articles
    ]
    pages_df = make_pages_df(
        spark, [("http://a.test/", page_html) for page_html in html_pages]
    )
    assert extract_texts(pages_df) == list(map("\n".join, articles))


def test_misleading_tags_and_attributes_do_not_drop_article_text(spark):
    article_html = "<h1>{title}</h1><p>{lead}</p><p>{body}</p>"
    reply_html = "<li><b>{other}</b><p>{other} {other}</p></li>"
    layouts = [
        f"<div class=post>{article_html}</div><article><h2>{{other}}</h2></article>",
        f"<article><h1>{{other}}</h1></article><div>{article_html}</div>",
        "<div><h2>{title}</h2><p>{lead}</p><p>{body}</p></div><article><p>{other}</p></article>",
        "<div class=post><h1>{title}</h1><div class=widget-text-editor><p>{lead}</p><p>{body}</p></div></div>",
        "<div class=widget><h1>{title}</h1></div><div class='widget text-editor'><p>{lead}</p><p>{body}</p></div>",
        "<article><h1>{title}</h1><p>{lead}</p><section id=related-work><p>{body}</p></section></article>",
        "<article><h1>{title}</h1><h2 class=section-header>{lead}</h2><p>{body}</p></article>",
        "<article><header><h1>{title}</h1><p>{lead}</p></header><p>{body}</p></article>",
        "<div><header><h1>{title}</h1><p>{lead}</p></header><div><p>{body}</p></div></div>",
        "<div><div class=a><h1>{title}</h1><p>{lead}</p></div><div class=b><p>{body}</p></div></div>",
        f"<div>{article_html}<div class=ad-slot>{{other}}</div><h3>More</h3><p>All rights reserved</p></div>",
        f"<div class=a>{article_html}</div><div class=b><h3>Replies</h3><ol>{reply_html * 30}</ol></div>",
        "<article><h1>{title}</h1><h2>Ingredients</h2><ul><li>Salt<li>{lead}</ul><p>{body}</p></article>",
    ]
    rows, expected = [], []
    for host, layout in enumerate(layouts):
        for number in range(20):
            title, lead, body, other = (
                prose(f"{number}/{num_words}", num_words)
                for num_words in (5, 30, 80, 25)
            )
            content = layout.format(title=title, lead=lead, body=body, other=other)
            rows.append(
                (
                    f"http://{host}.test/",
                    f"<header><h1>Site</h1></header>{content}<footer>{other}</footer>",
                )
            )
            expected.append(
                "\n".join(
                    [title, *["Ingredients", "Salt"] * ("Salt" in layout), lead, body]
                )
            )
    assert extract_texts(make_pages_df(spark, rows)) == expected


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    html_pages = [unlabeled_page(number)[0] for number in range(14)]
    token_sequences = [Page(page_html).tokens for page_html in html_pages]
    tokens_by_vector = defaultdict(set)
    for token in set().union(*token_sequences):
        tokens_by_vector[
            tuple(sequence.count(token) for sequence in token_sequences)
        ].add(token)
    expected = [
        sorted(tokens)
        for vector, tokens in tokens_by_vector.items()
        if sum(map(bool, vector)) >= 5
    ]
    templates_df = infer_templates(
        make_pages_df(
            spark, [("http://a.test/", page_html) for page_html in html_pages]
        )
    )
    classes = templates_df.groupBy("class").agg({"token": "collect_list"}).collect()
    assert sorted(sorted(tokens) for _, tokens in classes) == sorted(expected)


def test_class_with_inconsistent_token_order_is_excluded_from_template(spark):
    headings = ["<h2>One</h2>", "<h3>Two</h3>"]
    html_pages = [
        f"<p>{prose(n, 9)}</p>" + "".join(headings[:: 1 if n % 2 else -1]) * (n < 10)
        for n in range(16)
    ]
    templates_df = infer_templates(
        make_pages_df(
            spark, [("http://a.test/", page_html) for page_html in html_pages]
        )
    )
    assert {row.pages for row in templates_df.collect()} == {16}


def test_duplicate_articles_are_not_treated_as_template(spark):
    article = [prose(1, 30), prose(2, 30)]
    html_pages = [
        f"<nav>{number}</nav><article><h1>{'</h1><p>'.join(article)}</article>"
        for number in range(8)
    ]
    assert (
        extract_texts(
            make_pages_df(
                spark, [("http://a.test/", page_html) for page_html in html_pages]
            )
        )
        == ["\n".join(article)] * 8
    )


def test_single_page_hosts_and_edge_cases(spark):
    long_text = prose(0, 200_000)
    expected = {
        None: "",
        "": "",
        f"a&#{'9' * 5000};b": "a\N{REPLACEMENT CHARACTER}b",
        "bare  text, 1 < 2": "bare text, 1 < 2",
        "<p>a&nbsp;&amp;amp;\n <b>b</b>c&#33;<br>d<p> <p>e": "a &amp; bc!\nd\ne",
        "<title>t</title><script>s='</p>'</script><style>p{}</style><!-- <p>c --><P title='a>b'>x</P><script>": "x",
        "<nav>menu</nav><div class=ad>advert</div><article></article><footer>legal</footer>": "",
        "<header><h1>Site</h1></header><main><article><header><h1>Title</h1></header><p>Body <a href=/>link</a>"
        "<span class='ad'>buy <span>now</span></span><p hidden>no<ul><li>one<li>two</ul><form>Mail</form></article>"
        f"<section id=userComments><article><p>{prose(1, 99)}</article></section></main>": "Title\nBody link\none\ntwo",
        f"<div class=sidebar-layout><div><a>Home</a> <a>Shop</a></div><h1>T</h1><div>{prose(2, 30)}</div></div>"
        "<div id=cookie-notice>We use cookies</div>": f"T\n{prose(2, 30)}",
        "<div>" * 5000 + long_text: long_text,
    }
    rows = [
        (f"http://host{number}.test/", page_html)
        for number, page_html in enumerate(expected)
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows + [(None, "<p>twice")] * 2)
    ).selectExpr("*", "1 AS text")
    assert extract_texts(pages_df) == [*expected.values(), "twice", "twice"]
    empty_df = extract_main_text(pages_df.limit(0))
    assert empty_df.columns == pages_df.columns and empty_df.collect() == []


@pytest.mark.parametrize(
    "unit", ["<", "<a ", '<a b="', "<!--", "<svg ", "</p>", "<a b='c' "]
)
def test_parses_malformed_html_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 100_000)
    assert time.process_time() - start_time < 3


def expected_article_text(page_html):
    parts = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


def test_job_returns_article_text_for_each_page(spark, larger_dir):
    expected = [
        (row["page_id"], row["url"], expected_article_text(row["html"]))
        for row in read_sample_rows(larger_dir, "pages")
    ]
    assert rows_of(queries.page_texts(spark, larger_dir)) == sorted(
        (*row, len(row[2])) for row in expected
    )


def test_templates_extract_sample_articles_with_hints_disabled(spark, largest_dir):
    pages_df = spark.read.parquet(f"{largest_dir}/pages.parquet")
    expected = sorted(
        (row["page_id"], expected_article_text(row["html"]))
        for row in read_sample_rows(largest_dir, "pages")
    )
    assert (
        rows_of(extract_main_text(pages_df, hints=False).select("page_id", "text"))
        == expected
    )
