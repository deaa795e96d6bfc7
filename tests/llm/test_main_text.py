"""Test main text extraction on synthetic pages with and without semantic markup."""

import html
import random
import re

import pytest
from pyspark.sql import functions as F
from reeltone.llm.main_text import BlockRules, extract_main_text, extract_page_text
from tests.llm.rows import get_query_plan, table
from tests.support.tables import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
STOP_WORDS = {"the", "of", "and", "in", "it", "was"}
SENTENCE = "It was the best of the films in the festival and the longest of them all."
PROSE = " ".join([SENTENCE] * 3)
TEXTS_WITHOUT_STOP_LIST = {
    "Polish": " ".join(["Był najlepszym filmem całego festiwalu."] * 6),
    "Chinese": "好电影。" * 9,
}
KEYWORDS = "cheap tickets, popcorn deals, cinema vouchers, streaming offers, poster sales, merchandise"
LINKS = '<a href="/">Home</a> <a href="/news">All the news of the day in the city</a>'

# Maps each case name to (page HTML, expected main text blocks).
CASES = {
    "statistics alone": (
        f"<div>{LINKS}</div><div>Welcome</div><h1>Title</h1><div>{PROSE}</div><div>Short.</div><div>{PROSE}</div>"
        f"<div>{SENTENCE}</div><div>Print</div><div>{KEYWORDS}</div><div>{SENTENCE}</div><div>© Somebody</div>",
        ["Title", PROSE, "Short.", PROSE, SENTENCE],
    ),
    "blocks beside content": (
        f"<div><p>Welcome</div><div><p>First.<p>{PROSE}<p>{KEYWORDS}<p>{'.' * 80}<p>{LINKS}</div><div><p>Print</div>",
        ["First.", PROSE, KEYWORDS, "." * 80],
    ),
    "only likely content": (f"<div>{LINKS}</div><p>{SENTENCE}<p>Bye", [SENTENCE]),
    "furniture in good prose": (
        f'<header>{PROSE}</header><div id="cookie-bar">{PROSE}</div><p>{PROSE}</p><aside><p>{PROSE}</aside>'
        f'<section class="comments"><article>{PROSE}</article></section><form>{PROSE}</form><p hidden>{PROSE}',
        [PROSE],
    ),
    "article with tables, adverts and links": (
        '<body class="sidebar"><div class="has-sidebar"><article><header><h1 id="ads">Ads</h1></header><p class=ad>Buy'
        f'<p>{PROSE}<span class="share">Share</span><table><tr><td>{KEYWORDS}<td>2<tr><td>3</table>'
        f"<p>{LINKS}<p>or<p>{LINKS}</article><div>{PROSE}</div></div>",
        ["Ads", PROSE, KEYWORDS, "2", "3"],
    ),
    "teaser marked as the article": (
        f"<article>Read on</article><div>{LINKS}</div><div>{PROSE}</div>",
        [PROSE],
    ),
    "page inside a form": (
        f"<form><nav>Menu</nav><main>{PROSE}</main></form>",
        [PROSE],
    ),
    "wrappers that look like furniture": (
        f'<form><div class="content-sidebar-wrap"><header><div class="promo"><h1>Site</h1>{PROSE}</div></header>'
        f'<div><h1>Title</h1><p>{PROSE}<i class="share">Share</i></div><div class="sidebar">{PROSE}</div></div></form>',
        ["Title", PROSE],
    ),
    "article that is open for comments": (
        f'<article class="comments-open"><h1>Title</h1><p>Short.<div class="comment">{PROSE}</div></article>',
        ["Title", "Short."],
    ),
    "notice with a top heading": (
        f'<div class="modal"><h1>Cookies</h1>{PROSE}</div><p>{PROSE}',
        [PROSE],
    ),
    "comments under no article": (
        f'<h1>Gone</h1><div id="comments"><h2>Replies</h2><p>{PROSE}</div>',
        [],
    ),
    "unmarked replies after the article": (
        f"<main><h1>Title</h1><article><p>{PROSE}<p>End.</article><section><h2>2 replies</h2><p>{PROSE}</main>",
        ["Title", PROSE, "End."],
    ),
    "sections whose ids have telling words": (
        f'<article><p>{PROSE}<section id="related-work"><h2>Related work</h2><p>{PROSE}</section><section id="social">'
        f'<p>Short.</section><div id="side-effects"><p>{SENTENCE}</div><div class="share-buttons">Mail it</div>',
        [PROSE, "Related work", PROSE, "Short.", SENTENCE],
    ),
    "title before the article": (
        f'<div>Menu</div><h1>Title</h1><article class="post comments-open"><p>{PROSE}</article>',
        ["Title", PROSE],
    ),
    "wrapper without a top heading": (
        f'<div class="content-sidebar-wrap"><article><h2>Title</h2><p>{PROSE}</article><div id="sidebar">{PROSE}</div>'
        f"</div><div>{SENTENCE}</div>",
        ["Title", PROSE],
    ),
    **{
        f"{language} prose": (
            f'<div>{LINKS}</div><div class="content"><p>{text}<p>1.</div><div>©</div>',
            [text, "1."],
        )
        for language, text in TEXTS_WITHOUT_STOP_LIST.items()
    },
    "highlighted code": (
        f'<article><p>{PROSE}<pre><code>x = 1 <span class="hljs-comment"># one</span><b class="comment">!</b></pre>',
        [PROSE, "x = 1 # one!"],
    ),
    "prose under compound names": (
        f'<div id="cookieBanner"><p>{PROSE}</div><div><p>{SENTENCE}</div><ol class="commentlist"><li>{PROSE}<li>{PROSE}'
        f'</ol><div class="siteFooter">{SENTENCE} All of it.</div>',
        [SENTENCE],
    ),
    "longer reply as a second article": (
        f"<main><article><p>{PROSE}</article><article><p>{PROSE} {SENTENCE}</article></main>",
        [PROSE],
    ),
    "references and white space": (
        "<MAIN><P title='a>b'>a &lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;\n <B>bo</B>ld<br/>1 < 2 &am</MAIN>",
        ["a <b> &amp; é😀 bold 1 < 2 &am"],
    ),
    "long references": (f"<main>&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    "scripts and comments": (
        '<title>T</title><main>a<script>x="</p><main>"</script>b<!-- <p>no --><style>p{}</style>c</p>d<script>never',
        ["abc", "d"],
    ),
    "no content": (f"<nav>{LINKS}</nav>", []),
}


@pytest.mark.parametrize("case", CASES)
def test_extract_page_text(case):
    page, expected_blocks = CASES[case]
    assert extract_page_text(page, BlockRules(), STOP_WORDS) == "\n\n".join(
        expected_blocks
    )


def reference_filter_blocks(kinds):
    """Return the indices kept by the two-pass filter, given block labels (good, likely, short, heading or bad)."""

    def nearest_is_good(labels):
        return (
            next((label for label in labels if label in ("good", "bad")), "bad")
            == "good"
        )

    def check_neighbours(labels, i):
        return nearest_is_good(reversed(labels[:i])), nearest_is_good(labels[i + 1 :])

    initial_labels = (
        kinds
        if "good" in kinds
        else ["good" if kind == "likely" else kind for kind in kinds]
    )
    inherited = (
        "good" if any(check_neighbours(initial_labels, i)) else "bad"
        for i in range(len(initial_labels))
    )
    resolved_labels = [
        new if old == "likely" else old for old, new in zip(initial_labels, inherited)
    ]
    rules = {
        "good": lambda _: True,
        "bad": lambda _: False,
        "short": all,
        "heading": lambda neighbours: neighbours[1],
    }
    return [
        i
        for i, label in enumerate(resolved_labels)
        if rules[label](check_neighbours(resolved_labels, i))
    ]


def test_pages_without_semantic_markup_match_two_pass_reference():
    rng = random.Random(0)
    blocks = [
        ("good", PROSE),
        ("likely", SENTENCE),
        ("short", "Hi"),
        ("heading", PROSE),
    ]
    blocks += [("bad", LINKS), ("bad", KEYWORDS)]
    for _ in range(2000):
        kinds, texts = zip(
            *rng.choices(blocks, [2, 3, 3, 1, 2, 1], k=rng.randint(1, 12))
        )
        if 2 * (3 * kinds.count("good") + kinds.count("likely")) <= 1.3 * texts.count(
            KEYWORDS
        ):
            continue
        tags = ["h2" if kind == "heading" else "div" for kind in kinds]
        page = "".join(
            f"<{tag}>{text} {i}</{tag}>"
            for i, (tag, text) in enumerate(zip(tags, texts))
        )
        expected = [f"{texts[i]} {i}" for i in reference_filter_blocks(list(kinds))]
        assert extract_page_text(page, BlockRules(), STOP_WORDS) == "\n\n".join(
            expected
        ), kinds


# Page templates with their minimum block-level precision and recall.
TEMPLATES = [
    (
        "<header>{links}</header><main><article>{article}</article><section>{other}</section></main>",
        1,
        1,
    ),
    (
        '<p id="topNav">{links}</p><div class="entry-content">{article}<ol class="commentlist">{other}</ol></div>',
        1,
        1,
    ),
    (
        '<div class="page-sidebar-wrap"><div>{article}</div><div class="sideBar">{other}</div></div>',
        0.8,
        0.95,
    ),
    (
        '<table><tr><td>{links}<td>{article}<td><div id="comments">{other}</div></table><p>© Somebody',
        1,
        0.95,
    ),
    (
        "<div>{links}</div><div>Today</div><div>{article}</div><div>{links}</div><div>© Somebody</div>",
        1,
        0.95,
    ),
]


@pytest.mark.parametrize(("template", "precision", "recall"), TEMPLATES)
def test_extraction_meets_precision_and_recall_thresholds(
    spark, sample_texts, template, precision, recall
):
    articles = [
        [" ".join(line.split()) for line in text.split("\n") if line.strip()]
        for text in sample_texts.values()
    ]
    html_articles = [
        "".join(f"<p>{html.escape(line)}</p>" for line in lines) for lines in articles
    ]
    pages = [
        (
            page_id,
            "",
            template.format(
                links=LINKS,
                article=f"<h1>Title</h1>{article}",
                other=html_articles[page_id - 1],
            ),
        )
        for page_id, article in enumerate(html_articles)
    ]
    rows = extract_main_text(table(spark, pages, PAGES_SCHEMA)).collect()
    actual = {
        (row.page_id, block)
        for row in rows
        for block in row.text.split("\n\n")
        if block
    }
    expected = {
        (page_id, block)
        for page_id, lines in enumerate(articles)
        for block in ["Title", *lines]
    }
    metrics = len(actual & expected) / len(actual), len(actual & expected) / len(
        expected
    )
    assert metrics[0] >= precision and metrics[1] >= recall, metrics


@pytest.mark.parametrize(
    "fragment",
    [
        "<div>",
        "<b>",
        "</i>",
        "<!--",
        "<script>",
        '<a href="',
        "<p x=' ",
        "<",
        "&#",
        "<li><ul>",
        "<form><h1>",
    ],
)
def test_malformed_html_is_parsed_in_linear_time(fragment):
    assert (
        extract_page_text(
            f"<main>{PROSE}</main>{fragment * 100_000}", BlockRules(), STOP_WORDS
        )
        == PROSE
    )


def test_edge_case_rows(spark, capsys):
    long_page = (3, "u", f"<p>{PROSE}" * 5000)
    rows = [(1, None, None), (2, "u", ""), long_page, long_page, (None, "u", PROSE)]
    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA))
    long_text = (3, "u", "\n\n".join([PROSE] * 5000))
    assert_same_rows(
        result_df,
        [(1, None, ""), (2, "u", ""), long_text, long_text, (None, "u", PROSE)],
    )
    assert "Exchange" not in get_query_plan(result_df, capsys)
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []
