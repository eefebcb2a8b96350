"""Tests for main text extraction from web pages. The pages and their comments are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from fairway.llm import main_text
from fairway.llm.main_text import (
    Forest,
    TreeModel,
    compose_page,
    extract_main_text,
    parse_tree,
    train_tree_model,
)
from tests.llm.conftest import generate_prose, with_clashing_columns
from tests.support import assert_same_rows, records

PAGES_SCHEMA = "page_id long, html string"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'

# Handwritten layouts, independent of the training pages. Each "~" is a placeholder for a boilerplate sentence.
LAYOUTS = [
    "<header><h1><a>Harbour Daily</a></h1><p>~</p></header><nav>{menu}</nav><main><article>{title}{body}</article>"
    "<section id=comments><h2>3 comments</h2><article><p>~ ~</p></article><article><p>~</p></article></section></main>"
    "<aside><h3>About</h3><p>~ ~</p></aside><footer><p>~</p></footer>",
    '<div class="cookie-banner">~ <button>OK</button></div><div id="topMenu">{menu}</div><div class="wrap">'
    '<div class="sidebar"><p>~ ~</p>{menu}</div><div class="post">{title}<div class="entry-content">{body}</div>'
    '<div class="share"><a>Share</a> <a>Print</a></div></div><div class="comments"><div class="comment"><p>~ ~ ~</p>'
    '</div></div></div><div class="site-footer">~</div>',
    '<div class="a1">{menu}</div><div class="b2">~</div><div class="c3">{title}{body}</div>'
    '<div class="d4"><div><b>Ann</b><p>~</p></div><div><b>Bob</b><p>~</p></div></div><div class="e5">&copy; ~</div>',
    "<table><tr><td colspan=2><a>Home</a> | <a>News</a></td></tr><tr><td>{menu}</td><td>{title}{body}</td></tr>"
    "<tr><td colspan=2>&copy; ~</td></tr></table>",
    '<nav>{menu}</nav><article><header>{title}</header><div class="ad">~</div>{body}<aside>~</aside>'
    "<form><p>~</p><input><button>Sign up</button></form><footer>Filed under <a>ports</a></footer>"
    '<div id="comments"><p>~ ~</p></div></article>',
    '<form id="page"><div role="navigation">{menu}</div><div role="main">{title}{body}</div>'
    '<div role="contentinfo">~</div></form>',
    "{title}{body}",
    "<nav>{menu}</nav>{title}{body}<footer>~</footer>",
    '<div id="header">~</div><div id="content">{body}</div><div class="notice"><p>~</p></div>',
]


@pytest.fixture(scope="module")
def model(spark):
    return train_tree_model(
        main_text.build_training_pages(spark.createDataFrame([], PAGES_SCHEMA))
    )


def extract_texts(spark, model, pages):
    rows = (
        extract_main_text(spark.createDataFrame(enumerate(pages), PAGES_SCHEMA), model)
        .select("page_id", "text")
        .collect()
    )
    return [text for _, text in sorted(rows)]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(2)
    parents, tags = [-1, 0, 1, 1, 0, 4], [
        "tag a",
        "tag b",
        "tag #text",
        "tag #text",
        "tag c",
        "tag #text",
    ]
    features = {name: index for index, name in enumerate(sorted(set(tags)), start=1)}
    model = TreeModel(features, rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    expected = np.zeros((6, 3, 3))
    for states in product(range(3), repeat=6):
        parent_states = [
            states[parent] if parent >= 0 else main_text.FRAME for parent in parents
        ]
        score = sum(
            model.unary[features[tag], state]
            + model.pairwise[int(tag == "tag #text"), parent_state, state]
            for tag, parent_state, state in zip(tags, parent_states, states)
        )
        expected[range(6), parent_states, states] += np.exp(score)

    tree = (parents, [[tag] for tag in tags])
    marginals = Forest([([-1], [["tag a"]]), tree], features).pair_marginals(model)

    assert marginals[1:] == pytest.approx(expected / expected[0].sum())


def test_extracts_articles_from_handwritten_layouts(spark, model, chance):
    pages, expected = [], []
    for layout, n_paragraphs in product(LAYOUTS, (1, 3, 12)):
        title, paragraphs = generate_prose(chance, 7), [
            generate_prose(chance, chance.choice([40, 90])) for _ in range(n_paragraphs)
        ]
        paragraphs.insert(1, "Yes.")
        page_template = re.sub("~", lambda _: generate_prose(chance, 14), layout)
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        pages.append(
            "<html><body>"
            + page_template.format(menu=MENU_HTML, title=f"<h1>{title}</h1>", body=body)
        )
        expected.append(" ".join([title] * ("{title}" in layout) + paragraphs))

    texts = extract_texts(spark, model, pages)

    assert [i for i in range(len(pages)) if texts[i] != expected[i]] == []


def build_article(rng, snippet):
    """Return a page with ``snippet`` between two article paragraphs, plus the article text before and after it."""
    first = generate_prose(rng, 60)
    last = generate_prose(rng, 60)
    page = f"<nav>{MENU_HTML}</nav><article><h1>Title</h1><p>{first}</p>{snippet}<p>{last}</p></article><footer>End</footer>"
    return page, f"Title {first}", last


def test_removes_inline_ads_notices_and_hidden_text_without_extra_whitespace(
    spark, model, chance
):
    cases = {
        '<ins class="adsbygoogle">Cheap flights to the islands</ins><p>Still here.</p>': "Still here.",
        '<p>The ship <span class="advert">Buy <span>two</span> now</span> sailed.</p>': "The ship sailed.",
        '<p>The ship sailed<small class="cookie-notice">We use cookies.</small>.</p>': "The ship sailed.",
        '<p>The sh<span hidden>v<span>w</span> x</span>ip <b style="display:none">y</b>sank.</p>': "The ship sank.",
        '<p>It left <a class="sponsored-link">Win a boat<p>It came back.</p></a>': "It left It came back.",
        '<p>A <img class="ad" hidden>call of <span class="hljs-comment">note</span>s.</p>': "A call of notes.",
        '<h2><span id="Cookie_recipes">Cookie recipes</span></h2>': "Cookie recipes",
    }
    pages = [build_article(chance, snippet) for snippet in cases]

    texts = extract_texts(spark, model, [page for page, _, _ in pages])

    assert texts == [
        f"{before} {content} {after}"
        for content, (_, before, after) in zip(cases.values(), pages)
    ]


def test_keeps_sections_on_any_topic_but_removes_comments_and_link_lists(
    spark, model, chance
):
    topics = [
        "History",
        "Related work",
        "Social impact",
        "Discussion",
        "Search",
        "Legal",
        "Comments on the method",
    ]
    topics += [f"The {word} question" for word in main_text.BOILERPLATE_KEYWORDS]
    templates = [
        '<section id="{}"><h2>{}</h2><p>{}</p></section>',
        '<h2 id="{}">{}</h2><p>{}</p>',
    ]
    cases = {}
    for topic, template in [
        *product(topics, templates),
        ("Related work", '<div id="{}"><h2>{}</h2><p>{}</p></div>'),
    ]:
        text = generate_prose(chance, chance.choice([15, 40, 200]))
        cases[template.format(topic.lower().replace(" ", "-"), topic, text)] = (
            f" {topic} {text} "
        )
    for name in (
        "comments",
        "reader-comments",
        "related-posts",
        "advertisement",
        "cookie-notice",
    ):
        cases[
            f'<section id="{name}"><h2>{name}</h2><p>{generate_prose(chance, 30)}</p></section>'
        ] = " "
    cases[f'<section id="related"><h2>Related</h2>{MENU_HTML}</section>'] = " "
    pages = [build_article(chance, snippet) for snippet in cases]

    texts = extract_texts(spark, model, [page for page, _, _ in pages])

    expected = [
        before + content + after
        for content, (_, before, after) in zip(cases.values(), pages)
    ]
    assert [
        snippet[:60]
        for snippet, text, expected_text in zip(cases, texts, expected)
        if text != expected_text
    ] == []


def test_block_threshold_is_inclusive(spark, model):
    pages = spark.createDataFrame([(1, "<footer>Only this.</footer>")], PAGES_SCHEMA)
    (block,) = extract_main_text(pages, model).first().blocks

    assert extract_main_text(pages, model, block.marginal).first().text == "Only this."
    assert (
        extract_main_text(pages, model, float(np.nextafter(block.marginal, 2)))
        .first()
        .text
        == ""
    )


def test_error_rate_is_low_on_held_out_synthetic_pages(spark, model):
    pages = [compose_page(seed) for seed in range(10_000, 10_300)]
    unlabeled = [
        re.sub(f' {main_text.LABEL_ATTRIBUTE}="[a-z]*"', "", page) for page in pages
    ]

    rows = sorted(
        extract_main_text(
            spark.createDataFrame(enumerate(unlabeled), PAGES_SCHEMA), model
        ).collect()
    )

    text_nodes = [node for page in pages for node in parse_tree(page) if node.text]
    predictions = [block.marginal >= 0.5 for row in rows for block in row.blocks]
    misclassified_chars = sum(
        node.chars
        for node, predicted in zip(text_nodes, predictions, strict=True)
        if predicted != (node.state == main_text.CONTENT)
    )
    assert misclassified_chars < 0.02 * sum(node.chars for node in text_nodes)


def test_extracts_exact_article_text_from_sample_data(spark, sample_dir):
    def build_expected_row(page):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = records(spark.read.parquet(f"{sample_dir}/pages.parquet"))

    assert_same_rows(
        main_text.main_texts(spark, sample_dir), map(build_expected_row, pages)
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b>\n\t c<br>d&nbsp;&amp;&#233;&#x1F6A2; &lt;p&gt;<p>e</div>f",
            ["ab c d &é🚢 <p>", "ef"],
        ),
        (
            '<p>a<script>x = "</p><p>"</script><style>p{}</style><!-- <p>c</p> -->b',
            ["ab"],
        ),
        (
            '<title>t</title><p hidden>h</p><div style="display: none">n</div><select><option>o</select>x',
            ["x"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f<hr>g",
            list("abcdefg"),
        ),
        (
            "<![if IE]>a<![endif]><![bogus[ x ]]> &#"
            + "0" * 5_000
            + "65; &#"
            + "9" * 5_000
            + ";",
            ["a A �"],
        ),
        ("1 < 2 and AT&T", ["1 < 2 and AT&T"]),
        ('a<div class="never closed', ["a"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("a<script>never closed", ["a"]),
    ],
    ids=range(9),
)
def test_parses_malformed_html_like_a_browser(html, blocks):
    assert [node.text for node in parse_tree(html) if node.text] == blocks


def test_extracts_full_text_from_edge_case_pages(spark, model, chance):
    paragraphs = [generate_prose(chance, 30) for _ in range(5_000)]
    long_page = "<article><h1>Title</h1><p>" + "<p>".join(paragraphs)
    nested_page = "<div>" * 3_000 + f"<article><h1>Title</h1><p>{paragraphs[0]}"
    rows = [
        (1, None),
        (2, ""),
        (None, "<html><body> </body></html>"),
        (4, long_page),
        (5, nested_page),
        (5, nested_page),
    ]
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGES_SCHEMA))

    result_df = extract_main_text(pages, model).select("page_id", "text")

    nested_row = (5, f"Title {paragraphs[0]}")
    assert_same_rows(
        result_df,
        [
            (1, ""),
            (2, ""),
            (None, ""),
            (4, " ".join(["Title", *paragraphs])),
            nested_row,
            nested_row,
        ],
    )
    assert extract_main_text(pages.limit(0), model).isEmpty()
