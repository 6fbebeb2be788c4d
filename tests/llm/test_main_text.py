"""Tests for tree model inference and main text extraction from synthetic HTML pages."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.main_text import extract_main_text, fit_extractor
from moodwire.llm.page_features import extract_node_features
from moodwire.llm.page_tree import parse_page
from moodwire.llm.tree_model import Forest, TreeModel
from tests.llm import corpus
from tests.rows import assert_same

PAGES = "page_id BIGINT, url STRING, html STRING"
LABELLED = "html STRING, main_text STRING"
MARKUP = "<p> </p> <div> </div> <li> <td> <a href=x> </a> <script> <svg> <!-- --> <![ <? < & &# a"
MARKUP += " <label> </label> <ad-slot> </ad-slot> <h2> Comments"


def page(seed):
    rng = random.Random(seed)

    def make_random_text(max_words):
        return corpus.make_text(rng.random(), rng.randint(2, max_words))

    blocks = [
        make_random_text(6),
        *(make_random_text(rng.choice([4, 90])) for _ in range(rng.randint(1, 6))),
    ]
    paragraphs = [f"<p>{block}</p>" for block in blocks[1:]]
    paragraphs.insert(
        rng.randrange(len(blocks)), f'<div class="advert">{make_random_text(20)}</div>'
    )
    article_template = rng.choice(["<article>{}</article>", '<div id="story">{}</div>'])
    parts = [
        f'<nav><a href="/">{make_random_text(3)}</a></nav><header><p>{make_random_text(9)}</p></header>',
        article_template.format(f"<h1>{blocks[0]}</h1>{''.join(paragraphs)}"),
        f'<div class="comments"><p>{make_random_text(200)}</p></div><footer>{make_random_text(12)}</footer>',
    ]
    return "".join(parts), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def extractor(spark):
    rows = [*map(page, range(80)), page(0), (None, "x"), ("<p>x", None), ("", "")]
    return fit_extractor(corpus.make_dataframe(spark, rows, LABELLED))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, 5, -1, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    edge_types = rng.integers(2, size=9)
    nodes = np.arange(9)
    model = TreeModel(rng.normal(size=9), 2 * rng.normal(size=(2, 2, 2)))
    states = np.array(list(product([0, 1], repeat=9)))
    children = nodes[parents >= 0]
    edge_scores = model.edges[
        edge_types[children], states[:, parents[children]], states[:, children]
    ]
    state_probs = np.exp(states @ model.weights + edge_scores.sum(axis=1))
    state_probs /= state_probs.sum()
    marginal, joint = model.marginals(Forest(parents, depths, edge_types, nodes, nodes))
    assert marginal == pytest.approx(state_probs @ states)
    joint_indicators = (states * states[:, parents])[:, children]
    assert joint[children, 1, 1] == pytest.approx(state_probs @ joint_indicators)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a &amp;amp; &#8364;&nbsp;\n b<b>c</b><br>d<p>e", ["a &amp; € bc d", "e"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<div>a<ul><li>b<li>c</ul>d</span></div></div>1 < 2",
            ["a", "b", "c", "d", "1 < 2"],
        ),
        ('<P title="a>b">x<svg><svg></svg>y</svg><button>z</button><![odd]>', ["x"]),
        (
            "<p>a <i hidden>b<i>c</i>d</i>e <img hidden>f<p>g<b hidden>h<p>i",
            ["a e f", "g", "i"],
        ),
        (
            '<pre><span class="comment"># a</span> b</pre><div>c <b class=ad>d</b>',
            ["# a b", "c d"],
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


@settings(deadline=None)
@given(st.lists(st.sampled_from(MARKUP.split()), max_size=30).map(" ".join))
def test_parses_arbitrary_markup_into_valid_tree(html):
    nodes = parse_page(html)
    assert all(nodes[node.parent].depth == node.depth - 1 for node in nodes[1:])
    assert len(extract_node_features(nodes)) == len(nodes)


def test_extracts_text_from_unseen_and_edge_case_pages(spark, extractor):
    paragraphs = [corpus.make_text(n) for n in range(5_000)]
    cases = [
        *map(page, range(100, 140)),
        page(100),
        *((html, "") for html in (None, "", "<footer>Only this</footer>")),
        ("<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        ("<div>" * 3_000 + f"<article><p>{paragraphs[0]}", paragraphs[0]),
    ]
    pages_df = corpus.make_dataframe(
        spark, [(None, None, html) for html, _ in cases], PAGES
    )
    assert_same(
        extract_main_text(pages_df, extractor),
        [(None, None, text) for _, text in cases],
    )


@pytest.mark.parametrize(
    "furniture",
    [
        '<div class="cookiebar">{}</div>',
        '<ol id="commentlist"><li><p>{}</ol>',
        '<span class="ad"><span>Ad</span> {}</span>',
        "<consent-banner>{}</consent-banner>",
        '<div aria-label="Advertisement">{}</div>',
        '<div role="alertdialog">{}</div>',
        "<label>{}</label><input>",
        "<div><h3>2 Comments</h3><p>{}</div>",
    ],
)
def test_removes_boilerplate_inside_article(extractor, furniture):
    title, first_paragraph, last_paragraph, boilerplate_text = (
        corpus.make_text(n, n) for n in (5, 60, 40, 25)
    )
    body = f"<h1>{title}</h1><p>{first_paragraph}</p>{furniture.format(boilerplate_text)}<p>{last_paragraph}</p>"
    html = f'<article class="tag-social comments-open">{body}</article><aside>{boilerplate_text * 20}</aside>'
    assert list(extractor.main_texts([html])) == [
        "\n\n".join([title, first_paragraph, last_paragraph])
    ]


def test_handles_empty_inputs(spark, extractor):
    assert extract_main_text(
        corpus.make_dataframe(spark, [], PAGES), extractor
    ).isEmpty()
    untrained_extractor = fit_extractor(corpus.make_dataframe(spark, [], LABELLED))
    assert list(untrained_extractor.main_texts(["<nav>a</nav><p>b"])) == ["a\n\nb"]
