"""Tests for HTML main-content extraction. All pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from skyledger.llm import html_extraction, queries, tree_model
from skyledger.llm.corpus import TABLES, read_table
from skyledger.llm.html_tree import Forest
from skyledger.llm.page_layouts import generate_synthetic_pages
from tests.llm.builders import table, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows

SAMPLE_SENTENCE = (
    "The ferry left the harbour at dawn, and nobody on board looked back at the town."
)
ARTICLE_BLOCKS = [
    "Early ferry",
    f"{SAMPLE_SENTENCE} {SAMPLE_SENTENCE}",
    "It rained.",
    f"Later on. {SAMPLE_SENTENCE}",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a><li><a href='/c'>Contact</a></ul>"
COMMENT_HTML = f"<p>I disagree with all of this. {SAMPLE_SENTENCE * 6}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><nav>{MENU_HTML}</nav></header><main>
        <article>{ARTICLE_HTML}</article><section id="comments"><h2>Comments</h2><article>{COMMENT_HTML}</article>
        </section></main><aside><p>About the author. {SAMPLE_SENTENCE}</p></aside>
        <footer>Imprint</footer>""",
    "named": f"""<div id=cookieBanner>We use cookies to improve this site.</div>
        <div class="layout has-sidebar"><div class="post-content">{ARTICLE_HTML}</div>
        <div class=sidebar>{COMMENT_HTML}</div></div><div class="comment">{COMMENT_HTML}</div>""",
    "anonymous": f"""<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div>
        <div>Copyright by the ferry company, all rights reserved.</div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>Hosted by a friend</table>",
    "insets": f"""<article>{ARTICLE_HTML}<div class=ad>Buy two tickets, get one free!</div>
        <form><label>Your mail</label><input><button>Send</button></form>
        <aside>{COMMENT_HTML}</aside><div class=comments>{COMMENT_HTML}</div></article>""",
    "bare": ARTICLE_HTML,
    "line breaks": f"<div>{MENU_HTML}</div><div>{'<br> <br>'.join(ARTICLE_BLOCKS)}</div><div>Imprint</div>",
    "nested": f"""<div><div><div>{MENU_HTML}</div></div><div><div><div>{ARTICLE_HTML}</div></div></div>
        <div><div><b>Ann</b><p>What a fine story, thank you.</p></div>
        <div><b>Bo</b><p>I was on that ferry too, and it was cold.</p></div></div></div>""",
    "teasers": f"""<main>{ARTICLE_HTML}</main><div class=related><article><h2><a href=/>Next</a></h2>
        <p>{SAMPLE_SENTENCE}</p></article></div><div>We use cookies. <a href=/>Accept</a></div>""",
}


@pytest.fixture(scope="module")
def weights():
    return html_extraction.fit(generate_synthetic_pages())


def extract(spark, weights, html_pages):
    pages_df = table(
        spark, TABLES["pages"], [(n, None, page) for n, page in enumerate(html_pages)]
    )
    return [
        row.text
        for row in sorted(html_extraction.extract_text(pages_df, weights).collect())
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<P>a <B>b</b>c<br>d\n e<p>&lt;f&gt;&nbsp;&#x41;&amp;amp;",
            ["a bc d e", "<f> A&amp;"],
        ),
        (
            "<title>t</title><script>'</p>'</script ><!-- <p>x --><style>p{}</style>a",
            ["a"],
        ),
        ("<div>a<p title='>'>b</p>c</div>1 < 2<hr>3", ["a", "b", "c", "1 < 2", "3"]),
        (
            "<p hidden>a<p>b<span style='display: none'>c</span><svg/>d<select><option>e",
            ["bd"],
        ),
        ("</div><b><p>a</b>b</p><i>c<a href='", ["ab", "c"]),
        ("&#" + "9" * 5000 + ";&#0000000065;", ["\ufffdA"]),
    ],
    ids=range(6),
)
def test_parses_html_into_text_blocks(page, blocks):
    assert list(filter(None, Forest([page]).texts)) == blocks


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(1).normal(size=(7, 3, 3))
    expected = np.zeros((7, 3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_indices = (
            np.arange(7),
            np.where(parents < 0, tree_model.WRAPPER, states[parents]),
            states,
        )
        expected[edge_indices] += np.exp(potentials[edge_indices].sum())
    actual = tree_model.edge_marginals(
        tree_model.Trees(parents, depths, None), potentials
    )
    assert actual == pytest.approx(expected / expected[0].sum())


def test_extracts_article_from_unseen_layouts(spark, weights):
    actual = dict(zip(LAYOUTS, extract(spark, weights, LAYOUTS.values()), strict=True))
    assert actual == dict.fromkeys(LAYOUTS, "\n\n".join(ARTICLE_BLOCKS))


def test_held_out_extraction_has_high_block_jaccard_similarity(spark, weights):
    html_pages, texts = zip(*generate_synthetic_pages(300, seed=1), strict=True)
    expected = set("\n\n".join(texts).split("\n\n"))
    actual = set("\n\n".join(extract(spark, weights, html_pages)).split("\n\n"))
    assert len(actual & expected) / len(actual | expected) > 0.95


def test_training_learns_custom_extraction_rule_from_labels(spark):
    rows = [
        (f"<footer>kept {n}</footer><article>{COMMENT_HTML}</article>", f"kept {n}")
        for n in range(20)
    ]
    labelled_df = table(
        spark, "html string, text string", [*rows, (None, "x"), ("x", None)]
    )
    trained_weights = html_extraction.train(labelled_df, n_starter_pages=0)
    assert extract(
        spark,
        trained_weights,
        [f"<footer>new</footer><article>{COMMENT_HTML}</article>"],
    ) == ["new"]


def test_extracts_full_text_from_edge_case_pages(spark, weights):
    long_html = f"<article>{f'<p>{SAMPLE_SENTENCE}😀' * 20_000}"
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p><img>"),
        (3, "u", long_html),
    ]
    rows += [(4, "u", f"<article>{'<div>' * 3000}{ARTICLE_HTML}")]
    expected_texts = [
        "",
        "",
        "",
        "",
        "\n\n".join([f"{SAMPLE_SENTENCE}😀"] * 20_000),
        "\n\n".join(ARTICLE_BLOCKS),
    ]
    pages_df = with_conflicting_columns(
        table(spark, f"{TABLES['pages']}, text string, n_chars int", rows)
    )
    assert_same_rows(
        html_extraction.extract_text(pages_df, weights).drop("confidence"),
        [
            (*row[:2], text, len(text))
            for row, text in zip(rows, expected_texts, strict=True)
        ],
    )


def test_extracts_article_from_every_sample_page(spark, medium_dir):
    def extract_article_text(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table(spark, medium_dir, "pages").collect()
    actual_df = queries.page_texts(spark, medium_dir).select("page_id", "text")
    assert_same_rows(
        actual_df, [(page.page_id, extract_article_text(page.html)) for page in pages]
    )


def test_empty_input_returns_no_texts(spark, tmp_path):
    assert queries.page_texts(spark, write_corpus(spark, tmp_path)).collect() == []
