"""Tests for HTML leaf block parsing, the CRF and main text extraction on unseen pages. All pages are synthetic."""

import html
import re
from itertools import pairwise, product
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetpulse.llm import crf, extraction, queries
from fleetpulse.llm.page_blocks import Page
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_texts
from tests.support import collect_by_key, frame, values

FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs to the northern pier, the council said."
SECOND_PARAGRAPH = "Ferries will return to the usual timetable by the weekend, although freight remains limited for now."
READER_COMMENT = "I have taken that ferry for twenty years and never once seen it leave on time, so I will believe it later."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH}\nWhat next\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/sport'>Sport</a></ul>"

PAGE_LAYOUTS = {
    "semantic": f"""<body><header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><h2>Comments</h2>{f"<article><p>{READER_COMMENT}</p></article>" * 9}</section></main>
        <aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer><p>&copy; The Gazette</p></footer>""",
    "named": f"""<body class="has-sidebar"><div class=cookie-banner><p>{READER_COMMENT}</p></div><div id=menu>{NAV_LINKS_HTML}</div>
        <div class="post tag-social"><div class=entryContent>{ARTICLE_HTML}</div><div class=share>Share this story</div></div>
        <div class=comment-list><div class=comment-body><p>{READER_COMMENT}</p></div></div><div id=footer>Imprint</div>""",
    "nameless": f"<div><div>{NAV_LINKS_HTML}</div><div class=x7>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© The Gazette</div></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/terms>Terms</a> | © Gazette</table>",
    "in a form": f"<form id=page><div class=nav>{NAV_LINKS_HTML}</div><div id=main>{ARTICLE_HTML}</div><div class=footer>Bye</div>",
    "interrupted": f"""<article><header><h1>Harbour reopens</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">{READER_COMMENT}</div>
        <h2>What next</h2><aside>{READER_COMMENT}</aside><p>{SECOND_PARAGRAPH}<form><p>Get our letter.</p><input></form></article>""",
    "unknown names": f"""<main><div class=hint>{READER_COMMENT}</div><article>{ARTICLE_HTML}</article>
        <section class=talk><h3>Readers</h3>{f"<p>{READER_COMMENT}</p>" * 5}</section></main>""",
    "joined names": f"""<div id=topnav>{READER_COMMENT}</div><div id=maincontent>{ARTICLE_HTML}<div class=adbox>{READER_COMMENT}</div></div>
        <div id=usercomments>{f"<p>{READER_COMMENT}</p>" * 4}</div><div id=pagefooter>{READER_COMMENT}</div>""",
    "teasers": f"""<header><h1>The Gazette</h1></header><main><article>{ARTICLE_HTML}</article>
        {f"<article><h2><a href=/other>Another story</a></h2><p>{READER_COMMENT}</p></article>" * 3}</main>""",
    "bare": ARTICLE_HTML,
    "state names": f"""<nav>{NAV_LINKS_HTML}</nav><article class="post comments-open">{ARTICLE_HTML}</article><aside>{READER_COMMENT}""",
    "outweighed": f"""<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article></div>
        <div class=comments>{f"<p>{READER_COMMENT}</p>" * 9}</div>""",
    "inline advert": f"<article>{ARTICLE_HTML}<span class=sponsored><b>Offer:</b> {READER_COMMENT}</span></article>",
    "heading anchors": f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML.replace('<h2>', '<h2 id=legal-status>')}</article>",
    "two halves": f"""<nav>{NAV_LINKS_HTML}</nav><article><h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}<h2>What next</h2></article>
        <div class=ad>{READER_COMMENT}</div><article><p>{SECOND_PARAGRAPH}</article><footer>© The Gazette</footer>""",
}


@pytest.fixture(scope="module")
def model(spark) -> crf.ChainCrf:
    return extraction.train_extractor(extraction.generate_synthetic_pages(spark))


def extract_texts(model: crf.ChainCrf, html_pages: list[str | None]) -> list[str]:
    pages_df = frame(
        "html STRING, text INT", [(page_html, 1) for page_html in html_pages]
    )
    return values(extraction.extract_main_text(pages_df, model), "text")


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word<br>next&nbsp;line <P>second",
            ["a bold word next line", "second"],
        ),
        ("<div>before<p>inner</p>after</div>", ["before", "inner", "after"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F69A; &am 1 < 2", ["<p> &amp; é🚚 &am 1 < 2"]),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style>a<!-- <p>no -->b<?x?>",
            ["ab"],
        ),
        (
            "<p title='a > b' class=\"it's\">quoted</p></i></div>stray<p cut='off",
            ["quoted", "stray"],
        ),
        (
            "<p hidden>a</p><p style='display: none'>b</p><button>c</button><svg/>d<select><option>e</select>",
            ["d"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A �"]),
        ("a<script>never closed", ["a"]),
    ],
    ids=range(9),
)
def test_parses_leaf_blocks(source, blocks):
    assert [block.text for block in Page(source).blocks] == blocks


def test_viterbi_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    chains = [
        [tuple(rng.choice(list("abcd"), 2, replace=False)) for _ in range(n)]
        for n in (1, 5, 3, 5)
    ]
    labels = [rng.integers(0, 3, len(chain)).tolist() for chain in chains]
    training_set = crf._TrainingSet(chains, labels, 3)
    parameters = rng.normal(size=training_set.size)
    perturbation = 1e-6 * rng.normal(size=training_set.size)
    weights, transitions = training_set.unpack(parameters)
    crf_model = crf.ChainCrf(
        3,
        dict(zip(training_set.names, weights)),
        dict(zip(training_set.step_names, transitions)),
    )

    def score_path(chain, states) -> float:
        emission_score = sum(
            crf_model.weights[feature][state]
            for features, state in zip(chain, states)
            for feature in features
        )
        return emission_score + sum(
            crf_model.transitions[features[0]][transition]
            for features, transition in zip(chain[1:], pairwise(states))
        )

    expected_loss = 0
    for chain, true_states in zip(chains, labels):
        scores = {
            states: score_path(chain, states)
            for states in product(range(3), repeat=len(chain))
        }
        assert tuple(crf_model.decode(chain)) == max(scores, key=scores.get)
        expected_loss += np.logaddexp.reduce(list(scores.values())) - score_path(
            chain, true_states
        )
    loss, gradient = training_set.loss(parameters)
    assert loss == pytest.approx(expected_loss)
    assert training_set.loss(parameters + perturbation)[0] - loss == pytest.approx(
        np.sum(gradient * perturbation), rel=1e-3
    )


def test_extracts_article_from_handwritten_layouts(spark, model):
    assert dict(
        zip(PAGE_LAYOUTS, extract_texts(model, list(PAGE_LAYOUTS.values())))
    ) == dict.fromkeys(PAGE_LAYOUTS, ARTICLE_TEXT)


def test_preserves_fragments_without_headline_or_boilerplate(spark, model):
    fragments = [
        FIRST_PARAGRAPH,
        "hello",
        "<p>a &amp; b</p>",
        f"<html><body><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</body></html>",
    ]
    assert extract_texts(model, fragments) == [
        FIRST_PARAGRAPH,
        "hello",
        "a & b",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ]


def test_boilerplate_only_page_has_no_main_text(spark, model):
    boilerplate_pages = [
        f"<div class={css_class}><p>{READER_COMMENT}</p></div>"
        for css_class in ("comments", "cookie-banner", "footer")
    ]
    assert extract_texts(model, boilerplate_pages) == [""] * 3


def test_generalises_to_held_out_synthetic_pages(spark, model):
    held_out_df = extraction.generate_synthetic_pages(
        spark, 400, first=10**6
    ).withColumnRenamed("text", "wanted")
    text_pairs = values(
        extraction.extract_main_text(held_out_df, model), "text", "wanted"
    )
    line_sets = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, expected in text_pairs
    ]
    assert (
        mean(
            len(actual & expected) / len(actual | expected)
            for actual, expected in line_sets
        )
        > 0.93
    )


def test_extracts_articles_from_sample_pages(spark, sample_source):
    def parse_expected_article(page_html: str) -> tuple[str, int]:
        parts = re.split(
            "</?p>|</h1>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )
        return text, len(text)

    pages = pq.read_table(f"{sample_source}/pages.parquet").to_pylist()
    assert collect_by_key(
        queries.page_texts(spark, sample_source), "page_id", "url", "text", "n_chars"
    ) == {
        page["page_id"]: (page["url"], *parse_expected_article(page["html"]))
        for page in pages
    }


def test_handles_edge_case_pages(spark, model):
    boilerplate_page = (
        f"<body><nav>{NAV_LINKS_HTML}</nav><footer>© The Gazette</footer></body>"
    )
    assert (
        extract_texts(
            model,
            [None, "", "<html></html>", boilerplate_page, ARTICLE_HTML, ARTICLE_HTML],
        )
        == [""] * 4 + [ARTICLE_TEXT] * 2
    )
    nested_page = "<div>" * 50_000 + ARTICLE_HTML + "</i>" * 50_000
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    assert extract_texts(model, [nested_page, long_page]) == [
        ARTICLE_TEXT,
        "\n".join([FIRST_PARAGRAPH] * 20_000),
    ]
    html_fragments = [
        "<p>",
        "</p>",
        "<li>",
        "<td>",
        "<tr>",
        "<a href=x>",
        "</a>",
        "<div ",
        "'",
        "=",
        ">",
        "<!--",
        "&#1;",
        "w",
        " ",
    ]
    assert (
        len(
            extract_texts(
                model,
                [
                    *EDGE_CASE_TEXTS,
                    *make_random_texts(2000, html_fragments),
                    "<a b='" * 50_000,
                ],
            )
        )
        == len(EDGE_CASE_TEXTS) + 2001
    )


def test_extracts_nothing_without_labelled_training_pages(spark):
    untrained_model = extraction.train_extractor(
        frame("html STRING, text STRING", [(None, None)])
    )
    assert extract_texts(untrained_model, [ARTICLE_HTML]) == [""]
