"""Test Viterbi against brute force, and extraction on held-out pages. All pages are synthetic."""

import random
import re
from html import unescape
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from advertmart.llm import queries
from advertmart.llm.crf import ChainModel, _marginals, fit_chain_model
from advertmart.llm.main_text import extract_main_text, train_extractor
from advertmart.llm.page_blocks import make_block_reader
from advertmart.llm.page_layouts import generate_labelled_pages
from tests.llm.corpora import random_text
from tests.support.tables import assert_rows, frame, read_rows

LABELLED_SCHEMA = "html string, main_text string"

HEAD = "The ferry returns"
FIRST = "After two winters in dock, the ferry sailed again on Monday with forty people aboard."
SECOND = (
    "The crew expects a full timetable by May, if the new engine holds up as promised."
)
TEXT = f"<p>{FIRST}</p><p>{SECOND}</p>"
OFFER = "Boots at half price, this week only."
# The expected main text of each page is HEAD, FIRST and SECOND.
HANDWRITTEN_PAGES = [
    f'<div class="layout has-sidebar"><article><h2>{HEAD}</h2>{TEXT}</article></div>',
    f'<div class="layout has-sidebar"><h2>{HEAD}</h2>{TEXT}</div>',
    f"<div class=content-sidebar-wrap><div><h2>{HEAD}</h2>{TEXT}</div><aside>{OFFER}</aside></div>",
    f'<h1>{HEAD}</h1><article class="post category-social">{TEXT}</article>',
    f'<article class="ad-supported comments-enabled"><h1>{HEAD}</h1>{TEXT}</article>',
    f'<article><h1>{HEAD}</h1><div class="border-bottom">{TEXT}</div></article>',
    f'<h1>{HEAD}</h1><div class="border-bottom">{TEXT}</div>',
    *(
        f'<article><h1>{HEAD}</h1><p>{FIRST}<section id="{section_id}"><p>{SECOND}</section></article>'
        for section_id in ("discussion", "related-work")
    ),
    *(
        f"<article><h1>{HEAD}</h1><p>{FIRST}</p>{boilerplate}<p>{SECOND}</p></article>"
        for boilerplate in (
            f'<span class="ad">{OFFER}</span>',
            f'<ins class="adsbygoogle">{OFFER}</ins>',
            f'<div id="dfp-ad-mpu1">{OFFER}</div>',
            '<div class="related"><h3>See also</h3><ul><li><a href=/>The old ferry sold</a></div>',
        )
    ),
    f"<main><h1>{HEAD}</h1>{TEXT.replace(' in ', f' <a class=advert>{OFFER}</a>in ')}</main>",
    f"<main><h1>{HEAD}</h1><p>{FIRST}</p><pre><span class=comment>{SECOND}</span></pre></main>",
    f"""<article><h1>{HEAD}</h1>{TEXT}</article><div id="discussion"><h3>2 replies</h3>
        <div><b>sam</b><p>About time too.</p></div><div><b>jo</b><p>I was on it!</p></div></div>""",
]


def page(seed):
    rng = random.Random(seed)
    headline, *texts = (
        random_text(100 * seed + n, rng.randint(2, 40)) for n in range(12)
    )
    paragraphs = texts[4 : 5 + seed % 6]
    article = (
        f"<h1>{headline}</h1><div class=ad>{texts[0]}</div><p>{'<p>'.join(paragraphs)}"
    )
    sections = [
        f"<nav><ul><li><a href=/>{texts[1][:9]}</a><li><a href=/>Home</a></ul></nav>",
        rng.choice(["<article>{}</article>", "<div class=post>{}</div>"]).format(
            article
        ),
        f"<section id=comments><article><p>{texts[2]}</p></article></section>",
        f"<footer>{texts[3]}</footer>",
    ]
    rng.shuffle(sections)
    return "".join(sections), "\n".join([headline, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    pages = [*map(page, range(40)), (None, "x"), ("x", None)]
    return train_extractor(frame(spark, LABELLED_SCHEMA, pages))


@pytest.fixture(scope="module")
def layout_model(spark):
    return train_extractor(generate_labelled_pages(spark))


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    for length in [*range(9)] * 5:
        scores, transitions = rng.normal(size=length), rng.normal(size=(2, 2, 2))
        edge_types = rng.integers(2, size=length)
        path_scores = {
            path: scores @ path
            + sum(
                transitions[k][pair] for k, pair in zip(edge_types[1:], pairwise(path))
            )
            for path in product((0, 1), repeat=length)
        }
        crf = ChainModel(
            {str(i): score for i, score in enumerate(scores)}, transitions.tolist()
        )
        decoded = crf.decode([[str(i)] for i in range(length)], edge_types)
        assert tuple(decoded) == max(path_scores, key=path_scores.get)


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(6, 2, 2))
    paths = np.array(list(product((0, 1), repeat=6)))
    weights = np.exp(
        paths @ scores
        + transitions[range(1, 6), paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )
    weights /= weights.sum()
    edge_indices = np.arange(1, 6)
    node_marginals, edge_marginals = _marginals(
        scores, np.exp(transitions), list(edge_indices[:, None]), edge_indices
    )
    assert np.allclose(node_marginals, weights @ paths)
    for a, b in product((0, 1), repeat=2):
        assert np.allclose(
            edge_marginals[:, a, b],
            weights @ ((paths[:, :-1] == a) & (paths[:, 1:] == b)),
        )


def test_transitions_propagate_labels_when_features_are_uninformative():
    features = [[["yes"], ["?"], ["?"], ["?"]], [["no"], ["?"], ["?"], ["?"]]] * 20
    edge_types = [[0, 1, 0, 1]] * 40
    labels = [[1, 1, 0, 0], [0, 0, 1, 1]] * 20
    crf = fit_chain_model(*map(pa.array, (features, edge_types, labels)))
    assert crf.decode([["yes"], ["?"], ["?"], ["?"], ["?"]], [0, 0, 1, 1, 0]) == [
        1,
        0,
        0,
        0,
        1,
    ]


def test_parses_visible_text_blocks():
    html = """<title>t</title><script>s = "</p>"</script>loose <b>te</b>xt<div>a &amp;&nbsp; b<br>c
        <p hidden>h<p>\n&#x41;&lt;i&gt;<style>p{}</style></p><!-- note -->tail</div>
        <table><td>1<td>2"""
    texts = [block.text for block in make_block_reader()(html)]
    assert texts == ["loose text", "a & b c", "A<i>", "tail", "1", "2"]


def test_held_out_pages(spark, model):
    pages = [page(seed) for seed in range(100, 160)]
    result_df = extract_main_text(frame(spark, LABELLED_SCHEMA, pages), model)
    assert_rows(result_df, [(text, text) for _, text in pages])


def test_edge_case_pages(spark, model):
    paragraphs = [random_text(n, 30) for n in range(5_000)]
    cases = [
        (1, None, ""),
        (None, "", ""),
        (2, "<nav><a href=/>Home</a></nav>", ""),
        (3, *page(200)),
        (3, *page(200)),
        (
            4,
            "<div>" * 5_000 + f"<article><p>{'<p>'.join(paragraphs)}",
            "\n".join(paragraphs),
        ),
    ]
    rows = [(page_id, html, "extra") for page_id, html, _ in cases]
    pages_df = frame(spark, "page_id bigint, html string, text string", rows)
    assert_rows(
        extract_main_text(pages_df, model),
        [(page_id, text) for page_id, _, text in cases],
    )
    assert extract_main_text(pages_df.filter("page_id < 0"), model).isEmpty()


def test_model_trained_on_empty_data_extracts_no_text(spark):
    untrained_model = train_extractor(frame(spark, LABELLED_SCHEMA, []))
    assert (
        extract_main_text(frame(spark, LABELLED_SCHEMA, [page(1)]), untrained_model)
        .first()
        .text
        == ""
    )


def test_held_out_layouts(spark, layout_model):
    result_df = extract_main_text(
        generate_labelled_pages(spark, range(5000, 5300)), layout_model
    )
    texts = result_df.select("text", "main_text").collect()
    pairs = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, expected in texts
    ]
    true_positives = sum(len(actual & expected) for actual, expected in pairs)
    assert (
        2
        * true_positives
        / sum(len(actual) + len(expected) for actual, expected in pairs)
        > 0.98
    )


def test_handles_misleading_attributes_and_ads_in_any_element(spark, layout_model):
    template = "<nav><a href=/>Home</a> <a href=/>News</a></nav>{}<footer>© The Harbour Post</footer>"
    pages = [
        (template.format(body), f"{HEAD}\n{FIRST}\n{SECOND}")
        for body in HANDWRITTEN_PAGES
    ]
    pages_df = frame(
        spark, f"page string, {LABELLED_SCHEMA}", [(page[0], *page) for page in pages]
    )
    assert_rows(extract_main_text(pages_df, layout_model).select("page", "text"), pages)


def test_query_extracts_article_from_every_page(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            unescape(re.sub("<.*?>", "", fragment)) for fragment in article.split("<p>")
        )
        text = "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(queries.page_main_text(spark, sample_dir), expected)
