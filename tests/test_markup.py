"""Tidying HTML and selecting from it. All broken markup here is made up for the tests."""

import re
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from advertmart.functions.markup import (
    CARD_LINK,
    NEXT_LINK,
    RAW,
    POSITION_ATTRIBUTE,
    VISIBLE,
    normalize_pages,
)
from advertmart.functions.xpath import MAX_TEXT_DEPTH
from advertmart.operators.pages import Selector, extract_fields
from tests.support.tables import assert_rows, frame

FRAGMENTS = [
    *(
        f"<{slash}{name}>"
        for slash in ("", "/")
        for name in "a b i p div li td tr table caption object svg html template".split()
    ),
    *"<script> </script> <title> <body> <head> <br/> <o:p <div".split(),
    *"<!-- --> <! <? </ < > = ' \"".split(),
    *[
        " x",
        " xmlns=y",
        " 1=2",
        "&",
        "&amp",
        "&#0;",
        "&#xD800;",
        "\x0b",
        "\0",
        "\uffff",
        "]]>",
        "é",
    ],
]


def tidy(html, text_mode=RAW):
    return normalize_pages([(html, text_mode, None)])[0]


@pytest.mark.parametrize(
    "html, body",
    [
        ("<P CLASS=a hidden class=b>x<p>y", '<p class="a" hidden="">x</p><p>y</p>'),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul>",
            "<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>",
        ),
        ("<dl><dt>a<dd>b<dt>c</dl>", "<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>"),
        ("<p>a<div>b</div></p>", "<p>a</p><div>b</div><p></p>"),
        ("<h1>a</h2>b", "<h1>a</h1>b"),
        ("<p><b>a<p>b</b>c", "<p><b>a</b></p><p><b>b</b>c</p>"),
        ("<b><i>a</b>b</i>c", "<b><i>a</i></b><i>b</i>c"),
        ("<a>1<a>2", "<a>1</a><a>2</a>"),
        ("<span><div>a</span>b</div>", "<span><div>ab</div></span>"),
        ("<div/>a<br/><svg><g/>b</svg>", "<div>a<br></br><svg><g></g>b</svg></div>"),
        (
            "<table><td>a<td>b<tr><td>c</table>",
            "<table><tbody><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></tbody></table>",
        ),
        ("a<!-- <b> -->b<!-->c</body></html>d", "abcd"),
        ("a<div class='cut > off", "a"),
        ("a<!-- cut off", "a"),
        (
            "a<template><h1>b<template></template>c</template>d",
            "a<template></template>d",
        ),
        ("<a>a<div>b</a>c</div>d", "<a>a</a><div><a>b</a>c</div>d"),
        ("<b>a<i>b<p>c</b>d", "<b>a<i>b</i></b><i><p><b>c</b>d</p></i>"),
        ("<b>a<div>b<p>c</b>d", "<b>a</b><div><b>b</b><p><b>c</b>d</p></div>"),
        (
            "<table>a<tr><td>b</td></tr><h1>c</h1></table>",
            "a<h1>c</h1><table><tbody><tr><td>b</td></tr></tbody></table>",
        ),
    ],
)
def test_parsed_tree_matches_browser_dom(html, body):
    xml = re.sub(
        f' ({POSITION_ATTRIBUTE}|{CARD_LINK}|{NEXT_LINK})="[^"]*"',
        "",
        tidy(html)["xml"],
    )
    assert xml == f"<html><head></head><body>{body}</body></html>"


@pytest.mark.parametrize(
    "html, text_mode, words",
    [
        ("1 < 2 &amp; &copy 3&#163;", RAW, "1 < 2 & © 3£"),
        ("<title>a<b>&lt;</title><script>'</p>&lt;", RAW, "a<b><'</p>&lt;"),
        ("<p>a</p><p>b<script>c</script></p>", RAW, "abc"),
        ("<p>a</p><p hidden>b<script>c</script></p>", VISIBLE, "a b"),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", RAW, "A\N{REPLACEMENT CHARACTER}"),
    ],
)
def test_text_extraction(html, text_mode, words):
    assert tidy(html, text_mode)["text"].split() == words.split()


def test_query_parameters_are_not_decoded_as_entities():
    page = tidy('<a href="?a&amp;b&region=1&copy=2&copy&#38;">')
    assert page["hrefs"][-1] == "?a&b&region=1&copy=2©&"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40), st.sampled_from([RAW, VISIBLE])
)
def test_arbitrary_markup_yields_well_formed_xml_with_correct_positions(
    fragments, text_mode
):
    page = tidy("".join(fragments), text_mode)
    elements = ElementTree.fromstring(page["xml"]).iter() if page["xml"] else []
    for index, element in enumerate(elements):
        element_index, subtree_end, _, text_length = map(
            int, element.get(POSITION_ATTRIBUTE).split()
        )
        assert (element_index, subtree_end) == (
            index,
            index + len(list(element.iter())) - 1,
        )
        assert text_mode != RAW or text_length == len("".join(element.itertext()))


def test_selectors_support_full_xpath_syntax(spark):
    fields = {
        "by_text": Selector("//dt[normalize-space(.)='Pay']/following-sibling::dd[1]"),
        "last": Selector("(//dd)[last()]"),
        "either": Selector("//h2 | //dt"),
        "absolute": Selector("/html/body/dl/dd[2]", attribute="Title"),
        "any_attribute": Selector("//dd[@*[contains(., 'U')]]"),
        "no_attribute": Selector("//dd", attribute="title"),
        **{
            f"many_{n}": Selector(f"(//dl[not(@x='{n}')]//*[self::dd and not(@y)])")
            for n in range(25)
        },
    }
    html = "<dl><dt> Pay <dd>£1\x0b2<dt>Town<dd title=' T\n\tU '>🚀 York</dl>"
    result_df = extract_fields(frame(spark, "html string", [(html,)]), fields)
    expected = ("£1\x0b2", "🚀 York", "Pay", "T\n\tU", "🚀 York", "N/A")
    assert_rows(result_df, [(*expected, *["£1\x0b2"] * 25, None)])


def test_pathological_pages_do_not_fail_extraction(spark):
    pages = [
        "".join(FRAGMENTS[::-1]) + "".join(FRAGMENTS),
        "<div>" * 20_000,
        f"<{'x' * 5_000} {'y' * 5_000}>",
        "<i " + " ".join(f"a{n}" for n in range(12_000)) + ">",
        "".join(f"<p><b id={n}>x" for n in range(3_000)),
    ]
    pages_df = frame(
        spark, "html string", [(f"<h1>Title</h1>{page}",) for page in pages]
    )
    assert_rows(
        extract_fields(pages_df, {"title": Selector("//h1")}),
        [("Title", None)] * len(pages),
    )


@pytest.mark.parametrize(
    "path",
    [
        "//p[contains(., 'Next')]",
        "//p[normalize-space()]",
        "//p[span = 'Next']",
        "//p[* != 1]",
        "//p[@id or string-length(node()) > 0]",
    ],
)
def test_string_value_predicates_report_pages_over_depth_limit(spark, path):
    pages = [
        (depth, "<p>" + "<span>" * depth + "Next")
        for depth in (MAX_TEXT_DEPTH - 3, 100_000)
    ]
    result_df = extract_fields(
        frame(spark, "n int, html string", pages), {"next": Selector(path)}
    )
    assert_rows(result_df, [(pages[0][0], "Next", None), (100_000, "N/A", "too_deep")])


def test_non_recursive_predicates_have_no_depth_limit(spark):
    xpaths = [
        "//p[contains(@class, 'a') and not(@id)][last()]",
        "//p[text() = 'x']",
        "(//p)[1]",
    ]
    page_df = frame(
        spark, "html string", [("<p class=a>x" + "<span>" * 100_000 + "y",)]
    )
    result_df = extract_fields(
        page_df, {f"f{n}": Selector(xpath) for n, xpath in enumerate(xpaths)}
    )
    assert_rows(result_df, [("xy", "xy", "xy", None)])


@pytest.mark.parametrize(
    "page",
    [
        lambda n: "".join(f"<p><b id={index}>x" for index in range(n)),
        lambda n: f"<p><b id={'x' * 50 * n}>" + "<p>x" * n,
        lambda n: "<h1><table><td>" + "<span>" * 9 * n + "</h1>" * 9 * n,
    ],
)
def test_reports_markup_with_quadratic_parse_cost(page):
    assert [tidy(page(size))["fault"] for size in (50, 2_000)] == [None, "too_tangled"]


def test_fields_match_browser_for_large_or_malformed_markup(spark):
    many_attributes = " ".join(f"a{n}" for n in range(12_000))
    formatting_tags = "".join(f"<b class=f{n}>" for n in range(20))
    cases = [
        ("<template><h1>Fake</h1></template><h1>Real</h1>", "//h1", "Real"),
        ("<a>Acme<div>x</a> other</div> rest of page", "//a", "Acme"),
        (
            "<script><!--<script>x</script><h1>Fake</h1>--></script><h1>Real</h1>",
            "//h1",
            "Real",
        ),
        ("<script><!-- </script><h1>Real</h1>-->", "//h1", "Real"),
        ("x<body class=job><h1>T</h1>", "//body[@class='job']/h1", "T"),
        (
            "<table><tr><td><h1>Cell</h1></td></tr><h1>Stray</h1></table>",
            "//h1",
            "Stray",
        ),
        (
            "<div>" * 3_000 + "<h1>Data <b>Engineer</b> II</h1>",
            "//h1",
            "Data Engineer II",
        ),
        (f"<p>{formatting_tags}a<p>b", "//p[2]/b[@class='f0']", "b"),
        (f"<i {many_attributes}>last", "//i[@a11999]", "last"),
        ("<i _ngcontent-c1 At=1>scoped", "//i[@_ngcontent-c1]", "scoped"),
        (f"<{'x' * 300} {'y' * 300}>long", f"//{'x' * 300}[@{'y' * 300}]", "long"),
    ]
    pages_df = frame(
        spark, "number int, html string", [(n, case[0]) for n, case in enumerate(cases)]
    )
    fields = {f"field_{n}": Selector(case[1]) for n, case in enumerate(cases)}
    rows = sorted(extract_fields(pages_df, fields).collect())
    assert [row[f"field_{row.number}"] for row in rows] == [case[2] for case in cases]


def test_rejects_selector_with_invalid_xml_attribute_name(spark):
    with pytest.raises(ValueError, match="v-on:click"):
        extract_fields(
            frame(spark, "html string", []), {"x": Selector("//a[@v-on:click]")}
        )
