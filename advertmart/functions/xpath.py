"""XPath 1.0 over HTML pages.

Python only normalizes each page (see ``markup``); Spark evaluates the paths. Each query returns the
position marker of the selected element, which is used to look up that element's text and link.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from advertmart.functions.markup import (
    CARD_LINK,
    NEXT_LINK,
    POSITION_ATTRIBUTE,
    XML_NAME,
    normalize_pages,
)

# Java rejects XPath expressions with more than 100 operators or 10 parenthesized groups.
_MAX_OPERATORS = 95
_MAX_GROUPS = 9
_QUOTED = re.compile(r"""'[^']*'|"[^"]*\"""")
_OPERATOR = re.compile(r"//|::|[/\[(@*=<>|+!$]|(?<!\w)-|\s(?:and|or|div|mod)\s")
_ATTRIBUTE_TEST = re.compile(r"(?:@|attribute\s*::)\s*(\*|node\s*\(|[\w.:-]+)")
# Predicate tokens, other than attributes, that do not read an element's string value.
_NO_ELEMENT = re.compile(
    r"(?:last|position|name|local-name|true|false|text)\s*\(\s*\)|[\w-]+\s*\((?!\s*\))"
    r"|(?<![\w.-])(?:and|or|mod|\d+)(?![\w.-])|[\s(),=!<>+-]"
)

# Java collects an element's text recursively, and a stack overflow kills the executor. A typical
# 1 MB stack supports several times this depth.
MAX_TEXT_DEPTH = 2_000

# Pages take about 10x their raw size as Python objects, so limit the bytes normalized at once.
HTML_BYTES_AT_ONCE = 512 << 10

_TEXT = pa.string()
_PAGE = pa.struct(
    {"xml": _TEXT, "text": _TEXT, "hrefs": pa.list_(_TEXT), "fault": _TEXT}
)


def depth_limit(paths: Iterable[str]) -> Column:
    """Return the maximum nesting depth for ``paths``; null unless one may test element text."""
    return F.lit(MAX_TEXT_DEPTH if any(map(_may_test_text, paths)) else None).cast(
        "int"
    )


def parse_page(
    html: Column, text_mode: Column, max_depth: Column, paths: Iterable[str]
) -> Column:
    """Parse HTML into the page struct used by this module. Store the result in its own column.

    Only attributes referenced by ``paths`` are retained, which speeds up parsing in Spark.
    If the page cannot be parsed, no path matches and the ``fault`` field holds the reason.
    """
    attributes = _referenced_attributes(paths)

    def normalize_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            yield from normalize_page_batches(columns, attributes)

    schema = "xml string, text string, hrefs array<string>, fault string"
    return F.arrow_udf(normalize_batches, schema)(html, text_mode, max_depth)


def normalize_page_batches(
    columns: Sequence[pa.Array], attributes: set[str] | None
) -> Iterator[pa.Array]:
    """Apply ``normalize_pages`` to the three input columns in chunks.

    A chunk ends with the page that brings its size to at least ``HTML_BYTES_AT_ONCE``.
    """
    sizes = pc.binary_length(columns[0]).fill_null(0).to_pylist()
    start = chunk_bytes = 0
    for end, size in enumerate(sizes, 1):
        chunk_bytes += size
        if chunk_bytes >= HTML_BYTES_AT_ONCE or end == len(sizes):
            pages = zip(*(column[start:end].to_pylist() for column in columns))
            yield pa.array(normalize_pages(pages, attributes), _PAGE)
            start, chunk_bytes = end, 0


def first_matches(page: Column, paths: Sequence[str]) -> Column:
    """Return the position marker of each path's first match in document order; null if no match.

    Every XPath call reparses the page, so paths are batched up to Java's expression limits.
    """
    expressions = (f"concat({', '.join(terms)})" for terms in _batch_xpath_terms(paths))
    markers = F.concat(
        *(F.xpath_string(page["xml"], F.lit(expr)) for expr in expressions)
    )
    return F.transform(
        F.split(markers, ";"), lambda marker: F.when(marker != "", marker)
    )


def link_matches(
    page: Column, card_path: str, link_path: str, next_path: str
) -> Column:
    """Return the markers of all cards, their links and the first next-page link in one call."""
    cards = f"({card_path})"
    union = f"{cards}/@{POSITION_ATTRIBUTE} | {cards}/{link_path}/@{CARD_LINK} | ({next_path})[1]/@{NEXT_LINK}"
    return F.coalesce(F.xpath(page["xml"], F.lit(union)), F.array())


def next_href(page: Column, matches: Column) -> Column:
    """Return the ``href`` of the next-page link in ``link_matches``; null if there is none."""
    return href_of(
        page, F.get(F.filter(matches, lambda marker: marker.endswith(NEXT_LINK)), 0)
    )


def card_hrefs(page: Column, matches: Column) -> Column:
    """Return the ``href`` of each card's first link in ``link_matches``, omitting nulls."""

    def first_href(card: Column) -> Column:
        first = _position_field(card, 0) + 1
        last = _position_field(card, 1)
        links = F.filter(matches, lambda marker: marker.endswith(CARD_LINK))
        card_links = F.filter(
            links, lambda link: _position_field(link, 0).between(first, last)
        )
        return href_of(page, F.get(card_links, 0))

    cards = F.filter(
        matches,
        lambda marker: ~marker.endswith(CARD_LINK) & ~marker.endswith(NEXT_LINK),
    )
    return F.array_compact(F.transform(cards, first_href))


def first_attribute(page: Column, path: str, attribute: str) -> Column:
    """Return an attribute of the first match; null if nothing matches or the attribute is absent."""
    return F.get(F.xpath(page["xml"], F.lit(f"({path})[1]/@{attribute.lower()}")), 0)


def text_of(page: Column, marker: Column) -> Column:
    """Return all text inside the element at ``marker``; null if there is no element."""
    return page["text"].substr(_position_field(marker, 2), _position_field(marker, 3))


def href_of(page: Column, marker: Column) -> Column:
    """Return the ``href`` of the element at ``marker``; null if either is missing."""
    return F.get(page["hrefs"], _position_field(marker, 0))


def _referenced_attributes(paths: Iterable[str]) -> set[str] | None:
    """Return the attributes referenced by ``paths``, or None if any uses an attribute wildcard."""
    syntax = " ".join(_QUOTED.sub("", path) for path in paths)
    names = set(_ATTRIBUTE_TEST.findall(syntax.lower()))
    wildcards = {name for name in names if name.endswith(("*", "("))}
    if invalid_names := [
        name for name in names - wildcards if not XML_NAME.fullmatch(name)
    ]:
        raise ValueError(
            f"selectors cannot test the attributes {', '.join(sorted(invalid_names))}"
        )
    return None if wildcards else names


def _may_test_text(path: str) -> bool:
    """Return False only if all predicates provably test attributes, positions or direct text."""
    syntax = _ATTRIBUTE_TEST.sub("0", _QUOTED.sub("0", path))
    predicates = re.findall(r"\[([^\]]*)", syntax)
    return bool(re.search(r"\bid\s*\(", syntax)) or any(
        _NO_ELEMENT.sub("", p) for p in predicates
    )


def _position_field(marker: Column, index: int) -> Column:
    return F.substring_index(F.substring_index(marker, " ", index + 1), " ", -1).cast(
        "int"
    )


def _batch_xpath_terms(paths: Sequence[str]) -> Iterator[list[str]]:
    terms = []
    for path in paths:
        term = (
            f"string(({path})/@{POSITION_ATTRIBUTE}), ';'"
            if "|" in path
            else f"{path}/@{POSITION_ATTRIBUTE}, ';'"
        )
        syntax = _QUOTED.sub("", " ".join([*terms, term]))
        group_count = len(re.findall(r"(?<![\w-])\(", syntax))
        if terms and (
            len(_OPERATOR.findall(syntax)) > _MAX_OPERATORS or group_count > _MAX_GROUPS
        ):
            yield terms
            terms = []
        terms.append(term)
    yield terms
