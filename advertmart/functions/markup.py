"""Normalize HTML pages to well-formed XML, which Spark's XPath functions require."""

import logging
import re
from collections.abc import Callable, Collection, Iterable
from functools import lru_cache
from xml.sax.saxutils import escape, quoteattr

from advertmart.functions.html_tree import HEADINGS, Element, PageTooComplexError, make_page_parser, tag_names

log = logging.getLogger(__name__)

# Text extraction modes: all text, or visible text with line breaks and no scripts or styles.
RAW, VISIBLE = "raw", "visible"

# Reasons a page could not be parsed.
EMPTY, TOO_DEEP, TOO_TANGLED = "empty", "too_deep", "too_tangled"

# An attribute added to every element. It holds four numbers: the element's index in document order,
# its last descendant's index, and the start and length of its span in the page text. It cannot
# collide with the page's own attribute names, which are all lowercase.
POSITION_ATTRIBUTE = "At"

# Links get two more attributes, each holding the element index and the attribute's name. A single
# XPath union can then select both link types and other elements, and still distinguish the results.
CARD_LINK, NEXT_LINK = "Card", "Next"

# Elements that start and end a line of visible text.
_LINE_BREAK_TAGS = HEADINGS | tag_names(
    "article br dd div dl dt footer header hr li ol p section table tr ul"
)

# Names accepted by Java's XML parser. Other elements are renamed and other attributes are dropped.
XML_NAME = re.compile(r"(?!xmlns\Z)[a-z_ß-öø-ÿ][a-z0-9_.ß-öø-ÿ-]{0,999}")
_FALLBACK_TAG_NAME = "Other"
_INVALID_XML_CHARS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\U0000fffe\U0000ffff]")


def normalize_pages(
    pages: Iterable[tuple[str | None, str, int | None]], attributes: Collection[str] | None = None
) -> list[dict]:
    """Convert each (html, text mode, depth limit) to annotated ``xml``, ``text`` and ``hrefs``.

    ``hrefs`` has one entry per element. If ``attributes`` is given, unlisted attributes other than
    ``href`` are dropped. A page that is empty, nested deeper than its limit or too complex to
    repair gets a ``fault`` instead.
    """
    parse = make_page_parser(None if attributes is None else {*attributes, "href"})
    format_tag = lru_cache(maxsize=4096)(_xml_tag)

    def normalize(html: str | None, mode: str, max_depth: int | None) -> dict:
        if not html:
            return _error_result(EMPTY)
        try:
            return _normalize_page(parse(html), mode == VISIBLE, max_depth, format_tag)
        except PageTooComplexError:
            return _error_result(TOO_TANGLED)

    return [normalize(*page) for page in pages]


def _error_result(reason: str) -> dict:
    if reason != EMPTY:
        log.warning("A page is %s to be read; the query unreadable_pages lists it", reason)
    return {"xml": None, "text": "", "hrefs": [], "fault": reason}


def _xml_tag(name: str, *attributes: tuple[str, str]) -> tuple[str, str]:
    serialized = (f" {key}={quoteattr(value)}" for key, value in attributes if XML_NAME.fullmatch(key))
    return name if XML_NAME.fullmatch(name) else _FALLBACK_TAG_NAME, "".join(serialized)


def _normalize_page(
    root: Element, visible_only: bool, max_depth: int | None, format_tag: Callable[..., tuple[str, str]]
) -> dict:
    """Serialize an element tree to XML, collecting its text and hrefs.

    Each start tag is a placeholder until its element ends, when its position attribute is known.
    """
    xml, texts, hrefs, text_length = [], [], [], 0
    stack, skip_text, depth = [root], False, 0
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            xml.append(escape(node))
            text = "" if skip_text else node.replace("\n", " ") if visible_only else node
        elif isinstance(node, Element):
            if depth == max_depth:
                return _error_result(TOO_DEEP)
            depth += 1
            text = "\n" if visible_only and node.name in _LINE_BREAK_TAGS else ""
            skip_text = visible_only and node.name in ("script", "style")
            stack += (node, text, len(xml), len(hrefs), text_length), *reversed(node.children)
            xml.append("")
            hrefs.append(node.attributes.get("href"))
        else:
            element, text, start_tag_slot, index, offset = node
            length, skip_text, depth = text_length + len(text) - offset, False, depth - 1
            marker_attrs = f'{POSITION_ATTRIBUTE}="{index} {len(hrefs) - 1} {offset + 1} {length}"'
            if element.name == "a" or "href" in element.attributes:
                marker_attrs += f' {CARD_LINK}="{index} {CARD_LINK}" {NEXT_LINK}="{index} {NEXT_LINK}"'
            name, attributes = format_tag(element.name, *element.attributes.items())
            xml[start_tag_slot] = f"<{name} {marker_attrs}{attributes}>"
            xml.append(f"</{name}>")
        texts.append(text)
        text_length += len(text)
    well_formed_xml = _INVALID_XML_CHARS.sub("\N{REPLACEMENT CHARACTER}", "".join(xml))
    return {"xml": well_formed_xml, "text": "".join(texts), "hrefs": hrefs, "fault": None}
