"""Parse an HTML page into an element tree, recovering from common errors as a browser would."""

import re
from collections import Counter
from collections.abc import Callable, Collection, Container
from functools import lru_cache, partial
from html import unescape
from html.entities import html5
from typing import NamedTuple


def tag_names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard's parsing rules.
HEADINGS = tag_names("h1 h2 h3 h4 h5 h6")
TABLE_PARTS = tag_names("caption colgroup tbody td tfoot th thead tr")
BLOCKS = HEADINGS | tag_names(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul xmp"
)
_VOID_TAGS = tag_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_names("iframe noembed noframes style textarea title xmp")
_HEAD_TAGS = tag_names("base link meta noscript script style template title")
_FORMATTING_TAGS = tag_names("a b big code em font i nobr s small strike strong tt u")
_TABLE_STRUCTURE_TAGS = tag_names("colgroup table tbody tfoot thead tr")
_TABLE_CHILD_TAGS = TABLE_PARTS | tag_names("col script style template")
_SCOPE_TAGS = tag_names("applet caption html marquee object table td th")
_SPECIAL_TAGS = (
    BLOCKS | _SCOPE_TAGS | TABLE_PARTS | tag_names("body button head select")
)
_LIST_SCOPE = _SPECIAL_TAGS - tag_names("address div p")

# For each start tag: the open elements it implicitly closes, and the scope boundaries that stop it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _LIST_SCOPE),
    "option": ({"option"}, _SPECIAL_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
    "table": ({"table"}, _SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (tag_names("dd dt"), _LIST_SCOPE)),
}
# Elements in which a row or cell may start; other table parts are direct children of the table.
_TABLE_PARENTS = {
    "tr": tag_names("table tbody tfoot thead"),
    **dict.fromkeys(("td", "th"), tag_names("table tbody tfoot thead tr")),
}
# Scope boundaries for each end tag; unlisted end tags stop at any special element.
_END_TAG_SCOPE = {
    **dict.fromkeys(_SPECIAL_TAGS, _SCOPE_TAGS),
    **dict.fromkeys(TABLE_PARTS | {"table"}, {"table"}),
    "li": _SCOPE_TAGS | tag_names("ol ul"),
    "p": _SCOPE_TAGS | {"button"},
}

_REST_OF_TAG = r"""(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?|[^\s>]*))*+>"""
# Inside an HTML comment in a script, '<script' escapes the next '</script'.
_SCRIPT_TEXT = r"""(?:[^<]+
    | <!(?=--) (?: <script[\s/>] (?:(?!-->|</script[\s/>]).)*+ <? | (?!-->|</script[\s/>]). )*+
    | <(?!/script[\s/>]) )*+"""
_TEXT_AND_TAG = re.compile(
    rf"""((?:[^<]+|<(?![a-z!?]|/.))*+)
    (?: (<(?:(script)|({"|".join(sorted(_RAW_TEXT_TAGS))}))(?=[\s/>]){_REST_OF_TAG}
          | </?[a-z]{_REST_OF_TAG})
        ((?(3){_SCRIPT_TEXT}|(?(4)(?:[^<]+|<(?!/\4[\s/>]))*+)))    # content that is only text
      | <!--(?:-?>|.*?(?:--!?>|\Z))           # a comment
      | <[!?/][^>]*>? | .*                    # a doctype or the like, or a tag that is cut off
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_PARTS = re.compile(r"<(/?)([^\s/>]+)(.*)>", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]++(?:;|(?!=))))", re.ASCII)
_LONG_NUMBER = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

# Error recovery can take quadratic time, so each page gets a base step budget plus a per-character
# allowance. Inspecting an open element costs one step and copying one costs many.
_STEPS_PER_CHARACTER = _STEPS_PER_COPY = 50
_BASE_STEP_BUDGET = 2_000_000


class PageTooComplexError(ValueError):
    """Raised when error recovery would need excessive time or memory for the page's size."""


class Tag(NamedTuple):
    name: str
    attributes: dict[str, str]
    is_end: bool = False
    closes_itself: bool = False


class Element:
    """An HTML element. ``children`` holds elements and text; ``attributes`` may be shared."""

    __slots__ = ("name", "attributes", "children")

    def __init__(self, name: str, attributes: dict[str, str]):
        self.name = name
        self.attributes = attributes
        self.children = []


def make_page_parser(
    attributes: Container[str] | None = None,
) -> Callable[[str], Element]:
    """Build a parser that returns a page's root element, keeping only ``attributes`` if given."""
    return partial(_parse, lru_cache(maxsize=4096)(partial(_parse_tag, attributes)))


def _parse(read_tag: Callable[[str], Tag], html: str) -> Element:
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    # Python refuses to parse very long integers. Eight digits already exceed the Unicode range.
    html = _LONG_NUMBER.sub(r"&#\1", html.replace("\0", ""))
    builder = _TreeBuilder(_BASE_STEP_BUDGET + _STEPS_PER_CHARACTER * len(html))
    template_depth = 0
    for text, raw_tag, _, _, content in _TEXT_AND_TAG.findall(html):
        if text and not template_depth:
            builder.add_flow_text(unescape(text))
        if not raw_tag:
            continue
        tag = read_tag(raw_tag)
        if not template_depth:
            builder.end_tag(tag.name) if tag.is_end else builder.start_tag(tag)
            if content:
                builder.add_text(
                    unescape(content) if tag.name in ("textarea", "title") else content
                )
        if tag.name == "template":
            template_depth = max(template_depth + (-1 if tag.is_end else 1), 0)
    return builder.frame["html"]


def _parse_tag(wanted: Container[str] | None, source: str) -> Tag:
    """Parse a tag, lowercasing names and keeping the first of any duplicate attributes."""
    slash, name, rest = _TAG_PARTS.fullmatch(source).groups()
    attributes = {}
    for key, *value_groups in _ATTRIBUTE.findall(rest):
        if wanted is None or key.lower() in wanted:
            attributes.setdefault(
                key.lower(),
                _ENTITY.sub(_decode_attribute_entity, "".join(value_groups)),
            )
    return Tag(name.lower(), attributes, bool(slash), rest.endswith("/"))


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity. Names must match in full, so that '?a=1&region=2' keeps its '&reg'."""
    return html5.get(entity[1], entity[0]) if entity[1] else unescape(entity[0])


class _TreeBuilder:
    """Builds the tree, tracking the ``stack`` of open elements and implicitly closed formatting."""

    def __init__(self, step_budget: int):
        self.steps_left = step_budget
        self.frame = {name: Element(name, {}) for name in ("html", "head", "body")}
        root, head, body = self.frame.values()
        root.children += head, body
        self.stack = [root, head]
        self.open_counts = Counter(html=1, head=1)
        self.interrupted, self.in_body = [], False

    def spend(self, steps: int) -> None:
        self.steps_left -= steps
        if self.steps_left < 0:
            raise PageTooComplexError

    def start_tag(self, tag: Tag) -> None:
        name, open_counts = tag.name, self.open_counts
        if name in self.frame:
            self.frame[name].attributes = tag.attributes | self.frame[name].attributes
        if not self.in_body and name not in _HEAD_TAGS and name not in ("html", "head"):
            self.close_to(1)
            self.push(self.frame["body"])
            self.in_body = True
        if name in self.frame or (name in TABLE_PARTS and not open_counts["table"]):
            return
        if name == "a":
            self.end_tag("a")
        elif name in _IMPLIED_END_TAGS:
            self.close_nearest(*_IMPLIED_END_TAGS[name])
        if name in BLOCKS:
            if open_counts["p"]:
                self.close_nearest(("p",), _END_TAG_SCOPE["p"])
            if name in HEADINGS and self.stack[-1].name in HEADINGS:
                self.close_to(-1)
        elif name in TABLE_PARTS:
            self.make_room_in_table(name)
        elif self.interrupted and name not in _HEAD_TAGS:
            self.resume_formatting()
        self.open(tag)
        is_foreign = open_counts["svg"] or open_counts["math"]
        if (
            name in _VOID_TAGS
            or name == "template"
            or (tag.closes_itself and is_foreign)
        ):
            self.close_to(-1)

    def end_tag(self, name: str) -> None:
        if name in _FORMATTING_TAGS:
            self.end_formatting(name)
        elif name not in self.frame:
            matching_names = HEADINGS if name in HEADINGS else (name,)
            was_open = self.close_nearest(
                matching_names, _END_TAG_SCOPE.get(name, _SPECIAL_TAGS)
            )
            if not was_open and name in ("br", "p") and self.in_body:
                self.insert(Element(name, {}), fits_table=False)

    def end_formatting(self, name: str) -> None:
        """Close a formatting element, moving open blocks out of it and giving each a copy of it."""
        self.spend(len(self.interrupted))
        for element in self.interrupted:
            if element.name == name:
                self.interrupted.remove(element)
                return
        if not (depth := self.depth_of((name,), _SCOPE_TAGS)):
            return
        formatting_element, *open_descendants = self.stack[depth:]
        self.close_to(depth + 1)
        for element in open_descendants:
            if element.name in _SPECIAL_TAGS:
                self.stack[-1].children.pop()
                self.close_nearest((name,), _SCOPE_TAGS)
                self.resume_formatting()
                self.open(element)
                self.open_copy(formatting_element).children = element.children
            else:
                self.push(element)
        self.close_nearest((name,), _SCOPE_TAGS)

    def add_flow_text(self, text: str) -> None:
        if not self.in_body or self.stack[-1].name in _TABLE_STRUCTURE_TAGS:
            if not text.strip(" \t\n\f"):
                if self.in_body:
                    self.insert(text, fits_table=True)
                return
            self.start_tag(Tag("body", {}))
        if self.interrupted:
            self.resume_formatting()
        self.add_text(text)

    def add_text(self, text: str) -> None:
        parent = self.stack[-1]
        if not parent.children and parent.name in ("pre", "textarea"):
            text = text.removeprefix("\n")
        self.insert(text, fits_table=False)

    def make_room_in_table(self, name: str) -> None:
        """Close the previous cell or row, and open any implied ``tbody`` and ``tr``."""
        self.close_to(self.depth_of(_TABLE_PARENTS.get(name, ("table",)), ()) + 1)
        self.interrupted.clear()
        if name in _TABLE_PARENTS and self.stack[-1].name == "table":
            self.open(Tag("tbody", {}))
        if name in ("td", "th") and self.stack[-1].name != "tr":
            self.open(Tag("tr", {}))

    def resume_formatting(self) -> None:
        """Reopen implicitly closed formatting elements, as in '<p><b>bold<p>still bold'.

        As in the HTML standard, at most three identical elements are reopened.
        """
        counts, to_reopen = Counter(), []
        for element in self.interrupted:
            counts[key := (element.name, frozenset(element.attributes.items()))] += 1
            if counts[key] <= 3:
                to_reopen.append(element)
        self.interrupted.clear()
        for element in reversed(to_reopen):
            self.open_copy(element)

    def open_copy(self, element: Element) -> Element:
        self.spend(
            _STEPS_PER_COPY
            + sum(len(k) + len(v) for k, v in element.attributes.items())
        )
        return self.open(element)

    def open(self, prototype: Tag | Element) -> Element:
        element = Element(prototype.name, prototype.attributes)
        self.insert(element, prototype.name in _TABLE_CHILD_TAGS)
        self.push(element)
        return element

    def insert(self, child: Element | str, fits_table: bool) -> None:
        """Append a child, moving misplaced table content before the table (foster parenting)."""
        if fits_table or self.stack[-1].name not in _TABLE_STRUCTURE_TAGS:
            self.stack[-1].children.append(child)
        else:
            self.stack[self.depth_of(("table",), ()) - 1].children.insert(-1, child)

    def push(self, element: Element) -> None:
        self.stack.append(element)
        self.open_counts[element.name] += 1

    def close_to(self, depth: int) -> None:
        for element in self.stack[depth:]:
            self.open_counts[element.name] -= 1
        del self.stack[depth:]

    def depth_of(self, names: Collection[str], scope: Container[str]) -> int:
        """Return the depth of the innermost open element in ``names`` within ``scope``, or 0."""
        if any(map(self.open_counts.get, names)):
            for depth in range(len(self.stack) - 1, 0, -1):
                if (name := self.stack[depth].name) in names or name in scope:
                    self.spend(len(self.stack) - depth)
                    return depth if name in names else 0
        return 0

    def close_nearest(self, names: Collection[str], scope: Container[str]) -> bool:
        if depth := self.depth_of(names, scope):
            self.interrupted += (
                e for e in self.stack[:depth:-1] if e.name in _FORMATTING_TAGS
            )
            if (name := self.stack[depth].name) in _SCOPE_TAGS or name in TABLE_PARTS:
                self.interrupted.clear()
            self.close_to(depth)
        return bool(depth)
