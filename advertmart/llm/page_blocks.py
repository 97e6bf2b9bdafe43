"""Extract a page's leaf text blocks in document order and compute features to classify them."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

from advertmart.functions.html_tree import (
    BLOCKS,
    HEADINGS,
    TABLE_PARTS,
    Element,
    make_page_parser,
    tag_names,
)
from advertmart.llm.page_cues import ADVERT, CONTENT, NameSignals, read_naming

_BLOCK_LEVEL_TAGS = BLOCKS | TABLE_PARTS | tag_names("body legend search")
_NON_CONTENT_TAGS = tag_names(
    "audio button canvas head iframe noembed noframes noscript object script select style svg "
    "textarea title video"
)

# An inline advert always forms its own block; these page parts only do so between other blocks.
_PARTS_IN_ANY_ELEMENT = {"notice", "menu", "sidebar"}
_TEXT_LEVEL_TAGS = HEADINGS | tag_names("blockquote dd dt figcaption li p pre td th")

_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]{2,}|[^\S\x1c-\x20]")
_LENGTH_BIN_EDGES = (12, 30, 60, 120, 250)
_RATIO_BIN_EDGES = (0.01, 0.3, 0.7, 0.99)
# An element is a page wrapper if it exceeds this share of the text and holds the headline or content.
_WRAPPER_TEXT_RATIO = 0.5


@dataclass(eq=False, slots=True)
class Region:
    """A block-level element. ``tags`` holds its tag name and those of its ancestors.

    ``length`` is its text length, of which ``linked`` is in links and ``direct`` in its own paragraphs.
    ``hinted`` is the nearest region with a ``hint``, either this one or an ancestor.
    """

    name: str
    cue: str | None
    hint: str | None
    parent: "Region | None"
    tags: frozenset[str]
    length: int = 0
    linked: float = 0
    direct: int = 0
    blocks: int = 0
    has_headline: bool = False
    has_content: bool = False
    cues: tuple[str, ...] = ()
    hinted: "Region | None" = None


@dataclass(slots=True)
class Block:
    """A maximal run of text uninterrupted by block-level elements."""

    text: str
    link_share: float
    region: Region
    container: Region
    features: list[str] = field(default_factory=list)
    follows_sibling: bool = False


def make_block_reader() -> Callable[[str | None], list[Block]]:
    """Return a function that parses HTML into blocks with features, caching lookups across pages."""
    parse = make_page_parser({"class", "id", "role", "hidden", "style"})
    return partial(_read_blocks, parse, lru_cache(maxsize=4096)(read_naming))


def _read_blocks(
    parse: Callable, read_names: Callable, html: str | None
) -> list[Block]:
    def get_signals(element: Element) -> NameSignals:
        names = (element.attributes.get(key, "") for key in ("class", "id", "role"))
        return read_names(element.name, *names)

    blocks, regions = _leaf_blocks(parse(html or ""), get_signals)
    if blocks:
        _compute_region_stats(blocks, regions)
        _inherit_cues(regions)
        _add_block_features(blocks, regions)
    return blocks


def _leaf_blocks(
    root: Element, get_signals: Callable
) -> tuple[list[Block], list[Region]]:
    """Return the leaf blocks and all regions, with parents ordered before their children."""
    region = Region("html", None, None, None, frozenset())
    blocks, regions = [], [region]
    for text, link_chars, opened_element in _text_runs(root, get_signals):
        if text := _WHITE_SPACE.sub(" ", text).strip(" "):
            fills_region = (
                opened_element is None and region is regions[-1]
            ) or region.name == "p"
            container = region.parent if fills_region else region
            blocks.append(Block(text, link_chars / len(text), region, container))
        if opened_element is None:
            region = region.parent
        else:
            signals = (
                NameSignals()
                if opened_element.name == "body"
                else get_signals(opened_element)
            )
            region = Region(
                opened_element.name,
                *signals,
                region,
                region.tags | {opened_element.name},
            )
            regions.append(region)
    return blocks, regions


def _text_runs(
    root: Element, get_signals: Callable
) -> Iterator[tuple[str, int, Element | None]]:
    """Yield the preceding text, its link character count and the opened element (None on close) at
    each block boundary. Inline adverts are deferred to the end of a run to avoid splitting it.
    """
    stack = [(root, False, False)]
    texts = []
    link_chars = 0
    has_text, deferred_adverts = False, []
    while stack:
        node, in_link, in_text = entry = stack.pop()
        if isinstance(node, str):
            texts.append(node)
            link_chars += len(node) * in_link
            has_text = has_text or not node.isspace()
            continue
        if node and not _is_visible_content(node):
            continue
        is_block = node is None or node.name in _BLOCK_LEVEL_TAGS
        cue = (
            get_signals(node).cue
            if not is_block and node.attributes and node is not root
            else None
        )
        if cue == ADVERT and has_text:
            deferred_adverts.append(entry)
            continue
        if is_block and deferred_adverts:
            stack += (entry, *reversed(deferred_adverts))
            has_text, deferred_adverts = False, []
            continue
        is_standalone = cue in _PARTS_IN_ANY_ELEMENT and not (in_text or has_text)
        if is_block or is_standalone or cue == ADVERT:
            yield "".join(texts), link_chars, node
            texts, link_chars, has_text = [], 0, False
            stack += [(None, False, False)] if node else []
        if node:
            child_context = (
                in_link or node.name == "a",
                in_text or node.name in _TEXT_LEVEL_TAGS,
            )
            children = [" "] if node.name == "br" else node.children
            stack += ((child, *child_context) for child in reversed(children))


def _is_visible_content(element: Element) -> bool:
    attributes = element.attributes
    is_hidden = "hidden" in attributes or _DISPLAY_NONE.search(
        attributes.get("style", "")
    )
    return not is_hidden and element.name not in _NON_CONTENT_TAGS


def _compute_region_stats(blocks: list[Block], regions: list[Region]) -> None:
    """Aggregate text statistics per region. If there is no ``h1``, any ``h2`` counts as a headline."""
    headline_tag = "h1" if any(block.region.name == "h1" for block in blocks) else "h2"
    for block in blocks:
        block.region.length += len(block.text)
        block.region.linked += len(block.text) * block.link_share
        block.region.blocks += 1
        block.region.has_headline |= block.region.name == headline_tag
        for region in {block.region, block.container}:
            region.direct += len(block.text)
    for region in reversed(regions[1:]):
        region.parent.length += region.length
        region.parent.linked += region.linked
        region.parent.blocks += region.blocks
        region.parent.has_headline |= region.has_headline
        region.parent.has_content |= region.has_content or region.cue == CONTENT


def _inherit_cues(regions: list[Region]) -> None:
    """Give each region the distinct cues of its ancestors and itself, ordered nearest last.

    Boilerplate cues other than 'header' are ignored on page wrappers. Comment sections are never
    wrappers, since they can be longer than the article and have their own headings and articles.
    """
    for region in regions[1:]:
        region.cues = region.parent.cues
        region.hinted = region if region.hint else region.parent.hinted
        has_article = (
            region.has_headline or region.has_content
        ) and region.cue != "comments"
        is_page_wrapper = (
            has_article and region.length > _WRAPPER_TEXT_RATIO * regions[0].length
        )
        if region.cue and (region.cue in (CONTENT, "header") or not is_page_wrapper):
            region.cues = (
                *(cue for cue in region.cues if cue != region.cue),
                region.cue,
            )


def _hint_features(region: Region, page: Region) -> list[str]:
    """Cross a region's hint with its structural features, since the name alone may be misleading."""
    confidence, _, part = region.hint.partition(" ")
    structure = (
        "single" if region.blocks == 1 else f"flat={2 * region.direct > region.length}"
    )
    structure += f",links={bisect(_RATIO_BIN_EDGES, region.linked / region.length)}"
    has_article = region.has_headline or region.cue == CONTENT or region.has_content
    scope = f"article={has_article},most={region.length > _WRAPPER_TEXT_RATIO * page.length}"
    features = (
        "any",
        part,
        structure,
        scope,
        f"{part},{structure}",
        f"{structure},{scope}",
    )
    return [f"hint={confidence}:{feature}" for feature in features]


def _add_block_features(blocks: list[Block], regions: list[Region]) -> None:
    """Set block features, crossing text and position features with a zone based on ancestor cues."""
    non_link_chars = Counter()
    for block in blocks:
        if set(block.region.cues) <= {CONTENT}:
            non_link_chars[block.container] += len(block.text) * (1 - block.link_share)
    main_container = max(non_link_chars, key=non_link_chars.get, default=None)
    main_subtree = {main_container}
    for region in regions[1:]:
        if region.parent in main_subtree:
            main_subtree.add(region)
    content_blocks = [block for block in blocks if block.region.cues == (CONTENT,)]
    has_article = any("article" in block.region.tags for block in content_blocks)
    headlines = [block for block in blocks if block.region.name == "h1"]
    headline = min(
        headlines,
        key=lambda b: (b.link_share, CONTENT not in b.region.cues),
        default=None,
    )

    previous_context, is_past_headline = None, False
    for block in blocks:
        cues, tags, hinted_region = (
            block.region.cues,
            block.region.tags,
            block.region.hinted,
        )
        if cues == (CONTENT,):
            zone = (
                "beside_article" if has_article and "article" not in tags else CONTENT
            )
        elif cues:
            zone = "content_header" if set(cues) == {CONTENT, "header"} else "other"
        else:
            zone = "beside_content" if content_blocks else "unmarked"
        is_past_headline |= block is headline
        enclosing_regions = (block.container, block.container.parent)
        base_features = (
            "any",
            f"tag={block.region.name}",
            f"heading={block.region.name in HEADINGS}",
            f"length={bisect(_LENGTH_BIN_EDGES, len(block.text))}",
            f"links={bisect(_RATIO_BIN_EDGES, block.link_share)}",
            f"sentence={block.text[-1] in '.!?。'}",
            f"copyright={'©' in block.text}",
            f"in_fullest={main_container in enclosing_regions}",
            f"under_fullest={block.region in main_subtree}",
            f"past_headline={headline and is_past_headline}",
            f"by_headline={headline and headline.container in enclosing_regions}",
        )
        block.features = [
            *(f"{zone}:{feature}" for feature in base_features),
            *(f"ancestor={name}" for name in sorted(tags)),
            *(f"cue={cue}" for cue in cues),
            *(_hint_features(hinted_region, regions[0]) if hinted_region else ()),
        ]
        block.follows_sibling = previous_context == (
            block.container,
            zone,
            hinted_region,
        )
        previous_context = block.container, zone, hinted_region
