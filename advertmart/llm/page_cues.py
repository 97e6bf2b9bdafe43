"""Infer which part of a page an element represents from its tag, classes, id and role."""

import re
from typing import NamedTuple

ADVERT, CONTENT = "advert", "content"

# Maps each page part to its (unambiguous, ambiguous) keywords.
_PART_KEYWORDS = {
    "comments": (
        "comment comments disqus replies respond",
        "discussion feedback reply responses",
    ),
    ADVERT: (
        "ad ads adsbygoogle advert advertisement adverts promo promoted sponsored",
        "sponsor",
    ),
    "notice": (
        "alert banner consent cookie cookies dialog gdpr modal notice paywall popup",
        "",
    ),
    "menu": (
        "breadcrumb breadcrumbs menu nav navbar navigation pagination",
        "share social tags",
    ),
    "form": ("form login newsletter signup subscribe", "search"),
    "sidebar": (
        "aside complementary sidebar widget",
        "popular rail recommended related side",
    ),
    "footer": ("colophon contentinfo copyright footer", "bottom foot legal"),
    "header": ("header masthead topbar", ""),
}
_PART_BY_KEYWORD = {
    word: part
    for part, keyword_groups in _PART_KEYWORDS.items()
    for word in " ".join(keyword_groups).split()
}
_UNAMBIGUOUS_KEYWORDS = {
    word for unambiguous, _ in _PART_KEYWORDS.values() for word in unambiguous.split()
}
_CONTENT_KEYWORDS = set("article content entry main post story".split())
# Stop words that do not affect which page part a name refers to.
_FILLERS = _CONTENT_KEYWORDS | set(
    "area bar block body box container inner item left links list outer page posts primary right "
    "section site slot text top unit wrap wrapper".split()
)
# Words that indicate a modifier class, which describes an element rather than identifying it.
_QUALIFIERS = set(
    "border category closed free has is margin no open padding tag with".split()
)

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class NameSignals(NamedTuple):
    """A strong ``cue`` from a name like 'site-footer' and a weak ``hint`` from one like 'has-footer'.

    Hints have the format '<confidence> <part>', where confidence is 'likely', 'doubtful' or 'distant'.
    """

    cue: str | None = None
    hint: str | None = None


def read_naming(*attributes: str) -> NameSignals:
    cues, hints = set(), set()
    for name in " ".join(attributes).split():
        words = {word.lower() for word in _WORD.findall(name)}
        parts = {_PART_BY_KEYWORD[word] for word in words if word in _PART_BY_KEYWORD}
        is_unambiguous = words & _UNAMBIGUOUS_KEYWORDS and not words & _QUALIFIERS
        is_full_match = all(
            word in _PART_BY_KEYWORD or word in _FILLERS for word in words
        )
        if is_unambiguous and is_full_match:
            cues |= parts
        elif parts:
            is_likely = is_unambiguous or (is_full_match and words & _FILLERS)
            confidence = (
                "likely" if is_likely else "doubtful" if is_full_match else "distant"
            )
            hints |= {f"{confidence} {part}" for part in parts}
        elif words & _CONTENT_KEYWORDS:
            cues.add(CONTENT)
    cue = next((part for part in (*_PART_KEYWORDS, CONTENT) if part in cues), None)
    return NameSignals(cue, max(hints, default=None))
