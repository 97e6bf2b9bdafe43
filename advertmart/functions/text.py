"""Missing-value handling, whitespace normalization and tokenization."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder written during extraction when a field is not found.
NOT_FOUND = "N/A"

# Whole-field values treated as missing: the default NA values of pandas' CSV reader.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode's White_Space property, as a regex and as literal characters.
_SPACE = r"\p{IsWhite_Space}"
_SPACE_CHARACTERS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def string_array(values: Sequence[str]) -> Column:
    """Build a constant array from a single JSON literal rather than one literal per value."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def is_missing_marker(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return whether ``text`` exactly matches a missing-value marker; null for null input."""
    is_short = F.octet_length(text) <= max(len(marker.encode()) for marker in markers)
    return is_short & F.array_contains(string_array(markers), text)


def null_if_missing(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    return F.when(~is_missing_marker(text, markers), text)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def tidy_lines(text: Column) -> Column:
    """Collapse whitespace within lines, trim each line and drop empty lines."""
    collapsed = F.regexp_replace(text, rf"[{_SPACE}&&[^\n]]+", " ")
    return F.btrim(F.regexp_replace(collapsed, r" ?\n[ \n]*", "\n"), F.lit(" \n"))


def normalize_text(text: Column) -> Column:
    """Lowercase and trim ``text`` and collapse its whitespace; return null if it is blank."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(text), f"{_SPACE}+", " ")), F.lit("")
    )


def words(text: Column) -> Column:
    """Split ``text`` into lowercase tokens of consecutive Unicode letters and decimal digits."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))
