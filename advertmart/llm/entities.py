"""Finding personal data and credentials in text, with built-in functions alone.

No pattern limits the length of a name or an address. Repetitions are possessive, so that a very
long one takes neither quadratic time nor a deep stack.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.llm.names import (
    FEMALE_NAME,
    MALE_NAME,
    PARTICLES,
    SURNAME,
    TITLES,
    given_names,
)

NAME, INITIAL = "name", "initial"

# Thai, kana, Han and Hangul. No space need part them from an entity in other characters.
_UNSPACED_SCRIPT_CHAR = (
    r"[\x{E01}-\x{E4E}\x{3041}-\x{30FF}\x{3400}-\x{9FFF}\x{AC00}-\x{D7A3}]"
)
_LETTER = rf"[\p{{L}}&&[^{_UNSPACED_SCRIPT_CHAR}]]"
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_CHAR}]]"
_START = f"(?<!{_WORD_CHAR})"
_END = f"(?!{_WORD_CHAR})"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = (
    r"""(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']?"""
)
_CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?>-?\p{Lu}\p{Ll}++)*+"
# The calling codes of one and of two digits. All others have three.
_COUNTRY_CODE = r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_DOMAIN_LABEL = rf"(?>[{_WORD_CHAR}-]++|{_UNSPACED_SCRIPT_CHAR}++)"
_DOMAIN = (
    rf"{_DOMAIN_LABEL}(?>\.(?=[\p{{L}}\p{{N}}]){_DOMAIN_LABEL})++(?<=\p{{L}}{{2}})"
)

# The patterns of a lead that stays and of a value that is replaced. A name ends in its kind.
_ENTITY_PATTERNS = {
    "email": ("(?<![._%+-])[._%+-]*+", rf"[{_WORD_CHAR}._%+-]++@{_DOMAIN}"),
    "unspaced_email": (
        "",
        rf"(?={_UNSPACED_SCRIPT_CHAR})(?<!{_UNSPACED_SCRIPT_CHAR}){_UNSPACED_SCRIPT_CHAR}++@{_DOMAIN}",
    ),
    "cloud_key": ("A[KS]IA", r"[A-Z\d]{16}"),
    "service_key": (
        "AIza|gh[pousr]_|xox[abprs]-|sk_live_|sk-",
        r"(?=[\w-]*[A-Z\d])[\w-]{19,}[A-Za-z\d]",
    ),
    "secret": (
        rf"""{_SECRET_LABEL}(?: ?[:=] ?["']|=| ?[:=] ?(?=[^\s\d]*+\d))""",
        r"""[^\s"',;]{5,}[\p{L}\p{N}]""",
    ),
    "iban": ("", r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"),
    "card": ("", r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})"),
    "ssn": ("", r"\d{3}-\d\d-\d{4}"),
    "ipv4": ("", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ipv6": (
        "",
        rf"{_HEXTET}(?::{_HEXTET}){{7}}"
        rf"|[2f][0-9A-Fa-f]{{3}}:(?:{_HEXTET}:){{0,5}}(?::{_HEXTET}){{1,6}}",
    ),
    "north_american_phone": (
        r"(?:\+?1[ .-]|\+1)?",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|(?:\([2-9]\d\d\)|[2-9]\d\d) [2-9]\d\d \d{4}",
    ),
    "international_phone": (
        rf"\+{_COUNTRY_CODE}[ .-]?",
        r"\(?\d(?:\)?[ .-]?\d){6,12}(?!\.\d)",
    ),
    "national_phone": ("0", r"[1-9](?:\d{1,3}[ -]\d{3,4}[ -]?\d{3,4}|(?:[ .]\d\d){4})"),
}

_TITLE = (
    rf"(?:{'|'.join(title for titles in TITLES.values() for title in titles)})\b\.?"
)
_GIVEN_NAME = "|".join(given_names(FEMALE_NAME) + given_names(MALE_NAME))
_ADDITIONAL_NAME = (
    rf" (?>\p{{Lu}}\. ?)*+(?>(?:{'|'.join(PARTICLES)}) )*+(?!{_TITLE}){_CAPITALISED}"
)
_PERSON = (
    rf"(?=\p{{Lu}})(?:{_TITLE}(?> {_TITLE})*+|(?=\p{{L}}++{_ADDITIONAL_NAME})(?:{_GIVEN_NAME}))"
    rf"(?>{_ADDITIONAL_NAME}{_END})++"
)
_STRUCTURED_ENTITY = "|".join(
    f"(?:{lead})(?:{value})" for lead, value in _ENTITY_PATTERNS.values()
)

MENTION = rf"{_START}(?=\S)(?:{_STRUCTURED_ENTITY}|{_PERSON}){_END}"
NAME_WORD = f"{_START}{_CAPITALISED}{_END}"

# Kinds whose spellings differ in separators, and kinds whose spellings differ in case.
GROUPED_KINDS = ("phone", "card", "ssn", "iban")
CASELESS_KINDS = ("email", "ipv6")
SEPARATOR = "[^0-9A-Z]"


def explode_mention_parts(mentions: DataFrame) -> DataFrame:
    """Replace each ``mention``, a match of ``MENTION``, by the parts that spell it out.

    A part has its ``place``, a ``lead`` that stays, a ``value`` and a ``kind``. A person has one
    for each word, with the ``role`` that the mention suggests for it, if any. The kind is null for
    card and account numbers whose check digits are wrong.
    """
    mention = F.col("mention")
    shaped = F.when(F.lit(False), _part_struct("", "", ""))
    for shape, (lead, value) in _ENTITY_PATTERNS.items():
        whole = rf"\A({lead})({value})\z"
        lead, value = (F.regexp_extract(mention, whole, group) for group in (1, 2))
        kind = F.lit(shape.rpartition("_")[2])
        if shape == "card":
            kind = F.when(
                luhn_remainder(F.regexp_replace(mention, SEPARATOR, "")) == 0, kind
            )
        elif shape == "iban":
            kind = F.when(
                iban_remainder(F.regexp_replace(mention, SEPARATOR, "")) == 1, kind
            )
        shaped = shaped.when(mention.rlike(whole), _part_struct(lead, value, kind))
    is_person = mention.rlike(rf"\A{_PERSON}\z")
    parts = F.when(is_person, _name_parts(mention)).otherwise(F.array(shaped))
    numbered = mentions.select("*", F.posexplode(parts).alias("place", "part"))
    return numbered.select(*mentions.drop("mention").columns, "place", "part.*")


def canonicalize(kind: Column, value: Column) -> Column:
    """The form that all spellings of one entity share."""
    return (
        F.when(kind.isin(*GROUPED_KINDS), F.regexp_replace(value, SEPARATOR, ""))
        .when(kind.isin(*CASELESS_KINDS), F.lower(value))
        .otherwise(value)
    )


def split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def luhn_remainder(digits: Column) -> Column:
    """0 for a card number with the right check digit."""

    def worth(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 1, doubled).otherwise(digit).cast("int")

    worths = F.transform(split_characters(F.reverse(digits)), worth)
    return F.aggregate(worths, F.lit(0), lambda total, one: total + one) % 10


def iban_remainder(account: Column) -> Column:
    """1 for an IBAN with the right check digits."""

    def append(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    country_last = F.regexp_replace(account, "^(.{4})(.*)", "$2$1")
    return F.aggregate(split_characters(country_last), F.lit(0), append)


def _part_struct(*fields: Column | str, role: Column | None = None) -> Column:
    named = zip((*fields, role), ("lead", "value", "kind", "role"))
    return F.struct(*(F.lit(field).cast("string").alias(name) for field, name in named))


def _name_parts(person: Column) -> Column:
    """Each part takes the titles, particles and spaces before its word as its lead."""
    lead = rf"(?>(?:{_TITLE}|{'|'.join(PARTICLES)})? )*+"

    def part(piece: Column) -> Column:
        before, word = (
            F.regexp_extract(piece, f"({lead})([^!]+)", group) for group in (1, 2)
        )
        role = F.when(F.lit(False), SURNAME)
        for gender in (FEMALE_NAME, MALE_NAME):
            role = role.when(word.isin(given_names(gender)), gender)
        role = role.when(piece.endswith("!"), SURNAME)
        for gender in (FEMALE_NAME, MALE_NAME):
            role = role.when(
                before.rlike(rf"\b(?:{'|'.join(TITLES[gender])})\b"), gender
            )
        return _part_struct(
            before, word, F.when(word.endswith("."), INITIAL).otherwise(NAME), role=role
        )

    # A mark on the last word saves each word from counting the others.
    marked = F.concat(person, F.lit("!"))
    return F.transform(
        F.regexp_extract_all(marked, F.lit(rf"{lead}[^ .]+\.?"), 0), part
    )
