"""Represent an entity's format as an array of slots, to sample, count and enumerate its values.

A slot is a range of ``size`` consecutive code points or numbers, starting at ``first``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from advertmart.llm.entities import split_characters, iban_remainder, luhn_remainder

# Inclusive bounds of a letter range for each script, followed by the uppercase bounds, if any.
_LETTER_RANGES = {
    "Cyrillic": "аяАЯ",
    "Greek": "αρΑΡ",
    "Armenian": "աֆԱՖ",
    "Hebrew": "את",
    "Arabic": "اغ",
    "Devanagari": "कह",
    "Bengali": "কন",
    "Thai": "กฮ",
    "Georgian": "აჰ",
    "Hiragana": "あん",
    "Katakana": "アン",
    "Han": "一龥",
    "Hangul": "가힣",
}
_LATIN_LETTER_RANGES = "azAZ"
# Start positions of a phone number's area code and exchange. These digits avoid 0, 1 and 9.
_GROUP_STARTS = (0, 3)


def build_format_slots(kind: Column, value: Column, num_widenings: Column) -> Column:
    """Build the slots for a canonical ``value``, widened once for each exhausted format.

    Preserves an email's top-level domain, a card's network prefix and an IBAN's country code.
    """
    widened = F.concat(value, F.repeat(F.lit("0"), num_widenings))
    email_prefix = F.concat(
        F.repeat(F.lit("0"), num_widenings), F.regexp_extract(value, r"(?s).*\.", 0)
    )
    tld_slots = _literal_slots(F.substring_index(value, ".", -1))
    prefix_slots = _literal_slots(widened.substr(1, 2))

    def restrict_leading_digit(slot: Column, position: Column) -> Column:
        return F.when(position.isin(*_GROUP_STARTS), _range_slot("28")).otherwise(slot)

    return (
        F.when(
            kind == "email", F.concat(_character_class_slots(email_prefix), tld_slots)
        )
        .when(
            kind == "card",
            F.concat(prefix_slots, _character_class_slots(F.substr(widened, F.lit(4)))),
        )
        .when(
            kind == "iban",
            F.concat(prefix_slots, _character_class_slots(F.substr(widened, F.lit(5)))),
        )
        .when(kind == "ipv4", _ipv4_slots(value, num_widenings))
        .when(
            kind == "ipv6",
            _character_class_slots(
                F.concat(value, F.repeat(F.lit(":a"), num_widenings))
            ),
        )
        .when(
            kind.isin("phone", "ssn"),
            F.transform(_character_class_slots(widened), restrict_leading_digit),
        )
        .otherwise(_character_class_slots(widened))
    )


def format_capacity(slots: Column) -> Column:
    """Return the number of distinct values in a format, as a double."""
    return F.aggregate(slots, F.lit(1.0), lambda product, slot: product * slot["size"])


def generate_value(
    slots: Column, choose_offset: Callable[[Column, Column], Column]
) -> Column:
    """Generate a value by rendering each slot at ``choose_offset(size, position)``."""
    parts = F.transform(
        slots,
        lambda slot, position: render_slot(slot, choose_offset(slot["size"], position)),
    )
    return F.array_join(parts, "")


def value_at_index(slots: Column, index: Column) -> Column:
    """Return the format's value at ``index``.

    Any ``format_capacity`` consecutive indices yield each value exactly once.
    """

    def append_slot(acc: Column, slot: Column) -> Column:
        quotient = F.call_function("div", acc["rest"], slot["size"].cast("bigint"))
        text = F.concat(acc["text"], render_slot(slot, acc["rest"] % slot["size"]))
        return F.struct(quotient.alias("rest"), text.alias("text"))

    initial = F.struct(index.cast("bigint").alias("rest"), F.lit("").alias("text"))
    return F.aggregate(slots, initial, append_slot)["text"]


def with_check_digits(kind: Column, value: Column) -> Column:
    """Add check digits to a generated card number or IBAN, since format slots omit them."""
    luhn_digit = (10 - luhn_remainder(F.concat(value, F.lit("0")))) % 10
    country = value.substr(1, 2)
    account = F.substr(value, F.lit(3))
    checksum = 98 - iban_remainder(F.concat(country, F.lit("00"), account))
    return (
        F.when(kind == "card", F.concat(value, luhn_digit.cast("string")))
        .when(
            kind == "iban",
            F.concat(country, F.lpad(checksum.cast("string"), 2, "0"), account),
        )
        .otherwise(value)
    )


def slot_of(character: Column) -> Column:
    """Return a character's slot: any digit, any letter of its script and case, or a literal."""
    is_uppercase = character.rlike(r"\p{Lu}")

    def letter_slot(bounds: str) -> Column:
        return F.when(is_uppercase, _range_slot(bounds[-2:])).otherwise(
            _range_slot(bounds[:2])
        )

    slot = (
        F.when(character.rlike(r"\p{N}"), _range_slot("09"))
        .when(~character.rlike(r"\p{L}"), _slot(F.ascii(character), 1))
        .when(character <= "z", letter_slot(_LATIN_LETTER_RANGES))
    )
    for script, bounds in _LETTER_RANGES.items():
        slot = slot.when(character.rlike(rf"\p{{Is{script}}}"), letter_slot(bounds))
    return slot.otherwise(letter_slot(_LATIN_LETTER_RANGES))


def render_slot(slot: Column, offset: Column) -> Column:
    code = slot["first"] + offset
    character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(slot["is_number"], code.cast("string")).otherwise(character)


def _slot(first: Column | int, size: Column | int, is_number: bool = False) -> Column:
    fields = {"first": first, "size": size, "is_number": is_number}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _range_slot(bounds: str) -> Column:
    first, last = map(ord, bounds)
    return F.expr(
        f"struct({first} AS first, {last - first + 1} AS size, FALSE AS is_number)"
    )


def _literal_slots(text: Column) -> Column:
    return F.transform(
        split_characters(text), lambda character: _slot(F.ascii(character), 1)
    )


def _character_class_slots(value: Column) -> Column:
    """Apply ``slot_of`` to each character, but restrict hexadecimal values to hex digits."""

    def hex_slot(character: Column) -> Column:
        candidates = (
            F.when(character.between(*bounds), _range_slot(bounds))
            for bounds in ("09", "af", "AF")
        )
        return F.coalesce(*candidates, _slot(F.ascii(character), 1))

    characters = split_characters(value)
    hex_slots = F.when(
        value.rlike(r"\A[0-9A-Fa-f:-]+\z"), F.transform(characters, hex_slot)
    )
    return hex_slots.otherwise(F.transform(characters, slot_of))


def _ipv4_slots(address: Column, num_widenings: Column) -> Column:
    """Build slots that preserve octet widths, widening first to any octet value, then to IPv6."""

    def octet_slot(octet: Column, position: Column) -> Column:
        max_octet = F.when(position == 0, 223).otherwise(255)
        slots_by_width = F.array(
            _slot(1, 9, True), _slot(10, 90, True), _slot(100, max_octet - 99, True)
        )
        return F.when(
            num_widenings == 0, slots_by_width[F.length(octet) - 1]
        ).otherwise(_slot(0, 256, True))

    def token_slot(token: Column, position: Column) -> Column:
        return F.when(token == ".", _range_slot("..")).otherwise(
            octet_slot(token, position)
        )

    as_ipv4 = F.transform(
        F.regexp_extract_all(address, F.lit(r"\d+|\."), 0), token_slot
    )
    as_ipv6 = F.concat(
        _literal_slots(F.lit("2001:db8:")), _character_class_slots(F.lit(":a0a0" * 5))
    )
    return F.when(num_widenings < 2, as_ipv4).otherwise(as_ipv6)
