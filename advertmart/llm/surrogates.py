"""Keyed surrogates that look like the entities they replace, from built-in functions alone."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.llm import entities, formats
from advertmart.llm.corpus import settle
from advertmart.llm.entities import NAME, split_characters
from advertmart.llm.names import LATIN, NAME_ROLES, SCRIPTS, SURNAME, Script
from advertmart.operators.joins import union_by_name
from advertmart.operators.ordering import with_row_number, repeat_rows

ENTITY_KEY = ["kind", "canonical"]

_MAX_COMMON_NAME_ATTEMPTS = 2
# With each attempt, a format may have this many times more values per waiting entity to be listed.
_LISTING_GROWTH = 4


def assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """A ``surrogate`` for each distinct ``kind`` and ``canonical`` value in ``found``.

    No two entities share one, and none is the value of any entity. In each pass every waiting
    entity proposes a value that follows from ``key``; of rivals for a free value the least wins.
    A name is drawn for the ``role`` that most of its mentions give it.

    Where drawing keeps failing, the free values of that format are listed and dealt out. An entity
    gets a wider format only when none of them is left.
    """
    role = F.coalesce(F.mode("role", deterministic=True), F.lit(SURNAME)).alias("role")
    waiting = settle(
        found.groupBy(*ENTITY_KEY).agg(role).withColumn("widenings", F.lit(0))
    )
    taken = waiting.select(F.col("canonical").alias("surrogate"))
    assigned = []
    kind, value = map(F.col, ENTITY_KEY)
    slots = F.when(
        kind != NAME, formats.build_format_slots(kind, value, F.col("widenings"))
    )
    draft = F.when(kind == NAME, _generate_name(value)).otherwise(
        formats.generate_value(F.col("slots"), _seeded_random_index)
    )
    surrogate = formats.with_check_digits(kind, F.col("draft"))
    for attempt in count():
        seed = _keyed_hash(key, *ENTITY_KEY, F.lit(attempt))
        seeded = waiting.withColumns(
            {"attempt": F.lit(attempt), "seed": seed, "slots": slots}
        )
        proposals = seeded.withColumn("draft", draft).withColumn("surrogate", surrogate)
        if attempt:
            proposals = _allocate_in_dense_formats(
                proposals, taken, _LISTING_GROWTH**attempt, key
            )
        proposals = settle(proposals.select(*waiting.columns, "surrogate"))
        winners = settle(
            proposals.filter("surrogate IS NOT NULL")
            .groupBy("surrogate")
            .agg(F.min(F.struct(*ENTITY_KEY)).alias("entity"))
            .join(taken, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        assigned.append(winners)
        taken = taken.union(winners.select("surrogate"))
        widened = proposals.withColumn(
            "widenings", F.expr("widenings + int(surrogate IS NULL)")
        )
        waiting = settle(
            widened.drop("surrogate").join(winners, ENTITY_KEY, "left_anti")
        )
        if waiting.isEmpty():
            return union_by_name(assigned)


def shift_initial(initial: Column, key: str) -> Column:
    """The letter of an initial moved along its alphabet by a keyed step. All letters may be in use,
    so that keeps different ones apart but cannot avoid the letters of other people."""
    letter = initial.substr(1, 1)
    slot = formats.slot_of(letter)
    step = 1 + F.pmod(
        F.xxhash64(_keyed_hash(key, F.lit(entities.INITIAL))), slot["size"] - 1
    )
    moved = F.pmod(F.ascii(letter) - slot["first"] + step, slot["size"])
    return F.concat(formats.render_slot(slot, moved), F.lit("."))


def match_original_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """``surrogate`` with the separators or the case of one spelling, ``value``, of its entity."""

    def grouped(character: Column, place: Column) -> Column:
        number = F.length(
            F.regexp_replace(F.left(value, place + 1), entities.SEPARATOR, "")
        )
        is_separator = character.rlike(entities.SEPARATOR)
        return F.when(is_separator, character).otherwise(
            F.substring(surrogate, number, 1)
        )

    def cased(new: Column, old: Column) -> Column:
        return F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    widening = F.substr(surrogate, F.length(entities.canonicalize(kind, value)) + 1)
    regrouped = F.concat_ws("", F.transform(split_characters(value), grouped), widening)
    recased = F.concat_ws(
        "", F.zip_with(split_characters(surrogate), split_characters(value), cased)
    )
    return (
        F.when(kind.isin(*entities.GROUPED_KINDS), regrouped)
        .when(kind.isin(*entities.CASELESS_KINDS), recased)
        .otherwise(surrogate)
    )


def _keyed_hash(key: str, *parts: Column | str) -> Column:
    message = F.concat_ws("\n", F.lit(key), *parts)
    return F.sha2(F.concat(F.lit(key), F.sha2(message, 256)), 256)


def _allocate_in_dense_formats(
    proposals: DataFrame, taken: DataFrame, values_per_entity: int, key: str
) -> DataFrame:
    """In formats with at most ``values_per_entity``, propose a free value each, or else null."""
    proposals = settle(proposals.withColumn("format", F.xxhash64("kind", "slots")))
    crowded = settle(
        proposals.groupBy("format", "kind", "slots")
        .count()
        .withColumn("values", formats.format_capacity(F.col("slots")))
        .filter(F.col("values") <= float(values_per_entity) * F.col("count"))
    )
    if crowded.isEmpty():
        return proposals
    counted = crowded.withColumn("values", F.col("values").cast("bigint"))
    free = settle(
        repeat_rows(counted, "values", "number", key="format")
        .withColumn("draft", formats.value_at_index(F.col("slots"), F.col("number")))
        .withColumn(
            "surrogate", formats.with_check_digits(F.col("kind"), F.col("draft"))
        )
        .select("format", "surrogate", _keyed_hash(key, "surrogate").alias("seed"))
        .join(taken, "surrogate", "left_anti")
    )
    needy = proposals.drop("surrogate").join(crowded, "format", "left_semi")
    needy, free = (
        with_row_number(rows, "place", ["seed"], ["format"]) for rows in (needy, free)
    )
    dealt = needy.join(free.drop("seed"), ["format", "place"], "left")
    return union_by_name([proposals.join(crowded, "format", "left_anti"), dealt])


def _seeded_random_index(choices: Column | int, label: Column | str) -> Column:
    """A number below ``choices``, decided by the column ``seed`` and by ``label``."""
    return F.pmod(F.xxhash64("seed", F.lit(label)), F.lit(choices)).cast("int")


def _generate_name(value: Column) -> Column:
    name = F.when(F.lit(False), "")
    for script in sorted(SCRIPTS, key=lambda script: script is LATIN):
        in_script = F.lit(script is LATIN) | value.rlike(rf"\p{{Is{script.name}}}")
        for role in NAME_ROLES:
            name = name.when(
                (F.col("role") == role) & in_script,
                _generate_name_in_script(script, role, value),
            )
    return name


def _generate_name_in_script(script: Script, role: str, value: Column) -> Column:
    """A common given name of the same gender and script while those last, else an invented name."""

    def sound(place: Column) -> Column:
        letters = F.when(place % 2 == 1, script.consonants).otherwise(script.vowels)
        return F.substring(
            letters, _seeded_random_index(F.length(letters), place) + 1, 1
        )

    sounds = F.transform(F.expr("sequence(1, 4 + attempt - attempt % 2)"), sound)
    if role == SURNAME:
        is_female = F.lit(script.female_marks).contains(F.right(value, F.lit(1)))
        ending = F.when(is_female, script.female_surname_ending).otherwise(
            script.endings[role]
        )
        return F.initcap(F.concat_ws("", sounds, ending))
    known = script.given_names[role]
    common = F.split(F.lit(" ".join(known)), " ")[
        _seeded_random_index(len(known), "known")
    ]
    invented = F.initcap(F.concat_ws("", sounds, F.lit(script.endings[role])))
    return F.when(F.col("attempt") < _MAX_COMMON_NAME_ATTEMPTS, common).otherwise(
        invented
    )
