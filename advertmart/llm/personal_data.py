"""Pseudonymize personal data and credentials using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.llm.corpus import ROW_KEY, row_key, settle, row_struct
from advertmart.llm.entities import (
    INITIAL,
    MENTION,
    NAME,
    NAME_WORD,
    canonicalize,
    explode_mention_parts,
)
from advertmart.llm.hot_keys import SLICE_ROWS, HotKeys
from advertmart.llm.surrogates import (
    ENTITY_KEY,
    assign_surrogates,
    shift_initial,
    match_original_format,
)

BROADCAST_BYTES = 32 << 20

_EDIT_OVERHEAD_BYTES = 160


def replace_personal_data(
    docs: DataFrame,
    secret_key: str,
    with_count: bool = True,
    rows_per_slice: int = SLICE_ROWS,
) -> DataFrame:
    """Replace personal data in the ``text`` column with surrogates.

    Detects e-mail and IP addresses, phone, card, account and social security numbers, passwords,
    access keys, and names of any length that follow a title or begin with a common given name. Once
    a name is detected, standalone occurrences of its words in that document are also replaced.
    If ``with_count`` is true, adds ``n_entities``, the number of detected mentions.

    Each entity maps to one unique surrogate across the corpus, regardless of spelling. Surrogates
    preserve the format and, for names, the script and gender. Anyone who knows ``secret_key`` can
    test guesses at the original values, and the key is visible in Spark's query plans.

    Null texts, texts without entities and all other columns are unchanged. Duplicate rows get the
    same text. Texts are shuffled, once, only if the edits exceed ``BROADCAST_BYTES``. An entity with
    more than ``rows_per_slice`` mentions is treated as a hot key and split across tasks.
    """
    exploded_mentions = F.posexplode_outer(
        F.regexp_extract_all("text", F.lit(MENTION), 0)
    )
    mentions = docs.select(
        *row_key(), exploded_mentions.alias("number", "mention")
    ).dropna(subset="number")
    kind, value = F.col("kind"), F.col("value")
    parts = settle(
        explode_mention_parts(mentions).withColumn(
            "canonical", canonicalize(kind, value)
        )
    )
    new_value = (
        F.when(kind.isNull(), value)
        .when(kind == INITIAL, shift_initial(value, secret_key))
        .otherwise(match_original_format(kind, value, F.col("surrogate")))
    )
    name_mapping = F.when(kind == NAME, F.struct(value, "surrogate"))
    edit = F.struct("number", "place", F.concat("lead", new_value).alias("text"))
    hot_keys = HotKeys.find(parts, ENTITY_KEY, rows_per_slice)
    edits = settle(
        hot_keys.join(
            parts, assign_surrogates(parts.filter(kind != INITIAL), secret_key), "left"
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.collect_set(edit).alias("edits"),
            F.sort_array(F.collect_set(name_mapping)).alias("names"),
            F.size(F.collect_set(F.when(kind.isNotNull(), F.col("number")))).alias(
                "n_entities"
            ),
        )
    )
    edit_bytes = parts.agg(
        F.sum(2 * F.octet_length(value) + _EDIT_OVERHEAD_BYTES)
    ).first()[0]
    if (edit_bytes or 0) <= BROADCAST_BYTES:
        edits = F.broadcast(edits)

    text = F.col("row.text")
    new_text = F.when(F.col("n_entities") > 0, _apply_edits(text)).otherwise(text)
    row = F.col("row").withField("text", new_text)
    if with_count:
        row = row.withField("n_entities", F.coalesce("n_entities", F.lit(0)))
    keyed_docs = docs.select(row_struct(), *row_key())
    return (
        keyed_docs.join(edits, list(ROW_KEY), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _apply_edits(text: Column) -> Column:
    """Rebuild the text by interleaving the gaps between mentions with the ``edits`` column."""

    def lookup_surrogate(word: Column) -> Column:
        """Binary search the ``names`` column for a surrogate, falling back to ``word``."""

        def advance(index: Column, step: Column) -> Column:
            return index + F.when(
                F.get("names", index + step)["value"] <= word, step
            ).otherwise(0)

        steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(31))))
        name = F.get("names", F.aggregate(steps, F.lit(0), advance))
        return F.when(name["value"] == word, name["surrogate"]).otherwise(word)

    def build_gap_edit(gap: Column, index: Column) -> Column:
        gap = F.when(
            F.size("names") > 0, _replace_matches(gap, NAME_WORD, lookup_surrogate)
        ).otherwise(gap)
        return F.struct(
            index.alias("number"), F.lit(-1).alias("place"), gap.alias("text")
        )

    sorted_edits = F.sort_array(
        F.concat(F.transform(F.split(text, MENTION), build_gap_edit), F.col("edits"))
    )
    return F.array_join(sorted_edits["text"], "")


def _replace_matches(
    text: Column, pattern: str, replace: Callable[[Column], Column]
) -> Column:
    replacements = F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), replace)
    pairs = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(pairs, "")
