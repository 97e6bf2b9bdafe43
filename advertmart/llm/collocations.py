"""Extract collocations (strongly associated word sequences) for each language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.llm.corpus import settle, text_bytes
from advertmart.llm.hot_keys import HotKeys
from advertmart.llm.stripes import FILTER_BITS, count_phrases, explode_phrases
from advertmart.operators.joins import union_by_name
from advertmart.operators.ordering import with_row_number

UNDETERMINED_LANG = "und"
MAX_SCORE = 1_000_000

# Use a low salting threshold: all candidates join on the empty phrase, and many on common words.
_SLICE_ROWS = 500


def find_collocations(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words with at least ``min_count`` occurrences per language.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span a line
    break or any of ``.,;:!?``. ``a`` is the count of ``phrase``, including overlaps, and ``n`` is
    the word count of ``lang``. ``score`` is the Dice coefficient in millionths, rounded down, at
    the phrase's lowest-scoring split, whose parts occur ``l`` and ``r`` times. Ties go to the first
    split. A phrase is dropped if a longer frequent phrase containing it has at least
    ``subsumption_percent`` percent of its count.

    A null ``lang`` is treated as 'und' and null text as empty. Duplicate rows are all counted, text
    length is unlimited, extra columns are ignored, and empty input returns no rows.
    """
    lang = F.coalesce("lang", F.lit(UNDETERMINED_LANG)).alias("lang")
    texts = docs.select(lang, text_bytes().alias("text"))
    stripes = count_phrases(texts, max_words, min_count, filter_bits)
    candidates = explode_phrases(stripes.filter("prefix != ''")).withColumnRenamed(
        "count", "a"
    )
    splits = _explode_splits(candidates)
    counts = _aggregate_phrase_counts(stripes, candidates)
    joined = HotKeys.find(splits, ["lang", "part"], _SLICE_ROWS).join(
        splits, counts, "left"
    )
    phrase_stats = joined.groupBy("lang", "phrase", "a").agg(
        F.expr("sort_array(collect_list(struct(cut, side, total))).total AS totals"),
        F.expr("max(around) FILTER (WHERE part = phrase) AS around"),
    )
    # The BD suffix marks a decimal literal, which avoids 64-bit overflow in the products.
    weakest_split = f"""array_min(transform(sequence(1, size(totals) div 2 - 1), cut -> named_struct(
        'score', {2 * MAX_SCORE}BD * a div (0BD + totals[2 * cut] + totals[2 * cut + 1]),
        'cut', cut, 'l', totals[2 * cut], 'r', totals[2 * cut + 1])))"""
    return (
        phrase_stats.filter(
            f"(100BD * around >= {subsumption_percent}BD * a) IS NOT TRUE"
        )
        .withColumn("cut", F.expr(weakest_split))
        .selectExpr(
            "lang", "phrase", "a", "cut.l", "cut.r", "totals[0] AS n", "cut.score"
        )
    )


def strongest_collocations(collocations: DataFrame, top_k: int) -> DataFrame:
    """Return each language's ``top_k`` with a ``rank``: by descending score and count, then phrase."""
    keyed = settle(
        collocations.withColumns({"weakness": -F.col("score"), "rarity": -F.col("a")})
    )
    ranked = with_row_number(
        keyed, "rank", ["weakness", "rarity", "phrase"], within=["lang"]
    )
    return ranked.filter(F.col("rank") <= top_k).select(
        "lang", "rank", *collocations.columns[1:]
    )


def _explode_splits(candidates: DataFrame) -> DataFrame:
    """Emit the ``part`` on each ``side`` of every split. ``cut`` is the split's word offset.

    Offset 0 yields the empty phrase, whose total is the word count, and the candidate itself.
    """
    sides = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words))"
    return (
        candidates.withColumn("words", F.size(F.split("phrase", " ")))
        .withColumn("cut", F.expr("explode(sequence(0, words - 1))"))
        .selectExpr(
            "lang", "phrase", "a", "cut", f"posexplode({sides}) AS (side, part)"
        )
    )


def _aggregate_phrase_counts(stripes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each frequent phrase's ``total`` and the max count of a containing candidate.

    The latter is returned as ``around``. Checking one-word extensions is enough, because any
    containing candidate includes such an extension that is at least as frequent.
    """
    max_extension_count = "array_max(counts) AS around"
    suffix = "substr(phrase, instr(phrase, ' ') + 1) AS part"
    prefix_counts = stripes.selectExpr(
        "lang", "prefix AS part", "total", max_extension_count
    )
    suffix_counts = candidates.selectExpr("lang", suffix, "a AS around")
    by_part = union_by_name([prefix_counts, suffix_counts]).groupBy("lang", "part")
    return by_part.agg(F.sum("total").alias("total"), F.max("around").alias("around"))
