"""Fuzzy matching of locations to gazetteer places, tolerating misspellings and missing accents.

A name that allows k edits is split into k + 1 segments. Any string within k edits contains at least
one segment unchanged, near its original offset. Candidate phrase-name pairs can therefore be found
with an equi-join on segments, and edit distance is computed only for those pairs (Li, Deng, Wang
and Feng, "Pass-Join", VLDB 2012).
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmart.functions.text import words
from advertmart.operators.geocoding import filter_valid_places
from advertmart.operators.joins import join_null_safe
from advertmart.schema import COORDINATE
from advertmart.scratch import materialize

_SEGMENT_KEY = ["name_length", "number", "segment"]
# Zero-based offset and length of segment ``number`` within a name.
_SEGMENT_START = "number * name_length div (edits + 1)"
_SEGMENT_LENGTH = f"(number + 1) * name_length div (edits + 1) - {_SEGMENT_START}"


def find_similar_places(
    locations: DataFrame,
    gazetteer: DataFrame,
    max_distance: int = 2,
    chars_per_edit: int = 5,
) -> DataFrame:
    """Return every valid place whose name fuzzy-matches a word n-gram of a distinct ``location``.

    ``distance`` is the minimum Levenshtein distance, ignoring case and accents. It is limited to
    ``max_distance`` and to one edit per ``chars_per_edit`` characters of the name. ``match_rank``
    orders by lowest distance, then earliest n-gram, longest name, priority and place id.
    """
    max_edits = F.expr(f"int(least({max_distance}, name_length div {chars_per_edit}))")
    places = materialize(
        filter_valid_places(gazetteer)
        .withColumn("name", F.array_join(_unaccented_words(F.col("place_name")), " "))
        .withColumn("name_length", F.length("name"))
    ).filter("name != ''")
    names = (
        places.select("name", "name_length").distinct().withColumn("edits", max_edits)
    )
    word_count = F.size(F.split("name", " "))
    max_words, max_name_length = names.agg(
        F.max(word_count), F.max("name_length")
    ).first()
    phrases = materialize(
        _extract_phrases(locations, (max_words or 1) + max_distance).filter(
            F.length("phrase") <= (max_name_length or 0) + max_distance
        )
    )

    lengths = F.expr(
        f"sequence(length(phrase) - {max_distance}, length(phrase) + {max_distance})"
    )
    probes = (
        phrases.select("phrase")
        .distinct()
        .withColumn("name_length", F.explode(lengths))
    )
    matches = (
        join_null_safe(
            _generate_probes(probes.withColumn("edits", max_edits)),
            _split_into_segments(names),
            _SEGMENT_KEY,
        )
        .withColumn("distance", F.levenshtein("phrase", "name", max_distance))
        .filter("distance BETWEEN 0 AND edits")
        .select("phrase", "name", "distance")
        .distinct()
    )
    best_matches = (
        join_null_safe(phrases, matches, ["phrase"])
        .groupBy("location", "name")
        .agg(F.min(F.struct("distance", "start")).alias("best"))
    )
    rank_order = (
        "best",
        F.desc("name_length"),
        F.asc_nulls_last("priority"),
        "place_id",
    )
    rank = F.row_number().over(Window.partitionBy("location").orderBy(*rank_order))
    coordinates = (F.col(axis).cast(COORDINATE) for axis in ("latitude", "longitude"))
    return join_null_safe(best_matches, places, ["name"]).select(
        "location", "place_id", "best.distance", rank.alias("match_rank"), *coordinates
    )


def _unaccented_words(text: Column) -> Column:
    """Tokenize text with ``words`` after NFKD normalization and removal of combining marks."""

    def normalize_nfkd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFKD")

    return words(
        F.regexp_replace(F.arrow_udf(normalize_nfkd, "string")(text), r"\p{M}", "")
    )


def _extract_phrases(locations: DataFrame, max_words: int) -> DataFrame:
    """Return each n-gram of up to ``max_words`` words as ``phrase``, with its ``start`` index."""
    word_slices = (
        f"transform(words, (word, start) -> slice(words, start + 1, {max_words}))"
    )
    prefixes = (
        "transform(run, (word, last) -> array_join(slice(run, 1, last + 1), ' '))"
    )
    return (
        locations.select(
            "location", _unaccented_words(F.col("location")).alias("words")
        )
        .selectExpr("location", f"posexplode({word_slices}) AS (start, run)")
        .selectExpr("location", "start", f"explode({prefixes}) AS phrase")
    )


def _split_into_segments(names: DataFrame) -> DataFrame:
    numbered = names.withColumn("number", F.expr("explode(sequence(0, edits))"))
    return numbered.withColumn(
        "segment", F.expr(f"substr(name, {_SEGMENT_START} + 1, {_SEGMENT_LENGTH})")
    )


def _generate_probes(phrases: DataFrame) -> DataFrame:
    """Generate the substrings of each phrase that could equal a segment of a ``name_length`` name.

    Shifts are bounded because at least one unchanged segment has no more edits than segments on
    each side of it.
    """
    shifts = """filter(sequence(-number, number),
        shift -> abs(length(phrase) - name_length - shift) <= edits - number)"""
    return (
        phrases.filter("name_length > 0 AND abs(length(phrase) - name_length) <= edits")
        .withColumn("number", F.expr("explode(sequence(0, edits))"))
        .withColumn("shift", F.explode(F.expr(shifts)))
        .withColumn(
            "segment",
            F.expr(f"substr(phrase, {_SEGMENT_START} + shift + 1, {_SEGMENT_LENGTH})"),
        )
        .select("phrase", *_SEGMENT_KEY)
    )
