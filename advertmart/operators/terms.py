"""Search term matching in titles and descriptions, and the job boards' date filter."""

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from ahocorasick import Automaton
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from advertmart.functions.dates import period_start
from advertmart.operators.adverts import filter_dated_sightings
from advertmart.operators.joins import union_by_name

# Bytes of terms per automaton: about 200,000 typical terms, which need up to 200 MB per task.
TERM_BYTES_PER_SCAN = 4 << 20

_WORD_CHARACTERS = frozenset(string.ascii_lowercase + string.digits)


def recent_postings(
    postings: DataFrame, as_of: datetime, period: timedelta
) -> DataFrame:
    """Return postings extracted in the ``period`` up to wall-clock ``as_of``, bounds inclusive."""
    start, end = (
        F.lit(time.isoformat()).cast("timestamp_ntz")
        for time in (as_of - period, as_of)
    )
    return postings.filter(F.col("date_extracted").between(start, end))


def find_terms(
    df: DataFrame,
    text_column: str,
    terms: DataFrame,
    keep: Sequence[str],
    whole_words: bool = False,
    bytes_per_scan: int = TERM_BYTES_PER_SCAN,
) -> DataFrame:
    """Return ``term`` and the ``keep`` columns for each distinct term found in each row's text.

    Matching is literal and case-insensitive. With ``whole_words``, a match must not be adjacent to
    an ASCII letter or digit.

    An Aho-Corasick automaton matches any number of terms in one pass over the text, without
    shuffling ``df``. To bound the broadcast size, terms are split into buckets of about
    ``bytes_per_scan`` bytes, with one scan per bucket.
    """
    patterns = _distinct_terms(terms).withColumn("needle", F.lower("term"))
    num_buckets = math.ceil(
        (terms.agg(F.sum(F.octet_length("term"))).first()[0] or 1) / bytes_per_scan
    )

    def match_bucket(bucket: int) -> DataFrame:
        bucket_patterns = patterns.filter(
            F.pmod(F.xxhash64("term"), num_buckets) == bucket
        ).collect()
        automaton = df.sparkSession.sparkContext.broadcast(
            _build_automaton(bucket_patterns)
        )
        matches = _match_terms(F.lower(text_column), automaton, whole_words)
        return df.select(F.explode(matches).alias("term"), *keep)

    return union_by_name(map(match_bucket, range(num_buckets)))


def compute_monthly_term_demand(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute the monthly count and share of adverts whose description mentions each term."""
    month = period_start("month", F.col("date_extracted"))
    sightings = (
        filter_dated_sightings(postings)
        .filter("job_description IS NOT NULL")
        .withColumn("month", month)
    )
    keep_columns = ["ingest_seq", "month", "job_url"]
    mentions = (
        find_terms(sightings, "job_description", terms, keep_columns, whole_words=True)
        .groupBy("term", "month")
        .agg(F.count_distinct("job_url").alias("adverts"))
    )
    monthly_totals = sightings.groupBy("month").agg(
        F.count_distinct("job_url").alias("total")
    )
    totals_array = monthly_totals.agg(
        F.collect_list(F.struct("month", "total"))
    ).scalar()
    return (
        _distinct_terms(terms)
        .withColumn("calendar", totals_array)
        .select("term", F.inline("calendar"))
        .join(mentions, ["term", "month"], "left")
        .fillna({"adverts": 0})
        .selectExpr("term", "month", "adverts", "adverts / total AS share")
    )


def _distinct_terms(terms: DataFrame) -> DataFrame:
    return terms.select("term").filter("term != ''").distinct()


def _build_automaton(patterns: Iterable[Row]) -> Automaton:
    """Build an automaton that maps each lowercase pattern to its length and original terms."""
    terms_by_pattern = defaultdict(list)
    automaton = Automaton()
    for term, pattern in patterns:
        terms_by_pattern[pattern].append(term)
    for pattern, terms in terms_by_pattern.items():
        automaton.add_word(pattern, (len(pattern), terms))
    automaton.make_automaton()
    return automaton


def _match_terms(
    lowercase_text: Column, automaton: Broadcast, whole_words: bool
) -> Column:
    def match_text(text: str) -> list[str]:
        matches, padded = set(), f" {text} "
        for end_index, (length, terms) in (
            automaton.value.iter(text) if automaton.value else ()
        ):
            adjacent_chars = padded[end_index + 1 - length], padded[end_index + 2]
            if not whole_words or _WORD_CHARACTERS.isdisjoint(adjacent_chars):
                matches.update(terms)
        return sorted(matches)

    def match_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        matches = pa.array(
            map(match_text, encoded.dictionary.to_pylist()), pa.list_(pa.string())
        )
        return matches.take(encoded.indices)

    return F.arrow_udf(match_batch, "array<string>")(lowercase_text)
