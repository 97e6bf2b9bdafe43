"""Test stripe-based collocations against brute-force n-gram counts. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from advertmart.llm import queries
from advertmart.llm.collocations import find_collocations, strongest_collocations
from advertmart.llm.stripes import count_phrases
from tests.llm.corpora import EDGE_CASE_TEXTS, run_corpus_sql
from tests.support.tables import assert_rows, frame, settings

CLASHING_NAMES = (
    "prefix slice words counts key total part phrase a l r n score rank".split()
)


def make_documents(spark, rows):
    extra_columns = {name: F.lit("extra") for name in CLASHING_NAMES}
    return (
        frame(spark, "lang string, text string", rows)
        .withColumns(extra_columns)
        .repartition(3)
    )


def rank_phrases(texts, min_count):
    counts = Counter()
    for text in texts:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", clause))
            counts.update(
                words[i : i + n] for n in range(1, 5) for i in range(len(words) - n + 1)
            )
    candidates = {
        words: count
        for words, count in counts.items()
        if len(words) > 1 and count >= min_count
    }
    subsumed = {
        words[i:j]
        for words, count in candidates.items()
        for i, j in combinations(range(len(words) + 1), 2)
        if j - i < len(words) and 100 * count >= 80 * counts[words[i:j]]
    }
    total_words = sum(count for words, count in counts.items() if len(words) == 1)
    rows = []
    for words in candidates.keys() - subsumed:
        count, splits = counts[words], (
            (k, counts[words[:k]], counts[words[k:]]) for k in (1, 2, 3)
        )
        score, _, *part_counts = min(
            (2_000_000 * count // sum(split[1:]), *split)
            for split in splits
            if split[2]
        )
        rows.append(
            (b" ".join(words).decode(), count, *part_counts, total_words, score)
        )
    return sorted(rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))


def expected_collocations(rows, min_count, top_k):
    normalized_rows = [("und" if lang is None else lang, text) for lang, text in rows]
    for lang in {lang for lang, _ in normalized_rows}:
        phrases = rank_phrases(
            [text for doc_lang, text in normalized_rows if doc_lang == lang], min_count
        )
        yield from ((lang, rank, *row) for rank, row in enumerate(phrases[:top_k], 1))


@pytest.mark.parametrize(
    "filter_bits, min_count", [(1 << 20, 4), (64, 4), (1 << 20, 1)]
)
def test_collocations_match_brute_force(spark, filter_bits, min_count):
    rng = random.Random(3)
    words = [
        *"the The the of a é É 🙂 ￮ x\0y no\xa0break (b)".split(" "),
        "new york city hall",
    ]
    words += ["san jose", "san jose state", *map(str, range(30))]
    separators = [*" " * 12, "\t", "  ", ". ", ",", "\r\n", "\v", "?!"]

    def make_text(length):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(length)
        ).rstrip()

    langs = ["en", "en", "fr", "", "und", None]
    rows = [(rng.choice(langs), make_text(rng.randint(1, 40))) for _ in range(500)]
    rows += [
        *rows[:20],
        *((None, text) for text in EDGE_CASE_TEXTS),
        ("long", "ho ho hum " * 500_000),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        collocations_df = find_collocations(
            make_documents(spark, rows), min_count, filter_bits=filter_bits
        )
    assert_rows(
        strongest_collocations(collocations_df, 300),
        expected_collocations(rows, min_count, 300),
    )


def test_hot_prefix_stripe_is_split_into_slices(spark):
    texts_df = spark.range(4_000).selectExpr(
        "'en' AS lang", "binary('the ' || id % 1000) AS text"
    )
    slices = count_phrases(texts_df, 2, 2).filter("prefix = 'the'").collect()
    assert sum(row.total for row in slices) == 4_000
    assert sum(len(row.words) for row in slices) == 1_000
    assert max(row.total for row in slices) < 1_500


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert_rows(
        strongest_collocations(find_collocations(make_documents(spark, rows)), 5), []
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    columns, expected = run_corpus_sql(corpus_dir, queries.TOP_COLLOCATIONS_SQL)
    result_df = queries.top_collocations(spark, corpus_dir)
    assert expected and result_df.columns == columns
    assert_rows(result_df, expected)
