"""Test text statistics against a Python reference, and learned rules on held-out documents."""

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from advertmart.llm import queries
from advertmart.llm.corpus import CORPUS_SCHEMAS, hash_sample, read_corpus
from advertmart.llm.decision_list import Condition, Rule, learn_rules
from advertmart.llm.quality import (
    evaluate_quality,
    keep_good_documents,
    learn_quality_rules,
)
from tests.llm.corpora import make_documents, random_text
from tests.support.tables import assert_rows, frame, read_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(text):
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_counts(spark, rows):
    result_df = evaluate_quality(make_documents(spark, rows), []).selectExpr(
        "doc_id", *BASE_COLUMNS, "NOT kept"
    )
    expected_counts = [(doc_id, *base_counts(text)) for doc_id, text in rows]
    assert_rows(result_df, [(*row, row[-1]) for row in expected_counts])


def test_learning_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((8000, 4)), columns=list("abcd"))
    true_labels = features.eval("(a > 0.7 and b <= 0.4) or c > 0.9").to_numpy()
    noisy_labels = true_labels ^ (rng.random(8000) < 0.02)
    rules = learn_rules(features[:4000], noisy_labels[:4000])
    predicted = np.any([rule.holds(features[4000:]) for rule in rules], axis=0)
    assert len(rules) <= 4 and (predicted == true_labels[4000:]).mean() > 0.99
    assert learn_rules(features, rng.random(8000) < 0.1) == []


def test_rules_generalize_to_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_corpus(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    assert rules == learn_quality_rules(
        docs_df.repartition(5), labels_df.where("doc_id % 2 = 0")
    )
    held_out_rows = (
        evaluate_quality(docs_df, rules)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    for quality, min_recall in ((0, 0.9), (1, 0.98)):
        predictions = [
            row.kept
            for row in held_out_rows
            if row.quality == quality and not row.base_failed
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions) > 0


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    expected = df.orderBy(F.xxhash64("id")).take(50)
    assert hash_sample(df.repartition(7), 50, "id").collect() == expected
    assert hash_sample(df, 30_000, "id").count() == 20_000


def test_reports_first_matching_rule(spark):
    rules = [
        Rule(
            (
                Condition("capital_share", True, 0.5),
                Condition("digit_share", False, 0.1),
            )
        ),
        Rule((Condition("symbols_per_word", True, 0.5),)),
    ]
    symbol_text = random_text(1, 60).replace(" ", "# ")
    docs_df = make_documents(
        spark,
        [
            (1, symbol_text.upper()),
            (2, symbol_text),
            (3, random_text(1, 60)),
            (4, None),
        ],
    )
    assert_rows(
        evaluate_quality(docs_df, rules).select("doc_id", "rejected_by", "kept"),
        [
            (1, "capital_share > 0.5 AND digit_share <= 0.1", False),
            (2, "symbols_per_word > 0.5", False),
            (3, None, True),
            (4, None, False),
        ],
    )
    filtered_df = keep_good_documents(docs_df, rules)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("count(") == 1
    assert filtered_df.collect() == docs_df.where("doc_id = 3").collect()


def test_empty_tables_and_unusable_labels(spark):
    labels_df = frame(
        spark, CORPUS_SCHEMAS["labels"], [(None, 0, 0), (1, None, 0), (77, 0, None)]
    )
    assert (
        learn_quality_rules(
            make_documents(spark, [(1, "text"), (None, "text")]), labels_df
        )
        == []
    )
    assert learn_quality_rules(make_documents(spark, []), labels_df) == []
    assert evaluate_quality(make_documents(spark, []), []).isEmpty()


def test_query_matches_reference_counts(spark, corpus_dir):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    docs = read_rows(corpus_dir, "documents")
    expected = [(row["doc_id"], *base_counts(row["text"]), False) for row in docs]
    assert_rows(
        result_df.selectExpr("doc_id", *BASE_COLUMNS, "kept AND base_failed"), expected
    )
