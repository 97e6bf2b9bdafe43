"""Test MinHash against exact similarity, and near-duplicate classes against all-pairs search."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from advertmart.llm import near_duplicates
from advertmart.llm.arrays import mix64
from advertmart.llm.bag_minhash import bag_minhash
from advertmart.llm.corpus import settle
from advertmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from advertmart.operators import joins
from tests.llm.corpora import make_documents, random_text
from tests.support.plans import exchanged_columns
from tests.support.tables import assert_rows, settings


def count_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return Counter(words[start : start + 5] for start in range(max(len(words) - 4, 1)))


def brute_force(rows):
    bags, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    weights = [bag.total() for bag in bags]
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and 0.8 <= weights[a] / weights[b] <= 1.25:
            overlap = sum(
                min(bags[a][s], bags[b][s]) for s in bags[a].keys() & bags[b].keys()
            )
            if 5 * overlap >= 4 * (weights[a] + weights[b] - overlap):
                labels = [
                    labels[a] if label == labels[b] else label for label in labels
                ]
    for (doc_id, _), label in zip(rows, labels):
        member_ids = [
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        ]
        yield doc_id, None if None in member_ids else min(member_ids), len(member_ids)


def mutate_text(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "first, second",
    [
        ([1] * 90, [0] * 10 + [1] * 80),
        ([1, 7, 300], [3, 5, 1000]),
        ([5], [6]),
        ([2, 0], [0, 2]),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(first, second):
    weights = np.array([first, second])
    bag_ids, element_ids = np.nonzero(weights)
    hashes = mix64(element_ids.astype(np.uint64) + 1)
    signatures = bag_minhash(bag_ids, hashes, weights[bag_ids, element_ids], 20_000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.012
    )
    unbatched = bag_minhash(
        bag_ids[bag_ids == 0], hashes[bag_ids == 0], weights[0][weights[0] > 0], 20_000
    )
    assert (unbatched[0] == signatures[0]).all()


@pytest.mark.parametrize("slice_rows", [10, SimilarityConfig.slice_rows])
def test_classes_match_brute_force(spark, rows, slice_rows):
    words = random_text(1, 400).split()
    base_text = random_text(2, 200)
    prefix = random_text(3, 100)
    texts = [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [mutate_text(base_text, seed, 2 + seed % 3) for seed in range(60)]
    texts += [f"{prefix} {random_text(100 + n, 8 + n)}" for n in range(60)]
    texts += [random_text(4, 70)] * 150 + [random_text(4, 70).upper()]
    texts += [
        random_text(5, 104),
        random_text(5, 84),
        random_text(6, 105),
        random_text(6, 84),
    ]
    texts += ["ha " * 104, "ha " * 90, "ha " * 30]
    rows = rows + list(enumerate(texts, start=1000))
    config = SimilarityConfig(tile_shingles=1_500, slice_rows=slice_rows)
    classes_df = near_duplicate_classes(make_documents(spark, rows), config)
    assert_rows(
        classes_df.select("doc_id", "class_id", "class_size"), brute_force(rows)
    )
    assert classes_df.filter("is_first AND NOT doc_id <=> class_id").isEmpty()


def test_variants_similar_only_to_original_skip_tiled_comparison(spark, monkeypatch):
    monkeypatch.delattr(near_duplicates, "_tile_links")
    original = random_text(1, 300)
    rows = list(
        enumerate([*(mutate_text(original, seed, 5) for seed in range(400)), original])
    )
    classes_df = near_duplicate_classes(make_documents(spark, rows)).select(
        "class_id", "class_size"
    )
    assert_rows(classes_df, [(0, 401)] * 401)


def test_deduplication_keeps_one_row_per_class(spark):
    text = random_text(1, 200)
    other_text = random_text(2, 50)
    rows = [
        (5, text),
        (3, mutate_text(text, 0, 1)),
        (9, text),
        (7, other_text),
        (7, other_text),
    ]
    rows += [(8, None), (10, "")]
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(*row, "extra") for row in (rows[1], rows[3], rows[5])]
    assert_rows(deduplicated_df.select("doc_id", "text", "node"), expected)


def test_retained_texts_are_not_shuffled(spark):
    rows = [(n, random_text(n % 7, 60)) for n in range(10)]
    deduplicated_df = drop_near_duplicates(settle(make_documents(spark, rows)))
    assert_rows(deduplicated_df.select("doc_id", "text"), rows[:7])
    assert exchanged_columns(deduplicated_df) == {"id", "node"}


def test_deduplicates_hot_keys_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    expected = [
        (None, random_text(1, 60)),
        (1, random_text(2, 60)),
        (1, random_text(3, 60)),
    ]
    rows = expected + [expected[0], (2, random_text(2, 60))] * 40
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, rows), SimilarityConfig(slice_rows=10)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()
    assert near_duplicate_classes(make_documents(spark, [])).isEmpty()
