"""Compare duplicate substring removal with a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from advertmart.llm import queries
from advertmart.llm.repeats import remove_duplicate_substrings
from advertmart.llm.suffix_sort import group_equal_suffixes
from tests.llm.corpora import make_documents, random_text
from tests.support.tables import assert_rows, read_rows


def brute_force(rows, window):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        data = (row[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[row] = (row[0], len(data), spans, hashlib.sha256(retained).hexdigest())
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, window, **limits):
    actual = remove_duplicate_substrings(
        make_documents(spark, rows), window, **limits
    ).collect()
    results = [
        (
            row.doc_id,
            row.n_bytes,
            list(map(tuple, row.spans)),
            hashlib.sha256(row.kept).hexdigest(),
        )
        for row in actual
    ]
    assert sorted(results, key=repr) == sorted(brute_force(rows, window), key=repr)


@pytest.mark.parametrize("limits", [{}, {"bucket_runs": 3, "segment_windows": 192}])
def test_corpus_with_duplicate_documents_and_shared_passages(
    spark, rows, many_tasks, limits
):
    passage = random_text(1, 60)
    exact = random_text(2, 40)[:100]
    padded = (
        f"{random_text(100 + n, n)} {passage} {random_text(200 + n, 9)}"
        for n in range(40)
    )
    rows = rows + list(enumerate(padded, start=1000))
    rows += [(2000 + n, random_text(3, 80)) for n in range(120)]
    rows += [
        (3000, exact),
        (3001, f"1{exact}2"),
        (3002, f"3{exact[:99]}4"),
        (3003, exact[:50]),
    ]
    rows += [(3004, exact[50:]), (3005, "\xe9" * 300), (3006, exact * 2)]
    assert_matches_brute_force(spark, rows, 100, **limits)


@pytest.mark.parametrize("window", [1, 13, 27])
def test_texts_with_two_letter_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("ab", [4, 1], k=rng.randrange(150))))
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, window, bucket_runs=200, segment_windows=64)


def test_handles_skewed_runs_exceeding_task_capacity(spark):
    rows = [(n, random_text(n % 40, 900)) for n in range(600)]
    assert_matches_brute_force(spark, rows, 100, bucket_runs=5)


def test_suffix_sort_orders_duplicate_suffixes_up_to_depth():
    text = b"abracadabra abracadabra abracadabrx"
    suffixes = np.arange(len(text) - 10)
    actual, is_group_start = group_equal_suffixes(
        np.frombuffer(text, np.uint8), suffixes, suffixes * 0, 11
    )
    windows = sorted((text[n : n + 11], n) for n in suffixes.tolist())
    duplicates = [
        (w, n) for w, n in windows if sum(w == other for other, _ in windows) > 1
    ]
    assert actual.tolist() == [n for _, n in duplicates]
    assert is_group_start.sum() == len(dict(duplicates))


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, corpus_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
    expected = [
        (doc_id, n_bytes, sum(end - start for start, end in spans), len(spans), digest)
        for doc_id, n_bytes, spans, digest in brute_force(rows, 100)
    ]
    assert_rows(queries.repeated_passages(spark, corpus_dir), expected)
