"""Tests for the core operators on skewed input spread across multiple partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from advertmart.operators.adverts import build_version_history
from advertmart.operators.companies import resolve_companies
from advertmart.operators.graphs import connected_components, follow_chains
from advertmart.operators.joins import prefilter_by_key_hash, union_by_name
from advertmart.operators.ordering import (
    BLOCK,
    with_row_number,
    repeat_rows,
    split_into_sorted_blocks,
)
from advertmart.operators.terms import find_terms
from advertmart.plans.lifecycle import assign_vacancy_groups
from tests.support.load_model import cleaned
from tests.support.tables import assert_rows, frame, postings, read_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def merge_overlapping_groups(groups):
    """Merge overlapping sets until all groups are disjoint."""
    group_by_member = {}
    for members in groups:
        merged = frozenset(members).union(
            *(group_by_member.get(member, ()) for member in members)
        )
        group_by_member.update(dict.fromkeys(merged, merged))
    return set(group_by_member.values())


def test_row_number_matches_window_function_and_splits_skewed_group(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 41) AS key", "xxhash64(id) AS at"
    )
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("at"))
    )
    assert_rows(with_row_number(df, "n", ["at"], ["key"]), expected_df.collect())
    block_sizes = (
        split_into_sorted_blocks(df, ["key", "at"]).groupBy(BLOCK).count().collect()
    )
    assert max(size for _, size in block_sizes) < 3000 / 4


def test_repeat_rows_spreads_copies_across_partitions(spark):
    df = frame(spark, "key string, times bigint", [("a", 1), ("b", 95), ("c", 10)])
    repeated_df = repeat_rows(df, "times", "copy", key="key", chunk_size=10)
    assert_rows(
        repeated_df, [(key, n + 1) for key, times in df.collect() for n in range(times)]
    )
    assert (
        repeated_df.filter("key = 'b'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_union_fills_missing_columns(spark):
    dfs = [
        frame(spark, "a int, b int", [(1, 2)]),
        frame(spark, "c int, a int", [(3, 4)]),
    ]
    assert_rows(union_by_name(dfs), [(1, 2, None), (4, None, 3)])


def test_key_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 4 = 0")
    filtered_df = prefilter_by_key_hash(df, keys_df)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 1.01 * keys_df.count()


def test_version_history_spans_multiple_blocks(spark):
    titles = ["a"] * 90 + ["b", "a", "c"] * 10 + ["c"] * 60 + ["a"]
    timestamps = [
        datetime(2024, 1, 1) + timedelta(hours=n // 7) for n in range(len(titles))
    ]
    rows = (
        {"job_url": "u", "job_title": t, "date_extracted": ts}
        for t, ts in zip(titles, timestamps)
    )
    runs = [list(run) for _, run in groupby(range(len(titles)), titles.__getitem__)]
    expected = [
        (
            "u",
            version,
            titles[run[0]],
            None,
            None,
            None,
            timestamps[run[0]],
            next_run and timestamps[next_run[0]],
            len(run),
        )
        for version, (run, next_run) in enumerate(pairwise([*runs, None]), 1)
    ]
    assert_rows(build_version_history(postings(spark, *rows)), expected)


def test_follows_long_cyclic_and_merging_chains(spark):
    successors = {n: n + 1 for n in range(300)} | {
        400: 401,
        401: 402,
        402: 401,
        500: 500,
        600: 298,
    }
    max_lengths = {
        0: None,
        1: 16,
        2: 17,
        3: 1,
        4: 0,
        284: None,
        400: None,
        500: 9,
        600: None,
        700: None,
    }
    expected = []
    for start, max_length in max_lengths.items():
        path = [start]
        while path[-1] in successors and successors[path[-1]] not in path:
            path.append(successors[path[-1]])
        expected += [
            (start, node, step) for step, node in enumerate(path[:max_length], 1)
        ]
    paths_df = follow_chains(
        frame(spark, "start bigint, max_length int", max_lengths.items()),
        frame(spark, "node bigint, successor bigint", successors.items()),
    )
    assert_rows(paths_df, expected)


def test_connected_components_on_graph_too_large_for_one_task(spark):
    rng = random.Random(3)
    chain = [f"chain {n}" for n in rng.sample(range(900), 900)]
    edges = [
        *pairwise(chain),
        *(("hub", f"leaf {n}") for n in range(600)),
        *(
            (f"node {rng.randrange(500)}", f"node {rng.randrange(500)}")
            for _ in range(300)
        ),
        ("alone", "alone"),
    ]
    edges_df = frame(spark, "a string, b string", edges).selectExpr(
        "binary(a) a", "binary(b) b"
    )
    labels_df = connected_components(edges_df, edges_per_task=150)
    components = (
        labels_df.groupBy("component")
        .agg(F.expr("collect_list(string(node))"))
        .collect()
    )
    assert sorted(sorted(nodes) for _, nodes in components) == sorted(
        map(sorted, merge_overlapping_groups(edges))
    )


def test_vacancy_groups(spark, data_dir):
    urls_by_key = {}
    for row in map(cleaned, read_rows(data_dir, "job_postings")):
        url, company = row["job_url"], row["company_name"]
        match_keys = [
            (url,),
            (company, row["job_description"]),
            (company, row["job_title"], row["location"]),
        ]
        for match_key in match_keys:
            if url is not None and None not in match_key:
                urls_by_key.setdefault(match_key, set()).add(url)
    groups = merge_overlapping_groups(urls_by_key.values())
    expected = [(url, min(group), len(group)) for group in groups for url in group]
    assert_rows(assign_vacancy_groups(spark, data_dir), expected)


@pytest.mark.parametrize("bytes_per_scan", [1000, 5])
@pytest.mark.parametrize("whole_words", [False, True])
def test_terms_match_literally_in_single_or_multiple_scans(
    spark, whole_words, bytes_per_scan
):
    texts = [
        "SQL and sql",
        "NoSQL, JavaScript",
        "C++\n(R) 100%",
        "aXb CAFÉ \\E",
        None,
        "x" * 99 + " java",
    ]
    terms = [
        "SQL",
        "SQL",
        "Java",
        "c++",
        "++\n(",
        "R",
        "a_b",
        "a.b",
        "100%",
        "café",
        "\\e",
        "",
    ]

    def contains_term(text, term):
        text, term = f" {text or ''} ".lower(), term.lower()
        boundaries = (
            text[n - 1] + text[n + len(term)]
            for n in range(len(text))
            if text.startswith(term, n)
        )
        return any(
            not whole_words or not any(c.isascii() and c.isalnum() for c in chars)
            for chars in boundaries
        )

    texts_df = frame(spark, "id int, body string", enumerate(texts))
    terms_df = frame(spark, "search_terms", [(term,) for term in terms])
    matches_df = find_terms(
        texts_df, "body", terms_df, ["id"], whole_words, bytes_per_scan
    )
    valid_terms = set(terms) - {""}
    assert_rows(
        matches_df,
        [
            (t, n)
            for n, text in enumerate(texts)
            for t in valid_terms
            if contains_term(text, t)
        ],
    )


def test_large_term_list_matches_brute_force_search(spark):
    rng = random.Random(4)
    terms = {
        "".join(rng.choices("abcÉ🚀 ", k=rng.randint(3, 14))) for _ in range(160_000)
    }
    texts = ["".join(rng.choices("abCé🚀 ", k=120)) for _ in range(20)]
    texts_df = frame(spark, "id int, body string", enumerate(texts))
    matches_df = find_terms(
        texts_df, "body", frame(spark, "search_terms", zip(terms)), ["id"]
    )
    lowercase_texts = list(enumerate(map(str.lower, texts)))
    assert len(terms) > 100_000
    assert_rows(
        matches_df,
        [(t, n) for t in terms for n, text in lowercase_texts if t.lower() in text],
    )


def test_company_name_variants_resolve_to_canonical_name(spark):
    companies = {
        "Café Nord Ltd": [
            "Café Nord Ltd",
            "CAFE NORD",
            " Cafe\u0301 Nord, Ltd. Limited",
            "cafe nord p.l.c.",
        ],
        "Hale & Sons": [
            "Hale & Sons",
            "The Hale and Sons Company",
            "Hale + Son's & Co.",
        ],
        "Orbit International": [
            "Orbit International",
            "Orbit Int'l",
            "orbit intl. inc",
        ],
        "Orbit": [],
        "Orbit Media": [],
        "Limited": [],
        "???": [],
        "!!!": [],
    }
    name_pairs = [
        (name, canonical)
        for canonical, variants in companies.items()
        for name in [canonical, *variants]
    ]
    postings_df = postings(
        spark, {}, *({"company_name": name} for name, _ in name_pairs)
    )
    resolved_df = resolve_companies(postings_df).select(
        "company_name", "canonical_name", "sightings"
    )
    assert_rows(
        resolved_df, [(*pair, count) for pair, count in Counter(name_pairs).items()]
    )
