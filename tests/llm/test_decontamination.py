"""Test benchmark decontamination against a brute-force n-gram search."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from advertmart.llm import decontamination, queries
from advertmart.llm.corpus import CORPUS_SCHEMAS
from advertmart.llm.decontamination import decontaminate, find_contamination
from advertmart.llm.words import Words
from tests.llm.corpora import make_documents, random_text, run_corpus_sql
from tests.support.tables import assert_rows, frame, read_rows

QUESTION = random_text(1, 20)


def make_benchmark(spark, items):
    return frame(spark, CORPUS_SCHEMAS["benchmark"], items)


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if (ngram := words[start : start + width]) in ngram_index:
                    hit_positions.update(range(start, start + width))
                    matched_ids.update(ngram_index[ngram])
        ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), ids_csv, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 4_000])
def test_matches_are_independent_of_broadcast_size(
    spark, rows, corpus_dir, broadcast_bytes
):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(corpus_dir, "benchmark")
    ]
    items += [
        (100, QUESTION),
        (100, QUESTION),
        (99, QUESTION.upper()),
        (101, "To and FRO!"),
    ]
    items += [
        (102, None),
        (103, "?!"),
        (None, "same line"),
        (104, "caf\xe9"),
        (105, "οδοσ"),
    ]
    ngram = " ".join(QUESTION.split()[:13])
    rows = rows + [
        (500, f"{ngram} {random_text(2, 247)}"),
        (501, f"{ngram} {random_text(2, 248)}"),
        (502, QUESTION.replace(" ", ",\n").title()),
        (503, " ".join(QUESTION.split()[:12])),
        (504, " ".join(QUESTION.split()[12:])),
    ]
    result_df = find_contamination(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        broadcast_bytes=broadcast_bytes,
    ).selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert_rows(result_df, brute_force(rows, items))


def test_text_is_not_materialized_between_benchmark_chunks(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        decontamination, "settle", lambda df: materialized.append(df) or df
    )
    benchmark_df = make_benchmark(spark, [(n, random_text(n, 20)) for n in range(8)])
    docs_df = make_documents(
        spark,
        [(1, f"{random_text(1, 20)} {random_text(5, 20)}"), (2, random_text(50, 99))],
    )
    assert_rows(
        decontaminate(docs_df, benchmark_df, broadcast_bytes=400).select("doc_id"),
        [(2,)],
    )
    assert len(materialized) > 2 and not any(
        {"text", "row"} & set(df.columns) for df in materialized
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    index = decontamination._build_index(
        pa.table({"item_id": ["1"], "text": [b"b c"]}), 13
    )
    words = decontamination._words_of(pa.array([b"a b c d b"]))
    assert [
        starts.tolist()
        for starts, _, _ in decontamination._find_occurrences(words, index)
    ] == [[1]]


def test_removes_contaminated_documents_or_spans(spark):
    low_overlap_text = f"\xe9 {QUESTION}. {random_text(3, 900)}"
    rows = [
        (1, f"Ask: {QUESTION}? Or {QUESTION}!"),
        (2, low_overlap_text),
        (3, None),
        (4, "clean"),
    ]
    docs_df = make_documents(spark, rows)
    benchmark_df = make_benchmark(spark, [(1, QUESTION)])
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows(
        clean_df.select("doc_id", "text", "spans"),
        [(*row, "extra") for row in rows[1:]],
    )
    assert_rows(
        decontaminate(docs_df, benchmark_df, cut_spans=True).select("doc_id", "text"),
        [(1, "Ask: ? Or !"), (2, low_overlap_text.replace(QUESTION, "")), *rows[2:]],
    )


def test_empty_tables(spark):
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, [(1, QUESTION)])
    ).isEmpty()
    result_df = find_contamination(
        make_documents(spark, [(1, "two words")]), make_benchmark(spark, [])
    )
    assert list(result_df.first()) == [1, 2, 0, [], [], False]


def test_query_matches_reference_sql(spark, corpus_dir):
    columns, expected = run_corpus_sql(corpus_dir, queries.BENCHMARK_CONTAMINATION_SQL)
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert result_df.columns == columns and any(row[-1] for row in expected)
    assert_rows(result_df, expected)


def test_query_hashes_sorted_item_ids(spark, corpus_dir):
    rows, items = (
        [tuple(row.values())[:2] for row in read_rows(corpus_dir, name)]
        for name in ("documents", "benchmark")
    )
    expected = [
        (row[0], sha256(row[3].encode()).hexdigest())
        for row in brute_force(rows, items)
    ]
    result_df = queries.benchmark_contamination(spark, corpus_dir)
    assert_rows(result_df.select("doc_id", "items_sha256"), expected)
