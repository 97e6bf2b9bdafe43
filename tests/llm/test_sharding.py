"""Test that shards are contiguous, balanced and complete."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq

from advertmart.llm import queries
from advertmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents, max_rows_per_task, run_corpus_sql
from tests.support.tables import assert_rows, read_rows


def size(text):
    return len((text or "").encode()) + 16


def test_shards_are_ordered_by_id_and_balanced_by_size(spark, rows, many_tasks):
    sharded_df = assign_shards(make_documents(spark, rows), 7)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert {row["size"] for row in actual} == {"extra"}
    ids = [(row.doc_id is not None, row.doc_id) for row in actual]
    assert ids == sorted(ids)

    total_bytes = sum(size(text) for _, text in rows)
    offset = 0
    next_slots = Counter()
    for row in actual:
        assert row.shard == (2 * offset + size(row.text)) * 7 // (2 * total_bytes)
        assert row.slot == next_slots[row.shard]
        offset, next_slots[row.shard] = offset + size(row.text), row.slot + 1


def test_written_shards_are_equally_sized_and_ordered(spark, tmp_path, many_tasks):
    rows = [(n, "ten bytes!") for n in range(120)]
    write_shards(
        assign_shards(make_documents(spark, rows), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ids = [
            n
            for file in files
            for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
        ]
        assert ids == list(range(40 * shard, 40 * shard + 40))


def test_duplicate_rows_are_distributed_across_tasks(spark, many_tasks):
    duplicates_df = spark.range(0, 4000, 1, 80).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    sharded_df = assign_shards(duplicates_df, 4)
    assert_rows(
        sharded_df.select("shard", "slot"), [divmod(n, 1000) for n in range(4000)]
    )
    assert max_rows_per_task(sharded_df) <= 1000


def test_empty_table(spark):
    assert assign_shards(make_documents(spark, []), 4).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    columns, expected = run_corpus_sql(corpus_dir, queries.BALANCED_SHARDS_SQL)
    assert_rows(queries.balanced_shards(spark, corpus_dir).select(*columns), expected)


def test_query_returns_checksum_of_each_text(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }
    actual_df = queries.balanced_shards(spark, corpus_dir).select(
        "doc_id", "text_crc32"
    )
    assert_rows(
        actual_df, [(doc_id, crc32(text.encode())) for doc_id, text in texts.items()]
    )
