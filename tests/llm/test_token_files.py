"""Test lossless round trips, sort order and ORC indexes of token files."""

import random
from itertools import accumulate
from pathlib import Path

import pyarrow.orc
import pytest

from advertmart.filesystem import hadoop_path
from advertmart.llm import queries, vocabulary
from advertmart.llm.token_files import (
    read_token_files,
    build_token_manifest,
    write_token_files,
)
from advertmart.llm.vocabulary import encode_batches, resolve_tokenizer_path
from tests.llm.corpora import checksum, make_documents, reference_token_ids
from tests.support.tables import assert_rows, read_rows


@pytest.mark.parametrize(
    "name", [queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_round_trip_in_id_order(spark, rows, tmp_path, many_tasks, name):
    output_dir = tmp_path / "tokens"
    tokenizer_path = resolve_tokenizer_path(name)
    write_token_files(
        make_documents(spark, rows), str(output_dir), tokenizer_path, end_id=1
    )

    files = sorted(output_dir.glob("*.orc"))
    stored = [row for file in files for row in pyarrow.orc.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [row["doc_id"] for row in stored] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
    expected = [
        (doc_id, [*ids, 1])
        for (doc_id, _), ids in zip(rows, reference_token_ids(tokenizer_path, rows))
    ]
    assert sorted(map(repr, expected)) == sorted(
        repr((r["doc_id"], r["ids"])) for r in stored
    )

    offsets = accumulate((len(row["ids"]) for row in stored), initial=0)
    assert_rows(
        build_token_manifest(read_token_files(spark, str(output_dir))),
        [
            (r["doc_id"], offset, len(r["ids"]), checksum(r["ids"]))
            for r, offset in zip(stored, offsets)
        ],
    )


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path, many_tasks):
    duplicates_df = spark.range(0, 4000, 1, 80).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    output_dir = tmp_path / "tokens"
    write_token_files(
        duplicates_df,
        str(output_dir),
        resolve_tokenizer_path(queries.TRAINING_TOKENIZER),
        end_id=1,
    )
    row_counts = [pyarrow.orc.ORCFile(file).nrows for file in output_dir.glob("*.orc")]
    assert sum(row_counts) == 4000 and max(row_counts) <= 1000


def test_caching_encoder_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(vocabulary, "_CHUNK_BYTES", 2_000)
    monkeypatch.setattr(vocabulary, "_REMEMBERED_BYTES", 5_000)
    rng = random.Random(1)
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    fragments = [
        *"   \n'sSaAt1.,!=<|>\xa0İΣé",
        "'ll",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
    ]

    def random_fragment():
        return (
            rng.choice(fragments) if rng.random() < 0.9 else chr(rng.randrange(0x3000))
        )

    rows = [(n, "".join(random_fragment() for _ in range(30))) for n in range(3000)]
    rows += [
        (n, f"{chr(n)} a{chr(n)}{chr(n)}b J{chr(n)} T{chr(n)}") for n in range(0x500)
    ]
    batch = pyarrow.record_batch({"text": [text for _, text in rows]})
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    assert vocabulary._CachingEncoder(tokenizer_json, 0).is_wordwise
    encoded = pyarrow.Table.from_batches(encode_batches([batch], tokenizer_json, 0))
    assert encoded["ids"].to_pylist() == [
        [*ids, 0] for ids in reference_token_ids(tokenizer_path, rows)
    ]


def test_doc_id_lookups_can_use_orc_indexes(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    rows = [(2 * n, f"text {n}") for n in range(2500)]
    write_token_files(
        make_documents(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(queries.TRAINING_TOKENIZER),
        end_id=1,
    )
    actual_df = read_token_files(spark, str(output_dir), doc_ids=[4, 5, 4000])
    assert sorted(row.doc_id for row in actual_df.collect()) == [4, 4000]
    assert "In(doc_id" in actual_df._jdf.queryExecution().executedPlan().toString()

    orc = spark._jvm.org.apache.orc.OrcFile
    _, file = hadoop_path(spark, str(next(output_dir.glob("*.orc"))))
    reader = orc.createReader(file, orc.readerOptions(spark._jsc.hadoopConfiguration()))
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (s.getColumn(), s.getKind().name()) for s in footer.getStreamsList().toArray()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert footer.getColumns(4).getKind().name() == "DIRECT_V2"
    assert reader.getRowIndexStride() == 1000


def test_empty_table(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents(spark, []),
        output_dir,
        resolve_tokenizer_path(queries.TRAINING_TOKENIZER),
        1,
    )
    assert build_token_manifest(read_token_files(spark, output_dir)).isEmpty()


def test_query_matches_reference_manifest(spark, corpus_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")
    )
    ids_per_doc = [
        [*ids, 1]
        for ids in reference_token_ids(
            resolve_tokenizer_path(queries.TRAINING_TOKENIZER), rows
        )
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row[0], offset, len(ids), checksum(ids))
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert_rows(queries.token_file_manifest(spark, corpus_dir), expected)
