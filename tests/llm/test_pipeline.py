"""Test that every pipeline stage takes effect. The documents and email address are synthetic."""

from collections import Counter
from itertools import batched, pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from advertmart.llm.corpus import CORPUS_SCHEMAS
from advertmart.llm.queries import SURROGATE_KEY_SETTING, TRAINING_TOKENIZER
from advertmart.llm.vocabulary import resolve_tokenizer_path
from advertmart.scratch import new_temp_folder
from tests.llm.corpora import checksum, reference_token_ids, random_text
from tests.support.tables import arrow_table, assert_rows, read_rows, settings

EMAIL_ADDRESS = "someone@mail.example.org"


def write_corpus(data_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        schema = CORPUS_SCHEMAS[name]
        if name == "documents":
            schema += ", n_entities string"
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    question = random_text(50, 20)
    original = random_text(51, 300)
    texts = {doc_id: random_text(doc_id, 80) for doc_id in range(6)}
    texts |= {
        doc_id: random_text(doc_id, 80).replace(" ", " | ") for doc_id in range(10, 16)
    }
    texts |= {20: None, 21: "too short", 22: "again and " * 60}
    texts |= {30: original, 31: original, 32: f"{original} and more"}
    texts |= {
        40: f"{random_text(52, 80)} {question}",
        41: f"{random_text(53, 900)} {question}",
    }
    texts |= {50: f"{random_text(54, 80)} Anna Quillby, {EMAIL_ADDRESS}"}
    input_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, "web", len(text or ""), "extra")
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id < 10), 0) for doc_id in (*range(5), *range(10, 15))
        ],
        benchmark=[(1, question)],
    )
    inputs = []

    def capture_inputs(stage):
        def run(spark, docs_df, data_dir):
            inputs.append({row.doc_id: row for row in docs_df.collect()})
            return stage(spark, docs_df, data_dir)

        return run

    stages = [(name, capture_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(spark, input_dir)

    dropped_ids = [
        sorted(before.keys() - after.keys())
        for before, after in zip(inputs, inputs[1:])
    ]
    assert dropped_ids == [[*range(10, 16), 20, 21, 22], [31, 32], [40], []]
    initial_docs, final_docs = inputs[0], inputs[-1]
    assert [
        doc_id
        for doc_id in final_docs
        if final_docs[doc_id].asDict() != initial_docs[doc_id].asDict()
    ] == [50]
    assert (
        EMAIL_ADDRESS not in final_docs[50].text
        and "Quillby" not in final_docs[50].text
    )
    assert final_docs[50][2:] == (None, "web", len(final_docs[50].text), "extra")

    rows = [(doc_id, row.text) for doc_id, row in final_docs.items()]
    encoded = zip(
        final_docs,
        reference_token_ids(resolve_tokenizer_path(TRAINING_TOKENIZER), rows),
    )
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id", "ids_crc32"),
        [(doc_id, checksum([*token_ids, 0][:2048])) for doc_id, token_ids in encoded],
    )


def test_written_sequences_match_tokenized_output_documents(spark, tmp_path):
    texts = [random_text(n, 60 + 150 * n) for n in range(8)]
    texts += [texts[0], None, f"{random_text(8, 80)} {EMAIL_ADDRESS}"]
    rows = [
        (doc_id, text, "en", "web", None, "extra") for doc_id, text in enumerate(texts)
    ]
    output_dir = tmp_path / "result"
    input_dir = write_corpus(tmp_path, documents=rows)
    with pytest.raises(ValueError, match=SURROGATE_KEY_SETTING):
        corpus_pipeline.write_training_data(spark, input_dir, str(output_dir))
    with settings(spark, {SURROGATE_KEY_SETTING: "made up for the test"}):
        corpus_pipeline.write_training_data(spark, input_dir, str(output_dir))

    output_docs = {
        row["doc_id"]: row["text"] for row in read_rows(str(output_dir), "documents")
    }
    assert (
        sorted(output_docs) == [*range(8), 10] and EMAIL_ADDRESS not in output_docs[10]
    )
    encoded = reference_token_ids(
        resolve_tokenizer_path(TRAINING_TOKENIZER), output_docs.items()
    )
    expected = [
        (doc_id, chunk)
        for doc_id, token_ids in zip(output_docs, encoded)
        for chunk in batched([*token_ids, 0], 2048)
    ]
    actual = []
    for row in read_rows(str(output_dir), "sequences"):
        assert len(row["ids"]) <= 2048
        bounds = pairwise([*row["offsets"], len(row["ids"])])
        actual += [
            (doc_id, tuple(row["ids"][start:end]))
            for doc_id, (start, end) in zip(row["doc_ids"], bounds)
        ]
    assert sorted(actual) == sorted(expected) and len(expected) > len(output_docs)


def test_handles_edge_case_rows_and_cleans_up_intermediate_data(spark, tmp_path):
    rows = [
        (None, random_text(1, 70)),
        (5, random_text(2, 70)),
        (5, random_text(3, 70)),
        (6, random_text(4, 90_000)),
    ]
    scratch_dir = Path(urlparse(new_temp_folder(spark, "any")).path).parent
    existing_paths = set(scratch_dir.iterdir())
    token_counts = Counter()
    input_dir = write_corpus(tmp_path, documents=[*rows, *rows[:2], (None, None)])
    packed_df = corpus_pipeline.run(spark, input_dir)
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(resolve_tokenizer_path(TRAINING_TOKENIZER), rows)
    ):
        token_counts[doc_id] += len(token_ids) + 1
    assert_rows(packed_df.groupBy("doc_id").sum("length"), token_counts.items())
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
