"""Tests for the shuffle, broadcast and write behaviour of warehouse loads."""

from datetime import datetime
from uuid import UUID

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from advertmart.functions.identity import pack_key, unpack_key
from advertmart.jobs import load
from advertmart.operators.members import (
    first_seen,
    with_description_key,
    assign_member_ids,
    assign_new_member_ids,
)
from advertmart.operators.star import (
    POSTING_ROW,
    denormalize,
    assign_fact_ids,
    resolve_posting_keys,
    split_members,
)
from advertmart.schema import DATE, DESCRIPTION_KEY, DIMENSIONS, FACT, TEXT_FIELDS
from advertmart.scratch import materialize
from advertmart.sources.warehouse import DELIVERIES, Warehouse
from tests.support.plans import exchanged_columns, count_shuffled_rows
from tests.support.tables import assert_rows, frame, postings, settings
from tests.support.warehouses import make_loader, postings_with_urls

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SIGHTINGS = [
    dict.fromkeys(TEXT_FIELDS, f"text {n % 2}")
    | {DATE.field: datetime(2024, 1, 1, n % 3)}
    for n in range(600)
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    loader = make_loader(Warehouse(spark, str(warehouse_dir)))
    loader.load(postings(spark, *SIGHTINGS), name="first")
    return loader, warehouse_dir


def test_pack_key_compacts_uuids_and_is_lossless(spark):
    letters = "abcdefghijklmnop"
    uuid = str(UUID(bytes=letters.encode()))
    texts = [
        uuid,
        uuid.upper(),
        f"{uuid}\n",
        letters,
        letters[1:],
        f"{letters}\0",
        "é" * 8,
    ]
    texts += ["", None]
    packed_df = frame(spark, "text string", zip(texts)).withColumn(
        "key", pack_key(F.col("text"))
    )
    keys = dict(packed_df.collect())
    assert len(keys[uuid]) == 16 and packed_df.select("key").distinct().count() == len(
        texts
    )
    assert_rows(packed_df.select("text", unpack_key(F.col("key"))), zip(texts, texts))


def test_resolves_ids_without_shuffling_full_rows(spark):
    keyed_df = with_description_key(postings(spark, *SIGHTINGS))
    keyed_df = materialize(keyed_df.withColumn(POSTING_ROW, F.col("ingest_seq")))
    members = split_members(
        assign_member_ids(first_seen(keyed_df, DIMENSIONS)), DIMENSIONS
    )
    with settings(spark, NO_BROADCASTS):
        assert not exchanged_columns(assign_fact_ids(keyed_df)) & {
            *TEXT_FIELDS,
            DESCRIPTION_KEY,
        }
        keys_df = resolve_posting_keys(keyed_df, members)
        ids_df = keys_df.select(
            POSTING_ROW, "job_url_id", "job_description_id", DATE.id_column
        )
        assert_rows(ids_df, [(n, n % 2 + 1, n % 2 + 1, n % 3 + 1) for n in range(600)])


def test_denormalize_does_not_shuffle_facts_per_dimension(spark, loaded):
    with settings(spark, NO_BROADCASTS):
        denormalized_df = denormalize(loaded[0].warehouse.tables())
        assert (
            len(denormalized_df.collect()) == 600
            and count_shuffled_rows(denormalized_df) < 5 * 600
        )


def test_tables_use_zstd_compression(loaded):
    footers = map(pq.read_metadata, loaded[1].rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_replay_builds_no_fact_rows(spark, loaded, monkeypatch):
    loader, _ = loaded
    monkeypatch.setattr(
        load, "fact_rows", lambda *_, **__: pytest.fail("facts were built")
    )
    loader.load(postings(spark, *SIGHTINGS), name="again")
    assert loader.warehouse.scan(FACT).count() == 600
    delivery_counts_df = (
        loader.warehouse.scan(DELIVERIES).groupBy("load_name", "is_new").count()
    )
    assert_rows(delivery_counts_df, [("first", True, 600), ("again", False, 600)])


def test_existing_members_keep_ids_and_new_members_get_sequential_ids(spark):
    schema = "dim_name string, member_key string, first_seq bigint, member_id bigint"
    matched_df = frame(
        spark, schema, [("d", "a", 3, None), ("d", None, 2, 4), ("d", "b", 1, None)]
    )
    result_df = assign_new_member_ids(matched_df, {"d": 7}).select(
        "member_key", "member_id", "is_new"
    )
    assert_rows(result_df, [("a", 9, True), (None, 4, False), ("b", 8, True)])


def test_duplicates_exceeding_chunk_size_all_load_as_facts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(load, "COPIES_PER_CHUNK", 2)
    warehouse = Warehouse(spark, str(tmp_path))
    make_loader(warehouse).load(postings_with_urls(spark, *"abaaa"))
    fact_counts_df = (
        warehouse.scan(FACT).groupBy("job_url_id").agg(F.count_distinct("unique_id"))
    )
    assert_rows(fact_counts_df, [(1, 4), (2, 1)])
