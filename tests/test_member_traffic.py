"""Tests for shuffle and write volume when storing many new dimension members."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from advertmart.filesystem import HIGH_COMPRESSION_CODEC
from advertmart.operators import joins
from advertmart.schema import DESCRIPTION
from advertmart.scratch import materialize, scratch_scope
from advertmart.sources.warehouse import Warehouse
from tests.support.tables import assert_rows, frame, postings
from tests.support.warehouses import make_loader, capture_dimension_exchanges


def test_new_descriptions_above_broadcast_threshold_are_shuffled_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    exchanges = capture_dimension_exchanges(monkeypatch)
    warehouse = Warehouse(spark, str(tmp_path), buckets=3)
    texts = ["a" * 100, None, "b", "c" * 64]
    make_loader(warehouse).load(
        postings(spark, *({DESCRIPTION.field: text} for text in texts * 3))
    )
    assert_rows(warehouse.scan(DESCRIPTION.table), enumerate(texts, 1))
    text_exchanges = [
        cols
        for cols in exchanges[DESCRIPTION.table]
        if cols & {DESCRIPTION.field, "first"}
    ]
    assert text_exchanges == [{DESCRIPTION.field}]


def test_bitmap_filter_keeps_only_exact_matches(spark, monkeypatch):
    matching_ids = [-(2**63), -65, -1, 0, 63, 64, 2**63 - 1]
    other_ids = [-64, -2, 1, 127, 2**40, None]
    df, ids_df = (
        frame(spark, "n bigint", zip(ids))
        for ids in (matching_ids + other_ids, matching_ids)
    )
    assert_rows(joins.filter_by_bitmap(df, "n", ids_df), zip(matching_ids))
    monkeypatch.setattr(joins, "BROADCAST_HASHES", 5)
    assert joins.filter_by_bitmap(df, "n", ids_df) is None


def test_high_compression_scratch_tables_delta_encode_increasing_ids(spark):
    with scratch_scope(spark, HIGH_COMPRESSION_CODEC):
        ids_df = materialize(spark.range(50_000, numPartitions=1))
        assert ids_df.agg(F.sum("id")).first()[0] == sum(range(50_000))
        (metadata,) = map(pq.read_metadata, ids_df.inputFiles())
    assert metadata.row_group(0).column(0).total_compressed_size < 1_000
