"""Tests for bucketed dimension tables and their id metadata."""

import re

import pytest

from advertmart.cli import main
from advertmart.operators.keys import verify_keys
from advertmart.schema import FACT, URL
from advertmart.sources.member_table import MemberTable
from advertmart.sources.warehouse import Warehouse
from tests.support.tables import assert_rows, frame, postings
from tests.support.warehouses import make_loader, postings_with_urls


def list_bucket_ids(table_dir):
    return sorted(
        int(re.search(r"_(\d+)\.c", file.name)[1])
        for file in table_dir.glob("*.parquet")
    )


def test_loads_skip_inspection_of_stored_dimensions(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(MemberTable, "_examine")
    warehouse_dir = tmp_path / "odd [name] 100%"
    tables_before = spark.catalog.listTables()
    loader = make_loader(Warehouse(spark, str(warehouse_dir), buckets=3))
    loader.load(postings_with_urls(spark, *map(str, range(40))))
    make_loader(Warehouse(spark, str(warehouse_dir))).load(
        postings_with_urls(spark, *map(str, range(20, 80)))
    )
    assert list_bucket_ids(warehouse_dir / URL.table) == [0, 0, 1, 1, 2, 2]

    assert main(["compact", "--warehouse", str(warehouse_dir), "--buckets", "5"]) == 0
    assert list_bucket_ids(warehouse_dir / URL.table) == [0, 1, 2, 3, 4]
    loader.load(postings_with_urls(spark, "7", "80"))
    assert_rows(loader.warehouse.scan(URL.table), [(n + 1, str(n)) for n in range(81)])
    assert loader.warehouse.members(URL).summary() == ({URL.table: 81}, True)
    assert all(
        table.isTemporary or table in tables_before
        for table in spark.catalog.listTables()
    )


def test_unbucketed_warehouse_is_migrated_once(spark, tmp_path):
    source_loader = make_loader(Warehouse(spark, str(tmp_path / "source")))
    source_loader.load(postings_with_urls(spark, "a", "b"))
    for name, table_df in source_loader.warehouse.tables().items():
        table_df.write.parquet(str(tmp_path / "plain" / name))
    warehouse = Warehouse(spark, str(tmp_path / "plain"))
    make_loader(warehouse).load(postings_with_urls(spark, "c", "b"))
    assert_rows(warehouse.scan(URL.table), enumerate("abc", 1))
    assert_rows(warehouse.scan(FACT).select(URL.id_column), [(1,), (2,), (3,)])
    verify_keys(warehouse.tables())
