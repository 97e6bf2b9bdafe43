"""Test compaction and pruning, which bound load cost as history grows. The failure is simulated."""

from datetime import datetime

import pytest

from advertmart.jobs.reach import get_quarantined_ids
from advertmart.schema import DATE, FACT
from advertmart.sources.warehouse import DELIVERIES, QUARANTINE, Warehouse
from tests.support.tables import assert_rows, postings
from tests.support.warehouses import inject_move_failure


def add_facts(warehouse, start, end):
    facts_df = warehouse.spark.range(start, end, numPartitions=2).selectExpr(
        "md5(string(id)) AS unique_id",
        f"id AS {DATE.id_column}",
        "nullif(id % 2, 0) AS website_name_id",
    )
    warehouse.append(FACT, facts_df)


def test_small_file_compaction_recovers_from_failure(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path / "odd [name] 100%"))
    add_facts(warehouse, 0, 20_000)
    large_files = set(warehouse.scan(FACT).inputFiles())
    add_facts(warehouse, 20_000, 20_040)
    warehouse.append(
        DELIVERIES, spark.range(0, 9, 1, 3).selectExpr("string(id) AS row_id")
    )
    expected_rows = {
        name: warehouse.scan(name).collect() for name in (FACT, DELIVERIES)
    }

    inject_move_failure(monkeypatch, lambda path: "_staging" not in path)
    with pytest.raises(OSError):
        warehouse.compact_history(100_000)
    assert warehouse.compact_history(100_000) == {}

    files = set(warehouse.scan(FACT).inputFiles())
    assert large_files < files and len(files - large_files) == 2
    assert len(warehouse.scan(DELIVERIES).inputFiles()) == 1
    for name, rows in expected_rows.items():
        assert_rows(warehouse.scan(name), rows)


def test_quarantine_lookup_is_pruned_by_batch_timestamps(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    times = [datetime(2024, m, 1) for m in (1, 2, 3)]
    quarantined_df = postings(spark, *({DATE.field: time} for time in (*times, None)))
    warehouse.append(
        QUARANTINE,
        quarantined_df.selectExpr("string(ingest_seq) AS record_id", DATE.field),
    )
    batch_df = postings(spark, {DATE.field: times[0]}, {DATE.field: times[2]})
    assert_rows(get_quarantined_ids(warehouse, batch_df), zip("023"))
