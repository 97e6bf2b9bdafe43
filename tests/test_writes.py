"""Tests for typed writes, maintenance jobs and scratch tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructField, StructType, TimestampNTZType
from advertmart.jobs.maintenance import upsert_dates, upsert_members
from advertmart.plans.inputs import read_clean_postings
from advertmart.schema import AMOUNT, text_field
from advertmart.scratch import materialize, get_shared_folder
from advertmart.sources.tables import read_table, write_input_table
from tests.support.tables import assert_rows, frame, postings

DECLARED_SCHEMA = StructType(
    [
        text_field("name", 2),
        StructField("pay", AMOUNT),
        StructField("seen", TimestampNTZType()),
    ]
)
RAW_SCHEMA = "name string, pay string, seen string, extra int"


@pytest.mark.parametrize(
    "table, upsert",
    [("stored_members", upsert_members), ("stored_dates", upsert_dates)],
)
def test_upsert_preserves_existing_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path, table, upsert
):
    stored_df = read_table(spark, awkward_dir, table)
    batch_df = read_clean_postings(spark, awkward_dir)
    write_input_table(stored_df, str(tmp_path), table)
    upsert(batch_df, str(tmp_path))
    merged_rows = read_table(spark, str(tmp_path), table).collect()
    upsert(batch_df, str(tmp_path))
    assert set(stored_df.collect()) < set(merged_rows)
    assert_rows(read_table(spark, str(tmp_path), table), merged_rows)


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
