"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import datetime

import pytest

from advertmart.jobs.reach import lookup_dimension_members
from advertmart.operators import joins
from advertmart.operators.members import (
    first_seen,
    with_description_key,
    with_descriptions,
)
from advertmart.operators.pages import (
    parse_advert_pages,
    filter_advert_links,
    extract_page_links,
)
from advertmart.operators.repair import mark_duplicates, remap_facts
from advertmart.operators.star import resolve_keys
from advertmart.plans.catalogue import QUERIES
from advertmart.plans.inputs import boards
from advertmart.schema import COMPANY, DATE, DIMENSIONS, TEXT_DIMENSIONS, TEXT_FIELDS
from advertmart.scratch import materialize
from advertmart.sources import member_table
from advertmart.sources.landing import LandingStore
from advertmart.sources.tables import read_table
from advertmart.sources.warehouse import Warehouse
from tests.support.plans import (
    exchanged_columns,
    get_executed_plan,
    count_shuffled_rows,
)
from tests.support.tables import assert_rows, frame, postings, settings, write_files

# Disable auto-broadcast and lower the AQE thresholds so Spark plans small inputs like large tables.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield spark.range(0, 60_000, numPartitions=8).selectExpr(
            "id", "IF(id % 3 = 0, 0, id) AS key"
        )


def uses_skew_join(df) -> bool:
    df.collect()
    return "skew=true" in get_executed_plan(df)


def test_key_lookup_uses_skew_join_for_hot_company_key(skewed):
    sightings_df = skewed.selectExpr("id", "string(key) AS company_name")
    members_df = skewed.selectExpr(
        "id AS company_name_id", "string(id) AS company_name"
    )
    assert uses_skew_join(resolve_keys(sightings_df, {COMPANY: members_df}))


def test_chained_dimension_lookups_all_use_skew_joins(skewed):
    key_exprs = (f"string(key) AS {d.key_column}" for d in DIMENSIONS)
    sightings_df = skewed.selectExpr("sha2(string(id), 256) AS sighting", *key_exprs)
    members_by_dimension = {
        d: skewed.selectExpr(f"id AS {d.id_column}", f"string(id) AS {d.key_column}")
        for d in DIMENSIONS
    }
    facts_df = resolve_keys(sightings_df, members_by_dimension)
    facts_df.collect()
    assert get_executed_plan(facts_df).count("skew=true") == len(DIMENSIONS)


def test_repair_uses_skew_joins_for_hot_values_and_ids(skewed):
    members_df = skewed.selectExpr(
        "'d' AS dim_name", "id AS member_id", "string(key) AS member_value"
    )
    assert uses_skew_join(mark_duplicates(members_df))
    id_mappings = {COMPANY: skewed.selectExpr("id AS old_id", "id AS new_id")}
    assert uses_skew_join(
        remap_facts(skewed.toDF("id", "company_name_id"), id_mappings)
    )


@pytest.mark.parametrize(
    "name",
    """advert_lifetimes adverts_near_places board_overlap company_profiles cross_board_vacancies
    geocode_free_text role_demand_by_day salary_bounds top_hiring_companies
    weekly_advert_turnover""".split(),
)
def test_reports_avoid_description_scans_python_udfs_and_nested_loop_joins(
    spark, awkward_dir, name
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("job_description|Python|Cartesian|NestedLoop", plan)


def test_term_matching_uses_one_scan_without_shuffle_or_join(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = get_executed_plan(QUERIES["match_search_terms"](spark, awkward_dir))
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert not re.search("job_description|Exchange|Join", plan)


def test_date_filter_is_pushed_down(spark, awkward_dir):
    plan = get_executed_plan(QUERIES["filter_recent_postings"](spark, awkward_dir))
    assert "GreaterThanOrEqual(date_extracted" in plan


def test_pages_are_parsed_once_and_not_shuffled(spark, awkward_dir):
    pages_df = read_table(spark, awkward_dir, "advert_pages")
    job_boards = boards(spark, awkward_dir)
    for df in (
        parse_advert_pages(pages_df, job_boards),
        filter_advert_links(extract_page_links(pages_df, job_boards)),
    ):
        plan = get_executed_plan(df)
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
        assert plan.count("XPath") == len(job_boards)


def test_descriptions_are_shuffled_only_above_broadcast_threshold(spark, monkeypatch):
    texts = ["a" * 100, None, "a" * 100, "b"]
    batch_df = postings(spark, *({"job_description": text} for text in texts))
    new_members_df = with_description_key(batch_df).filter("ingest_seq < 2")
    new_members_df = new_members_df.selectExpr(
        "ingest_seq AS first_seq", "job_description_key"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        broadcast_df = with_descriptions(new_members_df, batch_df)
        assert "job_description" not in exchanged_columns(broadcast_df)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    shuffled_df = with_descriptions(new_members_df, batch_df)
    assert "Broadcast" not in get_executed_plan(
        shuffled_df
    ) and "partial_first(job_description" in get_executed_plan(shuffled_df)
    for df in (broadcast_df, shuffled_df):
        assert_rows(df.select("first_seq", "job_description"), enumerate(texts[:2]))


def test_only_records_at_block_boundaries_are_shuffled(spark, tmp_path):
    csv_text = "job_url,location\n" + 'u,"two\nlines"\n' * 6_000
    store = LandingStore(spark, write_files(tmp_path, {"a.csv": csv_text}))
    records_df = store.read(store.files())
    assert len(records_df.collect()) == 6_000 and count_shuffled_rows(records_df) == 1


@pytest.mark.parametrize(
    "rows_per_bucket, join", [(100, "ShuffledHash"), (0, "SortMerge")]
)
def test_bucketed_dimension_lookup_shuffles_only_the_batch(
    spark, tmp_path, monkeypatch, rows_per_bucket, join
):
    monkeypatch.setattr(member_table, "BROADCAST_ROWS", rows_per_bucket)
    warehouse = Warehouse(spark, str(tmp_path), buckets=3)
    days = [datetime(2024, 1, n) for n in (1, 2, 3)]
    texts = ["A" * 70, "B", None]
    for d in DIMENSIONS:
        data_type, values = ("timestamp_ntz", days) if d == DATE else ("string", texts)
        members_df = frame(
            spark, f"{d.id_column} bigint, {d.field} {data_type}", enumerate(values, 1)
        )
        warehouse.append(d.table, members_df)
    batch_df = postings(
        spark, dict.fromkeys(TEXT_FIELDS, texts[0]) | {DATE.field: days[1]}, {}
    )
    batch_members_df = materialize(
        first_seen(with_description_key(batch_df), DIMENSIONS)
    )
    with settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        matched_df = lookup_dimension_members(warehouse, batch_members_df).select(
            "dim_name", "member_id"
        )
        expected_text_members = [
            (d.table, member_id) for d in TEXT_DIMENSIONS for member_id in (1, 3)
        ]
        assert_rows(matched_df, [*expected_text_members, (DATE.table, 2)])
        plan = get_executed_plan(matched_df)
    assert plan.count("Bucketed: true") == plan.count(f"{join}Join") == len(DIMENSIONS)
    assert count_shuffled_rows(matched_df) == batch_members_df.count()
    assert (
        "job_description:" not in plan and "GreaterThanOrEqual(date_extracted" in plan
    )
