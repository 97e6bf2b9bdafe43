"""Tests for the warehouse maintenance queries against hand-computed examples."""

from datetime import date, datetime

from advertmart.plans import dimensions, upkeep
from advertmart.schema import ID_COLUMNS, TEXT_DIMENSIONS
from tests.support.tables import assert_rows, posting_rows, write_tables

TITLE, COMPANY = "dim_job_title", "dim_company"
JUNE = datetime(2023, 6, 1, 9)
OCTOBER = datetime(2023, 10, 1)

MEMBERS = [
    (TITLE, 5, "a"),
    (TITLE, 5, "a"),
    (TITLE, 2, "a"),
    (TITLE, 2, "A"),
    (TITLE, 9, None),
    (TITLE, 7, None),
    (TITLE, None, "no id"),
    (COMPANY, 7, "a"),
]
BATCH = posting_rows(
    *({"job_title": title} for title in ("new", "a", "N/A", "no id", "new"))
)
OTHER_DIMENSIONS = ("dim_location", "dim_job_url", "dim_description", "dim_website")


def test_primary_keys(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        stored_members=MEMBERS,
        stored_dates=[(1, "d", JUNE), (1, "D", JUNE), (2, None, JUNE), (3, None, None)],
        stored_facts=[{"unique_id": key} for key in "fgf"],
    )
    assert_rows(
        upkeep.check_primary_keys(spark, input_dir),
        [
            (TITLE, "5", 2),
            (TITLE, "2", 2),
            (TITLE, None, 1),
            ("dim_date", None, 2),
            ("fact_job_data", "f", 2),
        ],
    )


def test_foreign_keys(spark, tmp_path):
    orphan = {"job_title_id": 3, "company_name_id": 5, "date_uuid": "D"}
    facts = [{"job_title_id": 5, "date_uuid": "d"}, orphan, orphan, {"job_title_id": 4}]
    input_dir = write_tables(
        tmp_path,
        stored_members=MEMBERS,
        stored_dates=[(1, "d", JUNE)],
        stored_facts=facts,
    )
    unreferenced_dimensions = [
        d for d in TEXT_DIMENSIONS if d.table in OTHER_DIMENSIONS
    ]
    assert_rows(
        upkeep.check_foreign_keys(spark, input_dir),
        [
            ("job_title_id", TITLE, 4, 0, 3, 2, False),
            ("company_name_id", COMPANY, 2, 2, 2, 1, False),
            ("date_uuid", "dim_date", 3, 1, 2, 1, False),
            *(
                (d.id_column, d.table, 0, 4, 0, 0, True)
                for d in unreferenced_dimensions
            ),
        ],
    )


def test_deduplicates_members_and_renumbers_keys(spark, tmp_path):
    input_dir = write_tables(tmp_path, stored_members=MEMBERS)
    assert_rows(
        upkeep.dedup_dimension_members(spark, input_dir),
        [
            (TITLE, 2, "a", 2, True),
            (TITLE, 5, "a", 2, False),
            (TITLE, 2, "A", 2, True),
            (TITLE, 7, None, 7, True),
            (TITLE, 9, None, 7, False),
            (COMPANY, 7, "a", 7, True),
        ],
    )
    assert_rows(
        upkeep.renumber_dimension_keys(spark, input_dir),
        [
            *((TITLE, *ids) for ids in ((2, 1, 2), (5, 2, 2), (7, 3, 1), (9, 4, 1))),
            (COMPANY, 7, 1, 1),
        ],
    )


def test_merges_batch_with_stored_members_and_counts_overlap(spark, tmp_path):
    input_dir = write_tables(tmp_path, stored_members=MEMBERS, job_postings=BATCH)
    assert_rows(
        dimensions.offset_and_union_members(spark, input_dir),
        [
            (TITLE, "a", 2, "stored"),
            (TITLE, "A", 2, "stored"),
            (TITLE, None, 7, "stored"),
            (TITLE, "new", 10, "batch"),
            (TITLE, "no id", 13, "batch"),
            (COMPANY, "a", 7, "stored"),
            (COMPANY, None, 8, "batch"),
            *((name, None, 1, "batch") for name in OTHER_DIMENSIONS),
        ],
    )
    assert_rows(
        dimensions.batch_overlap_counts(spark, input_dir),
        [
            (TITLE, 7, 4, 4, 3, 5, False),
            (COMPANY, 1, 1, 1, 0, 2, True),
            *((name, 0, 0, 1, 0, 1, True) for name in OTHER_DIMENSIONS),
        ],
    )


def test_denormalizes_stored_facts(spark, tmp_path):
    base_fact = dict.fromkeys(ID_COLUMNS, 7) | {"job_description_id": None}
    overrides = [
        {"job_title_id": 2},
        {"job_title_id": 5},
        {"date_extracted_id": 8},
        {"date_extracted_id": 9, "salary_range": "N/A"},
        {"location_id": 1, "salary_range": "unknown place"},
        {"job_url_id": None, "salary_range": "no URL"},
    ]
    input_dir = write_tables(
        tmp_path,
        stored_members=MEMBERS + [(name, 7, None) for name in OTHER_DIMENSIONS],
        stored_dates=[(7, None, JUNE), (8, None, None), (9, None, OCTOBER)],
        stored_facts=[base_fact | override for override in overrides],
    )
    denormalized_df = upkeep.denormalize_stored_facts(spark, input_dir)
    assert_rows(
        denormalized_df.select("job_title", "salary_range", "date", "date_position"),
        [
            ("a", None, date(2023, 6, 1), 1),
            ("A", None, date(2023, 6, 1), 1),
            (None, "N/A", date(2023, 10, 1), 3),
            (None, None, None, 4),
        ],
    )


def test_archives_old_sightings(spark, tmp_path):
    old_fact = {
        "unique_id": "old",
        "date_uuid": "june",
        "job_title_id": 5,
        "company_name_id": 7,
    }
    facts = [
        old_fact,
        old_fact,
        {"unique_id": "two dates", "date_uuid": "cutoff", "date_extracted_id": 2},
        {"unique_id": "undated", "company_name_id": 7},
    ]
    dates = [
        (1, "june", JUNE),
        (2, None, JUNE),
        (3, "cutoff", OCTOBER),
        (4, "unused", JUNE),
    ]
    members = [*MEMBERS[:2], *MEMBERS[-2:]]
    input_dir = write_tables(
        tmp_path, stored_members=members, stored_dates=dates, stored_facts=facts
    )
    assert_rows(
        upkeep.archive_old_sightings(spark, input_dir),
        [
            ("archive", "fact_job_data", "old", 2),
            ("archive", "dim_date", "june", 1),
            ("archive", TITLE, "5", 2),
            ("archive", COMPANY, "7", 1),
            ("live", COMPANY, "7", 1),
            ("live", TITLE, None, 1),
            ("live", "fact_job_data", "two dates", 1),
            ("live", "fact_job_data", "undated", 1),
            *(("live", "dim_date", key, 1) for key in (None, "cutoff", "unused")),
        ],
    )
