"""Tests for the job posting reports against hand-computed examples."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from advertmart.plans.catalogue import QUERIES
from tests.support.tables import assert_rows, posting_rows, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

GAZETTEER = [
    (1, "York", 10.0, 10.0, None),
    (2, " YORK", 54.00000005, -1.00000005, 3),
    (3, "york", 20.0, 20.0, 3),
    (4, "York", 91.0, 0.0, 1),
    (5, "New York", 40.0, -74.0, 9),
    (6, "New", 54.2, -1.0, 1),
    (7, "Far", 54.23, -1.0, 1),
]
YORK = (Decimal("54.0000001"), Decimal("-1.0000001"))


def noon(day):
    """Return noon on the given day of January 2024 (day 1 is a Monday), or None if day is None."""
    return day and datetime(2024, 1, day, 12)


def make_sighting(url, day=None, **fields):
    return {"job_url": url, "date_extracted": noon(day), **fields}


def make_vacancy(title, board, url, day=None):
    return make_sighting(
        url,
        day,
        job_title=title,
        company_name="Acme",
        location="York",
        website_name=board,
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *rows, **tables):
        input_dir = write_tables(
            tmp_path / name, job_postings=posting_rows(*rows), **tables
        )
        return QUERIES[name](spark, input_dir)

    return run_query


def test_geocoding_whole_names(run):
    rows = (
        {"location": name} for name in ("York", "York", "york ", "York\t", "N/A", None)
    )
    assert_rows(
        run("geocode_locations", *rows, gazetteer=GAZETTEER),
        [("York", *YORK), ("york ", *YORK), ("York\t", None, None), (None, None, None)],
    )


def test_geocoding_free_text(run):
    expected_place_ids = {"near new-york": 5, "York, New York": 2, "New Old York": 6}
    expected_place_ids |= {"Yorkshire": None, "Yörk": None}
    rows = ({"location": name} for name in (*expected_place_ids, "N/A"))
    result_df = run("geocode_free_text", *rows, gazetteer=GAZETTEER)
    assert_rows(result_df.select("location", "place_id"), expected_place_ids.items())


def test_recent_postings(run):
    timestamps = [
        "2024-04-22 23:59:59.999999",
        "2024-04-23",
        "2024-04-30",
        "2024-04-30 00:00:00.000001",
    ]
    rows = (
        {"job_title": "N/A", "date_extracted": datetime.fromisoformat(ts)}
        for ts in timestamps
    )
    result_df = run("filter_recent_postings", *rows, {})
    assert_rows(result_df.select("ingest_seq", "job_title"), [(1, "N/A"), (2, "N/A")])


def test_landing_paths(run):
    rows = ({"website_name": name} for name in ("one", "one", "other"))
    assert_rows(
        run("landing_paths", *rows, job_boards=[("one", "https://www.site.example/")]),
        [
            (
                s,
                JANUARY,
                n,
                f"{s}/2024/1/1/{s}_jobs.csv",
                f"site={s}/year=2024/month=1/day=1",
            )
            for s, n in (("site", 2), ("unknown", 1))
        ],
    )


def test_lifetimes(run):
    rows = [
        *(make_sighting("u", day) for day in (16, 1, 8, 8, None)),
        make_sighting("N/A", 1),
    ]
    assert_rows(
        run("advert_lifetimes", *rows),
        [("u", 1, noon(1), noon(8), 8, 2, 3), ("u", 2, noon(16), noon(16), 1, 1, 1)],
    )


def test_weekly_turnover(run):
    rows = [
        make_sighting("a", 1),
        make_sighting("a", 7),
        make_sighting("b", 7),
        make_sighting("b", 8),
        make_sighting("a", 15),
        make_sighting("c", 29),
    ]
    assert_rows(
        run(
            "weekly_advert_turnover", *rows, make_sighting("a", 8, website_name="other")
        ),
        [
            (None, date(2024, 1, 1), 2, 2, 0, 0, 0),
            (None, date(2024, 1, 8), 1, 0, 1, 0, 1),
            (None, date(2024, 1, 15), 1, 0, 0, 1, 1),
            (None, date(2024, 1, 29), 1, 1, 0, 0, 0),
            ("other", date(2024, 1, 8), 1, 1, 0, 0, 0),
        ],
    )


def test_adverts_within_25_km(run):
    """Check the radius cutoff: 0.2 degrees of latitude is 22.2 km and 0.23 degrees is 25.6 km."""
    rows = [
        make_sighting("moved", 2, location="York", company_name="Acme"),
        make_sighting("moved", 1, location="New York"),
        make_sighting("b", location="york", company_name="Acme"),
        make_sighting("c", location="York"),
        make_sighting(None, location="York"),
    ]
    assert_rows(
        run("adverts_near_places", *rows, gazetteer=GAZETTEER),
        [(2, 3, 1), (6, 3, 1), *((place_id, 0, 0) for place_id in (1, 3, 5, 7))],
    )


def test_cross_board_vacancies_and_board_overlap(run):
    rows = [
        make_vacancy("Data  Analyst", "a", "a1"),
        make_vacancy(" data\xa0ANALYST", "b", "b1", 3),
        make_vacancy("Data Analyst", "a", "a2", 3),
        make_vacancy("Cook", "a", "a3"),
        make_vacancy("Cook", "b", None),
        make_vacancy("Pilot", "a", "a4"),
        make_vacancy("Nurse", "C", "c1"),
        make_vacancy(" ", "d", "d1"),
    ]
    assert_rows(
        run("cross_board_vacancies", *rows),
        [("data analyst", "acme", "york", 2, 3, "b", noon(3))],
    )
    assert_rows(
        run("board_overlap", *rows),
        [
            ("a", "b", 3, 2, 2, 2 / 3),
            ("C", "a", 1, 3, 0, 0.0),
            ("C", "b", 1, 2, 0, 0.0),
        ],
    )


def test_company_profiles(run):
    acme_rows = [
        make_sighting("u", 2, job_title="b", location="York", salary_range="£1"),
        make_sighting("u", 5, job_title="b", website_name="one"),
        make_sighting("v", job_title="a", salary_range="N/A"),
        make_sighting(None, job_title="A"),
    ]
    rows = [
        *(row | {"company_name": "Acme"} for row in acme_rows),
        {"company_name": "acme"},
        {},
    ]
    assert_rows(
        run("company_profiles", *rows),
        [
            ("Acme", 4, 2, 3, 1, 1, noon(2), noon(5), "a", 0.75),
            ("acme", 1, 0, 0, 0, 0, None, None, None, 1.0),
        ],
    )


def test_employer_directory(run):
    names = ["Acme Sys. Ltd", "ACMÉ systems", "ACMÉ systems", "Acme Stores", "N/A"]
    result_df = run(
        "match_employer_directory",
        *(
            {"company_name": name}
            for name in ("The Acme Sys", "Acme Systems plc", "Bolt", None)
        ),
        board_employers=[(n, "one", name) for n, name in enumerate(names)],
        name_abbreviations=[("sys", "systems")],
    )
    assert_rows(
        result_df.select(
            "entry_id", "company_key", "canonical_name", "entries", "sightings"
        ),
        [
            *((n, "acme systems", "ACMÉ systems", 3, 2) for n in range(3)),
            (3, "acme stores", "Acme Stores", 1, 0),
            (4, None, None, 0, 0),
        ],
    )


def test_employment_mix(run):
    rows = [
        {"salary_range": "£9 an hour", "date_extracted": noon(1)},
        {"salary_range": "Permanent", "date_extracted": datetime(2024, 2, 9)},
        {"salary_range": "N/A"},
    ]
    assert_rows(
        run("employment_mix_rollup", *rows),
        [
            (3, None, JANUARY, JANUARY, 1, 1, 1, 0),
            (3, None, JANUARY, FEBRUARY, 1, 1, 0, 0),
            (3, None, None, None, 1, 0, 0, 1),
            (2, None, JANUARY, None, 2, 2, 1, 0),
            (2, None, None, None, 1, 0, 0, 1),
            (1, None, None, None, 3, 2, 1, 1),
            (0, None, None, None, 3, 2, 1, 1),
        ],
    )


def test_term_demand(run):
    texts = ["sql, C++", "SQL", "NoSQL and SQL2", "N/A"]
    rows = [
        make_sighting(url, 1, job_description=text) for url, text in zip("aabc", texts)
    ]
    february_row = {
        "job_url": "a",
        "job_description": "c",
        "date_extracted": datetime(2024, 2, 9),
    }
    terms = [("SQL",), ("SQL",), ("c++",), ("",)]
    assert_rows(
        run("term_demand_by_month", *rows, february_row, search_terms=terms),
        [
            ("SQL", JANUARY, 1, 0.5),
            ("c++", JANUARY, 1, 0.5),
            ("SQL", FEBRUARY, 0, 0.0),
            ("c++", FEBRUARY, 0, 0.0),
        ],
    )


def test_top_companies(run):
    rows = [make_sighting("u", 1, company_name=name) for name in "aaabcdefghiZz"]
    assert_rows(
        run(
            "top_hiring_companies",
            *rows,
            make_sighting("v", 31, company_name="z"),
            make_sighting("w", 1),
        ),
        [
            (None, JANUARY, 1, "z", 2, 2 / 12),
            *(
                (None, JANUARY, n, name, 1, 1 / 12)
                for n, name in enumerate("Zabcdefgh", 2)
            ),
        ],
    )


def test_load_audit(run):
    february_batch = [
        make_sighting("u", 1),
        make_sighting("v", 30, job_title="x" * 256),
        make_sighting("N/A"),
    ]
    february_batch = [row | {"load_date": FEBRUARY} for row in february_batch]
    assert_rows(
        run("load_audit", make_sighting("u", 1), make_sighting(None), *february_batch),
        [(JANUARY, None, 2, 0, 0, 1, 0, 0, 1), (FEBRUARY, None, 3, 2, 31, 1, 1, 2, 1)],
    )


def test_field_completeness(run):
    rows = (
        {"job_title": t, "website_name": "N/A"}
        for t in ("🚀", "🚀", "N/a ", "", "null")
    )
    result_df = run("field_completeness", *rows, {})
    null_columns = (
        "company_name",
        "location",
        "salary_range",
        "job_url",
        "job_description",
    )
    assert_rows(
        result_df,
        [
            (None, "job_title", 6, 1, 2, 2, 4, 2.0),
            *((None, name, 6, 6, 0, 0, None, None) for name in null_columns),
        ],
    )


def test_salary_parse_coverage(run):
    texts = ["£9 - £1 a day", "£1.5 - £2,000 a day", "£3k", "N/A"]
    assert_rows(
        run("salary_parse_coverage", *({"salary_range": text} for text in texts)),
        [("£N - £N a day", 2, 1, 2, 1, "£9 - £1 a day"), ("£Nk", 1, 0, 0, 0, "£3k")],
    )
