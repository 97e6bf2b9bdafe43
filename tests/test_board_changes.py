"""Work lists, extra fields and corrections, on two small boards that are made up for the tests."""

from datetime import datetime

import pytest

from advertmart.cli import main
from advertmart.plans import extraction
from advertmart.sources.warehouse import Warehouse
from tests.support.awkward import BOARDS
from tests.support.tables import assert_rows, write_tables

SITE = "https://jobs.example/"
MARCH = datetime(2024, 3, 5)
APRIL = datetime(2024, 4, 1)


def listing(next_page, *adverts):
    cards = "".join(
        f"<div class=card><a rel=ad href={advert}></a></div>" for advert in adverts
    )
    return f"{cards}<a rel=next href={next_page}></a>"


def advert_html(title, old_salary, new_salary):
    salaries = f"<dl><dd>{old_salary}</dl><b>{new_salary}</b>"
    return f"<main><h1>{title}</h1></main>{salaries}<ol><li>x<li>y"


def pages(*rows):
    return [
        (n, board, SITE + url, time, html)
        for n, (board, url, time, html) in enumerate(rows)
    ]


TABLES = {
    "job_boards": [BOARDS[0], BOARDS[1] | {"number_of_pages": 1}],
    "board_searches": [
        (1, "one", "", SITE + "p1", APRIL),
        (2, "one", "", SITE + "p2", MARCH),
        (3, "two", "", SITE + "p1", MARCH),
        (4, "two", "", SITE + "gone", MARCH),
        (5, "unknown", "", SITE + "p1", MARCH),
    ],
    "listing_pages": pages(
        ("one", "p1", MARCH, listing("p2", *"aabcd", "lost", "lost", "notice")),
        ("one", "p2", MARCH, listing("p3")),
        ("one", "p2", APRIL, None),
        ("two", "p1", MARCH, listing("beyond", "a", "wide")),
    ),
    "advert_pages": pages(
        ("one", "a", APRIL, advert_html("A", "", "superseded")),
        ("one", "a", APRIL, advert_html("A", "", "£5 - £7 an hour")),
        ("one", "b", MARCH, advert_html("B", "Permanent", "too early")),
        ("one", "c", APRIL, advert_html("C", "Permanent", "x" * 256)),
        ("one", "d", APRIL, advert_html("D", "Permanent", "None")),
        ("one", "notice", MARCH, "Try again later"),
        ("two", "a", MARCH, ""),
        ("two", "a", APRIL, advert_html("E", "Permanent", "other board")),
        ("two", "wide", APRIL, advert_html("F" * 256, "", "")),
    ),
}


def test_end_to_end_run_extracts_extra_fields_from_board_config(spark, tmp_path):
    board_configs = [BOARDS[1] | {"extra_xpaths": {"note": "//b"}}]
    data_dir = write_tables(
        tmp_path / "tables", **TABLES | {"job_boards": board_configs}
    )
    landing_dir = str(tmp_path / "landing")
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        main(
            [
                "run",
                "--data",
                data_dir,
                "--landing",
                landing_dir,
                "--warehouse",
                warehouse_dir,
            ]
        )
        == 0
    )
    landing_df = Warehouse(spark, warehouse_dir).landing()
    assert_rows(landing_df.select("job_title", "note"), [("E", "other board")])


def test_unparseable_pages_are_reported_without_blocking_other_pages(spark, tmp_path):
    nested_html = advert_html("Deep", "", "") + "<p>" + "<span>" * 100_000
    text_selectors = dict.fromkeys(
        ("next_xpath", "company_xpath"), "//p[contains(., 'Next')]"
    )
    tables = {
        "job_boards": [BOARDS[0] | text_selectors, BOARDS[1]],
        "listing_pages": pages(
            ("one", "p1", MARCH, nested_html), ("two", "p1", MARCH, None)
        ),
        "advert_pages": pages(
            ("one", "a", MARCH, nested_html), ("two", "a", MARCH, nested_html)
        ),
    }
    data_dir = write_tables(tmp_path, **tables)
    assert_rows(
        extraction.unreadable_pages(spark, data_dir).select(
            "page_kind", "page_id", "page_fault"
        ),
        [
            ("listing", 0, "too_deep"),
            ("listing", 1, "empty"),
            ("advert", 0, "too_deep"),
        ],
    )
    titles_df = extraction.extract_advert_records(spark, data_dir).select(
        "page_id", "job_title"
    )
    assert_rows(titles_df, [(0, "N/A"), (1, "Deep")])
