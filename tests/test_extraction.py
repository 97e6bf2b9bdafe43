"""Tests that compare queries over stored pages with a per-page reference implementation."""

from collections import Counter
from functools import cache

import pytest

from advertmart.operators.pages import parse_advert_pages
from advertmart.plans import extraction
from advertmart.sources.boards import FIELD_SELECTORS, read_boards
from tests.support.awkward import BOARDS
from tests.support.page_model import Document, Site
from tests.support.tables import assert_rows, frame, read_rows

load_site = cache(Site)


@pytest.fixture
def site(data_dir):
    return load_site(data_dir)


def test_extract_advert_records(spark, data_dir, site):
    expected = [site.record(page, visible=False) for page in site.adverts]
    assert_rows(extraction.extract_advert_records(spark, data_dir), expected)


def test_extract_visible_text(spark, data_dir, site):
    expected = [site.record(page, visible=True) for page in site.adverts]
    assert_rows(extraction.extract_visible_text(spark, data_dir), expected)


def test_parse_advert_pages_scales_to_many_boards(spark):
    board_configs = [
        {**BOARDS[0], "website_name": f"b{n}", "title_xpath": "//h1"}
        for n in range(1_200)
    ]
    pages_df = frame(
        spark, "advert_pages", [{"website_name": "b1199", "html": "<h1>Last</h1>"}]
    )
    records_df = parse_advert_pages(
        pages_df, read_boards(frame(spark, "job_boards", board_configs))
    )
    assert_rows(records_df.select("website_name", "job_title"), [("b1199", "Last")])


def test_selector_miss_rates(spark, data_dir, site):
    value_counts = {}
    for record in (site.record(page, visible=False) for page in site.adverts):
        month = record["fetched_at"].date().replace(day=1)
        for field in FIELD_SELECTORS:
            value_counts.setdefault((record["website_name"], month, field), Counter())[
                record[field]
            ] += 1
    expected = [
        (
            *key,
            counts.total(),
            counts["N/A"],
            counts[""],
            (counts["N/A"] + counts[""]) / counts.total(),
        )
        for key, counts in value_counts.items()
    ]
    assert_rows(extraction.selector_miss_rates(spark, data_dir), expected)


def test_extract_fields_from_messy_html(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        document = Document(page["html"])
        texts = map(document.text, ("//title", "//article/h1", "//article", "//footer"))
        href = document.href("//nav//a")
        expected.append(
            (page["page_id"], *texts, "N/A" if href is None else href.strip())
        )
    assert_rows(extraction.extract_fields_from_messy_html(spark, data_dir), expected)


def test_extract_card_links(spark, data_dir, site):
    expected = [
        {**page, "position": position, "job_url": link}
        for page in site.listings
        for position, link in enumerate(page["links"], 1)
    ]
    assert_rows(extraction.extract_card_links(spark, data_dir), expected)


def test_find_unlinked_advert_pages(spark, data_dir, site):
    linked_keys = {
        (page["website_name"], link) for page in site.listings for link in page["links"]
    }
    fetch_times = {}
    for page in read_rows(data_dir, "advert_pages"):
        fetch_times.setdefault((page["website_name"], page["url"]), []).append(
            page["fetched_at"]
        )
    expected = [
        (*key, len(times), max(times))
        for key, times in fetch_times.items()
        if key not in linked_keys
    ]
    assert_rows(extraction.find_unlinked_advert_pages(spark, data_dir), expected)


def test_follow_pagination(spark, data_dir, site):
    expected = [
        {**search, **page, "page_number": page_number}
        for search in site.searches
        for page_number, page in enumerate(site.walk(search, limited=False)[0], 1)
    ]
    assert_rows(extraction.follow_pagination(spark, data_dir), expected)


def test_extract_distinct_search_links(spark, data_dir, site):
    expected = []
    for search in site.searches:
        occurrences_by_link = {}
        for page_number, page in enumerate(site.walk(search, limited=False)[0], 1):
            for position, link in enumerate(page["links"], 1):
                occurrences_by_link.setdefault(link, []).append((page_number, position))
        for rank, (link, occurrences) in enumerate(occurrences_by_link.items(), 1):
            expected.append(
                (search["search_id"], link, rank, *occurrences[0], len(occurrences))
            )
    assert_rows(extraction.extract_distinct_search_links(spark, data_dir), expected)


def test_compute_crawl_coverage(spark, data_dir, site):
    expected = []
    for search in site.searches:
        pages, stop_reason = site.walk(search)
        links = [
            (search["website_name"], link) for page in pages for link in page["links"]
        ]
        counts = map(
            len, (pages, links, set(links), set(links) - site.current_adverts.keys())
        )
        expected.append((search["search_id"], *counts, stop_reason))
    assert_rows(extraction.compute_crawl_coverage(spark, data_dir), expected)


def test_extract_board_postings(spark, data_dir, site):
    assert_rows(extraction.extract_board_postings(spark, data_dir), site.postings())
