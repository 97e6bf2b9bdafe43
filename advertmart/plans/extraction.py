"""Queries over stored result pages and advert pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from advertmart.functions.markup import RAW, VISIBLE
from advertmart.operators.crawl import (
    Crawl,
    advert_visits,
    coverage,
    crawl,
    first_listings,
    ranked_in_search,
    unlinked_adverts,
    with_postings,
)
from advertmart.operators.fetch_list import find_pages_to_fetch
from advertmart.operators.pages import (
    PAGE_FAULT,
    Selector,
    parse_advert_pages,
    filter_advert_links,
    extract_fields,
    find_page_faults,
    extract_page_links,
)
from advertmart.operators.quality import compute_miss_rates
from advertmart.plans.inputs import boards
from advertmart.schema import POSTING_FIELDS
from advertmart.sources.boards import FIELD_SELECTORS
from advertmart.sources.tables import read_table

ARTICLE_FIELDS = {
    "page_title": Selector("//title"),
    "heading": Selector("//article/h1"),
    "body_text": Selector("//article"),
    "footer_text": Selector("//footer"),
    "first_href": Selector("//nav//a", attribute="href"),
}


def _load_advert_records(
    spark: SparkSession, data_dir: str, text_mode: str
) -> DataFrame:
    pages = read_table(spark, data_dir, "advert_pages")
    return parse_advert_pages(pages, boards(spark, data_dir), text_mode)


def _crawl(spark: SparkSession, data_dir: str, **options: bool) -> Crawl:
    searches = read_table(spark, data_dir, "board_searches")
    pages = read_table(spark, data_dir, "listing_pages")
    return crawl(searches, pages, boards(spark, data_dir), **options)


def extract_advert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored advert page into a raw-text posting using its board's selectors."""
    return _load_advert_records(spark, data_dir, RAW).drop(PAGE_FAULT)


def extract_visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each advert field's visible text: no scripts, a line per block, normalized spaces."""
    return _load_advert_records(spark, data_dir, VISIBLE).select(
        "page_id", *FIELD_SELECTORS
    )


def selector_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of advert pages where a selector has no match, per board and month."""
    return compute_miss_rates(_load_advert_records(spark, data_dir, RAW))


def extract_fields_from_messy_html(
    spark: SparkSession, data_dir: str, fields: Mapping[str, Selector] = ARTICLE_FIELDS
) -> DataFrame:
    """Apply custom selectors to arbitrary web pages, defaulting to the article selectors."""
    return extract_fields(read_table(spark, data_dir, "pages"), fields).select(
        "page_id", *fields
    )


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable stored pages, which yield no fields or links, with the failure reason."""
    pages = (
        read_table(spark, data_dir, name) for name in ("listing_pages", "advert_pages")
    )
    return find_page_faults(*pages, boards(spark, data_dir))


def extract_card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the absolute advert URL of each card on the stored result pages, in page order."""
    pages = read_table(spark, data_dir, "listing_pages")
    links = filter_advert_links(extract_page_links(pages, boards(spark, data_dir)))
    return links.select("page_id", "position", "website_name", "job_url")


def find_unlinked_advert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored adverts that are unreachable by search because no result page links to them."""
    adverts = read_table(spark, data_dir, "advert_pages")
    return unlinked_adverts(extract_card_links(spark, data_dir), adverts)


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each search's result pages by following pagination to the end, ignoring page limits."""
    pages = _crawl(spark, data_dir, page_limits=False, cards=False).pages
    return pages.select("search_id", "page_number", "page_id", "url")


def extract_distinct_search_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each search's advert links and rank them by first occurrence."""
    links = first_listings(_crawl(spark, data_dir, page_limits=False).links)
    return ranked_in_search(links.drop("website_name"), "result_rank").selectExpr(
        "search_id",
        "job_url",
        "result_rank",
        "page_number AS first_page",
        "position AS first_position",
        "times_listed",
    )


def compute_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search's crawl depth, stop reason and count of links with no stored advert."""
    return coverage(
        _crawl(spark, data_dir), read_table(spark, data_dir, "advert_pages")
    )


def plan_next_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fetch queue of missing or failed pages that searches require."""
    listings = read_table(spark, data_dir, "listing_pages")
    adverts = read_table(spark, data_dir, "advert_pages")
    return find_pages_to_fetch(
        _crawl(spark, data_dir), listings, adverts, boards(spark, data_dir)
    )


def extract_board_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the postings reachable from each search using its board's configuration."""
    pages = read_table(spark, data_dir, "advert_pages")
    board_configs = boards(spark, data_dir)
    visits = advert_visits(_crawl(spark, data_dir).links, pages, board_configs)
    postings = with_postings(
        ranked_in_search(visits, "visit_number"), pages, board_configs
    )
    return postings.select("search_id", "visit_number", *POSTING_FIELDS)
