"""Find the pages that searches require but that are missing or failed to fetch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.functions.markup import RAW
from advertmart.functions.text import NOT_FOUND
from advertmart.operators.crawl import Crawl
from advertmart.operators.joins import union_by_name
from advertmart.operators.pages import PAGE_COLUMNS, parse_advert_pages, by_board
from advertmart.sources.boards import FIELD_SELECTORS, Board

_PAGE_KEY = ("website_name", "page_kind", "url")


def find_pages_to_fetch(
    crawl: Crawl,
    listing_pages: DataFrame,
    advert_pages: DataFrame,
    boards: Sequence[Board],
) -> DataFrame:
    """Return required pages with ``reason`` 'missing' or 'failed', plus search and attempt counts.

    A search requires its start page, each next page within the board's page limit, and every linked
    advert. A page has failed if its latest fetch is empty or is an advert with no parsed fields.
    """
    required_pages = (
        _get_required_pages(crawl, boards)
        .distinct()
        .join(crawl.searches.select("search_id", "started_at"), "search_id")
        .groupBy(*_PAGE_KEY)
        .agg(F.count("*").alias("searches"), F.min("started_at").alias("first_needed"))
    )
    fetch_status = (
        _get_fetch_attempts(listing_pages, advert_pages, boards)
        .groupBy(*_PAGE_KEY)
        .agg(
            F.max_by("has_failed", F.struct("fetched_at", "page_id")).alias(
                "has_failed"
            ),
            F.count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
        )
    )
    return (
        required_pages.join(fetch_status, list(_PAGE_KEY), "left")
        .filter("has_failed IS NOT FALSE")
        .selectExpr(
            *_PAGE_KEY,
            "IF(has_failed, 'failed', 'missing') AS reason",
            "searches",
            "first_needed",
            "coalesce(attempts, 0) AS attempts",
            "last_attempt",
        )
    )


def _get_required_pages(crawl: Crawl, boards: Sequence[Board]) -> DataFrame:
    limit = by_board(boards, lambda board: F.lit(board.page_limit), "int")
    pages_below_limit = crawl.pages.filter(
        limit.isNull() | (F.col("page_number") < limit)
    )
    sources = (
        (crawl.searches, "listing", "start_url"),
        (pages_below_limit, "listing", "next_url"),
        (crawl.links, "advert", "job_url"),
    )
    return union_by_name(
        df.selectExpr(
            "search_id", "website_name", f"'{kind}' AS page_kind", f"{url_col} AS url"
        )
        for df, kind, url_col in sources
    ).filter("url IS NOT NULL")


def _get_fetch_attempts(
    listing_pages: DataFrame, advert_pages: DataFrame, boards: Sequence[Board]
) -> DataFrame:
    has_no_fields = " AND ".join(
        f"{field} = '{NOT_FOUND}'" for field in FIELD_SELECTORS
    )
    adverts = parse_advert_pages(advert_pages, boards, RAW).withColumnsRenamed(
        {"job_url": "url", "date_extracted": "fetched_at"}
    )
    sources = (
        (listing_pages, "listing", "coalesce(html, '') = ''"),
        (adverts, "advert", has_no_fields),
    )
    return union_by_name(
        df.selectExpr(
            *PAGE_COLUMNS, f"'{kind}' AS page_kind", f"{failure_sql} AS has_failed"
        )
        for df, kind, failure_sql in sources
    )
