"""Field and link extraction from stored pages. Each page is parsed once, without a shuffle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.functions import xpath
from advertmart.functions.markup import RAW, VISIBLE
from advertmart.functions.text import NOT_FOUND, strip, tidy_lines
from advertmart.functions.urls import resolve_url
from advertmart.operators.joins import union_by_name
from advertmart.operators.ordering import get_last_per_key
from advertmart.schema import POSTING_FIELDS
from advertmart.sources.boards import FIELD_SELECTORS, Board, extra_field_names

PAGE_COLUMNS = ("page_id", "website_name", "url", "fetched_at")

# Parse failure reason: 'empty', 'too_deep' for its selectors or 'too_tangled'. Null on success.
PAGE_FAULT = "page_fault"

# Position of the next-page link in ``extract_page_links`` output. Card positions start at 1.
NEXT_PAGE_POSITION = 0


@dataclass(frozen=True)
class Selector:
    """Selects the text, or an attribute, of the first element matching ``path``."""

    path: str
    attribute: str | None = None


def by_board(
    boards: Sequence[Board], build_expr: Callable[[Board], Column], data_type: str
) -> Column:
    """Return ``build_expr(board)`` for the board matching ``website_name``, or null if unknown.

    Boards that differ only in name share one expression.
    """
    boards_by_config = {}
    for board in boards:
        boards_by_config.setdefault(replace(board, name=""), []).append(board)
    case_expr = F.when(F.lit(False), F.lit(None).cast(data_type))
    for group in boards_by_config.values():
        case_expr = case_expr.when(_is_known_board(group), build_expr(group[0]))
    return case_expr


def filter_known_boards(df: DataFrame, boards: Sequence[Board]) -> DataFrame:
    """Keep the rows whose ``website_name`` matches one of ``boards``."""
    return df.filter(_is_known_board(boards))


def get_latest_pages(pages: DataFrame) -> DataFrame:
    """Return the most recently fetched page per board and URL, breaking ties by ``page_id``."""
    return get_last_per_key(pages, ["website_name", "url"], ["fetched_at", "page_id"])


def extract_fields(
    pages: DataFrame, fields: Mapping[str, Selector], text_mode: str = RAW
) -> DataFrame:
    """Replace ``html`` with one stripped column per selector, using 'N/A' when nothing matches.

    An unparseable page does not fail the job: it gets 'N/A' in every field and a ``page_fault``.
    """
    page, mode = F.col("_page"), F.lit(text_mode)
    paths = [
        f"{selector.path}/@{selector.attribute or 'href'}"
        for selector in fields.values()
    ]
    parsed = xpath.parse_page(F.col("html"), mode, xpath.depth_limit(paths), paths)
    matched = pages.withColumn("_page", parsed).withColumn(
        "_stamps",
        xpath.first_matches(page, [selector.path for selector in fields.values()]),
    )

    def extract_value(selector: Selector, element_ref: Column) -> Column:
        if selector.attribute is None:
            return _extract_field_text(page, element_ref, mode)
        if selector.attribute == "href":
            return _fill_not_found(strip(xpath.href_of(page, element_ref)))
        return _fill_not_found(
            strip(xpath.first_attribute(page, selector.path, selector.attribute))
        )

    values = {
        name: extract_value(fields[name], F.col("_stamps")[i])
        for i, name in enumerate(fields)
    }
    values[PAGE_FAULT] = page["fault"]
    return matched.drop("html").withColumns(values).drop("_page", "_stamps")


def parse_advert_pages(
    pages: DataFrame, boards: Sequence[Board], text_mode: str | None = None
) -> DataFrame:
    """Parse each advert page of a known board into ``page_id`` and a posting. Supports streaming.

    Text extraction follows each board's ``visible_text`` setting unless ``text_mode`` overrides it.
    Extra fields follow the posting columns and are null for boards that do not define them. The
    last column is ``page_fault``, as in ``extract_fields``.
    """

    def get_text_mode(board: Board) -> Column:
        return F.lit(VISIBLE if board.visible_text else RAW)

    def extract_extra_field(name: str, board: Board) -> Column:
        if name not in board.fields:
            return F.lit(None)
        return _extract_field_text(
            page, F.col("_stamps")[board.fields.index(name)], mode
        )

    page = F.col("_page")
    mode = F.lit(text_mode) if text_mode else by_board(boards, get_text_mode, "string")
    element_refs = by_board(
        boards, lambda b: xpath.first_matches(page, b.field_paths), "array<string>"
    )
    fields = {
        name: _extract_field_text(page, F.col("_stamps")[index], mode)
        for index, name in enumerate(FIELD_SELECTORS)
    }
    extra_fields = {
        n: by_board(boards, partial(extract_extra_field, n), "string")
        for n in extra_field_names(boards)
    }
    return (
        _parse_pages(pages, boards, mode, lambda board: board.field_paths)
        .withColumn("_stamps", element_refs)
        .withColumns(fields | extra_fields)
        .withColumnsRenamed({"url": "job_url", "fetched_at": "date_extracted"})
        .select("page_id", *POSTING_FIELDS, *extra_fields, PAGE_FAULT)
    )


def extract_page_links(pages: DataFrame, boards: Sequence[Board]) -> DataFrame:
    """Extract each absolute ``link`` and its ``position`` from the result pages of known boards.

    Every page has a row at ``NEXT_PAGE_POSITION``, with a null link on the last page, followed by
    the first matching link of each card. Cards with no link or no href do not take up a position.
    """
    page, matches = F.col("_page"), F.col("_matches")
    passthrough_cols = (*PAGE_COLUMNS, PAGE_FAULT)

    def match_links(board: Board) -> Column:
        return xpath.link_matches(
            page, board.card_path, board.link_path, board.next_path
        )

    hrefs = F.array_prepend(
        xpath.card_hrefs(page, matches), xpath.next_href(page, matches)
    )
    return (
        _parse_pages(
            pages, boards, F.lit(RAW), lambda b: (b.card_path, b.link_path, b.next_path)
        )
        .withColumn("_matches", by_board(boards, match_links, "array<string>"))
        .select(*passthrough_cols, F.posexplode(hrefs).alias("position", "href"))
        .withColumn("href", strip(F.col("href")))
        .select(
            *passthrough_cols,
            "position",
            resolve_url(F.col("url"), F.col("href")).alias("link"),
        )
    )


def filter_advert_links(links: DataFrame) -> DataFrame:
    """Keep the advert links from ``extract_page_links``, renaming ``link`` to ``job_url``."""
    card_links = links.filter(F.col("position") > NEXT_PAGE_POSITION).drop(PAGE_FAULT)
    return card_links.withColumnRenamed("link", "job_url")


def find_page_faults(
    listing_pages: DataFrame, advert_pages: DataFrame, boards: Sequence[Board]
) -> DataFrame:
    """Return the stored pages of known boards that fail to parse, with their ``page_kind``."""
    listings = extract_page_links(listing_pages, boards).filter(
        F.col("position") == NEXT_PAGE_POSITION
    )
    renames = {"job_url": "url", "date_extracted": "fetched_at"}
    adverts = parse_advert_pages(advert_pages, boards).withColumnsRenamed(renames)
    # Use explode instead of a filter: predicate pushdown would parse every page a second time.
    non_null_fault = F.explode(F.array_compact(F.array(PAGE_FAULT))).alias(PAGE_FAULT)
    return union_by_name(
        pages.select(F.lit(kind).alias("page_kind"), *PAGE_COLUMNS, non_null_fault)
        for kind, pages in {"listing": listings, "advert": adverts}.items()
    )


def _parse_pages(
    pages: DataFrame,
    boards: Sequence[Board],
    text_mode: Column,
    get_paths: Callable[[Board], Sequence[str]],
) -> DataFrame:
    """Parse known boards' pages for each board's XPaths, adding ``_page`` and ``page_fault``."""
    max_depth = by_board(
        boards, lambda board: xpath.depth_limit(get_paths(board)), "int"
    )
    paths = [path for board in boards for path in get_paths(board)]
    page = xpath.parse_page(F.col("html"), text_mode, max_depth, paths)
    parsed = filter_known_boards(pages, boards).withColumn("_page", page)
    return parsed.withColumn(PAGE_FAULT, F.col("_page.fault"))


def _is_known_board(boards: Sequence[Board]) -> Column:
    return F.col("website_name").isin([board.name for board in boards])


def _extract_field_text(page: Column, element_ref: Column, text_mode: Column) -> Column:
    text = xpath.text_of(page, element_ref)
    return _fill_not_found(
        F.when(text_mode == RAW, strip(text)).otherwise(tidy_lines(text))
    )


def _fill_not_found(text: Column) -> Column:
    return F.coalesce(text, F.lit(NOT_FOUND))
