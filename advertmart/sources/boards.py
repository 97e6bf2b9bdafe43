"""Board settings, collected to the driver because selectors must be literals in a Spark plan."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from advertmart.schema import POSTING_FIELDS
from advertmart.session import collect_at_most

MAX_BOARDS = 100_000

# Maps each field extracted from an advert page to the settings column that holds its selector.
FIELD_SELECTORS = {
    "job_title": "title_xpath",
    "company_name": "company_xpath",
    "location": "location_xpath",
    "salary_range": "salary_xpath",
    "job_description": "description_xpath",
}
# Optional settings column that maps extra field names to their selectors.
EXTRA_SELECTORS = "extra_xpaths"


@dataclass(frozen=True)
class Board:
    """Settings for parsing one job board's result pages and advert pages."""

    name: str
    page_limit: int | None
    distinct_links: bool
    visible_text: bool
    card_path: str
    link_path: str
    next_path: str
    field_paths: tuple[str, ...]
    extra_fields: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """The field names, in the same order as ``field_paths``."""
        return (*FIELD_SELECTORS, *self.extra_fields)


def read_boards(settings: DataFrame) -> list[Board]:
    """Return one ``Board`` per row of a table with the ``job_boards`` schema."""
    return [
        _parse_board(row.asDict())
        for row in collect_at_most(settings, MAX_BOARDS, "boards")
    ]


def extra_field_names(boards: Iterable[Board]) -> list[str]:
    return sorted({name for board in boards for name in board.extra_fields})


def _parse_board(row: dict) -> Board:
    extras = row.get(EXTRA_SELECTORS) or {}
    if conflicts := extras.keys() & POSTING_FIELDS:
        raise ValueError(
            f"{row['website_name']} names {', '.join(conflicts)} as an extra field"
        )
    return Board(
        name=row["website_name"],
        page_limit=row["number_of_pages"],
        distinct_links=row["distinct_links"],
        visible_text=row["visible_text"],
        card_path=row["card_xpath"],
        link_path=row["link_xpath"],
        next_path=row["next_xpath"],
        field_paths=(
            *(row[column] for column in FIELD_SELECTORS.values()),
            *extras.values(),
        ),
        extra_fields=tuple(extras),
    )
