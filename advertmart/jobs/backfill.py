"""Backfill fact salaries from stored pages after a board's salary selector has changed."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.operators.joins import join_null_safe
from advertmart.operators.keys import verify_keys
from advertmart.operators.ordering import get_last_per_key
from advertmart.operators.pages import PAGE_FAULT, parse_advert_pages
from advertmart.operators.star import with_measures
from advertmart.operators.validation import nullify_missing_markers
from advertmart.schema import DATE, FACT, POSTING, URL, WEBSITE, get_declared_width
from advertmart.scratch import materialize
from advertmart.sources.boards import Board
from advertmart.sources.warehouse import RowChange, Warehouse

_SALARY_COLUMN = "salary_range"


def correct_salaries(
    warehouse: Warehouse,
    advert_pages: DataFrame,
    board: Board,
    since: datetime,
    selector: str,
) -> DataFrame:
    """Re-extract salaries from the source pages of the board's facts dated ``since`` or later.

    Amounts and flags are recomputed; unparseable pages and over-length values are skipped. All ids
    are preserved, and only the board's files that contain a changed fact are rewritten. Returns
    ``unique_id``, ``old_salary`` and ``new_salary`` of the changed facts. A rerun completes an
    interrupted backfill, and is otherwise a no-op that returns no rows.
    """
    warehouse.prepare()
    changes = materialize(
        _find_salary_changes(warehouse, advert_pages, board, since, selector)
    )

    def apply_corrections(facts: DataFrame) -> DataFrame:
        updates = changes.selectExpr("unique_id", "new_salary", "TRUE AS is_changed")
        salary = F.expr(f"IF(is_changed, new_salary, {_SALARY_COLUMN})")
        return with_measures(
            facts.join(updates, "unique_id", "left").withColumn(_SALARY_COLUMN, salary)
        )

    warehouse.change_rows({FACT: RowChange(changes, apply_corrections)})
    verify_keys(warehouse.tables())
    return changes.drop("file")


def _find_salary_changes(
    warehouse: Warehouse,
    advert_pages: DataFrame,
    board: Board,
    since: datetime,
    selector: str,
) -> DataFrame:
    start = F.lit(since.isoformat()).cast("timestamp_ntz")
    paths = dict(zip(board.fields, board.field_paths)) | {_SALARY_COLUMN: selector}
    updated_board = replace(board, field_paths=tuple(paths.values()))
    page_keys = [URL.field, DATE.field]
    records = parse_advert_pages(
        advert_pages.filter(F.col("fetched_at") >= start), [updated_board]
    )
    salaries = nullify_missing_markers(
        records.select(*page_keys, "page_id", PAGE_FAULT, _SALARY_COLUMN),
        [_SALARY_COLUMN],
    )
    valid_salaries = (
        get_last_per_key(salaries, page_keys, ["page_id"])
        .filter(F.isnull(PAGE_FAULT))
        .filter(
            f"(length({_SALARY_COLUMN}) > {get_declared_width(POSTING[_SALARY_COLUMN])}) IS NOT TRUE"
        )
        .withColumnRenamed(_SALARY_COLUMN, "new_salary")
    )

    facts = warehouse.scan_with_file(FACT)
    dimension_filters = {
        WEBSITE: F.col(WEBSITE.field) == board.name,
        DATE: F.col(DATE.field) >= start,
        URL: F.isnotnull(URL.field),
    }
    for dimension, condition in dimension_filters.items():
        members = warehouse.scan(dimension.table).filter(condition)
        join_key = dimension.id_column
        facts = facts.join(members.select(join_key, dimension.field), join_key)
    return (
        join_null_safe(facts, valid_salaries, page_keys)
        .filter(f"NOT new_salary <=> {_SALARY_COLUMN}")
        .selectExpr(
            "unique_id", f"{_SALARY_COLUMN} AS old_salary", "new_salary", "file"
        )
    )
