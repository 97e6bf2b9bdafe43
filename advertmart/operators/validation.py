"""Clean postings and validate rows against a declared schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from advertmart.functions.text import MISSING_MARKERS, null_if_missing
from advertmart.schema import POSTING, TEXT_FIELDS, get_declared_width

# For records read from files, this column holds the raw text of an unparseable timestamp.
UNREADABLE_TIME = "unreadable_time"


@dataclass(frozen=True)
class _ValidationRule:
    """An SQL condition that marks a row as invalid, and the error to report when it is true."""

    column: str
    reason: str
    condition: str
    width: int | None = None

    @property
    def finding(self) -> str:
        length = f"length(`{self.column}`)" if self.width else "NULL"
        return f"""IF({self.condition}, named_struct(
            'column_name', '{self.column}', 'reason', '{self.reason}',
            'actual_length', int({length}), 'declared_width', int({self.width or "NULL"})), NULL)"""


def nullify_missing_markers(
    df: DataFrame,
    columns: Sequence[str] = TEXT_FIELDS,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers such as 'N/A' with null."""
    return df.withColumns(
        {name: null_if_missing(df[name], markers) for name in columns}
    )


def is_invalid_row(df: DataFrame, schema: StructType = POSTING) -> Column:
    """Return whether a row has a value that is too long or cannot be cast. Never null."""
    any_violation = " OR ".join(
        f"({rule.condition})" for rule in _build_rules(df, schema)
    )
    return F.expr(f"({any_violation or 'FALSE'}) IS TRUE")


def filter_valid_rows(df: DataFrame, schema: StructType = POSTING) -> DataFrame:
    """Return the valid rows, cast to ``schema``. Columns not in the schema pass through."""
    casts = {
        f.name: F.col(f.name).try_cast(f.dataType)
        for f in _get_fields_to_cast(df, schema)
    }
    return df.filter(~is_invalid_row(df, schema)).withColumns(casts)


def get_validation_errors(df: DataFrame, schema: StructType = POSTING) -> Column:
    """Return an array of a row's validation errors, each with its column name and reason."""
    errors_sql = ", ".join(rule.finding for rule in _build_rules(df, schema))
    return F.expr(f"array_compact(array({errors_sql}))")


def filter_invalid_rows(df: DataFrame, schema: StructType = POSTING) -> DataFrame:
    """Return the invalid rows unchanged, with their validation errors in ``misfits``."""
    return df.filter(is_invalid_row(df, schema)).select(
        "*", get_validation_errors(df, schema).alias("misfits")
    )


def get_valid_postings(postings: DataFrame, schema: StructType = POSTING) -> DataFrame:
    """Prepare postings for the warehouse: drop invalid rows and nullify missing-value markers."""
    return nullify_missing_markers(filter_valid_rows(postings, schema))


def _get_fields_to_cast(df: DataFrame, schema: StructType) -> list[StructField]:
    return [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]


def _build_rules(df: DataFrame, schema: StructType) -> list[_ValidationRule]:
    rules = []
    fields_to_cast = _get_fields_to_cast(df, schema)
    for field in schema:
        value = f"`{field.name}`"
        if width := get_declared_width(field):
            # Check byte length first: it is O(1), whereas counting code points scans the string.
            too_long = f"octet_length({value}) > {width} AND length({value}) > {width}"
            rules.append(_ValidationRule(field.name, "too_long", too_long, width))
        if field in fields_to_cast:
            cast = f"try_cast({value} AS {field.dataType.simpleString()})"
            rules.append(
                _ValidationRule(
                    field.name, "unreadable", f"{value} IS NOT NULL AND {cast} IS NULL"
                )
            )
    if UNREADABLE_TIME in df.columns:
        rules.append(
            _ValidationRule(
                "date_extracted", "unreadable", f"{UNREADABLE_TIME} IS NOT NULL"
            )
        )
    return rules
