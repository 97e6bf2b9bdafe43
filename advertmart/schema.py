"""Schemas for postings and the nine warehouse tables.

Text columns store their maximum width, in code points, as field metadata. Spark does not enforce
it; ``operators.validation`` does, before any data is written.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(8, 2)
COORDINATE = DecimalType(10, 7)


def text_field(name: str, width: int) -> StructField:
    """Create a string field with a declared maximum of ``width`` code points."""
    return StructField(name, StringType(), metadata={"width": width})


def get_declared_width(field: StructField) -> int | None:
    """Return the width set by ``text_field``, or None for any other field."""
    return field.metadata.get("width")


def with_widths(schema: StructType, widths: Mapping[str, int]) -> StructType:
    """Return a copy of ``schema`` with text column widths overridden by name from ``widths``."""
    fields = (
        text_field(f.name, widths[f.name]) if f.name in widths else f for f in schema
    )
    return StructType(list(fields))


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


POSTING = StructType(
    [
        text_field("job_title", 255),
        text_field("company_name", 255),
        text_field("location", 255),
        text_field("salary_range", 255),
        text_field("job_url", 2000),
        text_field("job_description", 30000),
        StructField("date_extracted", TimestampNTZType()),
        text_field("website_name", 50),
    ]
)
POSTING_FIELDS = tuple(POSTING.names)
TEXT_FIELDS = tuple(field.name for field in POSTING if get_declared_width(field))
DESCRIPTION_KEY = "job_description_key"


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each distinct value of a posting field to a surrogate key."""

    table: str
    field: str

    @property
    def id_column(self) -> str:
        return f"{self.field}_id"

    @property
    def key_column(self) -> str:
        """The join key for members: the field itself, or a hash for the long description field."""
        return DESCRIPTION_KEY if self.field == "job_description" else self.field


TITLE = Dimension("dim_job_title", "job_title")
COMPANY = Dimension("dim_company", "company_name")
LOCATION = Dimension("dim_location", "location")
URL = Dimension("dim_job_url", "job_url")
DESCRIPTION = Dimension("dim_description", "job_description")
DATE = Dimension("dim_date", "date_extracted")
WEBSITE = Dimension("dim_website", "website_name")

DIMENSIONS = (TITLE, COMPANY, LOCATION, URL, DESCRIPTION, DATE, WEBSITE)
TEXT_DIMENSIONS = (TITLE, COMPANY, LOCATION, URL, DESCRIPTION, WEBSITE)
ID_COLUMNS = tuple(dimension.id_column for dimension in DIMENSIONS)

LANDING = "land_job_data"
FACT = "fact_job_data"


def _text_dimension_schema(
    dimension: Dimension, *attributes: StructField
) -> StructType:
    id_field = StructField(dimension.id_column, LongType())
    return StructType([id_field, POSTING[dimension.field], *attributes])


TABLES = {
    LANDING: POSTING,
    TITLE.table: _text_dimension_schema(TITLE),
    COMPANY.table: _text_dimension_schema(COMPANY),
    LOCATION.table: _text_dimension_schema(
        LOCATION, *_fields(COORDINATE, "latitude", "longitude")
    ),
    URL.table: _text_dimension_schema(URL),
    DESCRIPTION.table: _text_dimension_schema(DESCRIPTION),
    DATE.table: StructType(
        [
            StructField(DATE.id_column, LongType()),
            text_field("date_uuid", 36),
            *_fields(IntegerType(), "year", "month", "day"),
            StructField("date", DateType()),
            text_field("timestamp", 8),
            POSTING[DATE.field],
            StructField("quarter", IntegerType()),
            text_field("day_of_week", 20),
            text_field("month_name", 20),
            *_fields(BooleanType(), "is_month_start", "is_month_end", "is_leap_year"),
            *_fields(BooleanType(), "is_quarter_start", "is_quarter_end"),
        ]
    ),
    WEBSITE.table: _text_dimension_schema(WEBSITE, text_field("website_url", 255)),
    FACT: StructType(
        [
            text_field("unique_id", 36),
            text_field("date_uuid", 36),
            *_fields(LongType(), *ID_COLUMNS),
            POSTING["salary_range"],
            *_fields(AMOUNT, "min_salary", "max_salary"),
            *_fields(
                BooleanType(), "full_time_flag", "contract_flag", "competitive_flag"
            ),
        ]
    ),
}

# Each foreign key in the fact table has the same name as the primary key it references.
FOREIGN_KEYS = {d.table: "date_uuid" if d == DATE else d.id_column for d in DIMENSIONS}
PRIMARY_KEYS = {**FOREIGN_KEYS, FACT: "unique_id"}
