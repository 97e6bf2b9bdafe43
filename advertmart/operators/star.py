"""Build the star schema's dimension and fact rows from postings and members with assigned ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.functions.dates import (
    calendar_flags,
    calendar_parts,
    date_uuid,
    format_time,
)
from advertmart.functions.identity import (
    content_uuid,
    key_digest,
    row_digest,
    with_packed_uuids,
    with_unpacked_uuids,
)
from advertmart.functions.salary import employment_flags, salary_bounds
from advertmart.operators.joins import join_null_safe, stack, union_by_name
from advertmart.operators.ordering import repeat_rows
from advertmart.schema import (
    COMPANY,
    DATE,
    DESCRIPTION,
    DIMENSIONS,
    FACT,
    LOCATION,
    POSTING,
    TABLES,
    TEXT_DIMENSIONS,
    TITLE,
    URL,
    WEBSITE,
    Dimension,
)
from advertmart.scratch import materialize, materialize_partitions

# Rows that match on all of these columns are duplicates of the same sighting.
_SIGHTING_COLUMNS = (
    *(dimension.key_column for dimension in DIMENSIONS),
    "salary_range",
)
# These dimensions have one member for every few postings. Broadcasting them on every batch would
# send much of the warehouse through the driver.
_LARGE_DIMENSIONS = (DESCRIPTION, DATE, URL)
# Text dimensions that grow with the postings, ordered by the width of the column a listing selects.
_HIGH_CARDINALITY_TEXT_DIMENSIONS = (DESCRIPTION, TITLE, COMPANY, URL)

# Unique row id within the materialized output of ``with_description_key``.
POSTING_ROW = "posting_row"


def as_dimension(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert the generic member id and key to the dimension's own id and key columns."""
    key_type = POSTING[dimension.field].dataType.simpleString()
    return members.selectExpr(
        f"member_id AS {dimension.id_column}",
        f"CAST(member_key AS {key_type}) AS {dimension.key_column}",
        "first_seq",
        "is_new",
    )


def split_members(
    members: DataFrame, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Materialize one table per dimension, so each gets a join strategy suited to its size."""
    tables = materialize_partitions(
        members, "dim_name", [dimension.table for dimension in dimensions]
    )
    return {
        dimension: as_dimension(tables[dimension.table], dimension)
        for dimension in dimensions
    }


def with_date_columns(date_members: DataFrame) -> DataFrame:
    """Add the date dimension's columns to ids and timestamps, deriving ``date_uuid`` if absent."""
    timestamp = F.col(DATE.field)
    columns = calendar_parts(timestamp) | calendar_flags(timestamp)
    if "date_uuid" not in date_members.columns:
        columns["date_uuid"] = date_uuid(timestamp)
    return date_members.withColumns(columns)


def with_website_url(df: DataFrame, board_settings: DataFrame) -> DataFrame:
    """Add the board's base URL by exact match on ``website_name``, or null for unknown boards."""
    return df.join(
        board_settings.select("website_name", "website_url"), "website_name", "left"
    )


def without_derived_uuids(members: DataFrame) -> DataFrame:
    """Replace the ``date_uuid`` of stored members with the override column ``own``.

    ``own`` is null when the UUID can be derived from the timestamp.
    """
    is_stored_date = F.expr(f"dim_name = '{DATE.table}' AND member_id IS NOT NULL")
    derived_uuid = date_uuid(F.col("member_key").try_cast("timestamp_ntz"))
    uuid_override = F.when(
        is_stored_date & ~derived_uuid.eqNullSafe(F.col("date_uuid")),
        F.struct("date_uuid"),
    )
    return members.withColumn("own", uuid_override).drop("date_uuid")


def with_date_uuids(date_members: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``date_uuid``, deriving it for new timestamps and preserving it for existing ones.

    ``stored`` holds deduplicated members of any dimension, processed by ``without_derived_uuids``.
    """
    existing_dates = stored.filter(
        f"dim_name = '{DATE.table}' AND member_id IS NOT NULL"
    ).selectExpr(
        f"member_id AS {DATE.id_column}",
        f"CAST(member_key AS timestamp_ntz) {DATE.field}",
        "own",
    )
    new_dates = date_members.filter("is_new").select(DATE.id_column, DATE.field)
    return union_by_name([new_dates, existing_dates]).withColumn(
        "date_uuid", _resolve_date_uuid(F.col(DATE.field))
    )


def resolve_keys(df: DataFrame, members: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Replace natural keys with surrogate ids. Null is a member, so null keys also get an id."""
    for dimension, lookup in members.items():
        join_key = dimension.key_column
        ids = lookup.drop("first_seq", "is_new")
        df = join_null_safe(df, ids, [join_key], "left").drop(join_key)
    return df


def fact_id(sighting: Column, copy_number: Column) -> Column:
    """Return the ``unique_id`` for one copy of a sighting. It is deterministic across batches."""
    return content_uuid(sighting, copy_number)


def sighting_digest() -> Column:
    """Hash the columns that identify a sighting in the output of ``with_description_key``."""
    return row_digest(*map(F.col, _SIGHTING_COLUMNS))


def assign_fact_ids(
    keyed_postings: DataFrame, delivery_column: str | None = None
) -> DataFrame:
    """Return a ``unique_id`` for each posting, along with its sighting's ``POSTING_ROW``.

    Expects the output of ``with_description_key``. Duplicates of a sighting are counted and then
    numbered in ``copy``. If the batch holds several deliveries that may overlap, pass the
    ``delivery_column`` that identifies them: a sighting's count is then its maximum count in any
    single delivery.
    """
    df = keyed_postings.withColumn("sighting", F.unhex(sighting_digest()))
    copy_count = F.count("*").alias("copies")
    first_row = F.min(POSTING_ROW).alias(POSTING_ROW)
    if delivery_column:
        df = df.groupBy("sighting", delivery_column).agg(copy_count, first_row)
        copy_count = F.max("copies").alias("copies")
    sightings = df.groupBy("sighting").agg(copy_count, first_row)
    singletons = sightings.filter("copies = 1").withColumnRenamed("copies", "copy")
    duplicates = repeat_rows(
        sightings.filter("copies > 1"), "copies", "copy", key="sighting"
    )
    unique_id = fact_id(F.lower(F.hex("sighting")), F.col("copy")).alias("unique_id")
    return singletons.unionByName(duplicates).select(unique_id, POSTING_ROW, "copy")


def fact_rows(
    ids: DataFrame,
    keyed_postings: DataFrame,
    members: Mapping[Dimension, DataFrame],
    many_copies: bool,
) -> DataFrame:
    """Build and materialize the fact rows for ``ids``.

    ``ids`` is the output of ``assign_fact_ids``, packed with ``pack_key``. Date members must come
    from ``with_date_uuids``. Set ``many_copies`` when a sighting is heavily duplicated, to use a
    join whose skewed partitions can be split across tasks.
    """
    keys = resolve_posting_keys(keyed_postings, members).hint("merge")
    facts = (
        join_null_safe(ids, keys, [POSTING_ROW])
        if many_copies
        else ids.join(keys, POSTING_ROW)
    )
    materialized = with_unpacked_uuids(materialize(facts.drop(POSTING_ROW)))
    materialized = materialized.withColumn(
        "date_uuid", _resolve_date_uuid(F.col("time"))
    )
    return with_measures(materialized).select(*TABLES[FACT].names)


def resolve_posting_keys(
    keyed_postings: DataFrame, members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return each ``POSTING_ROW`` with its seven ids, salary, ``time`` and UUID override ``own``.

    A single chain of joins would reshuffle each text column in every join before its own. Instead,
    high-cardinality text columns are looked up separately with only the row id, and the resulting
    dimension ids are joined back together.
    """

    def look_up_ids(
        dimensions: Sequence[Dimension], *extra_columns: Column | str
    ) -> DataFrame:
        keys = keyed_postings.select(
            POSTING_ROW, *extra_columns, *(d.key_column for d in dimensions)
        )
        lookups = {}
        for d in dimensions:
            lookup = members[d].drop("date_uuid")
            if d == DESCRIPTION:
                digest = {d.key_column: key_digest(F.col(d.key_column))}
                keys = keys.withColumns(digest)
                lookup = lookup.withColumns(digest)
            lookups[d] = _hint_merge_join_if_large(d, lookup)
        return resolve_keys(keys, lookups)

    resolved = look_up_ids(
        (WEBSITE, LOCATION, DATE), "salary_range", F.col(DATE.field).alias("time")
    )
    for dimension in _HIGH_CARDINALITY_TEXT_DIMENSIONS:
        resolved = resolved.join(look_up_ids([dimension]).hint("merge"), POSTING_ROW)
    return resolved


def with_measures(facts: DataFrame) -> DataFrame:
    """Add the salary bounds and employment flags derived from ``salary_range``."""
    salary = F.col("salary_range")
    return facts.withColumns(salary_bounds(salary) | employment_flags(salary))


def denormalize(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each fact to its dimension attributes, replacing the description with its length.

    The four high-cardinality text dimensions are first joined to the distinct combinations of their
    ids. The facts then need one shuffle for them, instead of four with increasingly wide rows.
    """
    columns = {
        "job_description": ["length(job_description) AS description_length"],
        "location": ["location", "latitude", "longitude"],
        "website_name": ["website_name", "website_url"],
    }
    lookups = {
        d: tables[d.table].selectExpr(d.id_column, *columns.get(d.field, [d.field]))
        for d in DIMENSIONS
    }

    def join_dimensions(dimensions: Sequence[Dimension], df: DataFrame) -> DataFrame:
        for d in dimensions:
            df = df.join(_hint_merge_join_if_large(d, lookups[d]), d.id_column, "left")
        return df

    facts = with_packed_uuids(tables[FACT])
    text_ids = [d.id_column for d in _HIGH_CARDINALITY_TEXT_DIMENSIONS]
    text_lookup = join_dimensions(
        _HIGH_CARDINALITY_TEXT_DIMENSIONS, facts.select(text_ids).distinct()
    )
    facts = join_null_safe(
        join_dimensions([DATE], facts), text_lookup.hint("merge"), text_ids, "left"
    )
    facts = join_dimensions((LOCATION, WEBSITE), facts)
    output_columns = [d.id_column for d in reversed(DIMENSIONS)]
    output_columns += (
        name for table in (tables[FACT], *lookups.values()) for name in table.columns
    )
    return with_unpacked_uuids(facts).select(*dict.fromkeys(output_columns))


def count_facts_per_member(
    tables: Mapping[str, DataFrame], dimensions: Sequence[Dimension] = TEXT_DIMENSIONS
) -> DataFrame:
    """Return each row of ``dimensions`` with ``fact_count``, the number of facts referencing it."""
    foreign_keys = stack(
        "dim_name", "member_id", {d.table: d.id_column for d in dimensions}
    )
    counts = tables[FACT].select(foreign_keys).groupBy("dim_name", "member_id").count()
    members = union_by_name(
        tables[d.table]
        .select(F.lit(d.table), d.id_column, value_as_text(d))
        .toDF("dim_name", "member_id", "member_value")
        for d in dimensions
    )
    members_with_counts = members.join(counts, ["dim_name", "member_id"], "left")
    return members_with_counts.selectExpr(
        *members.columns, "coalesce(count, 0) AS fact_count"
    )


def value_as_text(dimension: Dimension) -> Column:
    value = F.col(dimension.field)
    return format_time(value) if dimension == DATE else value


def _resolve_date_uuid(timestamp: Column) -> Column:
    return F.when(F.isnull("own"), date_uuid(timestamp)).otherwise(
        F.col("own.date_uuid")
    )


def _hint_merge_join_if_large(dimension: Dimension, members: DataFrame) -> DataFrame:
    return members.hint("merge") if dimension in _LARGE_DIMENSIONS else members
