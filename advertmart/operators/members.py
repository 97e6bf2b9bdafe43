"""Dimension members and their surrogate ids.

All seven dimensions are processed together as (``dim_name``, ``member_key``) rows, so they share
one scan and one id assignment. The key is the value cast to a string, except for descriptions,
which are keyed by digest to avoid shuffling long text until a new member needs its value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.functions.identity import compact_key, key_digest, row_digest
from advertmart.functions.text import string_array
from advertmart.operators.joins import (
    fits_broadcast,
    join_null_safe,
    filter_by_bitmap,
    stack,
    union_by_name,
)
from advertmart.operators.ordering import with_row_number
from advertmart.schema import (
    DESCRIPTION,
    DESCRIPTION_KEY,
    DIMENSIONS,
    TEXT_DIMENSIONS,
    Dimension,
)

MEMBER_KEY_COLUMNS = ("dim_name", "member_key")
MEMBER_DIGEST = "member_digest"


def with_description_key(postings: DataFrame) -> DataFrame:
    """Replace each posting's description with its compact key."""
    key = compact_key(F.col(DESCRIPTION.field))
    return postings.withColumn(DESCRIPTION_KEY, key).drop(DESCRIPTION.field)


def with_member_key(members: DataFrame) -> DataFrame:
    """Add ``member_key`` to rows of ``dim_name`` and ``member_value``."""
    value = F.col("member_value")
    key = F.when(_is_description(), compact_key(value)).otherwise(value)
    return members.withColumn("member_key", key)


def as_members(dimension: Dimension, table: DataFrame) -> DataFrame:
    """Add ``dim_name``, ``member_key`` and ``member_id`` to a dimension table."""
    return table.withColumns(
        {
            "dim_name": F.lit(dimension.table),
            "member_key": _member_key(dimension),
            "member_id": F.col(dimension.id_column),
        }
    )


def member_digest() -> Column:
    """Return a member's 32-byte digest. It is never null, so joins need not be null-safe."""
    return F.unhex(row_digest(*map(F.col, MEMBER_KEY_COLUMNS)))


def value_digest(dimension: Dimension) -> Column:
    """Compute ``member_digest`` directly from a dimension table's value column."""
    return _member_digest(dimension, _member_key(dimension))


def explode_members(dimensions: Sequence[Dimension]) -> Column:
    """Unpivot ``with_description_key`` output to one row per dimension, for use in ``select``."""
    return stack(
        *MEMBER_KEY_COLUMNS, {d.table: f"string({d.key_column})" for d in dimensions}
    )


def first_seen(keyed_postings: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Return the distinct members, including null, with their ``first_seq``.

    Expects the output of ``with_description_key``.
    """
    members = keyed_postings.select(explode_members(dimensions), "ingest_seq")
    return members.groupBy(*MEMBER_KEY_COLUMNS).agg(
        F.min("ingest_seq").alias("first_seq")
    )


def assign_member_ids(batch: DataFrame) -> DataFrame:
    """Assign ids 1 to n per dimension to ``first_seen`` output, by ``first_seq``."""
    numbered = with_row_number(
        batch, "member_id", ["first_seq"], ["dim_name"], few_groups=True
    )
    return numbered.withColumn("is_new", F.lit(True))


def highest_ids(members: DataFrame) -> dict[str, int]:
    """Return the maximum id for each of the seven dimensions, omitting those without ids."""
    in_scope = members.filter(
        F.col("dim_name").isin([dimension.table for dimension in DIMENSIONS])
    )
    return dict(in_scope.groupBy("dim_name").agg(F.max("member_id")).dropna().collect())


def merge_members(
    batch: DataFrame, stored: DataFrame, max_ids: Mapping[str, int]
) -> DataFrame:
    """Assign ids to the members from ``first_seen``, reusing those in ``stored``.

    An existing member takes its lowest stored id. The rest are flagged ``is_new`` and numbered
    after ``max_ids`` in order of first appearance; gaps are never filled. ``stored`` only needs to
    contain the rows that match the batch.
    """
    matched = (
        union_by_name([batch, stored.select(*MEMBER_KEY_COLUMNS, "member_id")])
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(
            F.min("first_seq").alias("first_seq"), F.min("member_id").alias("stored_id")
        )
        .filter("first_seq IS NOT NULL")
        .withColumn("is_new", F.isnull("stored_id"))
    )
    ranked = with_row_number(
        matched, "member_id", ["first_seq"], ["dim_name", "is_new"], few_groups=True
    )
    shifted = _offset_member_ids(ranked, max_ids)
    return shifted.withColumn("member_id", F.coalesce("stored_id", "member_id")).drop(
        "stored_id"
    )


def assign_new_member_ids(matched: DataFrame, max_ids: Mapping[str, int]) -> DataFrame:
    """Assign ids like ``merge_members``, given each member's stored ``member_id`` (null if new).

    Only new members are shuffled.
    """
    members = matched.select(*MEMBER_KEY_COLUMNS, "first_seq", "member_id")
    new_members = assign_member_ids(
        members.filter("member_id IS NULL").drop("member_id")
    )
    existing_members = members.filter("member_id IS NOT NULL").withColumn(
        "is_new", F.lit(False)
    )
    return existing_members.unionByName(_offset_member_ids(new_members, max_ids))


def with_member_values(members: DataFrame, postings: DataFrame) -> DataFrame:
    """Add ``member_value`` to members of the text dimensions."""
    other_members = members.filter(~_is_description()).withColumn(
        "member_value", F.col("member_key")
    )
    description_members = members.filter(_is_description()).withColumnRenamed(
        "member_key", DESCRIPTION_KEY
    )
    renames = {DESCRIPTION_KEY: "member_key", DESCRIPTION.field: "member_value"}
    return other_members.unionByName(
        with_descriptions(description_members, postings).withColumnsRenamed(renames)
    )


def with_descriptions(
    members: DataFrame, postings: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Add each member's description from ``postings``.

    A small member set is broadcast and joined on ``first_seq``, so no text is shuffled. For a large
    one, descriptions are deduplicated within each task before the shuffle. Descriptions are never
    broadcast, however well they compress.

    If the dimension's ``num_buckets`` is given and ``filter_by_bitmap`` can select each member's
    first posting, a large member set is instead co-partitioned with those descriptions by bucket.
    The result can then be written without another shuffle.
    """
    text = F.col(DESCRIPTION.field)
    if fits_broadcast(members):
        descriptions = postings.select(F.col("ingest_seq").alias("first_seq"), text)
        matched = descriptions.join(
            F.broadcast(members.drop(DESCRIPTION_KEY)), "first_seq"
        )
        return matched.withColumn(DESCRIPTION_KEY, compact_key(text))
    if num_buckets and (
        first_postings := filter_by_bitmap(
            postings, "ingest_seq", members.select("first_seq")
        )
    ):
        text_hash = value_digest(DESCRIPTION)
        key_hash = _member_digest(DESCRIPTION, F.col(DESCRIPTION_KEY))
        descriptions = first_postings.select(text).repartition(num_buckets, text_hash)
        # Spark would choose its own partition count if both join inputs ended in a repartition.
        hashed_members = members.repartition(num_buckets, key_hash).withColumn(
            "_digest", key_hash
        )
        return descriptions.join(
            hashed_members.hint("merge"), text_hash == F.col("_digest")
        ).drop("_digest")
    distinct_descriptions = postings.groupBy(
        F.unhex(F.sha2(text, 256)).alias("_digest")
    ).agg(F.first(text).alias(DESCRIPTION.field))
    hashed_members = members.withColumn("_digest", key_digest(F.col(DESCRIPTION_KEY)))
    return hashed_members.join(
        distinct_descriptions.hint("merge"), "_digest", "left"
    ).drop("_digest")


def deduplicate_members(stored: DataFrame) -> DataFrame:
    """Deduplicate stored members by value, keeping the lowest id and dropping rows without one."""
    with_ids = stored.filter("member_id IS NOT NULL")
    return with_ids.groupBy("dim_name", "member_value").agg(
        F.min("member_id").alias("member_id")
    )


def offset_and_union(postings: DataFrame, stored: DataFrame) -> DataFrame:
    """Union stored and batch members of the text dimensions, preferring stored rows on conflict.

    Unlike ``merge_members``, this numbers the whole batch before offsetting it past the stored ids,
    so existing values leave gaps. The ``origin`` column records each row's source.
    """
    batch = assign_member_ids(
        first_seen(with_description_key(postings), TEXT_DIMENSIONS)
    )
    stored_keys = (
        with_member_key(stored.filter("member_id IS NOT NULL"))
        .select(*MEMBER_KEY_COLUMNS)
        .distinct()
    )
    new_members = join_null_safe(
        _offset_member_ids(batch, highest_ids(stored)),
        stored_keys,
        MEMBER_KEY_COLUMNS,
        "left_anti",
    )
    sources = {
        "stored": deduplicate_members(stored),
        "batch": with_member_values(new_members, postings),
    }
    return union_by_name(
        df.select(
            "dim_name", "member_value", "member_id", F.lit(origin).alias("origin")
        )
        for origin, df in sources.items()
    )


def count_member_overlap(
    batch: DataFrame, stored: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Count the overlap of ``first_seen`` output with ``stored``, per dimension."""
    members = (
        union_by_name(
            [batch, stored.select(*MEMBER_KEY_COLUMNS, F.lit(True).alias("is_stored"))]
        )
        .groupBy(*MEMBER_KEY_COLUMNS)
        .agg(F.count("is_stored").alias("stored"), F.count("first_seq").alias("batch"))
    )
    dim_names = F.explode(string_array([dimension.table for dimension in dimensions]))
    all_dimensions = batch.sparkSession.range(1).select(dim_names.alias("dim_name"))
    return (
        union_by_name([members, all_dimensions])
        .groupBy("dim_name")
        .agg(
            F.expr("coalesce(sum(stored), 0) AS stored_rows"),
            F.expr("count_if(stored > 0) AS stored_values"),
            F.expr("count_if(batch > 0) AS batch_values"),
            F.expr("count_if(stored > 0 AND batch > 0) AS shared_values"),
            F.expr("count(stored) AS union_values"),
        )
        .withColumn("all_distinct", F.expr("union_values = stored_rows + batch_values"))
    )


def _offset_member_ids(members: DataFrame, max_ids: Mapping[str, int]) -> DataFrame:
    offsets = (
        F.when(F.col("dim_name") == name, offset) for name, offset in max_ids.items()
    )
    return members.withColumn(
        "member_id", F.col("member_id") + F.coalesce(*offsets, F.lit(0))
    )


def _member_key(dimension: Dimension) -> Column:
    value = F.col(dimension.field).cast("string")
    return compact_key(value) if dimension == DESCRIPTION else value


def _member_digest(dimension: Dimension, member_key: Column) -> Column:
    return F.unhex(row_digest(F.lit(dimension.table), member_key))


def _is_description() -> Column:
    return F.col("dim_name") == DESCRIPTION.table
