"""Deduplicate dimension members and renumber their ids to remove gaps.

Operates on rows of ``dim_name``, ``member_id`` and ``member_value``. Old ids are mapped to new ids
so that the fact table's foreign keys can be updated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.operators.joins import join_null_safe
from advertmart.operators.members import (
    MEMBER_KEY_COLUMNS,
    with_member_key,
    deduplicate_members,
)
from advertmart.operators.ordering import with_row_number
from advertmart.schema import Dimension

# Values that share an id are partitioned by a prefix of this length, then sorted by the full value.
_SORT_HINT_LENGTH = 100


def mark_duplicates(stored: DataFrame) -> DataFrame:
    """Return the distinct rows with a non-null id, adding ``kept_id``, the lowest id per value."""
    members = with_member_key(stored.filter("member_id IS NOT NULL"))
    canonical_ids = members.groupBy(*MEMBER_KEY_COLUMNS).agg(
        F.min("member_id").alias("kept_id")
    )
    return join_null_safe(
        members.distinct(), canonical_ids, MEMBER_KEY_COLUMNS
    ).selectExpr(
        "dim_name",
        "member_id",
        "member_value",
        "kept_id",
        "member_id = kept_id AS is_kept",
    )


def renumber_ids(stored: DataFrame) -> DataFrame:
    """Map each dimension's ids to 1..n, preserving id order and ignoring member values."""
    id_counts = (
        stored.filter("member_id IS NOT NULL")
        .groupBy("dim_name", F.col("member_id").alias("old_id"))
        .agg(F.count("*").alias("row_count"))
    )
    renumbered = with_row_number(id_counts, "new_id", ["old_id"], within=["dim_name"])
    return renumbered.select("dim_name", "old_id", "new_id", "row_count")


def repair_members(stored: DataFrame) -> DataFrame:
    """Deduplicate members and renumber them 1..n, ordered by lowest old id and then by value."""
    deduplicated = deduplicate_members(stored).withColumnRenamed("member_id", "old_id")
    renumbered = with_row_number(
        deduplicated.withColumn(
            "sort_hint", F.left("member_value", F.lit(_SORT_HINT_LENGTH))
        ),
        "member_id",
        within=["dim_name"],
        order_by=["old_id", "sort_hint"],
        then_by=["member_value"],
    )
    return renumbered.select("dim_name", "member_id", "member_value")


def build_id_mapping(stored: DataFrame, repaired: DataFrame) -> DataFrame:
    """Map each ``old_id`` to its ``new_id``, taking the lowest if the old id had several values."""
    old_ids = (
        with_member_key(stored)
        .selectExpr(*MEMBER_KEY_COLUMNS, "member_id AS old_id")
        .dropna(subset="old_id")
    )
    new_ids = with_member_key(repaired).selectExpr(
        *MEMBER_KEY_COLUMNS, "member_id AS new_id"
    )
    id_pairs = join_null_safe(old_ids, new_ids, MEMBER_KEY_COLUMNS)
    return id_pairs.groupBy("dim_name", "old_id").agg(F.min("new_id").alias("new_id"))


def remap_facts(
    facts: DataFrame, id_mappings: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Update the facts' foreign keys to the new ids. Null or unmapped ids become null."""
    remapped = facts
    for dimension, id_mapping in id_mappings.items():
        column = dimension.id_column
        lookup = id_mapping.selectExpr(f"old_id AS {column}", "new_id")
        remapped = remapped.join(lookup, column, "left").drop(column)
        remapped = remapped.withColumnRenamed("new_id", column)
    return remapped.select(*facts.columns)
