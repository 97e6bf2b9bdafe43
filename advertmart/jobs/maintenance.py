"""Maintenance jobs for an existing warehouse: key repair, dimension upserts and migration."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.functions.dates import date_uuid
from advertmart.jobs.load import Loader
from advertmart.operators.members import (
    first_seen,
    highest_ids,
    with_description_key,
    merge_members,
    with_member_values,
)
from advertmart.operators.repair import build_id_mapping, remap_facts, repair_members
from advertmart.operators.star import as_dimension, with_measures
from advertmart.schema import DATE, DIMENSIONS, FACT, TEXT_DIMENSIONS, Dimension
from advertmart.scratch import materialize, read_partitions, scratch_scope
from advertmart.session import run_concurrently
from advertmart.sources.key_export import KeyExport, date_table, member_table
from advertmart.sources.member_table import MemberTable
from advertmart.sources.tables import read_table, table_path, write_input_table

ID_CHANGES = "id_changes"


def repair_export(export: KeyExport, target_dir: str) -> KeyExport:
    """Write a copy to ``target_dir`` with text dimensions deduplicated and renumbered 1 to n.

    Fact foreign keys are remapped to the new ids, and the ``id_changes`` table records the mapping
    for consumers that still hold the old ones. Dates are copied unchanged.
    """
    spark = export.facts.sparkSession
    with scratch_scope(spark):
        write_input_table(repair_members(export.members), target_dir, "stored_members")
    write_input_table(export.dates, target_dir, "stored_dates")
    id_mapping = build_id_mapping(
        export.members, read_table(spark, target_dir, "stored_members")
    )
    mapping_path = table_path(target_dir, ID_CHANGES)
    id_mapping.write.partitionBy("dim_name").parquet(mapping_path)
    mapping_by_table = read_partitions(
        id_mapping, mapping_path, "dim_name", [d.table for d in TEXT_DIMENSIONS]
    )
    facts = remap_facts(
        export.facts, {d: mapping_by_table[d.table] for d in TEXT_DIMENSIONS}
    )
    write_input_table(facts, target_dir, "stored_facts")
    return KeyExport.read(spark, target_dir)


def upsert_members(postings: DataFrame, export_dir: str) -> DataFrame:
    """Append the postings' new text values to the members in ``export_dir``; return those rows.

    The first call adds digests and buckets to a plain table. Later calls neither read stored
    values nor shuffle stored rows.
    """
    table = member_table(postings.sparkSession, export_dir)

    def build_rows(new_members: DataFrame) -> DataFrame:
        return materialize(
            with_member_values(new_members, postings).select(*table.schema.names)
        )

    _, inserted = _upsert_dimension(
        table, with_description_key(postings), TEXT_DIMENSIONS, build_rows
    )
    return inserted


def upsert_dates(postings: DataFrame, export_dir: str) -> DataFrame:
    """Append new timestamps to the dates in ``export_dir``; return every posting timestamp's id."""

    def build_rows(new_members: DataFrame) -> DataFrame:
        return as_dimension(new_members, DATE).withColumn(
            "date_uuid", date_uuid(F.col(DATE.field))
        )

    merged, _ = _upsert_dimension(
        date_table(postings.sparkSession, export_dir), postings, [DATE], build_rows
    )
    return as_dimension(merged, DATE).select(DATE.field, DATE.id_column, "is_new")


def adopt_export(export: KeyExport, loader: Loader) -> None:
    """Populate the loader's empty warehouse from an export, preserving all rows and ids."""
    warehouse = loader.warehouse
    warehouse.require_empty()
    exported = export.tables() | {
        DATE.table: warehouse.members(DATE).in_buckets(export.dates)
    }
    tables = {d.table: loader.with_attributes(d, exported[d.table]) for d in DIMENSIONS}
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.append, *table) for table in tables.items())
    )
    warehouse.append(FACT, with_measures(export.facts))


def _upsert_dimension(
    table: MemberTable,
    keyed_df: DataFrame,
    dimensions: Sequence[Dimension],
    build_rows: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Insert new members via ``build_rows``; return all batch members with ids, and the new rows."""
    table.rewrites().finish()
    table.prepare()
    summary = table.summary()
    batch_members = materialize(first_seen(keyed_df, dimensions))
    existing_members = materialize(table.matching(batch_members, batch_members.count()))
    merged = merge_members(batch_members, existing_members, summary.highest)
    new_members = merged.filter("is_new")
    inserted, max_ids = run_concurrently(
        table.spark, partial(build_rows, new_members), partial(highest_ids, new_members)
    )
    table.append(inserted)
    table.record(summary.raised(max_ids, *dimensions))
    return merged, inserted
