"""Warehouse lookups pruned to the rows that a batch could match.

A warehouse is hundreds of times larger than a batch, and shuffling all its keys would dominate
the cost of a load. Pruning rows that cannot match does not affect the result.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.operators.joins import build_time_range_filter, union_by_name
from advertmart.schema import DATE, DIMENSIONS, FACT, Dimension
from advertmart.session import run_concurrently
from advertmart.sources.warehouse import QUARANTINE, Warehouse


def lookup_dimension_members(
    warehouse: Warehouse, batch_members: DataFrame, unknown_too: bool = False
) -> DataFrame:
    """Look up each batch member's lowest stored ``member_id`` and that row's ``date_uuid``.

    With ``unknown_too``, unmatched members are also returned, with a null id.

    Each dimension is scanned once, in place. Each date file holds the timestamps of one load, so
    Parquet statistics allow most of those files to be skipped.
    """
    member_count = batch_members.count()

    def lookup_dimension(dimension: Dimension) -> DataFrame:
        members = batch_members.filter(F.col("dim_name") == dimension.table)
        scan_filter = F.lit(True)
        if dimension == DATE:
            timestamps = members.selectExpr(
                f"CAST(member_key AS timestamp_ntz) AS {DATE.field}"
            )
            scan_filter = build_time_range_filter(timestamps, DATE.field) | F.isnull(
                DATE.field
            )
        return warehouse.members(dimension).lowest_matches(
            members, member_count, scan_filter
        )

    matches = run_concurrently(
        warehouse.spark, *(partial(lookup_dimension, d) for d in DIMENSIONS)
    )
    return union_by_name(matches).filter(F.isnotnull("member_id") | unknown_too)


def get_stored_fact_ids(warehouse: Warehouse, date_members: DataFrame) -> DataFrame:
    """Return a superset of the ``unique_id`` values stored for the batch's ``date_members``.

    The null-timestamp member usually has a much older id, so it gets a separate id range.
    """
    date_id = F.col(DATE.id_column)
    existing_dates = date_members.filter("NOT is_new").groupBy(F.isnull(DATE.field))
    in_range = F.lit(False)
    for _, min_id, max_id in existing_dates.agg(
        F.min(date_id), F.max(date_id)
    ).collect():
        in_range |= date_id.between(min_id, max_id)
    return warehouse.scan(FACT).filter(in_range).select("unique_id")


def get_quarantined_ids(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Return a superset of the ``record_id`` values quarantined for the timestamps in ``batch``."""
    quarantined = warehouse.scan(QUARANTINE)
    if quarantined.inputFiles():
        quarantined = quarantined.filter(
            build_time_range_filter(batch, DATE.field) | F.isnull(DATE.field)
        )
    return quarantined.select("record_id")
