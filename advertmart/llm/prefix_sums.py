"""Compute global running totals without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmart.operators.ordering import BLOCK, POSITION, split_into_sorted_blocks


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[str], /, **amounts: Column
) -> DataFrame:
    """Add ``<name>_before`` (the exclusive prefix sum) and ``<name>_total`` for each amount.

    The rows are range-partitioned and materialized, so the order of ties is stable across retries.
    Only the per-partition totals are summed in a single task and then broadcast.
    """
    blocks = split_into_sorted_blocks(rows, order_by)
    block_totals = blocks.groupBy(BLOCK).agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    global_window = Window.partitionBy(F.lit(0))
    running_window = (
        Window.partitionBy(BLOCK)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_cols, prefix_sum_cols = {}, {}
    for name, amount in amounts.items():
        before_name = f"{name}_before"
        offset_cols[before_name] = F.sum(name).over(
            global_window.orderBy(BLOCK)
        ) - F.col(name)
        offset_cols[f"{name}_total"] = F.sum(name).over(global_window)
        prefix_sum_cols[before_name] = (
            F.col(before_name) + F.sum(amount).over(running_window) - amount
        )
    offsets = F.broadcast(block_totals.withColumns(offset_cols).drop(*amounts))
    # The window's default hash partitioning would give some tasks several blocks and others none.
    partitioned_blocks = blocks.repartitionById(max(len(blocks.inputFiles()), 1), BLOCK)
    return (
        partitioned_blocks.join(offsets, BLOCK)
        .withColumns(prefix_sum_cols)
        .drop(BLOCK, POSITION)
    )
