"""Order-dependent operations that tolerate data skew.

A window function processes each group in a single task. These operators instead range-partition
rows into evenly sized blocks and exchange only a summary of each block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmart.operators.joins import join_null_safe
from advertmart.scratch import materialize

BLOCK = "_block"
POSITION = "_place"

COPIES_PER_CHUNK = 50_000


def split_into_sorted_blocks(
    df: DataFrame, order_by: Sequence[str], then_by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition ``df`` into similarly sized blocks sorted by ``order_by``, nulls first.

    Adds ``BLOCK``, which increases with the sort order, and ``POSITION``, which is consecutive
    within a block. Spark samples the data to pick range boundaries, so the result is materialized
    to give every consumer and retry the same blocks. The ``then_by`` columns only sort rows within
    a block, which keeps long values out of that sample.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        *order_by, *then_by
    )
    return materialize(
        sorted_df.withColumns(
            {BLOCK: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    few_groups: bool = False,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per ``within`` group. The sort order must have no ties.

    Set ``few_groups`` when the code, not the data, fixes the number of groups. The offsets then
    have at most one row per block plus one per group, and are broadcast.
    """
    blocks = split_into_sorted_blocks(df, [*within, *order_by], then_by)
    block_stats = blocks.groupBy(BLOCK, *within).agg(
        F.count("*").alias("_size"), F.max(POSITION).alias("_last_place")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*within).orderBy(BLOCK))
    offsets = block_stats.select(
        BLOCK, *within, (running_count - F.col("_last_place")).alias("_offset")
    )
    if few_groups or not within:
        offsets = F.broadcast(offsets)
    joined = join_null_safe(blocks, offsets, [BLOCK, *within])
    return joined.select(
        *df.columns, (F.col(POSITION) + F.col("_offset")).alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    within: Sequence[str],
    block: str,
    order_by: str,
) -> DataFrame:
    """Add the running total of ``amount`` per ``within`` group, including the current row.

    ``block`` must be an existing column that increases with ``order_by`` and has a bounded number
    of rows per value in each group.
    """
    block_keys = [*within, block]
    totals = df.groupBy(*block_keys).agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(*within).orderBy(block)) - F.col(
        "_total"
    )
    joined = join_null_safe(
        df, totals.select(*block_keys, offset.alias("_before")), block_keys
    )
    block_running_total = F.sum(amount).over(
        Window.partitionBy(*block_keys).orderBy(order_by)
    )
    return joined.withColumn(output_col, F.col("_before") + block_running_total).drop(
        "_before"
    )


def get_last_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str | Column],
    *aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by`` (nulls first), with any extra ``aggregates``.

    Using an aggregation reduces hot keys within each task before the shuffle, and also works on
    streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in key]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    grouped = df.groupBy(*key).agg(last_row, *aggregates)
    return grouped.select(*key, "_last.*", *grouped.columns[len(key) + 1 :])


def repeat_rows(
    df: DataFrame,
    count_col: str,
    output_col: str,
    key: str,
    chunk_size: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies in ``output_col``.

    Each row is split into chunks, which are repartitioned by the unique ``key`` column and chunk
    start before being exploded, so no single task has to produce all copies of a row.
    """
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(chunk_size))
    chunks = df.withColumn("_first", F.explode(chunk_starts)).repartition(key, "_first")
    chunk_end = F.least(F.col("_first") + (chunk_size - 1), F.col(count_col))
    return chunks.withColumn(
        output_col, F.explode(F.sequence("_first", chunk_end))
    ).drop("_first", count_col)
