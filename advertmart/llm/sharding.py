"""Contiguous shards of nearly equal size in bytes, from built-in functions alone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.llm.corpus import row_struct, text_or_empty
from advertmart.llm.hot_keys import partition_salt
from advertmart.llm.prefix_sums import with_prefix_sums

RECORD_OVERHEAD_BYTES = 16


def record_size() -> Column:
    """What a document takes in a shard: its text in UTF-8, and room for its id and length."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard``, from 0 to ``shards`` - 1, and ``slot``, which counts from 0 in each shard.

    The rows are laid end to end in the given order, and that line is cut at equal distances. A row
    belongs to the shard in which its middle lies, so no shard is further from the mean size than
    the largest row is long. Shards stay empty only if rows are larger than that mean.

    ``size`` is positive and defaults to ``record_size``, in which a null text has no bytes. Nulls
    sort first. Tied and repeated rows take neighbouring slots, the smaller first, and many tasks
    can share them. To keep equal texts next to each other, begin ``order_by`` with a digest. All
    columns are passed on, so select the ones that are needed first.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keys = [F.col(name).alias(f"key_{n}") for n, name in enumerate(order_by)]
    size = record_size() if size is None else size
    sized = rows.select(
        row_struct(), *keys, size.alias("size"), partition_salt().alias("origin")
    )
    summed = with_prefix_sums(
        sized, sized.columns[1:], bytes=F.col("size"), rows=F.lit(1)
    )
    twice_middle = "CAST(2 * bytes_before + size AS DECIMAL(20))"
    shard = F.expr(f"int({twice_middle} * {shards} DIV (2 * bytes_total))")
    placed = summed.withColumn("shard", shard)
    shard_starts = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = F.col("rows_before") - F.col("first_row")
    row = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        placed.join(F.broadcast(shard_starts), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, with a Parquet folder per shard.

    Many tasks share a large shard. Its files, in the order of their names, list it by ``slot``.
    """
    in_order = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    in_order.write.partitionBy("shard").parquet(path)
