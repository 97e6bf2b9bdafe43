"""Null-safe joins, join pre-filters and union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
BROADCAST_HASHES = 2_000_000

_MAX_TIME_RANGES = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``.

    Spark reshuffles both sides for this join, even directly after an aggregation on the same key.
    Adaptive query execution needs that plan shape to split a skewed key across tasks.
    """
    aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the row count is at most ``BROADCAST_ROWS``. Assumes narrow rows."""
    return rows.count() <= BROADCAST_ROWS


def prefilter_by_key_hash(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Pre-filter ``rows`` to those matching ``keys`` without a shuffle. May keep false positives.

    Broadcasts the key hashes. Returns ``rows`` unfiltered above ``BROADCAST_HASHES`` keys.
    """
    if keys.count() > BROADCAST_HASHES:
        return rows
    key_hash = F.xxhash64(*keys.columns)
    hashes = F.broadcast(keys.select(key_hash.alias("_hash")))
    return rows.join(hashes, key_hash == F.col("_hash"), "left_semi")


def filter_by_bitmap(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame | None:
    """Keep exactly the ``rows`` whose integer ``column`` is in ``keys``, without shuffling them.

    Broadcasts one bitmask per block of 64 consecutive integers. Returns None if there are more
    than ``BROADCAST_HASHES`` masks.
    """
    masks = (
        keys.toDF("_number")
        .groupBy(F.shiftright("_number", 6).alias("_block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_number & 63))) AS _mask"))
    )
    if masks.count() > BROADCAST_HASHES:
        return None
    is_set = f"shiftright(`{column}`, 6) = _block AND getbit(_mask, int(`{column}` & 63)) = 1"
    return rows.join(F.broadcast(masks), F.expr(is_set), "left_semi")


def build_time_range_filter(
    rows: DataFrame, column: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a filter covering all TIMESTAMP_NTZ ``column`` values within ``margin`` of ``rows``.

    Uses one literal range per run of consecutive days, so predicate pushdown skips Parquet files
    in the gaps. May match extra values; with too many ranges, the smallest gaps are merged.
    """
    ts = F.col(column)
    interval = F.expr(f"INTERVAL {margin // timedelta(microseconds=1)} MICROSECONDS")
    day = F.expr(f"timestampdiff(DAY, TIMESTAMP_NTZ '0001-01-01', `{column}`)").alias(
        "day"
    )
    bounds = (
        F.min(ts).cast("string").alias("first"),
        F.max(ts).cast("string").alias("last"),
    )
    days = sorted(rows.filter(ts.isNotNull()).groupBy(day).agg(*bounds).collect())
    gaps = sorted((b.day - a.day, i) for i, (a, b) in enumerate(pairwise(days), 1))
    split_indices = {i for gap, i in gaps[1 - _MAX_TIME_RANGES :] if gap > 1}
    predicate = F.lit(False)
    for start, end in pairwise(sorted({0, *split_indices, len(days)})):
        min_ts = F.lit(days[start].first).cast("timestamp_ntz")
        max_ts = F.lit(days[end - 1].last).cast("timestamp_ntz")
        predicate |= ts.between(min_ts - interval, max_ts + interval)
    return predicate


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def stack(label_col: str, value_col: str, expressions: Mapping[str, str]) -> Column:
    """Unpivot named SQL expressions into (``label_col``, ``value_col``) rows in a ``select``."""
    structs = (
        f"named_struct('{label_col}', '{k}', '{value_col}', {v})"
        for k, v in expressions.items()
    )
    return F.expr(f"inline(array({', '.join(structs)}))")
