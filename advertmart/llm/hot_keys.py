"""Salted joins for skewed keys, using only built-in Spark functions.

Adaptive query execution (AQE) handles skew only for certain query plans, and only when enabled in
the session. These joins handle it regardless of session configuration.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 500_000

_NUM_HASH_BUCKETS = 1 << 16
# A slice may hold this many times the load of an average hash bucket.
_BUCKETS_PER_SLICE = 16


def partition_salt() -> Column:
    """Return a salt that splits even identical rows into groups no larger than their partitions.

    Unlike a random or sequential salt, the partition id is stable across task retries.
    """
    return F.spark_partition_id()


@dataclass(frozen=True)
class HotKeys:
    """The number of salted ``slices`` for each skewed hash bucket of ``key``.

    Keys are counted in 65,536 hash buckets, so regardless of table size, at most that many rows are
    collected to the driver and at most a sixteenth as many are broadcast.
    """

    key: Sequence[str]
    slices: Mapping[int, int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        key: Sequence[str],
        slice_rows: int = SLICE_ROWS,
        load: Column | int = 1,
    ) -> "HotKeys":
        """Detect skewed keys, including null, weighting each row as ``load`` narrow rows."""
        loads_df = df.groupBy(_hash_bucket(key)).agg(F.sum(F.lit(load)).alias("load"))
        hot_buckets = dict(loads_df.filter(F.col("load") > slice_rows).collect())
        limit = max(
            slice_rows,
            sum(hot_buckets.values()) * _BUCKETS_PER_SLICE / _NUM_HASH_BUCKETS,
        )
        return cls(
            key,
            {
                bucket: math.ceil(n / limit)
                for bucket, n in hot_buckets.items()
                if n > limit
            },
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join, replicating hot ``right`` rows to every slice."""
        if not self.slices:
            return left.join(right, list(self.key), how)
        salted_df = self._with_salt(left, partition_salt() % F.col("_slices"))
        replicated_df = self._with_salt(
            right, F.expr("explode(sequence(0, _slices - 1))")
        )
        return salted_df.join(replicated_df, [*self.key, "_salt"], how).drop("_salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        values_sql = ", ".join(
            f"({bucket}L, {count})" for bucket, count in self.slices.items()
        )
        slices_df = df.sparkSession.sql(
            f"VALUES {values_sql} AS slices(_cell, _slices)"
        )
        return (
            df.join(
                F.broadcast(slices_df), _hash_bucket(self.key) == F.col("_cell"), "left"
            )
            .fillna({"_slices": 1})
            .withColumn("_salt", salt)
            .drop("_cell", "_slices")
        )


def _hash_bucket(key: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(_NUM_HASH_BUCKETS))
