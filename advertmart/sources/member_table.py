"""Dimension member storage, bucketed so that a merge shuffles only the incoming batch.

Files are bucketed by a digest of each row's value. A batch is shuffled to match the buckets and
joined against the stored digests. A sidecar metadata file records the maximum ids and whether the
keys are unique and non-null, so neither requires a table scan.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from advertmart.filesystem import (
    exists,
    empty_dataframe,
    read_json,
    read_or_empty,
    write_json_atomic,
)
from advertmart.operators.joins import BROADCAST_ROWS, stack
from advertmart.operators.members import (
    MEMBER_KEY_COLUMNS,
    MEMBER_DIGEST,
    as_members,
    member_digest,
    value_digest,
)
from advertmart.schema import DIMENSIONS, PRIMARY_KEYS, Dimension
from advertmart.session import run_concurrently
from advertmart.sources.buckets import BucketedFolder
from advertmart.sources.rewrites import Replacement, RewriteJournal, list_data_files

log = logging.getLogger(__name__)

_NOTE = "_members.json"


class IdSummary(NamedTuple):
    """The id high-water mark per dimension, and whether all keys are unique and non-null."""

    highest: Mapping[str, int]
    is_sound: bool

    def raised(self, new_ids: Mapping[str, int], *dimensions: Dimension) -> "IdSummary":
        """Return the summary after adding valid members up to ``new_ids`` to ``dimensions``."""
        updates = {d.table: new_ids[d.table] for d in dimensions if d.table in new_ids}
        return self._replace(highest={**self.highest, **updates})


@dataclass(frozen=True)
class MemberTable:
    """A bucketed member table at ``path``. Supports one writer at a time.

    ``to_members`` adds ``dim_name``, ``member_key`` and ``member_id`` to its rows, and ``digest``
    computes the digest of such a row. Each of the ``key_columns`` should be unique within a
    dimension. ``buckets`` applies only to a new table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    buckets: int
    to_members: Callable[[DataFrame], DataFrame]
    key_columns: Sequence[str]
    digest: Callable[[], Column] = member_digest

    @classmethod
    def of(
        cls,
        dimension: Dimension,
        spark: SparkSession,
        path: str,
        schema: StructType,
        buckets: int,
    ) -> "MemberTable":
        """Return a table for a single dimension, using that dimension's column names."""
        keys = sorted({dimension.id_column, PRIMARY_KEYS[dimension.table]})
        to_members = partial(as_members, dimension)
        digest = partial(value_digest, dimension)
        return cls(spark, path, schema, buckets, to_members, keys, digest)

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema)

    def rewrites(self) -> RewriteJournal:
        return RewriteJournal(self.spark, self.path.rpartition("/")[0])

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as a new table, even if they contain null or duplicate keys."""
        if self._exists():
            raise FileExistsError(f"{self.path} already exists")
        steps = (partial(step, rows) for step in (self._examine, self.append))
        self.record(run_concurrently(self.spark, *steps)[0])

    def prepare(self) -> None:
        """Migrate a plain Parquet table to the bucketed layout, if not already done."""
        if self._exists() and not exists(self.spark, f"{self.path}/{_NOTE}"):
            log.info("Bucketing %s", self.path)
            self._rewrite(self.buckets)

    def append(self, rows: DataFrame) -> None:
        """Append without key checks. Unless ``record`` follows, the next ``summary`` rescans."""
        self._bucketed().append(self.to_members(rows.to(self.schema)), self.digest())

    def bucket_count(self) -> int:
        """Return the stored bucket count, or the configured count for a new table."""
        return (read_json(self.spark, f"{self.path}/{_NOTE}") or {}).get(
            "buckets", self.buckets
        )

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` for ``append``, so columns added afterwards are not shuffled."""
        partitioned_df = self.to_members(rows).repartition(
            self.bucket_count(), self.digest()
        )
        return partitioned_df.select(*rows.columns)

    def matching(
        self, batch: DataFrame, max_rows: int, predicate: Column | bool = True
    ) -> DataFrame:
        """Return the ``member_id`` and keys of each stored row whose member is in ``batch``.

        ``batch`` must be deduplicated and hold at most ``max_rows`` members. Stored values are read
        only to evaluate ``predicate``, which can prune files that cannot match.
        """
        return self._joined(
            batch.select(*MEMBER_KEY_COLUMNS), max_rows, predicate, "inner"
        )

    def lowest_matches(
        self, batch: DataFrame, max_rows: int, predicate: Column | bool
    ) -> DataFrame:
        """Like ``matching``, but return each batch row once, with its lowest stored id or null."""
        keys = F.struct(*dict.fromkeys(["member_id", *self.key_columns]))
        return (
            self._joined(batch, max_rows, predicate, "right")
            .withColumn(MEMBER_DIGEST, member_digest())
            .groupBy(MEMBER_DIGEST, *batch.columns)
            .agg(F.min(F.when(F.isnotnull("member_id"), keys)).alias("lowest"))
            .select(*batch.columns, "lowest.*")
        )

    def summary(self) -> IdSummary:
        """Return the cached summary, recomputing it if files changed (e.g. an interrupted load)."""
        if not self._exists():
            return IdSummary({}, True)
        metadata = self._note()
        if metadata.get("files") == self._fingerprint():
            return IdSummary(metadata["highest"], metadata["is_sound"])
        log.info("Examining the keys of %s", self.path)
        summary = self._examine(self.read(), metadata.get("highest", {}))
        self.record(summary)
        return summary

    def record(self, summary: IdSummary) -> None:
        """Save ``summary`` to the metadata file with a fingerprint of the current data files."""
        metadata = {**self._note(), **summary._asdict(), "files": self._fingerprint()}
        write_json_atomic(self.spark, f"{self.path}/{_NOTE}", metadata)

    def replacement(self, old_files: Sequence[str], rows: DataFrame) -> Replacement:
        """Plan to replace ``old_files`` with ``rows``. Ids seen by ``summary`` are never reused."""
        return Replacement(
            old_files, partial(self._write_aside, rows, self._note()["buckets"])
        )

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the table with one file per bucket, optionally changing the bucket count."""
        self._rewrite(buckets or self._note()["buckets"], self.summary())

    def _joined(
        self, batch: DataFrame, max_rows: int, predicate: Column | bool, how: str
    ) -> DataFrame:
        stored_df = empty_dataframe(self.spark, self._stored())
        buckets = self.buckets
        if self._exists():
            folder = self._bucketed()
            stored_df, buckets = folder.read(), folder.buckets
        columns = sorted({MEMBER_DIGEST, "member_id", *self.key_columns})
        keys_df = self.to_members(stored_df.filter(F.lit(predicate))).select(*columns)
        # Use a hash join only when each bucket's share of the batch safely fits in task memory.
        strategy = "shuffle_hash" if max_rows <= buckets * BROADCAST_ROWS else "merge"
        join_condition = F.col(MEMBER_DIGEST) == member_digest()
        return keys_df.join(batch.hint(strategy), join_condition, how).drop(
            MEMBER_DIGEST
        )

    def _examine(
        self, rows: DataFrame, prior_max_ids: Mapping[str, int] | None = None
    ) -> IdSummary:
        """Compute the summary of ``rows``, with ``prior_max_ids`` as a floor on the maximum ids."""
        key = stack(
            "key_column", "key", {name: f"string({name})" for name in self.key_columns}
        )
        dimension_stats = (
            self.to_members(rows)
            .filter(
                F.col("dim_name").isin([dimension.table for dimension in DIMENSIONS])
            )
            .select("dim_name", "member_id", key)
            .groupBy("dim_name", "key_column", "key")
            .agg(F.max("member_id").alias("id"), F.count("key").alias("holders"))
            .groupBy("dim_name")
            .agg(
                F.max("id").alias("highest"),
                F.bool_and(F.expr("holders = 1")).alias("is_sound"),
            )
            .collect()
        )
        max_ids = dict(prior_max_ids or {})
        for name, stored_max, _ in dimension_stats:
            if stored_max is not None:
                max_ids[name] = max(stored_max, max_ids.get(name, stored_max))
        return IdSummary(max_ids, all(row.is_sound for row in dimension_stats))

    def _rewrite(self, buckets: int, summary: IdSummary | None = None) -> None:
        write = partial(self._write_aside, self.read(), buckets, summary=summary)
        replacement = Replacement(
            list(list_data_files(self.spark, self.path)), write, [_NOTE]
        )
        self.rewrites().apply({self.path.rpartition("/")[2]: replacement})

    def _write_aside(
        self, rows: DataFrame, buckets: int, path: str, summary: IdSummary | None = None
    ) -> None:
        staging_table = replace(self, path=path, buckets=buckets)
        staging_table.append(rows)
        if summary:
            staging_table.record(summary)

    def _note(self) -> dict:
        if metadata := read_json(self.spark, f"{self.path}/{_NOTE}"):
            return metadata
        if self._exists() and list_data_files(self.spark, self.path):
            raise ValueError(f"{self.path} has no buckets yet; prepare it first")
        metadata = {"buckets": self.buckets}
        write_json_atomic(self.spark, f"{self.path}/{_NOTE}", metadata)
        return metadata

    def _exists(self) -> bool:
        return exists(self.spark, self.path)

    def _fingerprint(self) -> list[int]:
        file_sizes = list_data_files(self.spark, self.path).values()
        return [len(file_sizes), sum(file_sizes)]

    def _stored(self) -> StructType:
        return StructType([*self.schema, StructField(MEMBER_DIGEST, BinaryType())])

    def _bucketed(self) -> BucketedFolder:
        buckets = self._note()["buckets"]
        return BucketedFolder(
            self.spark, self.path, self._stored(), MEMBER_DIGEST, buckets
        )
