"""Load a batch of postings into the warehouse.

Parquet tables have no transactions, so the load is idempotent instead. It appends only members
and facts that are not stored yet, and writes the facts last. Replaying a completed load is
therefore a no-op, and rerunning an interrupted load completes it.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.filesystem import HIGH_COMPRESSION_CODEC, empty_dataframe
from advertmart.functions.identity import (
    content_uuid,
    with_packed_uuids,
    with_unpacked_uuids,
)
from advertmart.jobs.reach import (
    lookup_dimension_members,
    get_stored_fact_ids,
    get_quarantined_ids,
)
from advertmart.operators.geocoding import geocode
from advertmart.operators.joins import union_by_name
from advertmart.operators.keys import extract_primary_keys, verify_new_facts
from advertmart.operators.members import (
    first_seen,
    highest_ids,
    with_description_key,
    assign_member_ids,
    assign_new_member_ids,
    with_descriptions,
)
from advertmart.operators.ordering import COPIES_PER_CHUNK
from advertmart.operators.star import (
    POSTING_ROW,
    with_date_columns,
    assign_fact_ids,
    fact_rows,
    split_members,
    with_date_uuids,
    with_website_url,
    without_derived_uuids,
)
from advertmart.operators.validation import get_valid_postings, filter_invalid_rows
from advertmart.schema import (
    DATE,
    DESCRIPTION,
    DIMENSIONS,
    FACT,
    LOCATION,
    POSTING_FIELDS,
    TABLES,
    WEBSITE,
    Dimension,
)
from advertmart.scratch import materialize, scratch_scope
from advertmart.session import run_concurrently
from advertmart.sources.boards import extra_field_names, read_boards
from advertmart.sources.landing import LandingStore, extract_delivery_path
from advertmart.sources.member_table import IdSummary
from advertmart.sources.tables import read_table
from advertmart.sources.warehouse import (
    DELIVERED_KEYS,
    DELIVERIES,
    QUARANTINE,
    WITHDRAWALS,
    Warehouse,
)

log = logging.getLogger(__name__)

_DELIVERY = "delivery"
_KNOWN_SCHEMA = (
    "dim_name string, member_key string, member_id bigint, own struct<date_uuid:string>"
)


class _TableBatch(NamedTuple):
    """A load's data for one table: all ``keys``, flagged with ``is_new``, and the ``new`` rows."""

    keys: DataFrame
    new: DataFrame


class LoadKind(Enum):
    FIRST = "first"
    INCREMENTAL = "incremental"


class IncompleteWarehouse(RuntimeError):
    """The fact table exists but a dimension table is missing, so loading would reuse its ids."""


def determine_load_kind(warehouse: Warehouse) -> LoadKind:
    """Determine from the existing tables whether the next load is initial or incremental."""
    existing = warehouse.stored_tables()
    missing = [
        dimension.table for dimension in DIMENSIONS if dimension.table not in existing
    ]
    if FACT in existing and missing:
        raise IncompleteWarehouse(
            f"{warehouse.path} has {FACT} but not {', '.join(missing)}"
        )
    return LoadKind.FIRST if len(missing) == len(DIMENSIONS) else LoadKind.INCREMENTAL


@dataclass(frozen=True)
class Loader:
    """Loads batches into ``warehouse``, enriching new locations and boards with their attributes.

    A load is rejected if any of its facts would reference a null or duplicate dimension key. Set
    ``unrepaired`` for a warehouse known to contain such legacy keys; facts that get a null key
    are then logged.

    The landing table retains a batch's extra fields, and its ``further_columns`` cast to the
    given types.
    """

    warehouse: Warehouse
    board_settings: DataFrame
    gazetteer: DataFrame
    unrepaired: bool = False
    further_columns: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_folder(
        cls, warehouse: Warehouse, data_dir: str, unrepaired: bool = False
    ) -> "Loader":
        """Create a loader from the ``job_boards`` and ``gazetteer`` tables in ``data_dir``."""
        read = partial(read_table, warehouse.spark, data_dir)
        return cls(warehouse, read("job_boards"), read("gazetteer"), unrepaired)

    def load(
        self, batch: DataFrame, delivery: str | None = None, name: str | None = None
    ) -> LoadKind:
        """Load postings that have a unique ``ingest_seq``, which determines the order of new ids.

        ``batch`` is read more than once, so it should be backed by a table. For ``delivery`` see
        ``assign_fact_ids``. The load can be withdrawn by ``name``, which defaults to its timestamp.
        """
        return self._load(batch, name, delivery)

    def append(self, batch: DataFrame) -> DataFrame:
        """Like ``load``, but append a fact for every valid row without deduplicating.

        Returns the appended facts, read back with the ``ingest_seq`` of their source rows. Fact ids
        are derived from ``ingest_seq`` and the number of rows previously stored or delivered.
        """
        prior_counts = (
            F.lit(self.warehouse.scan(name).count()) for name in (FACT, DELIVERIES)
        )
        fact_id = content_uuid(*prior_counts, F.col("ingest_seq"))
        self._load(batch, fact_id=fact_id)
        batch_ids = with_packed_uuids(
            batch.select("ingest_seq", fact_id.alias("unique_id"))
        )
        facts = with_packed_uuids(self.warehouse.scan(FACT))
        return with_unpacked_uuids(batch_ids.join(facts.hint("merge"), "unique_id"))

    def load_files(
        self,
        store: LandingStore,
        files: DataFrame,
        files_may_repeat: bool = False,
        name: str | None = None,
    ) -> LoadKind:
        """Load files from the landing store as one batch.

        With ``files_may_repeat``, sightings are deduplicated across files: each file adds only the
        copies that no other file has already delivered, so a file uploaded twice counts once.
        """
        with scratch_scope(self.warehouse.spark):
            batch = _read_file_batch(
                store, files, self.board_settings, list(self._undeclared())
            )
            return self.load(batch, _DELIVERY if files_may_repeat else None, name)

    def add_to_star(self, batch: DataFrame, name: str | None = None) -> None:
        """Like ``load``, but for already valid rows and without updating the landing table."""
        warehouse = self.warehouse
        summaries = self.warehouse.prepare()
        valid_df = get_valid_postings(batch, warehouse.posting_schema())
        with scratch_scope(warehouse.spark, HIGH_COMPRESSION_CODEC):
            facts = self._prepare_facts(
                valid_df, determine_load_kind(warehouse), summaries
            )
            _write_table_batches(warehouse, name, {FACT: facts})
        warehouse.create_views()

    def with_attributes(self, dimension: Dimension, members: DataFrame) -> DataFrame:
        """Add the dimension's attribute columns other than its id and value."""
        if dimension == LOCATION:
            return geocode(members, self.gazetteer)
        if dimension == WEBSITE:
            return with_website_url(members, self.board_settings)
        return with_date_columns(members) if dimension == DATE else members

    def _undeclared(self) -> dict[str, str]:
        extra_fields = extra_field_names(read_boards(self.board_settings))
        return {**self.further_columns, **dict.fromkeys(extra_fields, "string")}

    def _load(
        self,
        batch: DataFrame,
        name: str | None = None,
        delivery: str | None = None,
        fact_id: Column | None = None,
    ) -> LoadKind:
        warehouse = self.warehouse
        spark = self.warehouse.spark
        kind = determine_load_kind(warehouse)
        summaries = warehouse.prepare()
        log.info("Starting %s load into %s", kind.value, warehouse.path)
        valid_df = get_valid_postings(batch, warehouse.posting_schema())
        extra_types = self._undeclared().items()
        casts = {
            c: F.col(f"`{c}`").try_cast(dtype)
            for c, dtype in extra_types
            if c in batch.columns
        }
        with scratch_scope(spark, HIGH_COMPRESSION_CODEC):
            facts, quarantined = run_concurrently(
                spark,
                partial(
                    self._prepare_facts, valid_df, kind, summaries, delivery, fact_id
                ),
                partial(_build_quarantine_batch, warehouse, batch),
            )
            log.info("Members are stored and keys are checked; adding the facts")
            run_concurrently(
                spark,
                partial(
                    warehouse.replace_landing, valid_df.withColumns(casts), list(casts)
                ),
                partial(
                    _write_table_batches,
                    warehouse,
                    name,
                    {FACT: facts, QUARANTINE: quarantined},
                ),
            )
        warehouse.create_views()
        log.info("Finished the load into %s", warehouse.path)
        return kind

    def _prepare_facts(
        self,
        valid_df: DataFrame,
        kind: LoadKind,
        summaries: Mapping[Dimension, IdSummary],
        delivery: str | None = None,
        fact_id: Column | None = None,
    ) -> _TableBatch:
        """Write the batch's new members, and return its fact keys and validated new fact rows."""
        spark = self.warehouse.spark
        columns = ["ingest_seq", *POSTING_FIELDS, delivery]
        keyed_df = with_description_key(valid_df.select(*filter(None, columns)))
        keyed_df = materialize(
            keyed_df.withColumn(POSTING_ROW, F.monotonically_increasing_id())
        )
        members_with_ids, matched = self._assign_ids(keyed_df, kind, summaries)
        members, max_ids = run_concurrently(
            spark,
            partial(split_members, members_with_ids, DIMENSIONS),
            partial(highest_ids, members_with_ids.filter("is_new")),
        )

        lookups = {**members, DATE: with_date_uuids(members[DATE], matched)}
        stored_ids = empty_dataframe(spark, "unique_id string")
        if fact_id is not None:
            ids = keyed_df.select(
                fact_id.alias("unique_id"), POSTING_ROW, F.lit(1).alias("copy")
            )
        else:
            ids = assign_fact_ids(keyed_df, delivery)
            if kind is LoadKind.INCREMENTAL:
                stored_ids = get_stored_fact_ids(self.warehouse, members[DATE])
        ids, *_ = run_concurrently(
            spark,
            partial(_flag_new_fact_ids, ids, stored_ids),
            *(partial(self._add_members, d, members[d], valid_df) for d in DIMENSIONS),
        )
        facts = _build_fact_batch(ids, keyed_df, lookups)
        if not facts.new.isEmpty():
            self._check_keys(facts.new, lookups, summaries)

        updates = (
            (self.warehouse.members(d), summaries[d].raised(max_ids, d))
            for d in DIMENSIONS
        )
        run_concurrently(
            spark, *(partial(table.record, summary) for table, summary in updates)
        )
        return facts

    def _assign_ids(
        self,
        keyed_df: DataFrame,
        kind: LoadKind,
        summaries: Mapping[Dimension, IdSummary],
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's members with ids assigned, and the lookup against stored members."""
        batch_members = first_seen(keyed_df, DIMENSIONS)
        if kind is LoadKind.FIRST:
            return assign_member_ids(batch_members), empty_dataframe(
                keyed_df.sparkSession, _KNOWN_SCHEMA
            )
        batch_members = materialize(batch_members)
        matched = lookup_dimension_members(
            self.warehouse, batch_members, unknown_too=True
        )
        matched = materialize(without_derived_uuids(matched))
        max_ids = dict(
            item for summary in summaries.values() for item in summary.highest.items()
        )
        return assign_new_member_ids(matched, max_ids), matched

    def _add_members(
        self, dimension: Dimension, members: DataFrame, valid_df: DataFrame
    ) -> None:
        new_members = members.filter("is_new")
        table = self.warehouse.members(dimension)
        if dimension == DESCRIPTION:
            new_members = with_descriptions(new_members, valid_df, table.bucket_count())
        if dimension == DATE:
            new_members = table.in_buckets(new_members)
        self.warehouse.append(
            dimension.table, self.with_attributes(dimension, new_members)
        )

    def _check_keys(
        self,
        facts: DataFrame,
        lookups: Mapping[Dimension, DataFrame],
        summaries: Mapping[Dimension, IdSummary],
    ) -> None:
        """Validate foreign keys, checking only batch members where a dimension's keys were valid."""
        tables = {dimension.table: members for dimension, members in lookups.items()}
        if not self.unrepaired:
            tables_to_scan = (d.table for d in DIMENSIONS if not summaries[d].is_sound)
            tables |= {name: self.warehouse.scan(name) for name in tables_to_scan}
        verify_new_facts(facts, extract_primary_keys(tables), self.unrepaired)
        if self.unrepaired and (
            null_uuid_count := facts.filter("date_uuid IS NULL").count()
        ):
            log.warning(
                "%d new facts point to stored dates that have no date_uuid",
                null_uuid_count,
            )


def load_landing_table(
    warehouse: Warehouse,
    store: LandingStore,
    files: DataFrame,
    board_settings: DataFrame,
    columns: Sequence[str],
) -> None:
    """Load landed files, with extra string ``columns``, into the landing and quarantine tables.

    The star schema is not modified.
    """
    warehouse.prepare()
    with scratch_scope(warehouse.spark):
        batch = _read_file_batch(store, files, board_settings, columns)
        valid_df = get_valid_postings(batch, warehouse.posting_schema())
        run_concurrently(
            warehouse.spark,
            lambda: _write_table_batches(
                warehouse, None, {QUARANTINE: _build_quarantine_batch(warehouse, batch)}
            ),
            partial(warehouse.replace_landing, valid_df, columns),
        )


def _read_file_batch(
    store: LandingStore,
    files: DataFrame,
    board_settings: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    batch = materialize(store.read_in_load_order(files, board_settings, columns))
    return batch.withColumn(_DELIVERY, extract_delivery_path(F.col("file_path")))


def _flag_new_fact_ids(ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Pack the fact ids and flag those not in ``stored`` as ``is_new``, without joining full rows."""
    stored = with_packed_uuids(stored).hint("merge")
    return materialize(_with_is_new(with_packed_uuids(ids), stored))


def _build_fact_batch(
    ids: DataFrame, keyed_df: DataFrame, members: Mapping[Dimension, DataFrame]
) -> _TableBatch:
    """Build fact rows only for the ids that ``_flag_new_fact_ids`` flagged as new."""
    new_ids = ids.filter("is_new")
    facts = empty_dataframe(keyed_df.sparkSession, TABLES[FACT])
    if max_copies := new_ids.agg(F.max("copy")).first()[0]:
        new_keys = new_ids.select("unique_id", POSTING_ROW)
        facts = fact_rows(
            new_keys, keyed_df, members, many_copies=max_copies > COPIES_PER_CHUNK
        )
    return _TableBatch(with_unpacked_uuids(ids), facts)


def _build_quarantine_batch(warehouse: Warehouse, batch: DataFrame) -> _TableBatch:
    """Return the invalid rows with all columns, each identified by its origin and values."""
    origin_columns = (
        [_DELIVERY, "row_in_file"] if _DELIVERY in batch.columns else ["ingest_seq"]
    )
    record_id = content_uuid(
        *(batch[name] for name in (*origin_columns, *POSTING_FIELDS))
    )
    invalid_df = filter_invalid_rows(batch, warehouse.posting_schema()).withColumn(
        "record_id", record_id
    )
    invalid_df = materialize(
        _with_is_new(invalid_df, get_quarantined_ids(warehouse, batch))
    )
    return _TableBatch(invalid_df, invalid_df.filter("is_new"))


def _with_is_new(rows: DataFrame, stored_keys: DataFrame) -> DataFrame:
    existing = stored_keys.distinct().withColumn("is_new", F.lit(False))
    return (
        rows.drop("is_new")
        .join(existing, stored_keys.columns, "left")
        .fillna({"is_new": True})
    )


def _write_table_batches(
    warehouse: Warehouse, name: str | None, tables: Mapping[str, _TableBatch]
) -> None:
    """Record all keys delivered by this load before appending the new rows."""
    keys = union_by_name(
        table_keys.selectExpr(
            f"'{table}' AS table_name", f"{DELIVERED_KEYS[table]} AS row_id", "is_new"
        )
        for table, (table_keys, _) in tables.items()
    )
    _record_run_once(warehouse, name, keys)
    appends = (
        partial(warehouse.append, table, batch.new) for table, batch in tables.items()
    )
    run_concurrently(warehouse.spark, *appends)


def _record_run_once(warehouse: Warehouse, name: str | None, keys: DataFrame) -> None:
    """Record a run, identified by its name and rows. Replays reuse its id until it is withdrawn."""
    fingerprint_expr = content_uuid(
        F.lit(name), F.count("*"), F.bit_xor(F.xxhash64("row_id"))
    )
    fingerprint, row_count = keys.agg(fingerprint_expr, F.count("*")).first()
    withdrawn = warehouse.scan(WITHDRAWALS).filter(
        F.col("run_id").startswith(fingerprint)
    )
    run_id = F.lit(f"{fingerprint}/{withdrawn.count()}")
    if warehouse.scan(DELIVERIES).filter(F.col("run_id") == run_id).count() < row_count:
        name = name or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        warehouse.append(
            DELIVERIES, keys.withColumns({"load_name": F.lit(name), "run_id": run_id})
        )
        log.info("Recorded the load %s", name)
