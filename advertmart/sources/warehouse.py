"""Warehouse storage: a root folder with one Parquet table per subfolder."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from advertmart.filesystem import (
    HIGH_COMPRESSION_CODEC,
    LARGE_DICTIONARY_OPTIONS,
    append_parquet,
    list_child_names,
    literal_path,
    qualify_path,
    read_json,
    read_or_empty,
    write_json_atomic,
)
from advertmart.functions.identity import with_packed_uuids, with_unpacked_uuids
from advertmart.operators.validation import UNREADABLE_TIME
from advertmart.operators.views import (
    LISTED_TABLES,
    ROLE_VIEWS,
    create_view,
    build_view_query,
)
from advertmart.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    LANDING,
    LOCATION,
    POSTING,
    TABLES,
    TEXT_FIELDS,
    TITLE,
    WEBSITE,
    Dimension,
    get_declared_width,
    text_field,
    with_widths,
)
from advertmart.session import collect_at_most, run_concurrently
from advertmart.sources.files import MAX_FILES_PER_SCAN, to_source_path
from advertmart.sources.member_table import IdSummary, MemberTable
from advertmart.sources.rewrites import (
    Replacement,
    RewriteJournal,
    list_data_files,
    is_data,
)

QUARANTINE = "quarantine"
# Rows of an imported warehouse that violate its key constraints.
IMPORT_QUARANTINE = "import_quarantine"
# The facts and quarantined records delivered by each load run, including those already stored.
DELIVERIES = "deliveries"
DELIVERED_KEYS = {FACT: "unique_id", QUARANTINE: "record_id"}
WITHDRAWALS = "withdrawals"

COMPACTED_FILE_BYTES = 256 << 20

_VIOLATION_SCHEMA = (
    StructType()
    .add("column_name", StringType())
    .add("reason", StringType())
    .add("actual_length", IntegerType())
    .add("declared_width", IntegerType())
)


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


STORED_SCHEMAS = {
    **TABLES,
    QUARANTINE: StructType(
        [
            text_field("record_id", 36),
            StructField("ingest_seq", LongType()),
            StructField("file_path", StringType()),
            StructField("row_in_file", LongType()),
            *(StructField(field.name, field.dataType) for field in POSTING),
            StructField(UNREADABLE_TIME, StringType()),
            StructField("misfits", ArrayType(_VIOLATION_SCHEMA)),
        ]
    ),
    IMPORT_QUARANTINE: (
        _string_schema("table_name", "key_value", "reason", "row_json").add(
            "copies", LongType()
        )
    ),
    DELIVERIES: _string_schema("load_name", "run_id", "table_name", "row_id").add(
        "is_new", BooleanType()
    ),
    WITHDRAWALS: _string_schema("run_id"),
}

_DIMENSIONS = {dimension.table: dimension for dimension in DIMENSIONS}
# Partition by board so that correcting one board does not rewrite the others' files.
_PARTITION_COLUMNS = {FACT: [WEBSITE.id_column]}
# These dimensions barely grow with posting volume, so they get 1/16 of the buckets.
_SMALL_DIMENSIONS = (TITLE, LOCATION, WEBSITE)
# The first column is the lookup key for loads. The second splits skewed values across partitions.
_COMPACTION_SORT_COLUMNS = {
    FACT: (DATE.id_column, "unique_id"),
    QUARANTINE: (DATE.field, "record_id"),
    DELIVERIES: ("run_id", "row_id"),
}


class RowChange(NamedTuple):
    """``affected`` has the ``file`` of each row to change; ``apply`` transforms those files."""

    affected: DataFrame
    apply: Callable[[DataFrame], DataFrame]


class Warehouse:
    """The nine tables and their audit records under ``path``. Supports one writer at a time.

    If ``database`` is set, the tables and views are also registered in the catalog for other
    sessions. ``buckets`` sets the bucket count, and therefore the lookup parallelism, of newly
    created large dimensions. It defaults to one bucket per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.database = database
        self.buckets = buckets
        self.rewrites = RewriteJournal(spark, self.path)

    def stored_tables(self) -> set[str]:
        """Return which of the nine tables exist, ignoring anything else in the folder."""
        return list_child_names(self.spark, self.path) & TABLES.keys()

    def require_empty(self) -> None:
        if self.stored_tables():
            raise FileExistsError(f"{self.path} already holds warehouse tables")

    def scan(self, name: str) -> DataFrame:
        """Read a table's current contents, or an empty DataFrame if it does not exist."""
        schema = STORED_SCHEMAS[name]
        return read_or_empty(self.spark, f"{self.path}/{name}", schema).selectExpr(
            *schema.names
        )

    def scan_with_file(self, name: str) -> DataFrame:
        """Like ``scan``, with each row's source ``file``."""
        return self.scan_with_place(name).drop("row_index")

    def scan_with_place(self, name: str) -> DataFrame:
        """Like ``scan_with_file``, with each row's ``row_index`` in that file."""
        file, index = "string(NULL)", "bigint(NULL)"
        if name in list_child_names(self.spark, self.path):
            file = "_metadata.file_path"
            index = "_metadata.row_index"
        return self.scan(name).withColumns(
            {"file": F.expr(file), "row_index": F.expr(index)}
        )

    def landing(self) -> DataFrame:
        """Read the landing table, including any undeclared columns from its batch."""
        return self.spark.read.parquet(literal_path(f"{self.path}/{LANDING}"))

    def tables(self) -> dict[str, DataFrame]:
        """Return the nine tables with column width overrides and any undeclared landing columns."""
        self.rewrites.require_finished()
        tables = {name: self.scan(name) for name in TABLES}
        widths = self._raised_widths()
        if tables[LANDING].inputFiles():
            tables[LANDING] = self.landing()
        return {
            name: df.to(with_widths(df.schema, widths)) for name, df in tables.items()
        }

    def members(self, dimension: Dimension) -> MemberTable:
        name = dimension.table
        buckets = self.buckets or self.spark.sparkContext.defaultParallelism
        if dimension in _SMALL_DIMENSIONS:
            buckets = max(buckets // 16, 1)
        return MemberTable.of(
            dimension, self.spark, f"{self.path}/{name}", TABLES[name], buckets
        )

    def posting_schema(self) -> StructType:
        """Return the schema that postings must conform to for this warehouse."""
        return with_widths(POSTING, self._raised_widths())

    def raise_widths(self, widths: Mapping[str, int]) -> None:
        """Widen these posting fields. Narrowing is rejected because stored values might not fit."""
        schema = self.posting_schema()
        for name, width in widths.items():
            if name not in TEXT_FIELDS or width < get_declared_width(schema[name]):
                raise ValueError(f"the width of {name} cannot be raised to {width}")
        write_json_atomic(
            self.spark, f"{self.path}/_widths.json", {**self._raised_widths(), **widths}
        )

    def prepare(self) -> dict[Dimension, IdSummary]:
        """Recover from any interrupted job and return the summary of each dimension.

        Every write job calls this first. It also migrates plain Parquet tables to their bucketed
        or partitioned layout.
        """
        self.rewrites.finish()
        if unpartitioned := [
            n
            for n in list_child_names(self.spark, f"{self.path}/{FACT}")
            if _is_unpartitioned_data(n)
        ]:
            write = partial(self._append_plain, FACT, self.scan(FACT))
            self.rewrites.apply({FACT: Replacement(unpartitioned, write)})
        tables = [self.members(dimension) for dimension in DIMENSIONS]
        for table in tables:
            table.prepare()
        return dict(
            zip(DIMENSIONS, run_concurrently(self.spark, *(t.summary for t in tables)))
        )

    def append(self, name: str, df: DataFrame) -> None:
        if name in _DIMENSIONS:
            self.members(_DIMENSIONS[name]).append(df)
        else:
            self._append_plain(name, df, f"{self.path}/{name}")

    def replace_landing(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> None:
        """Overwrite the landing table with ``df``, placing any ``extra_columns`` last."""
        schema = StructType([*POSTING, *(df.schema[name] for name in extra_columns)])
        writer = (
            df.to(schema).write.mode("overwrite").options(**LARGE_DICTIONARY_OPTIONS)
        )
        writer.parquet(f"{self.path}/{LANDING}", compression=HIGH_COMPRESSION_CODEC)

    def change_rows(self, changes: Mapping[str, RowChange]) -> None:
        """Rewrite only the files that contain affected rows, in the given table order.

        If interrupted, either nothing has changed or ``rewrites.finish`` completes every change.
        """
        planners = (partial(self._replacement, *change) for change in changes.items())
        plans = zip(changes, run_concurrently(self.spark, *planners))
        if replacements := {
            name: replacement for name, replacement in plans if replacement
        }:
            self.rewrites.apply(replacements)
        self.create_views()

    def compact_dimensions(self) -> None:
        """Compact the dimension tables, also rebucketing them if ``buckets`` is set."""
        self.prepare()
        for table in map(self.members, DIMENSIONS):
            table.compact(table.buckets if self.buckets else None)
        self.create_views()

    def compact_history(
        self, target_bytes: int = COMPACTED_FILE_BYTES
    ) -> dict[str, int]:
        """Compact small files in the fact, quarantine and deliveries tables.

        A load reads every file's footer, even for files it skips. Compacted files are roughly
        ``target_bytes`` in size and range-partitioned by lookup key, so data skipping still works.
        Files of at least half that size are not rewritten, nor is a partition's only small file.
        Returns the number of files replaced per table. If interrupted, the next write job
        completes the rewrite.
        """
        self.prepare()
        plans = {
            name: self._merge(name, target_bytes) for name in _COMPACTION_SORT_COLUMNS
        }
        if plans := {name: plan for name, plan in plans.items() if plan}:
            self.rewrites.apply(plans)
        self.create_views()
        return {name: len(plan.old_files) for name, plan in plans.items()}

    def create_views(self) -> None:
        """Create the three role views over the current table contents."""
        self.rewrites.require_finished()
        tables = {name: self.scan(name) for name in LISTED_TABLES}
        for view in ROLE_VIEWS:
            create_view(tables, view)
        if self.database:
            self._enter_in_catalog()

    def _raised_widths(self) -> dict[str, int]:
        return read_json(self.spark, f"{self.path}/_widths.json") or {}

    def _append_plain(self, name: str, df: DataFrame, path: str) -> None:
        partition_cols = _PARTITION_COLUMNS.get(name, ())
        append_parquet(
            df.to(STORED_SCHEMAS[name]),
            path,
            *partition_cols,
            compression=HIGH_COMPRESSION_CODEC,
        )

    def _replacement(self, name: str, change: RowChange) -> Replacement | None:
        files = (
            change.affected.select("file")
            .distinct()
            .select(to_source_path(F.col("file")))
        )
        paths = [
            path
            for (path,) in collect_at_most(
                files, MAX_FILES_PER_SCAN, "files to rewrite"
            )
        ]
        if not paths:
            return None
        old_files = [path[len(f"{self.path}/{name}/") :] for path in paths]
        df = change.apply(self._read_files(name, old_files))
        if name in _DIMENSIONS:
            return self.members(_DIMENSIONS[name]).replacement(old_files, df)
        return Replacement(old_files, partial(self._append_plain, name, df))

    def _merge(self, name: str, target_bytes: int) -> Replacement | None:
        if name not in list_child_names(self.spark, self.path):
            return None
        sizes = list_data_files(self.spark, f"{self.path}/{name}")
        small_files = defaultdict(list)
        for file, size in sizes.items():
            if 2 * size < target_bytes:
                small_files[file.rpartition("/")[0]].append(file)
        if not (
            old_files := [
                f for files in small_files.values() if len(files) > 1 for f in files
            ]
        ):
            return None
        num_partitions = math.ceil(sum(map(sizes.get, old_files)) / target_bytes)
        sort_cols = [*_PARTITION_COLUMNS.get(name, ()), *_COMPACTION_SORT_COLUMNS[name]]
        df = with_packed_uuids(self._read_files(name, old_files))
        df = df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            sort_cols
        )
        return Replacement(
            old_files, partial(self._append_plain, name, with_unpacked_uuids(df))
        )

    def _read_files(self, name: str, files: Sequence[str]) -> DataFrame:
        table_path = f"{self.path}/{name}"
        reader = self.spark.read.schema(STORED_SCHEMAS[name]).option(
            "basePath", table_path
        )
        return reader.parquet(*(literal_path(f"{table_path}/{file}") for file in files))

    def _enter_in_catalog(self) -> None:
        catalog = self.spark.catalog
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        names = {name: f"`{self.database}`.{name}" for name in (*TABLES, *ROLE_VIEWS)}
        for table, schema in TABLES.items():
            if catalog.tableExists(names[table]):
                catalog.refreshTable(names[table])
            else:
                catalog.createTable(
                    names[table], f"{self.path}/{table}", "parquet", schema
                )
        for view in ROLE_VIEWS:
            query = build_view_query(view).format(**names)
            self.spark.sql(f"CREATE OR REPLACE VIEW {names[view]} AS {query}")


def _is_unpartitioned_data(name: str) -> bool:
    return is_data(name) and "=" not in name
