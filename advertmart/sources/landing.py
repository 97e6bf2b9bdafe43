"""The landing store: postings as CSV files, partitioned by board and run date."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.filesystem import exists, literal_path, qualify_path
from advertmart.functions.dates import parse_time
from advertmart.functions.text import MISSING_MARKERS
from advertmart.functions.urls import site_from_url
from advertmart.operators.ordering import with_row_number
from advertmart.operators.validation import UNREADABLE_TIME, nullify_missing_markers
from advertmart.schema import POSTING_FIELDS
from advertmart.scratch import materialize
from advertmart.session import default_settings, pack_small_files
from advertmart.sources.boards import EXTRA_SELECTORS
from advertmart.sources.csv_records import read_records
from advertmart.sources.files import UNFINISHED_WRITE, read_contents
from advertmart.sources.listing import list_files
from advertmart.sources.tables import UNLIMITED_FILE_AGE

FOLDER_COLUMNS = ("site", "year", "month", "day")
UNKNOWN_SITE = "unknown"
FILE_SCHEMA = "path string, length bigint, modified bigint"

_IS_CSV = "endswith(path, '.csv')"
_STREAM_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Matches paths that Spark's file stream may skip.
_HIDDEN_PATH_PATTERN = r"(\A|/)[_.]|\._COPYING_/"
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    # Keep each file small enough for any tool to load into memory.
    "maxRecordsPerFile": 20_000,
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def parse_folder_columns(file_path: Column) -> dict[str, Column]:
    """Parse ``FOLDER_COLUMNS`` from a path like 'board/2024/3/5/...' or 'site=board/year=2024/...'."""
    segments = F.split(file_path, "/")
    site = F.get(segments, 0)
    escaped = F.replace(
        F.regexp_replace(site, r"\Asite=", ""), F.lit("+"), F.lit("%2B")
    )
    parts = {
        "site": F.when(site.startswith("site="), F.try_url_decode(escaped)).otherwise(
            site
        )
    }
    for index, name in enumerate(FOLDER_COLUMNS[1:], start=1):
        digits = F.regexp_extract(F.get(segments, index), rf"\A(?:{name}=)?(\d+)\z", 1)
        parts[name] = digits.try_cast("int")
    return parts


def parse_run_date(file_path: Column) -> Column:
    """Parse the run date from a path's partition folders, returning null if it is invalid."""
    _, year, month, day = parse_folder_columns(file_path).values()
    date_string = F.format_string("%04d-%d-%d", year, month, day)
    return F.when(year.between(1, 9999), date_string.try_cast("date"))


def extract_parent_folder(file_path: Column) -> Column:
    return F.regexp_extract(file_path, r"(?s)\A(.*)/", 1).alias("folder")


def extract_delivery_path(file_path: Column) -> Column:
    """Return a file's delivery path: its folder if ``LandingStore.write`` wrote it, else the file.

    Such a folder is a single delivery whose part files get new names on every overwrite.
    """
    return F.regexp_replace(file_path, r"/part-\d+-[0-9a-f-]{36}[^/]*\z", "")


def with_folder_columns(postings: DataFrame, board_settings: DataFrame) -> DataFrame:
    """Add the ``FOLDER_COLUMNS``, derived from the board's base URL and ``load_date``."""
    sites = board_settings.select(
        "website_name", site_from_url(F.col("website_url")).alias("site")
    )
    date_parts = {
        "year": F.year("load_date"),
        "month": F.month("load_date"),
        "day": F.day("load_date"),
    }
    with_site = postings.join(sites, "website_name", "left").fillna(
        {"site": UNKNOWN_SITE}
    )
    return with_site.withColumns(date_parts)


class LandingStore:
    """Landing files at any depth under ``root``, which may be any URI the session can resolve.

    ``files`` and ``last_files`` return listings in ``FILE_SCHEMA``; ``read`` opens only listed files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = qualify_path(spark, root)

    def write(
        self,
        postings: DataFrame,
        board_settings: DataFrame,
        order_by: Sequence[str] = ("ingest_seq",),
        columns: Sequence[str] = POSTING_FIELDS,
    ) -> None:
        """Write postings partitioned by site and ``load_date``, overwriting only those partitions.

        Files contain ``columns`` plus their board's extra fields. A large partition is written by
        several tasks. Records within each file are sorted by ``order_by``.
        """
        df = with_folder_columns(postings, board_settings)
        sites_by_extras = _group_sites_by_extra_fields(board_settings)
        if sites_by_extras:
            df = materialize(df)
        for extras, sites in sites_by_extras.items():
            extra_columns = [name for name in extras if name in postings.columns]
            self._write(
                df.filter(F.col("site").isin(sites)),
                order_by,
                [*columns, *extra_columns],
            )
            df = df.filter(~F.col("site").isin(sites))
        self._write(df, order_by, columns)

    def folders(self) -> DataFrame:
        """Return the site, run date and file statistics of each folder that directly holds files."""
        is_csv = "endswith(file_path, '.csv')"
        totals = (
            list_files(self.spark, self.root)
            .groupBy(extract_parent_folder(F.col("file_path")))
            .agg(
                F.expr(f"count_if({is_csv}) AS csv_files"),
                F.expr(f"count_if(NOT {is_csv}) AS other_files"),
                F.expr(f"sum(IF({is_csv}, length, 0)) AS csv_bytes"),
                F.expr(f"max(file_path) FILTER (WHERE {is_csv}) AS last_csv"),
            )
        )
        site = parse_folder_columns(totals.folder)["site"].alias("site")
        run_date = parse_run_date(totals.folder).alias("run_date")
        return totals.select("folder", site, run_date, *totals.columns[1:])

    def inventory(self) -> DataFrame:
        """Read every file and return its size, SHA-256 and, for CSV files, record count."""
        files = self.all_files()
        digests = self.contents(files).selectExpr(
            "file_path",
            "bigint(length(content)) AS size_bytes",
            "sha2(content, 256) AS content_sha256",
        )
        with pack_small_files(self.spark):
            digests = materialize(digests)
            counts = self.read(files.filter(_IS_CSV)).groupBy("file_path").count()
        return digests.join(counts, "file_path", "left").selectExpr(
            *digests.columns,
            "IF(endswith(file_path, '.csv'), coalesce(count, 0), NULL) AS records",
        )

    def all_files(
        self, folder_filter: Callable[[str], bool] = lambda folder: True
    ) -> DataFrame:
        """List all committed files in folders whose relative path passes ``folder_filter``."""
        if not exists(self.spark, self.root):
            raise FileNotFoundError(f"no landing folder {self.root}")

        def should_list(folder: str) -> bool:
            return folder_filter(folder) and not UNFINISHED_WRITE.fullmatch(folder)

        path = F.concat(F.lit(f"{self.root}/"), "file_path").alias("path")
        return list_files(self.spark, self.root, should_list).select(
            path, "length", "modified"
        )

    def files(self, days: Collection[date] | None = None) -> DataFrame:
        """List files ending in '.csv', optionally restricted to the run dates in ``days``.

        Partitions for other years, months and days are pruned without being listed.
        """
        if days is None:
            return self.all_files().filter(_IS_CSV)
        date_prefixes = {day.timetuple()[:depth] for day in days for depth in range(4)}

        def matches_date_prefix(folder: str) -> bool:
            parts = [segment.rpartition("=")[2] for segment in folder.split("/")[1:4]]
            return (
                all(map(str.isdecimal, parts))
                and tuple(map(int, parts)) in date_prefixes
            )

        csv_files = self.all_files(matches_date_prefix).filter(_IS_CSV)
        return csv_files.filter(parse_run_date(self.file_path()).isin(list(days)))

    def last_files(self, days: Collection[date] | None = None) -> DataFrame:
        """Like ``files``, but keep only the lexicographically last file in each folder."""
        by_folder = self.files(days).groupBy(extract_parent_folder(F.col("path")))
        return materialize(
            by_folder.agg(F.max(F.struct("*")).alias("last")).select("last.*")
        )

    def arriving_files(self, max_files_per_batch: int) -> DataFrame:
        """Stream the metadata of non-hidden CSV files as they arrive, without opening them."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True,
            pathGlobFilter="*.csv",
            maxFilesPerTrigger=max_files_per_batch,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        files = reader.load(literal_path(self.root), "binaryFile", _STREAM_SCHEMA)
        modified = F.unix_millis("modificationTime").alias("modified")
        return files.filter(~self.is_hidden()).select("path", "length", modified)

    def file_path(self) -> Column:
        """Return a listed file's path relative to the root."""
        return F.substr("path", F.lit(len(self.root) + 2)).alias("file_path")

    def is_hidden(self) -> Column:
        """Return whether Spark treats a listed file, or a folder containing it, as hidden."""
        return self.file_path().rlike(_HIDDEN_PATH_PATTERN)

    def contents(self, files: DataFrame, **options) -> DataFrame:
        """Read each file's ``file_path`` and ``content``, passing ``options`` to the binary source."""
        return read_contents(files, **options).select(self.file_path(), "content")

    def read(
        self,
        files: DataFrame,
        markers: Sequence[str] = MISSING_MARKERS,
        extras: Sequence[str] = (),
        passthrough: Sequence[str] = (),
    ) -> DataFrame:
        """Read the postings in ``files``, with a root-relative ``file_path`` and ``row_in_file``.

        An unparseable timestamp becomes null, and its raw text is kept in ``unreadable_time``.
        ``extras`` are additional string columns, null for files that lack them. ``passthrough``
        names the columns of ``files`` to copy onto each record.
        """
        return _read_postings(
            files.select("path", self.file_path(), *passthrough), markers, extras
        )

    def read_in_load_order(
        self, files: DataFrame, board_settings: DataFrame, extras: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``read``, adding an ``ingest_seq`` ordered by ``source_rank``, file path and row.

        Top-level folders are matched to boards by name or, if created by ``write``, by the site in
        the board's base URL. Files from unknown boards sort last.
        """
        site_partition = F.concat(F.lit("site="), site_from_url(F.col("website_url")))
        folder_names = F.explode(F.array("website_name", site_partition)).alias(
            "top_folder"
        )
        ranks = board_settings.select(folder_names, "source_rank")
        ranks = ranks.groupBy("top_folder").agg(
            F.min("source_rank").alias("source_rank")
        )
        ranked = (
            files.select("path", self.file_path())
            .withColumn("top_folder", F.substring_index("file_path", "/", 1))
            .join(ranks, "top_folder", "left")
            .withColumn("is_unknown", F.isnull("source_rank"))
        )
        numbered = with_row_number(
            ranked, "file_number", ["is_unknown", "source_rank", "file_path"]
        )
        return (
            _read_postings(
                numbered.select("path", "file_path", "file_number"),
                MISSING_MARKERS,
                extras,
            )
            .withColumn(
                "ingest_seq", F.expr("shiftleft(file_number, 32) + row_in_file")
            )
            .drop("file_number")
        )

    def _write(
        self, df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
    ) -> None:
        writer = (
            df.hint("rebalance", *FOLDER_COLUMNS)
            .sortWithinPartitions(*FOLDER_COLUMNS, *order_by)
            .select(*columns, *FOLDER_COLUMNS)
            .write.partitionBy(*FOLDER_COLUMNS)
        )
        # Creating a folder costs more than writing its rows, so use many tasks even for small data.
        settings = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
        with default_settings(self.spark, settings):
            writer.options(**_WRITE_OPTIONS).csv(self.root, mode="overwrite")


def _read_postings(
    files: DataFrame, markers: Sequence[str], extras: Sequence[str]
) -> DataFrame:
    columns = [*POSTING_FIELDS, *extras]
    raw_time = F.col("date_extracted")
    parsed_time = parse_time(raw_time)
    time_columns = {
        "date_extracted": parsed_time,
        UNREADABLE_TIME: F.when(parsed_time.isNull(), raw_time),
    }
    return nullify_missing_markers(
        read_records(files, columns), columns, markers
    ).withColumns(time_columns)


def _group_sites_by_extra_fields(
    board_settings: DataFrame,
) -> dict[tuple[str, ...], list[str]]:
    """Group the sites whose boards have extra fields by the names of those fields."""
    if EXTRA_SELECTORS not in board_settings.columns:
        return {}
    site = F.coalesce(site_from_url(F.col("website_url")), F.lit(UNKNOWN_SITE))
    extras_by_site = defaultdict(set)
    sites_by_extras = defaultdict(list)
    for site_name, field, _ in board_settings.select(
        site, F.explode(EXTRA_SELECTORS)
    ).collect():
        extras_by_site[site_name].add(field)
    for site_name, fields in extras_by_site.items():
        sites_by_extras[tuple(sorted(fields))].append(site_name)
    return sites_by_extras
