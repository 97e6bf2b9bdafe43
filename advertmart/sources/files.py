"""Read and write files by exact path using Spark's built-in sources and sinks.

Executors transfer the data using the session's storage settings; the driver handles only paths.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.filesystem import (
    hadoop_path,
    map_in_parallel,
    literal_path,
    make_directory,
    move_files,
    read_paths,
    write_bytes,
)
from advertmart.functions.urls import percent_decode
from advertmart.session import (
    collect_at_most,
    default_settings,
    limit_listing_tasks,
    run_concurrently,
)
from advertmart.sources.aliases import alias_unreadable_paths, resolve_original_path
from advertmart.sources.listing import walk
from advertmart.sources.mounted import mounted_path, write_mounted

# Spark keeps an entry in memory for each file of a scan.
MAX_FILES_PER_SCAN = 5_000_000
FILES_PER_TURN = 200_000

# Matches the staging folders used by Spark's partitioned writes and by ``write_files``.
UNFINISHED_WRITE = re.compile(r"\.spark-staging-[0-9a-f-]{36}")


def scan_files(files: DataFrame, source: str, **options) -> DataFrame:
    """Scan exactly the files in the ``path`` column of ``files`` with the given Spark ``source``.

    Adds ``file``, which ``to_source_path`` maps back to the input path, and ``split``, the offset
    of the input split that a row was read from. Files are read in place, regardless of name.
    """
    path_rows = collect_at_most(
        files.select("path"), MAX_FILES_PER_SCAN, "files to read at once"
    )
    return _scan(files.sparkSession, (path for (path,) in path_rows), source, options)


def scan_in_batches(files: DataFrame, source: str, **options) -> Iterator[DataFrame]:
    """Like ``scan_files``, but with no file limit: yield one scan per ``FILES_PER_TURN`` files.

    Write out each result before requesting the next to keep only one batch of paths in memory.
    """
    paths = (
        path
        for (path,) in files.select("path").toLocalIterator(prefetchPartitions=True)
    )
    for batch in batched(paths, FILES_PER_TURN):
        yield _scan(files.sparkSession, batch, source, options)


def to_source_path(file: Column) -> Column:
    """Map a ``file`` value back to the ``path`` passed to ``scan_files``."""
    return resolve_original_path(percent_decode(file))


def read_contents(files: DataFrame, **options) -> DataFrame:
    """Return each file's ``path`` and binary ``content``. Each file must fit in a task's memory."""
    non_empty = scan_files(files.filter("length > 0"), "binaryFile", **options)
    empty = files.filter("length = 0").select("path", F.lit(b"").alias("content"))
    return empty.union(non_empty.select(to_source_path(F.col("file")), "content"))


def last_byte(content: Column) -> Column:
    """Return the last byte in hexadecimal, or an empty string if ``content`` is empty."""
    return F.hex(F.substring(content, -1, 1))


def write_files(contents: DataFrame, root: str) -> None:
    """Write each ``content`` byte for byte to its ``file_path`` under ``root``.

    Files are staged and renamed only once complete. If ``root`` resolves to a mounted folder, both
    steps run on the executors.
    """
    spark = contents.sparkSession
    staging = f"{root}/.spark-staging-{uuid.uuid4()}"
    path_traversals = contents.filter(F.array_contains(F.split("file_path", "/"), ".."))
    if invalid_path := path_traversals.agg(F.min("file_path")).first()[0]:
        raise ValueError(f"{invalid_path} lies outside {root}")
    make_directory(spark, staging)
    try:
        if mounted_root := mounted_path(spark, root):
            write_mounted(contents, mounted_root, mounted_path(spark, staging))
        else:
            _write_remote(contents, root, staging)
    finally:
        file_system, staging_path = hadoop_path(spark, staging)
        file_system.delete(staging_path, True)


def _write_remote(contents: DataFrame, root: str, staging: str) -> None:
    """Write files through Spark's text sink, which appends a line separator to every row.

    Each file's last byte is used as the separator, so ``contents`` is reread per distinct last byte.
    """
    spark = contents.sparkSession
    keyed = contents.withColumns(
        {"key": F.sha2("file_path", 256), "ending": last_byte(F.col("content"))}
    )
    manifest = keyed.select("file_path", "key", "ending")
    files = collect_at_most(manifest, MAX_FILES_PER_SCAN, "files to write at once")
    targets = {f"key={file.key}": f"{root}/{file.file_path}" for file in files}

    def stage(hex_byte: str) -> None:
        rows = keyed.filter(F.col("ending") == hex_byte)
        bodies = rows.selectExpr(
            "key", "string(substring(content, 1, length(content) - 1))"
        )
        writer = bodies.write.partitionBy("key").option("encoding", "ISO-8859-1")
        writer.text(
            f"{staging}/{hex_byte}", compression="none", lineSep=chr(int(hex_byte, 16))
        )

    run_concurrently(
        spark, *(partial(stage, e) for e in {file.ending for file in files} - {""})
    )
    parts = [
        entry.path for entry in walk(spark, staging) if entry.name.startswith("part-")
    ]
    move_files(
        spark, {f"{staging}/{part}": targets[part.split("/")[1]] for part in parts}
    )
    empty_files = [f"{root}/{file.file_path}" for file in files if not file.ending]
    map_in_parallel(partial(write_bytes, spark, content=b""), empty_files)


def _scan(
    spark: SparkSession, paths: Iterable[str], source: str, options: dict
) -> DataFrame:
    limit_listing_tasks(spark)
    paths, settings = list(paths), {}
    if all(path.startswith("file:") for path in paths):
        # Listing mounted files on the driver is cheaper than collecting their status from tasks.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = str(
            2**31 - 1
        )
    with default_settings(spark, settings):
        df = read_paths(spark, alias_unreadable_paths(spark, paths), source, **options)
    return df.selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.file_block_start AS split"
    )
