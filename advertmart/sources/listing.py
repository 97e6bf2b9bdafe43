"""Recursive file listing for any file system that the session can access.

Spark's file index omits empty files and names that start with '_' or '.', all of which are needed
here. As with that index, a single process fetches the names and sizes, but it writes them out
incrementally, so the listing does not have to fit in driver memory.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from advertmart.filesystem import (
    FileEntry,
    map_in_parallel,
    list_folders,
    qualify_path,
    read_or_empty,
    write_bytes,
)
from advertmart.scratch import new_scratch_path

FOLDERS_AT_ONCE = 4096
FILES_PER_PART = 200_000

_COLUMNS = pa.schema(
    {"file_path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)
_SCHEMA = "file_path string, length bigint, modified bigint"
_FOLDERS_PER_REQUEST = 256


def walk(
    spark: SparkSession,
    root: str,
    folder_filter: Callable[[str], bool] = lambda folder: True,
) -> Iterator[FileEntry]:
    """Yield every file under ``root``, with its path relative to ``root``.

    A folder is listed only if its relative path passes ``folder_filter``. Traversal is depth-first,
    in batches of ``FOLDERS_AT_ONCE``, to keep the number of pending folders small.
    """
    root = qualify_path(spark, root)
    pending_folders = [f"{root}/"]
    while pending_folders:
        requests = batched(pending_folders[-FOLDERS_AT_ONCE:], _FOLDERS_PER_REQUEST)
        del pending_folders[-FOLDERS_AT_ONCE:]
        for entry in chain.from_iterable(
            map_in_parallel(partial(list_folders, spark), requests)
        ):
            relative_path = entry.path[len(root) + 1 :]
            if not entry.is_folder:
                yield entry._replace(path=relative_path)
            elif folder_filter(relative_path):
                pending_folders.append(entry.path)


def list_files(
    spark: SparkSession,
    root: str,
    folder_filter: Callable[[str], bool] = lambda folder: True,
) -> DataFrame:
    """Return the ``file_path``, ``length`` and ``modified`` time of each file found by ``walk``."""
    table_path = new_scratch_path(spark)
    for part_index, files in enumerate(
        batched(walk(spark, root, folder_filter), FILES_PER_PART)
    ):
        write_bytes(
            spark, f"{table_path}/part-{part_index}.parquet", _to_parquet_bytes(files)
        )
    return read_or_empty(spark, table_path, _SCHEMA)


def _to_parquet_bytes(files: Sequence[FileEntry]) -> bytes:
    columns = [
        [getattr(file, name) for file in files]
        for name in ("path", "length", "modified")
    ]
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(columns, schema=_COLUMNS), buffer)
    return buffer.getvalue().to_pybytes()
