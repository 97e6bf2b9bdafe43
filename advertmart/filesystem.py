"""Path, directory and small-file utilities built on the Spark session's Hadoop file system."""

import json
import re
import secrets
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Object stores have high per-request latency but handle many concurrent requests.
_MAX_CONCURRENT_REQUESTS = 16
_SEPARATOR = "\0"

# For tables dominated by UUIDs, digests and free text. Snappy cannot compress hex strings at all.
HIGH_COMPRESSION_CODEC = "zstd"
# Parquet falls back to plain encoding once a row group's dictionary is full. These options make
# the dictionary large enough for all the distinct strings in a row group.
LARGE_DICTIONARY_OPTIONS = {
    "parquet.dictionary.page.size": str(32 << 20),
    "parquet.block.row.count.limit": "100000",
}


class FileEntry(NamedTuple):
    """Metadata for a file or directory. ``modified`` is in epoch milliseconds."""

    path: str
    is_folder: bool
    length: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    jvm_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    file_system = jvm_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return _raw_file_system_if_needed(file_system, path), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as Spark reports it: absolute, with a scheme and no trailing slash."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString().rstrip("/")


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve mount points and symlinks in an existing ``path``."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.resolvePath(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def make_directory(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.mkdirs(jvm_path):
        raise OSError(f"could not create the folder {path}")


def list_folders(spark: SparkSession, folders: Sequence[str]) -> list[FileEntry]:
    """List the direct children of ``folders``, which must be on the same file system.

    A Py4J call costs more than listing a file, so each attribute is fetched for all entries
    in one batch.
    """
    file_system, _ = hadoop_path(spark, folders[0])
    string_utils = _get_jvm_class(spark, "org.apache.commons.lang3.StringUtils")
    iterator_utils = _get_jvm_class(
        spark, "org.apache.commons.collections4.IteratorUtils"
    )
    path_strings = string_utils.split(_SEPARATOR.join(folders), _SEPARATOR)
    jvm_paths = _get_jvm_class(
        spark, "org.apache.hadoop.util.StringUtils"
    ).stringToPath(path_strings)
    statuses = file_system.listStatus(jvm_paths)

    def fetch_attribute(getter: str) -> list[str]:
        values = iterator_utils.transformedIterator(
            iterator_utils.arrayIterator(statuses), _file_status_getter(spark, getter)
        )
        return string_utils.join(values, _SEPARATOR).split(_SEPARATOR)

    columns = map(
        fetch_attribute, ("getPath", "isDirectory", "getLen", "getModificationTime")
    )
    rows = zip(*columns) if len(statuses) else ()
    return [
        FileEntry(path, is_dir == "true", int(size), int(mtime))
        for path, is_dir, size, mtime in rows
    ]


def children(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Return the direct children of ``folder``, or an empty list if it does not exist."""
    return list_folders(spark, [folder]) if exists(spark, folder) else []


def list_child_names(spark: SparkSession, folder: str) -> set[str]:
    return {entry.name for entry in children(spark, folder)}


def map_in_parallel(func: Callable, items: Iterable) -> list:
    """Run a file system operation on each item in a thread pool, preserving input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


def move_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each file to its target path on the same file system, overwriting any existing file."""
    if not targets:
        return
    file_system, _ = hadoop_path(spark, next(iter(targets)))
    path_class = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")

    def overwrite(source, target) -> None:
        rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").rename(
            file_system, source, target, options
        )

    def move(path: str) -> None:
        source = path_class(path)
        target = path_class(targets[path])
        file_system.mkdirs(target.getParent())
        # A plain rename fails differently on each file system. The overwriting rename either
        # replaces the target or raises a descriptive error.
        with suppress(Py4JJavaError):
            if _raw_file_system_if_needed(file_system, targets[path]).rename(
                source, target
            ):
                return
        overwrite(source, target)
        # The overwriting rename does not move the .crc file Hadoop keeps beside a local file.
        crc_paths = [
            path_class(re.sub(r"/([^/]+)\Z", r"/.\1.crc", p))
            for p in (path, targets[path])
        ]
        if file_system.exists(crc_paths[0]):
            overwrite(*crc_paths)

    map_in_parallel(move, targets)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, True)) as stream:
        stream.write(content)


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file via a temp file and rename, so readers never see a partial write."""
    temp_path = f"{path}.{secrets.token_hex(8)}"
    write_bytes(spark, temp_path, json.dumps(content).encode())
    move_files(spark, {temp_path: path})


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_json_atomic``, or return None if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    with closing(file_system.open(jvm_path)) as stream:
        return json.loads(stream.readAllBytes())


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_paths(
    spark: SparkSession, paths: Iterable[str], source: str, **options
) -> DataFrame:
    """Read the literal ``paths`` in the ``source`` format, passing them to the JVM in one call."""
    string_utils = _get_jvm_class(spark, "org.apache.commons.lang3.StringUtils")
    path_strings = string_utils.split(
        _SEPARATOR.join(map(literal_path, paths)), _SEPARATOR
    )
    return DataFrame(
        spark.read.format(source).options(**options)._jreader.load(path_strings), spark
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from the plan."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(literal_path(path))


def isolated_staging_options() -> dict[str, str]:
    """Return write options that give an append its own staging directory.

    Appends to a table normally share a staging directory, so a commit would also publish the output
    of a killed job's completed tasks. A random application attempt id isolates this write.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))}


def append_parquet(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> None:
    writer = df.write.options(**isolated_staging_options(), **options)
    writer.partitionBy(*partition_by).parquet(path, mode="append")


def is_checksum_unsupported(path: str) -> bool:
    """Check for a ':' in a local file name, for which Hadoop cannot build a checksum path."""
    return path.startswith("file:/") and ":" in path.rpartition("/")[2]


def _raw_file_system_if_needed(file_system, path: str):
    return (
        file_system.getRawFileSystem() if is_checksum_unsupported(path) else file_system
    )


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _file_status_getter(spark: SparkSession, method_name: str):
    """Wrap a Hadoop ``FileStatus`` getter as a Java ``Transformer``."""
    status_class = _get_jvm_class(
        spark, "org.apache.hadoop.fs.FileStatus"
    )._java_lang_class
    transformer_class = _get_jvm_class(
        spark, "org.apache.commons.collections4.Transformer"
    )._java_lang_class
    lookup = _get_jvm_class(spark, "java.lang.invoke.MethodHandles").publicLookup()
    handle = lookup.unreflect(status_class.getMethod(method_name, None))
    proxies = _get_jvm_class(spark, "java.lang.invoke.MethodHandleProxies")
    return proxies.asInterfaceInstance(transformer_class, handle)
