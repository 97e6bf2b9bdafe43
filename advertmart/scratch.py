"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table outlives the loss of any executor, cuts the lineage of iterative jobs, and gives
the planner its true size, so that Spark broadcasts it only while it really is small.
"""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from advertmart.filesystem import (
    LARGE_DICTIONARY_OPTIONS,
    hadoop_path,
    literal_path,
    read_or_empty,
)
from advertmart.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes increasing numbers and strings with common prefixes.
_COMPACT_ENCODING_OPTIONS = {**LARGE_DICTIONARY_OPTIONS, "parquet.writer.version": "v2"}

_RUN_ID = uuid.uuid4().hex
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope_folder", default=None)
_scope_codec: ContextVar[str | None] = ContextVar("scratch_scope_codec", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = f"file:{tempfile.mkdtemp(prefix='advertmart-')}"
    file_system, location = hadoop_path(spark, temp_folder)
    file_system.deleteOnExit(location)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def new_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is deleted when Spark exits."""
    run_folder = f"{get_shared_folder(spark)}/advertmart-{_RUN_ID}"
    file_system, location = hadoop_path(spark, run_folder)
    if not file_system.exists(location):
        file_system.mkdirs(location)
        file_system.deleteOnExit(location)
    return f"{run_folder}/{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope`` or Spark exits."""
    scope = _scope_folder.get()
    return f"{scope}/{uuid.uuid4().hex}" if scope else new_temp_folder(spark, "scratch")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch table, and return that table."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        literal_path(_write(rows))
    )


def materialize_partitions(
    rows: DataFrame, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Materialize ``rows`` partitioned by ``column``, returning a table of known size per value."""
    return read_partitions(rows, _write(rows, column), column, values)


def read_partitions(
    rows: DataFrame, path: str, column: str, values: Iterable[str]
) -> dict[str, DataFrame]:
    """Read ``rows`` back from ``path``, where they were written partitioned by ``column``."""
    spark = rows.sparkSession
    schema = rows.drop(column).schema
    return {
        value: read_or_empty(spark, f"{path}/{column}={value}", schema)
        for value in values
    }


@contextmanager
def scratch_scope(spark: SparkSession, codec: str | None = None) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Intended for jobs that store their result elsewhere, so that repeated loads leave nothing behind.
    If ``codec`` is set, the tables use compact encoding and are compressed with that codec.
    """
    scratch_folder = new_temp_folder(spark, "scratch")
    folder_token = _scope_folder.set(scratch_folder)
    codec_token = _scope_codec.set(codec)
    try:
        yield
    finally:
        _scope_folder.reset(folder_token)
        _scope_codec.reset(codec_token)
        file_system, location = hadoop_path(spark, scratch_folder)
        file_system.delete(location, True)


def _write(rows: DataFrame, *partition_by: str) -> str:
    path = new_scratch_path(rows.sparkSession)
    codec = _scope_codec.get()
    options = _COMPACT_ENCODING_OPTIONS if codec else {}
    rows.write.options(**options).partitionBy(*partition_by).parquet(
        path, compression=codec
    )
    return path
