"""Corpus table schemas, plus the column expressions and helpers shared by corpus operators."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.scratch import materialize, scratch_scope
from advertmart.session import default_settings
from advertmart.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

ROW_KEY = ("id", "variant")
ROW_KEY_SCHEMA = "id bigint, variant bigint"

_NULL_ID = -(2**63)


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. See ``CORPUS_SCHEMAS`` for expected columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def sortable_id() -> Column:
    """Return ``doc_id`` with nulls as the minimum bigint, for equi-joins and integer arrays."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID))


def row_key() -> tuple[Column, Column]:
    """Return the ``ROW_KEY`` columns, which distinguish documents even with the same ``doc_id``."""
    return sortable_id().alias("id"), F.xxhash64(text_or_empty()).alias("variant")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans``, a sorted array of (``start``, ``end``) structs, from binary ``text``."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], F.length(text).cast("bigint"))
    parts = F.zip_with(
        starts, ends, lambda a, b: F.substring(text, a + 1, b - a).cast("string")
    )
    return F.array_join(parts, "").cast("binary")


def hash_sample(rows: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Sample up to ``size`` rows with the smallest key hashes, independent of partitioning.

    A map-side threshold filter runs first, so only a few rows are shuffled to a single task.
    """
    fraction = min((2 * size + 100) / max(rows.count(), 1), 1.0)
    scaled_hash = F.xxhash64(*key_cols) / 2.0**64 + 0.5
    return (
        rows.filter(scaled_hash <= fraction).orderBy(scaled_hash, *key_cols).limit(size)
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and immediately clean up upstream shuffle files."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with default_settings(rows.sparkSession, settings):
        return materialize(rows)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize ``compute()`` with ``settle``, then drop its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, compute())
