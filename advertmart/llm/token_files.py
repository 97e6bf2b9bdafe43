"""Read and write token ids as ORC files sorted by ``doc_id``.

ORC stores each stripe's ids as one run-length encoded integer stream. Stripes are read in
parallel. Lookups by ``doc_id`` prune files and stripes using their statistics, and row groups
using the row index and its Bloom filters.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.filesystem import literal_path
from advertmart.llm import arrays
from advertmart.llm.corpus import settle, text_or_empty
from advertmart.llm.hot_keys import partition_salt
from advertmart.llm.prefix_sums import with_prefix_sums
from advertmart.llm.vocabulary import (
    encode_batches,
    compute_id_checksums,
    broadcast_tokenizer,
)

TOKEN_FILE_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"

STRIPE_BYTES = 16 << 20
ROWS_PER_INDEX_ENTRY = 1_000


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id`` and write the rows to a new directory at ``path``.

    Taken in file name order, documents are sorted by ascending ``doc_id``, nulls first. Null or
    empty text produces only ``end_id``. Duplicate rows are preserved. Sorting precedes encoding
    because texts are smaller than their ids, and so that range sampling does not run the tokenizer.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    sort_keys = ("doc_id", F.hash("text"), "origin")
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    encoded = (
        docs.select(
            F.col("doc_id").cast("bigint"), text, partition_salt().alias("origin")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
        .mapInArrow(
            lambda batches: encode_batches(batches, tokenizer.value, end_id),
            "doc_id bigint, ids array<int>",
        )
        .selectExpr("doc_id", "bigint(size(ids)) AS n_tokens", "ids")
    )
    options = {
        "compression": "zstd",
        # This format version supports RLEv2, the integer run-length encoding with bit packing.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.write.options(**options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``."""
    tokens_df = spark.read.schema(TOKEN_FILE_SCHEMA).orc(literal_path(path))
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(tokens_df: DataFrame) -> DataFrame:
    """Compute the token stream offset and checksum of each row from ``read_token_files``.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``. Rows that share a ``doc_id``
    are assigned offsets in storage order.
    """

    def compute_checksums(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.iter_chunks(batches, "ids"):
            yield chunk.drop_columns("ids").append_column(
                "ids_crc32", compute_id_checksums(chunk["ids"])
            )

    storage_position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    with_position = tokens_df.select(
        "doc_id", storage_position.alias("place"), "n_tokens", "ids"
    )
    schema = (
        with_position.drop("ids")
        .withColumn("ids_crc32", F.lit(None).cast("bigint"))
        .schema
    )
    checksums = settle(with_position.mapInArrow(compute_checksums, schema))
    manifest = with_prefix_sums(
        checksums, ["doc_id", "place"], tokens=F.col("n_tokens")
    )
    return manifest.select(
        "doc_id", F.col("tokens_before").alias("start"), "n_tokens", "ids_crc32"
    )
