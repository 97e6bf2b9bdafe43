"""Count tokens without materializing each document's token ids.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across their
boundaries. A text's token count is therefore the sum of each pre-token's frequency times its token
count, and each distinct pre-token only needs to be encoded once for the whole corpus.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.llm import arrays
from advertmart.llm.corpus import text_or_empty
from advertmart.llm.hot_keys import partition_salt
from advertmart.llm.vocabulary import load_tokenizer, broadcast_tokenizer

COMMON_PRE_TOKENS = 200_000
COMMON_BYTES = 64 << 20

_SAMPLE_FRACTION = 0.02
# Size overhead of storing a count with each pre-token.
_COUNT_BYTES = 8

# Unicode whitespace, and the pre-token pattern of byte-level BPE.
_SPACE = r"\p{IsWhite_Space}"
_SPACE_RUNS = rf"{_SPACE}+(?![^{_SPACE}])|{_SPACE}+"
_PRE_TOKEN = rf" ?\p{{L}}+|'(?:s|t|re|ve|m|ll|d)| ?\p{{N}}+| ?[^\p{{L}}\p{{N}}{_SPACE}]+|{_SPACE_RUNS}"
# Whitespace-only boundaries, which are valid regardless of a character's Unicode category.
_SPACED_WORD = rf" ?[^{_SPACE}]+|{_SPACE_RUNS}"

_PARTIAL_COUNT_SCHEMA = (
    "doc_id bigint, variant bigint, n_bytes bigint, amount bigint, pre_token string"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common_pre_tokens: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching the tokenizer library.

    No special tokens are added; one already in the text counts as a single token. Null text has
    zero tokens. Duplicate rows, and rows with a null or shared id, each get their own result.

    Pre-tokens are heavily skewed, so the join of frequencies to token counts is split in two. Up
    to ``max_common_pre_tokens`` frequent ones, of any length but at most ``COMMON_BYTES`` in total,
    are broadcast and summed map-side. The rest are shuffled by pre-token. Both paths encode each
    distinct pre-token once and produce the same counts.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    pre_tokens = _pre_tokenize(F.col("text"), json.loads(tokenizer.value)).alias(
        "pre_tokens"
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sample = texts.sample(_SAMPLE_FRACTION, seed=0).select(pre_tokens)
    common_counts = _broadcast_common_token_counts(
        sample, max_common_pre_tokens, tokenizer
    )

    def count_partition(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.iter_chunks(batches, "pre_tokens"):
            yield from _compute_partial_counts(chunk, common_counts.value)

    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    partial_counts = (
        texts.select(
            "doc_id",
            F.xxhash64("text", partition_salt()).alias("variant"),
            n_bytes,
            pre_tokens,
        )
        .mapInArrow(count_partition, _PARTIAL_COUNT_SCHEMA)
        .repartition(F.coalesce("pre_token", F.concat_ws(" ", "doc_id", "variant")))
        .sortWithinPartitions("pre_token")
    )
    return (
        _multiply_by_token_count(partial_counts, tokenizer)
        .groupBy("doc_id", "variant")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.count("n_bytes").alias("copies"),
            F.sum("amount").alias("amount"),
        )
        .selectExpr(
            "doc_id",
            "n_bytes",
            "explode(array_repeat(amount DIV copies, int(copies))) AS n_tokens",
        )
    )


def _pre_tokenize(text: Column, config: dict) -> Column:
    """Split ``text`` into pre-tokens, keeping special tokens intact.

    Java may support an older Unicode version than the tokenizer. Text with a character unknown to
    Java is split on whitespace only, and the tokenizer applies the remaining splits when encoding.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError("token counts need a plain byte-level BPE tokenizer")

    def split_segment(segment: Column) -> Column:
        coarse, fine = (
            F.regexp_extract_all(segment, F.lit(p), 0)
            for p in (_SPACED_WORD, _PRE_TOKEN)
        )
        return F.when(segment.rlike(r"\p{Cn}"), coarse).otherwise(fine)

    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    if not special_tokens:
        return split_segment(text)
    special_pattern = "|".join(map(re.escape, special_tokens))
    segment_pre_tokens = F.zip_with(
        F.split(text, special_pattern),
        F.regexp_extract_all(text, F.lit(special_pattern), 0),
        lambda segment, special: F.array_compact(
            F.array_append(split_segment(segment), special)
        ),
    )
    return F.when(text.rlike(special_pattern), F.flatten(segment_pre_tokens)).otherwise(
        split_segment(text)
    )


def _broadcast_common_token_counts(
    sample: DataFrame, limit: int, tokenizer: Broadcast
) -> Broadcast:
    """Broadcast up to ``limit`` frequent ``pre_token``s with their token counts as ``amount``.

    Each occurs at least once per ``COMMON_BYTES`` of the sample, which bounds their total size to
    ``COMMON_BYTES``.
    """
    counts = (
        sample.select(F.explode("pre_tokens").alias("pre_token"))
        .groupBy("pre_token")
        .count()
    )
    entry_bytes = F.octet_length("pre_token") + _COUNT_BYTES
    sample_bytes = counts.agg(F.sum(F.col("count") * entry_bytes)).scalar()
    frequent = (
        counts.filter(F.col("count") >= sample_bytes / COMMON_BYTES)
        .orderBy(F.desc("count"), F.length("pre_token"))
        .limit(limit)
        .selectExpr("1L AS amount", "pre_token")
    )
    return sample.sparkSession.sparkContext.broadcast(
        _multiply_by_token_count(frequent, tokenizer).toArrow()
    )


def _compute_partial_counts(
    chunk: pa.RecordBatch, common_counts: pa.Table
) -> arrays.Batches:
    """For each document, yield one row with ``n_bytes`` and its common pre-tokens' token total as
    ``amount``, plus one row per remaining distinct pre-token with its frequency as ``amount``.
    """
    dict_encoded = chunk["pre_tokens"].flatten().dictionary_encode()
    doc_indices = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(chunk["pre_tokens"].value_lengths().to_numpy())
    )
    pairs, frequencies = np.unique(
        doc_indices << 32 | dict_encoded.indices.to_numpy(), return_counts=True
    )
    doc_indices, codes = pairs >> 32, pairs & 0xFFFFFFFF
    lookup_indices = pc.index_in(dict_encoded.dictionary, common_counts["pre_token"])
    token_counts = (
        common_counts["amount"].take(lookup_indices).fill_null(0).to_numpy()[codes]
    )
    doc_totals = arrays.row_sums(
        frequencies * token_counts, np.searchsorted(doc_indices, range(len(chunk) + 1))
    )
    yield pa.record_batch(
        {
            **{name: chunk[name] for name in ("doc_id", "variant", "n_bytes")},
            "amount": doc_totals,
            "pre_token": pa.nulls(len(chunk), dict_encoded.dictionary.type),
        }
    )
    rare_indices = np.flatnonzero(token_counts == 0)
    yield pa.record_batch(
        {
            **{
                name: chunk[name].take(doc_indices[rare_indices])
                for name in ("doc_id", "variant")
            },
            "n_bytes": pa.nulls(len(rare_indices), pa.int64()),
            "amount": frequencies[rare_indices],
            "pre_token": dict_encoded.dictionary.take(codes[rare_indices]),
        }
    )


def _multiply_by_token_count(df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Multiply ``amount`` by the token count of the row's ``pre_token``, unless that is null.

    Equal pre-tokens are adjacent in the input, so joining them to their count needs no extra
    shuffle. The last count of each batch is cached in case its pre-token continues in the next.
    """

    def multiply(batches: arrays.Batches) -> arrays.Batches:
        encoder, count_cache = None, {}
        for batch in batches:
            encoder = encoder or load_tokenizer(tokenizer.value)
            dict_encoded = batch["pre_token"].dictionary_encode()
            distinct = dict_encoded.dictionary.to_pylist()
            counts = [
                count_cache[first] for first in distinct[:1] if first in count_cache
            ]
            encodings = encoder.encode_batch_fast(
                distinct[len(counts) :], add_special_tokens=False
            )
            counts += map(len, encodings)
            count_cache = dict(zip(distinct[-1:], counts[-1:]))
            token_counts = (
                pa.array(counts, pa.int64()).take(dict_encoded.indices).fill_null(1)
            )
            amount = pc.multiply(batch["amount"], token_counts)
            yield batch.set_column(
                batch.schema.get_field_index("amount"), "amount", amount
            )

    return df.mapInArrow(multiply, df.schema)
