"""Count n-grams with the stripes pattern, which maps each prefix to counts of its next words.

See Lin and Dyer, "Data-Intensive Text Processing with MapReduce". Each task builds stripes for its
own partition, and stripes with the same prefix are summed element-wise. A merged stripe gives the
prefix's total count, its frequent extensions and the most frequent of them.

Prefixes grow by one word per scan. A phrase can be frequent only if its subphrases are (the Apriori
property), so each scan prunes candidates ruled out by the previous one.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.llm import arrays
from advertmart.llm.corpus import settle
from advertmart.llm.words import WindowHasher, Words, byte_class, in_class, lower_ascii
from advertmart.operators.joins import union_by_name
from advertmart.session import run_concurrently

# 16 MB. If too many frequent phrases saturate the filter, scans slow down but counts stay exact.
FILTER_BITS = 1 << 27

_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_PHRASE_DELIMITER_CLASS = byte_class(_PHRASE_DELIMITERS)
_WORD_BYTE_CLASS = byte_class(set(range(256)) - set(_PHRASE_DELIMITERS + b" \t"))
# Sentinel for the end of a delimited segment, and for words that cannot form a frequent extension.
_OTHER = b""
_CHUNK_BYTES = 4 << 20

_STRIPE_KEY = ["lang", "prefix", "slice"]
# Words and counts are shuffled as space-delimited text, which is much more compact than arrays.
_STRIPE_SCHEMA = "lang string, prefix binary, slice int, words binary, counts string"
_MERGED_SCHEMA = """lang string, prefix string, total bigint,
    words array<string>, counts array<bigint>"""


@dataclass(frozen=True)
class _PrefixFilter:
    """Candidate filter and hot-key slice counts for prefixes of ``length`` words.

    ``bits`` is a single-hash Bloom filter of the frequent prefixes. ``slices`` gives the number of
    slices for each hot prefix, whose stripe is split by next word. Both are keyed by prefix hash,
    so they apply to all languages.
    """

    length: int
    bits: np.ndarray
    slices: Mapping[int, int]

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        cell, bit = _get_filter_positions(hashes, len(self.bits))
        return self.bits[cell] & bit != 0

    def slices_of(self, hashes: np.ndarray) -> np.ndarray:
        indices = pc.index_in(
            hashes.view(np.int64), pa.array(list(self.slices), pa.int64())
        )
        return (
            pa.array(self.slices.values(), pa.uint64())
            .take(indices)
            .fill_null(1)
            .to_numpy()
        )


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Build merged stripes from rows with non-null ``lang`` and non-null binary ``text``.

    Each output row is one slice of the stripe for a ``prefix`` of fewer than ``max_words`` words. It
    holds the slice's share of the ``total``, and the next ``words`` with ``counts`` of at least
    ``min_count``. The result includes all frequent prefixes and the empty prefix, whose total is
    the word count.
    """
    spark, levels = texts.sparkSession, []
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    prefixes = _PrefixFilter(0, np.ones(1, np.uint64), {0: n_partitions})
    for length in range(max_words):
        if length:
            prefixes = _build_prefix_filter(
                levels[-1], length, filter_bits // 64, n_partitions
            )
        prefixes_bc = spark.sparkContext.broadcast(prefixes)
        stripes = texts.mapInArrow(partial(_build_stripes, prefixes_bc), _STRIPE_SCHEMA)
        keyed_stripes = stripes.repartition(n_partitions, *_STRIPE_KEY).withColumn(
            "key", F.xxhash64(*_STRIPE_KEY)
        )
        merge = partial(_merge_stripes, min_count)
        levels.append(
            settle(
                keyed_stripes.sortWithinPartitions("key").mapInArrow(
                    merge, _MERGED_SCHEMA
                )
            )
        )
        prefixes_bc.destroy()
    return union_by_name(levels)


def explode_phrases(stripes: DataFrame) -> DataFrame:
    """Explode ``count_phrases`` output into one (``lang``, ``phrase``, ``count``) row per extension."""
    word_counts = F.inline(F.arrays_zip("words", "counts")).alias("word", "count")
    extensions = stripes.select("lang", "prefix", word_counts)
    return extensions.selectExpr(
        "lang", "ltrim(prefix || ' ' || word) AS phrase", "count"
    )


def _get_filter_positions(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> 6) % n_cells, np.uint64(1) << (hashes & 63)


def _build_prefix_filter(
    stripes: DataFrame, length: int, n_cells: int, n_partitions: int
) -> _PrefixFilter:
    """Build the next scan's prefix filter from the frequent phrases in ``stripes``.

    Collects at most ``n_cells`` 64-bit filter cells and ``n_partitions`` hot prefixes to the driver.
    """

    def hash_phrases(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            words = Words.find(*arrays.flatten_bytes(batch["phrase"]), _WORD_BYTE_CLASS)
            hashes = WindowHasher(words)(words.offsets[:-1], length)
            columns = (
                column.view(np.int64)
                for column in (hashes, *_get_filter_positions(hashes, n_cells))
            )
            yield pa.record_batch(
                [batch["count"], *columns], ["count", "hash", "cell", "bit"]
            )

    schema = "count bigint, hash bigint, cell bigint, bit bigint"
    phrase_hashes = explode_phrases(stripes).mapInArrow(hash_phrases, schema)
    nonzero_cells, hot_prefixes, (total,) = run_concurrently(
        stripes.sparkSession,
        phrase_hashes.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow,
        partial(phrase_hashes.orderBy(F.desc("count"), "hash").take, n_partitions),
        stripes.agg(F.sum("total")).first,
    )
    bits = np.zeros(n_cells, np.int64)
    bits[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    slice_counts = {
        row.hash: math.ceil(n_partitions * row["count"] / total)
        for row in reversed(hot_prefixes)
    }
    return _PrefixFilter(length, bits.view(np.uint64), slice_counts)


def _build_stripes(
    prefixes: Broadcast, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_chunks(batches, "text", _CHUNK_BYTES):
        stripes = _grouped(
            _count_next_words(batch, prefixes.value),
            _STRIPE_KEY,
            word="list",
            count="list",
        )
        words = pc.binary_join(stripes["word"], b" ")
        counts = pc.binary_join(stripes["count"].cast(pa.list_(pa.string())), " ")
        serialized = (
            stripes.select(_STRIPE_KEY)
            .append_column("words", words)
            .append_column("counts", counts)
        )
        yield from serialized.to_batches()


def _count_next_words(batch: pa.RecordBatch, prefixes: _PrefixFilter) -> pa.Table:
    """Count how often each word follows each candidate prefix in ``batch``."""
    data, offsets = arrays.flatten_bytes(batch["text"])
    words = Words.find(lower_ascii(data), offsets, _WORD_BYTE_CLASS)
    length = prefixes.length
    row_indices = arrays.offsets_to_row_indices(words.offsets)
    delimiter_offsets = np.flatnonzero(in_class(data, _PHRASE_DELIMITER_CLASS))
    segment_ids = np.append(
        row_indices + np.searchsorted(delimiter_offsets, words.starts), -1
    )
    hasher = WindowHasher(words)

    starts = np.arange(max(len(row_indices) - max(length - 1, 0), 0))
    starts = starts[segment_ids[starts] == segment_ids[starts + max(length - 1, 0)]]
    hashes = hasher(starts, length)
    is_candidate = prefixes.may_be_frequent(hashes)
    starts, hashes = starts[is_candidate], hashes[is_candidate]
    # The extended phrase without its first word must also be a candidate prefix.
    is_prefix = np.full(len(segment_ids), length == 0)
    is_prefix[starts] = True
    can_extend = (segment_ids[starts + length] == segment_ids[starts]) & is_prefix[
        starts + 1
    ]
    next_indices = np.where(can_extend, starts + length, 0)

    encoded_words = words.to_arrow().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    langs = batch["lang"].dictionary_encode()
    vocabulary = pa.concat_arrays(
        [encoded_words.dictionary.cast(pa.binary()), pa.array([_OTHER])]
    )
    prefix_cols = {f"word_{n}": word_ids[starts + n] for n in range(length)}
    key_cols = {
        "lang": langs.indices.to_numpy()[row_indices[starts]],
        "slice": (
            can_extend * hasher(next_indices, 1) % prefixes.slices_of(hashes)
        ).astype(np.int32),
        "word": np.where(can_extend, word_ids[next_indices], len(vocabulary) - 1),
    } | prefix_cols
    groups = pa.table(key_cols).group_by(list(key_cols), use_threads=False)
    counts = groups.aggregate([([], "count_all")])
    prefix_words = [vocabulary.take(counts[name]) for name in prefix_cols] or [
        pa.repeat(b"", len(counts))
    ]
    return pa.table(
        {
            "lang": langs.dictionary.take(counts["lang"]),
            "prefix": pc.binary_join_element_wise(*prefix_words, b" "),
            "slice": counts["slice"],
            "word": vocabulary.take(counts["word"]),
            "count": counts["count_all"],
        }
    )


def _grouped(entries: pa.Table, key_cols: list[str], **aggregations: str) -> pa.Table:
    """Group by ``key_cols`` and apply ``aggregations``, preserving the original column names."""
    groups = entries.group_by(key_cols, use_threads=False).aggregate(
        list(aggregations.items())
    )
    return groups.rename_columns([*key_cols, *aggregations])


def _merge_stripes(min_count: int, batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Sum stripes sorted by ``key``, carrying the last key's partial sums into the next batch."""
    pending, key_cols = [], ["key", *_STRIPE_KEY]
    for batch in arrays.iter_chunks(batches, "words", _CHUNK_BYTES):
        words, counts = (
            pc.split_pattern(batch[name], " ") for name in ("words", "counts")
        )
        entries = pa.table(batch.select(key_cols).take(pc.list_parent_indices(words)))
        entries = entries.append_column("word", words.flatten())
        entries = entries.append_column("count", counts.flatten().cast(pa.int64()))
        unmerged = pa.concat_tables([*pending, entries], promote_options="default")
        merged = _grouped(unmerged, [*key_cols, "word"], count="sum")
        is_last_key = pc.equal(merged["key"], batch["key"][-1])
        yield from _summarise_stripes(merged.filter(pc.invert(is_last_key)), min_count)
        pending = [merged.filter(is_last_key)]
    for entries in pending:
        yield from _summarise_stripes(entries, min_count)


def _summarise_stripes(entries: pa.Table, min_count: int) -> Iterator[pa.RecordBatch]:
    """Yield the total count and frequent extensions of each fully merged stripe."""
    for stripes in filter(
        len, _grouped(entries, _STRIPE_KEY, word="list", count="list").to_batches()
    ):
        words = stripes["word"].flatten()
        counts = stripes["count"].flatten().to_numpy()
        offsets = arrays.lengths_to_offsets(stripes["word"].value_lengths().to_numpy())
        is_frequent = (counts >= min_count) & np.asarray(pc.not_equal(words, _OTHER))
        frequent_offsets = arrays.lengths_to_offsets(
            arrays.row_counts(is_frequent, offsets)
        )
        yield pa.record_batch(
            {
                "lang": stripes["lang"],
                "prefix": stripes["prefix"].view(pa.string()),
                "total": arrays.row_sums(counts, offsets),
                "words": arrays.list_array(
                    words.filter(is_frequent).view(pa.string()), frequent_offsets
                ),
                "counts": arrays.list_array(counts[is_frequent], frequent_offsets),
            }
        )
