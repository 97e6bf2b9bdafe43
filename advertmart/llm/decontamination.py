"""Detect and remove corpus passages that also occur in benchmark items.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. A window is an n-gram of ``window_words`` words from an item, or the whole item if it is
shorter. Window hashes are broadcast so that documents can be scanned without a shuffle, and every
hash match is then verified word by word.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.llm import arrays
from advertmart.llm.corpus import (
    ROW_KEY,
    remove_spans,
    row_key,
    settle,
    text_bytes,
    row_struct,
)
from advertmart.llm.words import WindowHasher, Words, byte_class, lower_ascii
from advertmart.operators.joins import union_by_name

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
BROADCAST_BYTES = 16 << 20

_WORD_BYTES = byte_class(
    {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
)
_ITEM_OVERHEAD_BYTES = 32
_PAIRS_PER_STEP = 1 << 18


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, which has ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a matching window),
    ``item_ids`` (sorted strings), ``spans`` (``start`` and ``end`` byte offsets of each run of
    matched words) and ``contaminated`` (at least one word and ``CONTAMINATED_PERCENT`` percent of
    all words match).

    Null text is treated as empty in both inputs. Items with a null id still match but are omitted
    from ``item_ids``, and duplicate ids are listed once. A benchmark larger than
    ``broadcast_bytes`` is split into shards of about that size, and the corpus is scanned once per
    shard. Only the matches are materialized between scans, never the text.
    """
    keyed_df = docs.select("doc_id", *row_key(), text_bytes().alias("text"))
    matches_df = _match_benchmark(keyed_df, benchmark, window_words, broadcast_bytes)
    spans = F.transform("spans", lambda span: span.dropFields("first", "after")).alias(
        "spans"
    )
    contaminated = _is_contaminated().alias("contaminated")
    return matches_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", spans, contaminated
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    cut_spans: bool = False,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged.

    With ``cut_spans``, keep all rows instead and remove every matched span from their text.
    """
    is_null = F.col("text").isNull().alias("is_null")
    row_without_text = row_struct().withField("text", F.lit("")).alias("row")
    keyed_df = docs.select(
        row_without_text, is_null, *row_key(), text_bytes().alias("text")
    )
    matches_df = _match_benchmark(
        keyed_df, benchmark, window_words, broadcast_bytes, keep_text=True
    )
    text = remove_spans(F.col("text"), F.col("spans")) if cut_spans else F.col("text")
    row = F.col("row").withField("text", F.when(~F.col("is_null"), text.cast("string")))
    retained_df = matches_df if cut_spans else matches_df.filter(~_is_contaminated())
    return retained_df.select(row.alias("row")).select("row.*")


def _is_contaminated() -> Column:
    return F.expr(f"n_hit > 0 AND 100 * n_hit >= {CONTAMINATED_PERCENT} * n_words")


def _match_benchmark(
    rows: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    broadcast_bytes: int,
    keep_text: bool = False,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans``. The final scan merges its matches
    with those from the other benchmark shards."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + _ITEM_OVERHEAD_BYTES)).first()[0]
    num_shards = math.ceil((total_bytes or 1) / broadcast_bytes)
    span_type = "struct<first: bigint, after: bigint, start: bigint, end: bigint>"
    column_types = {"n_words": "bigint", "n_hit": "bigint", "item_ids": "array<string>"}
    column_types["spans"] = f"array<{span_type}>"
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in column_types.items()
    }

    def build_shard_index(shard: int) -> dict:
        in_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        return _build_index(items.filter(in_shard).toArrow(), window_words)

    def find_shard_hits(shard: int) -> DataFrame:
        texts_df = rows.select(*ROW_KEY, "text").withColumns(null_columns)
        return settle(
            _match_benchmark_shard(
                texts_df, build_shard_index(shard), keep_text=False
            ).filter("n_hit > 0")
        )

    input_df = rows.withColumns(null_columns)
    if shard_hits := list(map(find_shard_hits, range(1, num_shards))):
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(name) for name in ("item_ids", "spans")
        )
        prior_hits_df = settle(
            union_by_name(shard_hits).groupBy(*ROW_KEY).agg(*agg_exprs)
        )
        input_df = input_df.drop("item_ids", "spans").join(
            prior_hits_df, list(ROW_KEY), "left"
        )
    return _match_benchmark_shard(
        input_df.drop(*ROW_KEY), build_shard_index(0), keep_text
    )


def _match_benchmark_shard(rows: DataFrame, index: dict, keep_text: bool) -> DataFrame:
    broadcast_index = rows.sparkSession.sparkContext.broadcast(index)
    columns_to_drop = [] if keep_text else ["text"]

    def scan(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.iter_chunks(batches, "text"):
            yield _with_hits(chunk, broadcast_index.value).drop_columns(columns_to_drop)

    return rows.mapInArrow(scan, rows.drop(*columns_to_drop).schema)


def _words_of(texts: pa.Array) -> Words:
    data, offsets = arrays.flatten_bytes(texts)
    return Words.find(lower_ascii(data), offsets, _WORD_BYTES)


def _build_index(items: pa.Table, window_words: int) -> dict:
    """Index the items' windows by sorted hash, with a prefilter on the leading hash bits."""
    words = _words_of(items["text"].combine_chunks())
    lengths = np.diff(words.offsets)
    widths = np.minimum(lengths, window_words)
    window_counts = np.where(lengths > 0, lengths - widths + 1, 0)
    window_starts = arrays.concat_ranges(words.offsets[:-1], window_counts)
    item_indices = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(window_counts)
    )
    hashes = WindowHasher(words)(window_starts, widths[item_indices])
    order = np.argsort(hashes)
    leading_bits = (8 * len(hashes) + 1).bit_length()
    occupied = np.zeros(1 << leading_bits, bool)
    occupied[hashes >> (64 - leading_bits)] = True
    return {
        "hashes": hashes[order],
        "firsts": window_starts[order].astype(np.int32),
        "items": item_indices[order].astype(np.int32),
        "occupied": occupied,
        "shift": 64 - leading_bits,
        "item_ids": items["item_id"].combine_chunks(),
        "widths": widths,
        "words": words.to_arrow(),
    }


def _find_occurrences(
    words: Words, index: dict
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield verified window matches in bounded batches of (start indices, width, item indices)."""
    hasher, tokens = WindowHasher(words), None
    for width in np.unique(index["widths"][index["widths"] > 0]).tolist():
        window_starts = words.window_starts(width)
        hashes = hasher(window_starts, width)
        is_candidate = index["occupied"][(hashes >> index["shift"]).view(np.int64)]
        window_starts = window_starts[is_candidate]
        hashes = hashes[is_candidate]
        lower_bounds = np.searchsorted(index["hashes"], hashes)
        counts = np.searchsorted(index["hashes"], hashes, "right") - lower_bounds
        if not counts.any():
            continue
        tokens = tokens or words.to_arrow()
        is_batch_start = arrays.run_start_mask(
            arrays.lengths_to_offsets(counts)[:-1] // _PAIRS_PER_STEP
        )
        for start, end in pairwise([*np.flatnonzero(is_batch_start), len(counts)]):
            match_starts = np.repeat(window_starts[start:end], counts[start:end])
            windows = arrays.concat_ranges(lower_bounds[start:end], counts[start:end])
            is_match = index["widths"][index["items"][windows]] == width
            for offset in range(width):
                match_starts = match_starts[is_match]
                windows = windows[is_match]
                item_tokens = index["words"].take(index["firsts"][windows] + offset)
                is_match = pc.equal(
                    tokens.take(match_starts + offset), item_tokens
                ).to_numpy(zero_copy_only=False)
            yield match_starts[is_match], width, index["items"][windows[is_match]]


def _with_hits(chunk: pa.RecordBatch, index: dict) -> pa.RecordBatch:
    words = _words_of(chunk["text"])
    word_to_row = arrays.offsets_to_row_indices(words.offsets)
    is_hit = np.zeros(len(word_to_row), bool)
    for word_offset, spans in zip(words.offsets, chunk["spans"].to_pylist()):
        for span in spans or ():
            is_hit[word_offset + span["first"] : word_offset + span["after"]] = True
    item_ids = [set(prior_ids or ()) for prior_ids in chunk["item_ids"].to_pylist()]
    for starts, width, item_indices in _find_occurrences(words, index):
        is_hit[np.unique(starts)[:, None] + np.arange(width)] = True
        packed_pairs = np.unique(word_to_row[starts] << 32 | item_indices)
        row_indices = packed_pairs >> 32
        item_indices = packed_pairs & 0xFFFFFFFF
        for row, item_id in zip(
            row_indices, index["item_ids"].take(item_indices).to_pylist()
        ):
            item_ids[row].add(item_id)

    starts, ends = arrays.find_true_runs(is_hit, words.offsets)
    word_offset = words.offsets[word_to_row[starts]]
    byte_offset = arrays.flatten_bytes(chunk["text"])[1][word_to_row[starts]]
    spans = {
        "first": starts - word_offset,
        "after": ends - word_offset,
        "start": words.starts[starts] - byte_offset,
        "end": words.ends[ends - 1] - byte_offset,
    }
    hit_columns = {
        "n_words": np.diff(words.offsets),
        "n_hit": arrays.row_counts(is_hit, words.offsets),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], chunk["item_ids"].type
        ),
        "spans": arrays.list_array(
            pa.record_batch(spans).to_struct_array(),
            np.searchsorted(starts, words.offsets),
        ),
    }
    return pa.record_batch(dict(zip(chunk.column_names, chunk.columns)) | hit_columns)
