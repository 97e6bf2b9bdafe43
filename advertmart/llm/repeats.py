"""Exact substring deduplication across a corpus, using a depth-limited suffix sort.

The sort is a most-significant-digit radix sort whose first digit is a window's anchor (see
``suffix_sort``). Spark runs that pass on hashes only. Most suffixes fall in singleton buckets and
are pruned before any text is shuffled. The rest are shuffled by anchor as runs of text, and tasks
sort them on their actual bytes to the full depth, so duplicates form groups of equal suffixes.
Only first occurrences are emitted, which avoids joining each duplicate to its original.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.llm import arrays
from advertmart.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    remove_spans,
    row_key,
    settle,
    text_bytes,
)
from advertmart.llm.suffix_sort import Runs, group_equal_suffixes

WINDOW_BYTES = 100
RUNS_PER_BUCKET = 10_000
WINDOWS_PER_SEGMENT = 1 << 18

# Any anchor ranked beyond this limit accounts for less than a millionth of all runs.
_MAX_HOT_ANCHORS = 1 << 20
# Per-task thresholds for hot anchors: runs sorted at a time, and windows buffered before a flush.
_COMBINED_RUNS = 10_000
_MAX_BUFFERED_WINDOWS = 100_000

# ``piece`` holds a run's text, and its windows start at offsets in [``start``, ``end``). Rows with
# a null ``piece`` mark the ranges of windows included in the sort.
_PIECE_SCHEMA = (
    f"bucket bigint, {ROW_KEY_SCHEMA}, start bigint, end bigint, piece binary"
)
_PIECE_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "piece": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_size: int = WINDOW_BYTES,
    bucket_runs: int = RUNS_PER_BUCKET,
    segment_windows: int = WINDOWS_PER_SEGMENT,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window_size`` bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``end`` of each maximal removed range)
    and ``kept``, the remaining bytes. A span can begin or end inside a UTF-8 character.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash.

    The other arguments limit task memory and do not affect the result. An anchor with more than
    ``bucket_runs`` runs is a hot key whose windows are bucketed individually, and long texts are
    scanned in segments of ``segment_windows`` windows.
    """
    keyed_docs = docs.select("doc_id", *row_key(), text_bytes().alias("text"))
    segments = _split_into_segments(keyed_docs, window_size, segment_windows)
    anchor_stats = settle(_count_anchors(segments, window_size, bucket_runs))
    pieces = _get_shared_anchor_pieces(
        segments, anchor_stats, window_size, segment_windows
    )
    bounds = (
        pieces.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _find_duplicate_bounds(batches, window_size),
            f"{ROW_KEY_SCHEMA}, opens bigint, closes bigint",
        )
    )
    return (
        keyed_docs.join(
            settle(_merge_covered_spans(bounds, window_size)), list(ROW_KEY), "left"
        )
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_bytes"),
            "spans",
            remove_spans(F.col("text"), F.col("spans")).alias("kept"),
        )
    )


def _split_into_segments(
    keyed_docs: DataFrame, window_size: int, segment_windows: int
) -> DataFrame:
    """Split texts into overlapping (``offset``, ``text``) segments that cover each window once."""
    segments_expr = f"""inline(transform(
        sequence(0L, length(text) - {window_size}, {segment_windows}),
        at -> struct(at AS offset, substr(text, at + 1, {segment_windows + window_size - 1}) AS text)
    ))"""
    return keyed_docs.filter(F.length("text") >= window_size).selectExpr(
        *ROW_KEY, segments_expr
    )


def _iter_chunk_runs(
    batches: arrays.Batches, window_size: int
) -> Iterator[tuple[pa.RecordBatch, Runs]]:
    for chunk in arrays.iter_chunks(batches, "text", arrays.CHUNK_SIZE // 8):
        yield chunk, Runs.find(*arrays.flatten_bytes(chunk["text"]), window_size)


def _count_anchors(
    segments: DataFrame, window_size: int, bucket_runs: int
) -> DataFrame:
    """Find hot anchors (``crowded``) and singleton runs, the latter as a 64-bit mask (``bits``) per
    document ``cell``. A run's id is its number plus the offset of its segment."""

    def extract_anchors(batches: arrays.Batches) -> arrays.Batches:
        for chunk, runs in _iter_chunk_runs(batches, window_size):
            key_cols = {name: chunk[name].take(runs.owners) for name in ROW_KEY}
            run_ids = chunk["offset"].to_numpy()[runs.owners] + runs.numbers
            yield pa.record_batch({"anchor": runs.anchors, **key_cols, "run": run_ids})

    return (
        segments.mapInArrow(
            extract_anchors, f"anchor bigint, {ROW_KEY_SCHEMA}, run bigint"
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("runs"),
            *(F.min(name).alias(name) for name in (*ROW_KEY, "run")),
        )
        .filter(f"runs = 1 OR runs > {bucket_runs}")
        .selectExpr("*", "IF(runs > 1, anchor, NULL) AS crowded", "run DIV 64 AS cell")
        .groupBy("crowded", "runs", *ROW_KEY, "cell")
        .agg(F.expr("bit_or(shiftleft(1L, int(run % 64))) AS bits"))
    )


def _get_shared_anchor_pieces(
    segments: DataFrame, anchor_stats: DataFrame, window_size: int, segment_windows: int
) -> DataFrame:
    """Return the runs that share an anchor with another run, as ``_PIECE_SCHEMA`` rows."""
    if segment_windows % 64:
        raise ValueError("segment_windows must be a multiple of 64")
    top_anchors = (
        anchor_stats.filter("runs > 1").orderBy(F.desc("runs")).limit(_MAX_HOT_ANCHORS)
    )
    hot_anchors = np.sort(top_anchors.select("crowded").toArrow()["crowded"].to_numpy())
    hot_anchors_bc = segments.sparkSession.sparkContext.broadcast(hot_anchors)
    singleton_masks = (
        anchor_stats.filter("runs = 1")
        .groupBy(
            *ROW_KEY,
            F.expr(f"cell * 64 - cell * 64 % {segment_windows}").alias("offset"),
        )
        .agg(F.collect_list(F.struct("cell", "bits")).alias("alone"))
    )

    def emit_pieces(batches: arrays.Batches) -> arrays.Batches:
        buffer = pa.RecordBatch.from_pylist([], _PIECE_ARROW_SCHEMA)
        pending = []
        for chunk, runs in _iter_chunk_runs(batches, window_size):
            runs = runs[~_is_singleton_run(chunk, runs)]
            pieces = _extract_pieces(chunk, runs, window_size)
            left, right = (
                hot_anchors_bc.value.searchsorted(runs.anchors, side)
                for side in ("left", "right")
            )
            yield pa.concat_batches(
                [_merge_adjacent_runs(chunk, runs), pieces.filter(left == right)]
            )
            pending += filter(len, [pieces.filter(left < right)])
            if sum(map(len, pending)) > _COMBINED_RUNS:
                buffer = _deduplicate_windows(
                    pa.concat_batches([buffer, *pending]), window_size
                )
                pending = []
            if len(buffer) > _MAX_BUFFERED_WINDOWS:
                yield _rebucket_windows(buffer, window_size)
                buffer = buffer.slice(0, 0)
        yield _rebucket_windows(
            _deduplicate_windows(pa.concat_batches([buffer, *pending]), window_size),
            window_size,
        )

    return segments.join(singleton_masks, [*ROW_KEY, "offset"], "left").mapInArrow(
        emit_pieces, _PIECE_SCHEMA
    )


def _is_singleton_run(chunk: pa.RecordBatch, runs: Runs) -> np.ndarray:
    cells, bits = (column.to_numpy() for column in chunk["alone"].flatten().flatten())
    row_indices = np.repeat(
        np.arange(len(chunk)), chunk["alone"].value_lengths().fill_null(0)
    )
    cell_offsets = arrays.lengths_to_offsets(np.bincount(runs.owners) // 64 + 1)
    bitmap = np.zeros(cell_offsets[-1], np.int64)
    bitmap[
        cell_offsets[row_indices]
        + cells
        - chunk["offset"].to_numpy()[row_indices] // 64
    ] = bits
    return (
        bitmap[cell_offsets[runs.owners] + runs.numbers // 64] >> runs.numbers % 64 & 1
        == 1
    )


def _build_run_batch(chunk: pa.RecordBatch, runs: Runs, pieces: list) -> pa.RecordBatch:
    starts = chunk["offset"].to_numpy()[runs.owners] + runs.starts
    key_cols = (chunk[name].take(runs.owners) for name in ROW_KEY)
    ends = starts + runs.counts
    return pa.record_batch(
        [runs.anchors, *key_cols, starts, ends, pieces], _PIECE_ARROW_SCHEMA
    )


def _extract_pieces(
    chunk: pa.RecordBatch, runs: Runs, window_size: int
) -> pa.RecordBatch:
    texts = chunk["text"].to_pylist()
    ends = runs.starts + runs.counts + window_size - 1
    spans = zip(runs.owners.tolist(), runs.starts.tolist(), ends.tolist())
    return _build_run_batch(
        chunk, runs, [texts[row_index][start:end] for row_index, start, end in spans]
    )


def _merge_adjacent_runs(chunk: pa.RecordBatch, runs: Runs) -> pa.RecordBatch:
    """Merge adjacent runs into range rows with a null ``piece`` and a salted bucket."""
    skipped_before = runs.numbers - np.arange(len(runs.numbers))
    is_range_start = arrays.run_start_mask(runs.owners) | arrays.run_start_mask(
        skipped_before
    )
    first_runs = runs[is_range_start]
    counts = arrays.row_sums(
        runs.counts, np.append(np.flatnonzero(is_range_start), len(is_range_start))
    )
    salts = chunk["id"].to_numpy() + chunk["variant"].to_numpy()
    buckets = first_runs.anchors + first_runs.starts + salts[first_runs.owners]
    merged = Runs(
        first_runs.owners, first_runs.numbers, first_runs.starts, counts, buckets
    )
    return _build_run_batch(chunk, merged, [None] * len(counts))


def _sort_in_corpus_order(pieces: pa.RecordBatch) -> pa.RecordBatch:
    return pieces.sort_by([(name, "ascending") for name in (*ROW_KEY, "start")])


def _deduplicate_windows(pieces: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the first occurrence of each distinct window in ``pieces`` as a single-window piece."""
    pieces = _sort_in_corpus_order(pieces)
    data, offsets = arrays.flatten_bytes(pieces["piece"])
    first_positions = np.flatnonzero(
        _find_first_occurrences(data, offsets, pieces["bucket"].to_numpy(), window_size)
    )
    row_indices = np.searchsorted(offsets, first_positions, "right") - 1
    lengths = np.full(len(first_positions), window_size)
    starts = (
        pieces["start"].to_numpy()[row_indices] + first_positions - offsets[row_indices]
    )
    windows = sliding_window_view(np.pad(data, (0, window_size)), window_size)[
        first_positions
    ]
    texts = arrays.binary_array(windows.ravel(), arrays.lengths_to_offsets(lengths))
    key_cols = (pieces[name].take(row_indices) for name in ("bucket", *ROW_KEY))
    return pa.record_batch(
        [*key_cols, starts, starts + 1, texts.cast(pa.binary())], _PIECE_ARROW_SCHEMA
    )


def _rebucket_windows(windows: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Reassign single-window pieces to buckets using a hash of all their bytes."""
    data, offsets = arrays.flatten_bytes(windows["piece"])
    buckets = np.zeros(len(windows), np.uint64)
    for byte_index in range(window_size):
        buckets = buckets * arrays.GOLDEN_GAMMA + data[offsets[:-1] + byte_index]
    return windows.set_column(0, "bucket", pa.array(buckets.view(np.int64)))


def _find_duplicate_bounds(batches: arrays.Batches, window_size: int) -> arrays.Batches:
    """Yield the offsets at which intervals of duplicate windows open and close.

    Each range included in the sort opens an interval at its start and closes it at its end. First
    occurrences within the range do the reverse, which excludes them from the interval.
    """
    column_names = [*ROW_KEY, "opens", "closes"]
    for batch in arrays.rebatch_by_key(batches, "bucket"):
        ranges = batch.filter(batch["piece"].is_null())
        yield pa.record_batch(
            ranges.select([*ROW_KEY, "start", "end"]).columns, column_names
        )

        pieces = _sort_in_corpus_order(batch.drop_null())
        data, offsets = arrays.flatten_bytes(pieces["piece"])
        is_first = _find_first_occurrences(
            data, offsets, pieces["bucket"].to_numpy(), window_size
        )
        starts, ends = arrays.find_true_runs(is_first, offsets)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        shift = pieces["start"].to_numpy()[row_indices] - offsets[row_indices]
        key_cols = (pieces[name].take(row_indices) for name in ROW_KEY)
        yield pa.record_batch([*key_cols, ends + shift, starts + shift], column_names)


def _find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, buckets: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag the bytes that start a window's first occurrence. Pieces must be in corpus order."""
    starts = offsets[:-1]
    counts = np.diff(offsets) - window_size + 1
    is_first = np.zeros(len(data), bool)
    is_first[arrays.concat_ranges(starts, counts)] = True
    _, buckets, bucket_sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    counts = np.where(bucket_sizes[buckets] > 1, counts, 0)
    suffixes = arrays.concat_ranges(starts, counts)
    repeated_suffixes, is_group_start = group_equal_suffixes(
        data, suffixes, np.repeat(buckets, counts), window_size
    )
    is_first[repeated_suffixes[~is_group_start]] = False
    return is_first


def _merge_covered_spans(bounds: DataFrame, window_size: int) -> DataFrame:
    """Pair each document's sorted bounds and merge the byte ranges covered by those windows."""
    covered_spans_expr = f"""filter(
        zip_with(sort_array(bounds.opens), sort_array(bounds.closes),
            (opens, closes) -> struct(opens AS start, closes + {window_size - 1} AS end)),
        stretch -> stretch.end - stretch.start >= {window_size}) AS covered"""
    merged_spans_expr = """zip_with(
        filter(covered, (this, n) -> (get(covered, n - 1).end < this.start) IS NOT FALSE),
        filter(covered, (this, n) -> (this.end < get(covered, n + 1).start) IS NOT FALSE),
        (head, tail) -> struct(head.start AS start, tail.end AS end)) AS spans"""
    return (
        bounds.groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("opens", "closes")).alias("bounds"))
        .selectExpr(*ROW_KEY, covered_spans_expr)
        .selectExpr(*ROW_KEY, merged_spans_expr)
    )
