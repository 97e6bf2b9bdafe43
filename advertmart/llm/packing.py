"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split. The pieces are then placed in passes:

1. Open new sequences, using a lower bound on how many the larger unplaced pieces need.
2. Range-sort the unplaced pieces and the gaps (free space in open sequences) by descending size.
3. Scan in that order, matching each piece to the smallest gap that fits it and is not assigned to
   a larger piece. This is parenthesis matching: a prefix sum gives every piece and gap a nesting
   depth, and matching pairs are adjacent among the rows of the same depth.
4. Subtract the assigned pieces from their gaps. Unmatched pieces carry over to the next pass.

A gap that can hold several of the largest unplaced pieces is replicated that many times, so the
number of passes depends on the length distribution and not on the size of the corpus.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertmart.llm import arrays
from advertmart.llm.corpus import settle, row_struct, text_or_empty
from advertmart.llm.prefix_sums import with_prefix_sums
from advertmart.llm.vocabulary import (
    encode_batches,
    compute_id_checksums,
    broadcast_tokenizer,
)
from advertmart.operators.joins import union_by_name

SEQUENCE_TOKENS = 2048

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
# Maximum number of times a gap is replicated in the first pass. The limit doubles with every pass.
_INITIAL_MAX_OFFERS = 16


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, zero-based ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids``.
    A null or empty text yields one piece with only the EOS token. Duplicate rows yield duplicate pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_batches(batches: arrays.Batches) -> arrays.Batches:
        for batch in encode_batches(batches, tokenizer.value, eos_token_id):
            doc_lengths = batch["ids"].value_lengths().to_numpy()
            piece_counts = -(-doc_lengths // capacity)
            row_indices = arrays.offsets_to_row_indices(
                arrays.lengths_to_offsets(piece_counts)
            )
            piece_indices = arrays.concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            ids = arrays.list_array(
                batch["ids"].flatten(), arrays.lengths_to_offsets(piece_lengths)
            )
            pieces = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": piece_lengths,
                "ids_crc32": compute_id_checksums(ids),
            }
            yield pa.record_batch(pieces | {"ids": ids} if with_ids else pieces)

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts = docs.select(F.col("doc_id").cast("bigint"), text)
    return texts.mapInArrow(
        split_batches, _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    Any other length raises ``ValueError``. Offsets are contiguous, and pieces of equal length are
    placed in input order. All columns are preserved, but the packing passes only use the lengths.
    """
    spark = pieces.sparkSession
    piece_id = F.monotonically_increasing_id().alias("id")
    indexed_pieces = settle(
        pieces.select(row_struct(), piece_id, F.col("length").cast("int").alias("size"))
    )
    state = indexed_pieces.selectExpr("TRUE AS is_piece", "id", "size")
    placements = [spark.range(0).selectExpr("id", "id AS sequence_id", "id AS offset")]
    num_sequences = 0
    for pass_number in count():
        piece_counts, gap_counts = _size_histograms(state, capacity)
        if not piece_counts.any():
            break
        min_piece_size, max_piece_size = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        first_new_id = num_sequences
        num_sequences = num_sequences + _min_new_sequences(piece_counts, gap_counts)
        new_gaps = spark.range(first_new_id, num_sequences).select(
            F.lit(False), "id", F.lit(capacity)
        )
        candidates = state.filter(F.col("size") >= min_piece_size).union(new_gaps)
        matched = settle(
            _match_pieces_to_gaps(
                candidates,
                max_piece_size,
                min(_INITIAL_MAX_OFFERS << pass_number, capacity),
            )
        )
        placements.append(_explode_placements(matched, capacity))
        remaining_size_sql = (
            "aggregate(taken, size, (gap, piece) -> gap - piece.size) AS size"
        )
        state = matched.selectExpr("is_piece", "id", remaining_size_sql)

    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col(name))
    return (
        indexed_pieces.join(union_by_name(placements), "id")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _size_histograms(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count pieces and gaps by size. Only these counts are collected to the driver."""
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    for is_piece, size, row_count in state.groupBy("is_piece", size).count().collect():
        (piece_counts if is_piece else gap_counts)[size] = row_count
    if piece_counts[0]:
        raise ValueError(
            f"{piece_counts[0]} pieces have no length from 1 to {capacity}"
        )
    return piece_counts, gap_counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed for pieces over half as long as the longest.

    Pieces of at least a given size need enough total capacity, and each needs a slot of that size.
    """
    capacity = len(piece_counts) - 1
    sizes = np.flatnonzero(piece_counts)
    excess_tokens = (piece_counts - gap_counts) * np.arange(capacity + 1)
    cumulative_excess, piece_counts, gap_counts = (
        counts[::-1].cumsum()[::-1]
        for counts in (excess_tokens, piece_counts, gap_counts)
    )
    lower_bound = 0
    for size in sizes[sizes > sizes[-1] // 2]:
        missing_slots = piece_counts[size] - gap_counts[size::size].sum()
        lower_bound = max(
            lower_bound,
            -(-cumulative_excess[size] // capacity),
            -(-missing_slots // (capacity // size)),
        )
    return int(lower_bound)


def _match_pieces_to_gaps(
    state: DataFrame, max_piece_size: int, max_replicas: int
) -> DataFrame:
    """Return the unmatched pieces, and every gap with its assigned pieces in ``taken``.

    Rows of the same size and type have distinct depths, so each window partition has at most two
    rows per size.
    """
    num_replicas = F.expr(
        f"least(greatest(int(size DIV {max_piece_size}), 1), {max_replicas})"
    )
    events = state.withColumn(
        "rank", F.explode(F.array_repeat(-F.col("size"), num_replicas))
    )
    depth_delta = F.when(F.col("is_piece"), -1).otherwise(1)
    events_with_depth = with_prefix_sums(
        events, ["rank", "is_piece", "id"], depth=depth_delta
    )
    depth = F.col("depth_before") + F.greatest(depth_delta, F.lit(0))
    depth_window = Window.partitionBy(depth).orderBy("rank", "is_piece")
    neighbour_columns = {
        "follows_gap": F.lag("id").over(depth_window).isNotNull() & F.col("is_piece"),
        "successor": F.when(
            ~F.col("is_piece"), F.lead(F.struct("size", "id")).over(depth_window)
        ),
    }
    return (
        events_with_depth.withColumns(neighbour_columns)
        .filter(~F.col("follows_gap"))
        .groupBy("is_piece", "id", "size")
        .agg(F.sort_array(F.collect_list("successor"), asc=False).alias("taken"))
    )


def _explode_placements(matched: DataFrame, capacity: int) -> DataFrame:
    offset_sql = f"aggregate(slice(taken, 1, place), {capacity}L - size, (sum, p) -> sum + p.size)"
    return matched.select(
        "*", F.posexplode("taken").alias("place", "piece")
    ).selectExpr("piece.id", "id AS sequence_id", f"{offset_sql} AS offset")
