"""Depth-limited suffix sorting, with bucket keys that co-locate equal suffixes.

The first ``depth`` bytes of a suffix are its window. A window's anchor is its minimizer: the
minimum hash of its fixed-length substrings. Equal windows have the same anchor, so anchors can
serve as the most significant digit of a distributed sort. Adjacent windows usually share an
anchor, so they are shuffled as one run of text rather than as ``depth`` bytes each.
"""

from dataclasses import dataclass

import numpy as np

from advertmart.llm import arrays


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows that share an anchor.

    Run ``i`` has ``counts[i]`` windows, starting at offset ``starts[i]`` of text ``owners[i]``.
    ``numbers[i]`` is its index within that text. The anchor's first occurrence is at the same text
    offset for every window in a run, so those windows are all distinct.
    """

    owners: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def find(cls, data: np.ndarray, offsets: np.ndarray, depth: int) -> "Runs":
        """Split texts into runs. Each text must be at least ``depth`` bytes long."""
        anchor_bytes = 1 << max(depth // 3, 1).bit_length() - 1
        hashes = _hash_substrings(data, anchor_bytes)
        anchors = _sliding_minimum(hashes, depth - anchor_bytes + 1)
        ends = offsets[1:] - depth + 1
        is_run_start = arrays.run_start_mask(anchors)
        is_run_start[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
        is_run_start[offsets[:-1]] = is_run_start[ends[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        counts = np.diff(starts, append=len(anchors))
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < ends[text_indices]
        text_indices = text_indices[in_bounds]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        run_indices = arrays.concat_ranges(0, np.bincount(text_indices))
        anchors = anchors[starts].view(np.int64)
        return cls(
            text_indices, run_indices, starts - offsets[text_indices], counts, anchors
        )

    def __getitem__(self, index: np.ndarray | slice) -> "Runs":
        return Runs(*(column[index] for column in vars(self).values()))


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group each bucket's suffixes by their first ``depth`` bytes using an MSD radix sort.

    A digit is eight bytes. Each pass reorders only the groups whose digits differ, then drops
    singleton groups. Returns the remaining suffixes, which are exactly the repeated windows, and a
    mask of group starts. The sort is stable.
    """
    order = np.argsort(buckets, kind="stable")
    suffixes = suffixes[order]
    is_group_start = arrays.run_start_mask(buckets[order])
    digit_at = arrays.uint64_windows(data)
    for byte_offset in range(0, depth, 8):
        digits = digit_at[suffixes + byte_offset] >> 8 * max(byte_offset + 8 - depth, 0)
        group_ids = is_group_start.cumsum() - 1
        needs_sort = np.zeros(len(suffixes), bool)
        needs_sort[group_ids[arrays.run_start_mask(digits) & ~is_group_start]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        order = to_sort[np.lexsort((digits[to_sort], group_ids[to_sort]))]
        suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]
        is_group_start |= arrays.run_start_mask(digits)
        has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return suffixes, is_group_start


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes (a power of two) by combining its halves' hashes."""
    span = min(width, 8)
    hashes = arrays.mix64(arrays.uint64_windows(data) >> 64 - 8 * span)
    while span < width:
        hashes = (
            hashes[:-span] * (arrays.GOLDEN_GAMMA + np.uint64(2 * span)) + hashes[span:]
        )
        span *= 2
    return hashes[: len(data) - width + 1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while step := min(span, width - span):
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
