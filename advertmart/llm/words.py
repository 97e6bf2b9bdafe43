"""Vectorised word splitting, word hashing and n-gram hashing over batches of texts."""

from collections.abc import Container
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from advertmart.llm import arrays


def byte_class(members: Container[int]) -> bytes:
    """Build a byte membership lookup table for ``in_class``."""
    return bytes(byte in members for byte in range(256))


NOT_WHITE_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))


def in_class(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimit the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    in_word: np.ndarray

    @classmethod
    def find(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        word_bytes: bytes = NOT_WHITE_SPACE,
        cuts: np.ndarray | None = None,
    ) -> "Words":
        """Find the maximal runs of ``word_bytes`` in each text, also splitting at any ``cuts``."""
        in_word = in_class(data, word_bytes)
        boundaries = offsets if cuts is None else np.concatenate((offsets, cuts))
        starts, ends = arrays.find_true_runs(in_word, boundaries)
        return cls(data, starts, ends, np.searchsorted(starts, offsets), in_word)

    def to_arrow(self) -> pa.Array:
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        return arrays.binary_array(self.data[self.in_word], offsets)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based codes, one per distinct word."""
        return self.to_arrow().dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across batches and machines."""
        num_blocks = (self.ends - self.starts + 7) >> 3
        positions = arrays.concat_ranges(0, num_blocks) * 8 + np.repeat(
            self.starts, num_blocks
        )
        remaining = (np.repeat(self.ends, num_blocks) - positions).view(np.uint64)
        blocks = arrays.uint64_windows(self.data)[positions] >> (
            64 - 8 * np.minimum(remaining, 8)
        )
        mixed = arrays.mix64(blocks + remaining * arrays.GOLDEN_GAMMA)
        return arrays.row_sums(
            mixed.view(np.int64), arrays.lengths_to_offsets(num_blocks)
        ).view(np.uint64)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


class WindowHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word window in constant time."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        inverse = pow(int(arrays.GOLDEN_GAMMA), -1, 2**64)
        powers = np.full(len(hashes), arrays.GOLDEN_GAMMA).cumprod()
        self.sums = arrays.lengths_to_offsets((hashes * powers).view(np.int64)).view(
            np.uint64
        )
        self.inverse_powers = np.full(len(hashes), inverse, np.uint64).cumprod()

    def __call__(self, firsts: np.ndarray, widths: np.ndarray | int) -> np.ndarray:
        window_sums = self.sums[firsts + widths] - self.sums[firsts]
        return arrays.mix64(window_sums * self.inverse_powers[firsts])
