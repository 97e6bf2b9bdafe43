"""Bags (multisets) of word shingles and their BagMinHash signatures.

Based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Each unit of an
element's weight has a Poisson process of rate 1 whose points map to random signature positions,
and each position stores its minimum arrival time. Two bags therefore match at a position with
probability sum(min) / sum(max) of their weights, which is their weighted Jaccard similarity.

The unit processes are not simulated individually. They are the leaves of a hierarchy whose nodes
cover the weight intervals (0, 1], (1, 2], (2, 4], (4, 8] and so on. A node generates points at the
combined rate of its leaves, and random bits assign each point to a leaf. A weight w therefore needs
about log2(w) processes, each of which stops once it exceeds the signature's maximum value.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from advertmart.llm import arrays
from advertmart.llm.words import WindowHasher, Words, lower_ascii


@dataclass(frozen=True)
class ShingleBags:
    """Shingle hashes for a batch of texts, with ``offsets`` marking the text boundaries."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleBags":
        """Shingle each text. Fewer than ``shingle_size`` words, even zero, yield one shingle."""
        data, offsets = arrays.flatten_bytes(texts)
        words = Words.find(lower_ascii(data), offsets)
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - shingle_size + 1, 1)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        widths = np.repeat(np.minimum(lengths, shingle_size), counts)
        shingles = np.zeros(len(starts), np.uint64)
        shingles[widths > 0] = WindowHasher(words)(
            starts[widths > 0], widths[widths > 0]
        )
        return cls(shingles, arrays.lengths_to_offsets(counts))

    def signatures(self, size: int) -> np.ndarray:
        """Compute a signature matrix with one row of ``size`` values per text."""
        bag_ids, order, weights = self._grouped()
        distinct = order[arrays.lengths_to_offsets(weights)[:-1]]
        return bag_minhash(bag_ids[distinct], self.shingles[distinct], weights, size)

    def occurrences(self) -> pa.Array:
        """Encode each bag as a set with a distinct element for the n-th occurrence of a shingle.

        The intersection of two such sets corresponds to the multiset intersection of the bags.
        """
        _, order, weights = self._grouped()
        elements = self.shingles.copy()
        elements[order] += arrays.concat_ranges(0, weights).view(np.uint64)
        return arrays.list_array(elements.view(np.int64), self.offsets)

    def _grouped(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group by (bag, shingle). Return each shingle's bag id, sort indices and group sizes."""
        bag_ids = arrays.offsets_to_row_indices(self.offsets)
        keys = self.shingles + bag_ids.view(np.uint64) * arrays.GOLDEN_GAMMA
        order = np.argsort(keys)
        group_starts = np.flatnonzero(arrays.run_start_mask(keys[order]))
        return bag_ids, order, np.diff(group_starts, append=len(keys))


def bag_minhash(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Compute signatures from each element's bag id, hash and positive integer weight."""
    min_times = np.full((bag_ids.max() + 1, size), np.inf)
    n_nodes = np.frexp(weights - 1)[1] + 1
    levels = arrays.concat_ranges(0, n_nodes)
    seeds = arrays.mix64(np.repeat(elements, n_nodes) + levels.view(np.uint64))
    lower_bounds = (1 << levels) >> 1
    leaves = np.maximum(lower_bounds, 1)
    leaves_in_bag = np.repeat(weights, n_nodes) - lower_bounds
    bag_ids = np.repeat(bag_ids, n_nodes)
    last_times = np.zeros(len(seeds))

    n_drawn = 0
    while len(seeds):
        # A point depends only on its process seed and counter, so it is identical across bags.
        counters = np.arange(n_drawn + 1, n_drawn + n_drawn // 4 + 2, dtype=np.uint64)
        bits = arrays.mix64(seeds + counters[:, None] * arrays.GOLDEN_GAMMA)
        times = (
            last_times - np.log(((bits >> 32) + 0.5) / 2**32).cumsum(axis=0) / leaves
        )
        positions = ((bits & 0xFFFFFFFF) * size >> 32).view(np.int64)
        in_bag = (bits * arrays.GOLDEN_GAMMA >> 32).view(np.int64) & (
            leaves - 1
        ) < leaves_in_bag
        np.minimum.at(
            min_times.ravel(), (bag_ids * size + positions)[in_bag], times[in_bag]
        )

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        state = (seeds, bag_ids, times[-1], leaves, leaves_in_bag)
        seeds, bag_ids, last_times, leaves, leaves_in_bag = (
            column[active] for column in state
        )
        n_drawn += len(counters)
    # Round to float32 to mask CPU-dependent differences in the low bits of the logarithms.
    return min_times.astype(np.float32).view(np.uint32)


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band."""
    positions = np.arange(signatures.shape[1], dtype=np.uint64) << 32
    mixed = arrays.mix64(signatures + positions)
    return mixed.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
