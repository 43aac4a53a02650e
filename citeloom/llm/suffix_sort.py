"""Multikey quicksort (Bentley and Sedgewick, 1997) for the suffixes of one bucket."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

_KEY_BYTES = 8


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each range of rows is partitioned three ways around a pivot in one column. Only rows equal to
    the pivot advance to the next column, so common prefixes are never compared twice. Each step
    is vectorized across all active ranges and takes only a few array operations.
    """
    n_rows, n_columns = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < n_columns)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        positions = (starts - sizes.cumsum() + sizes)[range_ids] + np.arange(
            len(range_ids)
        )
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivot = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivot) + (values > pivot)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


@dataclass(frozen=True)
class SortedStrings:
    """The sort rank of each string, and the longest common prefix (LCP) array indexed by rank."""

    ranks: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> Self:
        """Sort a non-empty sequence of strings, zero-padding them and breaking ties by length."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        width = (lengths.max() // _KEY_BYTES + 1) * _KEY_BYTES
        padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
        order = multikey_quicksort(
            np.column_stack([padded.view(">u8"), lengths.view(np.uint64)])
        )
        padded, lengths = padded[order], lengths[order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        return cls(np.argsort(order), np.concatenate([[0], lcp]))

    def longest_matches(self) -> np.ndarray:
        """Return the length of the longest prefix each string shares with any other."""
        return np.maximum(self.shared, np.roll(self.shared, -1))[self.ranks]

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return an equivalence class id per string, based on its first ``prefix_length`` bytes."""
        return np.cumsum(self.shared < prefix_length)[self.ranks]
