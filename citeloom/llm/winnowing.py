"""Winnowing (Schleimer, Wilkerson and Aiken, 2003) and helpers for duplicate spans.

A *window* is a fixed number of consecutive tokens. Its *anchor* is the position with the minimum
hash among its first ``n_choices`` positions, and its *seed* is the ``window - n_choices + 1``
tokens starting there. Identical windows select the same anchor and therefore have the same seed.
Adjacent windows usually share an anchor; each such *run* is processed as one row, which keeps the
search tractable.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.hashing import GOLDEN_RATIO

_BLOCK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 32) - 1)


class Runs(NamedTuple):
    """Each run's text index, anchor and window span, with offsets into the concatenated texts."""

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


def anchor_choices(window: int) -> int:
    """Return the largest power of two that leaves at least a third of the window for the seed."""
    if window < 1:
        raise ValueError("a window needs at least one token")
    return 1 << (max(window * 2 // 3, 1).bit_length() - 1)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    counts = np.maximum(ends - starts, 0)
    return np.repeat(starts - counts.cumsum() + counts, counts) + np.arange(
        counts.sum()
    )


def _sliding_argmin(keys: np.ndarray, n_choices: int) -> np.ndarray:
    """Return the index of the first minimum hash in each sliding window of ``n_choices`` keys."""
    minima = (keys * GOLDEN_RATIO) & ~_POSITION_MASK | np.arange(
        len(keys), dtype=np.uint64
    )
    for power in range(n_choices.bit_length() - 1):
        minima = np.minimum(minima[: -(1 << power)], minima[1 << power :])
    return (minima & _POSITION_MASK).view(np.int64)


def winnow(keys: np.ndarray, offsets: np.ndarray, window: int) -> Runs:
    """Group the windows of concatenated texts, delimited by ``offsets``, into runs.

    ``keys`` holds one value per position, which must depend only on the seed starting there.
    """
    n_choices = anchor_choices(window)
    block_runs = [np.empty((3, 0), np.int64)]
    for block_start in range(0, offsets[-1], _BLOCK_SIZE):
        starts = _concat_ranges(
            np.maximum(offsets[:-1] - block_start, 0),
            np.minimum(offsets[1:] - window + 1 - block_start, _BLOCK_SIZE),
        )
        anchors = _sliding_argmin(
            keys[block_start : block_start + _BLOCK_SIZE + n_choices], n_choices
        )[starts]
        first_idx = np.flatnonzero(np.diff(anchors, prepend=-1))
        last_idx = np.roll(first_idx, -1) - 1
        block_runs.append(
            np.stack([anchors[first_idx], starts[first_idx], starts[last_idx] + window])
            + block_start
        )
    anchor, start, end = np.concatenate(block_runs, axis=1)
    return Runs(np.searchsorted(offsets, start, side="right") - 1, anchor, start, end)


def collect_by_row(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    """Collect ``fields`` into one struct array per document, bounded by the document's length."""
    return df.groupBy("row").agg(F.collect_list(F.struct(*fields)).alias(output_col))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping ``(row, start, end)`` spans into a ``removed`` array per row.

    Starts and ends are sorted independently; a new span begins where a start exceeds the prior end.
    """
    starts, ends = F.col("starts"), F.col("ends")

    def is_boundary(i: Column) -> Column:
        return F.coalesce(F.get(starts, i) > F.get(ends, i - 1), F.lit(True))

    merged = F.arrays_zip(
        F.filter(starts, lambda _, i: is_boundary(i)),
        F.filter(ends, lambda _, i: is_boundary(i + 1)),
    )
    bounds = [
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    ]
    removed = merged.cast("array<struct<start: bigint, end: bigint>>").alias("removed")
    return spans.groupBy("row").agg(*bounds).select("row", removed)


def gaps(spans: Iterable[Mapping[str, int]]) -> list[slice]:
    """Return the slices before, between and after the given merged spans."""
    bounds = [0, *(bound for span in spans for bound in span.values()), None]
    return [slice(start, end) for start, end in zip(bounds[::2], bounds[1::2])]
