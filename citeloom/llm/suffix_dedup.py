"""Remove long duplicated byte strings using a distributed sparse suffix array.

A full suffix array would shuffle one window per byte. Instead, windows that winnow to the same
anchor share one row, holding the suffix at the anchor and the preceding bytes. Suffixes with a
unique prefix cannot match and are filtered out. The rest are sample-sorted:

1. Sampled splitters range-partition the suffixes into buckets of bounded size.
2. Each bucket is sorted with multikey quicksort, both by suffix and by the preceding bytes. A
   window is a duplicate if its suffix has a long enough match with another in both directions.
3. Suffixes with the same prefix may span a partition boundary, so the first and last prefix groups
   of each bucket are deduplicated and sorted again with those of the other buckets, using a longer
   prefix. This also splits up skewed groups where a single passage fills many buckets.

The result is exact: removal is decided by byte comparison alone.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import (
    KeyedDocuments,
    checkpoint_rows,
    temporary_checkpoint,
    utf8_bytes,
)
from citeloom.llm.hashing import hash_strings
from citeloom.llm.suffix_sort import SortedStrings
from citeloom.llm.tasks import (
    Columns,
    as_columns,
    as_tuples,
    computed_columns,
    map_chunks,
    map_partitions,
)
from citeloom.llm.winnowing import (
    Runs,
    anchor_choices,
    gaps,
    collect_by_row,
    merge_spans,
    winnow,
)
from citeloom.plans.scratch import temporary_tables

_RUN_SCHEMA = "row bigint, start bigint, lead int, length int, echo bigint, seed bigint"
# ``before`` holds the bytes preceding the anchor, in reverse order.
_SUFFIX_SCHEMA = "row bigint, anchor bigint, before binary, suffix binary"
_SUFFIX_COLUMNS = "row anchor before suffix"
_SPLITTER_BYTES = 12

Suffix = tuple[int, int, bytes, bytes]


def _repeats_previous_run(
    data: bytes, runs: Runs, seed_hashes: np.ndarray
) -> np.ndarray:
    """Flag runs identical to the previous run, as in periodic text like ``abababab...``."""
    is_repeat = np.zeros(len(seed_hashes), bool)
    for run in np.flatnonzero(
        (seed_hashes[1:] == seed_hashes[:-1]) & (runs.text[1:] == runs.text[:-1])
    ):
        first, second = (data[runs.start[i] : runs.end[i]] for i in (run, run + 1))
        is_repeat[run + 1] = first == second
    return is_repeat


def _find_runs(chunk: pa.RecordBatch, window: int) -> Columns:
    """Find the runs in a chunk. ``echo`` is the extra byte count covered by consecutive repeats."""
    texts = chunk["text"].to_pylist()
    offsets = np.cumsum([0, *map(len, texts)])
    data = b"".join([*texts, bytes(8)])
    seed_bytes = window - anchor_choices(window) + 1
    key_bytes = max(size for size in (1, 2, 4, 8) if size <= seed_bytes)
    runs = winnow(
        np.ndarray(offsets[-1], f"<u{key_bytes}", data, strides=1), offsets, window
    )
    seed_hashes = hash_strings(
        [data[anchor : anchor + seed_bytes] for anchor in runs.anchor.tolist()]
    )
    first_indices = np.flatnonzero(~_repeats_previous_run(data, runs, seed_hashes))
    text_idx, anchor, start, end = (column[first_indices] for column in runs)
    return {
        "row": chunk["row"].take(text_idx),
        "start": start - offsets[text_idx],
        "lead": anchor - start,
        "length": end - start,
        "echo": runs.end[np.roll(first_indices, -1) - 1] - end,
        "seed": seed_hashes[first_indices].view(np.int64),
    }


def _extract_suffixes(chunk: pa.RecordBatch) -> Columns:
    suffixes = []
    for row_id, text, runs in as_tuples(chunk, "row text runs"):
        for start, anchor_offset, length in map(dict.values, runs):
            anchor = start + anchor_offset
            suffixes.append(
                (
                    row_id,
                    anchor,
                    text[start:anchor][::-1],
                    text[anchor : start + length],
                )
            )
    return as_columns(_SUFFIX_COLUMNS, suffixes)


@dataclass(frozen=True)
class _BucketSort:
    """A bucket sort pass for windows starting fewer than ``choices`` bytes before their anchor."""

    window: int
    choices: int
    has_boundaries: bool

    def _reaches(self, backward: SortedStrings, forward: SortedStrings) -> np.ndarray:
        """Return how far each suffix's duplicate windows extend before and after its anchor."""
        max_before = backward.longest_matches()
        max_after = forward.longest_matches()
        extents = np.zeros((2, len(max_after)), np.int64)
        for n_before in range(self.choices):
            n_after = self.window - n_before
            candidates = np.flatnonzero(
                (max_before >= n_before) & (max_after >= n_after)
            )
            window_keys = (
                forward.classes(n_after)[candidates] << 32
                | backward.classes(n_before)[candidates]
            )
            duplicates = candidates[pd.Index(window_keys).duplicated(keep=False)]
            extents[0, duplicates] = n_before
            extents[1, duplicates] = np.maximum(extents[1, duplicates], n_after)
        return extents

    def _halves(
        self, row_id: int, anchor: int, before: bytes, suffix: bytes
    ) -> Iterator[Suffix]:
        """Split a suffix's windows into two halves, each with a longer shared seed."""
        half = max(self.choices // 2, 1)
        if len(suffix) > self.window - half:
            yield row_id, anchor, before[: half - 1], suffix
        if len(before) >= half:
            yield row_id, anchor - half, before[half:], (before[:half][::-1] + suffix)[
                : self.window
            ]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield a bucket's duplicate spans, followed by its boundary suffixes."""
        rows = [
            row
            for batch in batches
            for row in as_tuples(batch, f"{_SUFFIX_COLUMNS} group")
        ]
        if not rows:
            return
        row_ids, anchors, left_contexts, suffixes, groups = zip(*rows)
        extents = self._reaches(
            SortedStrings.of(left_contexts), SortedStrings.of(suffixes)
        ).tolist()
        results = [
            (row_id, None, None, None, anchor - n_before, anchor + n_after)
            for row_id, anchor, n_before, n_after in zip(row_ids, anchors, *extents)
            if n_after
        ]
        boundary_groups = {min(groups), max(groups)} if self.has_boundaries else set()
        deduplicated = {row[2:]: row[:-1] for row in rows if row[-1] in boundary_groups}
        results += [
            (*half, None, None)
            for row in deduplicated.values()
            for half in self._halves(*row)
        ]
        yield as_columns(f"{_SUFFIX_COLUMNS} start end", results)


def _range_partition_suffixes(
    suffixes: DataFrame, seed_bytes: int, n_buckets: int
) -> DataFrame:
    """Range-partition suffixes by ``group``, a key shared by suffixes with the same seed.

    To keep splitters small, the key holds only a short prefix of the seed followed by a checksum.
    """
    seed = F.substring("suffix", 1, seed_bytes)
    group_key = F.concat(
        F.substring(seed, 1, _SPLITTER_BYTES), F.unhex(F.hex(F.crc32(seed)))
    )
    keyed_suffixes = suffixes.select(*_SUFFIX_COLUMNS.split(), group_key.alias("group"))
    if n_buckets == 1:
        return keyed_suffixes.coalesce(1)
    return keyed_suffixes.repartitionByRange(
        n_buckets, "group", F.hash("row", "anchor")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(row, start, end)`` spans that together cover all duplicate windows."""
    runs = temporary_checkpoint(
        map_chunks(texts, partial(_find_runs, window=window), _RUN_SCHEMA)
    )
    repeat_end = F.col("start") + F.col("length") + F.col("echo")
    yield runs.where(F.col("echo") > 0).select("row", "start", repeat_end.alias("end"))

    duplicate_seeds = temporary_checkpoint(
        runs.groupBy("seed").count().where(F.col("count") > 1).select("seed")
    )
    candidate_runs = collect_by_row(
        runs.join(duplicate_seeds, "seed"), "runs", "start", "lead", "length"
    )
    suffixes = map_chunks(
        texts.join(candidate_runs, "row"), _extract_suffixes, _SUFFIX_SCHEMA
    )
    checkpoint = checkpoint_rows(suffixes, n_open=F.count("suffix")).temporary()
    n_choices = anchor_choices(window)
    while n_buckets := math.ceil(checkpoint.figures["n_open"] / bucket_size):
        suffixes = checkpoint.rows.where(F.col("suffix").isNotNull())
        buckets = _range_partition_suffixes(suffixes, window - n_choices + 1, n_buckets)
        sort_bucket = _BucketSort(window, n_choices, has_boundaries=n_buckets > 1)
        results = map_partitions(
            buckets, sort_bucket, f"{_SUFFIX_SCHEMA}, start bigint, end bigint"
        )
        checkpoint = checkpoint_rows(results, n_open=F.count("suffix")).temporary()
        yield checkpoint.rows.where(F.col("start").isNotNull()).select(
            "row", "start", "end"
        )
        n_choices = max(n_choices // 2, 1)


def _remove_spans(text: bytes, removed: list[dict[str, int]]) -> tuple[bytes]:
    return (b"".join(text[gap] for gap in gaps(removed)),)


def remove_repeated_bytes(
    documents: DataFrame, min_bytes: int = 400, bucket_size: int = 25_000
) -> DataFrame:
    """Add ``removed`` (maximal duplicate spans in the UTF-8 text) and the remaining ``kept_bytes``.

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs elsewhere, in
    the same document or another, including overlapping matches. Every occurrence is removed, so
    duplicate rows lose all their text unless it is shorter than ``min_bytes``. Matches never cross
    document boundaries, and null text yields no bytes. The output is binary because a span boundary
    may fall inside a multi-byte character.

    ``bucket_size`` is the number of suffixes sorted per task; it does not affect the result.
    """
    if bucket_size < 4:
        raise ValueError("a bucket must hold at least four suffixes")
    keyed_docs = KeyedDocuments.of(documents)
    with temporary_tables():
        span_dfs = _find_repeated_spans(
            keyed_docs.texts().drop("doc_id"), min_bytes, bucket_size
        )
        spans = checkpoint_rows(merge_spans(reduce(DataFrame.union, span_dfs)))
    annotated = keyed_docs.annotated(spans).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    output_cols = computed_columns(
        partial(map, _remove_spans), "kept_bytes binary", utf8_bytes(), F.col("removed")
    )
    return annotated.withColumns(output_cols)
