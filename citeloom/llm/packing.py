"""Shortest-pack-first histogram packing (Krell et al., 2021).

Packing runs on the length histogram, so the plan size is bounded by the sequence length rather
than the corpus size. A *pattern* is a range of sequences with the same piece lengths in the same
order. Pieces are ranked by descending length and assigned to the pattern slots for their length.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import temporary_checkpoint, unique_column_name
from citeloom.llm.tokens import ID_BYTES
from citeloom.plans.ranking import with_row_number


class Placement(NamedTuple):
    """Assigns ``count`` equal-length pieces to ``count`` consecutive sequences at one offset."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


class _Pattern(NamedTuple):
    filled: int
    first_sequence: int
    count: int


def plan_packing(histogram: Mapping[int, int], max_length: int) -> Iterator[Placement]:
    """Yield placements by descending length, always choosing the least-filled pattern.

    New sequences are created only when no pattern has room, and only as many as that length needs.
    """
    patterns: list[_Pattern] = []
    n_sequences = rank = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].filled + length <= max_length:
                filled, first_sequence, available = heapq.heappop(patterns)
            else:
                filled = 0
                first_sequence = n_sequences
                available = math.ceil(remaining / (max_length // length))
                n_sequences += available
            count = min(available, remaining)
            yield Placement(length, rank, count, first_sequence, filled)
            heapq.heappush(patterns, _Pattern(filled + length, first_sequence, count))
            if count < available:
                heapq.heappush(
                    patterns,
                    _Pattern(filled, first_sequence + count, available - count),
                )
            rank, remaining = rank + count, remaining - count


def _assign_placements(ranked: DataFrame, max_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces whose ``rank`` follows descending ``length``.

    Uses a binned range join on rank, with about as many blocks as placements. Each piece is thus
    compared with two placements on average, however many pieces and placements share its length.
    """
    histogram = dict(ranked.groupBy("length").count().take(max_length + 1))
    if not all(
        length is not None and 1 <= length <= max_length for length in histogram
    ):
        raise ValueError(f"every piece must have a length from 1 to {max_length}")
    plan = np.fromiter(
        plan_packing(histogram, max_length), (np.int64, len(Placement._fields))
    )
    block_size = sum(histogram.values()) // max(len(plan), 1) + 1
    blocks_sql = f"sequence(first_rank div {block_size}, (first_rank + count - 1) div {block_size})"
    placements = ranked.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )
    placements = placements.drop("length").withColumn(
        "block", F.explode(F.expr(blocks_sql))
    )
    rank_offset = F.col("rank") - F.col("first_rank")
    return (
        ranked.withColumn("block", F.expr(f"rank div {block_size}"))
        .join(F.broadcast(placements), "block")
        .filter((rank_offset >= 0) & (rank_offset < F.col("count")))
        .withColumn("sequence_id", F.col("first_sequence") + rank_offset)
    )


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(doc_id, start, length)``.

    Sequences are numbered from 0, hold at most ``max_length`` tokens and have no gaps. Every row,
    including duplicates, gets its own slot. Pieces of equal length are placed in id order.
    """
    id_col = unique_column_name(pieces, "piece")
    with_ids = pieces.drop("sequence_id", "offset").withColumn(
        id_col, F.monotonically_increasing_id()
    )
    checkpointed = temporary_checkpoint(with_ids)
    sort_keys = [F.desc("length"), "doc_id", "start", id_col]
    ranked = with_row_number(
        checkpointed.select(id_col, "doc_id", "start", "length"),
        sort_keys,
        "rank",
        start=0,
    )
    assignments = _assign_placements(ranked, max_length).select(
        id_col, "sequence_id", "offset"
    )
    return checkpointed.join(assignments, id_col).drop(id_col)


def assemble_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, padded ``ids`` and piece ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return packed.groupBy("sequence_id").agg(
        F.rpad(concatenated_ids, max_length * ID_BYTES, padding).alias("ids"),
        pieces["length"].alias("lengths"),
    )
