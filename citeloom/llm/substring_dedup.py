"""Remove passages that appear in an earlier document, using seed-and-extend matching.

Documents are joined on their winnowed seeds. To keep the join linear even for very frequent
passages, each occurrence of a seed is joined only to the first occurrence, the *source*. The match
is extended word by word in both directions and kept if it reaches the length threshold.

An occurrence that diverges from the source may still match a later one. Its unmatched windows are
reseeded with progressively longer seeds, until a seed spans a whole window. This finds every
duplicate, and comparing the actual words rules out false positives.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.columns import stack_rows
from citeloom.llm.documents import (
    KeyedDocuments,
    checkpoint_rows,
    temporary_checkpoint,
    utf8_bytes,
)
from citeloom.llm.hashing import hash_strings, hash_ngrams
from citeloom.llm.tasks import Columns, computed_columns, map_chunks
from citeloom.llm.winnowing import (
    anchor_choices,
    gaps,
    collect_by_row,
    merge_spans,
    winnow,
)
from citeloom.plans.scratch import Snapshot, temporary_tables

# A run covers ``length`` words from ``start``; ``lead`` is the anchor's word offset within it.
_RUN_SCHEMA = "row bigint, start int, lead int, length int, seed bigint"
_RUN_FIELDS = ("start", "lead", "length", "seed", "is_source")


def _find_runs(chunk: pa.RecordBatch, window: int) -> Columns:
    word_hashes = [hash_strings(text.split()) for text in chunk["text"].to_pylist()]
    offsets = np.cumsum([0, *map(len, word_hashes)])
    seeds = hash_ngrams(
        np.concatenate(word_hashes), window - anchor_choices(window) + 1
    )
    text_indices, anchor, start, end = winnow(seeds, offsets, window)
    return {
        "row": chunk["row"].take(text_indices),
        "start": start - offsets[text_indices],
        "lead": anchor - start,
        "length": end - start,
        "seed": seeds[anchor].view(np.int64),
    }


def _extract_passages(chunk: pa.RecordBatch) -> Columns:
    """Explode ``runs`` into one row per run, with its space-joined words as ``passage``."""
    runs = dict(zip(_RUN_FIELDS, chunk["runs"].flatten().flatten()))
    text_indices = np.repeat(np.arange(len(chunk)), chunk["runs"].value_lengths())
    words = [text.split() for text in chunk["text"].to_pylist()]
    spans = zip(
        text_indices.tolist(),
        *[runs[name].to_numpy().tolist() for name in ("start", "length")],
    )
    passages = [
        b" ".join(words[text_index][start : start + length])
        for text_index, start, length in spans
    ]
    ids = {name: chunk[name].take(text_indices) for name in ("row", "doc_id")}
    return {**ids, **runs, "passage": passages}


def _filter_shared_runs(runs: DataFrame) -> DataFrame:
    """Keep runs whose seed occurs in multiple documents, flagging the first as ``is_source``."""
    seeds = runs.groupBy("seed").agg(
        F.min("row").alias("first_row"),
        F.min_by("start", "row").alias("first_start"),
        F.max("row").alias("last_row"),
    )
    seeds = temporary_checkpoint(
        seeds.filter(F.col("first_row") < F.col("last_row")).drop("last_row")
    )
    is_source = (F.col("row") == F.col("first_row")) & (
        F.col("start") == F.col("first_start")
    )
    return runs.join(seeds, "seed").select(*runs.columns, is_source.alias("is_source"))


def _build_candidate_runs(texts: DataFrame, window: int) -> Snapshot:
    """Find the runs with a shared seed and extract passage text for those runs only."""
    with temporary_tables():
        runs = temporary_checkpoint(
            map_chunks(
                texts.drop("doc_id"), partial(_find_runs, window=window), _RUN_SCHEMA
            )
        )
        candidates = checkpoint_rows(
            collect_by_row(_filter_shared_runs(runs), "runs", *_RUN_FIELDS)
        )
    with temporary_tables():
        with_texts = texts.join(candidates.temporary().rows, "row")
        schema = f"{_RUN_SCHEMA}, is_source boolean, doc_id bigint, passage string"
        return checkpoint_rows(map_chunks(with_texts, _extract_passages, schema))


def _common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of the common prefix of two word arrays."""
    is_equal = F.zip_with(first, second, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _split_at_anchor(passage: Column, anchor_offset: Column) -> tuple[Column, Column]:
    """Split a run into the words before its anchor (reversed) and those from the anchor on."""
    words = F.split(passage, " ")
    return F.reverse(F.slice(words, 1, anchor_offset)), F.slice(
        words, anchor_offset + 1, F.octet_length(passage)
    )


def _extend_matches(runs: DataFrame) -> DataFrame:
    """Return each non-source run with the word span ``(left, right)`` that matches its source.

    ``passage`` is null if the run has the same words and anchor offset as its source.
    """
    source = F.struct("doc_id", "lead", "passage").alias("source")
    source_runs = runs.filter("is_source").select("seed", source)
    anchor_offset = F.col("lead")
    passage = F.col("passage")
    source_anchor_offset = F.col("source.lead")
    source_passage = F.col("source.passage")
    left_length, right_length = map(
        _common_prefix_length,
        _split_at_anchor(passage, anchor_offset),
        _split_at_anchor(source_passage, source_anchor_offset),
    )
    differs = (passage != source_passage) | (anchor_offset != source_anchor_offset)
    non_source_runs = runs.filter(~F.col("is_source"))
    return non_source_runs.join(source_runs, "seed").select(
        *["row", "doc_id", "start", "lead", "length"],
        F.when(differs, anchor_offset - left_length).otherwise(0).alias("left"),
        F.when(differs, anchor_offset + right_length)
        .otherwise(F.col("length"))
        .alias("right"),
        (~F.col("doc_id").eqNullSafe(F.col("source.doc_id"))).alias("is_later"),
        F.when(differs, passage).alias("passage"),
    )


def _reseed_runs(
    extended_runs: DataFrame, window: int, n_choices: int, iteration: int
) -> DataFrame:
    """Split runs into halves of up to ``n_choices`` windows and reseed those not fully matched."""
    anchor_offset = F.col("lead")
    last_window = F.col("length") - window
    halves = stack_rows(
        {
            "first": F.lit(0),
            "last": F.least(anchor_offset - n_choices, last_window),
            "anchor": anchor_offset - n_choices,
        },
        {
            "first": F.greatest(anchor_offset - n_choices + 1, F.lit(0)),
            "last": last_window,
            "anchor": anchor_offset,
        },
    )
    first = F.col("first")
    end = F.col("last") + window
    anchor = F.col("anchor")
    seed = F.slice("words", anchor + 1, window - n_choices + 1)
    return (
        extended_runs.filter(F.col("passage").isNotNull())
        .withColumn("words", F.split("passage", " "))
        .select("*", halves)
        .filter(
            (first <= F.col("last"))
            & ((first < F.col("left")) | (end > F.col("right")))
        )
        .select(
            "row",
            "doc_id",
            (F.col("start") + first).alias("start"),
            (anchor - first).alias("lead"),
            (end - first).alias("length"),
            F.xxhash64(F.lit(iteration), seed).alias("seed"),
            F.array_join(F.slice("words", first + 1, end - first), " ").alias(
                "passage"
            ),
        )
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> Iterator[DataFrame]:
    """Yield ``(row, start, end)`` DataFrames that together cover all previously seen windows."""
    runs = _build_candidate_runs(texts, window)
    n_choices = anchor_choices(window)
    iteration = 0
    while True:
        extended_runs = checkpoint_rows(
            _extend_matches(runs.rows), n_open=F.count("passage")
        ).temporary()
        runs.discard()
        start, end = (F.col("start") + F.col(side) for side in ("left", "right"))
        matches = extended_runs.rows.filter(F.col("is_later") & (end - start >= window))
        yield matches.select("row", start.alias("start"), end.alias("end"))
        if not extended_runs.figures["n_open"]:
            return
        n_choices = max(n_choices // 2, 1)
        iteration = iteration + 1
        with temporary_tables():
            runs = checkpoint_rows(
                _filter_shared_runs(
                    temporary_checkpoint(
                        _reseed_runs(extended_runs.rows, window, n_choices, iteration)
                    )
                )
            )


def _remove_spans(text: bytes, removed: list[dict[str, int]]) -> tuple[int, str]:
    words = text.split()
    remaining_text = b" ".join(b" ".join(words[gap]) for gap in gaps(removed))
    return len(words), remaining_text.strip().decode(errors="replace")


def remove_seen_passages(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Add ``n_words``, ``removed`` (maximal word spans) and ``kept_text`` (the remaining words).

    A word is removed if it is part of ``min_words`` consecutive words that also appear in a
    document with a smaller ``doc_id``. The first document therefore keeps the passage, and rows
    with the same id are not deduplicated against each other. Words are compared without
    normalization and joined by single spaces; null text has no words.
    """
    keyed = KeyedDocuments.of(documents)
    with temporary_tables():
        repeated_spans = reduce(
            DataFrame.union, _find_repeated_spans(keyed.texts(), min_words)
        )
        spans = checkpoint_rows(merge_spans(repeated_spans))
    annotated = keyed.annotated(spans).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    schema = "n_words bigint, kept_text string"
    output_columns = computed_columns(
        partial(map, _remove_spans), schema, utf8_bytes(), F.col("removed")
    )
    return annotated.withColumns(output_columns)
