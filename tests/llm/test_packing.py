"""Test sequence packing plans and the round trip of tokenized text through packed sequences."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from citeloom.llm.packing import assemble_sequences, pack_pieces, plan_packing
from citeloom.llm.queries import word_tokenizer
from citeloom.llm.tokens import tokenize_into_pieces
from tests.helpers import to_multiset, create_df
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text


def decode_token_ids(data):
    return tuple(np.frombuffer(data, "<u4").tolist())


def compute_expected_fills(lengths, max_length):
    fill_levels = []
    for length in sorted(lengths, reverse=True):
        fill_levels.sort()
        if not fill_levels or fill_levels[0] + length > max_length:
            fill_levels.insert(0, 0)
        fill_levels[0] += length
    return fill_levels


def compute_planned_fills(lengths, max_length):
    fill_levels, packed_lengths = Counter(), []
    for length, first_rank, count, first_sequence_id, offset in plan_packing(
        Counter(lengths), max_length
    ):
        assert first_rank == len(packed_lengths)
        for sequence_id in range(first_sequence_id, first_sequence_id + count):
            assert fill_levels[sequence_id] == offset
            fill_levels[sequence_id] += length
            packed_lengths.append(length)
    assert packed_lengths == sorted(lengths, reverse=True)
    assert sorted(fill_levels) == list(range(len(fill_levels)))
    return list(fill_levels.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=200))
def test_plan_packs_every_piece_without_gaps_or_overflow(lengths):
    assert all(fill_level <= 20 for fill_level in compute_planned_fills(lengths, 20))


def test_histogram_packing_is_as_efficient_as_per_piece_packing():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 512) for _ in range(3_000)]
    assert len(compute_planned_fills(lengths, 512)) <= 1.005 * len(
        compute_expected_fills(lengths, 512)
    )
    assert compute_planned_fills([100] * 50, 512) == [500] * 10
    assert len(list(plan_packing({3: 10**12, 5: 10**12}, 8))) == 2


@pytest.mark.usefixtures("without_broadcasts")
def test_token_ids_round_trip_through_packed_sequences(spark):
    rows = [*[(n, generate_text(n, n * 3)) for n in range(60)], *EDGE_CASE_ROWS]
    rows.append((60, "It's ΣΑΣ e \u0301 <|endoftext|>'ll\u2003x\x1fy 10.5%"))
    tokenizer, expected = word_tokenizer(), []
    for doc_id, text, *_ in rows:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        expected += [
            (doc_id, start, len(token_ids), token_ids[start : start + 256])
            for start in range(0, len(token_ids), 256)
        ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows).withColumnRenamed("lang", "ids"), tokenizer, 256, 2
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "0 AS offset", "'mine' AS piece"), 256
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 256, 7).collect()
    }
    actual, piece_lengths = [], defaultdict(list)
    for row in packed_df.orderBy("offset").collect():
        token_ids = decode_token_ids(sequences[row.sequence_id].ids)[
            row.offset : row.offset + row.length
        ]
        actual.append((row.doc_id, row.start, row.doc_tokens, token_ids))
        piece_lengths[row.sequence_id].append(row.length)
        assert row.piece == "mine"
    assert to_multiset(actual) == to_multiset(expected)
    for sequence_id, sequence in sequences.items():
        assert sequence.lengths == piece_lengths[sequence_id]
        assert decode_token_ids(sequence.ids)[sum(sequence.lengths) :] == (7,) * (
            256 - sum(sequence.lengths)
        )


def test_whitespace_sensitive_tokenizer_receives_full_text(spark):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "end": 70_000}, []))
    tokenizer.enable_truncation(2)
    [piece] = tokenize_into_pieces(
        documents(spark, [(1, "a  a")]), tokenizer, 8, 70_000
    ).collect()
    assert decode_token_ids(piece.ids) == (0, 1, 1, 0, 70_000)


def test_rejects_piece_longer_than_max_length(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_df(spark, "doc_id int, start int, length int", [(1, 0, 9)]), 8
        )
