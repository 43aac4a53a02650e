"""Test PII detection: pattern matching, network gradients, decoding and held-out accuracy.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import ipaddress
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from citeloom.llm.pii import decoding, network
from citeloom.llm.pii.detection import find_personal_data, redact, train_tagger
from citeloom.llm.pii.examples import bootstrap_examples
from citeloom.llm.pii.patterns import KINDS, match_patterns
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text

NUMBERS = ["255.", "0256.", "1.2.3", "4111 1111 1111 1111", "+1 555 0100"]
FRAGMENTS = [*"a_@.-+ ()19٣", "b.c", *NUMBERS]


def is_ip(match):
    try:
        return bool(
            ipaddress.ip_address(
                ".".join(str(int(octet)) for octet in match.split("."))
            )
        )
    except ValueError:
        return False


def is_card(match):
    digits = re.sub("[^0-9]", "", match)[::-1]
    luhn_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    (r"[0-9]([ -]?[0-9])+", is_card),
    (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= sum(map(str.isdigit, match)) <= 15,
    ),
]


@pytest.fixture(scope="module")
def tagger(spark):
    corpus_df = documents(
        spark,
        [(n, generate_text(n, 30, "aa" if n % 2 else "bb")) for n in range(2_000)],
    )
    return train_tagger(bootstrap_examples(corpus_df))


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    expected = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    assert match_patterns(text) == [
        (KINDS[kind_index], start, end) for start, kind_index, end in expected
    ]


def test_adversarial_inputs_run_in_linear_time():
    for fragment in ("a", "1", "a@", "+1", "@a."):
        match_patterns(fragment * 200_000)
    assert match_patterns("a@b.c_d@e.f") == [("email", 0, 5), ("email", 5, 11)]
    assert match_patterns("0" * 9_000 + ".1.2.3") == [("ip", 0, 9_006)]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    tagger = network.Tagger(
        *[param.astype(float) for param in network.init_tagger(rng)]
    )
    batch = rng.integers(129, size=(9, 3)), rng.integers(network.N_TAGS, size=(9, 3))
    for name, gradient in tagger.loss_and_gradient(*batch)[1]._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            tagger._replace(**{name: getattr(tagger, name) + delta}).loss_and_gradient(
                *batch
            )[0]
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == approx((gradient * step).sum(), rel=1e-5)


def test_windowed_decoding_matches_full_text_viterbi():
    rng = np.random.default_rng(2)
    emission_scores = rng.normal(0, 1, (129, network.N_TAGS)).astype(np.float32)
    emission_scores[network.SEPARATOR_SYMBOL], emission_scores[:, network.OUTSIDE] = (
        -50,
        0,
    )

    class StatelessTagger:
        transitions = (rng.uniform(5, 30, (6, 6)) * (np.eye(6) - 1)).astype(np.float32)

        def scores(self, symbols):
            return emission_scores[symbols].transpose(0, 2, 1)

    texts = [
        "".join(map(chr, rng.integers(33, 127, length)))
        for length in (3_000, 0, 512, 70)
    ]
    for text, spans in zip(
        texts, decoding.tag_texts(StatelessTagger(), texts, caution=0)
    ):
        best_scores, paths = np.where(np.arange(6), -np.inf, 0), [()] * 6
        for symbol in network.encode_symbols(text + "\n"):
            candidate_scores = best_scores[:, None] + StatelessTagger.transitions
            best_scores = candidate_scores.max(axis=0) + emission_scores[symbol]
            paths = [
                (*paths[prev_tag], tag)
                for tag, prev_tag in enumerate(candidate_scores.argmax(axis=0))
            ]
        tags = np.zeros(len(text), int)
        for kind, start, end in spans:
            tags[start:end] = KINDS.index(kind) + 1
        assert tuple(tags) == paths[network.OUTSIDE][:-1]


def test_detects_held_out_spans_with_no_false_positives_on_clean_text(spark, tagger):
    corpus_df = documents(
        spark, [(n, generate_text(f"new {n}", 30)) for n in range(500)]
    )
    texts, labels = zip(*bootstrap_examples(corpus_df, 500, seed=1).collect())
    predictions = decoding.tag_texts(tagger, texts, caution=1)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predictions, labels)
    )
    assert true_positives >= 0.9 * sum(
        map(len, labels)
    ) and true_positives >= 0.9 * sum(map(len, predictions))
    assert decoding.tag_texts(tagger, [generate_text("clean", 50_000)], caution=1) == [
        []
    ]


def test_detects_full_span_across_window_boundary(tagger):
    email = "karimo [at] lune [dot] com"
    filler = generate_text("filler", 200)
    starts = range(decoding.CORE_LENGTH - len(email) - 2, decoding.CORE_LENGTH + 3)
    texts = [f"{filler[1 - start :]} {email} {filler}" for start in starts]
    expected = [[("email", start, start + len(email))] for start in starts]
    assert decoding.tag_texts(tagger, texts, caution=1) == expected


def test_combines_and_redacts_pattern_and_tagger_spans(spark, tagger):
    text = (
        "😀 tari 10.0.0.1@mail.test mo (202) 555-0143 ka password=0f3a9c11be7d204c55 lu"
    )
    invalid_luhn_text = "rika 4111111111111112 sipo"
    result_df = find_personal_data(
        documents(spark, [(0, text), (1, invalid_luhn_text), *EDGE_CASE_ROWS]), tagger
    )
    row = result_df.filter("doc_id = 0").first()
    assert row.pattern_spans == [("email", 7, 25), ("ip", 7, 15)]
    assert row.spans == [*row.pattern_spans, ("phone", 29, 43), ("secret", 56, 74)]
    redacted = {row.text for row in redact(result_df).collect()}
    unchanged = {invalid_luhn_text, *[row[1] for row in EDGE_CASE_ROWS]}
    assert redacted == {
        "😀 tari [EMAIL] mo [PHONE] ka password=[SECRET] lu",
        *unchanged,
    }
