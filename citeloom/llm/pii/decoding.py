"""Tag texts of any length using overlapping windows.

Each text is split into non-overlapping *cores*, which the network scores with a context margin on
both sides. Windows are first decoded independently. Those with findings are then merged with their
neighbours into segments: each position takes its scores from the window whose core contains it,
and Viterbi decoding runs over the whole segment. Findings are therefore never split at window
boundaries.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from citeloom.llm.pii.network import (
    SEPARATOR_SYMBOL,
    N_TAGS,
    OUTSIDE,
    Tagger,
    encode_symbols,
)
from citeloom.llm.pii.patterns import KINDS, Finding

CORE_LENGTH = 256
CONTEXT_MARGIN = 24

_WINDOWS_PER_BATCH = 1024
# Row n holds the initial log scores of a path constrained to start in tag n.
_LOG_IDENTITY = np.where(np.eye(N_TAGS), 0, -np.inf).astype(np.float32)


def _build_windows(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols, text index and core start offset of each window."""
    windows = []
    for text in texts:
        padded = np.full(
            (len(text) // CORE_LENGTH + 1) * CORE_LENGTH + 2 * CONTEXT_MARGIN,
            SEPARATOR_SYMBOL,
            np.uint8,
        )
        padded[CONTEXT_MARGIN : CONTEXT_MARGIN + len(text)] = encode_symbols(text)
        windows.append(
            sliding_window_view(padded, CORE_LENGTH + 2 * CONTEXT_MARGIN)[::CORE_LENGTH]
        )
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_windows) for text_windows in windows]
    )
    starts = (
        np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    ) * CORE_LENGTH
    return np.concatenate(windows), text_indices, starts


def _score_windows(tagger: Tagger, windows: np.ndarray) -> Iterator[np.ndarray]:
    for batch in np.array_split(windows, math.ceil(len(windows) / _WINDOWS_PER_BATCH)):
        yield tagger.scores(np.ascontiguousarray(batch.T))


def _viterbi_step(
    best: np.ndarray, scores: np.ndarray, moves: np.ndarray
) -> np.ndarray:
    """Advance the best path scores, shaped (..., tag, window), by one Viterbi step."""
    return (best[..., None, :] + moves[:, :, None]).max(axis=-3) + scores


def _has_findings(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Return a mask of the windows where some path outscores the all-``OUTSIDE`` path."""
    best = reduce(
        partial(_viterbi_step, moves=moves), scores, _LOG_IDENTITY[OUTSIDE, :, None]
    )
    return best.max(axis=0) > 0


def _decode_boundary_tags(core_transitions: np.ndarray) -> list[int]:
    """Return the tags at the core boundaries on the best path through a segment.

    ``core_transitions`` holds each core's best score for every (preceding tag, last tag) pair.
    """
    best = _LOG_IDENTITY[OUTSIDE].astype(float)
    backpointers = []
    for transition in core_transitions:
        path_scores = best[:, None] + transition
        best = path_scores.max(axis=0)
        backpointers.append(path_scores.argmax(axis=0))
    reversed_tags = accumulate(
        reversed(backpointers),
        lambda tag, pointers: pointers[tag],
        initial=best.argmax(),
    )
    return list(reversed_tags)[::-1]


def _best_paths(
    scores: np.ndarray,
    moves: np.ndarray,
    preceding_tags: np.ndarray,
    last_tags: np.ndarray,
) -> np.ndarray:
    """Decode tags shaped (window, position), given each core's preceding tag and last tag."""
    best = list(
        accumulate(
            scores,
            partial(_viterbi_step, moves=moves),
            initial=_LOG_IDENTITY[:, preceding_tags],
        )
    )
    tags = [last_tags]
    for previous_scores in best[-2:0:-1]:
        tags.append((previous_scores + moves[:, tags[-1]]).argmax(axis=0))
    return np.stack(tags[::-1], axis=1, dtype=np.int8, casting="unsafe")


def _decode_segments(
    tagger: Tagger, moves: np.ndarray, windows: np.ndarray, split_indices: np.ndarray
) -> list[np.ndarray]:
    """Split the windows into segments at ``split_indices`` and return the best path for each."""
    core_scores = [
        scores[CONTEXT_MARGIN:-CONTEXT_MARGIN]
        for scores in _score_windows(tagger, windows)
    ]
    step = partial(_viterbi_step, moves=moves)
    core_transitions = np.dstack(
        [reduce(step, scores, _LOG_IDENTITY[:, :, None]) for scores in core_scores]
    )
    boundary_tags = [
        _decode_boundary_tags(segment)
        for segment in np.split(core_transitions.transpose(2, 0, 1), split_indices)
    ]
    endpoint_tags = np.concatenate(
        [[tags[:-1], tags[1:]] for tags in boundary_tags], axis=1
    )
    batches = zip(core_scores, np.array_split(endpoint_tags, len(core_scores), axis=1))
    paths = np.concatenate(
        [_best_paths(scores, moves, *endpoints) for scores, endpoints in batches]
    )
    return [segment.ravel() for segment in np.split(paths, split_indices)]


def tag_texts(
    tagger: Tagger, texts: Sequence[str], caution: float
) -> list[list[Finding]]:
    """Return the findings in each text that raise the log odds by more than ``caution``."""
    moves = tagger.transitions - tagger.transitions[OUTSIDE, OUTSIDE]
    moves[:, 1:] -= caution * (1 - np.eye(N_TAGS))[:, 1:]
    windows, text_indices, starts = _build_windows(texts)
    has_finding = np.concatenate(
        [_has_findings(scores, moves) for scores in _score_windows(tagger, windows)]
    )
    is_same_text = text_indices[1:] == text_indices[:-1]
    is_candidate = has_finding.copy()
    is_candidate[1:] |= has_finding[:-1] & is_same_text
    is_candidate[:-1] |= has_finding[1:] & is_same_text
    findings = [[] for _ in texts]
    if not len(candidates := np.flatnonzero(is_candidate)):
        return findings
    split_indices = (
        np.flatnonzero(
            (np.diff(candidates) > 1) | (np.diff(text_indices[candidates]) > 0)
        )
        + 1
    )
    for first_window, tags in zip(
        candidates[[0, *split_indices]],
        _decode_segments(tagger, moves, windows[candidates], split_indices),
    ):
        text_index, offset = text_indices[first_window], int(starts[first_window])
        tags = tags[: len(texts[text_index]) - offset]
        bounds = np.flatnonzero(np.diff(tags, prepend=OUTSIDE, append=OUTSIDE)).tolist()
        findings[text_index] += [
            Finding(KINDS[tags[start] - 1], offset + start, offset + end)
            for start, end in zip(bounds, bounds[1:])
            if tags[start] != OUTSIDE
        ]
    return findings
