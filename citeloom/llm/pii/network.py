"""A character-level bidirectional LSTM with CRF transitions (Lample et al., 2016) in NumPy.

Tag 0 is *outside*, and tag ``n`` is the n-th entry of ``KINDS``. Arrays use the last axis as the
batch dimension, and both directions are computed together, so each time step is one matrix
product and a few passes over contiguous memory. The network is small enough to run on a full crawl.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from citeloom.llm.pii.patterns import KINDS, Finding

OUTSIDE = 0
N_TAGS = len(KINDS) + 1
# Padding symbol placed before and after each text.
SEPARATOR_SYMBOL = ord("\n")

_N_SYMBOLS = 129
_CHARACTER_CLASSES = (
    string.digits,
    f"{string.ascii_lowercase}é",
    string.ascii_uppercase,
    " \t\r\n",
)
_EMBEDDING_SIZE = 8
_HIDDEN_SIZE = 10
# Short windows train quickly; long ones prevent cell state drift on long texts without PII.
_TRAINING_WINDOWS = (96, 96, 320)
_WINDOWS_PER_STEP = 32
_LEARNING_RATE = 0.03


def encode_symbols(text: str) -> np.ndarray:
    """Encode each code point as its ASCII code, or as 128 if it is not ASCII."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.minimum(code_points, _N_SYMBOLS - 1).astype(np.uint8)


class _LstmStep(NamedTuple):
    """Activations for one time step. ``gates`` is ordered input, forget, output, candidate."""

    inputs: np.ndarray
    gates: np.ndarray
    previous_cell: np.ndarray
    squashed_cell: np.ndarray
    hidden: np.ndarray


class Tagger(NamedTuple):
    """BiLSTM-CRF weights. ``recurrence`` and ``output`` have one matrix per direction."""

    embedding: np.ndarray
    recurrence: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    def _steps(self, symbols: np.ndarray) -> Iterator[_LstmStep]:
        n_windows = symbols.shape[1]
        embedded = self.embedding.take(symbols, axis=1)
        hidden = cell = np.zeros((2, _HIDDEN_SIZE, n_windows), self.embedding.dtype)
        for t in range(len(symbols)):
            inputs = np.empty((2, self.recurrence.shape[2], n_windows), hidden.dtype)
            inputs[0, :_EMBEDDING_SIZE] = embedded[:, t]
            inputs[1, :_EMBEDDING_SIZE] = embedded[:, -1 - t]
            inputs[:, _EMBEDDING_SIZE:-1] = hidden
            inputs[:, -1] = 1
            gates = (self.recurrence @ inputs).reshape(2, 4, _HIDDEN_SIZE, n_windows)
            # (tanh + 1) / 2 is a sigmoid, so one tanh call activates the gates and the candidate.
            np.tanh(gates, out=gates)
            gates[:, :3] += 1
            gates[:, :3] *= 0.5
            previous_cell, cell = cell, gates[:, 1] * cell
            cell += gates[:, 0] * gates[:, 3]
            tanh_cell = np.tanh(cell)
            hidden = gates[:, 2] * tanh_cell
            yield _LstmStep(inputs, gates, previous_cell, tanh_cell, hidden)

    def _tag_scores(
        self, steps: Iterable[_LstmStep], shape: tuple[int, ...]
    ) -> np.ndarray:
        scores = np.zeros((shape[0], N_TAGS, shape[1]), self.output.dtype)
        for t, step in enumerate(steps):
            forward_scores, backward_scores = self.output @ step.hidden
            scores[t, 1:] += forward_scores
            scores[-1 - t, 1:] += backward_scores
        return scores

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Compute emission scores (position, tag, window) from symbols (position, window).

        The ``OUTSIDE`` tag always scores 0.
        """
        return self._tag_scores(self._steps(symbols), symbols.shape)

    def loss_and_gradient(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, "Tagger"]:
        """Return the negative log likelihood of the tags and its gradient for each weight."""
        steps = list(self._steps(symbols))
        scores = self._tag_scores(steps, symbols.shape)
        loss, grad_scores, grad_transitions = _crf_loss(scores, self.transitions, tags)
        grad_scores = np.stack([grad_scores[:, 1:], grad_scores[::-1, 1:]], axis=1)
        grad_gates, grad_inputs = self._backpropagate(
            steps, self.output.mT @ grad_scores
        )
        grad_embedded = (
            grad_inputs[:, 0, :_EMBEDDING_SIZE] + grad_inputs[::-1, 1, :_EMBEDDING_SIZE]
        )
        grad_embedding = [
            np.bincount(
                symbols.ravel(), grad_embedded[:, dimension].ravel(), _N_SYMBOLS
            )
            for dimension in range(_EMBEDDING_SIZE)
        ]
        return loss, Tagger(
            np.stack(grad_embedding),
            (grad_gates @ np.stack([step.inputs for step in steps]).mT).sum(axis=0),
            (grad_scores @ np.stack([step.hidden for step in steps]).mT).sum(axis=0),
            grad_transitions,
        )

    def _backpropagate(
        self, steps: list[_LstmStep], grad_outputs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the gradients for the gate pre-activations and inputs at every time step."""
        gates = np.stack([step.gates for step in steps])
        grad_gates = 2 * gates * (1 - gates)
        grad_gates[:, :, 3] = 1 - gates[:, :, 3] ** 2
        grad_gates_flat = grad_gates.reshape(len(steps), 2, 4 * _HIDDEN_SIZE, -1)
        grad_inputs = np.zeros((len(steps) + 1, *steps[0].inputs.shape), gates.dtype)
        grad_cell = 0
        for t, step in reversed(list(enumerate(steps))):
            grad_hidden = grad_outputs[t] + grad_inputs[t + 1, :, _EMBEDDING_SIZE:-1]
            grad_cell = grad_cell + grad_hidden * step.gates[:, 2] * (
                1 - step.squashed_cell**2
            )
            grad_gates[t, :, 0] *= grad_cell * step.gates[:, 3]
            grad_gates[t, :, 1] *= grad_cell * step.previous_cell
            grad_gates[t, :, 2] *= grad_hidden * step.squashed_cell
            grad_gates[t, :, 3] *= grad_cell * step.gates[:, 0]
            grad_inputs[t] = self.recurrence.mT @ grad_gates_flat[t]
            grad_cell = grad_cell * step.gates[:, 1]
        return grad_gates_flat, grad_inputs[:-1]


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using forward-backward."""
    exp_scores = np.exp(scores, dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scales = np.empty((len(scores), 1, scores.shape[2]))
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scales[t] = forward[t].sum(axis=0)
        forward[t] /= scales[t]
    exp_scores /= scales
    for t in range(len(scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])
    one_hot = (tags[:, None] == np.arange(N_TAGS)[:, None]).astype(float)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (one_hot * scores).sum()
        - (observed_counts * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected_counts - observed_counts,
    )


def init_tagger(rng: np.random.Generator) -> Tagger:
    """Initialize a tagger with random weights.

    Characters in the same class get similar embeddings, and transitions favour the current tag.
    """
    embedding = rng.normal(0, 0.7, (_EMBEDDING_SIZE, _N_SYMBOLS))
    for character_class in _CHARACTER_CLASSES:
        symbols = encode_symbols(character_class)
        embedding[:, symbols] = embedding[:, symbols[:1]] + 0.1 * embedding[:, symbols]
    n_inputs = _EMBEDDING_SIZE + _HIDDEN_SIZE + 1
    recurrence = rng.normal(0, 0.7 / np.sqrt(n_inputs), (2, 4 * _HIDDEN_SIZE, n_inputs))
    recurrence[:, _HIDDEN_SIZE : 2 * _HIDDEN_SIZE, -1] = 0.7
    output = rng.normal(0, 0.1, (2, N_TAGS - 1, _HIDDEN_SIZE))
    transitions = 4 * (np.eye(N_TAGS) - 1)
    return Tagger(
        *[
            weights.astype(np.float32)
            for weights in (embedding, recurrence, output, transitions)
        ]
    )


def _concatenate_examples(
    examples: Iterable[tuple[str, Iterable[Finding]]],
) -> np.ndarray:
    """Concatenate the symbols and tags of all examples, with padding between them."""
    padding = np.tile([[SEPARATOR_SYMBOL], [OUTSIDE]], max(_TRAINING_WINDOWS))
    parts = [padding]
    for index, (text, findings) in enumerate(examples):
        tags = np.full(len(text), OUTSIDE)
        for kind, start, end in findings:
            tags[start:end] = KINDS.index(kind) + 1
        # Usually add one newline; occasional long padding mimics the final window of a text.
        parts += [
            np.stack([encode_symbols(text), tags]),
            padding if index % 32 == 0 else padding[:, :1],
        ]
    return np.concatenate(parts, axis=1)


def fit(
    examples: Iterable[tuple[str, Iterable[Finding]]], n_steps: int, seed: int
) -> Tagger:
    """Train a tagger with Adam on random windows of fully labelled texts."""
    rng = np.random.default_rng(seed)
    training_data = _concatenate_examples(examples)
    tagger = init_tagger(rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        window = _TRAINING_WINDOWS[step % len(_TRAINING_WINDOWS)]
        starts = rng.integers(
            training_data.shape[1] - window + 1, size=_WINDOWS_PER_STEP
        )
        symbols, tags = training_data[:, np.arange(window)[:, None] + starts]
        _, gradients = tagger.loss_and_gradient(symbols, tags)
        norm = max(
            np.sqrt(sum((grad**2).sum() for grad in gradients)), _WINDOWS_PER_STEP
        )
        learning_rate = (
            _LEARNING_RATE * (1 - step / (n_steps + 1)) * np.sqrt(1 - 0.99**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            tagger, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return tagger
