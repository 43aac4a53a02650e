"""HyperMinHash sketches (Yu and Weber, 2017).

A set's hashes are partitioned into buckets. A 16-bit *register* stores each bucket's minimum hash
in floating-point form: 6 bits for the leading-zero count and 10 for the bits after the leading one.
The register of an empty bucket is 0. Batch functions take a matrix with one sketch per row.
"""

from collections.abc import Sequence

import numpy as np

from citeloom.llm.hashing import hash_ngrams, mix_bits

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_REGISTER = np.dtype("<u2")
_FRACTION_BITS = 53
_BUCKETS = np.arange(N_BUCKETS, dtype=np.uint64)
# Maximum LSH false negative rate: the fraction of pairs at the threshold that share no band.
_MISS_RATE = 1e-5
# Densification order: each bucket has a fixed random ranking of all buckets, with itself first.
_DONOR_RANKS = np.where(
    np.eye(N_BUCKETS, dtype=bool),
    0,
    mix_bits(_BUCKETS[:, None] << 32 | _BUCKETS) % 0xFFFE + 1,
).astype(np.uint16)


def sketch(hashes: np.ndarray) -> bytes:
    """Sketch a set of 64-bit hashes and return the serialized registers."""
    min_hashes = np.full(N_BUCKETS, 1 << _FRACTION_BITS, np.uint64)
    fractions = hashes & np.uint64((1 << _FRACTION_BITS) - 1) | 1
    np.minimum.at(min_hashes, (hashes >> (64 - BUCKET_BITS)).view(np.int64), fractions)
    significand, exponent = np.frexp(min_hashes)
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        ((_FRACTION_BITS + 1 - exponent) << MANTISSA_BITS | mantissa)
        .astype(_REGISTER)
        .tobytes()
    )


def as_matrix(sketches: Sequence[bytes]) -> np.ndarray:
    """Deserialize sketches into a matrix with one row of registers per sketch."""
    return np.frombuffer(b"".join(sketches), _REGISTER).reshape(-1, N_BUCKETS)


def band_width(threshold: float) -> int:
    """Return the largest band width that meets ``_MISS_RATE`` at the threshold, or 1 if none do."""
    widths = range(1, N_BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (N_BUCKETS // width) < _MISS_RATE
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of a single non-empty sketch.

    Empty buckets are filled from other buckets by densification (Shrivastava, 2017). Otherwise all
    short texts would collide on their empty bands.
    """
    donors = (_DONOR_RANKS | (registers == 0) * np.uint16(0xFFFF)).argmin(axis=1)
    register_hashes = mix_bits(
        _BUCKETS << 32 | donors.view(np.uint64) << 16 | registers[donors]
    )
    return hash_ngrams(register_hashes, width)[::width].view(np.int64)


def cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate each set's cardinality from its leading-zero counts, as in HyperLogLog."""
    bias = 0.7213 / (1 + 1.079 / N_BUCKETS)
    weights = np.ldexp(1.0, -(registers >> MANTISSA_BITS).astype(np.int32))
    raw_estimate = bias * N_BUCKETS**2 / weights.sum(axis=1)
    n_empty = (registers == 0).sum(axis=1)
    linear_estimate = N_BUCKETS * np.log(N_BUCKETS / np.maximum(n_empty, 1))
    return np.where(
        (raw_estimate < 2.5 * N_BUCKETS) & (n_empty > 0), linear_estimate, raw_estimate
    )


def expected_collisions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate how many registers would match by chance for disjoint sets of these sizes."""

    def leading_zero_probs(registers: np.ndarray) -> np.ndarray:
        bounds = 2.0 ** -np.arange(_FRACTION_BITS + 1)
        return np.diff(np.exp(-np.outer(cardinality(registers) / N_BUCKETS, bounds)))

    same_zero_count_prob = (leading_zero_probs(left) * leading_zero_probs(right)).sum(
        axis=1
    )
    return N_BUCKETS * same_zero_count_prob / (1 << MANTISSA_BITS)


def _count_nonempty_registers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(np.count_nonzero(left | right, axis=-1), 1)


def _count_matching_registers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.count_nonzero((left == right) & (left != 0), axis=-1)


def jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of rows, corrected for chance collisions."""
    matches = _count_matching_registers(left, right) - expected_collisions(left, right)
    return np.maximum(matches, 0) / _count_nonempty_registers(left, right)


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the indices of pairs estimated at most five standard errors below the threshold.

    Either side can be a single sketch, which is then compared with every row of the other.
    """
    left, right = np.broadcast_arrays(left, right)
    n_nonempty = _count_nonempty_registers(left, right)
    lower_bound = (
        threshold
        - 5 * np.sqrt(threshold * (1 - threshold) / n_nonempty)
        - 1 / n_nonempty
    )
    candidates = np.flatnonzero(
        _count_matching_registers(left, right) >= lower_bound * n_nonempty
    )
    if not len(candidates):
        return candidates
    return candidates[
        jaccard(left[candidates], right[candidates]) >= lower_bound[candidates]
    ]
