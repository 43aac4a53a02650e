"""64-bit hashes of words and word n-grams, deterministic across processes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all inputs."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per sliding window of ``length`` consecutive hashes."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    combined = hashes[:n_ngrams]
    for offset in range(1, length):
        combined = combined * GOLDEN_RATIO + hashes[offset : offset + n_ngrams]
    return mix_bits(combined)
