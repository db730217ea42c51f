"""Word shingling and MinHash signatures."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Fibonacci hashing constant: the odd integer nearest to 2^64 / golden ratio. Its multiples are well distributed.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the distinct `width`-word shingles as sorted 64-bit hashes. A shorter text forms a single shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return np.empty(0, np.int64)
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])].view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the `shingle_set` of each text, treating nulls as empty."""
    return (
        shingle_set(text or b"", width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    )


def generate_permutations(count: int) -> np.ndarray:
    """Generate deterministic odd multipliers and offsets. Each pair defines a permutation of the 32-bit integers."""
    coefficients = [xxh3_64_intdigest(str(i)) >> 32 | 1 for i in range(2 * count)]
    return np.array(coefficients, np.uint32).reshape(2, count)


def minhash_signature(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of each permutation's minimum. The match rate of two sets estimates Jaccard similarity."""
    multipliers, offsets = permutations
    min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    values = shingles.astype(np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        permuted += offsets
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return min_hashes.astype(np.uint16)
