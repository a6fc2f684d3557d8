"""HyperMinHash sketches of word shingles (Yu and Weber, "MinHash in LogLog space", 2020).

Each shingle is hashed into one of 256 buckets. A bucket stores its minimum hash as a 16-bit float:
six bits for the leading-zero count and ten for the mantissa. The probability that two sets have the
same minimum hash in a bucket equals their Jaccard similarity.
"""

import numpy as np
import xxhash

from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_DTYPE = np.dtype("<u2")

# Register collision probability for disjoint, equal-sized sets with no mantissa, from the paper.
_COLLISION_CONSTANT = 0.1699194871597391
_EMPTY_BUCKET = np.iinfo(np.uint64).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def tokenize_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct `width`-word shingles. A shorter, non-empty text yields one shingle."""
    words = tokenize_words(text)
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle in `extract_shingles(text, width)`."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokenize_words(text)), np.uint64
    )
    hashes = word_hashes
    for start in range(1, min(width, len(word_hashes))):
        hashes = hashes[:-1] * _GOLDEN_RATIO + word_hashes[start:]
    hashes = np.sort(_splitmix64_finalize(hashes))
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def build_sketch(hashes: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a non-empty set of shingle hashes.

    Empty buckets are densified with the minimum over all shingles under a bucket-specific hash.
    Otherwise, short texts would match on all of their shared empty buckets.
    """
    min_hashes = np.full(NUM_BUCKETS, _EMPTY_BUCKET, np.uint64)
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    np.minimum.at(min_hashes, buckets, hashes << np.uint64(BUCKET_BITS))
    empty_buckets = np.flatnonzero(min_hashes == _EMPTY_BUCKET)
    multipliers = _splitmix64_finalize(
        empty_buckets.astype(np.uint64) + _GOLDEN_RATIO
    ) | np.uint64(1)
    min_hashes[empty_buckets] = np.multiply.outer(multipliers, hashes).min(axis=1)

    fraction, bit_length = np.frexp((min_hashes | np.uint64(1)).astype(np.float64))
    leading_zeros = np.maximum(64 - bit_length, 0)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (leading_zeros << MANTISSA_BITS | mantissa).astype(REGISTER_DTYPE)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate one set's Jaccard similarity to several others, correcting for random collisions."""
    match_rate = (other_registers == registers).mean(axis=1)
    size_ratio = other_sizes / size
    collision_rate = (
        _COLLISION_CONSTANT
        / (1 << MANTISSA_BITS)
        * 4
        * size_ratio
        / (1 + size_ratio) ** 2
    )
    return (match_rate - collision_rate) / (1 - collision_rate)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
