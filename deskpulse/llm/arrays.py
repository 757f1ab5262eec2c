"""Vectorised steps on the numpy arrays of one task. Ragged data is a flat array plus row offsets."""

from collections.abc import Iterator

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The rows of the elements at some positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut ranges into consecutive parts of at most ``longest``: each part's range, start and length."""
    parts = -(-lengths // longest)
    whole = np.repeat(np.arange(len(starts)), parts)
    skipped = expand_ranges(0, parts) * longest
    return whole, starts[whole] + skipped, np.minimum(lengths[whole] - skipped, longest)


def iter_row_batches(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``size`` elements. A larger row is a range by itself."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(row_indices_at(offsets, offsets[first] + size)))
        yield first, last
        first = last


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each row, 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[:-1] < offsets[1:]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets that make each run of equal neighbours a row."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true values that stay within one row."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[:-1] & mask[1:]
    joined[offsets] = False
    return np.flatnonzero(mask & ~joined[:-1]), np.flatnonzero(mask & ~joined[1:]) + 1


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A mask of the positions that lie in any of the ranges, which may overlap."""
    starts, ends = np.sort(starts), np.sort(ends)
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    stretches = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(stretches)) % 2 == 1, stretches)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ngram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive symbols, built by doubling. Its high bits are the best mixed."""
    hashes, reach = symbols * np.uint64(HASH_BASE), 1
    while reach < size:
        step = min(reach, size - reach)
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_BASE, reach, 2**64)) + hashes[step:]
        )
        reach += step
    return hashes


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the edges connect it to."""
    roots = np.arange(size)
    while (apart := left != right).any():
        left, right = left[apart], right[apart]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
        left, right = roots[left], roots[right]
    return roots
