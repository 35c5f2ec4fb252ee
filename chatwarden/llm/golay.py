"""Fuzzy join keys for 64-bit fingerprints, based on the (23, 12) Golay code.

Fingerprints within the given Hamming distance always share a key.

The code is perfect: every 23-bit word is within distance three of exactly one of 4,096 codewords.
A word and its one-bit neighbours decode to at most six codewords, called its *nearby* codewords.
Two words that differ in one bit therefore both have the smaller of their decoded codewords nearby.

A fingerprint is split into three segments, each with zero, one or multiple bit errors. A *layout*
defines the keys for one such combination: it uses an unchanged segment directly, replaces a segment
with one error by its nearby codewords, and omits any other segment.
"""

from functools import cache
from itertools import combinations, product

import numpy as np

from chatwarden.llm.arrays import mix64

# At distance six, every segment could have two errors, leaving none to build a key from.
MAX_DISTANCE = 5

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0xC75
_WORD_BITS, _CHECK_BITS, _NEARBY = 23, 11, 6
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_UNCHANGED, _ONE_ERROR, _LEFT_OUT = range(3)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks for the decoded codeword, then the other five nearby ones."""
    error_bits = (
        bits for count in range(4) for bits in combinations(range(_WORD_BITS), count)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_bits])
    errors = patterns[np.argsort(_syndromes(patterns))]
    bit_masks = 1 << np.arange(_WORD_BITS)
    neighbour_corrections = bit_masks ^ errors[_syndromes(errors[:, None] ^ bit_masks)]
    table = np.repeat(errors[:, None], _NEARBY, axis=1)
    for row, corrections in zip(table, neighbour_corrections.tolist(), strict=True):
        alternatives = sorted(set(corrections) - {row[0]})
        row[1 : 1 + len(alternatives)] = alternatives
    return table


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of each word's nearby codewords, with shape `[word, 6]`.

    The word's decoded codeword comes first and also pads any unused slots.
    """
    return (
        words[:, None] ^ _build_correction_table()[_syndromes(words)]
    ) >> _CHECK_BITS


def layouts(max_distance: int) -> list[tuple[int, ...]]:
    """Return the minimal set of layouts covering every distribution of `max_distance` errors."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE}")
    all_cases = product((_UNCHANGED, _ONE_ERROR, _LEFT_OUT), repeat=len(_SEGMENTS))
    cases = [case for case in all_cases if sum(case) <= max_distance]
    return [
        a for a in cases if not any(a != b and all(np.less_equal(a, b)) for b in cases)
    ]


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint indices and keys, about 50 keys each at distance 3."""
    segments = [fingerprints >> offset & (2**width - 1) for offset, width in _SEGMENTS]
    nearby = [nearby_codewords(segment) for segment in segments]
    # Only the decoded codeword and the smaller nearby codewords are needed.
    is_needed = [
        (codewords < codewords[:, :1]) | (np.arange(_NEARBY) == 0)
        for codewords in nearby
    ]
    all_indices, all_keys = [], []
    for layout_id, layout in enumerate(layouts(max_distance)):
        indices = np.arange(len(fingerprints))
        keys = np.full(len(fingerprints), layout_id + 1, np.uint64)
        for segment, case in enumerate(layout):
            if case == _UNCHANGED:
                keys = mix64(keys) + segments[segment][indices].astype(np.uint64)
            elif case == _ONE_ERROR:
                rows, cols = np.nonzero(is_needed[segment][indices])
                indices = indices[rows]
                keys = mix64(keys)[rows] + nearby[segment][indices, cols].astype(
                    np.uint64
                )
        all_indices.append(indices)
        all_keys.append(keys)
    return np.concatenate(all_indices), np.concatenate(all_keys).view(np.int64)
