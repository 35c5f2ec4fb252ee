"""Vectorised tokenisation of text batches into lower-case words, and word hashing."""

import unicodedata
from functools import cache, cached_property, lru_cache

import numpy as np
import pyarrow as pa

from chatwarden.llm.arrays import run_offsets, mix64, strings

# The first four Unicode planes contain every letter, mark and digit except variation selectors.
_CODE_POINTS = 0x40000
_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that lower-cases letters, marks and digits and maps the rest to 0."""
    characters = map(chr, range(_CODE_POINTS))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LMN" else 0
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `count` powers of the hash base and their inverses, modulo 2 ** 64."""
    inverse = pow(_HASH_BASE, -1, 2**64)
    return tuple(
        np.cumprod(np.full(count, base, np.uint64)) for base in (_HASH_BASE, inverse)
    )


class Words:
    """A tokenised batch of texts. Words are lower-cased maximal runs of letters, marks and digits.

    Texts are concatenated into one array of code points, with a leading space and one after each.
    """

    def __init__(self, texts: pa.Array):
        decoded = strings(texts)
        joined = f" {' '.join(decoded)} "
        self.characters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.letters = _case_folding_table().take(self.characters, mode="clip")
        self.text_offsets = 1 + run_offsets([len(text) + 1 for text in decoded])
        in_word = self.letters != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._before = boundaries[::2]
        self._last = boundaries[1::2]

    @cached_property
    def per_text(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(np.searchsorted(self._last, self.text_offsets))

    @cached_property
    def lengths(self) -> np.ndarray:
        """Number of characters in each word."""
        return self._last - self._before

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        return self._hash_spans(self._before, self._last)

    def prefix_hashes(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Hash the first `length` characters of the words at `indices`; none may be shorter."""
        start_exclusive = self._before[indices]
        return ~self._hash_spans(start_exclusive, start_exclusive + length)

    def ending_hashes(self, length: int) -> np.ndarray:
        """Hash the last `length` characters of each word, or the whole word if it is shorter."""
        return self._hash_spans(
            np.maximum(self._before, self._last - length), self._last
        )

    def _hash_spans(
        self, start_exclusive: np.ndarray, end_inclusive: np.ndarray
    ) -> np.ndarray:
        sums, inverse_powers = self._polynomial
        return mix64(
            (sums[end_inclusive] - sums[start_exclusive])
            * inverse_powers[start_exclusive]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums and inverse powers that give the polynomial hash of any span in O(1)."""
        size = len(self.letters)
        powers, inverse_powers = _powers(1 << max(size.bit_length(), 19))
        return np.cumsum(self.letters * powers[:size]), inverse_powers
