"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, 2001).

Slice `s` is a bitmap holding bit `s` of every row's value, packed 64 rows per word. The first axis
of an array indexes slices, least significant first, and the last axis indexes words.
"""

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis, which has one flag per row, into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the last axis into one flag per row, including padding."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative integers, with rows on the last axis, to bit slices."""
    n_slices = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [to_bitmaps((values >> bit & 1).astype(bool)) for bit in range(n_slices)]
    )


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays for all rows at once, using a ripple-carry adder on bitmaps."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), left.dtype)
    carry = np.zeros_like(left[0])
    for bit, left_slice in enumerate(left):
        if bit < len(right):
            partial_sum = left_slice ^ right[bit]
            np.bitwise_xor(partial_sum, carry, out=total[bit])
            carry &= partial_sum
            carry |= left_slice & right[bit]
        else:
            np.bitwise_xor(left_slice, carry, out=total[bit])
            carry &= left_slice
    total[-1] = carry
    return total if carry.any() else total[:-1]


def weighted_sums(attributes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each row's weighted sum plus a per-query constant, as `[slice, query, word]` slices.

    `attributes` is indexed `[slice, attribute, word]` and `weights` `[query, attribute]`. A
    negative weight uses the complement of its attribute, which adds the same offset to every row.
    Weights are applied by shift-and-add, starting from the most significant bit.
    """
    n_attributes = attributes.shape[1]
    terms = np.concatenate(
        [attributes, ~attributes, np.zeros_like(attributes[:, :1])], axis=1
    )
    term_indices = np.arange(n_attributes) + n_attributes * (weights < 0)
    magnitudes = np.abs(weights)
    zero_slice = total = np.zeros(
        (1, len(weights), attributes.shape[2]), attributes.dtype
    )
    for bit in reversed(range(int(magnitudes.max(initial=0)).bit_length())):
        total = np.concatenate([zero_slice, total])
        has_bit = (magnitudes >> bit & 1).astype(bool)
        if max_terms := has_bit.sum(axis=1).max():
            selected = np.sort(np.where(has_bit, term_indices, 2 * n_attributes))[
                :, :max_terms
            ]
            total = add(total, _sum_pairwise(terms.take(selected.T, axis=1)))
    return total


def _sum_pairwise(terms: np.ndarray) -> np.ndarray:
    """Sum over the second axis by recursive pairwise reduction."""
    half, is_odd = divmod(terms.shape[1], 2)
    if not half:
        return terms[:, 0]
    total = _sum_pairwise(add(terms[:, :half], terms[:, half : 2 * half]))
    return add(total, terms[:, -1]) if is_odd else total


def top_k_mask(sums: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a `[query, row]` mask of the `k` eligible rows with the highest sums per query.

    Scanning from the most significant slice separates rows known to be in the top k from rows
    still tied at the cutoff. Any remaining slots are filled with tied rows in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in sums[::-1]:
        candidates = selected | (tied & bit_slice)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    selected = to_flags(selected)
    tied = to_flags(tied)
    remaining_slots = k - selected.sum(axis=1, keepdims=True)
    return selected | (tied & (tied.cumsum(axis=1) <= remaining_slots))
