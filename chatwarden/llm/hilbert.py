"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each cell in a grid with `2 ** bits` cells per side.

    `cells` is indexed `[row, dimension]`. Cells with consecutive Hilbert indices share a face. A
    key uses `bits` bits per dimension and must fit in 63 bits.
    """
    axes = np.array(cells.T, np.int64)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            # Invert axis 0's low bits in this axis's upper half; otherwise swap low bits with it.
            is_upper = axis & level != 0
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_upper, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.int64)
    for level in levels:
        flip_mask ^= np.where(axes[-1] & level, level - 1, 0)
    axes ^= flip_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (axis >> bit & 1)
    return keys
