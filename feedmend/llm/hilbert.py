"""Vectorised Hilbert curve indexing in any number of dimensions (Skilling, 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return a Hilbert key, as a row of bytes, for each row of ``cells``. Coordinates have ``bits`` bits, at most 8.

    When the grid is sorted by these keys, consecutive cells are adjacent along one axis.
    """
    axes = cells.T.astype(np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            # If this axis has the current bit set, invert the low bits of axis 0. Otherwise swap their low bits.
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axis ^= swap_mask
            axes[0] ^= invert_mask | swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
