"""Places on the Hilbert curve for points with any number of dimensions."""

from __future__ import annotations

import numpy as np


def curve_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point on the curve, as rows of bytes that sort in curve order.

    ``points`` has a row of whole numbers from 0 to ``2**bits - 1`` for each
    point. The steps are those of J. Skilling, "Programming the Hilbert
    curve" (2004), for all points at once.
    """
    axes = [column.copy() for column in points.astype(np.uint32).T]
    first, last = axes[0], axes[-1]
    for level in range(bits - 1, 0, -1):
        low = np.uint32((1 << level) - 1)
        for axis in axes:
            set_here = (axis >> level) & 1 == 1
            swap = np.where(set_here, 0, (first ^ axis) & low).astype(np.uint32)
            axis ^= swap
            first ^= np.where(set_here, low, swap).astype(np.uint32)
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros_like(last)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((last >> level) & 1 == 1, (1 << level) - 1, 0).astype(np.uint32)
    spread = np.stack([(axis ^ turn)[:, None] >> np.arange(bits - 1, -1, -1) & 1 for axis in axes], axis=2)
    return np.packbits(spread.reshape(len(points), -1).astype(np.uint8), axis=1)
