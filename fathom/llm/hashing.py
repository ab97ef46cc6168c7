"""Hashes of many stretches of one byte array at once.

With prefix sums of byte · Pⁱ modulo 2⁶⁴, the hash of any stretch is one subtraction
and one product, wherever it starts. Long arrays are hashed block by block.
"""

from __future__ import annotations

import numpy as np

#: Bytes in which the stretches of a block start.
BLOCK = 1 << 20
_P = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(name: str, base: int, n: int) -> np.ndarray:
    """base⁰ … baseⁿ; those that a usual block needs are kept."""
    if name not in _POWERS:
        _POWERS[name] = np.multiply.accumulate(np.r_[np.uint64(1), np.full(BLOCK + BLOCK // 16, base, np.uint64)])
    if n < len(_POWERS[name]):
        return _POWERS[name]
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def stretch_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """64-bit hash of each ``data[start:start + length]``; ``start`` must ascend."""
    end, out = start + length, np.empty(len(start), np.uint64)
    cuts = np.searchsorted(start, np.arange(0, len(data) + 2 * BLOCK, BLOCK))
    for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if lo == hi:
            continue
        first = int(start[lo])
        part = data[first:int(end[lo:hi].max())]
        up, down = _powers("up", _P, len(part)), _powers("down", pow(_P, -1, 1 << 64), len(part))
        sums = np.r_[np.uint64(0), np.cumsum((part + np.uint64(1)) * up[:len(part)], dtype=np.uint64)]
        at = start[lo:hi] - first
        out[lo:hi] = (sums[end[lo:hi] - first] - sums[at]) * down[at]
    return mix(out + np.asarray(length).astype(np.uint64))
