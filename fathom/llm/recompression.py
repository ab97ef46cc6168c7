"""Symbols that equal word sequences share, by recompression.

Rounds shorten sequences of names. First, each run of one word gets a name of its own. In every
round after that, a name is, by its hash, a left or a right one, and each left name with a right one
behind it becomes a pair with a new name. New names are hashes of what they stand for, so all tasks give
equal runs and pairs the same names. Whether two neighbours join depends on these two alone: equal
sequences have equal symbols inside, and differ only at the edges, where a name might join what stands beside the sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fathom.llm.hashing import mix

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Each round makes symbols up to twice as long; a window of some dozen words has no inner symbols left after fewer.
ROUNDS = 8
#: Rounds whose symbols are too short to tell windows apart, unless a window has no other.
SHORT = 2
#: Bits of a symbol's rank that hold its place; those above hold its length and part of its hash.
PLACE_BITS = 28


class Symbols(NamedTuple):
    """Names in order, the text that each stands in, and the word that it begins with."""

    names: np.ndarray
    texts: np.ndarray
    begins: np.ndarray


def name_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Symbols with a name for each run, and the new place of every old symbol."""
    names, texts, begins = symbols
    opens = np.r_[True, (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])][:len(names)]
    at = np.flatnonzero(opens)
    length = np.diff(np.r_[at, len(names)]).astype(np.uint64)
    return Symbols(np.where(length > 1, mix(names[at] * _A + length), names[at]), texts[at], begins[at]), np.cumsum(opens) - 1


def is_left(names: np.ndarray) -> np.ndarray:
    return mix(names ^ _B) >> np.uint64(63) == 0


def name_pairs(symbols: Symbols, left: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Symbols with a name for each left one and the right one behind it, and the new place of every old symbol."""
    names, texts, begins = symbols
    opens = np.r_[True, ~left[:-1] | left[1:] | (texts[1:] != texts[:-1])][:len(names)]
    at = np.flatnonzero(opens)
    alone = np.r_[opens[1:], True][at]
    pairs = mix((names[at] * _A + names[np.minimum(at + 1, len(names) - 1)]) * _B + _A)
    return Symbols(np.where(alone, names[at], pairs), texts[at], begins[at]), np.cumsum(opens) - 1


def _lowest(ranks: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The smallest of ``ranks[low:high]`` for each pair of bounds."""
    size = high - low
    found = np.empty(len(low), np.uint64)
    span = 1
    while len(ranks):
        mine = np.flatnonzero((size >= span) & (size < 2 * span))
        found[mine] = np.minimum(ranks[low[mine]], ranks[high[mine] - span])
        if span * 2 > size.max(initial=0):
            break
        ranks = np.minimum(ranks[:-span], ranks[span:])
        span *= 2
    return found


def window_keys(words: Symbols, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` words, by its first one, a symbol that all equal windows have: its name and its first word.

    Of all symbols that surely lie inside the window it is the longest, then that with the smallest hash, then the first. Windows that
    reach into the next text have keys without meaning.
    """
    n = len(words.names)
    best, name, place = np.full(n, 2**64 - 1, np.uint64), np.zeros(n, np.uint64), np.zeros(n, np.int64)
    symbols, window, low = words, np.arange(n), np.arange(n)
    high = np.minimum(low + length, n)  # the symbols low … high - 1 are the same in all equal windows
    for level in range(ROUNDS):
        if level == 0:
            reduced, to = name_runs(symbols)
            inner_low, inner_high = to[low] + 1, to[high - 1]  # the first and the last run may go on outside
        else:
            left = is_left(symbols.names)
            reduced, to = name_pairs(symbols, left)
            inner_low, inner_high = low + ~left[low], high - left[high - 1]  # the first and the last name may join one outside
        inside = inner_high > inner_low
        choosing = np.arange(len(low)) if level > SHORT else np.flatnonzero(~inside)
        if len(choosing):
            size = np.minimum(np.diff(np.r_[symbols.begins, n]), 63).astype(np.uint64)
            ranks = (np.uint64(63) - size) << np.uint64(58) | mix(symbols.names) >> np.uint64(6 + PLACE_BITS) << np.uint64(PLACE_BITS) \
                | np.arange(len(size), dtype=np.uint64)
            found = _lowest(ranks, low[choosing], high[choosing])
            chosen = window[choosing]
            less = found >> np.uint64(PLACE_BITS) < best[chosen] >> np.uint64(PLACE_BITS)
            chosen, found = chosen[less], found[less]
            at = (found & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
            best[chosen], name[chosen], place[chosen] = found, mix(symbols.names[at] + _A), symbols.begins[at]
        window, low, high = window[inside], inner_low[inside], inner_high[inside]
        if not len(window):
            break
        if level:
            low, high = to[low], to[high - 1] + 1
        symbols = reduced
    return name, place
