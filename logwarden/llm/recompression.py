"""Locally consistent names for stretches of words, by recompression.

Neighbouring symbols are renamed in rounds: in each, a hash of a symbol puts it
on the left or the right, and every left symbol followed by a right one becomes
one new symbol, named by a hash of the pair.  As names are hashes, all tasks
name equal pairs alike without a shared table.  Whether two symbols merge
depends on these two alone, so equal stretches of text get equal symbols inside,
wherever they stand; only symbols within ``CONTEXT`` words of a stretch's ends
may differ.
"""

from __future__ import annotations

import numpy as np

from logwarden.llm.superminhash import mixed

#: Rounds; a symbol covers at most 2 ** ROUNDS words.
ROUNDS = 2
LONGEST = 2**ROUNDS
#: Words on either side that decide whether a symbol of the last round comes out as it does: 1 + 2 + ... + 2 ** (ROUNDS - 1).
CONTEXT = 2**ROUNDS - 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def compress(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and names of the symbols that a sequence of word hashes ends up as."""
    names, starts = words, np.arange(len(words))
    for turn in range(ROUNDS):
        right = (mixed(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        joined = np.flatnonzero(~right[:-1] & right[1:])
        names = names.copy()
        names[joined] = mixed(mixed(names[joined] + _STEP) * _STEP + names[joined + 1])
        kept = np.ones(len(names), bool)
        kept[joined + 1] = False
        names, starts = names[kept], starts[kept]
    return starts, names


def stretch_names(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every stretch of ``length`` words, each named by its parts of 1, 2, 4 ... words."""
    count = len(words) - length + 1
    level, names, width, at = mixed(words + np.uint64(seed)), np.full(count, length, np.uint64), 1, 0
    while True:
        if length & width:
            names = mixed(names * _STEP + level[at : at + count])
            at += width
        if at == length:
            return names
        level = mixed(level[:-width] * _STEP + level[width:])
        width *= 2


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``window`` words the first word of its anchor.

    The anchor is the longest symbol, then that of the lowest name, among those
    that start far enough inside the window to be the same wherever the window
    occurs.  So equal windows have their anchors at equal places.
    """
    starts, names = compress(words)
    lengths = np.diff(np.append(starts, len(words)))
    rank = np.full(len(words), np.iinfo(np.uint64).max)
    rank[starts] = ((LONGEST - lengths).astype(np.uint64) << np.uint64(56)) | (names >> np.uint64(8))
    return first_lowest(rank, zone(window))[CONTEXT : CONTEXT + len(words) - window + 1]


def first_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the lowest of ``width`` values from there on first stands; doubles the width step by step."""
    lowest, places, reach = values, np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = lowest[step:] < lowest[:-step]
        places = np.where(later, places[step:], places[:-step])
        lowest = np.where(later, lowest[step:], lowest[:-step])
        reach += step
    return places


def zone(window: int) -> int:
    """How many words of a window an anchor may start at."""
    return window - 2 * CONTEXT - LONGEST + 1


def anchor_names(words: np.ndarray, window: int, places: np.ndarray) -> np.ndarray:
    """Anchors named by all words around them that lie in every window they anchor."""
    length = window - zone(window) + 1
    return stretch_names(words, length)[places - CONTEXT]
