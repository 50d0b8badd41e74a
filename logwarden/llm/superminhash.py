"""SuperMinHash signatures of word shingles.

Each element of a set gives every slot of the signature a value, as MinHash
does, but through one random permutation: in round j it offers j plus a random
fraction to the j-th slot of its permutation.  Ranks of one element are thus
spread over the slots, which lowers the variance for small sets, and once all
slots hold values below j no later round can change them, so long texts stop
after one round.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values scrambled one to one (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str, lower: bool = False) -> np.ndarray:
    """64-bit hashes of a text's words, which ASCII white space separates; ``lower`` folds A-Z only."""
    raw = text.encode("utf-8", "surrogatepass")
    words = (raw.lower() if lower else raw).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive lower-cased words; all words at once if there are fewer."""
    words = word_hashes(text, lower=True)
    if not len(words):
        return words
    width = min(size, len(words))
    held = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        held = mixed(held * _MIX[0] + words[i : len(words) - width + 1 + i])
    return np.unique(held)


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """The signature of a non-empty set of 64-bit hashes."""
    lowest = np.full(slots, np.inf)
    n, every = len(elements), np.arange(len(elements))
    order = None
    for j in range(slots):
        drawn = mixed(elements + np.uint64((2 * j + 1) * int(_MIX[0]) % 2**64))
        pick = j + (drawn % np.uint64(slots - j)).astype(np.int64)
        if j == 0:
            slot, first = pick, pick
        else:
            if order is None:
                # The permutations so far: slot 0 swapped with the first pick.
                order = np.tile(np.arange(slots, dtype=np.int16), (n, 1))
                order[every, first] = 0
                order[:, 0] = first
            slot = order[every, pick]
            order[every, pick] = order[:, j]
            order[:, j] = slot
        np.minimum.at(lowest, slot, j + (mixed(drawn + _MIX[0]) >> np.uint64(11)) * 2.0**-53)
        if lowest.max() < j + 1:
            break
    return lowest


def band_hashes(values: np.ndarray, rows: int) -> np.ndarray:
    """One signed 64-bit hash for every ``rows`` consecutive slots."""
    bands = values.view(np.uint64).reshape(-1, rows)
    held = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        held = mixed(held * _MIX[0] + column)
    return held.view(np.int64)
