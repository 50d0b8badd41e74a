"""Document fingerprints from improbable features, and how alike two of them are.

Every run of ``WINDOW`` bytes of a text has an entropy.  How many runs of all
documents have each entropy makes a ranking, the rarest first.  Among as many
neighbouring runs as a run has bytes, the one of the rarest entropy is picked;
runs that are picked often are the text's features.  They depend only on the
bytes around them, so an edit changes the features near it and no others.

Features go into a chain of Bloom filters, a new one for every ``PER_FILTER``
features.  Two fingerprints are compared by the bits their filters share
beyond what chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.tables import text_of

#: Bytes of a feature, a multiple of 8; so many neighbours compete.
WINDOW = 16
#: A run is a feature if so many of its ``WINDOW`` neighbourhoods pick it.
PICKED = 5
#: Entropies are told apart in so many steps between none and the highest.
LEVELS = 1000
#: Runs below this level, such as ruled lines, are picked last.
PLAIN = 200
#: Size of a filter in bits, bits set for a feature and features in a filter.
BITS, HASHES, PER_FILTER = 2048, 5, 160
#: Bytes worked on at once, whatever a text's length; a rank and a place in a chunk share 31 bits.
CHUNK, PLACE = 1 << 17, 18
#: No run can be picked here.
NEVER = np.iinfo(np.int32).max


def _entropy_steps() -> np.ndarray:
    """What one more of a byte that occurs n times adds to the sum of n log n, as whole numbers."""
    n = np.arange(WINDOW + 1)
    weight = np.append(0, n[1:] * np.log2(n[1:]))
    return np.round(np.diff(weight) * 2**20).astype(np.uint32)


STEPS = _entropy_steps()


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of each run of ``WINDOW`` bytes, by its first byte."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    # Running sums may wrap around; their differences, the sums over one run, do not.
    entering, leaving = (np.cumsum(STEPS[counts], dtype=np.uint32) for counts in (before, after))
    repeated = entering[WINDOW - 1 :]
    repeated[1:] -= leaving[: len(data) - WINDOW]
    highest = WINDOW * np.log2(WINDOW) * 2**20
    return np.rint(LEVELS - repeated * np.float32(LEVELS / highest)).astype(np.int32)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts behind each other and where each starts; short texts are filled up with zeros to one run."""
    raw = [text.encode() for text in texts]
    raw = [r if len(r) >= WINDOW else r.ljust(WINDOW, b"\0") for r in raw]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])


def _chunks(data: np.ndarray, starts: np.ndarray, context: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Chunks of run positions: first, end, the position their levels start at, the levels, and which runs lie in one text."""
    runs = len(data) - WINDOW + 1
    for first in range(0, runs, CHUNK):
        end = min(first + CHUNK, runs)
        low, high = max(0, first - context), min(runs, end + context)
        inside = np.ones(high - low, bool)
        ends = starts[(starts > low) & (starts < high + WINDOW)] - low
        for back in range(1, WINDOW):
            crossing = ends - back
            inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
        yield first, end, low, entropy_levels(data[low : high + WINDOW - 1]), inside


def _slices(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about a chunk, or alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> list[int]:
    """For each entropy level its rank over all runs of all documents, 0 for the rarest.

    Levels that no run has count as the rarest.  Equally rare ones rank by
    level.  Plain runs, of a low entropy, rank behind all others.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            for texts in _slices(batch["text"]):
                for *_, levels, inside in _chunks(*_joined(texts), 0):
                    seen += np.bincount(levels[inside], minlength=LEVELS + 1)
        yield pd.DataFrame({"level": np.flatnonzero(seen), "n": seen[seen > 0]})

    read = docs.select(text_of(text_col).alias("text")).filter("text != ''")
    # At most one row for each level.
    counts = dict(read.mapInPandas(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect())
    order = sorted(range(LEVELS + 1), key=lambda level: (level < PLAIN, counts.get(level, 0), level))
    ranks = [0] * (LEVELS + 1)
    for rank, level in enumerate(order):
        ranks[level] = rank
    return ranks


def _features(data: np.ndarray, starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Where the features of all texts start."""
    found = []
    for first, end, low, levels, inside in _chunks(data, starts, WINDOW - 1):
        # The rarest run wins, the first of equally rare ones; runs across two texts never do.
        key = np.where(inside, (ranks[levels] << PLACE) + np.arange(len(levels), dtype=np.int32), NEVER)
        key = np.pad(key, WINDOW - 1, constant_values=NEVER)
        step = 1
        while step < WINDOW:
            key = np.minimum(key[:-step], key[step:])
            step *= 2
        winners = key[key < NEVER] & ((1 << PLACE) - 1)
        often = np.flatnonzero(np.bincount(winners, minlength=1) >= PICKED) + low
        found.append(often[(often >= first) & (often < end)])
    return np.concatenate(found)


def _hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run."""
    words = data[at[:, None] + np.arange(WINDOW)].view("<u8")
    mixed = np.full(len(at), 0x9E3779B97F4A7C15, np.uint64)
    for i in range(words.shape[1]):
        mixed = (mixed ^ words[:, i]) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(32))


def _chained(texts: list[str], ranks: np.ndarray) -> list[str]:
    """The chained filters of each text as base64; none is empty."""
    data, starts = _joined(texts)
    at = _features(data, starts, ranks)
    doc, hashed = np.searchsorted(starts, at, "right") - 1, _hashes(data, at)
    # A run that a text repeats counts once, where it comes first.
    order = np.lexsort((at, hashed, doc))
    again = (np.diff(doc[order], prepend=-1) == 0) & (np.diff(hashed[order], prepend=0) == 0)
    kept = np.sort(order[~again])
    doc, hashed = doc[kept], hashed[kept]
    number = np.arange(len(doc)) - np.searchsorted(doc, doc)
    filters = np.bincount(doc, minlength=len(texts)) + PER_FILTER - 1
    filters //= PER_FILTER
    first = np.cumsum(filters) - filters
    bits, row = np.zeros((int(filters.sum()), BITS), np.uint8), first[doc] + number // PER_FILTER
    for i in range(HASHES):
        bits[row, (hashed >> np.uint64(11 * i)) % np.uint64(BITS)] = 1
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a : a + n].tobytes()).decode() for a, n in zip(first, filters)]


def fingerprint_texts(texts: Iterable[str], ranks: list[int]) -> list[str]:
    """The fingerprints of :func:`fingerprint` for plain texts, for use inside a task."""
    ranking, found = np.array(ranks, np.int32), []
    for some in _slices(texts):
        whole = [text for text in some if text]
        made = iter(_chained(whole, ranking) if whole else [])
        found += [next(made) if text else "" for text in some]
    return found


def fingerprint(text: Column, ranks: list[int]) -> Column:
    """The fingerprint of a text column under the ranking of :func:`entropy_ranks`.

    Equal texts have equal fingerprints.  Null and empty texts have the empty
    one; every other text has at least one feature.  The length grows with the
    text: one filter for every 160 features.
    """

    @F.pandas_udf("string")
    def fingerprints(column: pd.Series) -> pd.Series:
        return pd.Series(fingerprint_texts(column.fillna(""), ranks), dtype=object)

    return fingerprints(text)


def compare(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1."""
    if not a or not b or a == b:
        return float(a == b)
    left, right = (np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8)).reshape(-1, BITS).astype(np.float32) for x in (a, b))
    set_left, set_right = left.sum(axis=1), right.sum(axis=1)
    best_left, best_right = np.zeros(len(left)), np.zeros(len(right))
    for first in range(0, len(left), 256):
        part = slice(first, first + 256)
        shared = left[part] @ right.T
        chance = np.outer(set_left[part], set_right) / BITS
        more = np.where(shared > chance + 3 * np.sqrt(chance), shared - chance, 0)
        best_left[part] = (more / (set_left[part, None] - chance).clip(1)).max(axis=1)
        best_right = np.maximum(best_right, (more / (set_right - chance).clip(1)).max(axis=0))
    likeness = (best_left @ set_left / set_left.sum() + best_right @ set_right / set_right.sum()) / 2
    return float(min(1.0, likeness))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprint columns are: 1 for equal ones, 0 if only one is empty or they share no more than chance gives.

    For each filter the best match in the other chain counts, by the share of
    its bits that the match holds beyond chance; both directions are averaged.
    A null counts as empty.
    """

    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([compare(x, y) for x, y in zip(left.fillna(""), right.fillna(""))], dtype=float)

    return compared(a, b)
