"""Packing tokenised documents into fixed-length training sequences as a cutting-stock problem.

Every document is cut into full sequences and one remainder.  How many
remainders there are of each length is a histogram of at most ``capacity - 1``
numbers, whatever the corpus size.  Over that histogram a linear program picks
patterns (which lengths share one sequence, and how often), with column
generation: a knapsack over the lengths' dual prices proposes the next pattern
until none would lower the number of sequences noticeably.  Whole uses of the
patterns are kept, the few remainders that rounding leaves are packed first-fit,
and the result is a small table that maps the k-th remainder of each length to
its place.  Spark ranks the remainders and joins them to it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logwarden.llm.tables import read_table, text_of
from logwarden.llm.vocabulary import PIECES, default_file, load_vocabulary
from logwarden.session import materialize

#: The id that ends every document.
END = 0


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a tokenizers JSON file, whose ids follow its merge order."""
    v = load_vocabulary(path)
    return tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=v.ids, special_tokens=v.special)


@lru_cache(maxsize=4)
def _patient_tokenizer(path: str, special: bool) -> Tokenizer:
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = not special
    return slow


def token_ids(path: str, text: str, special: bool = True) -> np.ndarray:
    """The text's ids; without ``special``, the strings of special tokens are plain text.

    The fast encoder gives up on white space of about a million characters;
    such a text goes through the tokenizers library, which gives the same ids.
    """
    try:
        return tokenizer(path).encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    except ValueError:
        return np.array(_patient_tokenizer(path, special).encode(text, add_special_tokens=False).ids, np.uint32)


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The dearest multiset of sizes that fits the capacity, by dynamic programming over the room used."""
    value, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        n = np.searchsorted(sizes, room, "right")
        value[room] = value[room - 1]
        if n:
            worth = value[room - sizes[:n]] + prices[:n]
            k = int(worth.argmax())
            if worth[k] > value[room] + 1e-12:
                value[room], taken[room] = worth[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        k = taken[room]
        if k < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= sizes[k]
    return float(value[capacity]), pattern


def starting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A feasible start: fill up from the longest size that is left, until one of the sizes used runs out.

    Every pattern uses up one size that no later pattern holds, so the
    patterns, ordered by that size, are a basis of the linear program.
    """
    left, present = demand.copy(), list(range(len(sizes)))
    patterns, uses = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes))
    while present:
        pattern, room, fits = Counter(), capacity, len(present)
        while fits := bisect_right(present, room, hi=fits, key=lambda k: sizes[k]):
            k = present[fits - 1]
            pattern[k] += room // sizes[k]
            room %= sizes[k]
        gone = min(pattern, key=lambda k: left[k] / pattern[k])
        uses[gone] = left[gone] / pattern[gone]
        for k, n in pattern.items():
            patterns[k, gone] = n
            left[k] = max(0.0, left[k] - n * uses[gone])
        present.remove(gone)
    return patterns, uses


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float) -> list[tuple[np.ndarray, float]]:
    """Patterns and their fractional uses, within ``tolerance`` of the linear program's optimum.

    Revised simplex: one pattern per size is in use at any time, and a new one
    replaces the one that runs out first.  New patterns are priced between the
    present dual prices and those of the best bound so far, which start as the
    sizes' shares of a sequence; this keeps the prices from swinging.
    """
    patterns, uses = starting_patterns(sizes, demand, capacity)
    inverse = np.linalg.inv(patterns)
    best = sizes / capacity
    bound = float(best @ demand)
    while uses.sum() > max(bound * (1 + tolerance), np.ceil(bound)):
        prices = inverse.sum(axis=0)
        for trust in (0.8, 0.0):
            priced = np.maximum(trust * best + (1 - trust) * prices, 0)
            value, pattern = best_pattern(sizes, priced, capacity)
            if priced @ demand / max(value, 1) > bound:
                best, bound = priced / max(value, 1), float(priced @ demand / max(value, 1))
            if prices @ pattern > 1 + 1e-7:
                break
        else:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        moved = ratio[out]
        uses = np.maximum(uses - moved * step, 0)
        uses[out] = moved
        patterns[:, out] = pattern
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
    return [(patterns[:, i], uses[i]) for i in range(len(sizes))]


def first_fit(lengths: list[int], capacity: int) -> list[Counter]:
    """Packs a short list of lengths, the longest first, into the first sequence with room."""
    rooms, packed = np.zeros(0, int), []
    for length in sorted(lengths, reverse=True):
        fits = np.flatnonzero(rooms >= length)
        if len(fits):
            rooms[fits[0]] -= length
            packed[fits[0]][length] += 1
        else:
            rooms = np.append(rooms, capacity - length)
            packed.append(Counter({length: 1}))
    return packed


def allocate(histogram: dict[int, int], capacity: int, tolerance: float = 0.01) -> tuple[pd.DataFrame, int]:
    """Places for all remainders of a length histogram, and the number of sequences.

    A row says: of the remainders of ``length``, those ranked ``first`` to
    ``last`` go ``each`` to a sequence, from sequence ``sequence`` on, the
    first of each at ``offset``.
    """
    left = Counter({size: n for size, n in histogram.items() if n})
    used: list[tuple[dict[int, int], int]] = []
    if left:
        sizes = np.array(sorted(left))
        for pattern, uses in solve_patterns(sizes, np.array([left[s] for s in sizes], float), capacity, tolerance):
            lengths = {int(s): int(n) for s, n in zip(sizes, pattern) if n}
            # Rounding up may not use more remainders than there are.
            whole = min([int(uses + 1e-6), *(left[s] // n for s, n in lengths.items())])
            if whole:
                used.append((lengths, whole))
                left.subtract({s: n * whole for s, n in lengths.items()})
        used += [(dict(p), 1) for p in first_fit([s for s, n in left.items() for _ in range(n)], capacity)]
    rows, ranked, sequence = [], defaultdict(int), 0
    for lengths, whole in used:
        offset = 0
        for size, n in lengths.items():
            rows.append((size, ranked[size], ranked[size] + n * whole - 1, n, sequence, offset))
            ranked[size] += n * whole
            offset += n * size
        sequence += whole
    places = pd.DataFrame(rows, columns=["length", "first", "last", "each", "sequence", "place"], dtype="int64")
    return places, sequence


def cut_documents(docs: DataFrame, vocabulary_file: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Token pieces of every document: full ones and a remainder, numbered per task and length."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(vocabulary_file, text), END).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), piece.tobytes(), len(ids), task, seen[len(piece)]))
                    seen[len(piece)] += 1
                held += len(ids)
                if held > 4_000_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "task", "nth"]
    read = docs.select(F.col(id_col).cast("string").alias("doc_id"), text_of(text_col).alias("text"))
    kind = docs.select(F.col(id_col)).schema[0].dataType
    cut = read.mapInPandas(
        pieces, "doc_id string, start long, length long, ids binary, doc_tokens long, task int, nth long"
    )
    return cut.withColumn("doc_id", F.col("doc_id").cast(kind))


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers.  Every document ends with id 0, so an empty or null text is one
    token; every id lies in exactly one piece, and the pieces of a sequence
    follow each other from offset 0.  Repeated and null ids are packed like any
    other row.  An empty table gives no pieces.
    """
    spark = docs.sparkSession
    pieces = materialize(cut_documents(docs, vocabulary_file, capacity, id_col, text_col), "packing-pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    counts = materialize(counts.withColumn("before", before), "packing-counts")

    rests = counts.filter(F.col("length") < capacity)
    # At most capacity - 1 rows, one for each length.
    histogram = {r.length: r.n for r in rests.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, sequences = allocate(histogram, capacity)
    places = spark.createDataFrame(places, "length long, first long, last long, each long, sequence long, place long")

    shared = ["doc_id", "start", "length", "ids", "doc_tokens"]
    full = (
        pieces.filter(F.col("length") == capacity)
        .join(counts.filter(F.col("length") == capacity).select("task", "before"), "task")
        .select(*shared, (F.col("before") + F.col("nth") + sequences).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
    ranked = pieces.filter(F.col("length") < capacity).join(rests.select("length", "task", "before"), ["length", "task"])
    rank = F.col("before") + F.col("nth")
    rest = (
        ranked.withColumn("rank", rank)
        # A few rows for each of at most capacity - 1 lengths.
        .join(F.broadcast(places.withColumnRenamed("length", "size")), (F.col("length") == F.col("size")) & F.col("rank").between(F.col("first"), F.col("last")))
        .withColumn("at", F.col("rank") - F.col("first"))
        .select(
            *shared,
            (F.col("sequence") + F.expr("at div each")).alias("sequence_id"),
            (F.col("place") + F.expr("at % each") * F.col("length")).alias("offset"),
        )
    )
    return full.unionByName(rest)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack_documents(read_table(spark, folder, "documents"), default_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
