"""Aligning the tokens of two tokenizers over the same texts.

A byte-level BPE vocabulary (left) and a sentencepiece model (right) cut each
text at their own places.  Where tokens of both end at the same byte, the text
can be cut for both; between two such places lies a group of left and right
tokens that cover the same bytes.  The shared places are found by galloping:
the shorter list of token ends drives exponential, then binary search into the
longer one.  How far the shared indices lie apart gives every group's ranges.

Two tokens of one group are linked.  How many documents link a pair of ids
tells which right id usually stands for a left one, which is what moving
embeddings or probabilities from one vocabulary to the other needs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logwarden.llm.packing import token_ids
from logwarden.llm.tables import read_table, text_of
from logwarden.llm.vocabulary import default_file, load_vocabulary
from logwarden.session import materialize

#: How many token ends a step of the search looks up at once.
STEP = 256
#: Texts are aligned together up to so many characters, longer ones alone.
CHARACTERS = 500_000
#: A group with more links than this is counted by its distinct ids.
MANY_LINKS = 4096
#: So many of the pairs that most documents link are sent to every task; the others are joined by a shuffle.
FREQUENT_PAIRS = 200_000

ALIGNED = (
    "doc_id string, n_a long, n_b long, n_groups long, n_links long, groups string,"
    "pairs array<struct<a: int, b: int, times: long>>"
)
PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=2)
def left_sizes(path: str) -> np.ndarray:
    """The number of bytes of each left id."""
    ids = load_vocabulary(path).ids
    sizes = np.zeros(max(ids.values()) + 1, np.int64)
    sizes[list(ids.values())] = [len(token) for token in ids]
    return sizes


@lru_cache(maxsize=2)
def right_model(path: str) -> tuple[SentencePieceProcessor, list[bytes], np.ndarray]:
    """The sentencepiece model, the bytes of each of its ids and their number."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    return model, tokens, np.array([len(token) for token in tokens])


@lru_cache(maxsize=2)
def _written(n_left: int, n_right: int) -> pa.Array:
    """How ids are written: left ones inside and at the end of a group, then right ones inside, at the end and at the text's end."""
    return pa.array([f"{i}{mark}" for n, marks in ((n_left, ",|"), (n_right, (",", ";", ""))) for mark in marks for i in range(n)])


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indices in ``a`` and in ``b`` of the values that both hold; both rise strictly."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    found, at = [np.zeros((2, 0), np.int64)], 0
    for first in range(0, len(a), STEP):
        wanted, reach = a[first : first + STEP], STEP
        while at + reach < len(b) and b[at + reach] < wanted[-1]:
            reach *= 2
        span = b[at : at + reach + 1]
        place = np.searchsorted(span, wanted)
        hit = np.flatnonzero(span[np.minimum(place, len(span) - 1)] == wanted) if len(span) else place[:0]
        found.append(np.stack([first + hit, at + place[hit]]))
        at += int(place[-1])
    return tuple(np.concatenate(found, axis=1))


def _linked(group_doc, a, b, i, j, n_a, n_b, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(document * left ids + left id) * width + right id`` of all distinct linked pairs, rising, and how often each is linked."""
    links = n_a * n_b
    first_a, first_b = i - n_a + 1, j - n_b + 1
    few = np.flatnonzero(links <= MANY_LINKS)
    # Every left token of a group meets every right one: the right ones run fastest.
    inside = np.arange(links[few].sum()) - np.repeat(np.cumsum(links[few]) - links[few], links[few])
    group = np.repeat(few, links[few])
    left = a[first_a[group] + inside // n_b[group]]
    right = b[first_b[group] + inside % n_b[group]]
    keys, times = np.unique((group_doc[group] + left) * width + right, return_counts=True)
    many = np.flatnonzero(links > MANY_LINKS)
    if len(many):
        keys, times = [keys], [times]
        for g in many:
            ids_a, times_a = np.unique(a[first_a[g] : i[g] + 1], return_counts=True)
            ids_b, times_b = np.unique(b[first_b[g] : j[g] + 1], return_counts=True)
            keys.append(((group_doc[g] + ids_a)[:, None] * width + ids_b).ravel())
            times.append((times_a[:, None] * times_b).ravel())
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        summed = np.zeros(len(keys), np.int64)
        np.add.at(summed, place, np.concatenate(times))
        times = summed
    return keys, times


def align_texts(texts: list[str], vocabulary_file: str, model_file: str) -> dict[str, list | np.ndarray | pa.Array]:
    """``n_a, n_b, n_groups, n_links, groups, pairs`` of each text, as described at :func:`align_tokens`."""
    sizes_a, (model, tokens_b, sizes_b) = left_sizes(vocabulary_file), right_model(model_file)
    nothing = np.zeros(0, np.int64)
    ids_a, ids_b = [nothing], [nothing]
    for text, found in zip(texts, model.encode(texts, out_type=int, num_threads=1)):
        read = " " + text
        # The left tokens are bytes and always give the text back.
        same = bool(text) and b"".join([tokens_b[i] for i in found]) == read.encode()
        ids_a.append(token_ids(vocabulary_file, read, special=False) if same else nothing)
        ids_b.append(np.array(found) if same else nothing)
    n_a, n_b = np.array([len(x) for x in ids_a[1:]]), np.array([len(x) for x in ids_b[1:]])
    a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
    # Both tokenizers cover a text's bytes to its end, so the texts can stand behind each other.
    i, j = common_ends(np.cumsum(sizes_a[a]), np.cumsum(sizes_b[b]))
    in_a, in_b = np.diff(i, prepend=-1), np.diff(j, prepend=-1)
    doc = np.searchsorted(np.cumsum(n_a), i, "right")

    def per_doc(values: np.ndarray) -> np.ndarray:
        upto = np.append(0, np.cumsum(values))
        return np.diff(upto[np.searchsorted(doc, np.arange(len(texts) + 1))])

    # The written ids, each group's left ones before its right ones.
    codes = np.empty(len(a) + len(b), np.int64)
    group_a, group_b = np.repeat(np.arange(len(i)), in_a), np.repeat(np.arange(len(i)), in_b)
    at_a, at_b = np.arange(len(a)), np.arange(len(b))
    codes[at_a + (j - in_b + 1)[group_a]] = a + len(sizes_a) * (at_a == i[group_a])
    ends_b = (at_b == j[group_b]).astype(np.int64)
    ends_b[np.cumsum(n_b)[n_b > 0] - 1] = 2
    codes[at_b + (i + 1)[group_b]] = 2 * len(sizes_a) + b + len(sizes_b) * ends_b
    written = _written(len(sizes_a), len(sizes_b)).take(pa.array(codes))
    groups = pc.binary_join(pa.ListArray.from_arrays(np.cumsum([0, *(n_a + n_b)], dtype=np.int32), written), "")

    keys, times = _linked(doc * len(sizes_a), a, b, i, j, in_a, in_b, len(sizes_b))
    left, right = np.divmod(keys, len(sizes_b))
    pair_doc, left = np.divmod(left, len(sizes_a))
    starts = np.searchsorted(pair_doc, np.arange(len(texts) + 1)).astype(np.int32)
    pairs = pa.StructArray.from_arrays([pa.array(left, pa.int32()), pa.array(right, pa.int32()), pa.array(times, pa.int64())], fields=list(PAIR))
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": per_doc(np.ones(len(i), np.int64)), "n_links": per_doc(in_a * in_b),
        "groups": groups, "pairs": pa.ListArray.from_arrays(starts, pairs),
    }


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with how the two tokenizers' tokens lie over each other.

    ``n_a`` and ``n_b`` count left and right tokens, ``n_groups`` their groups
    and ``n_links`` all pairs of a left and a right token of one group.
    ``groups`` writes the ids as ``a1,a2|b1;a3|b2,b3`` and ``pairs`` holds each
    distinct linked pair of ids with the number of its links.

    The text is read with a space before it, as the right model does by itself;
    strings of special tokens are plain text.  Null and empty texts, and texts
    whose bytes the tokens of either side do not give back, have no tokens:
    zeros, an empty text and no pairs.  Repeated and null ids are aligned like any
    other row, and an empty table gives none.
    """

    def slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        first, held = 0, 0
        for at, size in enumerate(pc.utf8_length(batch.column("text")).to_pylist()):
            if held and held + size > CHARACTERS:
                yield first, at
                first, held = at, 0
            held += size
        if first < batch.num_rows:
            yield first, batch.num_rows

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in slices(batch):
                part = batch.slice(first, end - first)
                found = align_texts(part.column("text").to_pylist(), vocabulary_file, model_file)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **found})

    kind = docs.select(F.col(id_col)).schema[0].dataType
    read = docs.select(F.col(id_col).cast("string").alias("doc_id"), text_of(text_col).alias("text"))
    return read.mapInArrow(aligned, ALIGNED).withColumn("doc_id", F.col("doc_id").cast(kind))


def with_link_counts(aligned: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Adds what the whole corpus says about each document's links, and drops ``pairs``.

    A pair's count is the number of documents that link it.  ``count_sum`` adds
    the counts of all links of the document; ``n_best`` counts those whose pair
    has the highest count of its left id, ties included.

    The ``frequent`` most common pairs, which are nearly all links, are looked
    up in a table of that size in every task.  A pair outside it occurs in few
    documents, so joining the others by a shuffle meets no hot key.
    """
    stored = materialize(aligned.withColumn("row_no", F.monotonically_increasing_id()), "aligned-tokens")
    links = stored.select("row_no", F.inline("pairs"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n"))
    # A left id has at most as many partners as there are right ids.
    best = F.col("n") == F.max("n").over(Window.partitionBy("a"))
    counts = materialize(counts.withColumn("best", best), "linked-pairs")
    common = F.broadcast(counts.orderBy(F.desc("n"), "a", "b").limit(frequent))

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row_no").agg(
            F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
        )

    rare = links.join(common, ["a", "b"], "left_anti").join(counts, ["a", "b"])
    sums = summed(links.join(common, ["a", "b"])).unionByName(summed(rare))
    sums = sums.groupBy("row_no").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return (
        stored.drop("pairs").join(sums, "row_no", "left").na.fill(0, ["count_sum", "n_best"]).drop("row_no")
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of the two default tokenizers align in every document, with a digest of the groups."""
    aligned = align_tokens(read_table(spark, folder, "documents"), default_file(), default_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
