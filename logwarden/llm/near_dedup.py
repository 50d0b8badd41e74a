"""Near duplicates by SuperMinHash signatures, banding, verification and grouping.

Texts with the same set of shingles are one class from the start, so a text
copied a million times is compared once.  Classes that agree on a band of their
signatures share a bucket.  At first each bucket compares its classes with a
single one, its hub; most near copies are linked by that.  Where a bucket still
holds classes of different components, a task compares all of them with each
other and returns only the links that join components, so what is written grows
with the classes and not with their pairs.  A large bucket is cut into parts, and
every two parts meet in a task.  Every pair is decided on the full shingle sets
of the two texts; links are grouped into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from logwarden.llm.components import connected
from logwarden.llm.superminhash import band_hashes, shingle_set, signature
from logwarden.llm.tables import numbered, read_table, rows_of, text_of
from logwarden.session import materialize

#: Signature slots in a band.
BAND_ROWS = 4
#: Classes and shingles in a part of a bucket; a task compares two parts.
PART_CLASSES, PART_SHINGLES = 1000, 1_000_000


def bands_needed(percent: int, missed: float = 1e-6) -> int:
    """Bands after which two sets of this similarity share none with a chance of at most ``missed``."""
    return math.ceil(math.log(missed) / math.log(1 - (percent / 100) ** BAND_ROWS))


def sign_texts(texts: DataFrame, words: int, bands: int) -> DataFrame:
    """``row_no, doc_id, n_shingles, shingles_digest, bands`` of the columns ``row_no, doc_id, text``."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                shingles = shingle_set(text, words)
                found = band_hashes(signature(shingles, bands * BAND_ROWS), BAND_ROWS) if len(shingles) else None
                rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), found))
            yield pd.concat([batch, pd.DataFrame(rows, columns=["n_shingles", "shingles_digest", "bands"], index=batch.index)], axis=1)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("row_no", "doc_id", "text").mapInPandas(
        sign, f"row_no long, doc_id {kind}, n_shingles long, shingles_digest binary, bands array<long>"
    )


def open_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``members`` (``bucket, class_id, n_shingles``) of buckets that hold several components.

    Adds each class's ``root``, the number of ``parts`` to cut the bucket into and ``main``, the root of most of its classes.
    """
    placed = members.join(roots, F.col("class_id") == F.col("node"), "left").select(
        "bucket", "class_id", "n_shingles", F.coalesce("root", "class_id").alias("root")
    )
    several = (
        placed.groupBy("bucket", "root")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
        .groupBy("bucket")
        .agg(
            F.greatest(F.ceil(F.sum("n") / PART_CLASSES), F.ceil(F.sum("shingles") / PART_SHINGLES)).alias("parts"),
            F.count("*").alias("components"),
            F.max(F.struct("n", "root")).alias("most"),
        )
        .filter(F.col("components") > 1)
        .select("bucket", "parts", F.col("most.root").alias("main"))
    )
    return placed.join(several, "bucket")


def pick_hubs(met: DataFrame) -> DataFrame:
    """One class of each open bucket, not of its main component."""
    first = F.min(F.struct(F.xxhash64("class_id").alias("mix"), "class_id", "n_shingles", "root", "parts")).alias("hub")
    return met.filter(F.col("root") != F.col("main")).groupBy("bucket").agg(first).select("bucket", "hub.*")


def part_of(parts: Column) -> Column:
    """The part of its bucket that a class belongs to."""
    return F.pmod(F.xxhash64("class_id"), parts)


def hub_pairs(met: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a, b`` of a hub and a class of another component in its bucket.

    Sets whose sizes alone rule out that they are ``percent`` similar make no pair.
    """
    others = met.select("bucket", part_of(F.col("parts")).alias("part"), "class_id", "n_shingles", "root")
    centres = hubs.select(
        "bucket",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
        F.col("class_id").alias("hub"),
        F.col("n_shingles").alias("hub_shingles"),
        F.col("root").alias("hub_root"),
    )
    fits = 100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles")
    return (
        others.join(centres, ["bucket", "part"])
        .filter((F.col("root") != F.col("hub_root")) & fits)
        .select(F.greatest("class_id", "hub").alias("a"), F.least("class_id", "hub").alias("b"))
        .distinct()
    )


def similar_sets(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Which of the sets are at least ``percent`` similar to which, as a square of booleans."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only what several sets hold can be common to two.
    number = np.cumsum(times > 1) - 1
    several = np.flatnonzero(times[column] > 1)
    several = several[np.argsort(column[several], kind="stable")]
    owner, column = owner[several], number[column[several]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(number[-1]) + 1, columns):
        start, end = np.searchsorted(column, (first, first + columns))
        held = np.zeros((len(sets), min(columns, int(number[-1]) + 1 - first)), np.float32)
        held[owner[start:end], column[start:end] - first] = 1
        both += held @ held.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def joined_roots(roots: np.ndarray, similar: np.ndarray) -> list[tuple[int, int]]:
    """Links between the roots that similar sets join, as few as will do."""
    names, root = np.unique(roots, return_inverse=True)
    label = np.arange(len(names))
    while True:
        nearest = np.where(similar, label[root], len(names)).min(axis=1)
        least = label.copy()
        np.minimum.at(least, root, nearest)
        if (least == label).all():
            return [(int(names[i]), int(names[to])) for i, to in enumerate(label) if i != to]
        label = least


def bucket_links(met: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the components that similar classes of one bucket join, after comparing all its classes."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        similar = similar_sets([shingle_set(text, words) for text in group["text"]], percent)
        return pd.DataFrame(joined_roots(group["root"].to_numpy(), similar), columns=["a", "b"], dtype="int64")

    # A part meets each other part of its bucket; a bucket of one part is one task.
    own, last = part_of(F.col("parts")), F.col("parts") - 1
    tasks = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), last), lambda part: (part != F.col("part")) | (last == 0)),
        lambda part: F.struct(F.least("part", part).alias("low"), F.greatest("part", part).alias("high")),
    )
    placed = met.withColumn("part", own).select("bucket", "class_id", "root", F.inline(tasks))
    held = placed.join(texts.select(F.col("row_no").alias("class_id"), "text").hint("merge"), "class_id")
    return held.groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long")


def linked_pairs(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose texts' full shingle sets are at least ``percent`` similar (Jaccard)."""

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep, known = [], {}
            for a, b, text_a, text_b in batch[["a", "b", "text_a", "text_b"]].itertuples(index=False):
                for row_no, text in ((a, text_a), (b, text_b)):
                    if row_no not in known:
                        known[row_no] = shingle_set(text, words)
                one, other = known[a], known[b]
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]

    in_pairs = pairs.select(F.explode(F.array("a", "b")).alias("row_no")).distinct()
    # A merge join at every size: the ids grow with the corpus, so a plan that sends them to all tasks would not last.
    needed = materialize(texts.join(in_pairs.hint("merge"), "row_no").select("row_no", "text"), "near-texts")
    side = lambda end: needed.select(F.col("row_no").alias(end), F.col("text").alias(f"text_{end}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(decide, "a long, b long")


def linked_classes(classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, root`` for every class that links lead from to a smaller one."""
    members = classes.select("class_id", "n_shingles", F.posexplode("bands").alias("band", "value")).select(
        F.xxhash64("band", "value").alias("bucket"), "class_id", "n_shingles"
    )
    alone = classes.select(F.col("class_id").alias("node"), F.col("class_id").alias("root")).limit(0)
    met = materialize(open_buckets(members, alone), "near-buckets")
    hubs = materialize(pick_hubs(met), "near-hubs")
    pairs = materialize(hub_pairs(met, hubs, percent), "near-pairs")
    links = materialize(linked_pairs(pairs, texts, words, percent), "near-links")
    roots = connected(links)
    # A hub has been compared with its whole bucket, so the others go on without it.
    members = met.join(hubs, ["bucket", "class_id"], "left_anti").select("bucket", "class_id", "n_shingles")
    met = materialize(open_buckets(members, roots), "near-buckets")
    joined = materialize(bucket_links(met, texts, words, percent), "near-links")
    return connected(joined.unionByName(roots.toDF("a", "b")))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are separated by ASCII white space, with A-Z in lower case; a text
    with fewer than ``words`` words is one shingle.  Texts whose sets are at
    least ``percent`` similar are linked, and ``component_id`` is the smallest
    id that links lead to.  Texts without words, null ones included, are linked
    with nothing.  ``kept`` marks rows whose id is that of their component, so
    repeated ids stay or go together.  Null ids are never the smallest; an
    empty table gives an empty result.
    """
    texts = materialize(
        docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")),
        "near-documents",
    )
    return group_texts(texts, words, percent)


def group_texts(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`near_copies` of a stored table ``row_no, doc_id, text`` whose row numbers are unique."""
    signed = materialize(sign_texts(texts, words, bands_needed(percent)), "near-signatures")
    classes = materialize(
        signed.filter(F.col("n_shingles") > 0)
        .groupBy("shingles_digest")
        .agg(
            F.min("row_no").alias("class_id"),
            F.min("doc_id").alias("least_id"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("bands").alias("bands"),
        ),
        "near-classes",
    )
    roots = linked_classes(classes, texts, words, percent)
    rooted = classes.select("shingles_digest", "class_id", "least_id").join(roots, F.col("class_id") == F.col("node"), "left")
    rooted = rooted.select("shingles_digest", "least_id", F.coalesce("root", "class_id").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = rooted.join(least, "root").select("shingles_digest", "component_id")
    # Texts without words share a digest that no class has.
    return signed.drop("bands").join(found, "shingles_digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when only the first of each near-duplicate component does, unchanged."""
    stored = numbered(docs, "near-documents")
    texts = stored.select("row_no", F.col("row_no").alias("doc_id"), text_of("doc.text").alias("text"))
    found = group_texts(texts, words, percent)
    return rows_of(stored, found.filter("kept").select(F.col("doc_id").alias("row_no")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of ``documents``: shingles of three words, 85 percent similar."""
    return near_copies(read_table(spark, folder, "documents"), words=3, percent=85)
