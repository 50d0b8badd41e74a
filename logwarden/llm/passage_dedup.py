"""Removes passages that occur more than once anywhere in a corpus.

A window of consecutive words is repeated if its word sequence also starts
somewhere else.  Recompression gives every window an anchor that equal windows
share, and neighbouring windows mostly share one too, so the corpus is compared
by anchors, of which there are far fewer than words:

1. Each anchor is named twice: by all words of the windows it stands for, and by
   the few words that lie in every one of them.  If the first name occurs twice,
   all its windows are repeated.  If not even the second does, none is.
2. What is left lies at the ends of repeated passages.  There, single windows
   are named and counted.

Names are counted before they are moved, so a passage in a third of all
documents is one row per task, and only places of names that occur once travel
back to their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.recompression import anchor_names, anchors, stretch_names
from logwarden.llm.superminhash import mixed, word_hashes
from logwarden.llm.tables import read_table, text_of
from logwarden.session import materialize

#: Two independent hashes of a text, which stand for it while its anchors are compared.
KEY = ["text_key", "text_check"]


def anchor_ranges(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text with the first and last window that each stands for."""
    of_window = anchors(words, window)
    first = np.flatnonzero(np.append(True, of_window[1:] != of_window[:-1]))
    return of_window[first], first, np.append(first[1:], len(of_window)) - 1


def name_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``text_key, text_check, place, name, inner, anchors``: both names of every anchor, and how many its text has."""

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, check, text in batch.itertuples(index=False):
                words = word_hashes(text)
                if len(words) < window:
                    continue
                places, first, last = anchor_ranges(words, window)
                windows = stretch_names(words, window)
                # The first and the last window together hold every word of the range.
                whole = mixed(mixed(windows[first] + (last - first).astype(np.uint64)) + windows[last] * np.uint64(3))
                inner = anchor_names(words, window, places)
                out.append((key, check, places, whole.view(np.int64), inner.view(np.int64)))
            if out:
                keys, checks, places, wholes, inners = zip(*out)
                sizes = [len(p) for p in places]
                yield pd.DataFrame(
                    {
                        "text_key": np.repeat(keys, sizes),
                        "text_check": np.repeat(checks, sizes),
                        "place": np.concatenate(places).astype(np.int32),
                        "name": np.concatenate(wholes),
                        "inner": np.concatenate(inners),
                        "anchors": np.repeat(sizes, sizes).astype(np.int32),
                    }
                )

    return texts.mapInPandas(name, "text_key long, text_check long, place int, name long, inner long, anchors int")


def counted_names(named: DataFrame, *others: str) -> DataFrame:
    """Each distinct ``name`` with the sum of ``n`` and one of the places where it occurs."""
    kept = [*KEY, "place", *others]
    counted = named.groupBy("name").agg(F.sum("n").alias("n"), F.min(F.struct(*kept)).alias("at"))
    return counted.select("n", "at.*")


def name_end_windows(texts: DataFrame, window: int) -> DataFrame:
    """``text_key, text_check, place, name, n`` of the windows of the anchors in ``ends`` and ``others``.

    Those of ``others``, which are known to occur twice, count as two.
    """

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, check, text, ends, others in batch.itertuples(index=False):
                words = word_hashes(text)
                of_window = anchors(words, window)
                times = np.isin(of_window, ends) + 2 * np.isin(of_window, others)
                at = np.flatnonzero(times)
                names = stretch_names(words, window)[at].view(np.int64)
                yield pd.DataFrame(
                    {"text_key": key, "text_check": check, "place": at.astype(np.int32), "name": names, "n": times[at]}
                )

    return texts.select(*KEY, "text", "ends", "others").mapInPandas(
        name, "text_key long, text_check long, place int, name long, n long"
    )


def cut_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` from texts with their ``singles``, ``ends``, ``end_singles`` and ``anchors``.

    Most texts are repeated nowhere or, being copies, everywhere; only the others' anchors are found again.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            columns = batch[["text", "singles", "ends", "end_singles", "anchors"]]
            for text, singles, ends, end_singles, count in columns.itertuples(index=False):
                words = text.encode("utf-8", "surrogatepass").split()
                no_ends = ends is None or not len(ends)
                if len(words) >= window and no_ends and (singles is None or not len(singles)):
                    rows.append((len(words), len(words), ""))
                    continue
                if len(words) < window or no_ends and len(singles) == count:
                    rows.append((len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")))
                    continue
                of_window = anchors(word_hashes(text), window)
                listed = lambda places: np.zeros(0, int) if places is None else places
                repeated = ~np.isin(of_window, listed(singles))
                at_ends = np.isin(of_window, listed(ends))
                at_ends[listed(end_singles)] = False
                edges = np.zeros(len(words) + 1, int)
                starts = np.flatnonzero(repeated | at_ends)
                edges[starts] += 1
                np.subtract.at(edges, starts + window, 1)
                keep = np.cumsum(edges[:-1]) == 0
                kept = b" ".join([w for w, stays in zip(words, keep.tolist()) if stays])
                rows.append((len(words), int((~keep).sum()), kept.decode("utf-8", "surrogatepass")))
            found = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"], index=batch.index)
            yield pd.concat([batch["doc_id"], found], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "singles", "ends", "end_singles", "anchors").mapInPandas(
        cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string"
    )


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs``.

    Every word inside a repeated window goes, all occurrences alike; the kept
    words are joined by one space.  ASCII white space separates words.  Texts
    shorter than a window and null texts lose nothing; a repeated row repeats
    all its windows.  An empty table gives an empty result.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        text_of(text_col).alias("text"),
        F.xxhash64(text_of(text_col)).alias("text_key"),
        F.xxhash64(F.lit("check"), text_of(text_col)).alias("text_check"),
    )
    named = name_anchors(texts.select(*KEY, "text"), window).withColumn("n", F.lit(1))
    counted = materialize(counted_names(named, "inner", "anchors"), "passage-anchors")
    # Anchors that agree inside but not as a whole, one of them found once: ends of repeated passages.
    unclear = counted.groupBy("inner").agg(F.count("*").alias("wholes"), F.min("n").alias("least"))
    unclear = unclear.filter((F.col("wholes") > 1) & (F.col("least") == 1)).select("inner", F.lit(True).alias("unclear"))
    once, open_ = F.col("n") == 1, F.col("unclear").isNotNull()
    listed = lambda which, name: F.collect_list(F.when(which, F.col("place"))).alias(name)
    places = materialize(
        counted.join(unclear, "inner", "left")
        .filter(once | open_)
        .groupBy(*KEY)
        .agg(listed(once, "singles"), listed(once & open_, "ends"), listed(~once & open_, "others"), F.max("anchors").alias("anchors")),
        "passage-places",
    )
    with_ends = places.filter((F.size("ends") > 0) | (F.size("others") > 0)).select(*KEY, "ends", "others").hint("merge")
    texts_with_ends = texts.join(with_ends, KEY)
    windows = name_end_windows(texts_with_ends, window)
    end_singles = materialize(
        counted_names(windows).filter(F.col("n") == 1).groupBy(*KEY).agg(F.collect_list("place").alias("end_singles")), "passage-ends"
    )
    found = places.join(end_singles, KEY, "left").hint("merge")
    return cut_repeats(texts.join(found, KEY, "left"), window)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of ``documents`` without passages of 35 words or more that occur twice."""
    return remove_repeated_passages(read_table(spark, folder, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
