"""The language of whole documents, from a byte-level recurrent network.

The network reads each word of a text as a byte string, from both ends, and
labels every position; a document's probabilities are the mean over all its
positions.  Since a word is read the same way wherever it stands, each batch
reads its distinct words once and counts how often every document holds them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm import gru
from logwarden.llm.tables import read_table

#: The language of a text that has no letters.
UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
#: A longer word is read in consecutive parts of so many bytes.
LONGEST = 24


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: gru.Weights


def words_of(text: str) -> list[str]:
    """The runs of letters of a text; fractions and superscripts are word characters but no letters."""
    return [
        run for word in WORD.findall(text) for run in ((word,) if word.isalpha() else "".join(c if c.isalpha() else " " for c in word).split())
    ]


def word_parts(word: str) -> list[bytes]:
    """A word's bytes in parts of at most ``LONGEST``."""
    raw = word.encode("utf-8", "replace")
    return [raw[i : i + LONGEST] for i in range(0, len(raw), LONGEST)]


def train_language_model(labelled: DataFrame, documents_per_language: int = 500, characters: int = 2000) -> LanguageModel:
    """Fits the network on the columns ``text`` and ``lang`` of a bounded sample.

    The sample is the first ``characters`` of up to ``documents_per_language``
    different texts of each language, picked by a hash of the text.  Rows without text or
    language take no part.  Without any labelled row the model knows no language.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    sample = (
        labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
        .select("lang", F.substring("text", 1, characters).alias("text"))
        .distinct()
        .withColumn("nth", F.row_number().over(order))
        .filter(F.col("nth") <= documents_per_language)
        .select("lang", "text")
        .toPandas()
    )
    # Sorted, so that a model does not depend on the order in which rows arrive.
    sample = sample.sort_values(["lang", "text"])
    languages = sorted(sample["lang"].unique())
    parts, labels = [], []
    for lang, text in zip(sample["lang"], sample["text"]):
        own = [p for w in words_of(text.lower()) for p in word_parts(w)]
        parts += own
        labels += [languages.index(lang)] * len(own)
    if not parts:
        return LanguageModel([], {})
    return LanguageModel(languages, gru.train(parts, np.array(labels), len(languages)))


def word_chances(model: LanguageModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the sum of its positions' label probabilities, and how many positions it has."""
    by_length = defaultdict(list)
    for i, word in enumerate(words):
        for part in word_parts(word):
            by_length[len(part)].append((i, part))
    sums, places = np.zeros((len(words), len(model.languages))), np.zeros(len(words))
    for length, entries in by_length.items():
        for at in range(0, len(entries), 2048):
            chunk = entries[at : at + 2048]
            text = np.frombuffer(b"".join(p for _, p in chunk), np.uint8).reshape(-1, length)
            rows = np.array([i for i, _ in chunk])
            np.add.at(sums, rows, gru.label_positions(model.weights, text)[0].sum(axis=1))
            np.add.at(places, rows, length)
    return sums, places


def predict_texts(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    """Language and its probability for each text."""
    index: dict[str, int] = {}
    held = []
    for text in texts:
        words = words_of(text.lower()) if text else []
        held.append(np.array([index.setdefault(w, len(index)) for w in words], np.int32))
    if not index or not model.languages:
        return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))})
    sums, places = word_chances(model, list(index))
    out = []
    for words in held:
        if len(words):
            chance = sums[words].sum(axis=0) / places[words].sum()
            best = int(chance.argmax())
            out.append((model.languages[best], min(1.0, float(chance[best]))))
        else:
            out.append((UNDETERMINED, 0.0))
    return pd.DataFrame(out, columns=["lang", "score"])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) for a text column; null and letterless texts are ``und`` with score 0."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return predict_texts(model, texts)

    return predict(text)


def known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages, unchanged.

    Rows whose text is null or has no letter go, and so do those on whose
    language the model is less sure than ``least_score``.
    """
    guess = language_of(F.col("text").cast("string"), model)
    names = [F.col(f"doc.`{c}`") for c in docs.columns]
    return (
        docs.select(F.struct("*").alias("doc"), guess.alias("guess"))
        .filter((F.col("guess.lang") != UNDETERMINED) & (F.col("guess.score") >= least_score))
        .select(*names)
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    """A model from the labelled documents that are not held out."""
    return train_language_model(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every one of ``documents``, with the held-out ones marked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    guess = language_of(F.col("text"), train_on_documents(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score")
    )
