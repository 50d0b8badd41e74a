"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; its result
is written as Parquet and read again as the next stage's ``docs``.  All stages
but the last return documents with the columns they came with.

A stage stages tables of its own.  Once its result is written and read again,
nothing needs them, so the next stage deletes them and the disk holds those of
one stage at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from logwarden.llm.exact_dedup import without_exact_copies
from logwarden.llm.language_id import known_language, train_on_documents
from logwarden.llm.near_dedup import without_near_copies
from logwarden.llm.packing import pack_documents
from logwarden.llm.secret_scan import redact
from logwarden.llm.vocabulary import default_file
from logwarden.session import materialize, release, staged_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_last_staged: list[str] = []


def releasing(stage: Stage) -> Stage:
    """The stage, which first deletes the tables that the stage before it staged."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        release(docs, _last_staged)
        before = set(staged_tables())
        result = stage(spark, docs, folder)
        _last_staged[:] = [path for path in staged_tables() if path not in before]
        return result

    return run_stage


@releasing
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or in no language the labelled ones teach."""
    return known_language(docs, train_on_documents(docs))


@releasing
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return without_exact_copies(docs)


@releasing
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_copies(docs)


@releasing
def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets inside the texts; every document stays."""
    return redact(docs)


@releasing
def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return pack_documents(docs, default_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
