"""Small helpers the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.session import materialize

#: The ASCII white-space characters that separate words: space and tab to carriage return.
SPACES = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_of(column: str) -> Column:
    """The column as text, a null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` stored as a unique ``row_no`` beside the row as the struct ``doc``.

    The number tells repeated and null ids apart, and the struct keeps any
    column name from clashing with it.  Numbers are written, not recomputed,
    because a second read of the same files may be split differently.
    """
    return materialize(docs.select(F.monotonically_increasing_id().alias("row_no"), F.struct("*").alias("doc")), name)


def rows_of(stored: DataFrame, row_nos: DataFrame) -> DataFrame:
    """The original rows of a :func:`numbered` table whose number is in ``row_nos``."""
    return stored.join(row_nos.select("row_no"), "row_no", "left_semi").select("doc.*")
