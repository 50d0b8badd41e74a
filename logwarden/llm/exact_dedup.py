"""Exact duplicates by an extendible-hash index kept in shared files.

Texts that are equal once ASCII white space is deleted form one group.  The
index works as an extendible hash table does, with Spark tasks as the owners
of its buckets:

* every document writes a small entry with two fingerprints of its text;
* a directory of key prefixes doubles its depth wherever a bucket would hold
  more than ``bucket_keys`` keys, so buckets stay of even size;
* each bucket is one key range in its own file, written by one owner task, and
  holds one row per distinct text: copies are counted before they are moved,
  so a text that fills a third of the table is one row per task;
* texts under one key are compared byte by byte.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.tables import SPACES, numbered, read_table, rows_of, text_of
from logwarden.session import materialize, new_output_dir


def without_spaces(text: Column) -> Column:
    """The text after deleting every ASCII white-space character."""
    return reduce(lambda t, space: F.replace(t, F.lit(space)), SPACES, text)


def bucket_directory(keys: DataFrame, bucket_keys: int, max_depth: int) -> DataFrame:
    """Slot of the directory -> bucket, for slots made of the keys' first ``max_depth`` bits.

    A bucket of depth d covers all slots that share their first d bits.  It
    starts as one bucket of depth 0 and splits in two until it holds at most
    ``bucket_keys`` keys or has used all bits.  At most 2 ** max_depth rows.
    """
    slots = keys.groupBy("slot").agg(F.count("*").alias("n"))
    levels = slots.select(
        "slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth")
    ).withColumn("prefix", F.expr(f"shiftright(slot, {max_depth} - depth)"))
    held = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
    fitting = levels.join(held, ["depth", "prefix"]).filter(
        (F.col("held") <= bucket_keys) | (F.col("depth") == max_depth)
    )
    # Numbered as the nodes of a binary tree, so buckets of different depths never share a number.
    return fitting.groupBy("slot").agg(F.min("depth").alias("depth")).select(
        "slot", F.expr(f"cast(shiftleft(1, depth) + shiftright(slot, {max_depth} - depth) as int)").alias("bucket")
    )


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_keys: int = 20_000,
    max_depth: int = 14,
) -> DataFrame:
    """One row per row of ``docs`` with the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, bucket``.  Of
    equal texts the one with the most code points stays, then the smallest id
    (a null id counts as the largest), then the first of repeated rows.  Null
    text is empty text; all empty texts form one group.  An empty table gives
    an empty result.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    plain = without_spaces(text_of(text_col))
    entries = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_col).alias("doc_id"),
            F.sha2(plain, 256).alias("text_sha256"),
            F.xxhash64(plain).alias("address"),
            F.char_length(text_of(text_col)).alias("n_chars"),
        ),
        "dedup-entries",
    )
    key = ["text_sha256", "address"]
    slot = F.expr(f"cast(shiftright(conv(substring(text_sha256, 1, 4), 16, 10), {16 - max_depth}) as int)")
    order = F.struct(
        (-F.col("n_chars")).alias("longest"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("row_no")
    )
    keys = entries.groupBy(*key).agg(F.count("*").alias("group_size"), F.min(order).alias("first")).withColumn("slot", slot)

    # The text itself is part of the grouping key, so Spark compares whole texts.
    texts = (
        docs.select(plain.alias("plain"))
        .select(F.sha2("plain", 256).alias("text_sha256"), F.xxhash64("plain").alias("address"), "plain")
        .groupBy(*key, "plain")
        .agg(F.lit(1).alias("one"))
        .groupBy(*key)
        .agg(F.count("*").alias("texts"))
    )
    index = (
        keys.join(texts, key)
        .join(F.broadcast(bucket_directory(keys, bucket_keys, max_depth)), "slot")
        .select(
            *key,
            F.when(F.col("texts") == 1, F.col("group_size"))
            .otherwise(F.raise_error(F.lit("different texts share both fingerprints")).cast("long"))
            .alias("group_size"),
            F.col("first.doc_id").alias("keep_id"),
            F.col("first.row_no").alias("keep_row"),
            "bucket",
        )
    )
    path = new_output_dir(spark, "dedup-index")
    index.repartition("bucket").sortWithinPartitions("bucket", *key).write.partitionBy("bucket").parquet(path)
    stored = spark.read.schema(index.schema).parquet(path)
    return entries.join(stored, key).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row_no") == F.col("keep_row")).alias("kept"),
        "text_sha256",
        "bucket",
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when only one of each group of equal texts does, unchanged."""
    stored = numbered(docs, "dedup-documents")
    found = exact_copies(stored, "row_no", "doc.text")
    return rows_of(stored, found.filter("kept").select(F.col("doc_id").alias("row_no")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate groups of the ``documents`` table."""
    return exact_copies(read_table(spark, folder, "documents"))
