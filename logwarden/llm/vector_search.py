"""Exact nearest vectors by inner product through vector-approximation files.

Every component is an integer.  The approximation file keeps, for a block of
vectors, only the coarse cell of each component; from it follow a lower and an
upper bound of a vector's inner product with any query.  Per block, the scan
bounds all vectors, then reads exact vectors in order of falling upper bound
until the k-th best exact score is at least the next upper bound.  Spark deals
out blocks of vectors against blocks of queries and merges their best rows, so
no task holds the whole table on either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.tables import read_table
from logwarden.session import materialize


def blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors gathered into blocks of about ``rows``, each one row with parallel arrays."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame(columns=["row_no", "vec_id", "vector"])
        for batch in batches:
            held = pd.concat([held, batch]) if len(held) else batch
            while len(held) >= rows:
                yield packed(held[:rows])
                held = held[rows:]
        if len(held):
            yield packed(held)

    def packed(table: pd.DataFrame) -> pd.DataFrame:
        raw = lambda values: np.asarray(values, "<i8").tobytes()
        return pd.DataFrame(
            [
                (width, raw(same["row_no"]), raw(same["vec_id"]), raw(np.stack(same["vector"].to_numpy())))
                for width, same in table.groupby(table["vector"].map(len))
            ],
            columns=["width", "row_nos", "vec_ids", "matrix"],
        )

    gathered = vectors.mapInPandas(gather, "width int, row_nos binary, vec_ids binary, matrix binary")
    return materialize(gathered.withColumn("block", F.monotonically_increasing_id()), name)


def search_block(vectors: np.ndarray, queries: np.ndarray, k: int, cell: int) -> Iterator[np.ndarray]:
    """For each query, the places of a superset of the block's best k vectors: all that tie or beat the k-th.

    ``cell`` is the width of an approximation's cells.
    """
    cells = np.floor_divide(vectors, cell).astype(np.float64)
    lows = cells * cell
    # A component lies between its cell's floor and that plus cell - 1.
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    base = queries.astype(np.float64) @ lows.T
    uppers = base + (positive.sum(axis=1) * (cell - 1))[:, None]
    lowers = base + (negative.sum(axis=1) * (cell - 1))[:, None]
    n = len(vectors)
    for q, upper, lower in zip(queries, uppers, lowers):
        certain = np.partition(lower, n - k)[n - k] if n > k else -np.inf
        near = np.flatnonzero(upper >= certain)
        near = near[np.argsort(-upper[near], kind="stable")]
        scores, read = np.zeros(0, np.int64), 0
        while read < len(near):
            step = near[read : read + 16 * k]
            scores = np.append(scores, vectors[step] @ q)
            read += len(step)
            if read < len(near) and len(scores) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > upper[near[read]]:
                break
        yield np.stack([near[:read], scores])


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_rows: int = 4096,
    query_rows: int = 512,
    cell: int = 8,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's k highest integer inner products.

    Both tables hold ``row_no, vec_id, vector`` with an integer array; a query
    never meets its own ``row_no``, but does meet other rows that repeat its
    id.  Ties go to the smaller id.  Vectors of another length than the query's
    are not comparable and take no part.  Fewer than k candidates give fewer
    rows; an empty table gives none.
    """
    stored = blocks(vectors, block_rows, "vector-blocks")
    asked = blocks(queries, query_rows, "query-blocks").select(
        "width", F.col("row_nos").alias("q_rows"), F.col("vec_ids").alias("q_ids"), F.col("matrix").alias("q_matrix")
    )
    number = lambda raw: np.frombuffer(raw, "<i8")

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples(index=False):
                rows, ids, matrix = number(b.row_nos), number(b.vec_ids), number(b.matrix).reshape(-1, b.width)
                q_rows, q_ids, q_matrix = number(b.q_rows), number(b.q_ids), number(b.q_matrix).reshape(-1, b.width)
                out = []
                # One more than k, since the query itself may be among them.
                for row, query_id, (at, scores) in zip(q_rows, q_ids, search_block(matrix, q_matrix, k + 1, cell)):
                    other = rows[at] != row
                    at, scores = at[other], scores[other]
                    first = np.lexsort((ids[at], -scores))[:k]
                    out.append(pd.DataFrame({"query_row": row, "query_id": query_id, "vec_id": ids[at[first]], "score": scores[first]}))
                if out:
                    yield pd.concat(out)

    # Blocks of the stated queries go to every lane, blocks of all vectors to one lane each.
    # They are shuffled there: a broadcast would hold the queries of all lanes in Spark's driver.
    lanes = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = stored.withColumn("lane", F.pmod(F.hash("block"), F.lit(lanes))).join(
        asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).hint("merge"), ["lane", "width"]
    ).select("width", "row_nos", "vec_ids", "matrix", "q_rows", "q_ids", "q_matrix")
    found = met.mapInPandas(best, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def whole_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``row_no, vec_id, vector``: each component x as floor(scale * x).

    Vectors that are null or empty, or hold a null or a non-finite component,
    are left out, and so are rows without an id.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return materialize(
        table.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite).select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_col).cast("long").alias("vec_id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        ),
        "whole-vectors",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest of all ``embeddings`` to every fiftieth one."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
