"""Hard negatives for contrastive training, found exactly through an inverted multi-index.

An anchor's positives are its nearest rows of the same label; its hard negatives
are rows of other labels that score almost, but not quite, as high as a positive.

The index cuts every vector into two halves and has a small codebook for each.
A row lies in the cell of its two nearest codes.  The inner product of a query
with any row of a cell is at most the sum of two half-bounds: query times code
plus query length times the code's radius.  A heap over the two sorted lists of
half-bounds visits the cells in order of that sum, and a search ends as soon as
no unvisited cell can hold a row that would change its result.

Spark deals out blocks of the index against blocks of anchors and merges what
each finds, so no task holds all rows on either side.  The codebooks are fitted
on a bounded sample; they steer only the order of visits, never the result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import materialize

#: Codes of each half, and rows that the codebooks are fitted on.
CODES, FITTED_ROWS = 8, 10_000
#: Rows of an index block and of an anchor block.
BLOCK_ROWS, ANCHOR_ROWS = 16_384, 1024
#: Rows visited before a search first asks whether it may end; then twice as many each time.
READ = 512

Codebooks = dict[int, tuple[np.ndarray, np.ndarray]]
INDEX = "width int, row_nos binary, vec_ids binary, labels binary, matrix binary, starts binary, radii binary"


def labelled_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """``row_no, vec_id, label, vector`` of the usable rows: each component x as floor(scale * x).

    Rows without an id or a label, and vectors that are null, empty or hold a
    null or non-finite component, are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & finite
    return materialize(
        table.filter(usable).select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_col).cast("long").alias("vec_id"),
            F.col(label_col).cast("long").alias("label"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        ),
        "labelled-vectors",
    )


def _nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.argmax(points @ codes.T - (codes * codes).sum(axis=1) / 2, axis=1)


def _codebook(points: np.ndarray, codes: int, rounds: int = 10) -> np.ndarray:
    """k-means from evenly spaced points."""
    found = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        near = _nearest(points, found)
        found = np.stack([points[near == c].mean(axis=0) if (near == c).any() else found[c] for c in range(len(found))])
    return found


def fit_codebooks(vectors: DataFrame, codes: int = CODES, rows: int = FITTED_ROWS) -> Codebooks:
    """Two codebooks for each vector length, from the ``rows`` rows that come first by a hash of their number."""
    sample = vectors.orderBy(F.xxhash64("row_no"), "row_no").limit(rows).select("vector").toPandas()["vector"]
    books = {}
    for width, same in sample.groupby(sample.map(len)):
        points = np.stack(same.to_numpy()).astype(float)
        books[width] = (_codebook(points[:, : width // 2], codes), _codebook(points[:, width // 2 :], codes))
    return books


def _books(codebooks: Codebooks, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The codebooks of a length; one code at the origin for a length that the sample lacked."""
    return codebooks.get(width) or (np.zeros((1, width // 2)), np.zeros((1, width - width // 2)))


def build_index(vectors: DataFrame, codebooks: Codebooks, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The stored index: blocks of rows in the order of their cells, with each code's radius in the block."""
    raw = lambda values, kind="<i8": np.asarray(values, kind).tobytes()

    def packed(table: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for width, same in table.groupby(table["vector"].map(len)):
            matrix = np.stack(same["vector"].to_numpy())
            books, halves = _books(codebooks, width), (matrix[:, : width // 2], matrix[:, width // 2 :])
            codes = [_nearest(half, book) for half, book in zip(halves, books)]
            radii = []
            for half, book, code in zip(halves, books, codes):
                # A code that no row of the block uses stays out of the search.
                radius = np.full(len(book), -np.inf)
                np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
                radii.append(radius)
            cell = codes[0] * len(books[1]) + codes[1]
            order = np.argsort(cell, kind="stable")
            starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))
            ordered = same.iloc[order]
            rows.append((width, raw(ordered["row_no"]), raw(ordered["vec_id"]), raw(ordered["label"]), raw(matrix[order]), raw(starts), raw(np.concatenate(radii), "<f8")))
        return pd.DataFrame(rows, columns=["width", "row_nos", "vec_ids", "labels", "matrix", "starts", "radii"])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) >= block_rows:
                yield packed(held[:block_rows])
                held = held[block_rows:]
        if held is not None and len(held):
            yield packed(held)

    return materialize(vectors.mapInPandas(gather, INDEX).withColumn("block", F.monotonically_increasing_id()), "multi-index")


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs of finite half-bounds by falling sum: the sum and the two places."""
    by_first, by_second = (np.argsort(-x, kind="stable")[: int(np.isfinite(x).sum())] for x in (first, second))
    heap = [(-(first[by_first[0]] + second[by_second[0]]), 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, int(by_first[i]), int(by_second[j])
        # Each pair is reached once: along its row, which starts from the row before.
        if j + 1 < len(by_second):
            heapq.heappush(heap, (-(first[by_first[i]] + second[by_second[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(by_first):
            heapq.heappush(heap, (-(first[by_first[i + 1]] + second[by_second[0]]), i + 1, 0))


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, row, codebooks: Codebooks):
        number = lambda raw, kind="<i8": np.frombuffer(raw, kind)
        self.row_nos, self.vec_ids, self.labels = number(row.row_nos), number(row.vec_ids), number(row.labels)
        self.matrix, self.starts = number(row.matrix).reshape(-1, row.width), number(row.starts)
        self.books = _books(codebooks, row.width)
        self.radii = np.split(number(row.radii, "<f8"), [len(self.books[0])])
        self.largest, self.matrices = int(np.abs(self.matrix).max()), {}

    def exact(self, query: np.ndarray) -> np.ndarray:
        """The matrix in the smallest type whose products with the query are exact."""
        reach = int(np.abs(query).sum()) * self.largest
        kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
        if kind not in self.matrices:
            self.matrices[kind] = self.matrix.astype(kind)
        return self.matrices[kind]

    def visit(self, query: np.ndarray, least: Callable[[np.ndarray, np.ndarray], float]) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of rows, cell by cell, until no other row scores ``least(places, scores)`` or more."""
        half = len(query) // 2
        # Sums of floats may be off by far less than the 0.5 between a bound and the next whole score.
        bounds = [book @ q + np.linalg.norm(q) * radius + 0.25 for q, book, radius in zip((query[:half], query[half:]), self.books, self.radii)]
        matrix, starts = self.exact(query), self.starts.tolist()
        query, spans, products, read, ask = query.astype(matrix.dtype), [], [], 0, READ

        def so_far() -> tuple[np.ndarray, np.ndarray]:
            return np.concatenate([np.arange(a, b) for a, b in spans]), np.concatenate(products).astype(np.int64)

        for bound, i, j in cells_by_bound(*bounds):
            cell = i * len(self.books[1]) + j
            start, end = starts[cell], starts[cell + 1]
            if end == start:
                continue
            if read >= ask:
                if bound < least(*so_far()):
                    break
                ask = 2 * read
            spans.append((start, end))
            products.append(matrix[start:end] @ query)
            read += end - start
        return so_far()

    def best(self, places: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best of some rows, ties by id."""
        first = np.lexsort((self.vec_ids[places], -scores))[:k]
        return self.vec_ids[places[first]], scores[first]


def _kth(scores: np.ndarray, k: int, otherwise: float) -> float:
    return float(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else otherwise


def _met(index: DataFrame, anchors: DataFrame, codebooks: Codebooks, find: Callable[[Block, object], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``find`` gives for each anchor in each block of the index."""
    numbered = materialize(anchors.withColumn("at", F.monotonically_increasing_id()), "anchors")
    asked = numbered.groupBy(F.expr(f"at div {ANCHOR_ROWS}").alias("group"), F.size("vector").alias("width")).agg(
        F.collect_list(F.struct(*anchors.columns)).alias("anchors")
    )
    columns = [part.split()[0] for part in schema.split(",")]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = Block(row, codebooks)
                yield pd.DataFrame([found for anchor in row.anchors for found in find(block, anchor)], columns=columns)

    # Blocks of anchors go to every lane, each block of the index to one.  They are shuffled
    # there: a broadcast would hold the anchors of all lanes in Spark's driver.
    lanes = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.withColumn("lane", F.pmod(F.hash("block"), F.lit(lanes)))
        .join(asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).hint("merge"), ["lane", "width"])
        .drop("lane", "block", "group")
        .mapInPandas(search, schema)
    )


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    codebooks: Codebooks | None = None,
) -> DataFrame:
    """The best-scoring rows of other labels that stay within a share of a positive's score.

    Both tables are :func:`labelled_vectors`; scores are integer inner products,
    ties go to the smaller id.  Each anchor meets its ``positives`` best other
    rows of the same label (all, if fewer), and for each of them the
    ``negatives`` best rows of other labels that score from ``low`` to ``high``
    percent of it.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    An anchor without positives, and a positive without rows in the range, such
    as one with a negative score, give no rows.  Vectors of different lengths do
    not meet.  Rows that repeat an id are rows of their own.  An empty table
    gives none.
    """
    codebooks = codebooks if codebooks is not None else fit_codebooks(vectors)
    index = build_index(vectors, codebooks)

    def find_positives(block: Block, anchor) -> Iterator[tuple]:
        same = lambda places: (block.labels[places] == anchor["label"]) & (block.row_nos[places] != anchor["row_no"])
        places, scores = block.visit(np.asarray(anchor["vector"]), lambda at, found: _kth(found[same(at)], positives, -math.inf))
        kept = same(places)
        for vec_id, score in zip(*block.best(places[kept], scores[kept], positives)):
            yield anchor["row_no"], vec_id, score

    def find_negatives(block: Block, anchor) -> Iterator[tuple]:
        spans = [(p, -(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["positives"]]
        spans = [span for span in spans if span[1] <= span[2]]
        if not spans:
            return
        other = lambda places: block.labels[places] != anchor["label"]

        def least(places: np.ndarray, scores: np.ndarray) -> float:
            scores = scores[other(places)]
            return min(_kth(scores[(scores >= a) & (scores <= b)], negatives, a) for _, a, b in spans)

        places, scores = block.visit(np.asarray(anchor["vector"]), least)
        for positive, a, b in spans:
            kept = other(places) & (scores >= a) & (scores <= b)
            for vec_id, score in zip(*block.best(places[kept], scores[kept], negatives)):
                yield anchor["row_no"], anchor["vec_id"], positive["nth"], positive["vec_id"], positive["score"], vec_id, score

    found = _met(index, anchors, codebooks, find_positives, "row_no long, vec_id long, score long")
    order = Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
    nearest = found.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= positives)
    nearest = nearest.groupBy("row_no").agg(F.collect_list(F.struct("nth", "vec_id", "score")).alias("positives"))
    schema = "row_no long, anchor_id long, nth int, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _met(index, anchors.join(nearest, "row_no"), codebooks, find_negatives, schema)
    order = Window.partitionBy("row_no", "nth").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
