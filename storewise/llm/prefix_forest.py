"""Nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a string of bits, one per random plane, and keeps
the strings of a block of vectors in a sorted array. A query finds the vectors
that share its longest prefix in each tree, then goes up one bit at a time in
all trees at once, until it has enough candidates; these are compared exactly.

How many are enough is measured: on a bounded sample the forest is held against
a full comparison, and candidates are added until it finds the wanted share of
the true neighbours. Where vectors have no structure that planes can catch,
that is most of a block, and the search stays right at the cost of time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.llm.vectors import comparable, matrix

TREES = 12
BITS = 32
#: Vectors indexed together, and queries sent to them together.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000
#: Vectors on which the number of candidates is measured, and how many of them are queries.
SAMPLE_VECTORS = 10_000
SAMPLE_QUERIES = 200


class Forest:
    """Sorted arrays of hash strings over the rows of a matrix."""

    def __init__(self, rows: np.ndarray, planes: np.ndarray, centre: np.ndarray):
        self.rows, self.planes, self.centre = rows, planes, centre
        codes = self._codes(rows)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def _codes(self, rows: np.ndarray) -> np.ndarray:
        bits = (rows - self.centre) @ self.planes > 0
        return bits.reshape(len(rows), -1, BITS).astype(np.int64).transpose(1, 0, 2) @ (1 << np.arange(BITS)[::-1])

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """Row numbers for each query: the first depth at which all trees together hold ``wanted`` rows."""
        codes = self._codes(queries)
        low, high = np.zeros((2, *codes.shape), dtype=np.int64)
        open_ = np.ones(len(queries), dtype=bool)
        for depth in range(BITS, -1, -1):
            prefix = codes >> (BITS - depth) << (BITS - depth)
            for tree, codes_here in enumerate(self.sorted):
                low[tree, open_] = np.searchsorted(codes_here, prefix[tree, open_])
                high[tree, open_] = np.searchsorted(codes_here, prefix[tree, open_] + (1 << (BITS - depth)))
            open_ &= (high - low).sum(axis=0) < wanted
            if not open_.any():
                break
        found = []
        for query in range(len(queries)):
            chosen = np.zeros(len(self.rows), dtype=bool)
            for tree in range(len(self.sorted)):
                chosen[self.order[tree, low[tree, query] : high[tree, query]]] = True
            found.append(np.flatnonzero(chosen))
        return found


def nearest(rows: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and Euclidean distances of the ``k`` nearest rows; ties go to the smaller id."""
    distance = np.sqrt(((rows - query) ** 2).sum(axis=1))
    if len(rows) > k:
        within = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
    else:
        within = np.arange(len(rows))
    within = within[np.lexsort((ids[within], distance[within]))][:k]
    return within, distance[within]


def wanted_share(sample: np.ndarray, planes: np.ndarray, centre: np.ndarray, k: int, recall: float) -> float:
    """The smallest tried number of candidates, as a share of the rows, that finds ``recall`` of the true neighbours."""
    forest, ids = Forest(sample, planes, centre), np.arange(len(sample))
    queries = sample[:SAMPLE_QUERIES]
    true = [set(nearest(sample, ids, q, k + 1)[0]) - {i} for i, q in enumerate(queries)]
    total, share = sum(map(len, true)), 0.01
    while share < TREES:
        found = forest.candidates(queries, int(share * len(sample)) + k)
        if sum(len(t.intersection(f.tolist())) for t, f in zip(true, found, strict=True)) >= recall * total:
            return share
        share *= 1.4
    return float(TREES)


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n)).cast("int")


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of the ``queries``, but for the query's own id.

    Both need ``vec_id`` and ``embedding``; other columns are ignored. Vectors
    without a direction take no part on either side. Rows: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score`` (Euclidean distance in double
    precision), ties to the smaller id; fewer than ``k`` if there are fewer
    vectors, none if there are none. Every vector is indexed. Repeated ids
    are repeated vectors.
    """
    vectors, queries = materialize(comparable(vectors), "forest-vectors"), materialize(comparable(queries), "forest-queries")
    # A bounded sample in an order that has nothing to do with the vectors.
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).toArrow()
    schema = "query_id long, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = matrix(sample["embedding"])
    planes = np.random.default_rng(7).normal(size=(rows.shape[1], TREES * BITS))
    centre = rows.mean(axis=0)
    share = wanted_share(rows, planes, centre, k, recall)

    def search(key: tuple, block: pa.Table, asked: pa.Table) -> pa.Table:
        own, ids = matrix(block["embedding"]), block["vec_id"].to_numpy()
        found = []
        if len(block) and len(asked):
            forest, points = Forest(own, planes, centre), matrix(asked["embedding"])
            places = forest.candidates(points, int(share * len(own)) + k + 1)
            for query_id, point, near in zip(asked["vec_id"].to_pylist(), points, places, strict=True):
                near = near[ids[near] != query_id]
                best, distance = nearest(own[near], ids[near], point, k)
                found.append(pa.table({"query_id": np.full(len(best), query_id), "vec_id": ids[near[best]], "score": distance}))
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables([empty, *found])

    blocks = -(-vectors.count() // BLOCK_VECTORS)
    groups = max(1, -(-queries.count() // BLOCK_QUERIES))
    left = vectors.select("*", _one_of(blocks).alias("block"), _each_of(groups).alias("group"))
    right = queries.select("*", _each_of(blocks).alias("block"), _one_of(groups).alias("group"))
    pairs = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
