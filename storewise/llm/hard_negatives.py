"""Hard negatives for contrastive training, by a scan over the dimensions of vectors.

Vectors lie in columns, one per dimension. An anchor reads them in the order of
its own largest components. What the other dimensions can still add lies between
bounds taken from each column's smallest and largest value, so after a few
columns most candidates can't reach the best scores, or the wanted range of
scores, any more, and leave. Those that stay to the end have exact scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.llm.vectors import matrix

#: Vectors scanned together, and anchors sent to them together.
BLOCK_VECTORS, BLOCK_ANCHORS = 20_000, 5_000
#: Dimensions read between two looks at the bounds.
STEP = 8

_SCORES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Columns:
    """A block of vectors by dimension, with the smallest and largest value of each."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.values, self.ids = np.ascontiguousarray(rows.T), ids
        self.low, self.high = (f(axis=1) for f in (self.values.min, self.values.max))

    def best_within(self, anchor: np.ndarray, candidates: np.ndarray, windows: Sequence[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and scores of the ``k`` best ``candidates`` in each window of scores, ties to the smaller id."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        rest = ends.sum(axis=1, keepdims=True) - ends.cumsum(axis=1)
        scores = np.zeros(len(candidates), dtype=np.int64)
        for start in range(0, len(order), STEP):
            read = order[start : start + STEP]
            columns = self.values[read]
            scores += anchor[read] @ (columns if len(candidates) == columns.shape[1] else columns[:, candidates])
            least, most = rest[:, min(start + STEP, len(order)) - 1]
            open_ = np.zeros(len(candidates), dtype=bool)
            for low, high in windows:
                possible = (scores + most >= low) & (scores + least <= high)
                sure = scores[(scores + least >= low) & (scores + most <= high)]
                if len(sure) > k:
                    possible &= scores + most >= np.partition(sure, len(sure) - k)[len(sure) - k] + least
                open_ |= possible
            candidates, scores = candidates[open_], scores[open_]
        found = []
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((self.ids[candidates[inside]], -scores[inside]))][:k]
            found.append((candidates[inside], scores[inside]))
        return found


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and components in whole steps of ``1 / scale``; rows with anything missing or not finite are left out."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return known.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), values.alias("embedding"))


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n)).cast("int")


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _scan(vectors: DataFrame, anchors: DataFrame, sizes: tuple[int, int], same_label: bool, k: int, share: tuple[int, int]) -> DataFrame:
    """The ``k`` best of each block for every anchor and, if it has ``positives``, for each of them."""

    def search(key: tuple, block: pa.Table, asked: pa.Table) -> pa.Table:
        found = [_SCORES.empty_table()]
        if len(block) and len(asked):
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            columns = Columns(matrix(block["embedding"]), ids)
            positives = asked["positives"].to_pylist() if "positives" in asked.column_names else [None] * len(asked)
            for anchor_id, label, anchor, own in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["embedding"]), positives, strict=True):
                if own is None:
                    marks, windows = [(None, None)], [(-(2**63), 2**63 - 1)]
                else:
                    marks = [(p["vec_id"], p["score"]) for p in own]
                    windows = [(-(-share[0] * score // 100), share[1] * score // 100) for _, score in marks]
                candidates = np.flatnonzero((labels == label) == same_label) if not same_label else np.flatnonzero((labels == label) & (ids != anchor_id))
                for (positive, score), (places, scores) in zip(marks, columns.best_within(anchor, candidates, windows, k), strict=True):
                    n = len(places)
                    found.append(pa.Table.from_arrays([pa.array([anchor_id] * n, pa.int64()), pa.array([positive] * n, pa.int64()), pa.array([score] * n, pa.int64()), pa.array(ids[places]), pa.array(scores)], schema=_SCORES))
        return pa.concat_tables(found)

    blocks, groups = sizes
    left = vectors.select("*", _one_of(blocks).alias("block"), _each_of(groups).alias("group"))
    right = anchors.select("*", _each_of(blocks).alias("block"), _one_of(groups).alias("group"))
    types = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, types)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the other-label vectors that score best without coming too close.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. A score is the inner product of components rounded down to whole
    steps of ``1 / scale``, and must fit a 64-bit integer. An anchor's positives
    are the ``positives`` best other vectors of its label. Negatives score
    between ``share`` percent of the positive's score. Ties go to the smaller
    id. Rows: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. Anchors without a positive or
    negative have no rows. Vectors with a missing or not finite part take no
    part, nor do empty ones. Ids should be unique: of anchors with the same id,
    the one with the smallest label and components counts.
    """
    known = materialize(whole_vectors(vectors, scale), "labelled-vectors")
    anchors = known.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    anchors = materialize(anchors, "anchors")
    sizes = max(1, -(-known.count() // BLOCK_VECTORS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    found = _scan(known, anchors, sizes, True, positives, share).withColumn("rank", best).where(F.col("rank") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id"), "score")).alias("positives"))
    paired = materialize(anchors.join(found, "vec_id"), "anchors-with-positives")
    best = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    scored = _scan(known, paired, sizes, False, negatives, share).withColumn("rank", best).where(F.col("rank") <= negatives)
    return scored.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
