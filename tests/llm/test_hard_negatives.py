"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storewise.llm import hard_negatives

LAYOUT = "vec_id long, label int, embedding array<float>, anchor_id string"


def _brute_force(rows, is_anchor, positives=5, negatives=10):
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, own in known:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i, other) for i, other, v in known if i != anchor)
        for positive in [s for s in scored if s[2] == label][:positives]:
            high = -positive[0]
            fit = [s for s in scored if s[2] != label and 30 * high <= -100 * s[0] <= 90 * high][:negatives]
            found += [(anchor, positive[1], rank, i, high, -score) for rank, (score, i, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [20_000, 60])
def test_same_as_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 24))
    vectors = [(centres[i % 4] * 0.7 + rng.normal(size=24)).tolist() for i in range(240)]
    rows = [(i, i % 5, v, "x") for i, v in enumerate(vectors)]
    # Copies under other ids and labels, a zero vector, and rows with something missing.
    rows += [(300 + i, i % 3, vectors[0], "x") for i in range(30)] + [(400, 1, [0.0] * 24, None)]
    rows += [(410, None, vectors[1], None), (420, 1, None, None), (430, 1, [None] + vectors[1][1:], None), (440, 1, [math.nan] + vectors[1][1:], None), (450, 1, [math.inf] + vectors[1][1:], None), (460, 1, [], None), (None, 1, vectors[2], None)]
    rows = [(i, label, v if v is None else [None if x is None else float(np.float32(x)) for x in v], e) for i, label, v, e in rows]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, LAYOUT), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _brute_force(rows, lambda i: i % 10 == 0)


def test_few_or_no_vectors(spark):
    mine = lambda rows: hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, LAYOUT), F.lit(True)).collect()
    assert mine([]) == []
    assert mine([(1, 1, [1.0, 0.0], None)]) == []
    assert mine([(1, 1, [1.0, 0.0], None), (2, 1, [-1.0, 0.0], None), (3, 2, [-0.5, 0.0], None)]) == []
    found = mine([(1, 1, [1.0, 0.0], None), (2, 1, [1.0, 0.0], None), (3, 2, [0.5, 9.0], None)])
    assert [tuple(r) for r in sorted(found)] == [(1, 2, 1, 3, 65536, 32768), (2, 1, 1, 3, 65536, 32768)]
