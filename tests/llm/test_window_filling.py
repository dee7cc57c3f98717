"""Windows filled without padding, whatever the lengths."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest

from storewise.llm import window_filling
from storewise.llm.tokens import text_encoder, tokenizer_path


def test_combinations_fill_the_window():
    found = window_filling.filling_combinations(np.array([0, 1, 1, 1, 0, 1, 1]))
    assert {tuple(c) for c in found.tolist()} == {(6, 0, 0), (5, 1, 0), (3, 3, 0), (3, 2, 1), (2, 2, 2)}


def test_repeat_counts_use_up_a_histogram_made_of_combinations():
    rng = np.random.default_rng(5)
    capacity = 64
    combinations = window_filling.filling_combinations(np.ones(capacity + 1))
    histogram = np.zeros(capacity + 1)
    for place in rng.integers(len(combinations), size=40):
        np.add.at(histogram, combinations[place], 25)
    histogram[0] = 0
    counts = window_filling.repeat_counts(combinations, histogram)
    assert (counts >= 0).all()
    covered = np.bincount(combinations.ravel(), np.repeat(counts, 3), minlength=capacity + 1)
    covered[0] = 0
    assert np.abs(covered - histogram).max() < 0.01 * histogram.max()


@pytest.mark.parametrize("kind", ["even", "short", "long", "one", "few", "none"])
def test_plans_place_every_token_once(kind):
    capacity, rng = 128, np.random.default_rng(11)
    lengths = {
        "even": rng.integers(1, capacity + 1, size=5000),
        "short": rng.integers(1, 6, size=20_000),
        "long": rng.integers(100, capacity + 1, size=3000),
        "one": np.full(999, 77),
        "few": np.array([5, 90, 90]),
        "none": np.zeros(0, dtype=int),
    }[kind]
    histogram = np.bincount(lengths, minlength=capacity + 1)
    plan = window_filling.plan_windows(histogram)
    ranks = np.zeros(len(lengths), dtype=np.int64)
    for length in set(lengths.tolist()):
        ranks[lengths == length] = np.arange(histogram[length])
    own, start, taken, sequence, offset = window_filling._place(plan, lengths, ranks)
    assert np.array_equal(np.bincount(own, taken, minlength=len(lengths)), lengths)
    filled = defaultdict(list)
    for s, o, n in zip(sequence.tolist(), offset.tolist(), taken.tolist(), strict=True):
        filled[s].append((o, n))
    sizes = []
    for parts in filled.values():
        end = 0
        for o, n in sorted(parts):
            assert o == end
            end += n
        sizes.append(end)
    assert sum(sizes) == lengths.sum() and all(n == capacity or (n < capacity and n & (n - 1) == 0) for n in sizes)
    assert sum(n < capacity for n in sizes) <= 7
    # Each sequence can make at most one cut necessary.
    assert len(own) - len(lengths) <= len(sizes)


def test_pieces_hold_the_tokens_of_their_documents(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = [None, "", "  ", "a " * 3000, "Ünï ☃ " * 40, *(f"word {i} " * (i % 90) for i in range(300))]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (7, texts[7], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long").repartition(5)
    found = window_filling.fill_windows(docs, path, end_id=0, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(int)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id] += r.length
    assert all(n == 256 or n & (n - 1) == 0 for n in sequences.values())
    encoder = text_encoder(path)
    for doc_id, text, _ in rows[:-2]:
        if doc_id == 7:
            continue
        ids, end = encoder.encode(text) + bytes(4), 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (end, len(ids) // 4)
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * end])
        assert 4 * end == len(ids)
    assert sum(r.length for r in pieces[7]) == 2 * pieces[7][0].doc_tokens
    assert window_filling.fill_windows(docs.limit(0), path, end_id=0).collect() == []
