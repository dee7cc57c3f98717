"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from storewise.llm import spelling_variants


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _brute_force(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    found = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if w != word and _near(word, w))
        form = near[0][1] if near and -near[0][0] >= 10 * n else None
        found[word] = (form, n, len(near), counts.get(form))
    rows = set()
    for word, (form, n, n_near, form_n) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, n, n_near, form_n))
    return rows


@pytest.mark.parametrize("branch", [40_000, 20])
def test_same_as_comparing_all_words(spark, monkeypatch, branch):
    monkeypatch.setattr(spelling_variants, "BRANCH_WORDS", branch)
    monkeypatch.setattr(spelling_variants, "COUNTED_WORDS", 50)
    rng = np.random.default_rng(9)
    # Words made up for the test, each with some variants, and chains of ever more frequent ones.
    letters = list("aeinrtzé")
    texts = []
    for _ in range(40):
        word = "".join(rng.choice(letters, size=rng.integers(7, 11)))
        n = 1500
        while n >= 2:
            texts.append(" ".join([word] * n))
            place, kind = rng.integers(len(word)), rng.integers(3)
            word = word[:place] + ("", word[place], "")[kind] + str(rng.choice(letters)) * int(kind > 0) + word[place + 1 :]
            n = n // int(rng.integers(8, 14))
    texts += [None, "", "Éclairs éclairs ÉCLAIRS éclairs", "Strasse-strasse STRASSEN strassen×", "short words", "x" * 5000 + " " + "x" * 5000, "x" * 4999 + "Y"]
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string").repartition(3)
    found = [tuple(r) for r in spelling_variants.group_spelling_variants(docs).collect()]
    want = _brute_force(texts)
    assert len(found) == len(want) and set(found) == want
    assert sum(1 for r in want if r[1] and r[1] != r[2]) > 5


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("a few short ones",)], "text string")
    assert spelling_variants.group_spelling_variants(docs).collect() == []
    assert spelling_variants.group_spelling_variants(docs.limit(0)).collect() == []


def test_texts_without_words_add_no_word(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED_WORDS", 2)
    docs = spark.createDataFrame([("too short",), (None,), ("lettered worded spelled spelled",)], "text string").coalesce(1)
    assert [tuple(r) for r in spelling_variants.word_counts(docs, 7, 2).collect()] == [("spelled", 2)]


@pytest.mark.parametrize("a,b,near", [("abc", "abd", True), ("abc", "ab", True), ("bc", "abc", True), ("abc", "acb", False), ("abcd", "ab", False), ("aab", "ab", True), ("abc", "xbcd", False)])
def test_one_edit(a, b, near):
    assert spelling_variants.one_edit_apart(a, b) == spelling_variants.one_edit_apart(b, a) == near


def test_all_words_within_one_letter_more_and_less_are_reached():
    rng = random.Random(4)
    words = list({"".join(rng.choice("eaixyz") for _ in range(rng.randint(2, 5))) for _ in range(300)})
    groups = [*spelling_variants.FREQUENT_LETTERS, None]

    def counts(word):
        return [sum((c if c in groups else None) == g for c in word) for g in groups][2:]

    counted = spelling_variants.CountedWords(words, [1] * len(words), 2)
    for word in words[:50]:
        for surplus, deficit in ((1, 1), (0, 1), (0, 0)):
            changes = {w: [b - a for a, b in zip(counts(word), counts(w), strict=True)] for w in words}
            expected = {w for w, c in changes.items() if sum(x for x in c if x > 0) <= surplus and -sum(x for x in c if x < 0) <= deficit}
            leaves = counted.reach(spelling_variants.counts_key(word), surplus, deficit)
            assert {w for _, _, heads, _ in leaves for some in heads.values() for _, w in some} == expected
