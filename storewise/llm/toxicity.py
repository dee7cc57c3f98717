"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over all their words. A
word's weight also grows with how differently the labels use it, or else the
topic of a text would outweigh a few insults; no word is left out. The examples
lie in an inverted index whose postings are grouped in blocks of examples.
Frequent words, which nearly every text has, are summed up first. For all others
the largest weight of each word in a block bounds what its examples can still
gain, so blocks that can't hold a nearest one are passed over and the result is
still exact. Neighbours vote with their cosine, and votes are turned
into chances by what they meant among the examples themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.llm.tokens import forget_encoders
from storewise.llm.workers import returning_memory

#: Labelled examples per label that the index is fitted on.
EXAMPLES = 3_000
#: A word counts once more for each time its share of texts lies this many standard deviations apart between
#: the labels, squared; beyond the limit it grows no more. A word that both use alike keeps the least weight.
TELLING, MOST_TELLING, LEAST_WEIGHT = 5.0, 30.0, 0.02
BLOCK = 64
#: Words in at least this share of the examples are held as full rows instead of postings.
FREQUENT = 1 / 32
NEIGHBOURS = 15
#: Texts whose frequent words are summed up at once.
TEXTS_AT_ONCE = 64

_WORDS = re.compile(r"\w+")


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All whole numbers of each range in turn, and the range that each is from."""
    lengths = ends - starts
    source = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(source)) + (starts - np.cumsum(lengths) + lengths)[source], source


class WordVectors:
    """Turns texts into weighted vectors over the words of the examples.

    Words that no example has are left out: they would scale all cosines of a
    text alike, and so change neither its nearest examples nor their votes.
    """

    def __init__(self, words: list[str], weights: np.ndarray):
        self.places = {word: place for place, word in enumerate(words)}
        self.weights = weights

    def counts(self, text: str | None) -> dict[int, int]:
        """How often each known word occurs in a text."""
        found = Counter(_WORDS.findall(text.lower())) if text else {}
        places = self.places
        return {places[word]: n for word, n in found.items() if word in places}

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Places and weights of a vector of length 1; empty without known words."""
        return self.weighted(np.fromiter(counts.keys(), np.int64, len(counts)), np.fromiter(counts.values(), float, len(counts)))

    def weighted(self, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same from the places of different words and how often each occurs."""
        weights = (1 + np.log(counts)) * self.weights[places]
        length = np.sqrt(weights @ weights)
        return (places, weights / length) if length else (places[:0], weights[:0])


class NearestExamples:
    """A block-max inverted index over labelled examples."""

    def __init__(self, vectors: WordVectors, examples: pa.Table, shares: dict[int, float]):
        self.vectors = vectors
        ids, labels = examples["example_id"].to_pylist(), examples["label"].to_pylist()
        # Arrays of whole columns, since a Python object per word would take several times their memory.
        words = zip(examples["places"], examples["counts"], strict=True)
        known = [(*e, vectors.weighted(*(part.values.to_numpy() for part in w))) for *e, w in zip(ids, labels, words, strict=True)]
        blank = [label for _, label, v in known if not len(v[0])]
        # Examples with the same most telling word lie together, so that whole blocks can be passed over.
        known = sorted((one for one in known if len(one[2][0])), key=lambda one: (int(one[2][0][one[2][1].argmax()]), one[0]))
        self.ids = np.array([e for e, _, _ in known])
        self.labels = np.array([label for _, label, _ in known], dtype=int)
        self.weights = np.array([shares[0], shares[1]])
        self.blocks = -(-len(known) // BLOCK)
        self._store_postings([v for _, _, v in known])
        toxic = sum(shares[1] for label in blank if label)
        self.blank_score = toxic / max(toxic + sum(shares[0] for label in blank if not label), 1e-9)
        own = [self.vote(*found) for found in self.nearest([v for _, _, v in known], apart=True)]
        self.steps = np.linspace(0, 1, 11)
        bins = np.clip(np.digitize(own, self.steps) - 1, 0, 9) if own else np.zeros(0, dtype=int)
        share = self.weights[self.labels]
        total, hits = (np.bincount(bins, w, minlength=10) for w in (share, share * self.labels))
        # A vote that no example got counts as what it says.
        middle = (self.steps[:-1] + self.steps[1:]) / 2
        self.chances = np.maximum.accumulate((hits + middle * self.weights.min()) / (total + self.weights.min()))

    def _store_postings(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Rows of frequent words, and postings of all others; a run is one word's postings within one block."""
        words = np.concatenate([np.zeros(0, dtype=np.int64), *(places for places, _ in vectors)])
        values = np.concatenate([np.zeros(0), *(weights for _, weights in vectors)])
        examples = np.repeat(np.arange(len(vectors)), [len(places) for places, _ in vectors])
        frequent = np.flatnonzero(np.bincount(words, minlength=len(self.vectors.places)) >= max(len(vectors) * FREQUENT, 2))
        self.row_of = np.full(len(self.vectors.places), -1)
        self.row_of[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(vectors)), dtype=np.float32)
        row = self.row_of[words]
        self.rows[row[row >= 0], examples[row >= 0]] = values[row >= 0]
        words, values, examples = (part[row < 0] for part in (words, values, examples))
        order = np.lexsort((examples, words))
        words, self.values, examples = words[order], values[order], examples[order]
        self.examples = examples.astype(np.int32)
        block = examples // BLOCK
        starts = np.flatnonzero(np.diff(words * max(self.blocks, 1) + block, prepend=-1))
        self.run_starts = np.append(starts, len(words))
        self.run_blocks = block[starts]
        self.run_largest = np.maximum.reduceat(self.values, starts) if len(starts) else np.zeros(0)
        self.word_runs = np.searchsorted(words[starts], np.arange(len(self.vectors.places) + 1))

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], apart: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines (to six digits) of the examples nearest to each vector, closest first.

        Of equally close ones, smaller ids come first. With ``apart``, the vectors
        are those of the examples themselves, and none is its own neighbour.
        """
        for low in range(0, len(vectors), TEXTS_AT_ONCE):
            some = vectors[low : low + TEXTS_AT_ONCE]
            frequent = np.zeros((len(some), len(self.rows)), dtype=np.float32)
            for weights, (words, values) in zip(frequent, some, strict=True):
                row = self.row_of[words]
                weights[row[row >= 0]] = values[row >= 0]
            sums = (frequent @ self.rows).astype(float)
            if apart:
                sums[np.arange(len(some)), np.arange(low, low + len(some))] = -np.inf
            yield from map(self._nearest, some, sums)

    def _nearest(self, vector: tuple[np.ndarray, np.ndarray], cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, given what frequent words alone add to the cosines."""
        words, weights = vector
        if not len(words) or not len(cosines):
            return np.zeros(0, dtype=int), np.zeros(0)
        row = self.row_of[words]
        words, weights = words[row < 0], weights[row < 0]
        runs, source = _ranges(self.word_runs[words], self.word_runs[words + 1])
        weights, blocks = weights[source], self.run_blocks[runs]
        gains = np.bincount(blocks, weights * self.run_largest[runs], minlength=self.blocks)
        reach = np.maximum.reduceat(cosines, np.arange(0, len(cosines), BLOCK)) + gains
        # Cosines are compared to six digits, so blocks that miss by less still count.
        within = (reach >= self._last_nearest(cosines) - 1e-5)[blocks]
        postings, source = _ranges(self.run_starts[runs[within]], self.run_starts[runs[within] + 1])
        cosines += np.bincount(self.examples[postings], self.values[postings] * weights[within][source], minlength=len(cosines))
        cosines = cosines.round(6)
        places = np.flatnonzero((cosines > 0) & (cosines >= self._last_nearest(cosines)))
        places = places[np.lexsort((self.ids[places], -cosines[places]))[:NEIGHBOURS]]
        return places, cosines[places]

    @staticmethod
    def _last_nearest(cosines: np.ndarray) -> float:
        """The smallest cosine among the nearest examples."""
        return np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else -np.inf

    def vote(self, places: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic ones among the nearest examples, the closer the weightier."""
        weights = cosines**2 * self.weights[self.labels[places]]
        return float((weights * self.labels[places]).sum() / weights.sum()) if len(places) else 0.0

    def scores(self, texts: list[str | None]) -> list[tuple[float, list[int]]]:
        """Chance that each text is toxic, and the ids of the examples that say so or otherwise."""
        near = self.nearest([self.vectors.vector(self.vectors.counts(text)) for text in texts])
        return [(self._chance(self.vote(*found)) if len(found[0]) else self.blank_score, self.ids[found[0]].tolist()) for found in near]

    def _chance(self, vote: float) -> float:
        return float(self.chances[min(int(vote * 10), 9)])


def words_by_label(sample: DataFrame) -> pa.Table:
    """Every word of the sampled examples, with the number of texts of each label that have it."""

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        for batch in batches:
            found: Counter = Counter()
            for text, label in zip(batch["text"], batch["label"].to_pylist(), strict=True):
                found.update((word, label) for word in set(_WORDS.findall(text.as_py().lower())))
            words, labels = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(labels, pa.int32()), pa.array(found.values(), pa.int64())], ["word", "label", "n"])

    counts = sample.select("text", "label").mapInArrow(count, "word string, label int, n long").groupBy("word")
    return counts.agg(*(F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1))).orderBy("word").toArrow()


def telling_weights(words: pa.Table, used: dict[int, int]) -> np.ndarray:
    """Weight of each word by how far apart its shares of texts lie between the labels."""
    n0, n1 = max(used.get(0, 0), 1), max(used.get(1, 0), 1)
    has0, has1 = words["n0"].to_numpy().astype(float), words["n1"].to_numpy().astype(float)
    pooled = (has0 + has1 + 1) / (n0 + n1 + 2)
    apart = np.abs(has1 / n1 - has0 / n0) / np.sqrt(pooled * (1 - pooled) * (1 / n0 + 1 / n1))
    return LEAST_WEIGHT + (np.minimum(apart, MOST_TELLING) / TELLING) ** 2


def word_rarity(corpus: DataFrame, words: list[str]) -> np.ndarray:
    """Inverse document frequency of each word over all texts of ``corpus``."""
    vectors = corpus.sparkSession.sparkContext.broadcast(WordVectors(words, np.ones(len(words))))

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        found, texts = np.zeros(len(words) + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[list(vectors.value.counts(text.as_py()))] += 1
            texts += len(batch)
        found[-1] = texts
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["word", "n"])

    counted = corpus.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(words) + 1, dtype=np.int64)
    n[counted["word"].to_numpy()] = counted["n"].to_numpy()
    return np.log((n[-1] + 1) / (n[:-1] + 1)) + 1


def learn_toxicity(labels: DataFrame, corpus: DataFrame) -> NearestExamples | None:
    """Build the index from a bounded sample of ``labels``: ``doc_id`` and ``label`` (0 or 1).

    ``corpus`` needs ``doc_id`` and ``text``; document frequencies cover all of
    it. Rows with a null or other label or without a document are left out, and
    repeated ones count once; of several texts with one id, the first in order
    counts. None if no label is left.
    """
    known = labels.select("doc_id", F.col("label").cast("int")).where("label in (0, 1)").distinct()
    known = known.join(corpus.select("doc_id"), "doc_id", "left_semi").withColumn("order", F.xxhash64("doc_id"))
    known = materialize(known, "labelled-documents")
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return None
    within = F.lit(False)
    for label in totals:
        # Hashes alone tell where the sample ends.
        first = known.where(F.col("label") == label).select("order").orderBy("order").limit(EXAMPLES)
        within |= (F.col("label") == label) & (F.col("order") <= first.agg(F.max("order")).first()[0])
    any_order = Window.partitionBy("label").orderBy("order", "doc_id")
    chosen = known.where(within).withColumn("place", F.row_number().over(any_order)).where(F.col("place") <= EXAMPLES).select("doc_id", "label")
    # At most EXAMPLES rows per label are sent to the texts, which are not shuffled.
    texts = corpus.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = texts.groupBy(F.col("doc_id").alias("example_id"), "label").agg(F.min("text").alias("text"))
    sample = materialize(sample, "toxicity-examples")
    used = {label: min(n, EXAMPLES) for label, n in totals.items()}
    counted = words_by_label(sample)
    words = counted["word"].to_pylist()
    vectors = WordVectors(words, telling_weights(counted, used) * word_rarity(corpus, words))
    shared = corpus.sparkSession.sparkContext.broadcast(vectors)

    @returning_memory
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts = [shared.value.counts(text) for text in texts]
            yield pd.DataFrame({"places": [list(c) for c in counts], "counts": [list(c.values()) for c in counts]})

    described = F.pandas_udf(describe, "places array<long>, counts array<long>")("text").alias("d")
    kept = sample.select("example_id", "label", described).select("example_id", "label", "d.*").orderBy("label", "example_id").toArrow()
    # What each example stands for, where a label has more than the sample takes.
    shares = {label: totals.get(label, 0) / max(used.get(label, 0), 1) for label in (0, 1)}
    return NearestExamples(vectors, kept, shares)


def toxicity_of(text: Column | str, index: NearestExamples | None, docs: DataFrame) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) for a text column of ``docs``.

    Null, empty and other texts without a known word get the share of toxic ones
    among such examples, without evidence. Every score is 0 if there were no examples.
    """
    if index is None:
        return F.struct(F.lit(0.0).alias("score"), F.array().cast("array<long>").alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @returning_memory
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        forget_encoders()
        for texts in batches:
            yield pd.DataFrame(shared.value.scores(texts.tolist()), columns=["score", "evidence"])

    return F.pandas_udf(score, "score double, evidence array<long>")(text)
