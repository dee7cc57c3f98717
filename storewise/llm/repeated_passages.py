"""Removal of passages that occur more than once in a corpus.

Repeated windows are found level by level. The first level looks at windows of
half the wanted length, and only at those with the smallest hash within reach:
two equal passages choose the same ones, so a passage none of whose chosen
windows is repeated can't be repeated either. Windows repeated at one length
alone are extended to twice that length, until the wanted length is reached or
no candidates survive. Only hashes and places are shuffled; a hash with very
many places is counted where it lies before it moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.llm.words import blocks, hash_windows, hash_words
from storewise.llm.workers import returning_memory

_FOUND = "hash long, row long, place int"


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each value and the ``size - 1`` after it; near the end, over those there are."""
    out, reach = values.copy(), 1
    while reach < min(size, len(out)):
        step = min(reach, size - reach)
        out[: len(out) - step] = pick(out[: len(out) - step], out[step:])
        reach += step
    return out


def _smallest_within(words: np.ndarray, firsts: np.ndarray, length: int, half: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the half windows, the smallest one in each whole window, and where whole windows start."""
    hashes = np.full(len(words), np.uint64(2**64 - 1))
    found, starts = hash_windows(words, firsts, half)
    hashes[starts] = found
    smallest = sliding(hashes, length - half + 1, np.minimum)
    whole = np.arange(len(words)) + length <= np.repeat(firsts[1:], np.diff(firsts))
    return hashes, smallest, whole


def _batch(hashes: np.ndarray, rows: np.ndarray, firsts: np.ndarray, spots: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(firsts, spots, side="right") - 1
    return pa.RecordBatch.from_arrays([pa.array(hashes[spots].view(np.int64)), pa.array(rows[text]), pa.array((spots - firsts[text]).astype(np.int32))], ["hash", "row", "place"])


def _half_windows(length: int, half: int):
    @returning_memory
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for low, high, data, offsets in blocks(batch["text"]):
                words, firsts = hash_words(data, offsets)
                hashes, smallest, whole = _smallest_within(words, firsts, length, half)
                # A half window is chosen if it is the smallest of some whole window around it.
                reached = sliding(np.where(whole, smallest, 0)[::-1], length - half + 1, np.maximum)[::-1]
                yield _batch(hashes, rows[low:high], firsts, np.flatnonzero((reached == hashes) & (reached > 0)))

    return emit


def _whole_windows(length: int, half: int):
    @returning_memory
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places = batch["row"].to_numpy(), batch["places"]
            for low, high, data, offsets in blocks(batch["text"]):
                words, firsts = hash_words(data, offsets)
                hashes, smallest, whole = _smallest_within(words, firsts, length, half)
                own = places[low:high]
                spots = own.flatten().to_numpy() + np.repeat(firsts[:-1], own.value_lengths().to_numpy())
                repeated = np.full(len(words), np.uint64(2**64 - 1))
                repeated[spots] = hashes[spots]
                near = whole & (sliding(repeated, length - half + 1, np.minimum) == smallest)
                windows, starts = hash_windows(words, firsts, length)
                hashes[starts] = windows
                yield _batch(hashes, rows[low:high], firsts, np.flatnonzero(near))

    return emit


def _repeated(windows: DataFrame, job: str) -> DataFrame:
    """Places of the windows whose hash occurs more than once, per row."""
    often = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    often = materialize(often, job)
    places = windows.join(often, "hash").groupBy("row").agg(F.collect_list("place").alias("places"))
    return materialize(places, job)


def remove_repeated_passages(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word within a run of ``min_words`` words that starts anywhere else too, the same text included.

    ``docs`` needs ``doc_id`` and ``text`` and keeps all its columns and rows,
    repeated ones included. ``passages`` is added, or replaced: a struct of
    ``n_words``, ``n_removed`` and ``kept``, the other words joined by one
    space. All windows are judged on the texts as they came. Null and empty
    texts have no words; texts of fewer than ``min_words`` words stay whole.
    """
    half = -(-min_words // 2)
    # The document's own columns stay apart from those added here, whatever their names.
    keyed = docs.select(F.struct(*docs.drop("passages").columns).alias("doc"), "text", F.xxhash64("doc_id", "text").alias("row"))
    texts = keyed.select("row", "text").where("text is not null")
    halves = _repeated(texts.mapInArrow(_half_windows(min_words, half), _FOUND), "repeated-halves")
    near = texts.join(halves, "row").select("row", "text", "places")
    wholes = _repeated(near.mapInArrow(_whole_windows(min_words, half), _FOUND), "repeated-windows")

    @returning_memory
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts_here, places in batches:
            rows = []
            for text, starts in zip(texts_here, places, strict=True):
                words = text.encode().split() if text else []
                covered = np.zeros(len(words) + min_words, dtype=np.int32)
                if starts is not None:
                    starts = np.unique(starts)
                    covered[starts] += 1
                    covered[starts + min_words] -= 1
                keep = np.cumsum(covered)[: len(words)] == 0
                rows.append((len(words), int((~keep).sum()), b" ".join(compress(words, keep.tolist())).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    # Spark computes a deterministic function again for a filter on its result.
    passages = F.pandas_udf(cut, "n_words long, n_removed long, kept string").asNondeterministic()("text", "places")
    return keyed.join(wholes, "row", "left").select("doc.*", passages.alias("passages"))
