"""Packing tokenised documents into training windows without padding.

Documents are cut into whole windows and a rest. Which rests share a window is
planned from the number of rests of each length alone: all combinations of up to
three lengths that fill a window are listed, non-negative least squares finds
how often to repeat each so that together they use the lengths as they occur,
and the counts are rounded. What is left over is packed greedily, longest first,
and a rest is cut where none fits. The last tokens of all go in windows whose
length is a power of two, which need no padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.llm.tokens import text_encoder

#: Rounds of the least-squares solver.
ROUNDS = 400

# What a plan says about the rests of a length with ranks from FIRST to END.
LENGTH, FIRST, END, SEQUENCE, COPIES, OFFSET, TAKEN, REST = range(8)


def filling_combinations(histogram: np.ndarray) -> np.ndarray:
    """All sets of one to three lengths that occur and fill a window: rows of lengths in falling order, 0 for none."""
    capacity = len(histogram) - 1
    occurs = histogram > 0
    occurs[0] = True
    found = [np.zeros((0, 3), dtype=np.int64)]
    for longest in np.flatnonzero(occurs[1:]) + 1:
        room = capacity - longest
        second = np.arange(-(-room // 2), min(longest, room) + 1)
        second = second[occurs[second] & occurs[room - second]]
        found.append(np.stack([np.full(len(second), longest), second, room - second], axis=1))
    return np.concatenate(found)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each combination so that their lengths come closest to ``histogram``.

    Solves the non-negative least-squares problem by accelerated projected
    gradients; a combination's gradient is what its lengths are missed by.
    """
    if not len(combinations):
        return np.zeros(0)
    wanted = histogram.astype(float)

    def covered(counts: np.ndarray) -> np.ndarray:
        total = np.bincount(combinations.ravel(), np.repeat(counts, 3), minlength=len(wanted))
        total[0] = wanted[0]
        return total

    # No direction is steeper than three times the most combinations that share a length.
    pace = 1 / (3 * np.bincount(combinations[combinations > 0]).max())
    counts = ahead = np.zeros(len(combinations))
    momentum = 1.0
    for _ in range(ROUNDS):
        missed = (wanted - covered(ahead))[combinations].sum(axis=1)
        moved = np.maximum(ahead + pace * missed, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        if ((moved - counts) * missed).sum() < 0:
            following = momentum = 1.0
        ahead = moved + (momentum - 1) / following * (moved - counts)
        counts, momentum = moved, following
    return counts


def rounded(counts: np.ndarray) -> np.ndarray:
    """Whole counts whose running sums stay within a half of the given ones, so that many small counts aren't lost."""
    return np.diff(np.rint(np.cumsum(counts)), prepend=0).astype(np.int64)


class Plan:
    """Places for all rests, as ranges of equal ones."""

    def __init__(self, histogram: np.ndarray):
        self.left = histogram.astype(np.int64)
        self.capacity = len(histogram) - 1
        self.next = np.zeros_like(self.left)
        self.total = self.left.copy()
        self.rows: list[tuple[int, ...]] = []
        self.sequences = 0

    def fill(self, lengths: list[int], times: int, cut: int = 0) -> None:
        """Fill ``times`` sequences with ``lengths`` each; of the last, only ``cut`` tokens if given, and what remains waits."""
        offset = 0
        whole = lengths[:-1] if cut else lengths
        for length in sorted(set(whole), reverse=True):
            copies = whole.count(length)
            self._take(length, times, copies, offset, length, 0)
            offset += copies * length
        if cut:
            remains = lengths[-1] - cut
            self._take(lengths[-1], times, 1, offset, cut, self.total[remains])
            self.total[remains] += times
            self.left[remains] += times
        self.sequences += times

    def _take(self, length: int, times: int, copies: int, offset: int, taken: int, rest: int) -> None:
        first = self.next[length]
        self.rows.append((length, first, first + times * copies, self.sequences, copies, offset, taken, rest))
        self.next[length] += times * copies
        self.left[length] -= times * copies

    def pack_greedily(self) -> None:
        """Pack all that is left, the longest that fits first; where none fits, the shortest is cut."""
        sizes = np.arange(self.capacity + 1)
        while tokens := int(self.left @ sizes):
            size = self.capacity if tokens >= self.capacity else 1 << (tokens.bit_length() - 1)
            free, room, chosen = self.left.copy(), size, []
            while room and len(fitting := np.flatnonzero(free[1 : room + 1])):
                length = int(fitting[-1]) + 1
                copies = min(int(free[length]), room // length)
                chosen += [length] * copies
                free[length] -= copies
                room -= copies * length
            if room:
                chosen.append(int(np.flatnonzero(free)[0]))
            times = min(int(self.left[length]) // chosen.count(length) for length in set(chosen))
            self.fill(chosen, min(times, tokens // size) if size == self.capacity else 1, cut=room)


def plan_windows(histogram: np.ndarray) -> np.ndarray:
    """Places for rests of each length, ``histogram[n]`` being how many of length n there are; the last entry is for whole windows."""
    plan = Plan(histogram)
    whole = int(histogram[-1])
    if whole:
        plan.fill([plan.capacity], whole)
    combinations = filling_combinations(plan.left)
    times = rounded(repeat_counts(combinations, plan.left))
    for place in np.flatnonzero(times):
        lengths = [int(n) for n in combinations[place] if n]
        possible = min(int(times[place]), *(int(plan.left[n]) // lengths.count(n) for n in lengths))
        if possible > 0:
            plan.fill(lengths, possible)
    plan.pack_greedily()
    return np.array(sorted(plan.rows), dtype=np.int64).reshape(-1, 8)


_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("part", pa.int64()), ("rank", pa.int64()), ("ids", pa.binary())]
)


def _cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Whole windows and the rest of each document; ``part`` and ``rank`` number those of one length within a task. Only rests keep their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = text_encoder(tokenizer), TaskContext.get().partitionId(), {}
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    own = ids[4 * start : 4 * (start + capacity)]
                    length = len(own) // 4
                    seen[length] = seen.get(length, -1) + 1
                    rows.append((doc_id, start, length, zlib.crc32(own), total, part, seen[length], own if length < capacity else None))
            columns = zip(*rows, strict=True) if rows else [[] for _ in _PIECES]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES)

    types = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, rank long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, types)


def _place(plan: np.ndarray, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where rests go: for each part of one, the rest's number, its start there, its length, sequence and offset."""
    span = int(plan[:, END].max(initial=0)) + 1
    keys = plan[:, LENGTH] * span + plan[:, FIRST]
    own, done, found = np.arange(len(lengths)), np.zeros(len(lengths), dtype=np.int64), []
    while len(own):
        row = plan[np.searchsorted(keys, lengths * span + ranks, side="right") - 1]
        nth = ranks - row[:, FIRST]
        found.append((own, done, row[:, TAKEN], row[:, SEQUENCE] + nth // row[:, COPIES], row[:, OFFSET] + nth % row[:, COPIES] * lengths))
        more = row[:, TAKEN] < lengths
        own, done = own[more], (done + row[:, TAKEN])[more]
        lengths, ranks = (lengths - row[:, TAKEN])[more], (row[:, REST] + nth)[more]
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (own,) * 5


def fill_windows(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Pack whole documents into windows of ``capacity`` tokens, or of a power of two for the last few.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and
    repeated or null ids are packed like any other. A null or empty text is a
    document of ``end_id`` alone; no documents give no rows. One row per piece:
    ``doc_id``, ``start`` in its document, ``length``, ``ids_crc32`` (of its ids
    as little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` there.
    """
    pieces = materialize(_cut_documents(docs, tokenizer, end_id, capacity), "window-pieces")
    per_part = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "window-lengths")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    # At most ``capacity`` rows.
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    # Its size depends on ``capacity`` alone.
    plan = docs.sparkSession.sparkContext.broadcast(plan_windows(histogram))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    known = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "rank"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["length"].to_numpy()
            own, done, taken, sequence, offset = _place(plan.value, lengths, batch["rank"].to_numpy() + batch["before"].to_numpy())
            columns = {name: batch[name].take(pa.array(own)) for name in known}
            columns |= {"done": pa.array(done), "taken": pa.array(taken), "sequence_id": pa.array(sequence), "offset": pa.array(offset)}
            yield pa.RecordBatch.from_pydict(columns)

    types = ", ".join(f"{name} long" for name in (*known, "done", "taken", "sequence_id", "offset"))
    placed = materialize(pieces.select(known).join(before, ["length", "part"]).select(*known, "before").mapInArrow(place, types), "window-places")
    result = ["doc_id", (F.col("start") + F.col("done")).alias("start"), F.col("taken").alias("length"), "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    whole = placed.where("taken = length").select(result)
    # Few rests are cut; their checksums are taken anew from their ids.
    own_ids = F.substring("ids", 4 * F.col("done").cast("int") + 1, 4 * F.col("taken").cast("int"))
    cut = placed.where("taken < length").drop("ids_crc32").join(pieces.where(F.col("length") < capacity).select("length", "part", "rank", "ids"), ["length", "part", "rank"])
    return whole.union(cut.withColumn("ids_crc32", F.crc32(own_ids)).select(result))
