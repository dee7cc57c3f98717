"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents are packed by their lengths alone, of which there are at most as many
as a sequence has tokens. The plan is therefore made from a count per length,
whatever the number of documents: minimum bin slack takes the longest length
left, finds by a bitset subset-sum over the other lengths the fullest
combination that it can be part of, and takes that combination as often as the
counts allow. Documents then look up their places by their rank among those of
the same length.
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
from storewise.llm.tokens import forget_encoders, text_encoder
from storewise.llm.workers import returning_memory


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, each with how often it is taken, whose sum comes closest to ``room`` from below.

    Bit ``s`` of ``reached`` tells whether some combination sums to ``s``.
    Copies of a length are offered in groups of 1, 2, 4, ..., so few steps
    cover any count.
    """
    reached, steps, full = 1, [], 1 << room
    mask = 2 * full - 1
    for length in sorted(counts, reverse=True):
        left, size = min(counts[length], room // length), 1
        while left > 0 and not reached & full:
            taken = min(size, left)
            steps.append((reached, length, taken))
            reached |= (reached << (length * taken)) & mask
            left, size = left - taken, 2 * size
        if reached & full:
            break
    total, chosen = reached.bit_length() - 1, {}
    for before, length, taken in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + taken
            total -= length * taken
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for all pieces: rows of length, first rank, end rank, first sequence, copies per sequence, offset.

    The pieces of a length with ranks from first to end fill consecutive
    sequences, so many in each, one after the other from the offset.
    """
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        others = left | {longest: left[longest] - 1}
        bin_ = fullest_combination({k: n for k, n in others.items() if n and k <= capacity - longest}, capacity - longest)
        bin_[longest] = bin_.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in bin_.items()), 0
        for length, n in bin_.items():
            rows.append((length, ranks[length], ranks[length] + n * times, sequence, n, offset))
            ranks[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 6)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut those longer than ``capacity``.

    All pieces but a document's first have ``capacity`` tokens. ``part`` and
    ``rank`` number the pieces of each length within one task.
    """
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
    fields += [("ids_crc32", pa.int64()), ("part", pa.int64()), ("rank", pa.int64())]
    schema = pa.schema([*fields, *([("ids", pa.binary())] if with_ids else [])])

    @returning_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = text_encoder(tokenizer), TaskContext.get().partitionId(), {}
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                stops = range(total % capacity or capacity, total + 1, capacity)
                start = 0
                for piece, stop in enumerate(stops):
                    length, own = stop - start, ids[4 * start : 4 * stop]
                    rank = seen.get(length, 0)
                    seen[length] = rank + 1
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), part, rank, own)[: len(schema)])
                    start = stop
            columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    types = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, rank long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, types + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and
    repeated or null ids are packed like any other. A null or empty text is a
    document of ``end_id`` alone; no documents give no rows. One row per
    piece: ``doc_id``, ``piece``, ``start`` in its document, ``length``,
    ``ids_crc32`` (checksum of its ids as little-endian unsigned 32-bit
    integers), ``sequence_id``, ``offset`` there, and on request the ids.
    """
    pieces = materialize(cut_documents(docs, tokenizer, end_id, capacity, with_ids), "packed-pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_bins(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        # Ranks of one length lie between those of the next smaller and larger length.
        span = int(plan[:, 2].max(initial=0)) + 1
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = plan[np.searchsorted(keys, length * span + rank, side="right") - 1]
            nth = rank - row[:, 1]
            columns = {name: batch[name] for name in kept}
            columns["sequence_id"] = pa.array(row[:, 3] + nth // row[:, 4])
            columns["offset"] = pa.array(row[:, 5] + nth % row[:, 4] * length)
            yield pa.RecordBatch.from_pydict(columns)

    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    types = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return ranked.select(*kept, "rank").mapInArrow(place, types + ", sequence_id long, offset long")
