"""Files of token ids, packed by Simple-8b word-aligned coding.

Each 64-bit word holds a selector in its upper 4 bits and as many ids as fit
the other 60: from 60 ids of one bit to one id of 60 bits. An id of more than
60 bits is escaped: selector 15 announces that the next word is the id itself.
Every ``FRAME`` ids start a new word, whose place is stored, so that a reader
can decode all frames at once or only those it needs.

A file set is a Parquet table with one row per run of consecutive documents:
their ids and token counts, the frame offsets and the packed words. Spark's
writer publishes the files of finished tasks only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storewise.llm.tokens import text_encoder

FRAME = 128
#: Ids of consecutive documents that form a row of the files; a longer document has a row of its own.
ROW_IDS = 500_000

_COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_BITS = 60 // _COUNTS
#: Ids taken by the largest coding when so many fit; an id that none fits is escaped.
_STEPS = np.append(1, _COUNTS)
_WORDS = np.append(2, np.ones_like(_COUNTS))
_ESCAPE = 15
_STRIDE = FRAME + 60
#: Bits of all ids that vocabularies of the usual size hold.
_SMALL = np.frexp(np.arange(1 << 17, dtype=np.float64))[1].astype(np.uint8)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack unsigned ids; return the 64-bit words and the index of each frame's first word."""
    frames = -(-len(ids) // FRAME)
    if not frames:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
    # Each frame is followed by zeros, so that its last word never takes ids of the next one.
    values = np.zeros((frames, _STRIDE), dtype=np.uint64)
    full = len(ids) // FRAME
    values[:full, :FRAME] = ids[: full * FRAME].reshape(full, FRAME)
    values[full:, : len(ids) - full * FRAME] = ids[full * FRAME :]
    values = values.reshape(-1)
    fitting = _selectors(_bit_lengths(values))
    starts = np.arange(frames) * _STRIDE
    ends = starts + FRAME
    ends[-1] = starts[-1] + len(ids) - FRAME * (frames - 1)
    at, written, live = starts.copy(), np.zeros(frames, dtype=np.int64), np.arange(frames)
    picked = []
    while len(live):
        spot = at[live]
        fit = fitting[spot]
        place = written[live]
        picked.append((live, spot, fit, place))
        written[live] = place + _WORDS[fit]
        spot = spot + _STEPS[fit]
        at[live] = spot
        live = live[spot < ends[live]]
    frame, spot, fit, place = (np.concatenate(x) for x in zip(*picked, strict=True))
    offsets = np.cumsum(written) - written
    place += offsets[frame]
    words = np.zeros(int(written.sum()), dtype=np.uint64)
    for k, (count, bits) in enumerate(zip(_COUNTS, _BITS, strict=True)):
        here = np.flatnonzero(fit == k + 1)
        packed = np.full(len(here), k << 60, dtype=np.uint64)
        for lane in range(count):
            packed |= values[spot[here] + lane] << np.uint64(lane * bits)
        words[place[here]] = packed
    large = np.flatnonzero(fit == 0)
    words[place[large]] = np.uint64(_ESCAPE << 60)
    words[place[large] + 1] = values[spot[large]]
    return words, offsets.astype(np.int32)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    if int(values.max()) < len(_SMALL):
        return _SMALL[values.view(np.int64)]
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For each place, how many of the codings fit the ids from there on; they fit in ascending order of count."""
    widest = {1: bits}
    for size in (1, 2, 4, 8, 16):
        widest[2 * size] = _wider(widest[size], size)
    fitting = np.zeros_like(bits)
    for count, room in zip(_COUNTS.tolist(), _BITS.tolist(), strict=True):
        half = 1 << (count.bit_length() - 1)
        fitting += _wider(widest[half], count - half) <= room
    return fitting


def _wider(here: np.ndarray, shift: int) -> np.ndarray:
    """The larger of each value and the one ``shift`` places on, where there is one."""
    if not shift:
        return here
    out = here.copy()
    np.maximum(here[:-shift], here[shift:], out=out[:-shift])
    return out


def unpack(words: np.ndarray, offsets: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids packed in ``words``, whose frames start at ``offsets``."""
    if not total:
        return np.zeros(0, dtype=np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    marked = selector == _ESCAPE
    # In a run of words that look like escapes, every second one is an id.
    index = np.arange(len(words))
    run_start = np.maximum.accumulate(np.where(marked, -1, index))
    escape = marked & ((index - run_start) % 2 == 1)
    raw = np.zeros(len(words), dtype=bool)
    raw[1:] = escape[:-1]
    counts = np.where(raw, 0, np.append(_COUNTS, [1, 1])[selector])
    before = np.cumsum(counts) - counts
    frame = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    place = before - before[offsets][frame] + frame * _STRIDE
    out = np.zeros(len(offsets) * _STRIDE, dtype=np.uint64)
    for k, (count, bits) in enumerate(zip(_COUNTS, _BITS, strict=True)):
        here = np.flatnonzero((selector == k) & ~raw)
        packed, first, mask = words[here], place[here], np.uint64((1 << int(bits)) - 1)
        for lane in range(count):
            out[first + lane] = (packed >> np.uint64(lane * bits)) & mask
    large = np.flatnonzero(escape)
    out[place[large]] = words[large + 1]
    return out.reshape(-1, _STRIDE)[:, :FRAME].reshape(-1)[:total]


_ROW = pa.schema(
    [
        ("shard", pa.int64()),
        ("row", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("n_ids", pa.int64()),
        ("frame_offsets", pa.binary()),
        ("words", pa.binary()),
    ]
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document's whole text, append ``end_id`` and write the packed ids to a new folder.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Files
    and their rows ascend in ``doc_id`` (null first, repeated ids in any order
    beside each other). A null or empty text gives ``end_id`` alone.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, row = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        doc_ids, parts, size = [], [], 0

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), dtype="<u4")
            words, offsets = pack(ids)
            columns = [[shard], [row], [doc_ids], [[len(p) // 4 for p in parts]], [len(ids)], [offsets.astype("<i4").tobytes()], [words.astype("<u8").tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, _ROW, strict=True)], schema=_ROW)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encoder.encode(text.as_py()) + end
                if parts and size + len(ids) > 4 * ROW_IDS:
                    yield packed()
                    doc_ids, parts, size, row = [], [], 0, row + 1
                doc_ids.append(doc_id)
                parts.append(ids)
                size += len(ids)
        if parts:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "shard long, row long, doc_ids array<long>, lengths array<long>, n_ids long, frame_offsets binary, words binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in a file set: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.parquet(path)
    in_order = Window.partitionBy("shard").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = files.select("shard", "row", "n_ids").withColumn("in_shard", F.coalesce(F.sum("n_ids").over(in_order), F.lit(0)))
    # One row per file: few enough to add up in order.
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    starts = rows.join(shards, "shard").select("shard", "row", (F.col("before") + F.col("in_shard")).alias("first"))
    return files.join(starts, ["shard", "row"]).mapInArrow(_documents, "doc_id long, start long, ids binary")


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            words, offsets = np.frombuffer(row["words"], dtype="<u8"), np.frombuffer(row["frame_offsets"], dtype="<i4")
            ids = unpack(words, offsets, row["n_ids"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            parts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(parts, pa.binary())], ["doc_id", "start", "ids"])
