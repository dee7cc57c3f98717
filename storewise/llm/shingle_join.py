"""Near-duplicate texts by a prefix join on sets of word shingles.

A text's set holds the distinct runs of so many consecutive words. Sorted by
how rare they are, two sets that overlap enough share a shingle among the first
of each, its prefix. Texts with identical sets form one unit, so copies are
handled once. Units that share a prefix shingle are compared by size and by a bitmap that bounds how much
two sets can overlap; what passes is verified on the texts.

Links only matter for how they connect units. So every unit is first compared
with one pivot of each of its shingles, which joins large groups in as many
comparisons as they have members. Units that are still apart are compared in
blocks of bounded size: first each with the one most like it, which joins most
of what belongs together, then with all others that the bounds allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.llm.components import connected_components
from storewise.llm.words import blocks, hash_windows, hash_words, mix
from storewise.llm.workers import returning_memory

#: Counters of shingle frequency, whatever the size of the corpus; shingles that share one count together.
COUNTERS = 1 << 20
SLICE = 1 << 12
#: Units of one shingle that are paired at once.
BLOCK = 1_000
SMALL_ROWS = 500_000


def shingle_sets(texts: pa.Array, words_each: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    for low, high, data, offsets in blocks(texts):
        words, firsts = hash_words(data, offsets, lower=True)
        hashes, starts = hash_windows(words, firsts, words_each)
        ends = np.searchsorted(starts, firsts)
        for text in range(high - low):
            own = words[firsts[text] : firsts[text + 1]]
            if 0 < len(own) < words_each:
                yield hash_windows(own, np.array([0, len(own)]), len(own))[0]
            else:
                yield np.unique(hashes[ends[text] : ends[text + 1]])


def shingle_rarity(texts: DataFrame, words_each: int) -> np.ndarray:
    """A level of frequency for each counter, from all texts."""

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in blocks(batch["text"]):
                words, firsts = hash_words(data, offsets, lower=True)
                hashes, _ = hash_windows(words, firsts, words_each)
                counts += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        slices = [x.tobytes() for x in counts.reshape(-1, SLICE)]
        part = np.random.default_rng().integers(0, 64, size=len(slices))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array(part, pa.int32()), pa.array(slices, pa.binary())], ["slice", "part", "counts"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLICE, dtype=np.int64)
        for table in tables:
            for counts in table["counts"]:
                total += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([0], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["slice", "part", "counts"])

    types = "slice int, part int, counts binary"
    counted = texts.select("text").mapInArrow(count, types)
    for keys in (["slice", "part"], ["slice"]):
        counted = counted.groupBy(*keys).applyInArrow(add, types)
    total = np.zeros((COUNTERS // SLICE, SLICE), dtype=np.int64)
    for row in counted.toArrow().to_pylist():
        total[row["slice"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.ceil(2 * np.log2(total.reshape(-1) + 1)).astype(np.uint8)


def _bitmap(hashes: np.ndarray) -> bytes:
    """Parity bits of a set, about two per member; halves can be folded onto each other."""
    bits = max(64, 2 << (len(hashes) - 1).bit_length())
    places = (mix(hashes) % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Per document: size of its set, hashes of the set and of its prefix, the prefix and a bitmap."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_rarity(docs, words_each))

    @returning_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in shingle_sets(batch["text"], words_each):
                size = len(own)
                rare = np.lexsort((own, levels.value[(own % np.uint64(COUNTERS)).astype(np.int64)]))
                prefix = own[rare[: size - -(-percent * size // 100) + 1]] if size else own
                whole, start = (int(mix(x).sum(dtype=np.uint64).view(np.int64)) for x in (own, prefix))
                rows.append((size, whole, start, prefix.view(np.int64), _bitmap(own) if size else b""))
            sizes, wholes, starts, prefixes, bitmaps = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(wholes, pa.int64()), pa.array(starts, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                ["doc_id", "size", "whole", "start", "prefix", "bitmap"],
            )

    return docs.mapInArrow(sign, "doc_id long, size long, whole long, start long, prefix array<long>, bitmap binary")


def _can_link(size_a: int, bits_a: np.ndarray, size_b: int, bits_b: np.ndarray, percent: int) -> bool:
    """Whether two sets can be similar enough: each differing parity bit is a member that only one has."""
    if len(bits_a) > len(bits_b):
        bits_a, bits_b = bits_b, bits_a
    while len(bits_b) > len(bits_a):
        # The upper half of the places falls on the lower one.
        bits_b = bits_b[: len(bits_b) // 2] ^ bits_b[len(bits_b) // 2 :]
    apart = int(np.bitwise_count(bits_a ^ bits_b).sum())
    shared = (size_a + size_b - apart) // 2
    return 100 * shared >= percent * (size_a + size_b - shared)


def _possible_pairs(percent: int, closest: bool):
    """Pairs within each key that lie in different components and pass the bounds on size and overlap.

    With ``closest``, each unit is paired with only the one that the bitmaps put nearest.
    """

    def pairs(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("unit", "ascending")])
        units, sizes, groups, sides = (table[c].to_numpy() for c in ("unit", "size", "component", "side"))
        widths = np.array([len(b.as_buffer()) for b in table["bitmap"]])
        found_a, found_b = [], []
        # Bitmaps are folded to the width of the smaller set, once per width.
        narrow: dict[int, np.ndarray] = {}
        for width in np.unique(widths):
            folded = np.zeros((len(units), width), dtype=np.uint8)
            for place in np.flatnonzero(widths >= width):
                bits = np.frombuffer(table["bitmap"][int(place)].as_buffer(), dtype=np.uint8)
                folded[place] = np.bitwise_xor.reduce(bits.reshape(-1, width), axis=0)
            narrow[int(width)] = folded.view(np.uint64)
        for place in range(len(units) - 1):
            end = np.searchsorted(sizes, sizes[place] * 100 // percent, side="right")
            later = np.arange(place + 1, end)
            later = later[(groups[later] != groups[place]) & ((sides[later] != sides[place]) | (sides[place] == 0))]
            if len(later):
                bits = narrow[int(widths[place])]
                apart = np.bitwise_count(bits[later] ^ bits[place]).sum(axis=1, dtype=np.int64)
                both = sizes[later] + sizes[place]
                shared = (both - apart) // 2
                possible = 100 * shared >= percent * (both - shared)
                later = later[possible]
                if closest and len(later):
                    later = later[[np.argmin(apart[possible])]]
                found_a.append(np.full(len(later), units[place]))
                found_b.append(units[later])
        a, b = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (found_a, found_b))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return pairs


def verified(pairs: DataFrame, docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The pairs of documents whose sets are similar enough."""

    @returning_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(shingle_sets(batch["text_a"], words_each), shingle_sets(batch["text_b"], words_each), strict=True):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    needed = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired-documents")
    small = needed.count() <= SMALL_ROWS
    texts = materialize(docs.join(F.broadcast(needed) if small else needed, "doc_id").dropDuplicates(["doc_id"]), "paired-texts")
    for end in ("a", "b"):
        pairs = pairs.join(texts.toDF(end, f"text_{end}"), end)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _pairs_apart(entries: DataFrame, marks: DataFrame, groups: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs of units that share a prefix shingle, may be similar enough and are not connected yet."""
    placed = entries.select("shingle", "unit", "n").join(groups.withColumnRenamed("node", "unit"), "unit", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "unit")), "placed-entries")
    open_ = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    members = placed.join(open_, "shingle")
    # Units that share many shingles would meet at each; one shingle of those with the same units is enough.
    alike = members.groupBy("shingle").agg(F.sum(_salted("unit", 2) % 2**40).alias("sum"), F.bit_xor(_salted("unit", 3)).alias("xor"), F.count("*").alias("n"))
    chosen = alike.groupBy("sum", "xor", "n").agg(F.min("shingle").alias("shingle")).select("shingle")
    members = members.join(materialize(chosen, "open-shingles"), "shingle").join(marks.withColumnRenamed("doc_id", "unit"), "unit")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    members = members.withColumn("part", F.pmod(_salted("unit", 4), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    members = members.withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
    # Within a block all pairs count; between two, those with one unit on each side.
    members = members.withColumn("side", F.when(F.col("i") == F.col("j"), 0).otherwise(F.when(F.col("part") == F.col("i"), 1).otherwise(2)))
    blocks_ = members.select("shingle", "i", "j", "unit", "size", "component", "side", "bitmap").groupBy("shingle", "i", "j")
    return materialize(blocks_.applyInArrow(_possible_pairs(percent, closest), "a long, b long").distinct(), "block-pairs")


def _salted(column: str, salt: int) -> Column:
    return F.xxhash64(column, F.lit(salt))


def near_duplicate_texts(docs: DataFrame, words_each: int = 5, percent: int = 75) -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of at least ``percent`` hundredths.

    ``docs`` needs unique ``doc_id`` and ``text``; other columns are ignored.
    ASCII capitals count as small letters. One row per document: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links, its
    own included. Null texts and those without words have no shingles and link
    with nothing, as do rows with a null id, whose component is null.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    signed = materialize(signatures(texts, words_each, percent), "shingle-signatures")
    sound = signed.where("size > 0 and doc_id is not null")
    # Texts with identical sets form one unit.
    units = sound.groupBy("start", "size", "whole").agg(F.min("doc_id").alias("unit"), F.count("*").alias("copies"))
    units = materialize(units, "shingle-units")
    copies = sound.join(units.where("copies > 1"), ["start", "size", "whole"]).select(F.col("doc_id").alias("a"), F.col("unit").alias("b"))
    first = sound.join(units.select("unit"), F.col("doc_id") == F.col("unit"), "left_semi")
    entries = first.select(F.explode("prefix").alias("shingle"), F.col("doc_id").alias("unit"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("n"), F.min(F.struct(_salted("unit", 1), "unit")).alias("pivot")).where("n > 1")
    shared = materialize(shared.select("shingle", "n", F.col("pivot.unit").alias("pivot")), "shared-shingles")
    entries = materialize(entries.join(shared, "shingle"), "shingle-entries")

    smaller, larger = F.least("unit", "pivot").alias("a"), F.greatest("unit", "pivot").alias("b")
    to_pivots = entries.where("unit <> pivot").select(smaller, larger).distinct()
    marks = first.select("doc_id", "size", "bitmap")
    can_link = F.udf(lambda m, p: _can_link(m[0], np.frombuffer(m[1], np.uint8), p[0], np.frombuffer(p[1], np.uint8), percent), "boolean", useArrow=True)
    for end in ("a", "b"):
        to_pivots = to_pivots.join(marks.toDF(end, f"size_{end}", f"bitmap_{end}"), end)
    near_size = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    to_pivots = to_pivots.where(near_size).where(can_link(F.struct("size_a", "bitmap_a"), F.struct("size_b", "bitmap_b")))
    links = materialize(verified(materialize(to_pivots.select("a", "b"), "pivot-pairs"), texts, words_each, percent), "pivot-links")
    groups = connected_components(links)

    for closest in (True, False):
        pairs = _pairs_apart(entries, marks, groups, percent, closest)
        links = links.union(materialize(verified(pairs, texts, words_each, percent), "block-links"))
        groups = connected_components(links if closest else links.union(copies))
    found = signed.select("doc_id", F.col("size").alias("n_shingles")).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
