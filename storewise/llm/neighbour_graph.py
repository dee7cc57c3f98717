"""Near-duplicate vectors by NN-descent.

A first neighbour graph links vectors that lie beside each other when sorted by
strings of hash bits, for several sets of random planes. Each round then
compares the neighbours of every vector with each other and keeps, per vector,
the closest it has met. Every compared pair at or above the threshold is a link,
however many closer neighbours there are, and links join vectors to groups.

A vector whose list holds nothing but links is saturated: copies of it may hide
others. Saturated vectors are searched again for neighbours outside their group,
where vectors of one group with the same hash bits stand for each other, until
no new link appears. A link with a vector that isn't saturated needs no such
search, since it has a place in that vector's list. The number of links is
counted exactly within each group, block by block.

An audit compares a bounded sample of vectors with all others; while it finds a
link between two groups, that joins them and the graph gets new planes and rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.llm.components import connected_components
from storewise.llm.vectors import comparable, matrix

NEIGHBOURS = 8
BITS = 24
#: Sets of planes whose sorted orders seed the graph, and how far a vector looks along each.
ORDERS = 24
REACH = 6
ROUNDS = 2
#: Neighbours of a vector that are compared with each other at once, and group members per block.
CLUSTER = 64
BLOCK = 2_000
AUDITED = 256

_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("cosine", pa.float64())])
_PAIR_TYPES = "a long, b long, cosine double"


def _pairs(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    both = [np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([cosine, cosine])]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in both], schema=_PAIR)


def _closest(pairs: DataFrame, threshold: float) -> DataFrame:
    """The closest neighbours of each vector and all its links, with their ``place`` from 1."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    distinct = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return distinct.withColumn("place", F.row_number().over(order)).where((F.col("place") <= NEIGHBOURS) | (F.col("cosine") >= threshold))


def seed_pairs(units: DataFrame, seed: int) -> DataFrame:
    """Vectors of different groups that lie close together in sorted orders of hash strings, with their cosines."""

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            rows = matrix(batch["unit"])
            if not len(rows):
                continue
            if planes is None:
                planes = np.random.default_rng(seed).normal(size=(rows.shape[1], ORDERS * BITS))
            bits = (rows @ planes > 0).reshape(len(rows), ORDERS, BITS)
            strings = (bits.astype(np.int64) @ (1 << np.arange(BITS)[::-1])).T
            for k, own in enumerate(strings):
                yield pa.RecordBatch.from_arrays([pa.array(own + (k << BITS)), batch["component"], batch["vec_id"], batch["unit"]], ["code", "component", "vec_id", "unit"])

    def beside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            keys, rows = np.column_stack([batch[c].to_numpy() for c in ("code", "component", "vec_id")]), matrix(batch["unit"])
            if held is not None:
                keys, rows = np.concatenate([held[0], keys]), np.concatenate([held[1], rows])
            # The first vector of a group with some hash bits stands for the others.
            first = np.append(True, (keys[1:, :2] != keys[:-1, :2]).any(axis=1))
            keys, rows = keys[first], rows[first]
            for step in range(1, min(REACH, len(rows) - 1) + 1):
                apart = np.flatnonzero(keys[:-step, 1] != keys[step:, 1])
                cosine = np.einsum("ij,ij->i", rows[apart], rows[apart + step])
                yield _pairs(keys[apart, 2], keys[apart + step, 2], cosine)
            held = keys[-REACH:], rows[-REACH:]

    coded = units.mapInArrow(codes, "code long, component long, vec_id long, unit array<double>")
    return coded.repartitionByRange("code").sortWithinPartitions("code", "component", "vec_id").mapInArrow(beside, _PAIR_TYPES)


def refined(graph: DataFrame, units: DataFrame) -> DataFrame:
    """Compare the neighbours of every vector with each other, if they are of different groups.

    A vector that very many others name as theirs has its neighbours dealt into
    several clusters; all of them stay linked through it.
    """

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids, own, rows = table["b"].to_numpy(), table["component"].to_numpy(), matrix(table["unit"])
        first, second = np.nonzero(np.triu(own[:, None] != own, 1))
        return pa.Table.from_batches([_pairs(ids[first], ids[second], (rows @ rows.T)[first, second])])

    around = graph.select("a", "b").union(graph.select("b", "a")).distinct()
    dealt = around.join(around.groupBy("a").agg(F.count("*").alias("n")), "a")
    cluster = F.pmod(F.xxhash64("b"), F.ceil(F.col("n") / CLUSTER)).alias("cluster")
    dealt = dealt.select("a", "b", cluster).join(units.withColumnRenamed("vec_id", "b"), "b")
    return dealt.groupBy("a", "cluster").applyInArrow(compare, _PAIR_TYPES)


def neighbour_graph(units: DataFrame, threshold: float, seed: int) -> DataFrame:
    """The closest neighbours of each vector outside its ``component``, and all links met on the way."""
    graph = materialize(_closest(seed_pairs(units, seed), threshold), "neighbour-graph")
    for _ in range(ROUNDS):
        met = refined(graph.where(F.col("place") <= NEIGHBOURS), units)
        graph = materialize(_closest(graph.drop("place").union(met), threshold), "neighbour-graph")
    return graph


def count_links(groups: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """Exact number of links of each vector within its group, comparing blocks of the group pairwise."""

    def count(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        ids, links = left["vec_id"].to_numpy(), np.zeros(len(left), dtype=np.int64)
        if len(left) and len(right):
            links = (matrix(left["unit"]) @ matrix(right["unit"]).T >= threshold).sum(axis=1)
            links -= np.isin(ids, right["vec_id"].to_numpy())
        return pa.table({"vec_id": ids, "links": links})

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").join(units.withColumnRenamed("vec_id", "node"), "node")
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.select("component", F.col("node").alias("vec_id"), "unit", own.alias("i"), every.alias("j"))
    right = members.select("component", F.col("node").alias("vec_id"), "unit", every.alias("i"), own.alias("j"))
    # New names keep the two sides of one table apart.
    right = right.toDF("component", "vec_id", "unit", "i", "j")
    left = left.toDF("component", "vec_id", "unit", "i", "j")
    keys = ["component", "i", "j"]
    counted = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(count, "vec_id long, links long")
    return counted.groupBy("vec_id").agg(F.sum("links").alias("n_links"))


def missed_links(units: DataFrame, groups: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Links of a bounded sample of vectors, compared with all others, that cross groups."""
    sample = units.orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(AUDITED).toArrow()
    ids, rows = sample["vec_id"].to_numpy(), matrix(sample["unit"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cosine = matrix(batch["unit"]) @ rows.T
                there, here = np.nonzero(cosine >= threshold)
                yield _pairs(batch["vec_id"].to_numpy()[there], ids[here], cosine[there, here])

    links = units.mapInArrow(compare, _PAIR_TYPES).where("a < b").distinct()
    for end in ("a", "b"):
        own = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
        links = links.join(own, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    return links.where("group_a <> group_b").select("a", "b", "cosine")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group the vectors whose cosine with another is at least ``threshold``.

    ``vectors`` needs unique ``vec_id`` and ``embedding`` of one length; other
    columns are ignored. One row per vector: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (whether that is its own). Vectors that are null, zero or hold null
    or non-finite components have no links and are kept.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    units = comparable(vectors).withColumn("length", length)
    units = materialize(units.select("vec_id", F.transform("embedding", lambda x: x / F.col("length")).alias("unit")), "unit-vectors")
    alone = units.withColumn("component", F.col("vec_id"))
    is_link = F.col("cosine") >= threshold
    links, seeds = None, count()
    # Each audit that isn't the last joins groups, so there is a last one.
    for audit in count():
        graph = neighbour_graph(alone, threshold, next(seeds))
        found = graph.where(is_link).select("a", "b")
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        saturated = graph.where(is_link & (F.col("place") == NEIGHBOURS)).select(F.col("a").alias("vec_id"))
        saturated = materialize(units.join(saturated, "vec_id"), "saturated-vectors")
        while not saturated.isEmpty():
            grouped = saturated.join(groups.withColumnRenamed("node", "vec_id"), "vec_id")
            found = neighbour_graph(grouped, threshold, next(seeds)).where(is_link).select("a", "b")
            if found.isEmpty():
                break
            links = links.union(found)
            groups = connected_components(links)
        missed = materialize(missed_links(units, groups, threshold, audit), "missed-links")
        if missed.isEmpty():
            break
        links = links.union(missed.select("a", "b"))
    counts = count_links(groups, units, threshold)
    labelled = vectors.select(F.col("vec_id").cast("long")).join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return labelled.join(counts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
