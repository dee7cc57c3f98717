"""Near-duplicate texts and vectors, repeated passages and nearest neighbours against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storewise.llm import neighbour_graph
from storewise.llm.components import connected_components
from storewise.llm.neighbour_graph import near_duplicate_vectors
from storewise.llm.prefix_forest import nearest_neighbours
from storewise.llm.repeated_passages import remove_repeated_passages
from storewise.llm.shingle_join import near_duplicate_texts


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, copies with changed words, shared passages, and odd ones."""
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefgh") + str(rng.randint(0, 400))
    passage = [word() for _ in range(45)]
    found: list[str | None] = [None, "", " \n ", "one two", "ONE  two", "a a " * 60]
    for size in (6, 30, 60, 200):
        base = [word() for _ in range(size)]
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(size)] = word()
            found.append(" ".join(copy))
        found.append(" ".join([*base[: size // 2], *passage, *base[size // 2 :]]))
    return found


def groups_of(links: list[tuple[int, int]], nodes: range) -> dict[int, int]:
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150), (200, 150)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 41), 1) | dict.fromkeys(range(100, 130), 100) | {150: 150, 200: 150}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_text_groups_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    alike = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups_of(alike, range(len(sets)))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    found = {r["doc_id"]: r for r in near_duplicate_texts(docs).collect()}
    assert {k: r["component_id"] for k, r in found.items()} == want
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert near_duplicate_texts(docs.where("false")).count() == 0


def test_repeated_windows_match_all_windows(spark, texts):
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(None, texts[-1], None), (3, "one two", None)]
    split = [(r[1] or "").split() for r in rows]
    seen: dict[tuple, int] = {}
    for words in split:
        for i in range(len(words) - 34):
            seen[tuple(words[i : i + 35])] = seen.get(tuple(words[i : i + 35]), 0) + 1
    want = []
    for row, words in zip(rows, split, strict=True):
        removed = {k for i in range(len(words) - 34) if seen[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        want.append((str(row[0]), len(words), len(removed), " ".join(w for k, w in enumerate(words) if k not in removed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string")
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "place", "passages"]
    assert sorted((str(r["doc_id"]), *r["passages"]) for r in found.collect()) == sorted(want)
    assert remove_repeated_passages(docs.where("false")).count() == 0


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int, list[float] | None]]:
    """Made-up vectors: groups around common centres, equal ones, and some that can't be compared."""
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(40, 16)):
        rows += [(centre + rng.normal(scale=0.15, size=16)).tolist() for _ in range(rng.integers(1, 12))]
    rows += [rows[0], rows[0], [2 * x for x in rows[5]]]
    return [*enumerate(rows), (9000, None), (9100, [0.0] * 16), (9200, [float("nan")] + [1.0] * 15), (9300, [None] + [1.0] * 15)]


def test_vector_links_match_all_pairs(spark, vectors):
    sound = np.array([v for i, v in vectors if i < 9000])
    unit = sound / np.linalg.norm(sound, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = groups_of([tuple(p) for p in np.argwhere(linked).tolist()], range(len(sound)))
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, unit int")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    assert len(found) == len(vectors)
    for i, n in enumerate(linked.sum(axis=1).tolist()):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (n, want[i], want[i] == i)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (9000, 9100, 9200, 9300))


def test_groups_of_many_copies_are_linked(spark, monkeypatch):
    """Copies that fill a vector's list don't hide its links with other copies; the search finds them without an audit."""
    monkeypatch.setattr(neighbour_graph, "missed_links", lambda units, *_: units.sparkSession.createDataFrame([], "a long, b long, cosine double"))
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(10):
        # Made-up centres: the second has a cosine of 0.96 with the first.
        first, other = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        for centre in (first, 0.96 * first + 0.28 * other):
            rows += [(centre + rng.normal(scale=1e-4, size=32)).tolist() for _ in range(20)]
    table = spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (i // 40 * 40, 39) for i in range(len(rows))}


def test_links_found_by_every_audit_count(spark, monkeypatch):
    """Audits go on until one finds nothing, and what the last ones found joins groups too."""
    audits = []

    def missed(units, groups, threshold, seed):
        audits.append(seed)
        new = [(seed, seed + 1, 0.96)] if seed < 5 else []
        return units.sparkSession.createDataFrame(new, "a long, b long, cosine double")

    monkeypatch.setattr(neighbour_graph, "missed_links", missed)
    monkeypatch.setattr(neighbour_graph, "seed_pairs", lambda units, seed: units.sparkSession.createDataFrame([], "a long, b long, cosine double"))
    # Made-up vectors on an arc: each is linked with the one before and the one after.
    table = spark.createDataFrame([(i, [float(np.cos(i / 4)), float(np.sin(i / 4))]) for i in range(6)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (0, 1 if i in (0, 5) else 2) for i in range(6)}
    assert len(audits) == 6


def test_nearest_neighbours_find_the_true_ones(spark, vectors):
    table = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<double>, rank int")
    rows = nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5).collect()
    sound = np.array([v for i, v in vectors if i < 9000])
    hits, queries = 0, range(0, len(sound), 10)
    for query in queries:
        distance = np.sqrt(((sound - sound[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = sorted((r for r in rows if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert np.allclose([r["score"] for r in own], distance[[r["vec_id"] for r in own]])
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(len(sound)), distance))[:5].tolist()))
    assert len(rows) == 5 * len(queries)
    assert hits >= 0.9 * len(rows)
    assert nearest_neighbours(table.where("false"), table).count() == 0


def test_passages_are_cut_once_for_a_filter_on_them(spark, capsys):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    remove_repeated_passages(docs).where("passages.n_removed = 0 or passages.kept <> ''").select("doc_id", "passages.kept").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("words", [*range(0, 10), 17, 34, 35, 36, 40])
def test_passages_of_short_tables(spark, words):
    # Two copies of a text of few words, alone in their table, whose columns have the names used within.
    text = " ".join(f"w{i}" for i in range(words))
    docs = spark.createDataFrame([(1, text, 10, "p"), (2, text, 20, "q")], "doc_id long, text string, row long, places string").coalesce(1)
    found = remove_repeated_passages(docs, 35).collect()
    removed = words if words >= 35 else 0
    assert sorted(tuple(r)[:4] for r in found) == [(1, text, 10, "p"), (2, text, 20, "q")]
    assert {tuple(r.passages) for r in found} == {(words, removed, "" if removed else text)}
