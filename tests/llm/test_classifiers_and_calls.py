"""Language identification and toxicity by held-out accuracy; tool calls on small made-up conversations."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storewise.llm.language_id import ORDER, identify_languages, language_of, learn_languages
from storewise.llm.tool_calls import canonical_json, dependency_levels, link_tool_calls
from storewise.llm.toxicity import learn_toxicity, toxicity_of

# Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["schu", "ber", "ong", "ti"], "cc": ["éli", "ou", "va", "ner"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    train = spark.createDataFrame([*rows, (900, None, "aa"), (901, "kato", None)], "doc_id long, text string, lang string")
    unseen = [(i, text(rng, lang, 12), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    odd = [(500, None, None), (501, "", None), (502, "12 + 34", None), (503, "zzxq wwyq jjkx " * 30, None)]
    docs = spark.createDataFrame([*unseen, *odd], "doc_id long, text string, lang string")
    found = docs.withColumn("found", language_of("text", learn_languages(train), docs)).collect()
    right = [r["found"]["lang"] == r["lang"] and not r["found"]["rejected"] for r in found if r["doc_id"] < 500]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r["found"]["score"] <= 1 for r in found)
    assert all(r["found"]["lang"] == "und" for r in found if r["doc_id"] in (500, 501, 502))
    assert all(r["found"]["rejected"] for r in found if r["doc_id"] >= 500)
    assert learn_languages(train.where("false")) is None
    assert docs.select(language_of("text", None, docs).alias("x")).where("x.lang = 'und'").count() == docs.count()


def test_language_models_hold_every_run(spark):
    rng = random.Random(4)
    # Made-up words with so many different runs of letters that most occur once.
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(60_000)]
    rows = [(" ".join(words[i : i + 1000]), "aa") for i in range(0, len(words), 1000)]
    models = learn_languages(spark.createDataFrame(rows, "text string, lang string")).models
    padded = [f"\x02{word}\x03" for word in words]
    runs = {word[i : i + ORDER] for word in padded for i in range(len(word) - ORDER + 1)}
    # The last key stands for unknown runs.
    assert len(models.keys[-1]) - 1 == len(runs)


def test_languages_are_calibrated_on_all_examples(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, lang, rng.randint(3, 9)), lang) for i, lang in enumerate(["aa", "bb"] * 1501)]
    docs = spark.createDataFrame([*rows, (9000, None, "aa"), (9001, "12", "bb")], "doc_id long, text string, lang string")
    identifier = learn_languages(docs)
    models, calibration = identifier
    for place, lang in enumerate(["aa", "bb"]):
        found = models.text_bits([words for _, words, own in rows if own == lang])
        need, length = found[:, place], found[:, -1]
        spread = (need - np.median(need)) ** 2
        assert calibration.usual[place] == pytest.approx([np.median(need), spread[length >= np.median(length)].mean(), (spread * length).mean()], rel=1e-9)
    apart = docs.select("doc_id", language_of("text", identifier, docs).alias("language"))
    assert sorted(identify_languages(docs, F.lit(True), ["doc_id"]).collect()) == sorted(apart.collect())


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(2)

    def rows(first: int, n: int):
        for i in range(first, first + n):
            words = text(rng, "aa", 40).split()
            if i % 5 == 0:
                # A made-up insult with changing endings.
                words[3:3] = ["grumpf" + rng.choice(["", "en", "ig", "ler"]) for _ in range(2)]
            yield i, " ".join(words), int(i % 5 == 0)

    examples = spark.createDataFrame([*rows(0, 400), (900, None, 0), (901, "x", None)], "doc_id long, text string, label int")
    docs = spark.createDataFrame([*rows(1000, 200), (2, None, 0), (3, "", 0)], "doc_id long, text string, label int")
    index = learn_toxicity(examples, examples)
    found = docs.withColumn("found", toxicity_of("text", index, docs)).collect()
    assert all((r["found"]["score"] >= 0.3) == bool(r["label"]) for r in found)
    assert all(len(r["found"]["evidence"]) > 0 for r in found if r["label"])
    assert learn_toxicity(examples.where("false"), docs) is None
    assert docs.select(toxicity_of("text", None, docs).alias("x")).where("x.score = 0").count() == docs.count()


def test_nearest_examples_are_exact(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, "aa" if i % 2 else "bb", rng.randint(1, 30)), i % 3 % 2) for i in range(400)]
    rows += [(i + 1000, words, label) for i, words, label in rows[:40]]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    index = learn_toxicity(examples, examples)
    assert set(index.vectors.places) == {word for _, words, _ in rows for word in words.split()}

    def vector(words: str) -> dict[int, float]:
        return dict(zip(*(part.tolist() for part in index.vectors.vector(index.vectors.counts(words))), strict=True))

    others = {i: vector(words) for i, words, _ in rows}
    for i, words, _ in rows[::7]:
        own = vector(words)
        cosines = {j: sum(w * other.get(p, 0) for p, w in own.items()) for j, other in others.items()}
        every = sorted((c for c in cosines.values() if c > 1e-6), reverse=True)[:15]
        [(places, found)] = index.nearest([index.vectors.vector(index.vectors.counts(words))])
        assert found.tolist() == pytest.approx(every, abs=2e-6)
        assert [cosines[j] for j in index.ids[places].tolist()] == pytest.approx(every, abs=2e-6)


def test_a_copy_finds_the_toxic_example(spark):
    # Made-up texts: the insult of the toxic one occurs nowhere else.
    rng = random.Random(5)
    rows = [(i, text(rng, "aa", 30), 0) for i in range(200)] + [(500, "grumpf " + text(rng, "bb", 20), 1)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    [(score, evidence)] = learn_toxicity(examples, examples).scores([rows[-1][1]])
    assert evidence[0] == 500 and score >= 0.3


def test_calls_are_linked_ordered_and_checked(spark):
    schemas = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    # Made-up conversation turns.
    calls = [
        (1, 1, "c", "add", '{"x": {"$result": "b"}}'),
        (1, 2, "b", "add", '{"x": 2.0, "a": [1.5, null]}'),
        (1, 3, "b", "add", '{"x": 3}'),
        (1, 4, "d", "add", '{"x": "text"}'),
        (1, 5, "e", "drop", None),
        (1, 6, "f", "add", "{broken"),
        (2, 1, "p", "add", '{"x": {"$result": "q"}}'),
        (2, 2, "q", "add", '{"x": {"$result": "p"}}'),
        (2, 3, "r", "add", '{"x": 1}'),
        (None, 3, "r", "add", '{"x": 1}'),
    ]
    results = [(1, 3, "b", "two"), (1, 9, "b", "later"), (1, 5, "c", None), (2, 4, "p", "x"), (3, 1, "z", "no call")]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    rows = link_tool_calls(calls, results, schemas).collect()
    found = {(r["conv_id"], r["call_id"]): r for r in rows if r["status"] != "repeated"}
    assert {k: r["status"] for k, r in found.items()} == {
        (1, "b"): "linked", (1, "c"): "linked", (1, "d"): "invalid", (1, "e"): "invalid", (1, "f"): "invalid",
        (2, "p"): "unordered", (2, "q"): "unordered", (2, "r"): "unanswered", (3, "z"): "orphaned",
    }
    assert {r["turn"] for r in rows if r["status"] == "repeated"} == {3} and len(rows) == len(found) + 1
    assert found[1, "b"]["position"] < found[1, "c"]["position"]
    assert found[1, "b"]["record"] == '{"arguments":{"a":[1.5,null],"x":2},"id":"b","name":"add","result":"two"}'
    assert found[1, "d"]["errors"] == ["$.x: expected integer"]
    assert json.loads(found[1, "f"]["record"])["arguments"] is None
    assert {r.status for r in link_tool_calls(calls.where("false"), results, schemas).collect()} == {"orphaned"}
    assert link_tool_calls(calls.where("false"), results.where("false"), schemas).count() == 0


def test_canonical_json_has_one_form():
    assert canonical_json({"b": 1.0, "a": "é"}) == canonical_json(json.loads('{"a":"\\u00e9","b":1}')) == '{"a":"é","b":1}'
    with pytest.raises(ValueError):
        canonical_json(float("inf"))


def test_levels_are_the_longest_chains(spark):
    # Made-up calls: a long chain, branches that meet again, a circle, and calls behind it or behind an unknown one.
    uses = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(40)}
    rng = random.Random(4)
    uses |= {f"d{i}": [f"d{rng.randrange(i)}" for _ in range(rng.randint(0, 3))] if i else [] for i in range(25)}
    uses |= {"x": ["y"], "y": ["x"], "z": ["x", "c3"], "self": ["self"], "lost": ["nowhere"], "both": ["c39", "d24"]}
    levels: dict[str, int] = {}
    for _ in uses:
        levels |= {c: max((levels[u] + 1 for u in used), default=0) for c, used in uses.items() if all(u in levels for u in used)}
    calls = spark.createDataFrame([(n, c, u) for n in (1, 2) for c, u in uses.items()], "conv_id long, call_id string, uses array<string>")
    found = dependency_levels(calls).collect()
    assert len(found) == 2 * len(levels) and {r["call_id"]: r["level"] for r in found} == levels


@pytest.mark.parametrize("arguments", ['{"x": 1%s}' % ("0" * 400), '{"x": "\\ud800"}', "[" * 100_000])
def test_odd_arguments_are_judged(spark, arguments):
    schemas = {"add": {"properties": {"x": {"type": "string"}}}}
    calls = spark.createDataFrame([(1, 1, "a", "add", arguments)], "conv_id long, turn long, call_id string, tool string, arguments string")
    found = link_tool_calls(calls, calls.selectExpr("conv_id", "turn", "call_id", "tool AS content"), schemas).first()
    assert found.status == "invalid" and len(found.errors) == 1
