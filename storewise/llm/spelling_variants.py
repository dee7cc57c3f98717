"""Grouping spelling variants: rare words that are one letter away from a much more frequent one.

Letters fall into groups, and a word is described by how many letters of each
group it has. One inserted, deleted or replaced letter changes that description
by one more in some group, one less in some group, or both. Words are stored
by these counts, and a search looks up all counts that one surplus and one deficit
can lead to. One edit leaves either the first or the second half of a word as it is,
so of the words found there only those with the same half are compared letter by letter.

The counts of the first groups deal the words out to tasks: each word is looked for
in every branch that its surplus and deficit can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby
from operator import ne

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.catalog import materialize

LETTERS = "A-Za-zÀ-ÿ"
#: Letters that form a group each; all others form one more.
FREQUENT_LETTERS = "eainrtosluhcd"
#: The first groups, whose counts deal words out to tasks.
DEALT = 2
#: Room for one count where all counts of a word form one number; no word has as many letters.
COUNT_BITS = 32
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 150_000
#: Words of one branch that a task searches; larger branches are split.
BRANCH_WORDS = 50_000

#: Words looked for together, which share a search if their letters agree.
AT_ONCE = 20_000
#: Words that a task has to do with on average.
TASK_WORDS = 10_000

_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def word_counts(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and ``n``: runs of at least ``min_letters`` letters, A to Z in lower case, that occur at least ``min_count`` times."""
    find = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall

    def passed_on(counts: Counter) -> pa.RecordBatch:
        # Texts without words leave an empty one.
        del counts[b""]
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                # Bytes have the lower case of A to Z alone.
                counts.update("\n".join(find(text.as_py() or "")).encode().lower().split(b"\n"))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def counts_key(word: str) -> int:
    """How many letters of each group a word has, side by side in one number."""
    key = rest = 0
    for i, letter in enumerate(FREQUENT_LETTERS):
        if n := word.count(letter):
            key += n << COUNT_BITS * i
            rest += n
    return key + (len(word) - rest << COUNT_BITS * len(FREQUENT_LETTERS))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) == len(a):
        return sum(map(ne, a, b)) == 1
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[same:] == b[same + 1 :]


class CountedWords:
    """Words under the counts of their letters, from group ``first`` on.

    The words under one key are equally long. They are held by their first half and by their second half.
    """

    def __init__(self, words: list[str], frequencies: list[int], first: int):
        self.leaves: dict[int, tuple] = {}
        unit = [1 << COUNT_BITS * i for i in range(first, len(FREQUENT_LETTERS) + 1)]
        one_more, one_less = [0, *unit], [0, *(-u for u in unit)]
        #: What to add to a key for all counts with at most so many letters more and less.
        self.steps = {(s, d): sorted({u + v for u in one_more[: 1 + s * len(unit)] for v in one_less[: 1 + d * len(unit)]}) for s in (0, 1) for d in (0, 1)}
        self.dealt = (1 << COUNT_BITS * first) - 1
        for word, n in zip(words, frequencies, strict=True):
            half = len(word) // 2
            _, _, heads, tails = self.leaves.setdefault(counts_key(word) & ~self.dealt, (half, half - len(word), {}, {}))
            heads.setdefault(word[:half], []).append((-n, word))
            tails.setdefault(word[half:], []).append((-n, word))

    def reach(self, key: int, surplus: int, deficit: int) -> list[tuple]:
        """Leaves whose counts have at most so many letters more and less."""
        return [*filter(None, map(self.leaves.get, map((key & ~self.dealt).__add__, self.steps[surplus, deficit])))]


def near_at(word: str, leaves: list[tuple]) -> list[tuple[int, str]]:
    """Words at ``leaves`` one edit away from ``word``, each after its negative count."""
    alike: set = set()
    for head, tail, heads, tails in leaves:
        if (half := word[:head]) in heads:
            alike.update(heads[half])
        if (half := word[tail:]) in tails:
            alike.update(tails[half])
    return [other for other in alike if other[1] != word and one_edit_apart(word, other[1])]


def _near_words(rows: pa.Table) -> pa.Table:
    """What the words of a branch, and those looked for there, have near them: how many words, and the most frequent."""
    own = rows.filter(rows["own"])
    counted = CountedWords(own["word"].to_pylist(), own["n"].to_pylist(), DEALT)
    asked = zip(*(rows[c].to_pylist() for c in ("surplus", "deficit", "visits", "word", "n")), strict=True)
    tally: dict = {}

    def add(word: str, *near: tuple[int, str]) -> None:
        count, best = tally.get(word, (0, near[0]))
        tally[word] = (count + len(near), min(best, *near))

    for some in batched(asked, AT_ONCE):
        for path, words in groupby(sorted((counts_key(a[3]), *a) for a in some), key=lambda a: a[:3]):
            leaves = counted.reach(*path)
            for *_, visits, word, n in words:
                if near := near_at(word, leaves):
                    add(word, *near)
                    if visits:
                        # The words found don't look for this one in its own branch.
                        for _, other in near:
                            add(other, (-n, word))
    found = [(word, count, best, -n) for word, (count, (n, best)) in tally.items()]
    columns = zip(*found, strict=True) if found else [[]] * 4
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NEAR, strict=True)], schema=_NEAR)


def _branches() -> Column:
    """The branches in which to look for a word, each with the surplus and deficit left there.

    Of two branches within reach of each other, the words of only one look in the other.
    """
    home = (0,) * DEALT
    unit = [tuple(int(i == j) for i in range(DEALT)) for j in range(DEALT)]
    steps = [(home, 1, 1)] + [(u, 0, 1) for u in unit]
    steps += [(tuple(x - y for x, y in zip(u, v, strict=True)), 0, 0) for i, u in enumerate(unit) for v in unit[i + 1 :]]
    branch = [F.struct(*[(F.col("dealt")[i] + step[i]).alias(f"b{i}") for i in range(DEALT)], F.lit(s).alias("surplus"), F.lit(d).alias("deficit"), F.lit(step != home).alias("visits")) for step, s, d in steps]
    return F.inline(F.array(*branch))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones: their number, and the most frequent with its count; ties go to the smallest.

    ``words`` holds each ``word`` of at least two letters once, with its count ``n``.
    """
    counts = [F.length("word") - F.length(F.translate("word", letter, "")) for letter in FREQUENT_LETTERS[:DEALT]]
    keys = [f"b{i}" for i in range(DEALT)]
    looked_for = words.select("word", "n", F.array(*counts).alias("dealt")).select("word", "n", _branches())
    sizes = looked_for.where("NOT visits").groupBy(*keys).agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / BRANCH_WORDS).cast("int")
    # Branches without words of their own have nothing to find.
    looked_for = looked_for.join(sizes, keys).withColumns({"parts": parts, "home": F.pmod(F.xxhash64("word"), parts)})
    dealt = looked_for.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("own", ~F.col("visits") & (F.col("part") == F.col("home")))
    # Searching takes long for few bytes, so tasks are sized by words.
    tasks = -(-words.count() // TASK_WORDS) or 1
    dealt = dealt.select(*keys, "part", "word", "n", "surplus", "deficit", "visits", "own").repartition(tasks, *keys, "part")
    found = dealt.groupBy(*keys, "part").applyInArrow(_near_words, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", "best.near_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends. Forms must not go in circles.

    Each round doubles how far a word looks ahead.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def group_spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """Every word of a corpus with the frequent word that it is probably a variant of.

    ``docs`` needs ``text``; other columns are ignored, and null and empty texts
    have no words. Words are runs of Latin letters, see :func:`word_counts`. A
    word's ``form`` is the most frequent word one edit away, if that occurs at
    least ``times`` as often; its ``root`` is where following forms ends, the
    word itself if it has none. Rows: ``word``, ``form``, ``root``, ``n``,
    ``n_near`` (words one edit away), ``form_n``. No words give no rows.
    """
    words = materialize(word_counts(docs, min_letters, min_count), "word-counts")
    near = words.join(near_words(words), "word", "left")
    strong = F.col("near_n") >= times * F.col("n")
    judged = materialize(
        near.select("word", F.when(strong, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("near_n")).alias("form_n")), "word-forms"
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
