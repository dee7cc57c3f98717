"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model of the characters within its
words, counted over all labelled documents. The models hold every run of
characters, since discounts and continuation counts depend on the rare ones. They
lie in sorted arrays of hashes, one per order and shared by all languages, so one
search serves them all; each task's worker must have the memory for them. A text belongs to the language whose model needs the fewest bits per
character. It is rejected when even that is more than documents of the language
need, allowing for how much short texts vary.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storewise.catalog import materialize
from storewise.llm.tokens import forget_encoders
from storewise.llm.workers import returning_memory
from storewise.llm.words import mix

ORDER = 5
#: How sharply differences in bits may turn into chances; the one that suits all labelled documents best is taken.
SHARPNESS = (1, 2, 4, 8, 16, 32)
#: Medians are off by at most one rank in so many.
MEDIAN_ACCURACY = 10_000
#: Standard deviations above the mean from which a text is rejected.
REJECT_AT = 6.0
STORED_WORDS = 400_000
#: Texts split into words at once, and words whose bits are computed at once; both bound a task's memory.
TEXTS_AT_ONCE = 200
WORDS_AT_ONCE = 20_000

FOUND = "lang string, score double, rejected boolean"

_LETTERS = re.compile(r"[^\W\d_]+")
_START, _END = "\x02", "\x03"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(text: str) -> list[str]:
    """Runs of letters; characters such as ½ and ² are none, though they may stand in words."""
    found = _LETTERS.findall(text)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of runs that go on with one more character."""
    return mix(hashes * _STEP + codes)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


class LanguageModels:
    """Kneser-Ney models of several languages in sorted hash arrays."""

    def __init__(self, runs: pa.Table):
        """``runs`` has the columns ``lang``, ``run`` (one to ``ORDER`` characters) and ``n``."""
        self.languages = sorted(pc.unique(runs["lang"]).to_pylist())
        size = len(self.languages)
        self.first = np.ones(size)
        # Per order: the language, hashes and chances of runs, and hashes and weights of contexts.
        chances, weights = ([[] for _ in range(ORDER + 1)] for _ in range(2))
        for place, language in enumerate(self.languages):
            own = runs.filter(pc.equal(runs["lang"], language))
            lengths, codes, counts = pc.utf8_length(own["run"]), np.zeros((0, ORDER + 1), dtype=np.uint64), np.zeros(0)
            for order in range(ORDER, 0, -1):
                # Runs of full length and those from the start of a word have counts of their own;
                # others count the different characters before them.
                here = own.filter(pc.equal(lengths, order))
                given = _codes("".join(here["run"].to_pylist())).reshape(-1, order)
                codes, counts = np.vstack([given, codes[:, 1:]]), np.append(here["n"].to_numpy(), np.ones(len(codes)))
                before = np.zeros(len(codes), dtype=np.uint64)
                for column in codes[:, :-1].T:
                    before = _extend(before, column)
                hashes, first, same = np.unique(_extend(before, codes[:, -1]), return_index=True, return_inverse=True)
                codes, before, counts = codes[first], before[first], np.bincount(same, counts, minlength=len(first))
                contexts, context, kinds = np.unique(before, return_inverse=True, return_counts=True)
                totals = np.bincount(context, counts, minlength=len(contexts))
                once, twice = (int((counts == k).sum()) for k in (1, 2))
                discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
                chances[order].append((place, hashes, (counts - discount) / totals[context]))
                weights[order - 1].append((place, contexts, discount * kinds / totals))
        for place, _, weight in weights[0]:
            self.first[place : place + 1] = weight
        self.keys, self.values = [], []
        for order in range(1, ORDER + 1):
            keys = np.unique(np.concatenate([hashes for _, hashes, _ in chances[order] + weights[order]]))
            # The last row is for runs that no language has.
            values = np.zeros((len(keys) + 1, 2 * size), dtype=np.float32)
            values[:, size:] = 1
            for place, hashes, chance in chances[order]:
                values[np.searchsorted(keys, hashes), place] = chance
            for place, hashes, weight in weights[order]:
                values[np.searchsorted(keys, hashes), size + place] = weight
            self.keys.append(np.append(keys, np.uint64(2**64 - 1)))
            self.values.append(values)
        self.words: dict[str, int] = {}
        self.bits = np.zeros((0, size + 1), dtype=np.float32)

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word, and the number of characters."""
        size, lengths = len(self.languages), np.array([len(w) + 2 for w in words])
        codes = _codes("".join(f"{_START}{w}{_END}" for w in words))
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        chance = np.full((len(codes), size), 1 / 65536) * self.first
        hashes = np.zeros(len(codes), dtype=np.uint64)
        weight = np.ones((len(codes), size))
        for order in range(1, ORDER + 1):
            # A run that ends here is the shorter run that ends one place before, and this character.
            before = np.roll(hashes, 1) if order > 1 else hashes
            hashes = _extend(before, codes)
            found = np.searchsorted(self.keys[order - 1], hashes)
            found[self.keys[order - 1][found] != hashes] = len(self.keys[order - 1]) - 1
            values = self.values[order - 1][found]
            whole = place >= order - 1
            if order == 1:
                chance += values[:, :size]
            else:
                chance[whole] = (values[:, :size] + np.roll(weight, 1, axis=0) * chance)[whole]
            weight = values[:, size:]
        bits = -np.log2(np.maximum(chance, 1e-12))
        bits[starts] = 0
        return np.column_stack([np.add.reduceat(bits, starts), lengths - 1]).astype(np.float32)

    def text_bits(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character of each text in each language, and its number of characters; 0 without letters."""
        parts = [self._sums(texts[low : low + TEXTS_AT_ONCE]) for low in range(0, len(texts), TEXTS_AT_ONCE)]
        sums = np.vstack([np.zeros((0, len(self.languages) + 1)), *parts])
        sums[:, :-1] /= np.maximum(sums[:, -1:], 1)
        return sums

    def _sums(self, texts: list[str | None]) -> np.ndarray:
        """Bits of each text in each language, and its number of characters."""
        split = [letter_runs(text.lower()) if text else [] for text in texts]
        if len(self.words) > STORED_WORDS:
            self.words, self.bits = {}, self.bits[:0]
        new = list(set().union(*split).difference(self.words))
        if new:
            self.words.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
            self.bits = np.vstack([self.bits, *(self.word_bits(new[low : low + WORDS_AT_ONCE]) for low in range(0, len(new), WORDS_AT_ONCE))])
        row = self.words.__getitem__
        return np.array([self.bits[np.fromiter(map(row, s), dtype=np.int64, count=len(s))].sum(axis=0, dtype=np.float64) for s in split])


def count_runs(examples: DataFrame) -> DataFrame:
    """Character runs within the words of all ``examples``, per ``lang``, with how often each occurs."""

    def runs(words: dict[str, Counter]) -> pa.RecordBatch:
        found = Counter()
        for lang, counts in words.items():
            for word, n in counts.items():
                padded = f"{_START}{word}{_END}"
                for end in range(2, len(padded) + 1):
                    found[lang, padded[max(0, end - ORDER) : end]] += n
        langs, texts = zip(*found, strict=True) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(found.values(), pa.int64())], ["lang", "run", "n"])

    @returning_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist(), strict=True):
                words[lang].update(letter_runs(text.as_py().lower()))
            if sum(map(len, words.values())) > STORED_WORDS:
                yield runs(words)
                words.clear()
        yield runs(words)

    sound = examples.select("text", F.col("lang").cast("string")).where("text is not null and lang is not null")
    return sound.mapInArrow(count, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


class Calibration:
    """A sharpness that turns bits into chances, and the usual bits per character of each language."""

    def __init__(self, languages: list[str], sharpness: int, usual: np.ndarray):
        self.languages, self.sharpness, self.usual = languages, sharpness, usual

    def judge(self, found: np.ndarray) -> pd.DataFrame:
        """Language, score and rejection of texts with these :meth:`LanguageModels.text_bits`."""
        bits, length = found[:, :-1], found[:, -1]
        best = bits.argmin(axis=1)
        need, (usual, between, within) = bits[np.arange(len(best)), best], self.usual[best].T
        far = need > usual + REJECT_AT * np.sqrt(between + within / np.maximum(length, 1))
        score = 1 / np.exp2(-self.sharpness * (bits - need[:, None])).sum(axis=1)
        lang = np.where(length > 0, np.array(self.languages, dtype=object)[best], "und")
        return pd.DataFrame({"lang": lang, "score": np.where(length > 0, score, 0.0), "rejected": far | (length == 0)})


class LanguageIdentifier(NamedTuple):
    models: LanguageModels
    calibration: Calibration


def _learn_models(examples: DataFrame) -> LanguageModels | None:
    runs = count_runs(examples).toArrow()
    return LanguageModels(runs) if len(runs) else None


def _bits_of(text: Column | str, models: LanguageModels, docs: DataFrame) -> Column:
    """:meth:`LanguageModels.text_bits` for a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @returning_memory
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        forget_encoders()
        for texts in batches:
            yield pd.Series(list(shared.value.text_bits(texts.tolist())))

    return F.pandas_udf(measure, "array<double>")(text)


def _calibrate(languages: list[str], measured: DataFrame) -> Calibration:
    """Calibrate on all rows of ``measured``, which has the true ``lang`` and the ``bits`` of each text."""
    size = len(languages)
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).cast("int")
    known = measured.where(F.col("lang").isin(languages) & (F.col("bits")[size] > 0))
    known = known.select("lang", F.slice("bits", 1, size).alias("bits"), F.element_at("bits", place).alias("own"), F.col("bits")[size].alias("length"))

    def log_chance(sharpness: int) -> Column:
        odds = F.aggregate("bits", F.lit(0.0), lambda total, other: total + F.pow(F.lit(2.0), sharpness * (F.col("own") - other)))
        return F.ln(F.greatest(1 / odds, F.lit(1e-6)))

    middles = [F.percentile_approx(c, 0.5, MEDIAN_ACCURACY).alias(f"usual_{c}") for c in ("own", "length")]
    usual = known.groupBy("lang").agg(*middles, *(F.sum(log_chance(k)).alias(f"fit_{k}") for k in SHARPNESS)).toPandas()
    sharpness = max(SHARPNESS, key=lambda k: usual[f"fit_{k}"].sum())
    spread = F.pow(F.col("own") - F.col("usual_own"), F.lit(2.0))
    # Documents differ by so much however long they are, and by so much more per character they lack.
    between, within = F.avg(F.when(F.col("length") >= F.col("usual_length"), spread)), F.avg(spread * F.col("length"))
    middle = measured.sparkSession.createDataFrame(usual[["lang", "usual_own", "usual_length"]], "lang string, usual_own double, usual_length double")
    spreads = known.join(F.broadcast(middle), "lang").groupBy("lang", "usual_own").agg(between.alias("between"), within.alias("within")).toPandas()
    return Calibration(languages, sharpness, spreads.set_index("lang").loc[languages].to_numpy(dtype=float))


def learn_languages(examples: DataFrame) -> LanguageIdentifier | None:
    """Learn from all ``examples`` with ``text`` and ``lang``; rows where either is null are left out. None without any."""
    models = _learn_models(examples)
    if models is None:
        return None
    measured = examples.select(F.col("lang").cast("string"), _bits_of("text", models, examples).alias("bits"))
    return LanguageIdentifier(models, _calibrate(models.languages, materialize(measured, "language-bits")))


def _judged(bits: Column | str, calibration: Calibration) -> Column:
    def judge(found: pd.Series) -> pd.DataFrame:
        return calibration.judge(np.array(found.tolist()).reshape(len(found), -1))

    return F.pandas_udf(judge, FOUND)(bits)


def language_of(text: Column | str, identifier: LanguageIdentifier | None, docs: DataFrame) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for a text column of ``docs``.

    Null texts and those without letters are ``und`` with score 0 and rejected, as is
    every text if nothing was learned.
    """
    if identifier is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return _judged(_bits_of(text, identifier.models, docs), identifier.calibration)


def identify_languages(docs: DataFrame, learned: Column, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``language``, see :func:`language_of`, learned from the rows that ``learned`` selects.

    The same as learning from these rows first, but each text is measured only once.
    """
    models = _learn_models(docs.where(learned))
    if models is None:
        return docs.select(*keep, language_of("text", None, docs).alias("language"))
    example = F.when(learned, F.col("lang").cast("string"))
    measured = materialize(docs.select(*keep, example.alias("_lang"), _bits_of("text", models, docs).alias("_bits")), "language-bits")
    calibration = _calibrate(models.languages, measured.select(F.col("_lang").alias("lang"), F.col("_bits").alias("bits")))
    return measured.select(*keep, _judged("_bits", calibration).alias("language"))
