"""Byte-level BPE by dynamic programming over prefixes.

The encoding of a text's first ``n`` bytes ends in exactly one token. That
token is the one, among those that the bytes end in, which can follow the last
token of the shorter prefix before it: merging the bytes of both by rank gives
the same two tokens again. Storing the last token of every prefix makes each
byte a small step, whatever the length of the text; bytes can be appended
without encoding the text again, and after an edit only the bytes near it are.

The words of a corpus are short. Those that are new to a task are merged by rank
instead, many at once, which gives the same tokens.
"""

from __future__ import annotations

import base64
import functools
import math
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words kept with their ids, and pairs of tokens kept with whether they can meet; then each store starts anew.
STORED_WORDS = 250_000
STORED_PAIRS = 500_000
STORED_LENGTH = 48
#: Letters of the texts whose new words are encoded together.
LETTERS_AT_ONCE = 2_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class Vocabulary:
    """Tokens by rank, as in a file with one base64 token and its rank per line."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        #: Tokens that merging their own bytes gives; only these occur within a piece.
        self.reachable: dict[bytes, int] = {}
        #: The two tokens whose merge makes a longer one.
        self.halves: dict[int, list[int]] = {}
        for token, rank in ranks.items():
            parts = self.merge(token, 2)
            if len(parts) <= 2:
                self.reachable[token] = rank
                if len(parts) == 2:
                    self.halves[rank] = parts
        #: Length of the longest of these that ends in given two bytes; no longer one needs to be tried there.
        self.longest_to: dict[bytes, int] = {}
        for token in self.reachable:
            self.longest_to[token[-2:]] = max(len(token), self.longest_to.get(token[-2:], 1))
        self.edges: tuple[dict, dict] = {}, {}

    def merge(self, data: bytes, least: int = 1) -> list[int]:
        """Merge neighbours by lowest rank, leftmost first, until ``least`` tokens are left; for the few bytes of one or two tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > least:
            ranked = [(self.ranks.get(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            best = min((x for x in ranked if x[0] is not None), default=None)
            if best is None:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return [self.ranks[p] for p in parts]

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that lie at one side of ``token`` while its bytes merge, each with the rank of the merge that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            known, part = [(token, math.inf)], token
            while part in self.halves:
                known.append((self.halves[part][-side], part))
                part = known[-1][0]
            self.edges[side][token] = known = known[::-1]
        return known

    def can_meet(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when they lie side by side.

        They do if no merge across their border ever comes before the merges within them.
        """
        if len(self.pairs) >= STORED_PAIRS:
            self.pairs.clear()
        before, after, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.ranks.get(self.tokens[a] + self.tokens[b], math.inf)
            merges = across < a_ends and across <= b_ends
            if merges or a_ends == b_ends == math.inf:
                self.pairs[left, right] = not merges
                return not merges
            # Of equal merges, the leftmost comes first.
            i, j = (i + 1, j) if a_ends <= b_ends else (i, j + 1)


class PieceEncoding:
    """The encoding of one piece of text that can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end."""
        self.data += data
        self._grow(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``; return how many bytes were encoded again.

        Each step looks back no further than the longest token. Once that many
        steps behind the edit give what they gave before, all later ones do.
        """
        old, behind = self.last, len(self.data) - stop
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start]
        edited, same = start + len(data), 0
        for end in range(start + 1, len(self.data) + 1):
            self._grow(end)
            if end > edited:
                same = same + 1 if self.last[-1] == old[len(old) - behind + end - edited - 1] else 0
                if same >= self.vocabulary.longest:
                    self.last += old[len(old) - (len(self.data) - end) :] if end < len(self.data) else []
                    return end - start
        return len(self.data) - start

    def _grow(self, stop: int) -> None:
        """Find the last token of each prefix up to ``stop`` bytes."""
        data, last, vocabulary = self.data, self.last, self.vocabulary
        token_of, pairs, longest_to = vocabulary.reachable.get, vocabulary.pairs, vocabulary.longest_to.get
        for end in range(len(last) + 1, stop + 1):
            first = end - longest_to(data[end - 2 if end > 2 else 0 : end], 1)
            for start in range(first if first > 0 else 0, end):
                token = token_of(data[start:end])
                if token is not None:
                    if not start:
                        break
                    left = last[start - 1]
                    fits = pairs.get((left, token))
                    if fits or fits is None and vocabulary.can_meet(left, token):
                        break
            else:
                raise ValueError(f"byte {data[end - 1]} is not in the vocabulary")
            last.append(token)

    def ids(self) -> list[int]:
        """The tokens, found backwards from the last one."""
        whole = self.vocabulary.ranks.get(self.data)
        if whole is not None:
            return [whole]
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class PairMerges:
    """Merges the bytes of many short pieces by rank, one merge in each piece at a time."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self.ranks, self.size = ranks, max(ranks.values()) + 1
        self.of_byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        splits = ((t[:i], t[i:], rank) for t, rank in ranks.items() for i in range(1, len(t)))
        pairs = np.array([(ranks[a] * self.size + ranks[b], rank) for a, b, rank in splits if a in ranks and b in ranks], dtype=np.int64).reshape(-1, 2)
        pairs = pairs[pairs[:, 0].argsort()]
        # No pair comes last, so that each search ends at some place.
        self.keys, self.merged = np.append(pairs[:, 0], self.size**2), np.append(pairs[:, 1], self.size)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes; ``size`` if none."""
        keys = left * self.size + right
        places = self.keys.searchsorted(keys)
        return np.where(self.keys[places] == keys, self.merged[places], self.size)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as 32-bit integers."""
        found = [array("i", [self.ranks[p]]).tobytes() if p in self.ranks else b"" for p in pieces]
        open_ = [i for i, ids in enumerate(found) if not ids and pieces[i]]
        data = np.frombuffer(b"".join(pieces[i] for i in open_), dtype=np.uint8)
        owner, ids = np.repeat(np.arange(len(open_)), [len(pieces[i]) for i in open_]), self.of_byte[data]
        if len(ids) and ids.min() < 0:
            raise ValueError(f"byte {data[ids.argmin()]} is not in the vocabulary")
        merged = np.append(np.where(owner[1:] == owner[:-1], self._merged(ids[:-1], ids[1:]), self.size), self.size)[: len(ids)]
        done = []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(merged, starts), np.diff(starts, append=len(ids)))
            going = best < self.size
            done.append((owner[~going], ids[~going]))
            owner, ids, merged, best = owner[going], ids[going], merged[going], best[going]
            # Of equal merges in a piece, the leftmost comes first.
            at = np.flatnonzero(merged == best)
            at = at[np.diff(owner[at], prepend=-1) > 0]
            ids[at] = merged[at]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            owner, ids, merged = owner[kept], ids[kept], merged[kept]
            at -= np.arange(len(at))
            for left in (at[at > 0] - 1, at):
                right = np.minimum(left + 1, len(ids) - 1)
                merged[left] = np.where((owner[left] == owner[right]) & (left < right), self._merged(ids[left], ids[right]), self.size)
        if done:
            owner, ids = (np.concatenate(part) for part in zip(*done, strict=True))
            packed = ids[owner.argsort(kind="stable")].astype(np.int32).tobytes()
            ends = 4 * np.cumsum(np.bincount(owner, minlength=len(open_)))
            for i, start, end in zip(open_, [0, *ends.tolist()], ends.tolist(), strict=False):
                found[i] = packed[start:end]
        return found


class Encoder:
    """Encodes texts whose pieces, the matches of a pattern, are encoded apart.

    The short pieces of words that are new are merged together; a long one is encoded by its prefixes.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self.vocabulary = vocabulary
        self.merges = PairMerges(vocabulary)
        self.split = regex.compile(pattern).findall
        self.words: dict[str, bytes] = {}

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        split = [self.split(word) for word in words]
        pieces = list({piece for own in split for piece in own})
        short = [piece for piece in pieces if len(piece) <= STORED_LENGTH]
        known = dict(zip(short, self.merges.encode([piece.encode() for piece in short]), strict=True))
        for piece in pieces:
            if piece not in known:
                known[piece] = array("i", PieceEncoding(self.vocabulary, piece.encode()).ids()).tobytes()
        return {word: b"".join([known[piece] for piece in own]) for word, own in zip(words, split, strict=True)}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text as 32-bit integers; none for a null or empty text."""
        some, size = [], 0
        for text in texts:
            some.append(_WORD_START.split(text) if text else [])
            size += len(text or "")
            if size > LETTERS_AT_ONCE:
                yield from self._encode_some(some)
                some, size = [], 0
        yield from self._encode_some(some)

    def _encode_some(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.words) > STORED_WORDS:
            self.words.clear()
        new = self._encode_new(list(set().union(*texts).difference(self.words)))
        self.words.update(new)
        yield from [b"".join(map(self.words.__getitem__, words)) for words in texts]
        for word in new:
            if len(word) > STORED_LENGTH:
                del self.words[word]


#: The pattern for the rank files starts a piece at every space before a visible character.
_WORD_START = re.compile(r"(?= \S)")
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def encoder(path: str, pattern: str) -> Encoder:
    """The encoder of a rank file, one per Python process."""
    return Encoder(Vocabulary(read_ranks(path)), pattern)


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode whole texts: ``doc_id`` and ``ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, rows
    with repeated or null ids are kept, and a null or empty text has no ids.
    ``pattern`` must start a match at every space that a visible character
    follows, as the default does.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks_path, pattern)
        for batch in batches:
            parts = list(own.encode(text.as_py() for text in batch["text"]))
            ends = np.cumsum([0, *(len(p) // 4 for p in parts)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


class TokenBytes:
    """The bytes of all tokens in one array, to decode many ids at once."""

    def __init__(self, tokens: dict[int, bytes]):
        self.sizes = np.zeros(max(tokens) + 1, dtype=np.int64)
        for rank, token in tokens.items():
            self.sizes[rank] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens[rank] for rank in sorted(tokens)), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


@functools.lru_cache(maxsize=2)
def token_bytes(path: str) -> TokenBytes:
    """The tokens of a rank file, once per Python process."""
    return TokenBytes({rank: token for token, rank in read_ranks(path).items()})


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids``: the rows of ``encoded`` as ``doc_id``, ``ids`` and ``content``, the bytes; null ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(ranks_path)
        for batch in batches:
            content = [tokens.decode(ids.values.to_numpy()) if ids.is_valid else b"" for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(content, pa.binary())], ["doc_id", "ids", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, content binary")
