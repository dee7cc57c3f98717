"""Token ids of whole texts, with each distinct word encoded once per process."""

from __future__ import annotations

import codecs
import functools
import gc
import json
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from storewise.llm.workers import return_memory

#: Words kept with their ids; beyond it the store starts anew, so memory stays bounded.
STORED_WORDS = 800_000
#: Longer words are encoded without being stored.
STORED_LENGTH = 48

#: A byte-level pattern always starts a new piece at a space that a visible character follows.
_WORD_START = re.compile(r" (?=\S)")
_MARKS = frozenset(".,;:!?)\"|")
#: Byte-level vocabularies write visible Latin-1 characters as themselves and other bytes as characters from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}
_SYMBOLS = "".join(chr(_BYTE_SYMBOLS.get(b, b)) for b in range(256))
_PLAIN_SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def tokenizer_path(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids of a piece of text that the tokenizer merges on its own, computed when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize

    def encode(self, piece: str) -> bytes:
        symbols, _ = codecs.charmap_decode(piece.encode(), "strict", _SYMBOLS)
        return array("I", [t.id for t in self.tokenize(symbols)]).tobytes()

    def __missing__(self, piece: str) -> bytes:
        packed = self.encode(piece)
        if len(piece) <= STORED_LENGTH:
            self[piece] = packed
        return packed


class _NoWordStart(Exception):
    """A text has a space before white space or at its end, where no word starts."""


class _Words(dict):
    """Ids of a word with the space before it, or of the first word of a text, without one."""

    def __init__(self, tokenizer: Tokenizer, pieces: _Pieces, prefix: str, bare: _Words | None = None):
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.pieces, self.prefix, self.bare = pieces, prefix, self if bare is None else bare

    def __missing__(self, word: str) -> bytes:
        if self.prefix and (not word or word[0].isspace()):
            raise _NoWordStart
        text = self.prefix + word
        line, end, rest = word.partition("\n")
        if line and rest and not line[-1].isspace() and not rest[0].isspace():
            # A line end between visible characters is a piece of its own.
            return self[line] + self.pieces[end] + self.bare[rest]
        if word.isalpha():
            packed = self.pieces.encode(text)
        elif word[:-1].isalpha() and word[-1] in _MARKS:
            packed = self[word[:-1]] + self.pieces[word[-1]]
        else:
            packed = b"".join(self.pieces[text[a:b]] for _, (a, b) in self.split(text))
        if len(word) <= STORED_LENGTH:
            self[word] = packed
        return packed


class TextEncoder:
    """Encodes texts with a tokenizer file, without special tokens.

    The result is that of encoding each whole text at once. A byte-level
    tokenizer splits texts before it merges bytes, and always at a space
    before a visible character, so words can be encoded apart and their ids
    stored; other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(self.tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        self.by_word = spec["normalizer"] is None and all(split.get(k) == v for k, v in _PLAIN_SPLIT.items())
        if self.by_word:
            self.pieces = _Pieces(self.tokenizer)
            self.first = _Words(self.tokenizer, self.pieces, "")
            self.later = _Words(self.tokenizer, self.pieces, " ", self.first)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if not self.by_word:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        for store in (self.first, self.later, self.pieces):
            if len(store) > STORED_WORDS:
                store.clear()
        try:
            return self._joined(text.split(" "))
        except _NoWordStart:
            return self._joined(_WORD_START.split(text))

    def _joined(self, words: list[str]) -> bytes:
        later = b"".join(map(self.later.__getitem__, words[1:]))
        return self.first[words[0]] + later


def forget_encoders() -> None:
    """Free what encoders have stored in this process, for tasks that need the memory and encode nothing."""
    if text_encoder.cache_info().currsize:
        text_encoder.cache_clear()
        # The stores of an encoder refer to each other, so only the collector frees them.
        gc.collect()
        return_memory()


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per Python process."""
    return TextEncoder(path)
