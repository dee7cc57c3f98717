"""Token files, sequence packing and prefix BPE: exact round trips and comparison with whole-text encoding."""

from __future__ import annotations

import os
import random
import sys
import zlib

import numpy as np
import pytest
import tiktoken

from storewise.llm import packing, prefix_bpe, token_files, tokens
from storewise.llm.tokens import TextEncoder, tokenizer_path
from storewise.llm.workers import returning_memory

# Made-up texts with the cases that split or merge unusually.
TEXTS = ["", None, " ", "\n", "end.\nNext line\nlast", "one two  three\n\n four\t five ", "it's 'll 123abc", "é ñ 日本語 😀", "a" * 3000, "x" * 40 + " y" * 900, "<|endoftext|> a"]
SCHEMA = "doc_id long, text string, start string, ids int"


@pytest.fixture()
def docs(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, "\n", None, None), (None, "no id", None, None)], SCHEMA)


def whole(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_equal_whole_texts():
    encoder, spaces = TextEncoder(tokenizer_path("byte_bpe_50k.json")), [" ", "  ", " \n", " \t ", "\u00a0 ", " \u2003", " \x1c"]
    for space in spaces:
        for text in (f"für{space}Straße,{space}x", f"{space}one two", f"one two{space}"):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(encoder, text)


def test_words_are_found_without_searching_plain_texts(monkeypatch):
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    monkeypatch.setattr(tokens, "_WORD_START", None)
    assert np.frombuffer(encoder.encode("one two,\nthree"), "<u4").tolist() == whole(encoder, "one two,\nthree")


@pytest.mark.skipif(not sys.platform.startswith("linux"), reason="reads the memory of a process from Linux")
def test_tasks_return_their_memory():
    def held() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    def task(batches):
        # Every second block stays, so that the freed ones lie between others.
        blocks = [bytearray(b"x" * 20_000) for _ in range(10_000)]
        pinned.extend(blocks[::2])
        most.append(held())
        yield from batches

    pinned, most = [], []
    assert list(returning_memory(task)([1, 2])) == [1, 2]
    assert most[0] - held() > 50_000_000


def test_packed_ids_round_trip():
    rng = np.random.default_rng(3)
    for size in (0, 1, 127, 128, 129, 5000):
        for largest in (1, 50_000, 2**60, 2**64 - 1):
            ids = rng.integers(0, largest, size=size, dtype=np.uint64, endpoint=True)
            ids[: size // 3] = 0
            words, offsets = token_files.pack(ids)
            assert (token_files.unpack(words, offsets, size) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(docs, f"{scratch}/tokens", path, end_id=2)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    encoder, start = TextEncoder(path), 0
    for row in found:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        assert (row["start"], ids) == (start, [*whole(encoder, text), 2])
        start += len(ids)


def test_no_documents_give_no_rows(spark, docs, scratch):
    none, path = docs.where("false"), tokenizer_path("byte_bpe_50k.json")
    token_files.write_token_files(none, f"{scratch}/tokens", path, end_id=2)
    assert token_files.read_token_files(spark, f"{scratch}/tokens").count() == 0
    assert packing.pack_documents(none, path, end_id=0).count() == 0


def test_sequences_are_full_and_hold_every_token(docs):
    path, capacity = tokenizer_path("byte_bpe_50k.json"), 64
    rows = packing.pack_documents(docs, path, end_id=0, capacity=capacity, with_ids=True).collect()
    encoder, sequences = TextEncoder(path), {}
    for row in rows:
        assert row["length"] == capacity or row["piece"] == 0
        assert zlib.crc32(row["ids"]) == row["ids_crc32"]
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        if row["doc_id"] not in (3, None):
            ids = [*whole(encoder, TEXTS[row["doc_id"]]), 0]
            assert np.frombuffer(row["ids"], "<u4").tolist() == ids[row["start"] : row["start"] + row["length"]]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) == -(-sum(r["length"] for r in rows) // capacity)


def test_fullest_combination_matches_trying_all():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        room, sums = rng.randint(0, 60), {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = packing.fullest_combination(counts, room)
        assert all(n <= counts[length] for length, n in chosen.items())
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)


@pytest.fixture(scope="module")
def vocabulary():
    return prefix_bpe.Vocabulary(prefix_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken")))


def test_prefix_encoding_equals_rank_merging(vocabulary, docs):
    reference = tiktoken.Encoding("test", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    rows = prefix_bpe.decode_documents(prefix_bpe.encode_documents(docs, path), path).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = ("no id" if row["doc_id"] is None else TEXTS[row["doc_id"]]) or ""
        assert row["ids"] == reference.encode_ordinary(text)
        assert row["content"] == text.encode()


def test_pieces_merged_together_equal_those_merged_alone(vocabulary):
    rng = random.Random(3)
    pieces = ["".join(rng.choice("aaabeéthing on") for _ in range(rng.randint(0, 30))).encode() for _ in range(500)]
    merges = prefix_bpe.PairMerges(vocabulary)
    for some in (pieces, pieces[:1], [b"", b"x"], []):
        expected = [[vocabulary.ranks[p]] if p in vocabulary.ranks else vocabulary.merge(p) for p in some]
        assert [np.frombuffer(ids, dtype=np.int32).tolist() for ids in merges.encode(some)] == expected


def test_tokens_meet_if_merging_keeps_them(vocabulary):
    rng, tokens = random.Random(5), list(vocabulary.reachable.values())
    for few in (300, 3000, len(tokens)):
        for _ in range(3000):
            left, right = rng.choice(tokens[:few]), rng.choice(tokens[:few])
            assert vocabulary.can_meet(left, right) == (vocabulary.merge(vocabulary.tokens[left] + vocabulary.tokens[right]) == [left, right])


def test_edits_give_what_encoding_anew_gives(vocabulary):
    rng = random.Random(11)
    for _ in range(100):
        data = "".join(rng.choice("abcdeéthing on") for _ in range(rng.randint(0, 300))).encode()
        start = rng.randint(0, len(data))
        stop, new = min(len(data), start + rng.randint(0, 5)), rng.choice([b"", b"x", b"thing"])
        edited = prefix_bpe.PieceEncoding(vocabulary, data)
        edited.replace(start, stop, new)
        assert edited.last == prefix_bpe.PieceEncoding(vocabulary, data[:start] + new + data[stop:]).last
    long = prefix_bpe.PieceEncoding(vocabulary, b"thing" * 2000)
    assert long.replace(50, 51, b"x") < 200
