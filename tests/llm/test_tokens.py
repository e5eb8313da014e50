"""Byte-level BPE against an independent encoder; packing against its own promises."""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlab.llm import byte_bpe, packing
from sensorlab.llm.jobs import tokenizer_file
from tests.llm.rows import odd_documents

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def peer():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, tokenizer_file(VOCABULARY).splitlines())}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    return tiktoken.Encoding("peer", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.BytePairEncoding(tokenizer_file(VOCABULARY))


def test_encodes_documents_as_the_peer_does(spark, peer):
    docs = odd_documents(spark)
    encoded = byte_bpe.encode_documents(docs, tokenizer_file(VOCABULARY))
    rows = byte_bpe.decode_documents(encoded, tokenizer_file(VOCABULARY)).collect()
    got = Counter((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"]).decode(), r["n_tokens"]) for r in rows)
    want = Counter()
    for r in docs.collect():
        ids = peer.encode_ordinary(r["text"] or "")
        want[r["doc_id"], np.array(ids, "<u4").tobytes(), r["text"] or "", len(ids)] += 1
    assert got == want


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sé \x1c\x85　abAB1²!."),
                                  st.characters(codec="utf-8", max_codepoint=0x2FFF)), max_size=60))
def test_any_text_encodes_as_the_peer_does(peer, bpe, text):
    ids = bpe.encode([text])[0]
    assert np.frombuffer(ids, "<u4").tolist() == peer.encode_ordinary(text)
    assert bpe.decode(ids).decode() == text


def test_packs_every_id_once_without_gaps(spark):
    definition = tokenizer_file("word_bpe_49k.json").decode()
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, definition, end_id=1, capacity=64).collect()
    peer = Tokenizer.from_str(definition)
    peer.encode_special_tokens = True
    want = Counter()
    for r in docs.collect():
        ids = peer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        for start in range(0, len(ids), 64):
            part = np.array(ids[start:start + 64], "<u4").tobytes()
            want[r["doc_id"], start, len(part) // 4, zlib.crc32(part), len(ids)] += 1
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"], r["doc_tokens"]) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert sorted(sequences) == list(range(len(sequences)))


def test_learns_a_word_once_whatever_marks_follow():
    words = packing.WordTokenizer(tokenizer_file("word_bpe_49k.json").decode())
    words.encode(pa.array(["Pump pump, pump... pump!! (pump) pump's", "pump?! pump"]))
    assert set(words.known) == {"pump", ",", "...", "!!", "?!", "(pump", ")", "pump's"}


@pytest.fixture(scope="module")
def word_encoders():
    definition = tokenizer_file("word_bpe_49k.json").decode()
    peer = Tokenizer.from_str(definition)
    peer.encode_special_tokens = True
    return packing.WordTokenizer(definition), peer


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sSé.,!?%-\u0301\u0338\x1c\x85\u3000abAB1²="),
                                           st.characters(codec="utf-8", max_codepoint=0x24F)), max_size=40), max_size=4))
def test_any_words_encode_as_the_peer_does(word_encoders, texts):
    words, peer = word_encoders
    ids, offsets = words.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        peer.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 500), max_size=20))
def test_slots_hold_every_rank_once(histogram):
    slots = packing.pack_lengths(histogram, 40)
    used, ranks = defaultdict(list), defaultdict(list)
    for length, rank, count, first, offset in slots:
        for i in range(count):
            ranks[length].append(rank + i)
            used[first + i].append((offset, length))
    assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in histogram.items()}
    for spans in used.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 40


def test_little_padding_on_mixed_lengths():
    rng = np.random.default_rng(3)
    lengths = Counter(np.minimum(2048, rng.lognormal(5.5, 1, 50_000).astype(int) + 1).tolist())
    slots = packing.pack_lengths(lengths, 2048)
    sequences = max(first + count for _, _, count, first, _ in slots)
    assert sum(k * n for k, n in lengths.items()) / (sequences * 2048) > 0.995


def test_empty_tables(spark):
    docs = odd_documents(spark).where("false")
    assert byte_bpe.encode_documents(docs, tokenizer_file(VOCABULARY)).count() == 0
    assert packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), 1).count() == 0
