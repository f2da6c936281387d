"""Encoding, decoding, counting, packing and token files against the tokenizers library."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.conftest import TEXTS
from xmlredact.llm import bpe, packing, token_files, tokens

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def library_ids(name: str, text: str | None) -> list[int]:
    own = Tokenizer.from_file(bpe.tokenizer_file(name))
    own.no_truncation()
    own.no_padding()
    return own.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoding_equals_the_library_on_random_texts(name):
    parts = ["a", "B", " ", "\n", "'s", "\t", "12", "é", "!", "th", "<|endoftext|>", " the", "Σ", "\x85", "\x1d", "́", "中", "abcdefghij" * 9]
    rng = random.Random(5)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(1500)]
    coder, own = bpe.Bpe(bpe.tokenizer_file(name)), Tokenizer.from_file(bpe.tokenizer_file(name))
    counts, ids = coder.encode(texts)
    split = np.split(ids, np.cumsum(counts)[:-1])
    assert [s.tolist() for s in split] == [own.encode(t, add_special_tokens=False).ids for t in texts]
    for text, n in zip(texts, counts.tolist()):
        found, special = coder.frequencies(text)
        assert special + sum(times * k for times, k in zip(found.values(), coder.merge([p.encode() for p in found])[0].tolist())) == n


def test_long_texts_are_cut_only_at_word_starts(monkeypatch):
    monkeypatch.setattr(bpe, "SLAB", 50)
    monkeypatch.setattr(bpe, "REMEMBERED", 20)
    text = " ".join(f"w{i}\n\n x{i}" for i in range(200))
    assert bpe.Bpe(bpe.tokenizer_file(BYTES)).encode([text])[1].tolist() == library_ids(BYTES, text)


def test_round_trip_and_counts(odd_docs):
    path = bpe.tokenizer_file(BYTES)
    rows = tokens.decode(tokens.encode(odd_docs, path), path).collect()
    given = Counter((r["doc_id"], r["text"] or "") for r in odd_docs.collect())
    assert Counter((r["doc_id"], r["text"]) for r in rows) == given
    assert all(r["ids"] == library_ids(BYTES, r["text"]) for r in rows)
    counted = {(r["doc_id"], r["n_tokens"], r["over_limit"]) for r in tokens.count_tokens(odd_docs, path).collect()}
    assert counted == {(r["doc_id"], len(r["ids"]), len(r["ids"]) > 1024) for r in rows}


@pytest.mark.parametrize(("name", "common"), [(BYTES, 3), (BYTES, 1 << 17), (WORDS, 0)])
def test_counts_join_common_and_rare_pieces(spark, odd_docs, monkeypatch, name, common):
    monkeypatch.setattr(tokens, "COMMON", common)
    more = spark.range(50).selectExpr("id as doc_id", "repeat(concat('the word ', id % 9, ' '), 40) as text")
    docs = odd_docs.select("doc_id", "text").union(more)
    found = Counter(map(tuple, tokens.count_tokens(docs, bpe.tokenizer_file(name), limit=100).collect()))
    sizes = [(r["doc_id"], len((r["text"] or "").encode()), len(library_ids(name, r["text"]))) for r in docs.collect()]
    assert found == Counter((*s, s[2] > 100) for s in sizes)


def test_undecodable_ids_become_replacement_characters(spark):
    path = bpe.tokenizer_file(BYTES)
    ids = [library_ids(BYTES, "中")[0], 50256]
    given = spark.createDataFrame([(1, ids), (2, None)], "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["text"] for r in tokens.decode(given, path).collect()}
    assert found == {1: Tokenizer.from_file(path).decode(ids, skip_special_tokens=False), 2: ""}


def test_plans_cover_every_token_once_with_little_padding():
    rng = random.Random(2)
    for lengths in ([1], [2048], [2049, 5], [255, 257, 3000], [rng.randrange(1, 5000) for _ in range(400)], [100] * 500):
        seen, padded = defaultdict(list), 0
        for size, pieces in packing.plan(lengths):
            filled = sum(n for _, _, n in pieces)
            assert 0 < filled <= size
            padded += size - filled
            for d, start, n in pieces:
                seen[d].append((start, n))
        for d, length in enumerate(lengths):
            at = 0
            for start, n in sorted(seen[d]):
                assert start == at
                at += n
            assert at == length
        assert padded <= 2048


def test_packed_pieces_hold_the_documents(odd_docs):
    pieces = packing.pack(odd_docs, bpe.tokenizer_file(WORDS), end_id=1).collect()
    assert sum(p["length"] for p in pieces) == sum(len(library_ids(WORDS, r["text"])) + 1 for r in odd_docs.collect())
    whole = defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        if p["doc_id"] is not None and p["doc_id"] > 0:  # document 0 is repeated
            whole[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert all(ids == [*library_ids(WORDS, TEXTS[d % len(TEXTS)]), 1] for d, ids in whole.items())
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_steps_hold_the_same_number_of_tokens_over_all_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "STEP_TOKENS", 4096)
    docs = spark.range(0, 300, 1, 23).selectExpr("id as doc_id", "repeat('a b ', int(id * 7 % 900)) as text")
    pieces = packing.with_steps(packing.pack(docs, bpe.tokenizer_file(WORDS), end_id=1)).collect()
    steps, contexts = defaultdict(set), defaultdict(set)
    for p in pieces:
        steps[p["step"]].add(p["sequence_id"])
        contexts[p["context"]].add(p["step"])
    assert sum(map(len, contexts.values())) == len(steps) and len(steps) > 8
    for size, own in contexts.items():
        assert [len(steps[s]) * size for s in sorted(own)[:-1]] == [4096] * (len(own) - 1)


def test_token_files_read_back_in_order(odd_docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "READ_TOKENS", 100)
    manifest = token_files.write(odd_docs, f"file://{scratch}/tokens", bpe.tokenizer_file(BYTES), end_id=0)
    rows = sorted(token_files.read(manifest).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in rows]
    assert ids == [None, 0, 0, *range(1, 2 * len(TEXTS))]
    start = 0
    for r in rows:
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"] % len(TEXTS)]
        assert r["start"] == start and np.frombuffer(r["ids"], "<u4").tolist() == [*library_ids(BYTES, text), 0]
        start += r["n_tokens"]


def test_empty_tables(no_docs, scratch):
    path = bpe.tokenizer_file(BYTES)
    assert tokens.decode(tokens.encode(no_docs, path), path).count() == 0
    assert tokens.count_tokens(no_docs, path).count() == 0
    assert packing.pack(no_docs, path, end_id=1).count() == 0
    assert token_files.read(token_files.write(no_docs, f"file://{scratch}/tokens", path, end_id=0)).count() == 0
