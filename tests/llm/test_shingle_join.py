"""Groups of linked texts against all pairs."""

from __future__ import annotations

import random

import numpy as np

from xmlredact.llm import shingle_join


def _set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def _components(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: _set(t) for i, t in docs}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 90 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def _changed(words: list[str], changes: int, pick: random.Random) -> str:
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(40)}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    pick = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "One  two", "two one", " ", "É a b", "é a b"]
    for length in (3, 9, 10, 11, 12, 20, 21, 60, 61, 150, 400):
        words = [f"w{pick.randrange(500)}" for _ in range(length)]
        texts += [_changed(words, pick.choice((0, 0, 1, 1, 2, length // 40)), pick) for _ in range(14)]
        texts += [" ".join(words[:-1]), " ".join(words[length // 10 :]), " ".join(words + ["end"])]
    # a form of many variants, most of them linked through others only
    form = [f"f{i}" for i in range(130)]
    texts += [_changed(form, pick.randrange(5), pick) for _ in range(120)]
    docs = list(enumerate(texts, 10))
    pick.shuffle(docs)
    rows = shingle_join.linked_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == _components(docs)


def test_linked_sets_always_share_a_key():
    pick = np.random.default_rng(3)
    for size in [*range(1, 60), 99, 100, 101, 250, 777, 2000]:
        runs = pick.integers(0, 2**63, size + size // 9 + 2).astype(np.uint64)
        for texts in (10, 10**5, 10**10):
            removed = shingle_join.most_different(size)
            for gone in {0, removed // 2, removed}:
                # the largest difference: some runs of each that the other lacks, within nine tenths
                a, b = runs[:size], runs[gone // 2 : size + (gone - gone // 2) // 2]
                common = len(np.intersect1d(a, b))
                if 100 * common >= 90 * (len(a) + len(b) - common):
                    assert set(shingle_join.set_keys(a, texts)) & set(shingle_join.set_keys(b, texts)), (size, texts, gone)
            bigger = runs[: size + removed]
            assert set(shingle_join.set_keys(runs[:size], texts)) & set(shingle_join.set_keys(bigger, texts)), (size, texts)


def test_odd_rows(odd_docs, no_docs):
    rows = shingle_join.linked_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["component_id"] == (r["doc_id"] if r["n_shingles"] == 0 else r["doc_id"] and r["doc_id"] % 8) for r in rows if r["doc_id"] is not None)
    assert shingle_join.linked_groups(no_docs).count() == 0
