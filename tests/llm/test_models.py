"""Quality, likelihood, shards and vector search against brute force and held-out rows."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from xmlredact.llm import markov, quality, sharding, vector_search
from xmlredact.llm.common import crc_fold


def test_quality_separates_held_out_texts(spark, odd_docs, no_docs):
    good = "concat('A plain line of words ', id, ' and some more of them.')"
    docs = spark.range(600).selectExpr("id as doc_id", f"if(id % 4 = 0, concat('BUY!! NOW!! ', id, ' $$$ ###'), {good}) as text", "int(id % 4 != 0) as label")
    train = docs.where("doc_id < 300")
    trees = quality.fit(train, train.select("doc_id", "label"))
    rows = docs.where("doc_id >= 300").select("label", quality.score("text", trees).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in rows]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in odd_docs.select(quality.score("text", trees).alias("score")).collect())
    unlabelled = quality.fit(no_docs, no_docs.select("doc_id", F.lit(1).alias("label")))
    assert odd_docs.where(quality.score("text", unlabelled) >= 0.5).count() == odd_docs.count()


def test_likelihood_base_matches_counts_and_model_is_better(spark, monkeypatch):
    monkeypatch.setattr(markov, "FREQUENT", 10)
    docs = spark.range(300).selectExpr("id as doc_id", "if(id % 2 = 0, repeat('The cat sat ', 9), repeat('le chat noir ', 9)) || id as text")
    rows = markov.score(docs, crc_fold(F.col("doc_id"), 10) == 0).collect()
    texts = {r["doc_id"]: markov.words_of(r["text"]) for r in docs.collect()}
    counts = Counter(w for r in rows if not r["held_out"] for w in texts[r["doc_id"]])
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        words = texts[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
    held = [r for r in rows if r["held_out"]]
    assert held and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_likelihood_learns_word_order_from_few_distinct_texts(spark):
    docs = spark.range(60).selectExpr("id as doc_id", "if(id % 3 = 0, repeat('the cat sat ', 20), repeat('le chat noir ', 20)) as text")
    rows = markov.score(docs, F.lit(False)).collect()
    assert sum(r["score"] - r["base_score"] for r in rows) > 0.2 * sum(r["n_tokens"] for r in rows)


def test_forward_recursion_sums_over_all_paths():
    model = markov.Model.first(np.full(5, 0.2))
    texts = [np.array([0, 3, 1]), np.array([4]), np.array([2, 2])]
    for text, found in zip(texts, model.log10(texts)):
        state = model.start[0] * model.emit[:, text[0]]
        for c in text[1:]:
            state = (state @ model.move) * model.emit[:, c]
        assert math.isclose(found, math.log10(state.sum()))


def test_expected_counts_sum_over_all_paths():
    rng, k = np.random.default_rng(1), markov.STATES
    model = markov.Model.from_counts(rng.random(2 * k + k * k + k * 5), np.full(5, 0.2))
    texts = [([1, 4, 2], 0), ([3, 3], 1), ([0], 0)]
    start, move, emit = np.zeros((2, k)), np.zeros((k, k)), np.zeros((k, 5))
    for text, later in texts:
        paths = list(itertools.product(range(k), repeat=len(text)))
        chances = np.array([model.start[later, p[0]] * np.prod([model.emit[s, c] for s, c in zip(p, text)]) * np.prod([model.move[a, b] for a, b in zip(p, p[1:])]) for p in paths])
        for path, chance in zip(paths, chances / chances.sum()):
            start[later, path[0]] += chance
            for a, b in zip(path, path[1:]):
                move[a, b] += chance
            for state, c in zip(path, text):
                emit[state, c] += chance
    padded = np.array([t + [0] * (3 - len(t)) for t, _ in texts], np.int16)
    found = model.expected(padded, np.array([3, 2, 1]), np.array([later for _, later in texts]))
    assert np.allclose(found, np.concatenate([start.ravel(), move.ravel(), emit.ravel()]))


def test_trees_score_as_when_walked_row_by_row():
    rng = np.random.default_rng(9)
    x = rng.integers(0, 9, (500, 6)).astype(float)
    trees = quality.grow(x, (x[:, 1] > x[:, 4]).astype(float))
    assert len(trees.feature) == quality.TREES
    for row, score in zip(x[:60], trees.score(x)):
        total = trees.start
        for feature, limit, value in zip(trees.feature, trees.limit, trees.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += value[node - len(feature)]
        assert math.isclose(score, 1 / (1 + math.exp(-total)))


def test_likelihood_of_odd_rows(odd_docs, no_docs):
    rows = markov.score(odd_docs, F.lit(False)).collect()
    assert len(rows) == odd_docs.count() and all(math.isfinite(r["score"]) and r["score"] < 0 for r in rows)
    unknown = markov.score(odd_docs, F.lit(True)).collect()
    assert all(r["n_known"] == 0 and r["train_tokens"] == 0 and math.isfinite(r["score"]) for r in unknown)
    assert markov.score(no_docs, F.lit(False)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark, odd_docs, no_docs):
    docs = spark.range(1000).selectExpr("id as doc_id", "case when id % 3 = 0 then 'hot' when id < 100 then concat('g', id % 25) else concat('own ', id) end as text")
    for table, shards in ((docs, 7), (odd_docs, 40), (no_docs, 3)):
        rows = sharding.assign(table, shards).collect()
        slots = defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r["slot"])
        sizes = [len(slots[s]) for s in range(shards)]
        assert len(rows) == table.count() and max(sizes) - min(sizes) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert _cut_texts(docs, 7) == {"hot"}


def _cut_texts(docs, shards):
    """Texts whose rows are in several shards."""
    where = defaultdict(set)
    for r in sharding.assign(docs, shards).join(docs, "doc_id").collect():
        where[r["text"]].add(r["shard"])
    return {text for text, own in where.items() if len(own) > 1}


def test_equal_texts_that_fit_a_shard_stay_together(spark):
    groups = spark.range(2000).selectExpr("id as doc_id", "concat('g', id % 100) as text")
    assert _cut_texts(groups, 20) == set()  # each shard holds five groups of 20, and nothing else
    half = spark.range(1000).selectExpr("id as doc_id", "if(id < 16, 'copies', concat('own ', id)) as text")
    assert _cut_texts(half, 40) == set()
    # four groups of 30 and three shards of 40: one has to be cut
    assert len(_cut_texts(spark.range(120).selectExpr("id as doc_id", "concat('g', id % 4) as text"), 3)) == 1


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    rng = np.random.default_rng(4)
    data = {i: rng.integers(-6, 6, 12).tolist() for i in range(150)}
    rows = [*data.items(), (900, None), (None, [1] * 12), (901, [1, None]), (902, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.search(vectors, vectors.where("vec_id % 10 = 0"), k=5).collect()
    want = set()
    for q in range(0, 150, 10):
        best = sorted((-int(np.dot(data[q], v)), i) for i, v in data.items() if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_only_vectors_long_enough_for_the_cutoff_are_multiplied():
    rng = np.random.default_rng(6)
    q, c = rng.integers(-50, 50, (30, 16)), rng.integers(-50, 50, (400, 16))
    c[40:] //= 25
    total = q @ c.T
    cutoff = np.sort(total, axis=1)[:, -5]
    enough, products = vector_search.reaching(q, c, -(-cutoff // vector_search.LISTS))
    assert enough[total >= cutoff[:, None]].all()
    assert products < 0.5 * vector_search.LISTS * total.size
    assert vector_search.reaching(q, c, np.full(30, vector_search.LOWEST))[0].all()


def test_search_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [-1, 0])], "vec_id long, vector array<long>")
    assert {tuple(r) for r in vector_search.search(few, few.limit(1), k=10).collect()} == {(0, 1, 1, 3), (0, 2, 2, -1)}
    assert vector_search.search(few, few.where("false")).count() == 0
    assert vector_search.search(few.where("false"), few).count() == 0
