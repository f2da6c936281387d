"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from xmlredact.llm import exact_copies, near_copies


def test_exact_copies_match_brute_force(odd_docs):
    rows = exact_copies.mark_copies(odd_docs).collect()
    groups = defaultdict(list)
    for r in odd_docs.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    want = Counter()
    for text, ids in groups.items():
        top = max((i for i in ids if i is not None), default=None)
        for i in ids:
            want[i, top, len(ids), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == want
    kept = [r for r in rows if r["kept"]]
    assert len(kept) == len(groups) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_dropping_copies_keeps_one_row_of_each_text(odd_docs, no_docs):
    left = exact_copies.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    texts = [r["text"] or "" for r in left.collect()]
    assert sorted(texts) == sorted({r["text"] or "" for r in odd_docs.collect()})
    assert exact_copies.drop_copies(no_docs).count() == 0


def test_columns_of_any_name_survive(spark):
    names = ["_row", "_copy", "_copy_row", "row", "COPY", "_ROW_", "kept"]
    docs = spark.range(30).selectExpr("id as doc_id", "concat('one two three four five six ', id % 3) as text", *(f"id + {n} as `{c}`" for n, c in enumerate(names)))
    for drop in (exact_copies.drop_copies, near_copies.drop_near_copies):
        left = drop(docs)
        assert left.columns == docs.columns
        rows = left.collect()
        assert len(rows) == 3 and all(r[c] == r["doc_id"] + n for r in rows for n, c in enumerate(names))


def test_dropping_copies_when_later_scans_are_split_otherwise(spark, tmp_path, request):
    texts = spark.range(0, 400, 1, 16).selectExpr("id as doc_id", "concat('text ', id % 300) as text")
    texts.write.parquet(f"{tmp_path}/docs")
    left = exact_copies.drop_copies(spark.read.parquet(f"{tmp_path}/docs"))
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    assert sorted(r["text"] for r in left.collect()) == sorted(f"text {i}" for i in range(300))


def test_a_text_that_a_third_of_rows_share(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same', concat('own ', id)) as text")
    rows = exact_copies.mark_copies(docs).where("group_size > 1").collect()
    assert len(rows) == 1000 and {(r["keep_id"], r["group_size"]) for r in rows} == {(2997, 1000)}


def _bag(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _variant(words: list[str], changes: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_near_copies_match_connected_pairs(spark):
    rng, texts = random.Random(7), []
    for g in range(6):
        base = [f"g{g}w{rng.randrange(60)}" for _ in range(150)]
        texts += [_variant(base, rng.choice([0, 1, 2, 9]), rng) for _ in range(12)]
    texts += ["", " ", "one two", "One  two", "one two three", "again " * 40, "again " * 37, "again " * 20]
    bags, leader = [_bag(t) for t in texts], list(range(len(texts)))

    def top(i: int) -> int:
        return i if leader[i] == i else top(leader[i])

    for i, a in enumerate(bags):
        for j in range(i):
            union = sum((a | bags[j]).values())
            if not union or sum((a & bags[j]).values()) / union >= 0.8:
                leader[max(top(i), top(j))] = min(top(i), top(j))
    want = {i: top(i) for i in range(len(texts))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_copies.mark_near_copies(docs).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == want
    assert {r["doc_id"] for r in rows if r["kept"]} == set(want.values())
    sizes = Counter(want.values())
    assert all(r["class_size"] == sizes[r["class_id"]] for r in rows)


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    rows = near_copies.mark_near_copies(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["class_id"] == (r["doc_id"] % 8 if r["doc_id"] % 8 != 2 else 1) for r in rows if r["doc_id"] is not None)
    assert [r["kept"] for r in rows if r["doc_id"] is None] == [True]
    assert near_copies.drop_near_copies(odd_docs).columns == odd_docs.columns
    assert near_copies.mark_near_copies(no_docs).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(1)
    base = [f"w{i % 97}" for i in range(300)] + "a b c d e".split() * 30
    texts = [" ".join(base), *(_variant(base, k, rng) for k in (3, 9, 25))]
    _, *bags = near_copies.runs(texts)
    found = near_copies.signatures(len(texts), *bags)
    for i in range(1, 4):
        a, b = _bag(texts[0]), _bag(texts[i])
        assert abs((found[0] == found[i]).mean() - sum((a & b).values()) / sum((a | b).values())) < 0.15
