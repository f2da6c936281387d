"""The draw of documents that are like a target, against its definition."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from xmlredact.llm import resampling


def _features(text: str | None) -> tuple[int, list[int]]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(r.encode()) % 10_000 for r in runs]


def _expected(docs, target, percent, least_words):
    source = Counter(b for _, t in docs for b in _features(t)[1])
    wanted = Counter(b for t in target for b in _features(t)[1])
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, text in docs:
        words, found = _features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, len(found), weight, score, words >= least_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(r): n for n, r in enumerate(able[: len(able) * percent // 100], 1)}
    return Counter((*r[:4], ranks.get(id(r))) for r in rows)


def test_draw_matches_its_definition(spark, odd_docs, no_docs):
    target = ["The lazy dog and the FOX", None, "日本語 word word"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least_words in ((25, 0), (50, 2), (100, 5)):
        rows = resampling.draw(odd_docs, wanted, percent=percent, least_words=least_words).collect()
        assert Counter(map(tuple, rows)) == _expected([(r["doc_id"], r["text"]) for r in odd_docs.collect()], target, percent, least_words)
    assert resampling.draw(no_docs, wanted).count() == 0
    assert resampling.draw(odd_docs, wanted.limit(0)).count() == odd_docs.count()


def test_equal_scores_are_drawn_by_id(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same words here', concat('own words ', id)) as text")
    rows = resampling.draw(docs, docs.limit(1).select("text"), percent=40, least_words=1).collect()
    drawn = sorted((r for r in rows if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 1201))
    assert [(-r["score"], r["doc_id"]) for r in drawn] == sorted((-r["score"], r["doc_id"]) for r in rows)[:1200]
