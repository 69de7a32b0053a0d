"""Importance resampling equals a plain computation, feature by feature."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from starfeed.llm.resampling import documents_like_benchmark, resample


def runs(text, longest):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest=1, size=10_000):
    def buckets(text):
        return [zlib.crc32(f.encode()) % size for f in runs(text, longest)[1]]

    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in (docs.values(), target))
    total_s, total_t = sum(s.values()), sum(t.values())
    out = {}
    for doc_id, text in docs.items():
        own = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + size) / ((s[b] + 1) * (total_t + size)))) for b in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(own), weight, score, None]
    able = sorted((d for d in docs if runs(docs[d], 1)[0] >= 20), key=lambda d: (-out[d][2], d))
    for rank, d in enumerate(able[:10 * len(able) // 100], 1):
        out[d][3] = rank
    return {d: tuple(v) for d, v in out.items()}


@pytest.fixture(scope="module")
def target(corpus_rows):
    texts = [t for _, t, _, _ in corpus_rows if t]
    return [texts[3], texts[70][:300], texts[70][:300], None, "", "ONE two, one;two", "İ ſ K"]


def test_scores_and_ranks(spark, corpus, corpus_rows, target, tmp_path):
    corpus.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(target)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = documents_like_benchmark(spark, str(tmp_path)).collect()
    want = expected({r[0]: r[1] for r in corpus_rows}, target)
    assert len(rows) == len(want) and {r[0]: tuple(r)[1:] for r in rows} == want


def test_runs_of_words_do_not_cross_documents(spark, corpus, corpus_rows, target):
    items = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resample(corpus.coalesce(1), items, longest=3, buckets=50).collect()
    want = expected({r[0]: r[1] for r in corpus_rows}, target, longest=3, size=50)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in rows} == want


def test_odd_tables(spark, corpus, with_clashing_columns):
    items = corpus.select("text")
    assert resample(corpus.limit(0), items).count() == 0
    assert resample(with_clashing_columns(corpus), items.limit(0)).count() == corpus.count()
    twice = spark.createDataFrame([(None, "a b"), (None, None), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    assert resample(twice, items, percent=100).where("rank IS NOT NULL").count() == 2
