"""Budgets of sources and balance of shards."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

from starfeed.llm.mixing import mix_sources, source_mix
from starfeed.llm.sharding import byte_shards, shard_documents
from starfeed.llm.tables import running_totals


def expected_targets(sizes):
    """Share by weight, cap, and share what is over again until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        for s in over or open_:
            target[s] = 3.0 * sizes[s] if over else weight[s] * level
            left -= target[s]
        open_ -= over or open_
    return target


def test_sources_get_their_targets(spark, corpus, corpus_rows, tmp_path):
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    rows = source_mix(spark, str(tmp_path)).collect()
    sizes, taken = Counter(), Counter()
    by_source = defaultdict(list)
    words = {r[0]: len(re.findall("[^\x20\x09-\x0D]+", r[1] or "")) for r in corpus_rows}
    for r in rows:
        assert r["size"] == words[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        by_source[r["source"]].append(r)
    targets = expected_targets(sizes)
    for source, own in by_source.items():
        assert all(r["source_size"] == sizes[source] and abs(r["target"] - targets[source]) < 1e-6 for r in own)
        assert abs(taken[source] - targets[source]) <= 1, source
        copies = {r["copies"] for r in own}
        assert max(copies) - min(copies) <= 1, "whole passes come first"
    again = source_mix(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    mixed = Counter()
    for r in mix_sources(corpus).collect():
        mixed[r["doc_id"]] += len(re.findall("[^\x20\x09-\x0D]+", r["text"] or ""))
    assert +mixed == +Counter({r["doc_id"]: r["taken"] for r in rows})


def test_mix_keeps_columns_and_takes_empty_tables(corpus, with_clashing_columns):
    docs = with_clashing_columns(corpus)
    assert mix_sources(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("text IS NULL")).count() == 0


def test_shards_are_contiguous_and_nearly_equal(spark, tmp_path):
    texts = [f"text {i} " * (i % 40) for i in range(3000)] + ["copy " * 50] * 900 + [None, "", "", "é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = byte_shards(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 16
    whole = {r["doc_id"]: r["shard"] for r in shard_documents(docs).collect()}
    assert whole == {r["doc_id"]: r["shard"] for r in rows}


def test_small_and_empty_tables_can_be_sharded(corpus, with_clashing_columns):
    docs = with_clashing_columns(corpus)
    assert shard_documents(docs).columns == [*docs.columns, "shard"]
    assert shard_documents(docs.limit(0)).count() == 0
    assert {r["shard"] for r in shard_documents(docs.limit(3)).collect()} <= set(range(16))


def test_an_input_column_named_shard_is_kept(spark):
    docs = spark.createDataFrame([(1, "a", 70, 8, 9), (2, "b", 71, 8, 9)], "doc_id long, text string, Shard int, input_shard int, _size int")
    result = shard_documents(docs, 2)
    assert result.columns == ["doc_id", "text", "input_input_shard", "input_shard", "_size", "shard"]
    assert sorted(tuple(r)[:5] for r in result.collect()) == [(1, "a", 70, 8, 9), (2, "b", 71, 8, 9)]
    assert {r["shard"] for r in result.collect()} == {0, 1}


def test_running_totals_cross_partitions(spark):
    rows = spark.range(5000).selectExpr("id % 7 AS a", "id", "id % 5 AS v")
    total = 0
    for r in running_totals(rows, ["a", "id"], ["v"]).orderBy("a", "id").collect():
        assert r["before_v"] == total
        total += r["v"]
