"""Vector search, URL rules and token counts against plain computations."""

from __future__ import annotations

import base64
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starfeed.llm import search, token_counts
from starfeed.llm.search import nearest_embeddings, top_k
from starfeed.llm.tables import BlockedBloom
from starfeed.llm.token_counts import length_histogram, token_count
from starfeed.llm.urls import on_list, page_verdicts


def test_top_five_are_those_of_all_pairs(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (1200, 16)).round(2)
    vectors[300:340] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2050, [math.nan] * 16), (2100, [None] + [0.1] * 15), (2150, [math.inf] * 16), (2200, []),
             (2250, [0.5, 0.5]), (None, [1.0] * 16), (7, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: np.pad(np.floor(np.float32(v).astype(float) * 256).astype(int), (0, 16 - len(v)))
             for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    expected = {}
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = nearest_embeddings(spark, str(tmp_path)).collect()
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == expected
    assert len(got) == len(expected)


@pytest.mark.parametrize("largest", [3, 1 << 29])
def test_blocks_and_sums_beyond_doubles(spark, monkeypatch, largest):
    monkeypatch.setattr(search, "QUERY_BLOCK", 9)
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 70)
    monkeypatch.setattr(search, "SEEDS", 20)
    vectors = np.random.default_rng(4).integers(-largest, largest, (400, 6)) // [1, 1, 1, 2, 3, 3]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    expected = {(q, rank): (i, -s) for q in range(0, 400, 20) for rank, (s, i) in enumerate(
        sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:4], 1)}
    got = top_k(table.where("id % 20 = 0"), table, 4).collect()
    assert {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in got} == expected


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.COM/x?y#z", "a.com", "/x", "com/", "allow"), ("https://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("x://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"), ("http://a.com", "a.com", "", None, "allow"),
    ("http://my-example.com/en/", "my-example.com", "/en/", "com/", "allow"), ("http://b.net/es/q", "b.net", "/es/q", "net/es/", "block"),
    ("http://b.net/de/q", "b.net", "/de/q", None, "allow"), ("no url", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("http://casino.org/1?utm_source=a", "casino.org", "/1", None, "block"), ("http://É.Net#a://b", "É.net", "", None, "allow"),
    ("a\nb://c.net/fr/\n?", "c.net", "/fr/\n", "net/fr/", "block"), ("://", "", "", None, "allow"), ("", "", "", None, "allow")])
def test_longest_rule_or_list_decides(verdicts, url, host, path, rule, verdict):
    assert verdicts[url] == (host, path, rule, verdict)


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("pages")
    cases = test_longest_rule_or_list_decides.pytestmark[0].args[1]
    spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return {cases[r["page_id"]][0]: tuple(r)[1:5] for r in page_verdicts(spark, str(folder)).collect()}


def test_spam_in_one_copy_blocks_every_form_of_its_url(spark, tmp_path):
    """The pages are made up for the test."""
    spam = "<p>Best <b>casino</b>, best POKER, cheap pills!</p>"
    hidden = "<script>casino poker pills</script><!-- casino poker pills --><a href='/casino/poker/pills'>News</a>"
    pages = [("http://shop.org/a?utm_source=x", spam, True), ("https://www.shop.org/a/", "<p>Shoes</p>", True),
             ("http://shop.org/b", "<p>Shoes</p>", False), ("http://shop.org/c", hidden, False), ("http://shop.org/d", None, False),
             ("http://shop.org/e", spam + "word " * 200, False), ("http://oilspills.org/", "", False),
             ("http://alphabets.org/", "", False), ("http://cheap-pills.org:8080/", "", True), (None, spam, False)]
    rows = [(i, url, html) for i, (url, html, _) in enumerate(pages)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: (r["listed"], r["verdict"]) for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: (listed, "block" if listed else "allow") for i, (_, _, listed) in enumerate(pages)}


def test_list_matches_other_forms_of_a_url_and_keeps_columns(spark):
    listed = spark.createDataFrame([("http://www.bad.org/a/?b=1&utm_source=x",), (None,), ("http://www.bad.org/a?b=1",)], "url string")
    urls = ["https://bad.org/a?b=1#top", "https://bad.org/a", "https://bad.org/a/?ref=q&b=1", None, "https://bad.org/a?b=1#top"]
    pages = spark.createDataFrame([(u, 3, "k") for u in urls], "url string, word int, _n string")
    judged = on_list(pages, listed)
    assert judged.columns == [*pages.columns, "listed"]
    assert sorted((str(r["url"]), r["listed"]) for r in judged.collect()) == sorted(zip(map(str, urls), [True, False, True, False, True]))
    assert {r["listed"] for r in on_list(pages, listed.limit(0)).collect()} == {False}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloom(spark.range(20_000).selectExpr("xxhash64(id)"))
    probed = spark.range(40_000).withColumn("held", bloom.may_hold(F.xxhash64("id")))
    assert probed.where("id < 20000 AND NOT held").count() == 0
    assert probed.where("id >= 20000 AND held").count() < 2000


def test_histogram_answers_every_limit(spark):
    rng = random.Random(1)
    lengths = [rng.choice([0, 3, 7, 7, 50, 900]) for _ in range(300)]
    rows = {r["length"]: r for r in length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r["documents"] == lengths.count(limit) and r["longer_documents"] == sum(n > limit for n in lengths)
        assert r["total_tokens"] == sum(lengths) and r["truncated_tokens"] == sum(min(n, limit) for n in lengths)
        assert abs(r["share_that_fits"] - sum(n <= limit for n in lengths) / 300) < 1e-9
    assert length_histogram(spark.createDataFrame([], "length long")).count() == 0


def test_tokens_are_counted_with_the_given_vocabulary(spark, tmp_path):
    ranks = [bytes([b]) for b in range(256)] + [b"ab", b"abc"]
    file = tmp_path / "ranks"
    file.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(ranks)))
    texts = ["abc", "abab", "", None, "é", "x" * 100_000, " " * 100_000, "a" + "\n" * 2_000_000 + "abc"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in docs.select(token_count(spark, docs["text"], os.fspath(file))).collect()]
    assert got == [1, 2, 0, 0, 2, 100_000, 100_000, 2_000_002]


def test_long_white_space_is_split_as_the_pattern_does(monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_BLANK", re.compile(token_counts.LONG_BLANK.pattern.replace("10000", "3")))
    ranks = [bytes([b]) for b in range(256)] + [b"  ", b"    ", b" a", b"\n\n", b"\n "]
    encodings = token_counts.encoders(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(ranks)))
    rng, parts = random.Random(1), ["a", "b1", " ", "   ", "\n", "\t", "!", "     ", "\n\n\n\n", "\u3000", "é", "'s", "\x1c", "\x85"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert token_counts.count_tokens(text, *encodings) == len(encodings[0].encode_ordinary(text))
