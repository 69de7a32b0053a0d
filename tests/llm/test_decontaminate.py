"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from starfeed.llm.decontaminate import PassageAutomaton, benchmark_overlap, find_passages, without_contaminated, words_of


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        size = min(13, len(own))
        for window in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) == window:
                    hit.update(range(i, i + size))
                    names.add(str(name))
    return len(words), len(hit), sorted(names)


@pytest.fixture(scope="module")
def texts():
    """Texts over five words only, so that long and overlapping matches are common."""
    rng = random.Random(8)
    items = [(i, " ".join(rng.choice("abcde") for _ in range(rng.choice([1, 3, 12, 13, 14, 30])) )) for i in range(4, 30)]
    items = [x for x in items if len(x[1]) > 9] + [(1, None), (2, " .,; "), (3, "Ñandú ÉL 3x"), (3, "another one here")]
    docs = [" ".join(rng.choice("abcde") for _ in range(rng.randint(0, 80))) for _ in range(40)]
    docs += [f"{rng.choice('ab')} x {items[k][1]}, y {items[k][1]}" for k in range(5)]
    return items, docs + [None, "", "ñandú", "the Ñandú, ÉL-3X!", "the Ñandú, Él-3X!", "z " * 30_000 + items[0][1]]


@pytest.mark.parametrize("max_words", [1_000_000, 40])
def test_hits_are_those_of_all_windows(spark, texts, max_words):
    items, docs = texts
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    found = find_passages(table, spark.createDataFrame(items, "item_id long, text string"), max_words)
    for row in found.collect():
        own = row["passages"]
        hits = sum(r["end"] - r["start"] for r in own["ranges"])
        assert (own["n_words"], hits, own["items"]) == brute_force(row["text"], items), row["doc_id"]


def test_documents_over_the_limit_go(spark, with_clashing_columns):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, passage + " x" * 247), (2, passage + " x" * 248), (3, "x"), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    docs = with_clashing_columns(docs)
    left = without_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4]
    assert without_contaminated(docs, items.limit(0)).count() == 4
    assert without_contaminated(docs.limit(0), items).count() == 0


@pytest.mark.parametrize("max_words", [1_000_000, 13])
def test_passages_below_the_limit_are_cut_out(spark, max_words):
    first, second = ([f"{c}{i}" for i in range(13)] for c in "vw")
    before, after = "É x, " * 200, "\n\n\"Y\" ü. " * 200
    nested = " ".join(first[:6] + second + first[6:])
    docs = [(1, f"{before}{' '.join(first).upper()}!{after}"), (2, f"{before}{nested}. {after}"), (3, before + after),
            (4, f"{before * 2}{' '.join(second)}."), (5, " ".join(first[:12]))]
    items = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second))], "item_id long, text string")
    left = without_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items, max_words)
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {
        1: before + after, 2: before + after, 3: before + after, 4: before * 2, 5: docs[4][1]}


def test_report_names_items_as_sorted_strings(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "a"), (9, "b"), (None, "a b")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    first, second = benchmark_overlap(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(first) == (1, 2, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert tuple(second) == (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), False)


def test_longest_runs_are_followed_across_items():
    automaton = PassageAutomaton([("p", words_of("a b c")), ("q", words_of("b c d e"))], window=3)
    assert automaton.search(words_of("x a b c d e x")) == ([(1, 6)], {"p", "q"})
