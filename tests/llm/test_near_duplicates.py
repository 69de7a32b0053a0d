"""Near-duplicate groups against a comparison of all pairs of a small corpus."""

from __future__ import annotations

import random
import re
from itertools import combinations

from starfeed.llm.near_duplicates import duplicate_groups, without_near_duplicates
from tests.llm.conftest import prose


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_groups_are_those_of_all_pairs(corpus, corpus_rows):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in duplicate_groups(corpus).collect()}
    assert got == brute_force(corpus_rows)
    assert len({c for _, c, _ in got.values()}) < len(got) - 20


def test_form_letters_near_the_limit(spark):
    """Letters around one text whose own parts are unique, or shared by some, and leave them just above or below the limit."""
    rng = random.Random(6)
    start, middle, end = (prose(rng, 60) for _ in range(3))
    regions = [prose(rng, 9) for _ in range(4)]
    rows = [(i, f"{start} {prose(rng, rng.randint(1, 14))} {middle} {rng.choice(regions)} {end}") for i in range(150)]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows)
    assert 1 < len({c for _, c, _ in got.values()}) < len(rows)


def test_one_document_of_each_group_stays_with_its_columns(corpus, corpus_rows, with_clashing_columns):
    docs = with_clashing_columns(corpus)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(
        i for i, (_, _, kept) in brute_force(corpus_rows).items() if kept)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"), (None, "other words"),
            (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r["doc_id"], r["component_id"], r["kept"]) for r in duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(1, 1, True), (1, 1, True), (2, 1, False), (None, 1, False), (None, None, True),
                          (None, None, True), (3, 3, True)], key=str)
    assert duplicate_groups(docs.limit(0)).count() == 0
