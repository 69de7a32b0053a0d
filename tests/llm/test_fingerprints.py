"""Kept hashes equal a plain computation, and shared runs of text are always found."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starfeed.llm.fingerprints import (GRAM, WINDOW, as_text, document_fingerprints, fingerprint, gram_hashes, likeness,
                                       shared_positions, winnow)
from tests.llm.conftest import prose


def plain(hashes, window):
    """Positions of the smallest hash of each window, the rightmost one on ties."""
    window = min(window, len(hashes))
    return sorted({max(range(i, i + window), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - window + 1)} if hashes else set())


def test_kept_positions_are_the_window_minima():
    rng = random.Random(2)
    for text in ["", "a", "ab" * 9, "x" * 200, "abc" * 60, prose(rng, 80), "é😀" * 40, "\x00 \ud800" + prose(rng, 30)]:
        for gram, window in [(1, 1), (3, 4), (7, 16), (GRAM, WINDOW)]:
            positions, hashes = winnow(text, gram, window)
            every = gram_hashes(text, gram).tolist()
            assert len(every) == max(len(text) - gram + 1, 1 if text else 0)
            assert positions.tolist() == plain(every, window)
            assert hashes.view(np.uint32).tolist() == [every[p] for p in positions]


def test_equal_runs_have_equal_hashes():
    for gram in (1, 2, 3, 5, 20):
        text = "".join(random.Random(gram).choice("ab") for _ in range(500))
        grams = [text[i:i + gram] for i in range(len(text) - gram + 1)]
        assert len(set(zip(grams, gram_hashes(text, gram).tolist()))) == len(set(grams)) == len(set(gram_hashes(text, gram).tolist()))


def test_a_shared_run_is_found_where_it_stands(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(200):
        run = prose(rng, 40)[:GRAM + WINDOW - 1]
        before, other = prose(rng, rng.randint(0, 30)), prose(rng, rng.randint(0, 30))
        rows.append((len(before), before + run + prose(rng, 5), other + run))
    df = spark.createDataFrame(rows, "start int, one string, other string")
    prints = df.select("start", fingerprint(F.col("one")).alias("one"), fingerprint(F.col("other")).alias("other"))
    found = prints.select("start", shared_positions(F.col("one"), F.col("other")).alias("at"))
    for r in found.collect():
        assert any(r["start"] <= p <= r["start"] + WINDOW - 1 for p in r["at"])


def test_likeness_and_text_form(spark, corpus, tmp_path):
    long = prose(random.Random(1), 900)
    rows = [("same", long, long), ("half", long, long[:len(long) // 2]), ("other", long, prose(random.Random(9), 900)),
            ("empty", "", None), ("one empty", "", "a"), ("short", "ab", "ab")]
    one, other = fingerprint(F.col("one")), fingerprint(F.col("other"))
    result = {r[0]: r for r in spark.createDataFrame(rows, "name string, one string, other string").select(
        "name", likeness(one, other), as_text(one), as_text(other)).collect()}
    assert result["same"][1] == result["empty"][1] == result["short"][1] == 1 and result["same"][2] == result["same"][3]
    assert abs(result["half"][1] - 0.5) < 0.05 and result["other"][1] == result["one empty"][1] == 0
    assert result["empty"][2] == result["empty"][3] == "" and len(result["short"][2]) == 8
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_fingerprints(spark, str(tmp_path)).where("size(positions) = size(hashes)").count() == corpus.count()
