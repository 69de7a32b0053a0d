"""Toxicity scores on held-out documents; insults and labels are made up for the test."""

from __future__ import annotations

import random
import zlib

from starfeed.llm.tone import text_features
from starfeed.llm.toxicity import document_toxicity, with_toxicity, without_toxic
from tests.llm.conftest import prose


def labelled_corpus(n=1500):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(n):
        words, toxic = prose(rng, rng.randint(10, 80)).split(), i % 4 == 0
        for _ in range(rng.randint(2, 5) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["you idiot,", "Moron!", "1d1ot", "zorgulous"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic if rng.random() > 0.03 else not toxic)))
    return rows, labels


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rows, labels = labelled_corpus()
    odd = [(9001, None), (9002, ""), (9003, "  "), (9004, "!" * 100_000)]
    spark.createDataFrame(rows + odd, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r["doc_id"]: r for r in document_toxicity(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows) + len(odd)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in got.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    tested = [r for i, r in got.items() if r["held_out"] and i < 9000]
    right = sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in tested)
    assert right > 0.97 * len(tested)


def test_columns_stay_and_few_labels_give_their_share(spark, corpus, with_clashing_columns):
    docs = with_clashing_columns(corpus)
    labels = spark.createDataFrame([(i, 0) for i in range(50)] + [(None, 1), (51, None)], "doc_id long, toxic int")
    left = without_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert {r["toxicity"] for r in with_toxicity(docs, docs, labels.limit(0)).collect()} == {0.0}
    assert without_toxic(docs.limit(0), labels).count() == 0


def test_a_few_labels_of_each_kind_fit_a_model(spark):
    """Eight toxic labels among 400 are split between fitting and calibration, whatever their ids are."""
    rng = random.Random(5)
    insult = " you idiot, you moron"
    for first in (0, 1000):
        toxic = [i for i in range(first, first + 400) if zlib.crc32(str(i).encode()) % 5][:8]
        docs = spark.createDataFrame([(i, prose(rng, 30) + (insult if i in toxic else "")) for i in range(first, first + 400)],
                                     "doc_id long, text string")
        labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(first, first + 400)], "doc_id long, toxic int")
        scores = {r["doc_id"]: r["toxicity"] for r in with_toxicity(docs, docs, labels).collect()}
        assert min(scores[i] for i in toxic) > 0.5 > max(s for i, s in scores.items() if i not in toxic)


def test_disguised_insults_and_near_pronouns_count():
    sets = frozenset([b"idiot"]), {}, frozenset([b"you"])
    plain, disguised = text_features("You idiot", *sets), text_features("an 1d10t", *sets)
    assert plain[0] == 0.5 and plain[4] == 0.5 and plain[5] == 0
    assert disguised[0] == 0 and disguised[5] == 0.5
