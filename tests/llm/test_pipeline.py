"""The whole pipeline over a small corpus with planted copies, benchmark passages and insults; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_drop_what_they_should_and_keep_columns(spark, tmp_path):
    rng = random.Random(12)
    item = prose(rng, 40)
    texts = {i: prose(rng, rng.randint(60, 120)) for i in range(160)}
    for i in range(0, 160, 8):
        texts[i] = " ".join(f"{w} you stupid idiot" for w in texts[i].split())
    for i in (1, 3, 5):
        texts[200 + i] = texts[i]
        texts[300 + i] = prose(rng, 30) + " " + item
    rows = [(i, t, "web" if i % 3 else "books", "en", 0.25) for i, t in texts.items()] + [(500, "", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxicity double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i % 8 == 0)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard"]
    kept = result.collect()
    assert {r["toxicity"] for r in kept} <= {0.25, None} and {r["shard"] for r in kept} <= set(range(16))
    ids = {r["doc_id"] for r in kept}
    assert not ids & {i for i in range(0, 160, 8)} and not ids & {201, 203, 205, 301, 303, 305}
    assert all(texts.get(r["doc_id"], "").startswith(r["text"]) for r in kept) and len(ids) > 60
