"""Small corpora built for the tests; their words are invented."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, lang string"
#: Columns whose names the operators use themselves; they must neither clash nor get lost.
CLASHING = "size long, key string, node long, copies int, text_crc32 string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus_rows():
    """Plain texts, exact and near copies, a shared passage, odd texts, a hot source and a null source."""
    rng = random.Random(4)
    shared = prose(rng, 60)
    texts = [prose(rng, rng.randint(20, 120)) for _ in range(60)]
    base = prose(rng, 140).split()
    for changes in [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 6] * 3:
        words = list(base)
        for _ in range(changes):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))
    texts += [shared + " " + prose(rng, rng.randint(1, 60)) for _ in range(20)]
    texts += [None, None, "", "   ", "\n\t", "one", "One", "one two", "ONE TWO", "a b c d e", "A b  c\td e",
              "é É ñ", prose(rng, 20_000), "x" * 50_000, "   ", "İ ſ K"]
    return [(i, t, None if i % 11 == 0 else "hot" if i % 3 == 0 else f"s{i % 5}", "en") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def corpus(spark, corpus_rows):
    return spark.createDataFrame(corpus_rows, SCHEMA)


@pytest.fixture
def with_clashing_columns():
    """Add columns that have the names of the operators' own."""
    def add(df):
        for column in CLASHING.split(", "):
            name, kind = column.split()
            df = df.selectExpr("*", f"cast(7 as {kind}) AS {name}")
        return df
    return add
