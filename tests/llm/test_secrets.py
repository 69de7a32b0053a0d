"""Secret spans against the plain patterns; all credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from starfeed.llm.secrets import find_secrets, long_tokens, pattern_spans, secret_scan

HEX = "0123456789abcdef"
KINDS = {"assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
         "access": ("AKIA[A-Z0-9]+", 0, 16), "hex": ("[0-9a-f]+", 0, 32)}


def expected(text):
    found = [(m.start(), k, name, m.end()) for k, (name, (pattern, group, least)) in enumerate(KINDS.items())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return ",".join(f"{name}:{start}:{end}" for start, _, name, end in sorted(found))


def made_up_rows():
    rng = random.Random(6)

    def random_string(letters, n):
        return "".join(rng.choice(letters) for _ in range(n))

    words = ["configuration_of_the_server", "internationalisation", "the/path/to/some/ordinary/file", "é😀"]
    parts = [lambda: rng.choice(words), lambda: "plain words here", lambda: "token = " + random_string(HEX, 40),
             lambda: "AKIA" + random_string("ABCDEFGHIJ0123456789", rng.choice([11, 12, 16])),
             lambda: "PassWord:'" + random_string("abcXYZ+/=.", rng.choice([7, 8, 20])) + "'",
             lambda: random_string(HEX, rng.choice([31, 32, 64])), lambda: "api_keyK: x" , lambda: "ſecret=12345678"]
    return [(i, " ".join(rng.choice(parts)() for _ in range(12))) for i in range(200)] + [(900, None), (901, "")]


def test_fixed_patterns_are_found_exactly(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in secret_scan(spark, str(tmp_path)).collect():
        want = expected(dict(rows)[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in KINDS] == [want.count(k + ":") for k in KINDS]
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("random")) == want


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = "".join(rng.choice(letters) for _ in range(40))
    rows = made_up_rows() + [(1000, f"see {key} and internationalisation_of_configuration")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, secrets int")
    found = find_secrets(docs).where("doc_id = 1000").first()["secrets"]
    assert [tuple(s) for s in found] == [("random", 4, 44)]
    assert find_secrets(docs.limit(0)).count() == 0


def test_labels_equal_a_comparison_with_every_span():
    rng = random.Random(3)
    for _ in range(300):
        text = " ".join(rng.choice(["a" * 25, "b" * 19, "token=" + "c" * 30, "0a" * 17, "x"]) for _ in range(rng.randint(0, 12)))
        spans = pattern_spans(text)
        tokens = list(long_tokens(text, spans))
        assert [t[2] for t in tokens] == [any(s < end and start < e for s, _, e in spans) for start, end, _ in tokens]


def test_many_secrets_in_one_text_and_separator_lines(spark):
    rng = random.Random(5)
    many = " ".join("".join(rng.choice(HEX) for _ in range(40)) for _ in range(20_000))
    docs = spark.createDataFrame([(many,), ("-" * 60 + " " + "=" * 60 + " " + "0" * 25,)], "text string")
    start = time.monotonic()
    found = {r["text"][:1]: [s["kind"] for s in r["secrets"]] for r in find_secrets(docs).collect()}
    assert found == {many[0]: ["hex"] * 20_000, "-": []}
    assert time.monotonic() - start < 30
