"""Surrogates for personal data; all names, numbers and addresses are made up for the test."""

from __future__ import annotations

import re

from starfeed.llm import personal_data
from starfeed.llm.personal_data import entities, pseudonymise

KEY = b"test key"


def test_surrogates_keep_type_format_and_identity(spark, with_clashing_columns):
    rows = [(1, "Write to Ann.Lee@mail.example.com or call +1 (017) 555-7713."), (2, "ann.lee@mail.example.com, 10.20.30.40"),
            (3, "Mrs Anna SMITH paid with 4539 1488 0343 6467; Mr Smith did not."), (4, "Госпожа Иванова"), (5, None), (6, ""),
            (7, "no personal data, version 1.2.3"), (8, "a" * 100_000), (9, "1" * 100_000)]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string"))
    done = pseudonymise(docs, KEY)
    assert done.columns == [*docs.columns, "n_replaced"]
    got = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in done.collect()}
    address = re.match(r"Write to (\S+@\S+\.example) or call (\+1 \(\d{3}\) \d{3}-\d{4})\.$", got[1][0])
    assert address and "ann" not in address[1].lower() and address[2] != "+1 (017) 555-7713"
    assert got[2][0].startswith(address[1] + ", ") and "10.20.30.40" not in got[2][0] and got[2][1] == 2
    names = re.match(r"Mrs ([A-Z][a-z]+a) ([A-Z]+) paid with (4\d{3} \d{4} \d{4} \d{4}); Mr ([A-Z][a-z]+) did not\.$", got[3][0])
    assert names and names[2].lower() == names[4].lower() != "smith"
    digits = [int(d) for d in re.sub(r"\D", "", names[3])]
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.match(r"Госпожа [А-Я][а-я]+$", got[4][0]) and "Иванова" not in got[4][0]
    assert all(got[i] == (dict(rows)[i], 0) for i in (5, 6, 7, 8, 9))
    assert pseudonymise(docs.limit(0), KEY).count() == 0


def test_colliding_values_get_different_surrogates(spark, monkeypatch):
    monkeypatch.setitem(personal_data.SYLLABLES, "latin", ["ba", "bo"])
    rows = [(i, f"Mr {name} came") for i, name in enumerate("Adams Baker Clark Davis Evans Frank Ghosh Hills Irwin Jones Klein Lopez".split())]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string")
    pairs = {(r["doc_id"], r["text"]) for r in pseudonymise(docs, KEY).collect()}
    assert len(pairs) == len({t for _, t in pairs}) == len(rows)


def test_parts_of_a_name_are_entities_of_their_own():
    assert [e[2:] for e in entities("Frau Eva Müller und Herr Müller")] == [
        ("given_f", "eva"), ("family", "müller"), ("family", "müller")]


def test_all_words_of_a_name_go_and_later_mentions_follow(spark):
    rows = [(1, "Mrs Anna Smith came. Smith's dog and ANNA slept, the smith did not."), (2, "Mr Juan García López"), (3, "Dr Anna"),
            (4, "Herr Dr. J. van Beek-Olsen, Mr Smith Mrs Olsen"), (5, "Mr Иванов mail@иванов.org ivan@mail.org")]
    got = {r["doc_id"]: r["text"] for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), KEY).collect()}
    first = re.fullmatch(r"Mrs (\w+lia) (\w+) came\. (\w+)'s dog and (\w+) slept, the smith did not\.", got[1])
    assert first and first[2] == first[3] != "Smith" and first[4] == first[1].upper() != "ANNA"
    assert re.fullmatch(r"Mr \w+ \w+ \w+", got[2]) and not set(got[2].split()) & {"Juan", "García", "López"}
    assert got[3] == "Dr " + first[1]
    fourth = re.fullmatch(r"Herr Dr\. J\. van (\w+)-(\w+), Mr (\w+) Mrs (\w+)", got[4])
    assert fourth and fourth[2] == fourth[4] != "Olsen" and fourth[1] != "Beek" and fourth[3] == first[2]
    assert "Иванов" not in got[5] and "ivan@" not in got[5]


def test_national_phone_numbers_are_found_and_dates_are_not():
    for number in ("(017) 555-7713", "017-555-7713", "1-017-555-7713", "+1 (017) 555-7713"):
        assert [e[2:] for e in entities(f"Call {number}.")] == [("phone", "10175557713")], number
    for number in ("020 7946 0958", "030/1234567", "(0171) 123 45 67", "01 23 45 67 89", "01.23.45.67.89"):
        assert [(e[:3]) for e in entities(f"Tel. {number}, 3 times")] == [(5, 5 + len(number), "phone")], number
    for text in ("01.02.2024 12:30", "2024-01-15 10:30", "0.123456789", "1,000,000 of 2000", "12 345 678", "v1.2.3-017-555-7713"):
        assert entities(text) == [], text
