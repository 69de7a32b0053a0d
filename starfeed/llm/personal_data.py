"""Replace personal data with surrogates that keep type, format, gender and script.

A keyed hash turns each value into its surrogate, so the same person or address
gets the same surrogate in every document. Values whose surrogates collide are
found across the whole corpus and hashed again. A name has one gender in the
whole corpus, whatever titles it follows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus, store

#: Forms of address and the gender they tell; n is unknown.
TITLES = {"Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "n", "Herr": "m", "Frau": "f", "Monsieur": "m",
          "Madame": "f", "Señor": "m", "Señora": "f", "Господин": "m", "Госпожа": "f", "Κύριος": "m", "Κυρία": "f"}
#: Syllables and gendered endings of invented names, by script.
SYLLABLES = {"latin": "ba be da do fe ga jo ka la le lu ma mi na no pe ra ri sa so ta ti va vi".split(),
             "cyrillic": "ба ва га да же за ка ла ле ма ми на но па ра ри са со та ти".split(),
             "greek": "βα γα δα θε κα λα λε μα μι να νο πα ρα ρι σα σο τα τι".split()}
ENDINGS = {"latin": {"m": "n", "f": "lia", "n": "r"}, "cyrillic": {"m": "н", "f": "ля", "n": "р"},
           "greek": {"m": "ς", "f": "λια", "n": "ρ"}}

#: Lower-case words inside a name; they stay as they are, and so do initials.
PARTICLES = "van von der den de del della di da do dos das du la le las los el al bin ibn ben zu zur ter ten y e i".split()
#: Kinds of given names whose gender a title tells; any other part of a name is of the kind family.
GENDERED = ("given_m", "given_f")

_UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
_TITLE = rf"(?:{'|'.join(TITLES)})\b"
#: A hyphen starts the next part of a name; a possessive s is not part of it.
_REST = r"(?:\w|['’](?!s\b)(?=\w))+"
_PART = rf"(?!{_TITLE})[{_UPPER}]{_REST}"
_LEAD = rf"(?:(?:{'|'.join(PARTICLES)})[\x20-]|[{_UPPER}]\.[\x20-]?)*+"
FOUND = re.compile(
    r"(?P<email>(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]))"
    r"|(?P<card>(?<!\d)\d{4}(?:[\x20-]?\d{4}){3}(?!\d))"
    r"|(?P<phone>\+\d{1,3}[\x20.-]?\(?\d{2,4}\)?(?:[\x20.-]?\d{2,4}){2,4}(?!\d)"
    r"|(?=[\d(])(?<![\w+])(?<!\d[.,/-])(?:"
    # North American: three, three and four digits.
    r"(?P<american>(?:1[\x20.-])?(?:\(\d{3}\)[\x20.-]?|\d{3}[\x20.-])\d{3}[\x20.-]\d{4}(?![\w/-]))"
    # Elsewhere: nine to twelve digits from a leading 0 on that do not start with a date.
    r"|(?!\d\d[./-]\d\d[./-]\d{4}\b)\(?0\)?[1-9](?:[\x20./()-]{0,2}\d){7,10}(?!\d)))"
    rf"|\b(?=[{''.join({t[0] for t in TITLES})}])(?P<titles>(?:{_TITLE}\.?\x20){{1,3}}+)"
    rf"(?P<name>{_LEAD}{_PART}(?:-[^\W\d_]{_REST}|\x20{_LEAD}{_PART})*)")
_WORD = re.compile(rf"(?<!\w)(?!{_TITLE})(?:[{_UPPER}]|(?<=-)[^\W\d_]){_REST}")


def _script(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"


def _titled_names(matches: list[re.Match]) -> dict[str, str]:
    """The kind of each part of the names that follow titles."""
    kinds: dict[str, str] = {}
    for m in matches:
        parts = [part.lower() for part in _WORD.findall(m["name"])]
        gender = next((g for t in re.findall(r"\w+", m["titles"]) if (g := TITLES[t]) != "n"), None)
        if gender and len(parts) > 1:
            kinds[parts[0]] = "given_" + gender
        for part in parts:
            kinds.setdefault(part, "family")
    return kinds


def _mentions(text: str, kinds: dict[str, str], taken: list[tuple]) -> Iterator[tuple[int, int, str, str]]:
    """Where the names of ``kinds`` stand in ``text``, with or without a title, outside the ranges ``taken``."""
    ranges = iter([*taken, (len(text), len(text))])
    start, end, *_ = next(ranges)
    for m in _WORD.finditer(text):
        while end <= m.start():
            start, end, *_ = next(ranges)
        if m.end() <= start and (value := m[0].lower()) in kinds:
            yield (*m.span(), kinds[value], value)


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each part to replace; equal values are the same thing, however written.

    A name that follows a title once is found everywhere in the text.
    """
    found, titled = [], []
    for m in FOUND.finditer(text):
        if m["name"] is not None:
            titled.append(m)
            continue
        value = m[0].lower() if m.lastgroup in ("email", "ip") else re.sub(r"\D", "", m[0])
        found.append((m.start(), m.end(), m.lastgroup, "1" + value[-10:] if m["american"] else value))
    return sorted([*found, *_mentions(text, _titled_names(titled), found)]) if titled else found


def _luhn(digits: str) -> int:
    """The check digit that makes ``digits`` a valid card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The replacement of ``value``, in the same plain form as :func:`entities` gives values."""
    data = f"{kind}|{attempt}|{value}".encode()
    number = int.from_bytes(hashlib.blake2b(data, key=key, digest_size=32).digest(), "big")
    if kind == "ip":
        return ".".join(str((number >> 8 * i) % 254 + 1) for i in range(4))
    if kind == "phone":
        return value[:1] + str(number)[-len(value) + 1:]
    if kind == "card":
        body = value[0] + str(number)[-len(value) + 2:]
        return body + str(_luhn(body) if int(value[-1]) == _luhn(value[:-1]) else (_luhn(body) + 1) % 10)
    script = _script(value)
    syllables = SYLLABLES[script]
    word = "".join(syllables[(number >> 8 * i) % len(syllables)] for i in range(3 + min(attempt, 20)))
    if kind == "email":
        return f"{word}.{number % 9973}@{syllables[number % 7]}{syllables[number % 11]}mail.example"
    return word + ENDINGS[script][kind[-1] if kind.startswith("given") else "n"]


def written_like(plain: str, original: str, kind: str) -> str:
    """``plain`` with the separators or capitals of ``original``."""
    if kind in ("phone", "card"):
        digits = iter(plain[-sum(c.isdigit() for c in original):])
        return "".join(next(digits) if c.isdigit() else c for c in original)
    if kind in ("email", "ip"):
        return plain
    return plain.upper() if original.isupper() else plain.capitalize() if original[0].isupper() else plain


def replaced(text: str, known: dict[tuple[str, str], tuple[str, int]], key: bytes) -> tuple[str, int]:
    """The text with surrogates, and their number.

    ``known`` gives the kind and attempt to hash with, where they are not the kind found and 0.
    """
    parts, done, found = [], 0, entities(text)
    for start, end, kind, value in found:
        chosen, attempt = known.get((kind, value), (kind, 0))
        parts += [text[done:start], written_like(surrogate(chosen, value, attempt, key), text[start:end], kind)]
        done = end
    return "".join([*parts, text[done:]]), len(found)


def chosen_kinds(mentions: DataFrame) -> DataFrame:
    """Each (kind, value) with the kind ``chosen`` for it: a name gets its most common gender, if any title tells one."""
    named = F.col("kind").isin("family", *GENDERED)
    weight = F.struct(F.col("kind").isin(*GENDERED).alias("gendered"), "n", "kind")
    return (mentions.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(F.when(named, "name").otherwise(F.col("kind")).alias("thing"), "value")
            .agg(F.collect_list("kind").alias("kinds"), F.max(weight).alias("best"))
            .select(F.explode("kinds").alias("kind"), "value", F.col("best.kind").alias("chosen")))


def repeated_attempts(values: DataFrame, key: bytes) -> DataFrame:
    """The values (kind, value) that need a further attempt, so that no two share a surrogate.

    A surrogate must not be a value of the corpus either. Of values that
    collide, the smallest keeps its surrogate.
    """
    @F.pandas_udf("string")
    def hashed(kinds: pd.Series, plain: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, a, key) for k, v, a in zip(kinds, plain, attempts)], dtype=object)

    current = values.withColumn("attempt", F.lit(0))
    originals = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        named = store(current.withColumn("surrogate", hashed("kind", "value", "attempt")), "surrogates")
        owners = named.groupBy("kind", "surrogate").agg(F.min("value").alias("owner"), F.count(F.lit(1)).alias("n"))
        bad = (owners.join(originals, ["kind", "surrogate"], "left").where("n > 1 OR real")
               .select("kind", "surrogate", F.when(F.col("real").isNull(), F.col("owner")).alias("owner"),
                       F.lit(1).alias("again")))
        if bad.isEmpty():
            return named.where("attempt > 0").select("kind", "value", "attempt")
        retry = F.col("again").isNotNull() & ~F.col("value").eqNullSafe(F.col("owner"))
        current = (named.join(bad, ["kind", "surrogate"], "left")
                   .select("kind", "value", (F.col("attempt") + retry.cast("int")).alias("attempt")))


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``; a null text stays null."""
    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def mentioned(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in {e[2:] for e in entities(t)}] if t else [] for t in texts])

    @F.pandas_udf("struct<text:string,n:int>")
    def replace(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else replaced(
            t, {(a["kind"], a["value"]): (a["chosen"], a["attempt"]) for a in (k if k is not None else ())}, key)
            for t, k in zip(texts, known)]
        return pd.DataFrame(rows, columns=["text", "n"])

    mentions = store(docs.select(F.xxhash64("text").alias("_text"), F.explode(mentioned("text")).alias("m"))
                     .select("_text", "m.*"), "mentions")
    kinds = store(chosen_kinds(mentions), "kinds")
    attempts = repeated_attempts(kinds.where("kind = chosen").select("kind", "value"), key)
    again = store(kinds.join(attempts.withColumnRenamed("kind", "chosen"), ["chosen", "value"], "left")
                  .where("kind != chosen OR attempt IS NOT NULL")
                  .select("kind", "value", "chosen", F.coalesce("attempt", F.lit(0)).alias("attempt")), "attempts")
    by_text = (mentions.join(again, ["kind", "value"]).groupBy("_text")
               .agg(F.collect_set(F.struct("kind", "value", "chosen", "attempt")).alias("_again")))
    whole = docs.drop("n_replaced").withColumn("_text", F.xxhash64("text"))
    known = store(by_text, "attempts-by-text")
    done = whole.join(known, "_text", "left").withColumn("_new", replace.asNondeterministic()("text", "_again"))
    return (done.withColumn("text", F.col("_new.text")).withColumn("n_replaced", F.col("_new.n"))
            .drop("_text", "_again", "_new"))


def documents_without_personal_data(spark: SparkSession, base_dir: str, key: bytes = b"corpus") -> DataFrame:
    """Every document with surrogates for its personal data. Columns: doc_id, text, n_replaced.

    For data that leaves the house, pass a secret ``key``.
    """
    return pseudonymise(read_corpus(spark, base_dir, "documents").select("doc_id", "text"), key)
