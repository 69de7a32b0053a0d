"""Find benchmark passages in training text with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items. Training text is
streamed through it word by word; it always knows the longest run of words that
ends here and occurs in some item.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfeed.llm.tables import read_corpus, store

WINDOW = 13
#: A document is contaminated if at least one word in so many lies in benchmark passages.
ONE_WORD_IN = 20
#: Words of benchmark text held by one automaton; more items are searched in further passes.
MAX_AUTOMATON_WORDS = 1_000_000

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))
_CLOSING = re.compile(rb"\S*[^\S\n]*")


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other characters above ASCII, with A-Z in lower case."""
    return text.encode().translate(_LETTERS).split() if text else []


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without these ranges of its words, the punctuation that closes them and the blanks after it."""
    raw = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_LETTERS))]
    parts, done = [], 0
    for start, end in ranges:
        parts.append(raw[done:words[start][0]])
        following = words[end][0] if end < len(words) else len(raw)
        done = _CLOSING.match(raw, words[end - 1][1], following).end()
    return b"".join([*parts, raw[done:]]).decode()


class PassageAutomaton:
    """Suffix automaton over the words of several items, told to report windows of ``window`` words.

    An item with fewer words is one window by itself.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._step(state, word)
        self._mark(items)

    def _new(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes, target: int) -> int:
        """Give the runs of ``target`` that follow from ``before`` a state of their own."""
        copy = self._new(self.length[before] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _step(self, before: int, word: bytes) -> int:
        """The state of the words up to ``before`` followed by ``word``."""
        def continued(state: int) -> int:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            return target if exact else self._split(state, word, target)

        if word in self.next[before]:
            return continued(before)
        state = self._new(self.length[before] + 1, {}, 0)
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = state
            before = self.link[before]
        if before >= 0:
            self.link[state] = continued(before)
        return state

    def _mark(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Note at each state the windows that end there, by size, and the shortest match that holds one."""
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size, state = min(self.window, len(words)), 0
            for end, word in enumerate(words, 1):
                state = self.next[state][word]
                if end >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    self.windows.setdefault(at, {}).setdefault(size, set()).add(name)
        self.least, self.above = [1 << 60] * len(self.next), [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.above[state] = up if up in self.windows else self.above[up]
            self.least[state] = min([self.least[up], *self.windows.get(state, ())])

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges of ``words`` that lie in windows, merged, and the names of the items they come from."""
        follow, link, length, least = self.next, self.link, self.length, self.least
        state = matched = 0
        hit, seen = None, set()
        for i, word in enumerate(words):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state = to
            matched += 1
            if matched >= least[state]:
                hit = hit or bytearray(len(words))
                at = state
                while at > 0:
                    for size in self.windows.get(at, ()):
                        if size <= matched:
                            hit[i + 1 - size:i + 1] = b"\1" * size
                            seen.add((at, size))
                    at = self.above[at]
        if hit is None:
            return [], set()
        ranges, start = [], hit.find(1)
        while start >= 0:
            end = hit.find(0, start)
            end = len(hit) if end < 0 else end
            ranges.append((start, end))
            start = hit.find(1, end)
        return ranges, {name for at, size in seen for name in self.windows[at][size]}

    def cut(self, text: str) -> str:
        """``text`` without the windows in it, nor those that form where a cut joins its two sides."""
        while ranges := self.search(words_of(text))[0]:
            text = without_ranges(text, ranges)
        return text


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _item_blocks(items: DataFrame, max_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about ``max_words`` words, read one partition at a time."""
    block, held = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL").toLocalIterator():
        words = words_of(row["text"])
        if block and held + len(words) > max_words:
            yield block
            block, held = [], 0
        block.append((row["item_id"], words))
        held += len(words)
    yield block


PASSAGES = "struct<n_words:long,ranges:array<struct<start:int,end:int>>,items:array<string>>"


def _searcher(automaton):
    """A column function that adds one automaton's findings to the earlier ones."""
    @F.pandas_udf(PASSAGES)
    def search(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, ranges, names in zip(texts, earlier["ranges"], earlier["items"]):
            words = words_of(text)
            found, found_in = automaton.value.search(words)
            if ranges is not None and len(ranges):
                found = _merged(found + [(r["start"], r["end"]) for r in ranges])
                found_in |= set(names)
            rows.append((len(words), [{"start": s, "end": e} for s, e in found],
                         sorted(n for n in found_in if n is not None)))
        return pd.DataFrame(rows, columns=["n_words", "ranges", "items"])

    return search.asNondeterministic()


def _cutter(automaton):
    """A column function that cuts one automaton's windows out of texts; null stays null."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else automaton.value.cut(t) for t in texts], dtype=object)

    return cut.asNondeterministic()


def _automata(items: DataFrame, max_words: int) -> list:
    """One broadcast automaton for each block of items."""
    context = items.sparkSession.sparkContext
    return [context.broadcast(PassageAutomaton(block)) for block in _item_blocks(items, max_words)]


def find_passages(docs: DataFrame, items: DataFrame, max_words: int = MAX_AUTOMATON_WORDS) -> DataFrame:
    """``docs`` with ``passages``: (n_words, ranges, items) of the benchmark windows in its text.

    ``ranges`` are word positions (start, end), end exclusive, without overlaps;
    ``items`` are the ids of the items whose windows occur. A null text has no
    words; an item without words or id is never named. Each block of items
    takes one pass over the texts, so memory stays bounded for any benchmark.
    """
    return _with_passages(docs, _automata(items, max_words))


def _with_passages(docs: DataFrame, automata: list) -> DataFrame:
    found = docs.withColumn("passages", F.lit(None).cast(PASSAGES))
    for number, automaton in enumerate(automata):
        if number:
            found = store(found, "passages")
        found = found.withColumn("passages", _searcher(automaton)("text", "passages"))
    return found


def hit_words(passages: str = "passages") -> Column:
    """Number of words in benchmark passages."""
    return F.aggregate(f"{passages}.ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])


def is_contaminated(n_hit: Column, n_words: Column, one_in: int = ONE_WORD_IN) -> Column:
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def _cut_by_all(texts: DataFrame, automata: list) -> DataFrame:
    """``texts`` with no automaton's windows left in ``text``.

    A cut may join words to a window of an automaton that has had its turn, so
    with several automata the turns go on until none of them cuts anything.
    """
    while True:
        texts = texts.withColumn("_before", F.char_length("text"))
        for automaton in automata:
            texts = store(texts.withColumn("text", _cutter(automaton)("text")), "cut")
        if len(automata) == 1 or texts.where("char_length(text) < _before").isEmpty():
            return texts.drop("_before")


def without_contaminated(docs: DataFrame, items: DataFrame, max_words: int = MAX_AUTOMATON_WORDS) -> DataFrame:
    """``docs`` without benchmark passages.

    A document that passages cover beyond the limit goes as a whole. From the
    others the passages are cut out; documents without any stay unchanged.
    """
    automata = _automata(items, max_words)
    whole = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    marked = _with_passages(whole, automata).withColumn("_hit", hit_words())
    kept = store(marked.where(~is_contaminated(F.col("_hit"), F.col("passages.n_words")))
                 .select("_row", F.when(F.col("_hit") > 0, F.col("text")).alias("text")), "below-limit")
    cut = _cut_by_all(kept.where("text IS NOT NULL"), automata)
    return (kept.where("text IS NULL").select("_row.*")
            .unionByName(cut.select(F.col("_row").withField("text", F.col("text")).alias("_row")).select("_row.*")))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each document is covered by passages of the benchmark.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted,
    comma-joined item ids), contaminated.
    """
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_corpus(spark, base_dir, "benchmark")).drop("text").withColumn("n_hit", hit_words())
    return found.select("doc_id", "passages.n_words", "n_hit", F.size("passages.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_hit"), F.col("passages.n_words")).alias("contaminated"))
