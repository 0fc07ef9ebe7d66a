"""Benchmark passages in documents, found with a generalised suffix automaton.

The automaton holds every word sequence of every benchmark item.  Document
words stream through it; at each word it knows the longest sequence ending
there that some item contains.  Where that reaches ``window`` words, the last
``window`` words occur in an item, so no window is ever looked up by itself.
Items shorter than a window count where they occur whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read, stored

WINDOW = 13
# A document is contaminated if at least one word in this many lies in a passage.
COVERAGE = 20
# Most benchmark words that one automaton takes, since every executor holds it whole; more make several.
MOST_ITEM_WORDS = 2_000_000

# ASCII letters in lower case, digits and everything beyond ASCII make words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def words(text: str | None) -> list[bytes]:
    """A text's words in lower case; none for NULL."""
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """A suffix automaton over the words of several items.

    ``find`` returns the merged word ranges of a document that lie in item
    passages, and the ids of the items concerned.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        coded = [(item, [self.number.setdefault(w, len(self.number) + 1) for w in text]) for item, text in items if text]
        for _, text in coded:
            last = 0
            for word in text:
                last = self._extend(last, word)
        # For each state: the state whose shortest-to-longest range includes the window.
        self.window_state = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            if self.longest[state] >= window:
                up = self.link[state]
                self.window_state[state] = state if self.longest[up] < window else self.window_state[up]
        self.items: dict[int, set[str | None]] = defaultdict(set)
        self.whole: dict[int, dict[int, set[str | None]]] = defaultdict(dict)
        for item, text in coded:
            state = 0
            for at, word in enumerate(text, 1):
                state = self.next[state][word]
                if at >= window:
                    self.items[self.window_state[state]].add(item)
            if len(text) < window:
                while self.longest[self.link[state]] >= len(text):
                    state = self.link[state]
                self.whole[state].setdefault(len(text), set()).add(item)
        # The nearest state with whole short items, from each state towards the root.
        self.short_state = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.short_state[state] = state if state in self.whole else self.short_state[self.link[state]]
        self.shortest = min([window, *(len(text) for _, text in coded)]) if coded else 0

    def _state(self, longest: int, link: int, following: dict[int, int]) -> int:
        self.longest.append(longest)
        self.link.append(link)
        self.next.append(following)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for exactly the sequences that ``state`` can extend by ``word``."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if (target := self.next[last].get(word)) is not None:
            return self._split(last, word, target)
        new = self._state(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _scan(self, text: list[int], start: int, ranges: list[tuple[int, int]], found: set[str | None]) -> None:
        following, link, longest = self.next, self.link, self.longest
        state = length = 0
        for at, word in enumerate(text, start + 1):
            while word not in following[state] and state:
                state = link[state]
                length = longest[state]
            state = following[state].get(word, 0)
            length = length + 1 if state else 0
            reach = 0
            if length >= self.window:
                reach = self.window
                found |= self.items[self.window_state[state]]
            short = self.short_state[state]
            while short:
                for size, items in self.whole[short].items():
                    if size <= length:
                        found |= items
                        reach = max(reach, size)
                short = self.short_state[link[short]]
            if reach:
                first = at - reach
                while ranges and ranges[-1][1] >= first:
                    first = min(first, ranges.pop()[0])
                ranges.append((first, at))

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        ranges: list[tuple[int, int]] = []
        found: set[str | None] = set()
        if self.shortest and len(text) >= self.shortest:
            coded = np.fromiter(map(self.number.get, text, [0] * len(text)), np.int64, len(text))
            # Only unbroken runs of benchmark words can hold a passage.
            breaks = np.r_[-1, np.flatnonzero(coded == 0), len(text)]
            for run in np.flatnonzero(np.diff(breaks) > self.shortest):
                self._scan(coded[breaks[run] + 1:breaks[run + 1]].tolist(), int(breaks[run]) + 1, ranges, found)
        return ranges, found


def without_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the given word ranges and what stands between their words."""
    places = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for first, end in ranges:
        parts.append(text[at:places[first][0]])
        at = places[end - 1][1]
    return "".join([*parts, text[at:]])


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges in order, those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            first, end = out[-1][0], max(end, out.pop()[1])
        out.append((first, end))
    return out


def item_parts(benchmark: DataFrame, window: int = WINDOW) -> Iterator[tuple[list[tuple[str | None, list[bytes]]], bool]]:
    """The items of ``benchmark (item_id, text)`` in parts for one automaton each, and whether a part is the last.

    Items too long for one automaton are cut into pieces that overlap, so that each window lies in one of them.
    """
    part: list[tuple[str | None, list[bytes]]] = []
    total = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        own = words(text)
        for start in range(0, max(len(own) - window + 1, 1), max(MOST_ITEM_WORDS - window + 1, 1)):
            piece = own[start:start + max(MOST_ITEM_WORDS, window)]
            if part and total + len(piece) > MOST_ITEM_WORDS:
                yield part, False
                part, total = [], 0
            part.append((item, piece))
            total += len(piece)
    yield part, True


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> tuple[DataFrame, Column]:
    """``docs``, and a column over it that says what ``text`` shares with the benchmark.

    The column is a struct: ``n_words`` and ``n_hit`` count a text's words and those within
    passages, ``item_ids`` lists the items in text order, ``clean`` is the text without the
    passages.  NULL has no words and stays NULL.  Items without an id count as
    passages but not as items; items that repeat an id count once.

    Executors hold one automaton at a time.  If the benchmark needs several, the documents are
    stored between them with what was found so far, in a column of their own.
    """
    so_far = "_" + max([*docs.columns, "found"], key=len)  # longer than any name in use
    earlier: list[str] = []
    for items, last in item_parts(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(ItemAutomaton(items, window))
        if last:
            return docs, _summary(shared)("text", *earlier)
        docs = stored(docs.withColumn(so_far, _places(shared)("text", *earlier)))
        shared.destroy()
        earlier = [f"{so_far}.ends", f"{so_far}.items"]
    raise AssertionError("there is always a last part")


def _found(automaton: ItemAutomaton, texts: pd.Series, earlier: tuple[pd.Series, ...]) -> Iterator[
        tuple[int, list[tuple[int, int]], set[str | None]]]:
    """Number of words, passages and items of each text, with those found earlier."""
    for value, *before in zip(texts, *earlier, strict=True):
        own = words(value)
        ranges, items = automaton.find(own)
        if before:
            ends, names = before
            ranges = merged([*ranges, *zip(ends[::2].tolist(), ends[1::2].tolist(), strict=True)])
            items = items | set(names)
        yield len(own), ranges, items


def _places(shared: Broadcast[ItemAutomaton]):
    @F.pandas_udf("ends array<long>, items array<string>")
    def places(texts: pd.Series, *earlier: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([([end for both in ranges for end in both], [*items]) for _, ranges, items in
                             _found(shared.value, texts, earlier)], columns=["ends", "items"])

    return places


def _summary(shared: Broadcast[ItemAutomaton]):
    @F.pandas_udf("n_words long, n_hit long, item_ids array<string>, clean string")
    def summary(texts: pd.Series, *earlier: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(n, sum(b - a for a, b in ranges), sorted(items - {None}),
                              without_ranges(text, ranges) if ranges else text) for text, (n, ranges, items) in
                             zip(texts, _found(shared.value, texts, earlier), strict=True)],
                            columns=["n_words", "n_hit", "item_ids", "clean"])

    # Texts are matched once: Spark would repeat a deterministic function for a filter on its result.
    return summary.asNondeterministic()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  coverage: int = COVERAGE) -> DataFrame:
    """``doc_id``, the fields of :func:`passages` and ``contaminated`` for each row of ``docs``.

    A document is contaminated if passages hold at least one of ``coverage`` words.
    """
    docs, shared = passages(docs.select("doc_id", "text"), benchmark, window)
    found = docs.select("doc_id", shared.alias("m")).select("doc_id", "m.*")
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and {coverage} * n_hit >= n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: int = COVERAGE) -> DataFrame:
    """``docs`` without contaminated documents, and without the passages that the others hold.

    Documents that share nothing with the benchmark stay as they are, as do NULL texts; repeated
    rows are treated alike.
    """
    columns = docs.columns
    docs, shared = passages(docs, benchmark)
    own = "_" + max(docs.columns, key=len)
    found = docs.withColumn(own, shared).where(f"`{own}`.n_hit = 0 or {coverage} * `{own}`.n_hit < `{own}`.n_words")
    return found.withColumn("text", F.col(f"`{own}`.clean")).select(columns)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in each document: words, hit words, items, verdict."""
    found = contamination(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
