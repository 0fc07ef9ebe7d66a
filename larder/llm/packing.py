"""Packing tokenised documents into as few fixed-size sequences as possible.

Where a document goes depends only on its length, so the plan is made on the
number of pieces per length, which no corpus outgrows, and Spark then hands each
piece the place that its rank among equal lengths has in the plan.

The plan follows the linear grouping scheme for bin packing (Fernandez de la
Vega and Lueker, 1981).  Long pieces are ordered by length and cut into groups
of equal size, each group counting as its longest member.  Over these few
lengths, configurations that fill a sequence best are chosen and repeated until
one length runs out.  The real pieces then take the slots, and short pieces go,
longest first, wherever they leave the least room.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import cache, cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.tables import read, settled, sized

SEQUENCE = 2048
END = 0
VOCABULARY = "byte_bpe_50k"
# How long texts are cut into words before their bytes are merged.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pieces of up to this share of a sequence count as short and fill gaps.
SHORT_SHARE = 8
GROUPS = 4096
# Pieces of one length are numbered in slices of about this many.
SLICE_ROWS = 1_000
# So many documents are turned into Python strings at a time.
TEXTS_AT_ONCE = 500

_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64())])


class Encoder:
    """Token ids of texts, by the vocabulary in ``<path>.json``.

    ``<path>.tiktoken`` holds the same vocabulary as ranks and encodes to the same
    ids several times faster; only texts that spell a special token need the former.
    """

    def __init__(self, definition: str, ranks: bytes):
        self.definition = definition
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.fast = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, special_tokens={}, mergeable_ranks={
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})

    @cached_property
    def exact(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    def ids(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


@cache
def _encoder(definition: str, ranks: bytes) -> Encoder:
    return Encoder(definition, ranks)


def pieces(docs: DataFrame, folder: str, size: int = SEQUENCE) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: the documents as pieces that fit a sequence.

    A document's ids are its text's tokens and an end id; NULL counts as empty.
    Longer documents are cut into full pieces after a shorter first one.
    """
    path = Path(folder, VOCABULARY)
    files = docs.sparkSession.sparkContext.broadcast(
        (path.with_suffix(".json").read_text(), path.with_suffix(".tiktoken").read_bytes()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*files.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = []
                for doc_id, text in zip(*batch.slice(at, TEXTS_AT_ONCE).to_pydict().values(), strict=True):
                    ids = np.append(encoder.ids(text or ""), np.uint32(END))
                    first = len(ids) % size or size
                    for piece, end in enumerate(range(first, len(ids) + 1, size)):
                        start = end - size if piece else 0
                        rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, field.type) for values, field in zip(zip(*rows, strict=True), _PIECE, strict=True)],
                    schema=_PIECE)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(lengths: list[int], counts: list[int], size: int) -> list[int]:
    """Indexes of the pieces, repeats included, that fill a sequence best with the first one in it."""
    chosen, room = [0], size - lengths[0]
    items: list[int] = []
    stages = [1]  # bit ``f`` of a stage is set if the items so far can add up to ``f``
    for i, n in enumerate(counts):
        for _ in range(min(n - (i == 0), room // lengths[i])):
            items.append(i)
            stages.append((stages[-1] | stages[-1] << lengths[i]) & ((2 << room) - 1))
        if stages[-1] >> room:
            break
    fill = stages[-1].bit_length() - 1
    for at in range(len(items), 0, -1):
        if not stages[at - 1] >> fill & 1:
            chosen.append(items[at - 1])
            fill -= lengths[items[at - 1]]
    return chosen


class Plan:
    """Places for ``counts[length]`` pieces of each length.

    Each place says that pieces ``rank`` to ``rank + n`` of a length go to ``n``
    sequences from ``sequence`` on, all at the same ``offset``.
    """

    def __init__(self, counts: np.ndarray, size: int = SEQUENCE, groups: int = GROUPS):
        self.size, self.sequences = size, 0
        self.places: list[tuple[int, int, int, int, int]] = []  # length, rank, n, sequence, offset
        self.open: dict[int, list[tuple[int, int]]] = {}  # room: runs of sequences that have it
        self.rooms = 0  # bit mask of the rooms that occur
        counts = counts.astype(np.int64)
        self._place(size, 0, int(counts[size]), self._new(int(counts[size])), 0)
        short = size // SHORT_SHARE
        self._long(counts, short, groups)
        for length in range(short, 0, -1):
            self._short(length, int(counts[length]))

    def _new(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _place(self, length: int, rank: int, n: int, sequence: int, offset: int) -> None:
        if n:
            self.places.append((length, rank, n, sequence, offset))

    def _leave(self, room: int, sequence: int, n: int) -> None:
        if n and room:
            self.open.setdefault(room, []).append((sequence, n))
            self.rooms |= 1 << room

    def _long(self, counts: np.ndarray, short: int, groups: int) -> None:
        lengths = np.arange(self.size - 1, short, -1)
        ends = np.cumsum(counts[lengths])  # of each length, in order of falling length
        total = int(ends[-1]) if len(ends) else 0
        bounds = np.unique(np.linspace(0, total, groups + 1).astype(np.int64))
        following = bounds[:-1].copy()  # the next piece of each group
        rounded = lengths[np.searchsorted(ends, following, side="right")] if total else lengths[:0]
        while (left := np.flatnonzero(following < bounds[1:])).size:
            remaining = (bounds[1:] - following)[left]
            slots = left[fullest(rounded[left].tolist(), remaining.tolist(), self.size)]
            used, needed = np.unique(slots, return_counts=True)
            repeats = int(((bounds[1:] - following)[used] // needed).min())
            starts = []
            for group in slots:
                starts.append(int(following[group]))
                following[group] += repeats
            self._fill(starts, repeats, lengths, ends, counts)

    def _fill(self, starts: list[int], repeats: int, lengths: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> None:
        """New sequences of one configuration, split wherever a slot's real length changes."""
        first = self._new(repeats)
        cuts = {0, repeats}
        for start in starts:
            inside = ends[np.searchsorted(ends, start, side="right"):np.searchsorted(ends, start + repeats)]
            cuts.update((inside - start).tolist())
        cuts_in_order = sorted(cuts)
        for a, b in zip(cuts_in_order, cuts_in_order[1:], strict=False):
            offset = 0
            for start in starts:
                which = np.searchsorted(ends, start + a, side="right")
                length = int(lengths[which])
                self._place(length, int(start + a - ends[which] + counts[length]), b - a, first + a, offset)
                offset += length
            self._leave(self.size - offset, first + a, b - a)

    def _short(self, length: int, n: int) -> None:
        rank = 0
        while rank < n:
            fitting = self.rooms >> length
            if not fitting:
                self._leave(self.size, self._new(most := -(-(n - rank) // (self.size // length))), most)
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            sequence, run = self.open[room].pop()
            if not self.open[room]:
                self.rooms ^= 1 << room
            taken = min(run, n - rank)
            self._place(length, rank, taken, sequence, self.size - room)
            self._leave(room - length, sequence, taken)
            self._leave(room, sequence + taken, run - taken)
            rank += taken


def packed(docs: DataFrame, folder: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """The :func:`pieces` of ``docs (doc_id, text)`` with ``sequence_id`` and ``offset``.

    ``folder`` holds the vocabulary files; the default is the one that the
    environment names in ``TOKENIZER_DIR``.  Repeated rows are packed each.
    """
    cut = settled(pieces(docs, folder or os.environ["TOKENIZER_DIR"], size))
    counts = np.zeros(size + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():
        counts[length] = n
    slices = F.get(F.lit((1 + counts // SLICE_ROWS).tolist()), F.col("length").cast("int"))
    cut = cut.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), slices))
    in_slice = settled(cut.groupBy("length", "slice").agg(F.count("*").alias("n")))
    places = np.array(sorted(Plan(counts, size).places), np.int64).reshape(-1, 5)
    shared = docs.sparkSession.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = shared.value
        # Lengths are small integers: length and rank make one ordered key.
        at = np.searchsorted((plan[:, 0] << 48) + plan[:, 1], (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + rank.to_numpy() - plan[at, 1], "offset": plan[at, 4]})

    before = in_slice.select("length", "slice", (F.sum("n").over(
        Window.partitionBy("length").orderBy("slice")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    ranked = cut.withColumn("own", own).join(sized(before), ["length", "slice"])
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32",
                         place("length", F.col("before") + F.col("own") - 1).alias("place")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "place.*")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packed(read(spark, tables, "documents"))
