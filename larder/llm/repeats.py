"""Passages that occur more than once anywhere in a corpus, found and cut out.

A passage is any string of :data:`LEAST` bytes.  Sorting all suffixes of the corpus by
their first ``LEAST`` bytes would put equal passages side by side; a radix sort does so
digit by digit, most significant first, and can drop a suffix as soon as it is alone in
its group.  What makes that affordable here is the choice of digits.  The first digit of
a suffix is the rarest-looking short string within its first ``LEAST`` bytes, by a hash,
and where that string lies.  Neighbouring suffixes nearly always share it, so they travel
as one *run*; a suffix and its equals elsewhere have the same first digit and place, so
they meet.  Passes then look at ever smaller parts of the runs that are left:

* a run whose whole text occurs elsewhere in the same place is settled, all its suffixes
  being repeated; one of its kind goes on, for others to be compared with;
* one whose common text (what all its suffixes share) occurs nowhere else is dropped;
* all others are cut into shorter runs for the next pass.

In the last pass every run is one suffix, whose whole text is its first ``LEAST`` bytes:
groups of equals are exactly the repeated passages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read, stored

# Bytes of a passage.
LEAST = 400
# Bytes of the short string that is a suffix's first digit: a power of two, at least 8.
GRAM = 64
# Most suffixes in a run, by pass after the first; the last pass takes them one by one.
RUNS = (16, 1)
# Text is hashed in stretches of so many suffixes, which a hash and a place share 64 bits for.
_PLACE_BITS = 20
_PLACES = np.uint64((1 << _PLACE_BITS) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

_KEY = ["_id", "_check"]
_RUNS = "_id long, _check int, common long, whole long, lead int, width int, firsts array<int>"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a * _ODD[0]) ^ (b * _ODD[1] + _ODD[0])
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def gram_hashes(text: bytes, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each place on."""
    octets = np.frombuffer(text, np.uint8)
    hashes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(octets, 8)).view(np.uint64).ravel()
    hashes = _mixed(hashes, hashes)
    size = 8
    while size < gram:
        hashes = _mixed(hashes[:-size], hashes[size:])
        size *= 2
    return hashes


def first_digits(text: bytes, least: int, gram: int) -> Iterator[tuple[int, int, int, int]]:
    """``(hash, place, first, last)``: runs of suffixes from ``first`` to ``last`` with one first digit."""
    span = least - gram + 1
    for start in range(0, len(text) - least + 1, 1 << (_PLACE_BITS - 1)):
        hashes = gram_hashes(text[start:start + (1 << (_PLACE_BITS - 1)) + least - 1], gram)
        ranked = (hashes & ~_PLACES) | np.arange(len(hashes), dtype=np.uint64)
        # Least value of each `span` neighbours, from running minima to both sides of block borders.
        blocks = np.concatenate([ranked, np.full(-len(ranked) % span, ~np.uint64(0))]).reshape(-1, span)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        suffixes = len(ranked) - span + 1
        places = (np.minimum(ahead[:suffixes], behind[span - 1:len(ranked)]) & _PLACES).astype(np.int64)
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        lasts = np.append(firsts[1:], suffixes) - 1
        chosen = places[firsts]
        yield from zip(hashes[chosen].view(np.int64).tolist(), (start + chosen).tolist(), (start + firsts).tolist(), (start + lasts).tolist(), strict=True)


def _digest(text: bytes, seed: int) -> int:
    """A signed 64-bit hash."""
    value = xxhash.xxh3_64_intdigest(text, seed)
    return value - (1 << 64) if value >> 63 else value


class _Runs:
    """Runs as columns; those of one text with equal content share a row."""

    def __init__(self, least: int):
        self.least = least
        self.rows: dict[tuple, list[int]] = defaultdict(list)

    def add(self, key: tuple, text: bytes, place: int, first: int, last: int, common: int) -> None:
        lead, width = place - first, last - first
        whole = _digest(text[first:last + self.least], lead * self.least + width)
        self.rows[*key, common, whole, lead, width].append(first)

    def batches(self, most: int = 1) -> Iterator[pa.RecordBatch]:
        """What was added, if it is at least ``most`` rows."""
        if len(self.rows) >= most:
            columns = [*zip(*self.rows, strict=True), [*self.rows.values()]]
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 2, *[pa.int32()] * 2, pa.list_(pa.int32())]
            names = [field.split()[0] for field in _RUNS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
            self.rows.clear()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compresses the texts, for shuffles that carry them."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        texts = pa.array((pack(text.as_py()) for text in batch.column("_text")), pa.binary())
        yield batch.set_column(batch.schema.get_field_index("_text"), "_text", texts)


def _keys(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    return zip(batch.column("_id").to_pylist(), batch.column("_check").to_pylist(), strict=True)


def _first_pass(least: int, gram: int) -> Callable:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = _Runs(least)
            for key, value in zip(_keys(batch), batch.column("_text"), strict=True):
                text = value.as_py()
                for digit, place, first, last in first_digits(text, least, gram):
                    out.add(key, text, place, first, last, digit)
                yield from out.batches(50_000)
            yield from out.batches()
    return runs


def _next_pass(least: int, size: int) -> Callable:
    """Cuts runs where the place of their first digit is a multiple of ``size``, in every text alike."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = _Runs(least)
            for key, packed, unsettled in zip(_keys(batch), batch.column("_text"), batch.column("runs"), strict=True):
                text = unpack(packed.as_py())
                for run in unsettled.as_py():
                    place = run["first"] + run["lead"]
                    for cell in range((run["lead"] - run["width"]) // size, run["lead"] // size + 1):
                        nearest, farthest = cell * size, cell * size + size - 1
                        common = _digest(text[place - nearest:place - farthest + least], cell)
                        out.add(key, text, place, place - min(farthest, run["lead"]),
                                place - max(nearest, run["lead"] - run["width"]), common)
                yield from out.batches(50_000)
            yield from out.batches()
    return runs


def _compared(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of equal runs that share their common text, and where runs lie that occur elsewhere as a whole.

    In a group ``n`` runs are equal and ``alike`` share the common text; the other columns name one of them.
    """
    runs = stored(runs)
    # Most runs share nothing: they are known by one number each, and go first.
    shared = stored(runs.groupBy("common").agg(F.sum(F.size("firsts")).alias("alike")).where("alike > 1"))
    runs = stored(runs.join(shared, "common"))
    # All firsts of a group see its rows in the same order, so together they are one row.
    one = [F.first(c).alias(c) for c in (*_KEY, "lead", "width", "alike")] + [F.first(F.get("firsts", F.lit(0))).alias("first")]
    groups = stored(runs.groupBy("common", "whole").agg(F.sum(F.size("firsts")).alias("n"), *one))
    again = groups.where("n > 1").select("common", "whole")
    return groups, runs.join(again, ["common", "whole"], "left_semi").select(*_KEY, "width", "firsts")


def _cut(least: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, spans, kept = [], [], []
            for packed, found in zip(batch.column("_text"), batch.column("found"), strict=True):
                text, joined = unpack(packed.as_py()), []
                for start, end in sorted((first, first + run["width"] + least) for run in found.as_py() or [] for first in run["firsts"]):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], end)
                    else:
                        joined.append([start, end])
                edges = [0, *[edge for span in joined for edge in span], len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in joined])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])
    return cut


def without_repeats(documents: DataFrame, least: int = LEAST, gram: int = GRAM) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)``: each text's repeated stretches, and the bytes without them.

    A byte goes if a string of ``least`` bytes that covers it also starts anywhere else, in
    the same text or another; overlapping strings count, and every copy goes.  ``spans`` are
    the stretches removed, in bytes of UTF-8 from ``start`` up to ``end``; they may
    cut a character, so ``kept`` is binary.  Strings never reach from one text into another.

    NULL texts are empty.  Repeated rows are texts like any other, so all of them go if
    they are long enough; rows that share an id are told apart by their text.  An empty table
    gives an empty result, and other columns than ``doc_id`` and ``text`` are ignored.
    """
    if gram < 8 or gram & (gram - 1) or least < gram + max(RUNS):
        raise ValueError("the first digit is a power of two of at least 8 bytes, and shorter than a passage")
    docs = documents.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text")).withColumns(
        {"_id": F.xxhash64("doc_id", "_text"), "_check": F.hash("doc_id", "_text")})
    packed = docs.mapInArrow(_pack, docs.schema)
    long_texts = docs.where(F.length("_text") >= least).select(*_KEY, "_text")
    texts = long_texts.mapInArrow(_pack, long_texts.schema)
    runs = long_texts.mapInArrow(_first_pass(least, gram), _RUNS)
    groups, found = _compared(runs)
    for size in RUNS:
        # Of equal runs one goes on, for others that share only a part with them.
        unsettled = groups.where("alike > n").groupBy(*_KEY).agg(F.collect_list(F.struct("lead", "width", "first")).alias("runs"))
        # Few texts have any; once stored, later passes leave the others alone.
        texts = stored(texts.select(*_KEY, "_text").join(stored(unsettled), _KEY))
        groups, repeated = _compared(texts.mapInArrow(_next_pass(least, size), _RUNS))
        found = found.unionByName(repeated)
    stretches = stored(found.groupBy(*_KEY).agg(F.collect_list(F.struct("width", "firsts")).alias("found")))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return packed.join(stretches, _KEY, "left").select("doc_id", "_text", "found").mapInArrow(
        _cut(least), f"doc_id {id_type}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, what is removed as repeated, and a digest of the rest."""
    return without_repeats(read(spark, tables, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
