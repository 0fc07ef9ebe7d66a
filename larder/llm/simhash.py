"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint is the bitwise majority of its shingle hashes.
Two fingerprints are linked if they differ in at most ``radius`` bits, and a
group is whatever links reach.

Candidates come from covering hashing (Pagh, "CoveringLSH", SODA 2016).  Each
bit position gets a non-zero vector of ``radius + 1`` bits; mask ``v`` keeps the
positions whose vector has an odd product with ``v``.  At most ``radius``
vectors never span the whole space, so some mask drops every position in which
a linked pair differs: the pair is certain to collide there.  Nothing is lost
to chance, unlike with sampled bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read, settled, sized
from larder.operators.graph import connected_components, undirected

BITS = 64
HASH_SEED = 42
# Shingle hashes that are counted at a time.
HASHES_AT_ONCE = 32_768
# Buckets with more fingerprints are split by a second set of masks.
CROWDED = 4_096


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles as an unsigned integer; 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", total)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, HASHES_AT_ONCE):
        ones += np.unpackbits(hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, print)``: every document's fingerprint as a signed 64-bit number."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64,
                                     len(texts)).view(np.int64))

    return docs.select("doc_id", prints("text").alias("print"))


def covering_masks(radius: int, positions: int = 2**BITS - 1) -> list[int]:
    """Masks of the bits in ``positions``, of which at least one drops any given ``radius`` of them."""
    vectors = 2 ** (radius + 1) - 1
    bits = [i for i in range(BITS) if positions >> i & 1]
    return [sum(1 << bit for i, bit in enumerate(bits) if (i % vectors + 1 & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(masks: list[int]) -> Column:
    """The masks as an array of signed 64-bit numbers."""
    return F.array(*[F.lit(m - 2**BITS if m >> 63 else m) for m in masks])


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(print, prints newly reached from it)``, enough to connect all that links connect."""
    left = np.unique(prints)
    while left.size:
        open_, left = [left[0]], left[1:]
        while open_ and left.size:
            centre = open_.pop()
            # Of signed numbers, bitwise_count would count the bits of the absolute value.
            near = np.bitwise_count((left ^ centre).view(np.uint64)) <= radius
            if near.any():
                found, left = left[near], left[~near]
                open_.extend(found)
                yield centre, found


def _bucket_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links within each run of equal keys; rows arrive sorted by key."""
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        keys = frame.drop(columns="print").to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sides: list[tuple[np.ndarray, np.ndarray]] = []
        for group in np.split(frame["print"].to_numpy(), starts[1:]):
            sides += [(np.full(len(b), a), b) for a, b in spanning_links(group, radius)]
        src, dst = (np.concatenate(x) for x in zip(*sides, strict=True)) if sides else ([], [])
        return pd.DataFrame({"src": src, "dst": dst}, dtype="int64")

    rest = None
    for frame in batches:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if frame.empty:
            continue
        keys = frame.drop(columns="print").to_numpy()
        open_ = int((keys == keys[-1]).all(axis=1).argmax())  # the last key may go on in the next batch
        yield links(frame.iloc[:open_]) if open_ else pd.DataFrame({"src": [], "dst": []}, dtype="int64")
        rest = frame.iloc[open_:]
    if rest is not None:
        yield links(rest)


def linked_prints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """``(src, dst)`` links that connect the distinct ``print`` values just as all links would.

    Buckets of two are settled by their smallest and largest member, fuller ones within a
    task.  The members of a crowded bucket can differ only in the bits that its mask drops.
    Covering masks over those bits split it again, so each member is copied a fixed number
    of times however many there are.  What then still shares a key differs in the bits that
    both masks drop: at a radius of 4 these are at most 16, which no more than 65,536 fingerprints
    can fill.
    """
    masks = covering_masks(radius)
    keyed = prints.select("print", F.posexplode(
        F.transform(_signed(masks), lambda m: F.col("print").bitwiseAND(m))).alias("mask", "key"))
    buckets = settled(keyed.groupBy("mask", "key").agg(
        F.count("*").alias("n"), F.min("print").alias("src"), F.max("print").alias("dst")).where("n > 1"))
    pairs = buckets.where("n = 2").select("src", "dst").distinct().where(
        F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius)
    fuller = sized(buckets.where("n > 2").select("mask", "key", (F.col("n") > CROWDED).alias("crowded")))
    # For each mask, those that split its crowded buckets; other buckets stay whole.
    again = F.array(*[_signed(covering_masks(radius, ~m & 2**BITS - 1)) for m in masks])
    members = keyed.join(fuller, ["mask", "key"]).select("print", "mask", "key", F.posexplode(
        F.when(F.col("crowded"), F.transform(F.get(again, F.col("mask")), lambda m: F.col("print").bitwiseAND(m)))
        .otherwise(F.array(F.lit(0).cast("long")))).alias("second", "rest"))
    key = ["mask", "key", "second", "rest"]
    within = members.select(*[F.col(name).cast("long") for name in [*key, "print"]]).repartition(
        *key).sortWithinPartitions(*key).mapInPandas(
        lambda batches: _bucket_links(batches, radius), "src long, dst long")
    return pairs.unionByName(within)


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    ``fingerprint`` is written as 16 hex digits; ``component_id`` is the
    smallest ``doc_id`` that links reach, the document's own included.  A text
    that is NULL or has no words has fingerprint zero and is linked like any
    other; fewer words than a shingle count as one shingle.  Repeated rows each
    get their row.  Other columns of ``docs`` are ignored.
    """
    own = settled(fingerprints(docs, shingle))
    distinct = settled(own.groupBy("print").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")))
    links = undirected(linked_prints(distinct, radius))
    groups = settled(connected_components(distinct, links, node="print"))
    members = distinct.join(groups, "print")
    # Groups of one fingerprint know their smallest id already.
    smallest = settled(members.groupBy("component").agg(
        F.min("first").alias("component_id"), F.count("*").alias("prints")).where("prints > 1").drop("prints"))
    # Only documents that are not the first of their group need to look it up.
    moved = members.join(sized(smallest), "component", "left").select(
        "print", "n", "first", F.coalesce("component_id", "first").alias("component_id")).where(
        "n > 1 or not component_id <=> first").select("print", "component_id")
    return own.join(moved, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of smallest ``doc_id``, ties by text.

    Rows are told apart by id and text.  Different texts that share an id both stay, rows without
    an id are treated like others but give way to those that have one, and of rows that repeat
    both id and text one stays.
    """
    key = {"_id": F.xxhash64("doc_id", "text"), "_check": F.hash("doc_id", "text")}
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", *[c.alias(name) for name, c in key.items()])
    groups = settled(near_duplicates(docs.select(order.alias("doc_id"), "text"), shingle, radius))
    row, first = F.col("doc_id"), F.col("component_id")
    copies = settled(groups.where(row != first).select("doc_id._id", "doc_id._check").distinct())
    kept = docs.withColumns(key).join(sized(copies), [*key], "left_anti")
    repeated = settled(groups.where(row == first).groupBy("doc_id._id", "doc_id._check").count().where("count > 1").select(*key))
    if not repeated.isEmpty():
        again = sized(repeated)
        one = kept.join(again, [*key], "left_semi").dropDuplicates([*key])
        kept = kept.join(again, [*key], "left_anti").unionByName(one)
    return kept.select(docs.columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(read(spark, tables, "documents"))
