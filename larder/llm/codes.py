"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by k-means on all vectors, in whole numbers throughout, so
results are the same on any machine and however the rows are dealt.  To spare
distances, every part of a vector remembers its closest entries with a lower bound
for each, in order, and one more bound for all the entries beyond (Drake and Hamerly,
"Accelerated k-means with adaptive distance bounds", 2012).  When entries move, the
bounds shrink by as much; only entries whose bound no longer rules them out are
measured again, exactly.  How many closest entries are worth remembering shows in each
round and is adapted to.

Codebooks are small and known to all tasks; vectors never meet, so one task's share is
always a share of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.tables import read, settled, sized

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components are counted in steps of 1/1024.
STEPS = 1_024
# Closest entries remembered at first, and at least, besides the assigned one.
CLOSEST, CLOSEST_LEAST = 16, 4
# Share of vectors whose next round should need no more than the remembered entries.
SETTLED = 0.99
# The greatest lower bound that is stored; a smaller one than could be is still a bound.
_BOUND = np.iinfo(np.uint16).max


class Near(NamedTuple):
    """For each vector part: the assigned entry and the closest others, and their lower bounds.

    ``low[:, i]`` belongs to entry ``near[:, i + 1]``, the last one to all entries not in ``near``.
    """

    near: np.ndarray
    low: np.ndarray


def _roots(squares: np.ndarray) -> np.ndarray:
    """Square roots, rounded down."""
    roots = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return roots - (roots * roots > squares)


def distances(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact."""
    peak = max(int(np.abs(a).max(initial=0)) for a in (points, book))
    kind = np.float64 if 4 * peak * peak * max(1, points.shape[1]) < 1 << 53 else np.int64
    p, b = points.astype(kind), book.astype(kind)
    return ((p * p).sum(axis=1)[:, None] - 2 * (p @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def measured(points: np.ndarray, book: np.ndarray, closest: int) -> tuple[Near, np.ndarray]:
    """Entries and bounds from the distances to all entries, and the squared distance to the nearest."""
    squares = distances(points, book)
    rows, own = np.arange(len(points)), squares.argmin(axis=1)
    error = squares[rows, own]
    squares[rows, own] = -1  # first in order, also if another entry is as near
    kept = min(closest + 2, len(book))
    order = np.argpartition(squares, kept - 1, axis=1)[:, :kept] if kept < len(book) else np.tile(np.arange(kept), (len(points), 1))
    order = np.take_along_axis(order, np.take_along_axis(squares, order, 1).argsort(axis=1), 1)
    low = _roots(np.maximum(np.take_along_axis(squares, order[:, 1:], 1), 0))
    if kept < closest + 2:  # no entry is beyond the remembered ones
        low = np.hstack([low, np.full((len(points), 1), _BOUND)])
    return Near(order[:, :closest + 1], low), error


def reassigned(points: np.ndarray, book: np.ndarray, moved: np.ndarray, old: Near) -> tuple[Near, np.ndarray, np.ndarray]:
    """Entries and bounds after the entries moved by at most ``moved``.

    Also returns the squared distance to the nearest entry, and how many remembered
    entries had to be measured (one more than there are if all entries had to).
    """
    closest = old.near.shape[1] - 1
    near = old.near.astype(np.int64)
    own = ((points - book[near[:, 0]])**2).sum(axis=1)
    low = np.maximum(old.low[:, :closest] - moved[near[:, 1:]], 0)
    low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
    beyond = np.maximum(old.low[:, closest].astype(np.int64) - moved.max(initial=0), 0)
    squares = np.full(near.shape, np.iinfo(np.int64).max)
    squares[:, 0] = own
    rows, places = np.nonzero(low * low <= own[:, None])
    squares[rows, places + 1] = ((points[rows] - book[near[rows, places + 1]])**2).sum(axis=1)
    error = squares.min(axis=1)
    needed = np.bincount(rows, minlength=len(points))

    # The nearest comes first, the others follow by their bounds.
    bounds = np.hstack([_roots(own)[:, None], low])
    bounds[rows, places + 1] = _roots(squares[rows, places + 1])
    best = np.where(squares == error[:, None], near, len(book)).min(axis=1)
    bounds[near == best[:, None]] = -1
    order = bounds.argsort(axis=1, kind="stable")
    near, bounds = np.take_along_axis(near, order, 1), np.take_along_axis(bounds, order, 1)
    low = np.hstack([bounds[:, 1:], beyond[:, None]])
    if len(book) > closest + 1:
        unsure = np.nonzero(beyond * beyond <= error)[0]
        if len(unsure):
            (near[unsure], low[unsure]), error[unsure] = measured(points[unsure], book, closest)
            needed[unsure] = closest + 1
    else:
        low[:, closest] = _BOUND
    return Near(near, low), error, needed


def fewer(old: Near, closest: int) -> Near:
    """The same with only the ``closest`` first entries; the others go under the last bound."""
    if closest >= old.near.shape[1] - 1:
        return old
    return Near(old.near[:, :closest + 1], np.hstack([old.low[:, :closest], old.low[:, closest:].min(axis=1)[:, None]]))


def parts_of(vectors: np.ndarray, parts: int = PARTS) -> list[np.ndarray]:
    """Vectors in whole steps, cut into consecutive parts."""
    return np.array_split(np.floor(vectors.astype(np.float64) * STEPS).astype(np.int64), parts, axis=1)


def _rows(column: pa.Array, kind: type, count: int) -> np.ndarray:
    """A column of lists or bytes of one length as a matrix with ``count`` rows."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(count, -1)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(count, -1)


def _packed(matrices: list[np.ndarray], kind: type) -> pa.Array:
    """Matrices side by side as one column of bytes."""
    return pa.array([row.tobytes() for row in np.hstack(matrices).astype(kind)], pa.binary())


class Codebooks(NamedTuple):
    """The entries of each part, and how far each moved at most in the last round (None at first)."""

    entries: list[np.ndarray]
    moved: list[np.ndarray] | None

    def sha256(self) -> str:
        """Digest of all components as decimal numbers, by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for book in self.entries for x in book.ravel().tolist()).encode()).hexdigest()


_STATE = "row struct<{row}>, embedding {vector}, codes binary, error long, needed int, near binary, low binary"


def _assigned(rows: DataFrame, schema: str, books: Codebooks, closest: int) -> DataFrame:
    """All vectors with their nearest entries, stored."""
    known = rows.sparkSession.sparkContext.broadcast(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, moved = known.value
        for batch in batches:
            if not (count := batch.num_rows):
                continue
            points = parts_of(_rows(batch.column("embedding"), np.float64, count), len(entries))
            found, errors, needed = [], 0, np.zeros(count, np.int64)
            if moved is not None:
                old = [np.split(_rows(batch.column(c), kind, count), len(entries), axis=1)
                       for c, kind in (("near", np.uint8), ("low", np.uint16))]
            for i, (part, book) in enumerate(zip(points, entries, strict=True)):
                if moved is None:
                    state, error = measured(part, book, closest)
                else:
                    before = fewer(Near(old[0][i], old[1][i].astype(np.int64)), closest)
                    state, error, used = reassigned(part, book, moved[i], before)
                    needed = np.maximum(needed, used)
                found.append(state)
                errors = errors + error
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("embedding"), _packed([s.near[:, :1] for s in found], np.uint8),
                pa.array(errors), pa.array(needed.astype(np.int32)), _packed([s.near for s in found], np.uint8),
                _packed([np.minimum(s.low, _BOUND) for s in found], np.uint16),
            ], names=["row", "embedding", "codes", "error", "needed", "near", "low"])

    return settled(rows.mapInArrow(assign, schema))


def _means(assigned: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks with every entry at the mean, rounded down, of the parts assigned to it."""
    shapes = [book.shape for book in books.entries]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((entries, width + 1), np.int64) for entries, width in shapes]
        for batch in batches:
            if batch.num_rows:
                codes = _rows(batch.column("codes"), np.uint8, batch.num_rows)
                vectors = _rows(batch.column("embedding"), np.float64, batch.num_rows)
                for i, part in enumerate(parts_of(vectors, len(shapes))):
                    np.add.at(sums[i], codes[:, i], np.hstack([part, np.ones((len(part), 1), np.int64)]))
        for i, total in enumerate(sums):
            used = np.nonzero(total[:, -1])[0]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(used), i, np.int32)), pa.array(used.astype(np.int32)),
                pa.array(list(total[used]), pa.list_(pa.int64()))], names=["part", "entry", "sums"])

    widest = max(width for _, width in shapes) + 1
    partial = assigned.select("codes", "embedding").mapInArrow(add_up, "part int, entry int, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(widest)]).alias("sums"))
    entries = [book.copy() for book in books.entries]
    for part, entry, sums in totals.collect():  # at most one row per codebook entry
        width = shapes[part][1]
        entries[part][entry] = np.array(sums[:width], np.int64) // sums[width]
    steps = [((new - old)**2).sum(axis=1) for new, old in zip(entries, books.entries, strict=True)]
    return Codebooks(entries, [_roots(s) + (s > 0) for s in steps])


def _worth_keeping(assigned: DataFrame, closest: int) -> int:
    """How many closest entries to remember, by what the last round needed."""
    counts = dict(assigned.groupBy("needed").count().collect())
    enough, seen = 0, 0
    for enough in sorted(counts):
        seen += counts[enough]
        if seen >= SETTLED * sum(counts.values()):
            break
    return min(closest, max(CLOSEST_LEAST, enough))


def countable(vector: str, size: int, parts: int = PARTS) -> Column:
    """Whether a vector has ``size`` finite components, none so large that distances overflow."""
    most = float((1 << 61) // max(1, -(-size // parts))) ** 0.5 / 2 / STEPS
    return F.coalesce((F.size(vector) == size) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < most)), F.lit(False))


def product_codes(vectors: DataFrame, keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """``(vec_id, <keep>, codes, error)`` of every vector, and the codebooks.

    ``codes`` has one byte per part, ``error`` is the squared distance between the
    vector and what its codes stand for, in steps of 1/1024.  A codebook starts as the
    parts of the ``entries`` smallest ids, or of all if there are fewer; of rows that
    repeat an id, the least vector starts it, and all rows are coded.  Ties go to the
    entry with the lower number, and entries that nothing is assigned to stay.

    Left out are rows without an id, and vectors that are NULL, of another length than
    most, or hold a NULL, a NaN or a number that is infinite or too large to square.
    Other columns than those in ``keep`` are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code is one byte: codebooks have 1 to 256 entries")
    spark = vectors.sparkSession
    known = vectors.where(F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x.isNotNull()))
    size = known.agg(F.mode(F.size("embedding"), True)).first()[0]
    kept_types = "".join(f", `{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep)
    if size is None:
        id_type = vectors.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {id_type}{kept_types}, codes binary, error long"), Codebooks([], None)
    usable = vectors.where(F.col("vec_id").isNotNull() & countable("embedding", size, parts)).select(
        F.struct("vec_id", *keep).alias("row"), "embedding")
    smallest = usable.select("row.vec_id").distinct().orderBy("vec_id").limit(entries)
    last = smallest.agg(F.max("vec_id")).first()[0]
    first = usable.where(F.col("row.vec_id") <= F.lit(last)).groupBy("row.vec_id").agg(F.min("embedding").alias("v")).orderBy("vec_id")
    start = np.array([r.v for r in first.collect()], np.float64).reshape(-1, size)
    books = Codebooks([np.ascontiguousarray(p) for p in parts_of(start, parts)], None)

    closest = min(CLOSEST, max(0, len(start) - 1))
    schema = _STATE.format(row=usable.schema["row"].dataType.simpleString()[7:-1], vector=usable.schema["embedding"].dataType.simpleString())
    state = _assigned(usable, schema, books, closest) if len(start) else settled(usable.withColumns({
        "codes": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")}))
    for turn in range(rounds if len(start) else 0):
        if turn:
            closest = min(closest, _worth_keeping(state, closest))
        books = _means(state, books)
        state = _assigned(state, schema, books, closest)
    return state.select("row.*", "codes", "error"), books


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's code and error, beside the error of all embeddings with its label."""
    codes, books = product_codes(read(spark, tables, "embeddings"), keep=("label",))
    per_label = settled(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    return codes.join(sized(per_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
