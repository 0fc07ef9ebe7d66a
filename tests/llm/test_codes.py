import hashlib
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def brute_force(rows, parts=4, entries=256, rounds=4):
    """Plain k-means in Python's own whole numbers: codes, errors and codebooks."""
    width = len(rows[0][1]) // parts
    cut = {i: [tuple(math.floor(1024 * float(np.float32(x))) for x in v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b)**2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for vector in cut.values():
                groups[nearest(vector[p], books[p])[1]].append(vector[p])
            for i, members in groups.items():
                books[p][i] = tuple(sum(xs) // len(members) for xs in zip(*members))
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: (bytes(j for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def coded(spark, rows, **options):
    df, books = codes.product_codes(spark.createDataFrame(rows, SCHEMA).repartition(3), **options)
    return {r.vec_id: (bytes(r.codes), r.error) for r in df.collect()}, books.sha256()


@pytest.mark.parametrize("closest", [2, 16])
def test_equals_plain_k_means(spark, monkeypatch, closest):
    monkeypatch.setattr(codes, "CLOSEST", closest)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 8)) / 8
    points[50:60] = points[40]  # repeated vectors tie
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(points.round(2))]
    # Made-up rows that take no part.
    odd = [(900, None), (901, [0.0] * 7 + [math.nan]), (902, [math.inf] + [0.0] * 7), (903, [0.0] * 7 + [None]), (904, [1.0]),
           (None, [0.0] * 8), (905, []), (906, [3e38] * 8)]
    got = coded(spark, [(*r, None, "x") for r in rows + odd], entries=30)
    assert got == brute_force(rows, entries=30)


def test_bounds_spare_distances_and_never_err():
    rng = np.random.default_rng(2)
    points, book = rng.integers(-900, 900, (3000, 4)), rng.integers(-900, 900, (60, 4))
    state, _ = codes.measured(points, book, 8)
    for size in (3, 40, 3):
        new = book + rng.integers(-size, size + 1, book.shape)
        moved = np.ceil(np.sqrt(((new - book)**2).sum(axis=1))).astype(int)
        state, error, needed = codes.reassigned(points, new, moved, state)
        squares = codes.distances(points, new)
        assert (state.near[:, 0] == squares.argmin(axis=1)).all() and (error == squares.min(axis=1)).all()
        ranks = np.sqrt(squares)
        assert (state.low[:, :8] <= np.take_along_axis(ranks, state.near[:, 1:], 1)).all()
        np.put_along_axis(ranks, state.near, np.inf, 1)
        assert (state.low[:, 8] <= ranks.min(axis=1)).all()
        book = new
        assert size > 3 or (needed == 0).mean() > 0.5


def test_few_and_no_vectors(spark):
    rows = [(i, [float(i)] * 4) for i in (3, 5)]
    assert coded(spark, [(*r, 1, "") for r in rows]) == brute_force(rows)
    assert coded(spark, [(7, [0.5] * 4, 1, "")]) == brute_force([(7, [0.5] * 4)])
    for nothing in ([], [(1, None, 1, "")], [(1, [None], 1, "")], [(1, [math.nan], 1, "")]):
        assert coded(spark, nothing)[0] == {}
    twice = [(3, [1.0] * 4, 1, ""), (3, [1.0] * 4, 1, ""), (3, [2.0] * 4, 1, "")]
    assert codes.product_codes(spark.createDataFrame(twice, SCHEMA), rounds=0)[0].select("error").collect() == [(0,), (0,), (4 << 20,)]


def test_errors_per_label(spark, tmp_path):
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "embeddings.parquet"))
    source.withColumn("label", F.when(F.col("label") > 3, F.col("label"))).write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in source.collect()]
    labels = {r.vec_id: r.label if r.label > 3 else None for r in source.collect()}
    want, digest = brute_force(rows)
    totals = defaultdict(int)
    for i, (_, error) in want.items():
        totals[labels[i]] += error
    got = [tuple(r) for r in codes.embedding_codes(spark, str(tmp_path)).orderBy("vec_id").collect()]
    assert got == [(i, c.hex(), e, totals[labels[i]], digest) for i, (c, e) in sorted(want.items())]
