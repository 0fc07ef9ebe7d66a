import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, cell string"


def brute_force(rows, asked, nearest):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for i in asked:
        scores = vectors @ vectors[ids == i][0]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:nearest]
        out[i] = [(int(ids[j]), scores[j]) for j in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_pairs_come_best_first():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=7), rng.normal(size=5)
    pairs = [*neighbours.best_pairs(a, b)]
    assert len(set(pairs)) == 35
    sums = [a[i] + b[j] for i, j in pairs]
    assert sums == sorted(sums, reverse=True)


def test_full_recall_finds_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_NUMBERS", 300)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    good = [(i, rng.integers(-2, 3, 6).tolist()) for i in range(300)]
    good = [(i, v if any(v) else [1] * 6) for i, v in good]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 6), (1003, [float("nan")] + [1.0] * 5), (1004, [None] + [1.0] * 5),
           (1005, [float("inf")] + [1.0] * 5), (1006, [9.0]), (None, [9.0] * 6), good[3]]
    table = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v], "x") for i, v in good + odd], SCHEMA)
    got = found(neighbours.nearest_vectors(table, F.col("vec_id") % 10 == 0, nearest=8, recall=1.0))
    wanted = brute_force(good, range(0, 300, 10), 8)
    assert {i: [v for v, _ in r] for i, r in got.items()} == {i: [v for v, _ in r] for i, r in wanted.items()}
    assert [s for r in got.values() for _, s in r] == pytest.approx([s for r in wanted.values() for _, s in r])


def test_recall(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = found(neighbours.embedding_neighbours(spark, folder))
    wanted = brute_force(rows, [i for i, _ in rows if i % 20 == 0], 20)
    assert got.keys() == wanted.keys()
    hits = [len({v for v, _ in got[i]} & {v for v, _ in wanted[i]}) for i in wanted]
    assert sum(hits) >= 0.9 * 20 * len(wanted)


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 2.0], ""), (1, [3.0, 4.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert found(neighbours.nearest_vectors(table, F.col("vec_id") == 0)) == {0: [(1, 11.0)]}
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") == 0).collect() == []


def test_clustered_vectors_are_compared_with_few(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_NUMBERS", 16 * 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16)) * 5
    # One cluster holds a third of all vectors, and some vectors repeat.
    own = np.where(rng.random(6000) < 0.33, 0, rng.integers(0, 60, 6000))
    vectors = (centres[own] + rng.normal(size=(6000, 16)) * 0.3).astype(np.float32)
    vectors[5900:] = vectors[:100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    compared = spark.sparkContext.accumulator(0)
    search = neighbours._search

    def counted(queries, shard, nearest):
        compared.add(len(queries) * len(shard))
        return search(queries, shard, nearest)

    monkeypatch.setattr(neighbours, "_search", counted)
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = found(neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0))
    wanted = brute_force(rows, range(0, 6000, 20), 20)
    hits = sum(len({v for v, _ in got[i]} & {v for v, _ in wanted[i]}) for i in wanted)
    assert hits >= 0.9 * 20 * len(wanted)
    assert 0 < compared.value < 0.5 * 300 * 6000
