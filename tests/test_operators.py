"""Building blocks against brute force on rows built here."""

import random

import numpy as np
from pyspark.sql import functions as F

from larder.operators import linking, ranking


def test_top_k_per_group_with_a_hot_group(spark):
    rng = random.Random(11)
    # Group 'hot' holds a third of the rows; scores tie often.
    rows = [("hot" if i % 3 == 0 else f"g{i % 17}", i, rng.randrange(20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, id long, score long")
    order = [F.desc("score"), F.asc("id")]
    got = ranking.top_k_per_group(df, ["grp"], order, k=4, spread_by="id", buckets=8).collect()
    want = {}
    for grp, i, score in sorted(rows, key=lambda r: (r[0], -r[2], r[1])):
        want.setdefault(grp, []).append(i)
    assert {(r.grp, r["rank"], r.id) for r in got} == {
        (g, pos + 1, i) for g, ids in want.items() for pos, i in enumerate(ids[:4])
    }


def test_global_top_k_ranks_in_order(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id long, v long")
    got = ranking.top_k(df, [F.desc("v"), F.asc("id")], 5).collect()
    assert [(r["rank"], r.id) for r in got] == [(1, 6), (2, 13), (3, 20), (4, 27), (5, 34)]


def test_pair_correlation_matches_materialised_pairs(spark):
    # Made-up menus and businesses; chain names repeat on both sides.
    menus = spark.createDataFrame(
        [("Chain", 10), ("chain", 30), ("Solo", 5), ("Other", None), (None, 7), ("Chain", 12)],
        "place string, dish_count long")
    businesses = spark.createDataFrame(
        [("CHAIN", 4.0), ("Chain", 2.5), ("solo", 3.0), ("Nobody", 1.0)], "newname string, stars double")
    got = linking.pair_correlation(menus, businesses, "dish_count", "stars").collect()[0]
    pairs = [(x, y) for p, x in [("Chain", 10), ("chain", 30), ("Solo", 5), ("Chain", 12)]
             for n, y in [("CHAIN", 4.0), ("Chain", 2.5), ("solo", 3.0)] if p.upper() == n.upper()]
    xs, ys = np.array(pairs, dtype=float).T
    assert got.pairs == len(pairs)
    assert abs(got.correlation - np.corrcoef(xs, ys)[0, 1]) < 1e-9


def test_pair_correlation_is_null_for_constant_or_single_pairs(spark):
    menus = spark.createDataFrame([("A", 3), ("A", 3)], "place string, dish_count long")
    businesses = spark.createDataFrame([("a", 4.0)], "newname string, stars double")
    got = linking.pair_correlation(menus, businesses, "dish_count", "stars").collect()[0]
    assert (got.pairs, got.correlation) == (2, None)
    one = linking.pair_correlation(menus.limit(1), businesses, "dish_count", "stars").collect()[0]
    assert (one.pairs, one.correlation) == (1, None)
    none = linking.pair_correlation(menus.where("false"), businesses, "dish_count", "stars").collect()[0]
    assert (none.pairs, none.correlation) == (0, None)
