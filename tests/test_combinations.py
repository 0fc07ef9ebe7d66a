"""Joins by time, frequent sets, similar sets, overlaps, page columns and subtotals, against brute force and worked-out rows."""

import itertools
import random
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import small_site
from larder import schemas
from larder.operators import asof, overlaps, similar
from larder.plans import customers
from larder.session import ensure_checkpoint_dir


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = tmp_path_factory.mktemp("small_site")
    small_site.write(folder, schemas.RAW)
    return str(folder)


def test_totals_before_equal_brute_force(spark):
    rng = random.Random(1)
    events = [(rng.choice("aab"), rng.randrange(40), rng.randrange(5)) for _ in range(200)]
    got = asof.totals_before(spark.createDataFrame(events, "k string, t int, v int"), "k", "t",
                             {"n": F.count("*"), "s": F.sum("v")}, F.floor(F.col("t") / 7))
    for k, t, n, s in got.collect():
        before = [v for key, time, v in events if key == k and time < t]
        assert (n or 0, s or 0) == (len(before), sum(before)) and (n is None) == (not before)


def test_prior_ratings(spark, root):
    got = {r.review_id: (r.prior_reviews, r.prior_rating) for r in customers.review_prior_rating(spark, root).collect()}
    # r1 and r2 are of one day; r3, before r4, has no stars.
    assert got == {"r1": (0, None), "r2": (0, None), "r4": (0, None), "r5": (0, None)}


@pytest.mark.parametrize("heavy", [0, 1, 3])
def test_most_shared_equals_brute_force(spark, heavy):
    ensure_checkpoint_dir(spark)
    rng = random.Random(heavy)
    pairs = {(f"g{rng.randrange(30):02}", f"m{min(rng.randrange(40), rng.randrange(40))}") for _ in range(150)}
    of = defaultdict(set)
    for g, m in pairs:
        of[g].add(m)
    want = {(g, rank, o, n) for g in of for rank, (n, o) in enumerate(sorted(
        ((-len(of[g] & of[o]), o) for o in of if o != g and of[g] & of[o]))[:4], 1) for n in [-n]}
    got = overlaps.most_shared(spark.createDataFrame(sorted(pairs), "g string, m string"), "g", "m", 4, heavy)
    assert {tuple(r) for r in got.collect()} == want


def _similar(sets):
    return {(a, b): len(set(a) & set(b)) for a, b in itertools.combinations(sorted(set(sets)), 2)
            if 4 * len(set(a) & set(b)) >= 3 * len(set(a) | set(b))}


def test_similar_sets_equal_brute_force(spark):
    rng = random.Random(3)
    sets = [tuple(sorted(rng.sample("abcdefghij", rng.randrange(1, 9)))) for _ in range(300)] + [()]
    df = spark.createDataFrame([(list(s),) for s in sets], "w array<string>")
    got = [(tuple(r.one), tuple(r.other), r.shared) for r in similar.similar_sets(df, "w").collect()]
    assert len(got) == len(set(got))
    assert {(a, b): n for a, b, n in got} == _similar([s for s in sets if s])


def test_shared_customers(spark, root):
    got = [tuple(r) for r in customers.shared_customers(spark, root).orderBy("business_id", "rank").collect()]
    # u2 reviewed b1 and b2, u3 reviewed b2 and b3.
    assert got == [("b1", 1, "b2", 1, 2), ("b2", 1, "b1", 1, 2), ("b2", 2, "b3", 1, 2), ("b3", 1, "b2", 1, 1)]
