"""Pairing the reviews of users with those of their friends.

A friend's review matches a user's review when both name the same business
and day (and, optionally, rating).  Matching on the review keys alone would
pair every two reviews of a busy business and day, so pairs are built from
the friend edges instead: each edge meets its user's reviews, then its
friend's reviews with the same keys.  Before that, reviews are cut down to
keys that at least two different users reviewed, since only those can pair
across an edge; edges from a user to themself are paired separately, without
that cut.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Friends of one user that meet the user's reviews in one go.
FRIEND_BLOCK = 1_000


def friend_review_pairs(edges: DataFrame, reviews: DataFrame, keys: list[str],
                        carry: list[str]) -> DataFrame:
    """One row per (edge, review r by its user, review f by its friend) with
    equal ``keys``.

    ``edges`` has ``user_id`` and ``friend_id`` (repeats multiply rows);
    ``reviews`` has ``user_id``, the ``keys`` and the ``carry`` columns, which
    come out as ``r_<name>`` and ``f_<name>``.  Rows with a NULL key never
    match.
    """
    rated = reviews.where(reduce(and_, [F.col(k).isNotNull() for k in keys]))
    shared = (
        rated.select("user_id", *keys).distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_users"))
        .where(F.col("_users") >= 2).drop("_users")
    )
    candidates = rated.join(shared, keys, "left_semi")

    def side(df: DataFrame, user_as: str, prefix: str) -> DataFrame:
        return df.select(
            F.col("user_id").alias(user_as), *keys,
            *[F.col(c).alias(f"{prefix}{c}") for c in carry],
        )

    # Only edges between two users with such reviews can pair any.  A user with
    # many friends has them cut into blocks, each meeting the reviews on its own.
    active = candidates.select("user_id").distinct()
    others = (
        edges.where(F.col("user_id") != F.col("friend_id"))
        .join(active, "user_id", "left_semi")
        .join(active.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
    )
    blocks = others.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / FRIEND_BLOCK).alias("_blocks"))
    dealt = others.join(blocks, "user_id").withColumn(
        "_block", F.pmod(F.xxhash64("friend_id"), F.col("_blocks"))).drop("_blocks")
    own = side(candidates, "user_id", "r_").join(blocks, "user_id").withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).drop("_blocks")
    across = (
        dealt.join(own, ["user_id", "_block"]).drop("_block")
        .join(side(candidates, "friend_id", "f_"), ["friend_id", *keys])
    )
    selves = edges.where(F.col("user_id") == F.col("friend_id"))
    within = (
        selves.join(side(rated, "user_id", "r_"), "user_id")
        .join(side(rated, "friend_id", "f_"), ["friend_id", *keys])
    )
    return across.unionByName(within)
