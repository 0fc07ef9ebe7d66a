"""Top-k selections.

A global top-k uses Spark's distributed ``orderBy().limit()`` (each task keeps
its own k best, one task merges at most k per task) and numbers the k rows
afterwards.  A per-group top-k first keeps the k best of each group within
hash buckets of the row key, so a group holding a large share of all rows is
ranked by many tasks before one task merges at most ``k * buckets`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k in ``rank_col``."""
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    spread_by: str, buckets: int = 16, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked 1..k.

    ``order`` must be a total order (end it with a unique column) for the
    result to be deterministic.  ``spread_by`` names a column whose hash
    spreads one group's rows over ``buckets`` partial rankings.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    partial = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    pruned = (
        df.withColumn("_bucket", bucket)
        .withColumn("_partial_rank", F.row_number().over(partial))
        .where(F.col("_partial_rank") <= k)
        .drop("_bucket", "_partial_rank")
    )
    final = Window.partitionBy(*groups).orderBy(*order)
    ranked = pruned.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    return ranked


def first_by_count(df: DataFrame, key: str) -> Column:
    """Scalar subquery: the non-NULL ``key`` value with the most rows, smallest on a tie."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    best = counts.orderBy(F.desc("_rows"), F.asc(key)).limit(1).select(key)
    return best.scalar()
