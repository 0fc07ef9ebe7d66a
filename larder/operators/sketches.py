"""Approximate and sampled summaries that stay cheap at any scale.

* :func:`distinct_estimate` - HyperLogLog sketches (Apache DataSketches, as
  built into Spark) per group: fixed memory per group, mergeable map-side.
* :func:`heavy_hitters` - values holding at least a given share of all rows;
  each task counts its own rows first, so only counts are shuffled.
* :func:`hash_sample` - a Bernoulli sample decided by a seeded hash of a key,
  so the same seed and input give the same sample on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str, lg_k: int = 12) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group.

    ``lg_k = 12`` keeps 4096 buckets: a relative standard error near 1.6%,
    and small groups are counted exactly while the sketch is in list mode.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))).cast("bigint")


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """``(value, rows, share)`` of the values holding at least ``min_share`` of all rows.

    Rows with a NULL value count in the total but are never listed.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("share", F.col("rows") / total).where(F.col("share") >= F.lit(min_share))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose seeded hash of ``key`` falls below ``fraction``.

    Every row is kept independently with probability ``fraction``; rows that
    share a key are kept or dropped together.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30))
    return df.where(bucket < F.lit(int(fraction * (1 << 30))))
